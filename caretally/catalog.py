"""Job discovery. A job is a public function whose first two parameters are ``spark`` and ``input_dir``."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_JOB_PACKAGES = ("caretally.plans", "caretally.streaming", "caretally.models")


def discover_jobs() -> dict[str, Job]:
    """Return all jobs, keyed by function name."""
    jobs = {}
    for package in map(importlib.import_module, _JOB_PACKAGES):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            members = vars(importlib.import_module(module_info.name))
            jobs |= {
                name: job
                for name, job in members.items()
                if _is_job(name, job, module_info.name)
            }
    return jobs


def _is_job(name: str, member: object, module_name: str) -> bool:
    is_public_function = (
        inspect.isfunction(member)
        and member.__module__ == module_name
        and not name.startswith("_")
    )
    return is_public_function and list(inspect.signature(member).parameters)[:2] == [
        "spark",
        "input_dir",
    ]
