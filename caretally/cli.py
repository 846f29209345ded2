"""Command-line interface: ``python -m caretally <job> --input DIR --output DIR --run-date DATE``."""

import argparse
import inspect
import json
from collections.abc import Sequence
from datetime import date
from pathlib import Path

from pyspark.errors import AnalysisException

from caretally.catalog import Job, discover_jobs
from caretally.session import build_session
from caretally.settings import Settings
from caretally.sinks.store import MissingTableError
from caretally.sources.tables import MissingColumnsError

_MAX_DISPLAY_ROWS = 30

# argparse options for job parameters, keyed by type annotation. Parameters of other types are Python-only.
_ARGPARSE_KWARGS_BY_TYPE = {
    int: {"type": int},
    float: {"type": float},
    bool: {"action": "store_true"},
    date | None: {"type": date.fromisoformat},
    Sequence[date] | None: {"type": date.fromisoformat, "nargs": "*"},
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, optionally export its result, and show the first rows."""
    parser = build_parser()
    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    input_dir = options.pop("input_dir")
    master = options.pop("master", None)
    export_dir = options.pop("export_dir", None)
    if "settings" in inspect.signature(job).parameters:
        settings_keys = options.keys() & inspect.signature(Settings).parameters.keys()
        options["settings"] = Settings(
            **{name: options.pop(name) for name in settings_keys}
        )

    spark = build_session(master)
    try:
        result_df = job(spark, input_dir, **options)
    except (MissingColumnsError, MissingTableError) as error:
        parser.exit(1, f"{error}\n")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        parser.exit(1, f"{error}\n")
    if export_dir:
        result_df.write.parquet(export_dir)
        result_df = spark.read.parquet(export_dir)
    result_df.show(_MAX_DISPLAY_ROWS, truncate=40)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as its help text."""
    parser = argparse.ArgumentParser(
        prog="caretally", description="Hospital indicators and worklists on Spark."
    )
    subparsers = parser.add_subparsers(metavar="job", required=True)
    for name, job in sorted(discover_jobs().items()):
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=docstring.splitlines()[0],
            description=docstring,
            argument_default=argparse.SUPPRESS,
        )
        subparser.set_defaults(job=job)
        _add_options(subparser, job)
    return parser


def _add_options(subparser: argparse.ArgumentParser, job: Job) -> None:
    add = subparser.add_argument
    add(
        "--input",
        dest="input_dir",
        required=True,
        help="folder that holds the source tables",
    )
    add(
        "--export",
        dest="export_dir",
        help="a new folder to write the returned rows to, as Parquet",
    )
    add("--master", help="the Spark master, unless spark-submit sets it")
    for name, parameter in inspect.signature(job).parameters.items():
        if name == "settings":
            add(
                "--run-date",
                required=True,
                type=date.fromisoformat,
                help="the day to report for, as 2024-01-22",
            )
            add(
                "--output",
                dest="output_dir",
                help="folder for the stored tables; needed in order to resume",
            )
            add(
                "--org", dest="org_id", type=int, help="the organisation being measured"
            )
            add(
                "--plans",
                dest="weekly_plans",
                type=_load_json_file,
                help="JSON file of weekly check-up plans by unit",
            )
            add(
                "--age-limits",
                dest="max_file_age_days",
                type=_load_json_file,
                help="JSON file of days by report",
            )
            add(
                "--worklist-format",
                choices=("parquet", "csv"),
                help="the format of the per-unit lists",
            )
            add(
                "--files-per-batch",
                type=int,
                help="the most files in one micro-batch of a stream",
            )
        elif parameter.annotation in _ARGPARSE_KWARGS_BY_TYPE:
            argparse_kwargs = _ARGPARSE_KWARGS_BY_TYPE[parameter.annotation]
            add(
                f"--{name.replace('_', '-')}",
                help=f"default: {parameter.default}",
                **argparse_kwargs,
            )


def _load_json_file(path: str) -> dict:
    try:
        return json.loads(Path(path).read_text(encoding="utf-8"))
    except (OSError, ValueError) as error:
        raise argparse.ArgumentTypeError(f"cannot read {path}: {error}") from error
