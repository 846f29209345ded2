"""Shared job parameters. Jobs never read the system clock, so runs are reproducible."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date, timedelta
from typing import Literal

from caretally.vocabulary import MAIN_SITE

FileFormat = Literal["parquet", "csv"]

# Weekly target of completed check-ups per unit.
WEEKLY_PLANS = {
    MAIN_SITE: 630,
    "ОСП 1": 2070,
    "ОСП 2": 450,
    "ОСП 3": 1020,
    "ОСП 4": 1000,
    "ОСП 5": 560,
    "ОСП 6": 650,
    "ОСП 7": 530,
}

# Days before a downloaded file becomes stale. Unlisted reports are downloaded daily.
MAX_FILE_AGE_DAYS = {"care_cards": 14}


@dataclass(frozen=True)
class Settings:
    """Reporting scope and output configuration.

    Attributes:
        run_date: The reporting date.
        org_id: The organisation whose units are reported on.
        output_dir: Root directory for output tables. Incremental and streaming jobs resume from the state
            stored there. If unset, each run uses a new directory under ``spark.checkpoint.dir``.
        weekly_plans: Weekly check-up target by unit.
        max_file_age_days: Maximum age of downloaded files in days, by report.
        worklist_format: File format of the per-unit worklists; use CSV to open them in a spreadsheet.
        files_per_batch: Maximum number of source files per streaming micro-batch.
    """

    run_date: date = date(2024, 1, 22)
    org_id: int = 9000000000017
    output_dir: str | None = None
    weekly_plans: Mapping[str, int] = field(default_factory=WEEKLY_PLANS.copy)
    max_file_age_days: Mapping[str, int] = field(default_factory=MAX_FILE_AGE_DAYS.copy)
    worklist_format: FileFormat = "parquet"
    files_per_batch: int = 1_000

    @property
    def period_start(self) -> date:
        """The last Monday strictly before the run date, so a Monday run covers the previous week."""
        return self.run_date - timedelta(days=self.run_date.weekday() or 7)


DEFAULTS = Settings()
