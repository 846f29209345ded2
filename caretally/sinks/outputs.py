"""Output definitions that specify how each result is written, shared by its own job and the daily run."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from caretally.settings import FileFormat, Settings
from caretally.sinks.store import Store
from caretally.sinks.worklists import read_worklist, write_worklist

PERIOD_COLUMNS = ("period_start", "period_end")


def with_period(df: DataFrame, start: date | None, end: date | None) -> DataFrame:
    """Add columns with the first and last date of the period that the rows cover."""
    return df.withColumns(
        {name: lit(day).cast("date") for name, day in zip(PERIOD_COLUMNS, (start, end))}
    )


@dataclass(frozen=True)
class Table:
    """An output table that is overwritten on each run.

    With ``period_label``, rows are stored with the reporting period, unless they already have period columns.
    """

    name: str
    split_by: tuple[str, ...] = ()
    period_label: bool = False

    def location(self, settings: Settings) -> str:
        return self.name

    def write(self, store: Store, settings: Settings, df: DataFrame) -> DataFrame:
        if self.period_label and PERIOD_COLUMNS[0] not in df.columns:
            df = with_period(df, settings.period_start, settings.run_date)
        return self._unlabelled(store.write(self.name, df, self.split_by))

    def read(self, store: Store, settings: Settings) -> DataFrame:
        return self._unlabelled(store.read(self.name))

    def _unlabelled(self, df: DataFrame) -> DataFrame:
        return df.drop(*PERIOD_COLUMNS) if self.period_label else df


@dataclass(frozen=True)
class Worklist:
    """An output with one sorted list per unit, overwritten on a rerun.

    If ``numbered``, reads include each row's ``position`` in its list. If ``dated``, the output is partitioned by run
    date. ``file_format`` defaults to the worklist format in the settings.
    """

    name: str
    order_by: tuple[str, ...] = ("seq",)
    split_by: tuple[str, ...] = ("unit",)
    numbered: bool = False
    dated: bool = False
    file_format: FileFormat | None = None

    def location(self, settings: Settings) -> str:
        return f"{self.name}/run_date={settings.run_date}" if self.dated else self.name

    def write(self, store: Store, settings: Settings, df: DataFrame) -> DataFrame:
        file_format = self.file_format or settings.worklist_format
        write_worklist(
            store,
            self.location(settings),
            df,
            self.split_by,
            self.order_by,
            file_format,
        )
        return self.read(store, settings)

    def read(self, store: Store, settings: Settings) -> DataFrame:
        return read_worklist(store, self.location(settings), self.numbered)


Output = Table | Worklist
