"""Run context for jobs that write results: input tables, settings and output directory."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from caretally.runtime import alongside, run_concurrently, new_scratch_path
from caretally.settings import Settings
from caretally.sinks.outputs import Output
from caretally.sinks.store import Store
from caretally.sources.date_watch import InvalidDateObserver
from caretally.sources.tables import read_stream, read_tables


class Run:
    """Context for a single job run.

    ``subfolder`` isolates the run's tables within the output directory. With ``resume``, tables that a previous
    run fully staged or published there are reused instead of recomputed.
    """

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        settings: Settings,
        subfolder: str = "",
        resume: bool = False,
    ):
        self.spark = spark
        self.input_dir = input_dir
        self.settings = settings
        self._resume = resume
        root = str(settings.output_dir or new_scratch_path(spark)).rstrip("/")
        self.store = Store(spark, f"{root}/{subfolder}")
        self._opened: dict[str, DataFrame] = {}

    def tables(self, *names: str) -> list[DataFrame]:
        """Return source tables, loading each and validating its columns only on first access."""
        unloaded_names = [name for name in names if name not in self._opened]
        self._opened.update(
            zip(
                unloaded_names, read_tables(self.spark, self.input_dir, *unloaded_names)
            )
        )
        return [self._opened[name] for name in names]

    def table(self, name: str) -> DataFrame:
        """Return a single source table."""
        return self.tables(name)[0]

    def stream(self, name: str) -> DataFrame:
        """Validate a source table's columns and return it as a streaming DataFrame."""
        self.table(name)
        return read_stream(
            self.spark, self.input_dir, name, self.settings.files_per_batch
        )

    def keeps(self, name: str) -> bool:
        """Return whether this run reuses the named table from a previous run."""
        return self._resume and self.store.has(name)

    def stage(self, name: str, df: DataFrame) -> DataFrame:
        """Write or reuse a staging table for downstream steps and return the stored data."""
        return self.store.read(name) if self.keeps(name) else self.store.write(name, df)

    def publish(self, output: Output, df: DataFrame) -> DataFrame:
        """Write or reuse an output and return the stored data."""
        if self.keeps(output.location(self.settings)):
            return output.read(self.store, self.settings)
        return output.write(self.store, self.settings, df)

    def publish_all(
        self, results: Mapping[Output, DataFrame]
    ) -> dict[Output, DataFrame]:
        """Publish independent outputs concurrently and return the stored data for each."""
        writes = (partial(self.publish, output, df) for output, df in results.items())
        return dict(zip(results, run_concurrently(self.spark, *writes)))

    def quarantine(self, name: str, df: DataFrame) -> DataFrame:
        """Record rejected rows or files in a quarantine table so they can be corrected at the source."""
        return self.store.write(f"quarantine/{name}", df)

    def quarantining(self, **tables: DataFrame) -> AbstractContextManager:
        """Write quarantine tables in the background while the ``with`` block runs."""
        return alongside(
            self.spark,
            *(partial(self.quarantine, name, df) for name, df in tables.items()),
        )

    def date_watches(self, **columns: str) -> dict[str, InvalidDateObserver]:
        """Create an invalid-date observer for one string column per table, e.g. ``checkups="closed_at"``."""
        return {
            table: InvalidDateObserver(df, table, columns[table])
            for table, df in zip(columns, self.tables(*columns))
        }

    @contextmanager
    def reporting_unreadable(self, **columns: str) -> Iterator[list[DataFrame]]:
        """Yield observed tables for the main pass, then quarantine unparseable dates after the ``with`` block."""
        observers = self.date_watches(**columns)

        def quarantine_invalid_dates(table: str) -> None:
            self.quarantine(f"{table}_{columns[table]}", observers[table].unreadable())

        yield [observer.rows for observer in observers.values()]
        run_concurrently(
            self.spark,
            *(partial(quarantine_invalid_dates, table) for table in observers),
        )
