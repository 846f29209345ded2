"""Detect a table's unparseable dates without scanning a clean table twice."""

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from caretally.sources.tables import is_unparseable_date, unreadable_dates


class InvalidDateObserver:
    """Wraps a source table so that ``rows`` collects metrics on unparseable dates during a job's main pass.

    The first action on ``rows`` must consume every row. An observation blocks predicate pushdown, so use ``rows``
    for that pass only.
    """

    def __init__(self, rows: DataFrame, table: str, column: str):
        self._found = unreadable_dates(rows, table, column)
        self._observation = Observation()
        flagged_df = rows.withColumn(
            "_bad_seq", when(is_unparseable_date(table, column), col("seq"))
        )
        metrics = {
            "rows": count("*"),
            "first": F.min("_bad_seq"),
            "last": F.max("_bad_seq"),
        }
        observed_df = flagged_df.observe(
            self._observation, *(metric.alias(name) for name, metric in metrics.items())
        )
        self.rows = observed_df.drop("_bad_seq")

    def unreadable(self) -> DataFrame:
        """Return the values to quarantine. After the main pass, only the ``seq`` range containing them is scanned."""
        # If no earlier action has completed the observation, this empty action completes it without metrics.
        self.rows.limit(0).collect()
        try:
            metrics = self._observation.get
        except Py4JJavaError:
            return self._found
        if not metrics.get("rows"):
            return self._found
        if metrics["first"] is None:
            return self._found.limit(0)
        return self._found.where(col("seq").between(metrics["first"], metrics["last"]))
