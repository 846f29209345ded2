"""Helpers for accepting either a Column or a column name, as Spark's built-in functions do."""

from pyspark.sql import Column
from pyspark.sql.functions import col

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Backtick-quote a column name so that Spark parses it as a single identifier."""
    return "`" + name.replace("`", "``") + "`"
