"""Pass through export columns that are not in the table's declared schema, as staff often rely on them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from caretally.functions.arguments import quoted
from caretally.sources.tables import SCHEMAS


def alias_undeclared_columns(
    df: DataFrame, table: str, used_names: dict[str, str | None]
) -> list[Column]:
    """Return the undeclared columns, recording each alias and its type in ``used_names``.

    ``used_names`` is keyed by lowercase name. A column reuses an existing name if the types match, and otherwise gets
    its table name as a suffix.
    """
    columns = []
    for name, dtype in df.dtypes:
        if name not in SCHEMAS[table]:
            alias = name
            while used_names.setdefault(alias.lower(), dtype) != dtype or (
                alias != name and alias in df.columns
            ):
                alias = f"{alias}_{table}"
            columns.append(col(quoted(name)).alias(alias))
    return columns


def with_undeclared_columns(
    df: DataFrame, seq_column: str, source_df: DataFrame, table: str
) -> DataFrame:
    """Left-join the undeclared columns of ``source_df`` onto ``df``, matching ``seq_column`` to the source's ``seq``."""
    undeclared_columns = alias_undeclared_columns(
        source_df, table, dict.fromkeys(map(str.lower, df.columns))
    )
    if not undeclared_columns:
        return df
    undeclared_df = source_df.select(col("seq").alias(seq_column), *undeclared_columns)
    return df.join(undeclared_df, seq_column, "left").select(
        *map(quoted, [*df.columns, *undeclared_df.columns[1:]])
    )
