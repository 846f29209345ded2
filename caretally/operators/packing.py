"""Reduce shuffle size by packing many short, often null columns into a single delimited string."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    get,
    lit,
    nullif,
    replace,
    split,
)

from caretally.operators.frames import with_computed

_SEPARATOR, _NULL = "\x1f", "\x1e"
_ESCAPES = ((_NULL, f"{_NULL}0"), (_SEPARATOR, f"{_NULL}1"))


def apply_with_packed_columns(
    df: DataFrame, columns: Sequence[str], func: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Pack ``columns`` (string, integer, date or boolean), apply ``func``, then unpack. ``func`` cannot read them."""
    dtypes = dict(df.dtypes)

    def encode_column(name: str) -> Column:
        text = col(name).cast("string")
        for raw, escaped in _ESCAPES if dtypes[name] == "string" else ():
            text = replace(text, lit(raw), lit(escaped))
        return coalesce(text, lit(_NULL))

    def decode_column(index: int, name: str) -> Column:
        text = nullif(get("_packed", index), lit(_NULL))
        for raw, escaped in reversed(_ESCAPES) if dtypes[name] == "string" else ():
            text = replace(text, lit(escaped), lit(raw))
        return text.cast(dtypes[name])

    transformed = func(
        df.withColumn(
            "_packed", concat_ws(_SEPARATOR, *map(encode_column, columns))
        ).drop(*columns)
    )
    parsed = with_computed(transformed, _packed=split("_packed", _SEPARATOR))
    return parsed.withColumns(
        {name: decode_column(index, name) for index, name in enumerate(columns)}
    ).drop("_packed")
