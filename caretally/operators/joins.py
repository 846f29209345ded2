"""Null-safe, skew-tolerant joins for low-quality join keys such as names."""

import math
from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from caretally.operators.frames import (
    literal_table,
    union_by_name,
    get_temporal_columns,
)
from caretally.operators.hot_keys import key_bucket

BOTH = "both"
LEFT_ONLY = "left_only"
RIGHT_ONLY = "right_only"

# Target rows per key and salt value on each side, and the maximum number of salt values per side.
TILE_ROWS = 2_000
_MAX_STRIPS = 1_024

# Size limit for broadcasting a batch's keys, and the estimated hash table overhead per key.
BROADCAST_KEY_BYTES = 32 * 2**20
_HASH_ENTRY_BYTES = 64


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Perform a null-safe equi-join, keeping one copy of each join key column.

    For lookups, deduplicate ``right`` to one row per key first. Both sides then enter the join directly from a
    shuffle, which lets adaptive query execution (AQE) split a hot key in ``left`` across tasks.
    """
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    joined = left.join(right.withColumnsRenamed(right_aliases), condition, how)
    if how in ("right", "full"):
        joined = joined.withColumns(
            {key: coalesce(key, alias) for key, alias in right_aliases.items()}
        )
    return joined.drop(*right_aliases.values())


def without_partner(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``left`` with no matching key in ``right`` (a null-safe anti join)."""
    return join_null_safe(left, right.select(*keys).distinct(), keys, "left_anti")


def having_key_in(table: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Semi-join a large stored table to a batch that is usually, but not always, small.

    Batch statistics are collected first. The ranges of its temporal keys become filters that enable file skipping on
    the table. If its keys fit within ``BROADCAST_KEY_BYTES``, they are broadcast and the table is only scanned;
    otherwise both sides are shuffled.
    """
    batch_keys = batch.select(*keys)
    temporal_cols = get_temporal_columns(batch_keys, keys)
    row_bytes = octet_length(struct(*keys).cast("string")) + _HASH_ENTRY_BYTES
    range_aggs = (
        array(F.min(name), F.max(name)).cast("array<string>") for name in temporal_cols
    )
    total_bytes, *bounds = batch_keys.agg(F.sum(row_bytes), *range_aggs).first()

    for name, (lower, upper) in zip(temporal_cols, bounds):
        dtype = batch_keys.schema[name].dataType
        table = table.where(
            isnull(name)
            | col(name).between(lit(lower).cast(dtype), lit(upper).cast(dtype))
        )
    batch_keys = (
        broadcast(batch_keys)
        if (total_bytes or 0) <= BROADCAST_KEY_BYTES
        else batch_keys.distinct().hint("merge")
    )
    return join_null_safe(table, batch_keys, keys, "left_semi")


def match_label(in_left: Column, in_right: Column) -> Column:
    """Return a row's match status: ``both``, ``left_only`` or ``right_only``."""
    return when(in_left & in_right, BOTH).when(in_left, LEFT_ONLY).otherwise(RIGHT_ONLY)


def match_rows(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    ids: tuple[str, str],
    how: Literal["left", "full"] = "left",
    rows_per_salt: int = TILE_ROWS,
) -> DataFrame:
    """Outer-join the two sides and record each row's match status in ``match``.

    ``ids`` names a unique, non-null column on each side. Join keys must have the same types on both sides and may
    repeat on both. AQE cannot split the inner side of an outer join and does not account for output growth, so a
    key with more than ``rows_per_salt`` rows on either side is salted to distribute it across tasks.
    """
    salt_counts = _compute_salt_counts(left, right, keys, rows_per_salt)
    if salt_counts:
        parts = [
            _salted_join(left, right, keys, ids, salt_counts),
            without_partner(left, right, keys),
        ]
        if how == "full":
            parts.append(without_partner(right, left, keys))
        joined = union_by_name(parts)
    else:
        joined = join_null_safe(left, right, keys, how)
    return joined.withColumn("match", match_label(*map(isnotnull, ids)))


def _compute_salt_counts(
    left: DataFrame, right: DataFrame, keys: Sequence[str], rows_per_salt: int
) -> list[tuple[int, int, int]]:
    """Return the number of salt values needed on each side for every bucket that contains a hot key."""
    tagged_keys = union_by_name(
        df.select(*keys, lit(is_left).alias("_is_left"))
        for df, is_left in ((left, True), (right, False))
    )
    hot_buckets = (
        tagged_keys.groupBy(*keys)
        .agg(
            count_if("_is_left").alias("_left"),
            count_if(~col("_is_left")).alias("_right"),
        )
        .where(greatest("_left", "_right") > rows_per_salt)
        .groupBy(key_bucket(keys))
        .max("_left", "_right")
    )

    def get_salt_count(row_count: int) -> int:
        return min(max(math.ceil(row_count / rows_per_salt), 1), _MAX_STRIPS)

    return [
        (bucket, get_salt_count(left_count), get_salt_count(right_count))
        for bucket, left_count, right_count in hot_buckets.collect()
    ]


def _salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    ids: tuple[str, str],
    salt_counts: list[tuple[int, int, int]],
) -> DataFrame:
    """Inner-join with salting: each row gets one salt for its own side and is replicated for each salt of the other."""
    salt_lookup = literal_table(
        left.sparkSession,
        salt_counts,
        "_bucket long, _left_strip long, _right_strip long",
    )

    def add_salt(
        df: DataFrame, id_col: str, salt_col: str, other_salt_col: str
    ) -> DataFrame:
        return (
            df.join(broadcast(salt_lookup), key_bucket(keys) == col("_bucket"), "left")
            .fillna({salt_col: 1, other_salt_col: 1})
            .withColumn(salt_col, pmod(xxhash64(id_col), salt_col))
            .withColumn(
                other_salt_col, explode(sequence(lit(0), col(other_salt_col) - 1))
            )
            .drop("_bucket")
        )

    salt_cols = ["_left_strip", "_right_strip"]
    salted_left = add_salt(left, ids[0], *salt_cols)
    salted_right = add_salt(right, ids[1], *reversed(salt_cols))
    return join_null_safe(
        salted_left, salted_right.hint("merge"), [*keys, *salt_cols], "inner"
    ).drop(*salt_cols)


def with_surrounding_events(
    probes: DataFrame, events: DataFrame, keys: Sequence[str], day: str
) -> DataFrame:
    """As-of join each probe to its key's latest event on or before its day (``before``) and the next one (``after``).

    Both are structs of the event's non-key columns, or null. Each side must have at most one row per key and
    day: the two are merged in a single sort, so the number of dates bounds the size of each window partition.
    """
    event = struct(*(name for name in events.columns if name not in keys))
    merged = union_by_name([probes, events.select(*keys, day, event.alias("_event"))])
    is_probe = isnull("_event")
    window = Window.partitionBy(*keys).orderBy(day, is_probe)
    adjacent_events = {
        "before": expr("lag(_event) IGNORE NULLS").over(window),
        "after": expr("lead(_event) IGNORE NULLS").over(window),
    }
    return merged.withColumns(adjacent_events).where(is_probe).drop("_event")
