"""Skew-aware row numbering and lag/lead over ordered groups.

A window sorts each group in a single task. That works for the many small groups, but a placeholder patient
or the largest unit can hold a third of the table. Such groups are range-partitioned into slices, the window
is applied per slice, and the results are combined using one summary row per slice.

``order`` columns are always sorted ascending with nulls last and must be unique together within a group.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
)

from caretally.operators.hot_keys import build_hot_key_predicate, key_hash
from caretally.operators.joins import join_null_safe
from caretally.runtime import materialize

HOT_GROUP_ROWS = 250_000

# Spark only applies its map-side top-N optimisation (window group limit) up to this threshold.
_MAP_SIDE_LIMIT = 1_000
_TOP_N_BUCKETS = 1_024

_Sequencer = Callable[[DataFrame, Sequence[str]], DataFrame]


def asc_nulls_last(columns: Sequence[str]) -> list[Column]:
    """Return ascending sort keys with nulls last, where readers of a list expect them."""
    return [F.asc_nulls_last(name) for name in columns]


def with_sequence(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    carry: Sequence[str] = (),
    hot_threshold: int = HOT_GROUP_ROWS,
) -> DataFrame:
    """Add ``position``, the 1-based row number within each group.

    If ``carry`` is given, also add ``previous`` and ``following``: the lag and lead of those columns as
    structs, null at the group boundaries.
    """
    return _apply_by_group_size(
        rows, group, order, hot_threshold, lambda df, sequencer: sequencer(df, carry)
    )


def filter_value_changes(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    value_col: str,
    hot_threshold: int = HOT_GROUP_ROWS,
) -> DataFrame:
    """Keep each group's first row and every row whose ``value_col`` differs from the previous row (null-safe).

    ``position`` numbers the changes and ``following`` holds the order columns of the next change.
    """

    def detect_changes(df: DataFrame, sequencer: _Sequencer) -> DataFrame:
        is_changed = isnull("previous") | ~col("previous")[value_col].eqNullSafe(
            col(value_col)
        )
        changes = sequencer(df, [value_col]).where(is_changed).select(*df.columns)
        return sequencer(changes, order).drop("previous")

    return _apply_by_group_size(rows, group, order, hot_threshold, detect_changes)


def top_per_group(
    rows: DataFrame, group: Sequence[str], sort_keys: Sequence[Column], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows per group, numbered in ``position``. ``sort_keys`` must not produce ties.

    Each task keeps only its local top rows before the shuffle, so no task processes a whole group.
    """

    def take_top_n(df: DataFrame, *partition_cols: Column | str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*sort_keys)
        )
        return df.withColumn("position", row_number).where(col("position") <= limit)

    if limit >= _MAP_SIDE_LIMIT:
        rows = take_top_n(
            rows, *group, pmod(xxhash64(*rows.columns), lit(_TOP_N_BUCKETS))
        )
    return take_top_n(rows, *group)


def _apply_by_group_size(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    hot_threshold: int,
    transform: Callable[[DataFrame, _Sequencer], DataFrame],
) -> DataFrame:
    """Apply ``transform`` using plain windows for small groups and range-partitioned slices for hot groups."""
    is_hot = build_hot_key_predicate(rows, group, hot_threshold)
    small_groups = (rows if is_hot is None else rows.where(~is_hot)).withColumn(
        "_hash", key_hash(group)
    )
    result = transform(
        small_groups, partial(_sequence_by_window, ["_hash", *group], order)
    ).drop("_hash")
    if is_hot is None:
        return result
    # Range partitioning samples its input before shuffling it, so materialize to filter the hot rows only once.
    return result.unionByName(
        transform(
            materialize(rows.where(is_hot)), partial(_sequence_by_slices, group, order)
        )
    )


def _sequence_by_window(
    group: Sequence[str], order: Sequence[str], rows: DataFrame, carry: Sequence[str]
) -> DataFrame:
    window = Window.partitionBy(*group).orderBy(*asc_nulls_last(order))
    sequence_cols = {"position": F.row_number().over(window).cast("long")}
    if carry:
        sequence_cols["previous"] = lag(struct(*carry)).over(window)
        sequence_cols["following"] = lead(struct(*carry)).over(window)
    return rows.withColumns(sequence_cols)


def _sequence_by_slices(
    group: Sequence[str], order: Sequence[str], rows: DataFrame, carry: Sequence[str]
) -> DataFrame:
    sort_keys = asc_nulls_last([*group, *order])
    id_cols = {"_slice": spark_partition_id(), "_row": monotonically_increasing_id()}
    # Range bounds come from a sample, so materialize to ensure both branches read the same slices.
    slices = materialize(
        rows.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumns(id_cols)
    )
    slice_keys = [*group, "_slice"]

    group_window = Window.partitionBy(*group).orderBy("_slice")
    row_count = count("*")
    boundary_aggs = [
        (F.sum(row_count).over(group_window) - row_count).alias("_rows_before")
    ]
    adjusted_cols = {"position": col("position") + col("_rows_before")}
    if carry:
        boundary_aggs.append(
            lag(max_by(struct(*carry), "_row")).over(group_window).alias("_previous")
        )
        boundary_aggs.append(
            lead(min_by(struct(*carry), "_row")).over(group_window).alias("_following")
        )
        adjusted_cols["previous"] = coalesce("previous", "_previous")
        adjusted_cols["following"] = coalesce("following", "_following")

    sequenced_slices = _sequence_by_window(slice_keys, ["_row"], slices, carry)
    joined = join_null_safe(
        sequenced_slices,
        slices.groupBy(*slice_keys).agg(*boundary_aggs),
        slice_keys,
        "inner",
    )
    return joined.withColumns(adjusted_cols).select(*rows.columns, *adjusted_cols)
