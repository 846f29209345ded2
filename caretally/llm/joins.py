"""Size-aware joins that measure one side before broadcasting it, and salt hot keys when it is too large.

Results are the same with either strategy. The threshold is the session option ``spark.caretally.llm.broadcastBytes``.
Above it, joins that select documents prefilter them with a Bloom filter of at most ``spark.caretally.llm.sieveBytes``
to keep unmatched texts out of the shuffle. The filter needs two bytes per key; with fewer, more texts are shuffled.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    isnotnull,
    lit,
    octet_length,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructField, StructType

from caretally.llm.bloom import BLOCK_BYTES, BloomFilter
from caretally.runtime import materialize_as_table

# spark-submit drops options whose names do not start with "spark.".
BROADCAST_BYTES = "spark.caretally.llm.broadcastBytes"
ROWS_PER_SALT = "spark.caretally.llm.rowsPerSalt"
BLOOM_FILTER_BYTES = "spark.caretally.llm.sieveBytes"
_DEFAULTS = {
    BROADCAST_BYTES: 32 << 20,
    ROWS_PER_SALT: 20_000,
    BLOOM_FILTER_BYTES: 32 << 20,
}

# Only the N most frequent keys are salted; any other key accounts for less than 1/N of the rows.
_MAX_SALTED_KEYS = 100_000
_ROW_OVERHEAD_BYTES = 32


def materialize(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame, coalescing a small result to one partition so later steps can avoid a shuffle."""
    return _materialize_and_check_size(df)[0]


def materialize_with_broadcast_hint(df: DataFrame) -> DataFrame:
    """Like ``materialize``, but also add a broadcast hint if the result is small."""
    df, is_small = _materialize_and_check_size(df)
    return broadcast(df) if is_small else df


def semi_join(df: DataFrame, include_df: DataFrame) -> DataFrame:
    """Return rows that match ``include_df`` on all of its columns, using null-safe equality."""
    keys_df, is_small = _materialize_and_check_size(include_df)
    if is_small:
        return _null_safe_join(df, broadcast(keys_df), "left_semi")
    return _null_safe_join(
        _build_bloom_filter(keys_df).passed(df), keys_df, "left_semi"
    )


def anti_join(df: DataFrame, exclude_df: DataFrame, reused: bool = False) -> DataFrame:
    """Drop rows that match ``exclude_df`` on all of its columns, using null-safe equality.

    If a shuffle is required, ``df`` is read twice, and the result is materialized when ``reused`` is set.
    """
    keys_df, is_small = _materialize_and_check_size(exclude_df)
    if is_small:
        return _null_safe_join(df, broadcast(keys_df), "left_anti")
    bloom_filter = _build_bloom_filter(keys_df)
    unmatched = bloom_filter.rejected(df).union(
        _null_safe_join(bloom_filter.passed(df), keys_df, "left_anti")
    )
    return materialize_as_table(unmatched) if reused else unmatched


def left_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Left join ``df`` to ``lookup_df``, which must have one row per join key.

    If a shuffle is required, ``df`` is read twice, and rows rejected by the Bloom filter bypass the shuffle.
    """
    lookup_df, is_small = _materialize_and_check_size(lookup_df)
    if is_small:
        return df.join(broadcast(lookup_df), list(join_keys), "left")
    bloom_filter = _build_bloom_filter(lookup_df.select(*join_keys))
    joined = bloom_filter.passed(df).join(lookup_df, list(join_keys), "left")
    return joined.unionByName(bloom_filter.rejected(df), allowMissingColumns=True)


def get_broadcast_threshold(df: DataFrame) -> int:
    """Return the broadcast threshold in bytes for the DataFrame's session."""
    return _get_int_conf(df, BROADCAST_BYTES)


def skew_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    salt_columns: Sequence[str],
    how: str,
    matched_only: Sequence[str] = (),
) -> DataFrame:
    """Join a skewed ``df`` to ``lookup_df``, whose ``uses`` column holds the number of ``df`` rows per join key.

    ``how`` is ``inner`` or ``left``. Rows with a hot key are spread across tasks by a hash of ``salt_columns``, and
    the lookup row is replicated for each salt. The ``matched_only`` columns are set to null in unmatched rows, in
    most cases before any shuffle.
    """
    lookup_df, is_small = _materialize_and_check_size(lookup_df)
    if is_small:
        return _nullify_unless(
            isnotnull("uses"),
            df.join(broadcast(lookup_df), list(join_keys), how),
            matched_only,
        )
    if matched_only:
        probed = _build_bloom_filter(lookup_df.select(*join_keys)).probe(df)
        df = _nullify_unless(col("may_be_listed"), probed, matched_only).drop(
            "may_be_listed"
        )
    return _nullify_unless(
        isnotnull("uses"),
        _salted_join(df, lookup_df, join_keys, salt_columns, how),
        matched_only,
    )


def _null_safe_join(df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    return df.join(
        keys_df,
        reduce(and_, (df[name].eqNullSafe(keys_df[name]) for name in keys_df.columns)),
        how,
    )


def _build_bloom_filter(keys_df: DataFrame) -> BloomFilter:
    return BloomFilter(
        keys_df, _get_int_conf(keys_df, BLOOM_FILTER_BYTES) // BLOCK_BYTES
    )


def _nullify_unless(
    condition: Column, df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    return (
        df.withColumns({name: when(condition, col(name)) for name in columns})
        if columns
        else df
    )


def _salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    salt_columns: Sequence[str],
    how: str,
) -> DataFrame:
    required_salts = ceil(col("uses") / _get_int_conf(lookup_df, ROWS_PER_SALT))
    hot_keys = (
        lookup_df.where(required_salts > 1)
        .groupBy(*join_keys)
        .agg(F.max(required_salts).alias("_salts"))
    )
    hot_keys = broadcast(
        hot_keys.orderBy(desc("_salts"), *join_keys).limit(_MAX_SALTED_KEYS)
    )
    num_salts = coalesce("_salts", lit(1))
    salted = df.join(hot_keys, list(join_keys), "left").withColumn(
        "_salt", pmod(xxhash64(*salt_columns), num_salts)
    )
    replicated = lookup_df.join(hot_keys, list(join_keys), "left").withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return (
        salted.drop("_salts")
        .join(replicated.drop("_salts"), [*join_keys, "_salt"], how)
        .drop("_salt")
    )


def _materialize_and_check_size(df: DataFrame) -> tuple[DataFrame, bool]:
    df = materialize_as_table(df)
    row_bytes = sum(
        map(_estimate_field_bytes, df.schema), lit(_ROW_OVERHEAD_BYTES).cast("long")
    )
    is_small = (df.agg(F.sum(row_bytes)).first()[0] or 0) <= get_broadcast_threshold(df)
    return df.coalesce(1) if is_small else df, is_small


def _estimate_field_bytes(field: StructField) -> Column:
    if isinstance(field.dataType, StringType | BinaryType | ArrayType | StructType):
        return coalesce(octet_length(col(field.name).cast("string")), lit(0)) + 8
    return lit(8)


def _get_int_conf(df: DataFrame, name: str) -> int:
    return int(df.sparkSession.conf.get(name, str(_DEFAULTS[name])))
