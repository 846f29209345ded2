"""Detection of hot keys, which have too many rows for a single task.

Keys are hashed into a fixed number of buckets and skew is handled per bucket. Any collected or broadcast
statistics therefore have at most ``BUCKETS`` small rows, regardless of table size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    isnotnull,
    lit,
    pmod,
    xxhash64,
)

BUCKETS = 65_536


def key_hash(keys: Sequence[str]) -> Column:
    """Hash a row's key columns. If ``keys`` is empty, all rows get the same hash.

    Sorting by the hash ahead of string keys with a common prefix resolves nearly every comparison on the first bytes.
    """
    return xxhash64(lit(0), *keys)


def key_bucket(keys: Sequence[str]) -> Column:
    """Return the hash bucket of a row's key."""
    return pmod(key_hash(keys), lit(BUCKETS))


def build_hot_key_predicate(
    df: DataFrame, keys: Sequence[str], row_threshold: int
) -> Column | None:
    """Return a predicate that matches all hot-key rows with few false positives, or ``None`` if no key is hot.

    A bucket is hot if it has more than ``row_threshold`` rows and more than twice its share under an even distribution.
    """
    large_buckets = (
        df.groupBy(key_bucket(keys))
        .count()
        .where(col("count") > row_threshold)
        .collect()
    )
    uniform_size = sum(size for _, size in large_buckets) / BUCKETS
    hot_buckets = [bucket for bucket, size in large_buckets if size > 2 * uniform_size]
    return key_bucket(keys).isin(hot_buckets) if hot_buckets else None


def find_frequent_values(df: DataFrame, column: str, min_share: float) -> DataFrame:
    """Return each ``value`` in at least ``min_share`` of non-null rows, with its ``count`` and the non-null ``total``.

    The first pass builds a sketch of ``2 / min_share`` counters, which has no false negatives. The second pass
    counts those candidates and groups all other values together, so the many rare values are never shuffled.
    """
    non_null_df = df.select(column).where(isnotnull(column))
    candidates = (
        non_null_df.stat.freqItems([column], min_share / 2)
        .toDF("items")
        .select(explode("items").alias("value"))
    )
    counts = (
        non_null_df.join(broadcast(candidates), col(column) == col("value"), "left")
        .groupBy("value")
        .count()
    )
    with_total = counts.withColumn("total", F.sum("count").over(Window.partitionBy()))
    return with_total.where(
        isnotnull("value") & (col("count") / col("total") >= min_share)
    )
