"""Search a table with an arbitrarily large set of queries.

Queries are sent to the table's partitions one block at a time, so the searched rows are not shuffled. Each block's
size is computed before it is collected, so the driver and each task hold at most one block of bounded size.
"""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caretally.llm.joins import get_broadcast_threshold
from caretally.operators.hot_keys import BUCKETS, key_bucket
from caretally.runtime import materialize_as_table, new_scratch_path


def search_in_blocks(
    queries: DataFrame,
    key: str,
    row_bytes: Column,
    search_fn: Callable[[pa.Table], DataFrame],
) -> DataFrame:
    """Run ``search_fn`` on each block of queries and union the results. ``row_bytes`` is each query row's size.

    Queries are hashed by ``key`` into a fixed number of buckets. A block holds as many buckets as fit within the
    broadcast threshold, and at least one. Each block's result is written before the next block is collected, which
    limits recomputation if an executor is lost.
    """
    spark = queries.sparkSession
    queries = materialize_as_table(queries)
    bucket = key_bucket([key])
    output_dir = new_scratch_path(spark)
    bucket_sizes = sorted(queries.groupBy(bucket).agg(F.sum(row_bytes)).collect())
    for first_bucket, last_bucket in _iter_bucket_ranges(
        bucket_sizes, get_broadcast_threshold(queries)
    ):
        result_df = search_fn(
            queries.where(bucket.between(first_bucket, last_bucket)).toArrow()
        )
        result_df.write.parquet(f"{output_dir}/{first_bucket}")
    return (
        spark.read.schema(result_df.schema)
        .option("recursiveFileLookup", "true")
        .parquet(output_dir)
    )


def _iter_bucket_ranges(
    bucket_sizes: list[tuple[int, int]], max_bytes: int
) -> Iterator[tuple[int, int]]:
    first_bucket = block_bytes = 0
    for bucket, bucket_bytes in bucket_sizes:
        if block_bytes and block_bytes + bucket_bytes > max_bytes:
            yield first_bucket, bucket - 1
            first_bucket, block_bytes = bucket, 0
        block_bytes += bucket_bytes
    yield first_bucket, BUCKETS
