"""Helpers for running streaming queries with the ``availableNow`` trigger."""

import threading
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from caretally.run import Run
from caretally.runtime import task_count

# State is never evicted, so store it on disk rather than on the executor heap.
_STATE_OPTIONS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # All state partitions on an executor share one native memory limit.
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "256",
    # Otherwise each state partition preallocates megabytes of disk, regardless of its size.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
_QUERY_START_LOCK = threading.Lock()


class Flow(NamedTuple):
    """A streaming DataFrame and the function that writes each of its micro-batches.

    After a restart Spark replays the unfinished batch with the same batch id, so ``write`` must be
    idempotent. Writes to the tables in ``caretally.sinks.batches`` meet this requirement.
    """

    name: str
    rows: DataFrame
    write: Callable[[int, DataFrame], object]
    mode: Literal["append", "update"] = "append"


def run_available_now(run: Run, *flows: Flow) -> None:
    """Run the flows concurrently until all available data is processed. Checkpoints are stored in the output folder."""
    with ExitStack() as stack:
        queries = []
        with disk_backed_state(run.spark):
            for flow in flows:
                queries.append(_start_query(run, flow))
                stack.callback(queries[-1].stop)
        for query in queries:
            query.awaitTermination()


def _start_query(run: Run, flow: Flow) -> StreamingQuery:
    return (
        flow.rows.writeStream.outputMode(flow.mode)
        .foreachBatch(lambda batch_df, batch_id: flow.write(batch_id, batch_df))
        .option(
            "checkpointLocation", run.store.folder.path(f"stream_progress/{flow.name}")
        )
        .trigger(availableNow=True)
        .start()
    )


@contextmanager
def disk_backed_state(spark: SparkSession) -> Iterator[None]:
    """Temporarily set the streaming configuration so that queries copy it when they start.

    State store options already set on the session take precedence. State partitions are never coalesced at
    runtime, so the partition count is based on the cluster size.
    """
    with _QUERY_START_LOCK:
        streaming_conf = {
            key: spark.conf.get(key, None) or value
            for key, value in _STATE_OPTIONS.items()
        }
        streaming_conf["spark.sql.shuffle.partitions"] = str(task_count(spark))
        original_conf = {key: spark.conf.get(key, None) for key in streaming_conf}
        for key, value in streaming_conf.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in original_conf.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)
