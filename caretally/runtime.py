"""Helpers for shared scratch storage, reliable checkpoints that survive executor loss, and concurrent actions."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

# With dynamic allocation, an idle cluster reports few cores.
_MIN_CLUSTER_TASKS = 200


def get_shared_folder(spark: SparkSession) -> str:
    """Return a directory accessible to all executors. Only local mode falls back to a temporary directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="caretally-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path in the shared directory."""
    return f"{get_shared_folder(spark)}/caretally-{uuid.uuid4().hex}"


def task_count(spark: SparkSession) -> int:
    """Return an explicit partition count, overriding AQE, for stages where each task writes its own files.

    Local mode uses the core count, as extra tasks would only add files. Clusters use the shuffle partition setting.
    """
    cores = spark.sparkContext.defaultParallelism
    if _is_local(spark):
        return cores
    return int(
        spark.conf.get("spark.sql.shuffle.partitions", None)
        or max(cores, _MIN_CLUSTER_TASKS)
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a reliable checkpoint for reuse by downstream steps."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_folder(rows.sparkSession))
    return rows.checkpoint()


def materialize_as_table(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and read it back.

    Use this instead of ``materialize`` for iterative joins: a checkpoint inherits its plan's size estimate,
    which compounds with each iteration, whereas a table gives the optimiser accurate size statistics.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def alongside(
    spark: SparkSession, *actions: Callable[[], T]
) -> Iterator[list[Future[T]]]:
    """Run independent Spark actions in background threads. On exit, wait for them and propagate failures."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        yield futures
        for future in futures:
            future.result()


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently and return their results in submission order."""
    with alongside(spark, *actions) as futures:
        return [future.result() for future in futures]


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"
