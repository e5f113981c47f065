"""Spark session setup, checkpointing and concurrent execution of independent Spark jobs."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Collection
from concurrent.futures import ThreadPoolExecutor, as_completed, wait
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from lendgauge.errors import MissingInputError

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 8
MIN_SLICES = 128
MAX_SLICES = 32_768

# Recommended settings. The library never applies them to a caller-provided session.
SESSION_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The JVM does not JIT-compile larger methods, which Spark generates when one stage derives dozens of columns.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Streaming queries keep state for every record, which would not fit in executor heap memory.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

Key = TypeVar("Key")
Result = TypeVar("Result")


def build_session(app_name: str = "lendgauge") -> SparkSession:
    """Get or create a session for the CLI. Master, memory and partition counts come from spark-submit."""
    return (
        SparkSession.builder.appName(app_name).config(map=SESSION_CONFIG).getOrCreate()
    )


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors, setting it on the SparkContext if needed.

    A local session falls back to a temporary directory that is deleted on exit.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise MissingInputError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="lendgauge-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to shared storage, so it is not recomputed and survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def add_codegen_barrier(df: DataFrame) -> DataFrame:
    """Insert a whole-stage codegen boundary without changing the rows or partition count.

    Spark fuses adjacent projections into one method, and the JVM does not JIT-compile methods over 8,000 bytes.
    """
    return df.coalesce(2**30)


def get_slice_count(spark: SparkSession) -> int:
    """Return the slice count for a large group: one per shuffle partition, within bounds, to keep task sizes normal."""
    return min(
        max(int(spark.conf.get("spark.sql.shuffle.partitions")), MIN_SLICES), MAX_SLICES
    )


def spread(df: DataFrame, key: str) -> DataFrame:
    """Repartition a stored or checkpointed DataFrame by `key` if it has fewer partitions than the default parallelism."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, key)
        if df.select(key).rdd.getNumPartitions() < parallelism
        else df
    )


def run_concurrently(spark: SparkSession, *tasks: Callable[[], Result]) -> list[Result]:
    """Concurrently run independent tasks that each start Spark jobs, and return their results in input order.

    If a task fails or the caller is interrupted, the remaining tasks' Spark jobs are cancelled.
    """
    job_tag = uuid.uuid4().hex

    def run_with_job_tag(task: Callable[[], Result]) -> Result:
        spark.sparkContext.addJobTag(job_tag)
        return task()

    pool = ThreadPoolExecutor(MAX_CONCURRENT_JOBS)
    futures = [
        pool.submit(inheritable_thread_target(spark)(run_with_job_tag), task)
        for task in tasks
    ]
    try:
        for future in as_completed(futures):
            future.result()
        return [future.result() for future in futures]
    finally:
        pool.shutdown(wait=False, cancel_futures=True)
        while running := [future for future in futures if not future.done()]:
            spark.sparkContext.cancelJobsWithTag(job_tag)
            wait(running, timeout=0.1)


def map_concurrently(
    spark: SparkSession, func: Callable[[Key], Result], keys: Collection[Key]
) -> dict[Key, Result]:
    """Concurrently apply a function that starts Spark jobs to each key, and return the results by key."""
    results = run_concurrently(spark, *(partial(func, key) for key in keys))
    return dict(zip(keys, results, strict=True))
