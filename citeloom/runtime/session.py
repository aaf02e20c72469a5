"""Spark session configuration and helpers for running independent actions concurrently."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
BROADCAST_THRESHOLD = "spark.sql.autoBroadcastJoinThreshold"

SMALL_BROADCAST_BYTES = 1 << 20

SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # Iterative and streaming jobs repeat more distinct stages than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def get_session() -> SparkSession:
    """Get or create the session for the CLI. Master, memory and partition settings come from `spark-submit`."""
    return SparkSession.builder.appName("citeloom").config(map=SPARK_CONF).getOrCreate()


def get_task_count(spark: SparkSession) -> int:
    """Return the task count for stages where Spark cannot adapt the number of partitions to the data.

    Spark's default shuffle partition count suits a cluster but only adds overhead in local mode.
    """
    cores = spark.sparkContext.defaultParallelism
    if (
        spark.sparkContext.master.startswith("local")
        and spark.conf.get(SHUFFLE_PARTITIONS, None) is None
    ):
        return cores
    return max(cores, int(spark.conf.get(SHUFFLE_PARTITIONS)))


@contextmanager
def with_defaults(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply the settings that are not already set explicitly on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@contextmanager
def small_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the auto-broadcast threshold at `SMALL_BROADCAST_BYTES`, keeping any lower session value.

    Spark estimates a table by its compressed size, but the driver decompresses it to many times that and
    holds all of a plan's broadcasts at once. A job with many joins could otherwise exhaust driver memory.
    """
    configured_threshold = spark.conf.get(BROADCAST_THRESHOLD, None)
    effective_threshold = (
        spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    )
    if effective_threshold <= SMALL_BROADCAST_BYTES:
        yield
        return
    spark.conf.set(BROADCAST_THRESHOLD, SMALL_BROADCAST_BYTES)
    try:
        yield
    finally:
        if configured_threshold is None:
            spark.conf.unset(BROADCAST_THRESHOLD)
        else:
            spark.conf.set(BROADCAST_THRESHOLD, configured_threshold)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently so that straggler tasks do not leave the cluster idle."""
    inherit_job_group = inheritable_thread_target(spark)
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inherit_job_group(action))
            for action in actions
        ]
        return [future.result() for future in futures]
