from collections import Counter
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from citeloom.runtime.scratch import CHECKPOINT_DIR
from citeloom.runtime.skew import ROWS_PER_SALT_BUCKET

MOUNTED_URI = "viewfs://cluster/shared"


def create_local_session(checkpoint_dir: Path) -> SparkSession:
    settings = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.ui.retainedJobs": "5000",
        "spark.ui.retainedStages": "10000",
        "spark.driver.memory": "8g",
        # The tests are too short for the optimizing JIT compiler (C2) to be worth its overhead.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "2",
        "spark.sql.codegen.cache.maxEntries": "5000",
        CHECKPOINT_DIR: str(checkpoint_dir),
    }
    spark = SparkSession.builder.master("local[*]").config(map=settings).getOrCreate()
    spark.sparkContext.setLogLevel("OFF")
    return spark


def create_no_broadcast_session(
    spark: SparkSession, adaptive: bool = False
) -> SparkSession:
    """Create a session that exercises large-table code paths: no auto broadcast joins, and nearly every key salted."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", adaptive)
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set(ROWS_PER_SALT_BUCKET, "3")
    return session


def create_session_with_mount_table(spark: SparkSession, folder: Path) -> SparkSession:
    """Create a session that resolves `MOUNTED_URI` to `folder` through a session-scoped ViewFs mount table."""
    session = spark.newSession()
    session.conf.set("fs.viewfs.mounttable.cluster.link./shared", folder.as_uri())
    session.conf.set("fs.viewfs.impl.disable.cache", "true")
    return session


def frozen(value):
    """Convert a value to a hashable form, rounding floats to ignore small precision differences."""
    if isinstance(value, dict):
        return tuple(map(frozen, value.values()))
    if isinstance(value, list | tuple):
        return tuple(map(frozen, value))
    return round(value + 1e-10, 7) if isinstance(value, float) else value


def to_multiset(rows) -> Counter:
    """Convert the rows of a DataFrame or list to a multiset of tuples."""
    return Counter(map(frozen, rows.collect() if isinstance(rows, DataFrame) else rows))


def assert_same_rows(actual, expected) -> None:
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    unexpected = list(actual - expected)
    missing = list(expected - actual)
    assert (
        not unexpected and not missing
    ), f"{len(unexpected)} surplus: {unexpected[:3]}; {len(missing)} missing: {missing[:3]}"
