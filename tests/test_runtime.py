"""Check scratch storage, atomic writes, skew handling and global ordering."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from citeloom.runtime import ordering, scratch, skew, storage
from citeloom.runtime.session import (
    BROADCAST_THRESHOLD,
    small_broadcasts,
    with_defaults,
)
from citeloom.sources.versioned import VersionedTables
from tests.support import builders as b
from tests.support.sessions import (
    MOUNTED_URI,
    assert_same_rows,
    create_session_with_mount_table,
    create_no_broadcast_session,
)


def create_skewed_df(spark, n_rows=60):
    """Return a DataFrame in which a third of the rows share one hot key and another third have a null key."""
    return spark.range(0, n_rows, 1, 6).selectExpr(
        "id AS n", "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id) END AS key"
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR):
        scratch.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
    configured_session = SimpleNamespace(
        conf={scratch.CHECKPOINT_DIR: "hdfs://cluster/shared/"}, sparkContext=context
    )
    assert scratch.new_scratch_folder(configured_session, "table").startswith(
        "hdfs://cluster/shared/table-"
    )


def test_defaults_do_not_override_session_config_and_are_unset_on_exit(spark):
    session = spark.newSession()
    session.conf.set("chosen", "own")
    with with_defaults(session, {"chosen": "default", "unchosen": "default"}):
        assert (session.conf.get("chosen"), session.conf.get("unchosen")) == (
            "own",
            "default",
        )
    assert (session.conf.get("chosen"), session.conf.get("unchosen", None)) == (
        "own",
        None,
    )


def test_scope_removes_only_its_own_tables(spark):
    outer_df = scratch.materialize(spark.range(2))
    with scratch.scope(spark):
        (scoped_file,) = scratch.materialize(spark.range(0, 2, 1, 1)).inputFiles()
        assert storage.exists(scoped_file)
    assert not storage.exists(scoped_file) and outer_df.count() == 2


def test_tidy_removes_intermediate_tables_not_read_by_result(spark):
    input_df = scratch.materialize(spark.range(3))
    intermediate_files = []

    @scratch.tidy
    def run_job():
        intermediate_df = scratch.materialize(input_df.filter("id > 0"))
        intermediate_files.extend(intermediate_df.inputFiles())
        return scratch.materialize(intermediate_df.filter("id > 1")).union(
            spark.range(1)
        )

    assert_same_rows(run_job(), [(2,), (0,)])
    assert (
        intermediate_files
        and not any(map(storage.exists, intermediate_files))
        and input_df.count() == 3
    )


def test_is_small_is_false_after_explode(spark):
    df = scratch.materialize(spark.range(3))
    assert skew.is_small(df) and not skew.is_small(
        df.selectExpr("explode(sequence(1, 1000000))")
    )


def test_failed_write_preserves_original_and_removes_staging_file(tmp_path):
    (tmp_path / "file").write_bytes(b"old")
    target = f"file:{tmp_path}/file"
    staging_dir = f"file:{tmp_path}/drafts"
    with pytest.raises(KeyboardInterrupt), storage.whole_file(
        target, staging_dir
    ) as writer:
        writer.write(b"half")
        raise KeyboardInterrupt
    assert b.read_folder_files(tmp_path) == {"file": b"old"}


@pytest.mark.parametrize(("n_failures", "written"), [(2, {"file": b"new"}), (3, {})])
def test_write_is_attempted_up_to_three_times(
    tmp_path, monkeypatch, n_failures, written
):
    failures = [OSError("busy")] * n_failures
    original_whole_file = storage.whole_file

    def flaky_whole_file(uri, staging):
        if failures and str(tmp_path) in uri:
            raise failures.pop()
        return original_whole_file(uri, staging)

    monkeypatch.setattr(storage, "whole_file", flaky_whole_file)
    try:
        storage.write_bytes(f"file:{tmp_path}/file", b"new", f"file:{tmp_path}/drafts")
    except OSError:
        assert not written
    assert b.read_folder_files(tmp_path) == written


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spread_spark, how):
    df = create_skewed_df(spread_spark)
    lookup = b.create_df(
        spread_spark,
        "key string, value int",
        [("hot", 1), ("hot", 2), ("1", 3), (None, 4)],
    )
    assert_same_rows(
        skew.spread_join(df, lookup, "key", how), df.join(lookup, "key", how)
    )


def test_hot_and_null_keys_are_distributed_across_salt_buckets(spread_spark):
    salted = skew.salt_hot_keys(create_skewed_df(spread_spark, 600), "key")
    assert salted.rows.groupBy(salted.key).count().agg(F.max("count")).first()[0] <= 12


def test_salting_does_not_limit_number_of_hot_keys(spread_spark):
    df = spread_spark.range(0, 800_000, 1, 4).selectExpr("id AS n", "id DIV 4 AS key")
    assert skew.salt_hot_keys(df, "key").hot_keys.count() == 200_000


def test_two_sided_salted_join_returns_each_match_once(spread_spark):
    left = create_skewed_df(spread_spark)
    right = create_skewed_df(spread_spark, 30).withColumnRenamed("n", "m")
    assert_same_rows(
        skew.two_sided_salted_join(left, right, "key"), left.join(right, "key")
    )


def test_aqe_splits_skew_between_aggregates_for_spread_join_but_not_plain_join(spark):
    session = create_no_broadcast_session(spark, adaptive=True)
    session.conf.set("spark.sql.shuffle.partitions", "24")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    df = create_skewed_df(session, 90_000)

    def uses_skew_join(join_fn) -> bool:
        totals = (
            join_fn(df, df.groupBy("key").count(), "key")
            .groupBy("key")
            .agg(F.expr("sum(n * count) AS total"))
        )
        result = totals.agg(F.max("total"))
        result.collect()
        return "skew=true" in result._jdf.queryExecution().executedPlan().toString()

    assert uses_skew_join(skew.spread_join) and not uses_skew_join(
        lambda left, right, on: left.join(right, on)
    )


def test_row_number_and_lag_match_global_window_across_partitions(spread_spark):
    df = spread_spark.range(50).selectExpr(
        "id * id - 7 AS seq", "IF(id % 9 = 0, NULL, id) AS value"
    )
    actual = ordering.with_lag(
        ordering.with_row_number(df, "seq", "nth"), "seq", "value", "before"
    )
    assert_same_rows(
        actual,
        df.selectExpr(
            "*", "row_number() OVER (ORDER BY seq)", "lag(value) OVER (ORDER BY seq)"
        ),
    )


def test_versioned_tables_work_on_file_system_configured_only_in_spark(spark, tmp_path):
    session = create_session_with_mount_table(spark, tmp_path)
    schemas = {"numbers": "id bigint"}
    for version in range(1, 12):
        transaction = VersionedTables(session, f"{MOUNTED_URI}/tables", schemas).begin()
        if version == 5:
            transaction.append("numbers", session.range(2))
        transaction.commit()
    tables = VersionedTables(session, f"{MOUNTED_URI}/tables", schemas)
    assert tables.version == 11
    assert_same_rows(tables.rows("numbers"), [(0, 5), (1, 5)])


def test_small_broadcasts_excludes_multi_megabyte_table(spark, tmp_path):
    session = spark.newSession()
    session.range(300_000).selectExpr("xxhash64(id) AS key").write.parquet(
        str(tmp_path / "keys")
    )

    def is_broadcast() -> bool:
        keys = session.read.parquet(str(tmp_path / "keys"))
        return (
            "Broadcast"
            in keys.join(keys, "key")._jdf.queryExecution().executedPlan().toString()
        )

    for threshold in (None, "20m", "-1"):
        if threshold:
            session.conf.set(BROADCAST_THRESHOLD, threshold)
        with small_broadcasts(session):
            assert not is_broadcast()
        assert session.conf.get(
            BROADCAST_THRESHOLD, None
        ) == threshold and is_broadcast() == (threshold != "-1")
