"""Data skew handling: keep tasks balanced when one key accounts for a large share of the rows.

Use `spread_join` for a one-off join, `salt_hot_keys` for repeated joins against the same rows,
and `two_sided_salted_join` when a key can be hot on both sides.
"""

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeloom.runtime.scratch import materialize_counting
from citeloom.runtime.session import get_task_count

# A key is considered hot if its row count exceeds this setting.
ROWS_PER_SALT_BUCKET = "spark.citeloom.rowsPerSlice"
DEFAULT_ROWS_PER_SALT_BUCKET = 250_000

# In a many-to-many join each task outputs the cross product of two salt buckets, so buckets are much smaller.
ROWS_PER_TILE_SIDE = 1_000

SMALL_SCAN_BYTES_PER_CORE = 16 << 20

_AQE_SKEW_JOIN_CONFIGS = (
    "spark.sql.adaptive.enabled",
    "spark.sql.adaptive.skewJoin.enabled",
)


def get_input_bytes(rows: DataFrame) -> int:
    """Return the total stored size of the tables that a DataFrame reads."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(i).computeStats().sizeInBytes()))
        for i in range(leaves.size())
    )


def is_small(rows: DataFrame) -> bool:
    """Return whether the DataFrame's inputs fit within the broadcast threshold and its plan has no explode."""
    sql_conf = rows.sparkSession._jsparkSession.sessionState().conf()
    if get_input_bytes(rows) > sql_conf.autoBroadcastJoinThreshold():
        return False
    return not re.search(
        r"(?m)^[ :+-]*Generate ", rows._jdf.queryExecution().analyzed().treeString()
    )


def ensure_parallelism(rows: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition a scan with few input splits across all cores before expensive per-row work.

    A large input already has enough splits and is not shuffled.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    if rows.isStreaming or get_input_bytes(rows) > cores * SMALL_SCAN_BYTES_PER_CORE:
        return rows
    return rows.repartition(cores, *partition_cols)


def repartition_across_tasks(rows: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition rows that are small but expensive to process, such as file names, across all tasks.

    The partition count is explicit because adaptive query execution (AQE) would otherwise coalesce by size.
    """
    return rows.repartition(get_task_count(rows.sparkSession), *partition_cols)


@dataclass(frozen=True)
class SlicedRows:
    """One side of an equi-join, with each hot key's rows split across salt buckets. See `salt_hot_keys`."""

    rows: DataFrame
    on: list[str]
    hot_keys: DataFrame | None = None
    slice_column: str = "_slice"

    @property
    def key(self) -> list[str]:
        return self.on if self.hot_keys is None else [*self.on, self.slice_column]

    def to_every_slice(self, other: DataFrame) -> DataFrame:
        """Return the other side of the join with its hot-key rows replicated once per salt bucket."""
        if self.hot_keys is None:
            return other
        exploded_salt = F.expr(
            f"explode(sequence(0, _slices - 1)) AS {self.slice_column}"
        )
        return _with_salt_count(other, self.on, self.hot_keys).select(
            *other.columns, exploded_salt
        )

    def join(self, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Join with `lookup` on the salted key. Supports inner, left, semi and anti joins."""
        return self.rows.join(self.to_every_slice(lookup), self.key, how).drop(
            self.slice_column
        )

    @contextmanager
    def pinned(self) -> Iterator["SlicedRows"]:
        """Cache a large DataFrame partitioned and sorted by the join key, so repeated joins do not reshuffle it."""
        if is_small(self.rows):
            yield self
            return
        cached = (
            self.rows.repartition(*self.key).sortWithinPartitions(*self.key).persist()
        )
        try:
            # The planner only sees the cache's partitioning once the cache is populated.
            cached.count()
            yield replace(self, rows=cached)
        finally:
            cached.unpersist()


def salt_hot_keys(
    rows: DataFrame,
    on: str | Sequence[str],
    max_bucket_rows: int | None = None,
    salt_col: str = "_slice",
) -> SlicedRows:
    """Detect hot keys in one pre-aggregated pass over the key columns and salt their rows.

    The salt is a hash of the row's values, so it is deterministic across task retries. Identical rows
    land in the same bucket, so aggregate or deduplicate them first.
    """
    on = _as_column_list(on)
    if is_small(rows):
        return SlicedRows(rows, on)
    configured_limit = int(
        rows.sparkSession.conf.get(
            ROWS_PER_SALT_BUCKET, str(DEFAULT_ROWS_PER_SALT_BUCKET)
        )
    )
    hot_keys, n_hot_keys = materialize_counting(
        rows.groupBy(F.xxhash64(*on).alias("_key"))
        .agg(
            F.expr(
                f"CAST(ceil(count(*) / {min(max_bucket_rows or configured_limit, configured_limit)}) AS int) AS _slices"
            )
        )
        .filter("_slices > 1")
    )
    if not n_hot_keys:
        return SlicedRows(rows, on)
    salt = (
        F.pmod(F.xxhash64(*rows.columns), F.col("_slices")).cast("int").alias(salt_col)
    )
    return SlicedRows(
        _with_salt_count(rows, on, hot_keys).select(*rows.columns, salt),
        on,
        hot_keys,
        salt_col,
    )


def spread_join(
    rows: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner, left, semi or anti join that splits hot keys in `rows`, including null, across tasks.

    AQE splits a skewed partition only if both sides come directly from a shuffle and no downstream
    operator relies on their partitioning. An aggregation on the same key, before or after the join,
    silently disables the optimization. Adding the key's hash to the join key gives the join its own
    shuffles, so the optimization always applies, and a small lookup is still broadcast. If AQE skew
    handling is disabled, the hot keys are salted instead.

    The join key must have the same type on both sides.
    """
    on = _as_column_list(on)
    if any(
        rows.sparkSession.conf.get(setting).lower() != "true"
        for setting in _AQE_SKEW_JOIN_CONFIGS
    ):
        return (
            rows.join(lookup, on, how)
            if is_small(lookup)
            else salt_hot_keys(rows, on).join(lookup, how)
        )
    rows, lookup = (
        side.selectExpr("*", f"hash({', '.join(on)}) AS _key_hash")
        for side in (rows, lookup)
    )
    return rows.join(lookup, [*on, "_key_hash"], how).drop("_key_hash")


def two_sided_salted_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str]
) -> DataFrame:
    """Run an inner join where a key may be hot on both sides, partitioning its matches by pair of salt buckets."""
    if is_small(right):
        # Spark may broadcast either side, so repartition both to keep the streamed side evenly distributed.
        return repartition_across_tasks(left, *left.columns).join(
            repartition_across_tasks(right, *right.columns), _as_column_list(on)
        )
    salted_right = salt_hot_keys(right, on, ROWS_PER_TILE_SIDE, "_column")
    salted_left = salt_hot_keys(left, on, ROWS_PER_TILE_SIDE, "_row")
    join_keys = list(dict.fromkeys(salted_left.key + salted_right.key))
    left = salted_right.to_every_slice(salted_left.rows)
    right = salted_left.to_every_slice(salted_right.rows)
    return (
        repartition_across_tasks(left, *join_keys)
        .join(repartition_across_tasks(right, *join_keys), join_keys)
        .drop("_row", "_column")
    )


def _as_column_list(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


def _with_salt_count(rows: DataFrame, on: list[str], hot_keys: DataFrame) -> DataFrame:
    """Add each key's salt bucket count. `hot_keys` is materialized, so Spark broadcasts it when it is small."""
    return (
        rows.withColumn("_key", F.xxhash64(*on))
        .join(hot_keys, "_key", "left")
        .fillna({"_slices": 1})
    )
