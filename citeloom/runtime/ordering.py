"""Row numbers and lag over a global ordering, without a single-partition sort.

Rows are range-partitioned and a window is evaluated within each partition. A summary table with one
row per shuffle partition supplies the offset or last value from the preceding partitions.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeloom.runtime.scratch import materialize


def _range_partition(df: DataFrame, order_col: str) -> DataFrame:
    return materialize(
        df.repartitionByRange(order_col).withColumn("_range", F.spark_partition_id())
    )


def with_row_number(df: DataFrame, order_col: str, output_col: str) -> DataFrame:
    """Add `output_col` with the 1-based row number, ordered by `order_col`, which must be unique."""
    partitioned = _range_partition(df, order_col)
    offsets = (
        partitioned.groupBy("_range")
        .count()
        .selectExpr("_range", "sum(count) OVER (ORDER BY _range) - count AS _offset")
    )
    row_number_expr = f"_offset + row_number() OVER (PARTITION BY _range ORDER BY {order_col}) AS {output_col}"
    return partitioned.join(F.broadcast(offsets), "_range").selectExpr(
        *df.columns, row_number_expr
    )


def with_lag(
    df: DataFrame, order_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Add `output_col` with the previous row's `value_col`, ordered by `order_col`, which must be unique."""
    partitioned = _range_partition(df, order_col)
    boundary_values = (
        partitioned.groupBy("_range")
        .agg(F.max_by(value_col, order_col).alias("_last"))
        .selectExpr("_range", "lag(_last) OVER (ORDER BY _range) AS _carried")
    )
    lag_expr = f"lag({value_col}, 1, _carried) OVER (PARTITION BY _range ORDER BY {order_col}) AS {output_col}"
    return partitioned.join(F.broadcast(boundary_values), "_range").selectExpr(
        *df.columns, lag_expr
    )


def top_n_per_group(df: DataFrame, group_by: str, order_by: str, n: int) -> DataFrame:
    """Return the top `n` rows per group by the SQL ordering `order_by`, with their 1-based rank in `place`.

    Spark plans this pattern with a window group limit before the shuffle, so each task emits at most
    `n` rows per group, regardless of group size.
    """
    rank_expr = (
        f"row_number() OVER (PARTITION BY {group_by} ORDER BY {order_by}) AS place"
    )
    return df.selectExpr("*", rank_expr).filter(f"place <= {n}")
