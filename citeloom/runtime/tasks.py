"""Helpers for running custom I/O inside Spark tasks. Rows are transferred in Arrow batches."""

from collections.abc import Callable, Iterable, Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from citeloom.runtime.storage import set_access
from citeloom.runtime.stores import Access

ROWS_PER_BATCH = 2_000


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[dict]], Iterable[dict]],
    schema: str,
    rows_per_batch: int = ROWS_PER_BATCH,
) -> DataFrame:
    """Apply `func` to each partition and return the rows it yields. Omitted columns are null.

    Files that `func` opens through `storage` use the session's access settings.
    """
    access = Access.of(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        set_access(access)
        for results in batched(
            func(row for batch in batches for row in batch.to_pylist()), rows_per_batch
        ):
            yield pa.RecordBatch.from_pylist(list(results), arrow_schema)

    return df.mapInArrow(process_batches, spark_schema)


def foreach_partition(df: DataFrame, func: Callable[[Iterator[dict]], None]) -> None:
    """Eagerly run `func` on each partition. Tasks may be retried, so `func` must be idempotent."""

    def process_partition(partition: Iterator[dict]) -> Iterable[dict]:
        func(partition)
        return ()

    map_partitions(df, process_partition, "unused int").write.format("noop").mode(
        "append"
    ).save()
