"""An append-only Parquet ledger of completed chunks, in which entry order is significant."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeloom.runtime.ordering import with_row_number
from citeloom.runtime.scratch import materialize
from citeloom.sources.folders import read_listing
from citeloom.sources.tables import SCHEMAS, read_parquet_or_empty


class Ledger:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def lines(self) -> DataFrame:
        """Return the `seq` and `chunk_url` of every entry. A missing ledger is treated as empty."""
        return read_parquet_or_empty(self.spark, self.folder, SCHEMAS["chunk_ledger"])

    def last_seq(self) -> int:
        return self.lines().agg(F.expr("coalesce(max(seq), 0)")).first()[0]

    def unfinished(self, chunks: DataFrame) -> DataFrame:
        """Return the chunks whose `chunk_url` is not in the ledger."""
        return chunks.join(
            self.lines().select("chunk_url").distinct(), "chunk_url", "left_anti"
        )

    def next_lines(self, chunks: DataFrame, order_by: str = "chunk_url") -> DataFrame:
        """Build entries for the chunks, continuing from the last `seq`. The `order_by` column must be unique."""
        return with_row_number(chunks, order_by, "seq").selectExpr(
            f"seq + {self.last_seq()} AS seq", "chunk_url"
        )

    def append(self, entries: DataFrame) -> None:
        entries.write.mode("append").parquet(self.folder)

    def import_lines(self, entries: DataFrame) -> None:
        """Create a new ledger from existing entries without renumbering them."""
        entries.select("seq", "chunk_url").write.parquet(self.folder)

    def import_text(self, path: str) -> None:
        """Append entries from a text file with one URL per line, preserving their order."""
        lines = materialize(
            read_listing(self.spark, path, ordered=True).toDF("chunk_url", "line_no")
        )
        self.append(self.next_lines(lines.filter("chunk_url <> ''"), "line_no"))
