"""Corpus storage: five text tables, plus metadata tables for the jobs that update them.

Deleting a paper writes only a tombstone with its id. Rows older than the tombstone are filtered out on read,
so write cost scales with the size of the change, not of the corpus. `compact` applies the tombstones permanently.
"""

from collections.abc import Mapping
from functools import partial, reduce
from itertools import starmap

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeloom.operators.differences import remove_rows
from citeloom.runtime.narrowing import prefilter_by_keys
from citeloom.runtime.scratch import materialize
from citeloom.runtime.session import run_concurrently
from citeloom.runtime.skew import spread_join
from citeloom.sources.tables import CORPUS_COLUMNS, CORPUS_SCHEMAS
from citeloom.sources.versioned import Change, VersionedTables

# Maps each feed to its tables, and each table to its paper id column.
PAPER_ID_COLUMNS_BY_FEED = {
    "arxiv": {"arxiv_papers": "id", "arxiv_authors": "paper_id"},
    "inspire": {
        "inspire_papers": "id",
        "inspire_authors": "paper_id",
        "inspire_references": "id",
    },
}
PAPER_ID_COLUMN_BY_TABLE = (
    PAPER_ID_COLUMNS_BY_FEED["arxiv"] | PAPER_ID_COLUMNS_BY_FEED["inspire"]
)

# Each row group gets an adaptively sized Bloom filter on `id`. A batch may look up thousands of ids at once, and
# a single false positive forces the row group to be read, so the false positive rate must be very low.
_ID_BLOOM_FILTER_OPTIONS = {
    "parquet.bloom.filter.enabled#id": "true",
    "parquet.bloom.filter.fpp#id": "0.000001",
    "parquet.bloom.filter.adaptive.enabled": "true",
    "parquet.bloom.filter.candidates.number#id": "12",
    "parquet.bloom.filter.max.bytes": str(2 << 20),
}

_FEED_METADATA_SCHEMAS = {
    "removed": "id string",
    "set_aside": "page_id bigint, file_path string, pos int, identifier string, reason string, body string",
    "walks": "harvest_id bigint, state string, error_code string, n_added bigint",
    "steps": (
        "harvest_id bigint, step int, sent_token string, page_id bigint, state string, token string, "
        "error_code string, wait_seconds bigint"
    ),
    "waiting": "page_id bigint, entry string",
    "cursors": (
        "harvest_id bigint, set_spec string, from_day string, until_day string, step int, sent_token string, "
        "failure string"
    ),
}

_SCHEMAS = {
    **CORPUS_SCHEMAS,
    **{
        f"{feed}_{table}": schema
        for feed in PAPER_ID_COLUMNS_BY_FEED
        for table, schema in _FEED_METADATA_SCHEMAS.items()
    },
    "inspire_failed_fetches": "record_id string, http_status int, reason string",
    "inspire_merged": "id string, merged_into string",
}


class DuplicatePaperError(ValueError):
    """Raised when a papers table contains a duplicate id."""


class Corpus(VersionedTables):
    """A versioned corpus stored in a folder. An uninitialized corpus reads as five empty tables."""

    def __init__(self, spark: SparkSession, folder: str, version: int | None = None):
        super().__init__(spark, folder, _SCHEMAS, version)

    def require(self) -> "Corpus":
        """Return this corpus, or raise FileNotFoundError if it does not exist."""
        if not self.exists:
            raise FileNotFoundError(f"There is no corpus in {self.folder}.")
        return self

    def create(
        self,
        tables: Mapping[str, DataFrame],
        expected_rows: Mapping[str, int] | None = None,
    ) -> bool:
        """Create a corpus from the given tables. Omitted tables start empty.

        Returns False without making changes if the corpus already exists.
        """
        if unknown_tables := set(tables) - set(CORPUS_COLUMNS):
            raise ValueError(f"Not corpus tables: {sorted(unknown_tables)}")
        if self.exists:
            return False
        change = self.begin()
        writes = change.append_all(tables)
        papers = {
            name: self.read(name, [write], ())
            for name, write in writes.items()
            if name.endswith("_papers")
        }
        run_concurrently(
            self.spark,
            [partial(_validate_unique_ids, name, df) for name, df in papers.items()],
        )
        if expected_rows is not None and change.n_rows != expected_rows:
            raise ValueError(f"Expected {expected_rows} rows but read {change.n_rows}.")
        change.commit()
        return True

    def adopt(self, paths: Mapping[str, str]) -> bool:
        """Like `create`, but register existing Parquet tables without copying them. Paper ids must be unique."""
        if self.exists:
            return False
        change = self.begin()
        for table, path in paths.items():
            change.adopt(table, path)
        change.commit()
        return True

    def begin_feed(self, feed: str) -> Change:
        """Begin a transaction on one feed's tables. It may run concurrently with a transaction on the other feed."""
        return self.begin(
            table for table in self.schemas if table.startswith(f"{feed}_")
        )

    def write(self, table: str, df: DataFrame, folder: str) -> None:
        """Write a table. Papers are sorted by id within each file and get Bloom filters, so id lookups skip most files."""
        if table.endswith("_papers"):
            df.sortWithinPartitions("id").write.options(
                **_ID_BLOOM_FILTER_OPTIONS
            ).parquet(folder)
        else:
            super().write(table, df, folder)

    def edit(
        self,
        feed: str,
        deletes: Mapping[str, DataFrame],
        inserts: Mapping[str, DataFrame],
    ) -> dict[str, DataFrame]:
        """Return the rows to append to a feed's tables to remove all copies of `deletes` and add `inserts`.

        Rows can only be deleted by paper id, so every affected paper gets a tombstone, whether or not it
        is stored, and its remaining rows are rewritten. A row with a null paper id fails the job.
        """
        id_dfs = (
            df.select(PAPER_ID_COLUMN_BY_TABLE[table])
            for table, df in (*deletes.items(), *inserts.items())
        )
        non_null_id_expr = "coalesce(id, raise_error('A row without a paper id cannot be changed.')) AS id"
        affected_ids = materialize(
            reduce(DataFrame.union, id_dfs)
            .toDF("id")
            .distinct()
            .selectExpr(non_null_id_expr)
        )
        appends = {f"{feed}_removed": affected_ids}
        for table, id_column in PAPER_ID_COLUMNS_BY_FEED[feed].items():
            df = prefilter_by_keys(self.table(table), id_column, affected_ids)
            df = spread_join(
                df, affected_ids.toDF(id_column), id_column, "left_semi"
            ).select(*CORPUS_COLUMNS[table])
            df = remove_rows(df, deletes[table]) if table in deletes else df
            appends[table] = (
                df.union(inserts[table].select(df.columns)) if table in inserts else df
            )
        return appends

    def table(self, name: str) -> DataFrame:
        """Return the current rows of a table."""
        return self.current_rows(name).drop("version")

    def current_rows(self, name: str) -> DataFrame:
        """Return the current rows of a table, each with the `version` that wrote it."""
        df, feed = self.rows(name), name.partition("_")[0]
        id_column = PAPER_ID_COLUMNS_BY_FEED.get(feed, {}).get(name)
        if id_column is None or not self.n_writes(f"{feed}_removed"):
            return df
        return _apply_tombstones(
            df,
            self.rows(f"{feed}_removed").withColumnRenamed("id", id_column),
            [id_column],
        )

    def all_rows(self) -> DataFrame:
        """Return the union of the five tables' current rows as `feed`, paper `id`, `table_name` and `row_values`."""
        tables, tombstones = [], []
        for feed, id_columns in PAPER_ID_COLUMNS_BY_FEED.items():
            for table, id_column in id_columns.items():
                row_exprs = (
                    f"'{table}' AS table_name",
                    f"array({', '.join(CORPUS_COLUMNS[table])}) AS row_values",
                )
                tables.append(
                    self.rows(table).selectExpr(
                        f"'{feed}' AS feed", f"{id_column} AS id", *row_exprs, "version"
                    )
                )
            if self.n_writes(f"{feed}_removed"):
                tombstones.append(
                    self.rows(f"{feed}_removed").selectExpr(f"'{feed}' AS feed", "*")
                )
        df = reduce(DataFrame.union, tables)
        return (
            _apply_tombstones(df, reduce(DataFrame.union, tombstones), ["feed", "id"])
            if tombstones
            else df
        ).drop("version")

    def ids_written_beyond(self, other: "Corpus") -> DataFrame:
        """Return the paper `id` of every row and tombstone in files referenced by this corpus but not by `other`."""

        def read_unshared_ids(table: str, id_column: str) -> DataFrame:
            location = self.location(table)
            other_location = other.location(table)
            shared = (
                {*other_location["writes"], *other_location["folds"]}
                if other.folder == self.folder
                else set()
            )
            writes, folds = (
                [name for name in location[kind] if name not in shared]
                for kind in ("writes", "folds")
            )
            adopted = (
                None
                if location["adopted"] == other_location["adopted"]
                else location["adopted"]
            )
            return self.read(table, writes, folds, adopted).selectExpr(
                f"{id_column} AS id"
            )

        id_columns = PAPER_ID_COLUMN_BY_TABLE | {
            f"{feed}_removed": "id" for feed in PAPER_ID_COLUMNS_BY_FEED
        }
        return reduce(DataFrame.union, starmap(read_unshared_ids, id_columns.items()))

    def register_views(self) -> None:
        """Register the current snapshot of each of the five tables as a temporary view with the same name."""
        for name in CORPUS_COLUMNS:
            self.table(name).createOrReplaceTempView(name)

    def overview(self, feed: str, since: int = 0) -> DataFrame:
        """Return a feed's papers with their row counts in each child table (`n_authors`, ...).

        `added` is true if the paper's row was written after version `since`.
        """
        papers = self.current_rows(f"{feed}_papers")
        count_exprs = []
        for table, id_column in PAPER_ID_COLUMNS_BY_FEED[feed].items():
            if table != f"{feed}_papers":
                count_column = f"n_{table.removeprefix(f'{feed}_')}"
                counts_per_paper = (
                    self.table(table)
                    .groupBy(id_column)
                    .count()
                    .toDF("id", count_column)
                )
                papers = papers.join(counts_per_paper, "id", "left")
                count_exprs.append(f"coalesce({count_column}, 0) AS {count_column}")
        return papers.selectExpr(
            *CORPUS_COLUMNS[f"{feed}_papers"],
            *count_exprs,
            f"version > {since} AS added",
        )

    def compact(self) -> None:
        """Rewrite the five tables without deleted rows, sorted by paper id so that lookups can skip files."""
        tables = {
            table: self.table(table).orderBy(
                id_column, F.xxhash64(*CORPUS_COLUMNS[table])
            )
            for table, id_column in PAPER_ID_COLUMN_BY_TABLE.items()
        }
        change = self.begin()
        change.clear(*tables, *(f"{feed}_removed" for feed in PAPER_ID_COLUMNS_BY_FEED))
        change.append_all(tables)
        change.commit()


def _apply_tombstones(
    df: DataFrame, tombstones: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Filter out rows whose `version` is older than their paper's latest tombstone."""
    latest_tombstones = tombstones.groupBy(join_keys).agg(
        F.max("version").alias("removed")
    )
    return (
        spread_join(df, latest_tombstones, join_keys, "left")
        .filter("removed IS NULL OR removed <= version")
        .select(df.columns)
    )


def _validate_unique_ids(table: str, papers: DataFrame) -> None:
    duplicate_id = (
        papers.groupBy("id").count().filter("count > 1").agg(F.min("id")).first()[0]
    )
    if duplicate_id is not None:
        raise DuplicatePaperError(
            f"{table} holds the id {duplicate_id!r} more than once."
        )
