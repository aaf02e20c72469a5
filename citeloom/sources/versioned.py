"""Versioned Parquet tables in one folder, with atomic multi-table commits.

    <folder>/<table>/version=<n>/write=<random>/*.parquet    immutable data files
    <folder>/versions/<n>.json                               manifest of the data folders in version n

A transaction writes its data first and its manifest last. Readers use the latest manifest, so a job
that fails midway leaves no partial results visible. Only one application may write to a folder at a
time; its jobs may modify different tables concurrently.

To keep many small commits from leaving many folders to read, a table's recent writes are periodically
compacted into a single folder (a "fold"), which stores each row's version as a column.
"""

import json
from collections.abc import Iterable, Mapping
from copy import deepcopy
from functools import partial, reduce
from threading import Lock
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeloom.runtime.paths import SharedPath
from citeloom.runtime.scratch import observe_metrics
from citeloom.runtime.session import run_concurrently
from citeloom.sources.tables import empty_table

WRITES_BEFORE_FOLDING = 16

_COMMIT_LOCK = Lock()


class ConcurrentModificationError(RuntimeError):
    """Raised when another job modified a table after this job read it."""


class VersionedTables:
    """A snapshot of a folder's tables at the given `version`, or at the latest version by default."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schemas: Mapping[str, str],
        version: int | None = None,
    ):
        self.spark = spark
        self.folder = SharedPath(spark, folder).uri
        self.schemas = schemas
        self.version = self.newest_version() if version is None else version
        self.contents: dict[str, dict[str, Any]] = {"tables": {}, "notes": {}}
        if self.version:
            self.contents = json.loads(self.version_file(self.version).read_text())

    def version_file(self, version: int) -> SharedPath:
        return SharedPath(self.spark, f"{self.folder}/versions/{version:010d}.json")

    def newest_version(self, known_version: int = 0) -> int:
        """Find the latest version by exponential search. Versions are consecutive, so no listing is needed."""
        step = 1
        while step:
            if self.version_file(known_version + step).exists():
                known_version = known_version + step
                step = step * 2
            else:
                step //= 2
        return known_version

    @property
    def exists(self) -> bool:
        return self.version > 0

    @property
    def notes(self) -> Mapping[str, Any]:
        """Small metadata values that jobs commit along with their data, such as progress markers."""
        return self.contents["notes"]

    def location(self, table: str) -> dict[str, Any]:
        """Return the table's manifest entry: its `adopted` path, `writes`, and `folds` with their write counts."""
        return {"adopted": None, "writes": [], "folds": {}} | self.contents[
            "tables"
        ].get(table, {})

    def n_writes(self, table: str) -> int:
        """Return the number of data folders in the table, or 0 if it is empty."""
        location = self.location(table)
        return (
            len(location["writes"]) + len(location["folds"]) + bool(location["adopted"])
        )

    def rows(self, table: str) -> DataFrame:
        """Return the table's rows, each with the `version` that wrote it. Adopted rows have version 0."""
        return self.read(table, **self.location(table))

    def read(
        self,
        table: str,
        writes: list[str],
        folds: Iterable[str],
        adopted: str | None = None,
    ) -> DataFrame:
        """Read the given data folders of a table."""
        schema = self.schemas[table]
        base_path = f"{self.folder}/{table}"
        dfs = []
        if adopted:
            dfs.append(
                self.spark.read.schema(schema)
                .parquet(adopted)
                .selectExpr("*", "0L AS version")
            )
        if folds:
            reader = self.spark.read.schema(f"{schema}, version bigint")
            dfs.append(reader.parquet(*(f"{base_path}/{fold}" for fold in folds)))
        if writes:
            reader = self.spark.read.schema(
                f"{schema}, version bigint, write string"
            ).option("basePath", base_path)
            dfs.append(
                reader.parquet(*(f"{base_path}/{write}" for write in writes)).drop(
                    "write"
                )
            )
        return (
            reduce(DataFrame.union, dfs)
            if dfs
            else empty_table(self.spark, f"{schema}, version bigint")
        )

    def write(self, table: str, rows: DataFrame, folder: str) -> None:
        rows.write.parquet(folder)

    def unused_folders(self) -> DataFrame:
        """Return each data `folder` that this version does not reference, with its size in bytes.

        These are safe to delete once no job is running and older versions are no longer needed.
        """
        locations = {table: self.location(table) for table in self.schemas}
        referenced = [
            f"{table}/{name}"
            for table, entry in locations.items()
            for name in (*entry["writes"], *entry["folds"])
        ]
        files = self.spark.read.load(
            self.folder,
            "binaryFile",
            recursiveFileLookup=True,
            pathGlobFilter="*.parquet",
        )
        folder_col = F.regexp_substr(
            "path", F.lit("[^/]+/version=[0-9]+/write=[0-9a-f]+")
        ).alias("folder")
        return (
            files.groupBy(folder_col)
            .agg(F.expr("sum(length) AS n_bytes"))
            .filter(~F.col("folder").isin(referenced))
        )

    def begin(self, tables: Iterable[str] | None = None) -> "Change":
        """Begin a transaction that reads and writes the given tables, or all tables by default."""
        return Change(self, self.schemas if tables is None else tables)


class Change:
    """A transaction that stages the next version. Its writes are not visible until `commit`."""

    def __init__(self, tables: VersionedTables, table_names: Iterable[str]):
        self.folder = tables.folder
        self._tables = tables
        self._version = tables.version + 1
        self._before = {name: tables.location(name) for name in table_names}
        self._after = deepcopy(self._before)
        self.n_rows: dict[str, int] = {}

    def append(self, table: str, rows: DataFrame) -> str:
        """Cast `rows` to the table's schema, append them, and return the relative path of the write."""
        fields = (
            column.split(" ", 1) for column in self._tables.schemas[table].split(", ")
        )
        rows = rows.selectExpr(
            *(f"CAST({name} AS {data_type}) AS {name}" for name, data_type in fields)
        )
        rows, observation = observe_metrics(rows, n="count(*)")
        write_path = self._new_write()
        self._tables.write(table, rows, f"{self.folder}/{table}/{write_path}")
        n_written = observation.get["n"]
        self.n_rows[table] = self.n_rows.get(table, 0) + n_written
        if n_written:
            self._after[table]["writes"].append(write_path)
        if len(self._after[table]["writes"]) >= WRITES_BEFORE_FOLDING:
            self._fold(table)
        return write_path

    def _new_write(self) -> str:
        return f"version={self._version}/write={uuid4().hex}"

    def _fold(self, table: str) -> None:
        """Compact the writes and any folds no larger than the running result, limiting write amplification."""
        writes = self._after[table]["writes"]
        folds = self._after[table]["folds"]
        merged_folds, n_writes = [], len(writes)
        for fold in sorted(folds, key=folds.get):
            if folds[fold] <= n_writes:
                merged_folds.append(fold)
                n_writes += folds.pop(fold)
        fold = self._new_write()
        self._tables.write(
            table,
            self._tables.read(table, writes, merged_folds),
            f"{self.folder}/{table}/{fold}",
        )
        self._after[table].update(writes=[], folds=folds | {fold: n_writes})

    def append_all(self, tables: Mapping[str, DataFrame]) -> dict[str, str]:
        """Append to several tables concurrently."""
        append_tasks = [partial(self.append, table, df) for table, df in tables.items()]
        return dict(zip(tables, run_concurrently(self._tables.spark, append_tasks)))

    def adopt(self, table: str, path: str) -> None:
        """Register existing Parquet files as the table's oldest rows. They are never copied or modified."""
        self._after[table]["adopted"] = SharedPath(self._tables.spark, path).uri

    def clear(self, *tables: str) -> None:
        """Truncate the tables in the new version. Older versions keep their rows."""
        for table in tables:
            self._after[table].update(adopted=None, writes=[], folds={})

    def commit(self, notes: Mapping[str, Any] | None = None) -> None:
        """Atomically publish the staged writes and the metadata updates in `notes`."""
        snapshot = self._tables
        with _COMMIT_LOCK:
            latest = VersionedTables(
                snapshot.spark,
                self.folder,
                snapshot.schemas,
                snapshot.newest_version(snapshot.version),
            )
            if conflicts := [
                name
                for name, location in self._before.items()
                if latest.location(name) != location
            ]:
                raise ConcurrentModificationError(
                    f"Another job has changed {', '.join(conflicts)} in {self.folder}."
                )
            manifest = {
                "tables": latest.contents["tables"] | self._after,
                "notes": {**latest.notes, **(notes or {})},
            }
            snapshot.version_file(latest.version + 1).write_new(json.dumps(manifest))
            snapshot.version, snapshot.contents = latest.version + 1, manifest
