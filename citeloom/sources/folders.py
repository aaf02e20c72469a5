"""Distributed listing, reading and writing of plain files and text lists."""

from collections import deque
from collections.abc import Callable, Iterator
from contextlib import suppress
from functools import partial, reduce
from math import inf

from pyspark.sql import DataFrame, SparkSession

from citeloom.functions.filenames import safe_relative_path
from citeloom.functions.text import sql_literal
from citeloom.runtime import storage
from citeloom.runtime.paths import SharedPath
from citeloom.runtime.scratch import materialize_counting
from citeloom.runtime.skew import repartition_across_tasks, ensure_parallelism
from citeloom.runtime.tasks import foreach_partition, map_partitions

# Per-task listing budget, after which subfolders and files are deferred. Each folder listed costs ENTRIES_PER_FOLDER.
ENTRIES_PER_TASK = 20_000
ENTRIES_PER_FOLDER = 40

_ENTRY_SCHEMA = (
    "file_path string, n_bytes bigint, modified timestamp_ntz, is_folder boolean"
)


def list_folders(folders: DataFrame, root: str) -> DataFrame:
    """List the direct children of each folder in `file_path` (relative to `root`), including hidden files.

    Returns `file_path`, `is_folder` and, for files, `n_bytes` and `modified` (UTC). Missing folders are skipped.
    """
    root = SharedPath(folders.sparkSession, root).uri
    return _listed(
        folders.selectExpr("file_path", "true AS is_folder"),
        root,
        enter_until=0,
        measure_until=inf,
    )


def list_paths(spark: SparkSession, root: str) -> DataFrame:
    """Recursively list the `file_path` of every file under `root`, without per-file metadata requests.

    Each task lists its part of the tree incrementally and defers the subfolders that exceed its budget,
    which are then redistributed across all tasks. Spark's built-in file sources would collect the listing
    on the driver and skip names that start with a dot.
    """
    return _list_recursively(spark, root, "is_folder", measure_until=0).select(
        "file_path"
    )


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Like `list_paths`, but also return `n_bytes` and `modified` (UTC).

    If this metadata requires a request per file, the files of a large flat folder are also redistributed across tasks.
    """
    return _list_recursively(
        spark, root, "is_folder OR n_bytes IS NULL", ENTRIES_PER_TASK
    ).drop("is_folder")


def _list_recursively(
    spark: SparkSession, root: str, is_open: str, measure_until: int
) -> DataFrame:
    """List the entries under `root` in rounds. Entries matching the SQL predicate `is_open` go to the next round."""
    root_path = SharedPath(spark, root)
    if not root_path.exists():
        raise FileNotFoundError(root)
    entries = spark.sql("SELECT '' AS file_path, true AS is_folder")
    n_pending = 1
    listings = []
    while n_pending:
        listing, n_pending = materialize_counting(
            _listed(entries, root_path.uri, ENTRIES_PER_TASK, measure_until), is_open
        )
        entries = repartition_across_tasks(listing.filter(is_open), "file_path")
        listings.append(listing)
    return reduce(DataFrame.union, listings).filter(f"NOT ({is_open})")


def _listed(
    entries: DataFrame, root: str, enter_until: float, measure_until: float
) -> DataFrame:
    """Stat the given files and list the given folders. Files that no longer exist are skipped.

    A task recurses into the subfolders it finds until its entry count reaches `enter_until`, and stats
    the files it finds until the count reaches `measure_until`.
    """

    def stat_file(file: dict) -> Iterator[dict]:
        uri = f"{root}/{file['file_path']}"
        with suppress(FileNotFoundError):
            yield file | storage.store_of(uri).measure(uri)

    def list_partition(rows: Iterator[dict]) -> Iterator[dict]:
        subfolders, budget_used = deque(), 0
        while row := next(rows, None) or (
            subfolders and budget_used < enter_until and subfolders.popleft()
        ):
            if not row["is_folder"]:
                yield from stat_file(row)
                continue
            budget_used += ENTRIES_PER_FOLDER
            for entry in storage.children(f"{root}/{row['file_path']}"):
                child_row = entry._asdict() | {
                    "file_path": f"{row['file_path']}/{entry.name}".lstrip("/")
                }
                budget_used += 1
                if entry.is_folder and budget_used < enter_until:
                    subfolders.append(child_row)
                elif (
                    not entry.is_folder
                    and entry.n_bytes is None
                    and budget_used < measure_until
                ):
                    yield from stat_file(child_row)
                else:
                    yield child_row
        yield from subfolders

    return map_partitions(
        entries.select("file_path", "is_folder"), list_partition, _ENTRY_SCHEMA
    )


def checksums(files: DataFrame, root: str) -> DataFrame:
    """Return `file_path` and the current `n_bytes` and `sha256` of the given files under `root`, skipping missing ones."""
    root = SharedPath(files.sparkSession, root).uri

    def compute_checksums(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            with suppress(FileNotFoundError), storage.open_file(
                f"{root}/{row['file_path']}"
            ) as file:
                yield row | {
                    "n_bytes": storage.size(file),
                    "sha256": storage.sha256(file),
                }

    paths = repartition_across_tasks(files.select("file_path"), "file_path")
    return map_partitions(
        paths, compute_checksums, "file_path string, n_bytes bigint, sha256 string"
    )


def write_files_with(
    files: DataFrame, root: str, content: Callable[[dict], bytes]
) -> None:
    """Atomically write `content(row)` to each row's `file_path` under `root`."""
    root = SharedPath(files.sparkSession, root).uri

    def write_partition(staging: str, rows: Iterator[dict]) -> None:
        for row in rows:
            if row["target"] is None:
                raise ValueError(f"{row['file_path']!r} does not lie inside {root}.")
            storage.write_bytes(f"{root}/{row['target']}", content(row), staging)

    with SharedPath(files.sparkSession, root).temporary_folder() as staging:
        foreach_partition(
            ensure_parallelism(files, "file_path").withColumn(
                "target", safe_relative_path("file_path")
            ),
            partial(write_partition, staging),
        )


def write_files(files: DataFrame, root: str) -> None:
    """Atomically write each row's `file_bytes` to its `file_path` under `root`."""
    write_files_with(
        files.select("file_path", "file_bytes"), root, lambda row: row["file_bytes"]
    )


def copy_files(files: DataFrame, source: str, root: str) -> None:
    """Copy each relative `file_path` from `source` to `root`."""
    source = SharedPath(files.sparkSession, source).uri
    write_files_with(
        files.select("file_path"),
        root,
        lambda row: storage.read_bytes(f"{source}/{row['file_path']}"),
    )


def read_listing(spark: SparkSession, path: str, ordered: bool = False) -> DataFrame:
    """Read the lines of a text listing as `line_text`. If `ordered`, add a `line_no` sort key for the original order."""
    line_no_expr = "struct(_metadata.file_path, _metadata.file_block_start, monotonically_increasing_id() AS n) AS line_no"
    return spark.read.text(path, lineSep="\n").selectExpr(
        "value AS line_text", *([line_no_expr] if ordered else [])
    )


def write_lines(lines: DataFrame, folder: str) -> None:
    """Write the non-null values of a single-column DataFrame to a new folder, one per line."""
    lines.dropna().write.text(folder)


def build_id_table(
    spark: SparkSession, ids: str | DataFrame | None = None, id_file: str | None = None
) -> DataFrame:
    """Return distinct non-null `id` values from a single id, a single-column DataFrame or a file with one id per line."""
    if (ids is None) == (id_file is None):
        raise ValueError("Give either ids or a file of ids.")
    if isinstance(ids, str):
        return spark.sql(f"SELECT {sql_literal(ids)} AS id")
    return (
        (spark.read.text(id_file) if ids is None else ids)
        .toDF("id")
        .dropna()
        .distinct()
    )
