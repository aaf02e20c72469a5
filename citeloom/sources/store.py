"""Read the files in the corpus store, whether standalone or packed in a monthly bundle."""

import hashlib
from collections.abc import Callable, Iterator
from functools import partial
from typing import BinaryIO, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeloom.runtime import storage
from citeloom.runtime.paths import SharedPath
from citeloom.runtime.scratch import materialize, materialize_counting
from citeloom.runtime.skew import repartition_across_tasks, spread_join
from citeloom.runtime.stores import COPY_BUFFER_BYTES
from citeloom.runtime.tasks import map_partitions
from citeloom.sources.folders import list_files
from citeloom.sources.stretches import CorruptArchiveError, ArchiveSplit

# Config key for the split size: the number of bundle bytes assigned to one task.
BYTES_PER_SPLIT = "spark.citeloom.bytesPerStretch"
DEFAULT_BYTES_PER_SPLIT = 256 << 20

_SCHEMA = (
    "object_path string, start bigint, member_no int, member_path string, n_bytes bigint, sha256 string, "
    "content binary, entry string, exit string, problem string"
)
_MEMBER_KEY_COLUMNS = ["object_path", "start", "member_no"]
_FILES_PER_BATCH = 32


class StoredFiles(NamedTuple):
    """`files` has `object_path`, `member_path`, `n_bytes` and `sha256`.

    `unreadable` has the `object_path` and `problem` of corrupt bundles, which are excluded from `files`.
    """

    files: DataFrame
    unreadable: DataFrame


def read_store(
    spark: SparkSession,
    folder: str,
    examine: Callable[[DataFrame], DataFrame] | None = None,
) -> StoredFiles:
    """Stream every object in the store. `.tbz` objects are bundles; others are files with a null `member_path`.

    A bundle's files are its regular members, keeping the last of any duplicate paths. A large multi-stream
    bzip2 bundle is read in parallel splits, and is reread by a single task only if the splits do not align.

    `examine` may add columns derived from each file's `content`, which is null in non-file rows.
    The contents are distributed evenly to it in a single shuffle and are never persisted.
    """
    root = SharedPath(spark, folder).uri
    split_size = int(spark.conf.get(BYTES_PER_SPLIT, str(DEFAULT_BYTES_PER_SPLIT)))

    def scan_splits(stretches: DataFrame) -> DataFrame:
        read_partition = partial(_read_splits, root, examine is not None)
        rows = map_partitions(
            repartition_across_tasks(stretches, "object_path", "start"),
            read_partition,
            _SCHEMA,
            _FILES_PER_BATCH,
        )
        return (
            examine(repartition_across_tasks(rows, *_MEMBER_KEY_COLUMNS))
            if examine
            else rows
        ).drop("content")

    objects = list_files(spark, folder).selectExpr(
        "file_path AS object_path", "0L AS start", "n_bytes AS end"
    )
    starts_expr = f"explode(sequence(0L, IF(endswith(object_path, '.tbz'), greatest(end - 1, 0), 0), {split_size})) AS start"
    splits = objects.selectExpr("object_path", starts_expr).selectExpr(
        "*", f"start + {split_size} AS end"
    )
    scanned, n_split_rows = materialize_counting(scan_splits(splits), "start > 0")
    if n_split_rows:
        misaligned, n_misaligned = materialize_counting(
            _find_misaligned_bundles(scanned)
        )
        if n_misaligned:
            rescanned = materialize(
                scan_splits(objects.join(misaligned, "object_path", "left_semi"))
            )
            scanned = spread_join(
                scanned, misaligned, "object_path", "left_anti"
            ).unionByName(rescanned)

    unreadable = scanned.filter("problem IS NOT NULL").select("object_path", "problem")
    return StoredFiles(_filter_valid_files(scanned, unreadable), unreadable)


def _find_misaligned_bundles(scanned: DataFrame) -> DataFrame:
    """Return bundles with mismatched split boundaries, or with an error in a split whose start was inferred."""
    boundaries = scanned.selectExpr(
        "object_path", "stack(2, entry, 1, exit, -1) AS (place, n)"
    ).filter("place IS NOT NULL")
    unmatched = (
        boundaries.groupBy("object_path", "place")
        .agg(F.expr("sum(n) AS n"))
        .filter("n <> 0")
    )
    failed_splits = scanned.filter("start > 0 AND problem IS NOT NULL")
    return (
        unmatched.select("object_path")
        .union(failed_splits.select("object_path"))
        .distinct()
    )


def _filter_valid_files(scanned: DataFrame, unreadable: DataFrame) -> DataFrame:
    """Drop superseded members and those of corrupt bundles. Anti-join on their keys to avoid shuffling other columns."""
    files = scanned.filter("member_no IS NOT NULL")
    members = files.filter("member_path IS NOT NULL").select(
        "member_path", *_MEMBER_KEY_COLUMNS
    )
    latest = members.groupBy("object_path", "member_path").agg(
        F.expr("max(struct(start, member_no)) AS last")
    )
    annotated = spread_join(
        spread_join(members, latest, ["object_path", "member_path"]),
        unreadable,
        "object_path",
        "left",
    )
    excluded_keys = materialize(
        annotated.filter(
            "problem IS NOT NULL OR last > struct(start, member_no)"
        ).select(_MEMBER_KEY_COLUMNS)
    )
    return files.join(excluded_keys, _MEMBER_KEY_COLUMNS, "left_anti").drop(
        "start", "member_no", "entry", "exit", "problem"
    )


def _read_splits(
    root: str, with_content: bool, stretches: Iterator[dict]
) -> Iterator[dict]:
    """Yield one row per file, plus one row per bundle split with its boundaries or error."""
    compute_stats = partial(_compute_size_and_checksum, with_content=with_content)
    for row in stretches:
        with storage.open_file(f"{root}/{row['object_path']}") as file:
            if not row["object_path"].endswith(".tbz"):
                yield row | {"member_no": 0} | compute_stats(file)
                continue
            split = ArchiveSplit(file, row["start"], row["end"])
            try:
                for member_no, (path, stats) in enumerate(split.members(compute_stats)):
                    yield row | {"member_no": member_no, "member_path": path} | stats
                yield row | {"entry": split.entry, "exit": split.exit}
            except CorruptArchiveError as error:
                yield row | {"problem": str(error)}


def _compute_size_and_checksum(file: BinaryIO, with_content: bool) -> dict:
    digest = hashlib.sha256()
    n_bytes = 0
    content = bytearray()
    while chunk := file.read(COPY_BUFFER_BYTES):
        digest.update(chunk)
        n_bytes += len(chunk)
        if with_content:
            content += chunk
    return {
        "n_bytes": n_bytes,
        "sha256": digest.hexdigest(),
        "content": bytes(content) if with_content else None,
    }
