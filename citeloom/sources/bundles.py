"""Read and write monthly PDF bundles: one bzip2-compressed tar, `<month>.tbz`, per month.

The data may be heavily skewed towards one month. Tar entries and bzip2 streams can both be concatenated,
so each month is compressed in parts by multiple tasks. On a mounted store, tasks then copy the parts in
parallel to their offsets in the archive. Stores with native concatenation, such as HDFS, use that instead.
Otherwise, a single task copies all of a month's parts. The result is a standard archive that `tar -xjf`
can read. Part sizes are recorded in `_parts/<month>.json` so that an archive can also be read in parallel.
"""

import bz2
import json
import shutil
import tarfile
from collections.abc import Iterator, Sequence
from contextlib import suppress
from functools import partial
from itertools import accumulate, groupby, pairwise
from operator import itemgetter
from typing import BinaryIO
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from citeloom.runtime import storage
from citeloom.runtime.paths import SharedPath
from citeloom.runtime.scratch import materialize
from citeloom.runtime.skew import repartition_across_tasks
from citeloom.runtime.stores import COPY_BUFFER_BYTES
from citeloom.runtime.tasks import foreach_partition, map_partitions
from citeloom.sources.folders import list_folders
from citeloom.sources.stretches import ArchiveSplit

BYTES_PER_TASK = 256 << 20

_PART_SCHEMA = "month string, last_path string, uri string, n_bytes bigint"
_TAR_END_MARKER = bz2.compress(bytes(2 * tarfile.BLOCKSIZE))
_MAX_FILE_OFFSET = 2**63 - 1


def list_bundled_months(spark: SparkSession, destination: str) -> DataFrame:
    """Return the `month` of every completed archive in `destination`."""
    entries = list_folders(spark.sql("SELECT '' AS file_path"), destination)
    return entries.filter(r"file_path RLIKE r'^[0-9]+\.tbz\z'").selectExpr(
        "substring_index(file_path, '.', 1) AS month"
    )


def write_bundles(
    files: DataFrame, total_bytes: int, working_folder: str, destination: str
) -> None:
    """Archive `files` (`month`, `file_path`) from the working folder. Each archive is published only when complete."""
    spark = files.sparkSession
    working_folder = SharedPath(spark, working_folder).uri
    destination = SharedPath(spark, destination).uri
    n_tasks = max(spark.sparkContext.defaultParallelism, total_bytes // BYTES_PER_TASK)
    partitioned_files = files.select("month", "file_path").repartitionByRange(
        n_tasks, "file_path"
    )
    with SharedPath(spark, destination).temporary_folder() as staging:
        compress = partial(_compress_parts, working_folder, staging)
        parts = materialize(
            map_partitions(
                partitioned_files.sortWithinPartitions("file_path"),
                compress,
                _PART_SCHEMA,
            )
        )
        write_parts = partial(_write_parts_at_offsets, staging)
        write_results = map_partitions(
            repartition_across_tasks(_with_offsets(parts), "uri"),
            write_parts,
            f"{_PART_SCHEMA}, placed boolean",
        )
        sorted_parts = repartition_across_tasks(
            write_results, "month"
        ).sortWithinPartitions("month", "last_path")
        foreach_partition(
            sorted_parts, partial(_finalize_archives, destination, staging)
        )


def _compress_parts(
    working_folder: str, staging: str, files: Iterator[dict]
) -> Iterator[dict]:
    for month, members in groupby(files, itemgetter("month")):
        uri = f"{staging}/{uuid4().hex}"
        with storage.store_of(uri).create(uri) as part_file, bz2.open(
            part_file, "wb"
        ) as tar_stream:
            for member in members:
                _write_tar_entry(
                    tar_stream,
                    member["file_path"],
                    f"{working_folder}/{member['file_path']}",
                )
        yield {
            "month": month,
            "last_path": member["file_path"],
            "uri": uri,
            "n_bytes": _get_file_size(uri),
        }


def _with_offsets(parts: DataFrame) -> DataFrame:
    """Add each part's `offset` in the staged archive (`draft`, the first part). A month has at most one part per task."""
    month_window = "OVER (PARTITION BY month ORDER BY last_path)"
    return parts.selectExpr(
        "*",
        f"first(uri) {month_window} AS draft",
        f"sum(n_bytes) {month_window} - n_bytes AS offset",
        f"lead(uri) {month_window} IS NULL AS is_last",
    )


def _write_parts_at_offsets(staging: str, parts: Iterator[dict]) -> Iterator[dict]:
    """Idempotently copy each part to its offset, and report in `placed` whether the store allowed the write."""
    store = storage.store_of(staging)
    end_marker_uri = _write_end_marker(staging)
    for part in parts:
        uris_by_offset = {part["offset"]: part["uri"]} if part["offset"] else {}
        uris_by_offset |= (
            {part["offset"] + part["n_bytes"]: end_marker_uri}
            if part["is_last"]
            else {}
        )
        is_written = False
        with suppress(OSError):
            is_written = all(
                store.copy_into(part["draft"], offset, uri)
                for offset, uri in uris_by_offset.items()
            )
        yield part | {"placed": is_written}


def _finalize_archives(
    destination: str, staging: str, all_parts: Iterator[dict]
) -> None:
    for month, month_parts in groupby(all_parts, itemgetter("month")):
        parts, archive_uri = list(month_parts), f"{destination}/{month}.tbz"
        # On a task retry, skip archives that an earlier attempt already published.
        if not storage.exists(archive_uri):
            temp_uri = (
                parts[0]["uri"]
                if all(part["placed"] for part in parts)
                else _concat_parts(parts, staging)
            )
            part_sizes_json = json.dumps([part["n_bytes"] for part in parts]).encode()
            storage.write_bytes(
                f"{destination}/_parts/{month}.json", part_sizes_json, staging
            )
            storage.store_of(archive_uri).replace(temp_uri, archive_uri)


def _concat_parts(parts: Sequence[dict], staging: str) -> str:
    """Concatenate the parts and the tar end marker, natively if the store supports it, and return the file's URI."""
    store = storage.store_of(staging)
    temp_uri = f"{parts[0]['uri']}.joined"
    # Native concatenation deletes the source parts, so reuse the output of an earlier task attempt if it is complete.
    if storage.exists(temp_uri) and _get_file_size(temp_uri) == sum(
        part["n_bytes"] for part in parts
    ) + len(_TAR_END_MARKER):
        return temp_uri
    uris = [*(part["uri"] for part in parts), _write_end_marker(staging)]
    store.create(temp_uri).close()
    if not store.concatenate(temp_uri, uris):
        temp_uri = f"{staging}/{uuid4().hex}"
        with store.create(temp_uri) as archive:
            for uri in uris:
                with storage.open_file(uri) as part:
                    shutil.copyfileobj(part, archive, COPY_BUFFER_BYTES)
    return temp_uri


def _write_end_marker(staging: str) -> str:
    uri = f"{staging}/{uuid4().hex}"
    storage.write_bytes(uri, _TAR_END_MARKER, staging)
    return uri


def _get_file_size(uri: str) -> int:
    with storage.open_range_reader(uri) as file:
        return storage.size(file)


def _write_tar_entry(tar_stream: bz2.BZ2File, name: str, uri: str) -> None:
    with storage.open_file(uri) as file:
        header = tarfile.TarInfo(name)
        header.size = storage.size(file)
        tar_stream.write(header.tobuf(encoding="utf-8"))
        shutil.copyfileobj(file, tar_stream, COPY_BUFFER_BYTES)
        tar_stream.write(bytes(-header.size % tarfile.BLOCKSIZE))


def read_bundles(months: DataFrame, destination: str) -> DataFrame:
    """Return `month`, `file_path`, `n_bytes` and `sha256` for every member of the given months' archives."""
    destination = SharedPath(months.sparkSession, destination).uri

    def list_splits(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            index_uri = f"{destination}/_parts/{row['month']}.json"
            part_sizes = (
                json.loads(storage.read_bytes(index_uri))
                if storage.exists(index_uri)
                else []
            )
            for start, end in pairwise(
                [*accumulate(part_sizes[:-1], initial=0), _MAX_FILE_OFFSET]
            ):
                yield row | {"start": start, "end": end}

    def read_splits(parts: Iterator[dict]) -> Iterator[dict]:
        for part in parts:
            with storage.open_file(f"{destination}/{part['month']}.tbz") as file:
                for path, metadata in ArchiveSplit(
                    file, part["start"], part["end"]
                ).members(_compute_size_and_checksum):
                    yield part | {"file_path": path} | metadata

    parts = map_partitions(
        months.select("month"), list_splits, "month string, start bigint, end bigint"
    )
    return map_partitions(
        repartition_across_tasks(parts, "month", "start"),
        read_splits,
        "month string, file_path string, n_bytes bigint, sha256 string",
    )


def _compute_size_and_checksum(member: BinaryIO) -> dict:
    return {"sha256": storage.sha256(member), "n_bytes": member.tell()}
