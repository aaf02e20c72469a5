"""Locate, index and extract the tar chunks in which PDFs are distributed.

Members are represented in DataFrames only by name, size and checksum. Selected members are copied
directly from the archive to their destination, so selecting files never shuffles their contents.
"""

import hashlib
import io
import tarfile
from collections.abc import Iterator
from contextlib import suppress
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeloom.functions.filenames import base_name
from citeloom.functions.text import remove_prefix
from citeloom.runtime import storage
from citeloom.runtime.paths import SharedPath
from citeloom.runtime.scratch import materialize
from citeloom.runtime.skew import repartition_across_tasks, ensure_parallelism
from citeloom.runtime.stores import COPY_BUFFER_BYTES
from citeloom.runtime.tasks import map_partitions

EXTRACTED_SCHEMA = "target string, file_path string, chunk_url string, member_no int, n_bytes bigint, sha256 string, bytes_read bigint"

_INDEX_SCHEMA = (
    "chunk_url string, member_no int, file_path string, n_bytes bigint, sha256 string, header_at bigint, "
    "problem string, bytes_read bigint"
)


class ChunkSource(Protocol):
    """Interface for resolving chunk URLs to archives."""

    def locate(self, chunks: DataFrame) -> DataFrame:
        """Add either `tar_bytes` or `tar_uri` to rows with a unique `chunk_url`."""

    def between(self, first_url: str, last_url: str) -> "ChunkSource":
        """Return a source that only needs to serve the given inclusive URL range."""

    def for_ranges(self, chunks: DataFrame) -> "ChunkSource":
        """Return a source for `chunks` in which the cost of reading a URL range is proportional to its size."""


@dataclass(frozen=True)
class ChunkTable:
    """Archives stored in a table with `chunk_url` and `tar_bytes` columns.

    The join shuffles the archives only if the chunk list is too large to broadcast.
    """

    archives: DataFrame

    def locate(self, chunks: DataFrame) -> DataFrame:
        # An outer join could not broadcast the chunks and would always shuffle the archives.
        missing_chunks = chunks.join(
            self.archives.select("chunk_url"), "chunk_url", "left_anti"
        )
        return (
            ensure_parallelism(self.archives, "chunk_url")
            .join(chunks, "chunk_url")
            .unionByName(missing_chunks, allowMissingColumns=True)
        )

    def between(self, first_url: str, last_url: str) -> "ChunkTable":
        return ChunkTable(
            self.archives.filter(F.col("chunk_url").between(first_url, last_url))
        )

    def for_ranges(self, chunks: DataFrame) -> "ChunkTable":
        """Materialize the required archives once, sorted by URL, so that range scans can skip unrelated data."""
        required_archives = self.archives.join(chunks, "chunk_url", "left_semi")
        return ChunkTable(
            materialize(required_archives.orderBy("chunk_url"), large_values=True)
        )


@dataclass(frozen=True)
class ChunkFiles:
    """Archives stored as files on any store the session can access, either at their URLs or in a `mirror` folder.

    The path within a mirror is the URL with `url_prefix` removed, or its base name if no prefix is set.
    Archives are accessed with range reads, so indexing reads only headers and no archive has to fit in memory.
    """

    mirror: str | None = None
    url_prefix: str | None = None

    def locate(self, chunks: DataFrame) -> DataFrame:
        uri = F.col("chunk_url")
        if self.mirror:
            path = (
                remove_prefix(uri, self.url_prefix)
                if self.url_prefix
                else base_name(uri)
            )
            uri = F.concat(
                F.lit(SharedPath(chunks.sparkSession, self.mirror).uri + "/"), path
            )
        return repartition_across_tasks(chunks, "chunk_url").withColumn("tar_uri", uri)

    def between(self, first_url: str, last_url: str) -> "ChunkFiles":
        return self

    def for_ranges(self, chunks: DataFrame) -> "ChunkFiles":
        return self


class UnreadableArchiveError(Exception):
    """Raised when an archive cannot be read. The message is `missing`, `not_a_tar` or `cut_off` (truncated)."""


class _ArchiveReader(io.RawIOBase):
    """Range reader for a located archive. Tracks `bytes_read`, since stores may charge for data transfer."""

    def __init__(self, chunk: dict):
        self._file, self.bytes_read = None, 0
        if chunk.get("tar_bytes") is not None:
            self._file = io.BytesIO(chunk["tar_bytes"])
        elif chunk.get("tar_uri"):
            with suppress(FileNotFoundError, IsADirectoryError, NotADirectoryError):
                self._file = storage.open_range_reader(chunk["tar_uri"])

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        return self._file.seek(offset, whence)

    def read(self, size: int) -> bytes:
        content = bytearray()
        while len(content) < size and (
            data := self._file.read(min(size - len(content), COPY_BUFFER_BYTES))
        ):
            content += data
        self.bytes_read += len(content)
        return bytes(content)

    def close(self) -> None:
        if self._file:
            self._file.close()

    def from_header(self, offset: int) -> tarfile.TarFile:
        """Open the tar starting at the member header at `offset`, reading only that header."""
        if not self._file:
            raise UnreadableArchiveError("missing")
        self.seek(offset)
        return tarfile.open(fileobj=self, mode="r:", encoding="utf-8", errors="replace")

    def checked(self) -> tarfile.TarFile:
        """Open the tar, read all headers and validate that no member is truncated."""
        failure_reason = "not_a_tar"
        try:
            tar = self.from_header(0)
            failure_reason = "cut_off"
            tar.getmembers()
        except tarfile.TarError as error:
            raise UnreadableArchiveError(failure_reason) from error
        # tarfile treats a corrupt header as the end of the archive. A valid end marker contains only zeros.
        self.seek(tar.offset)
        if any(self.read(tarfile.BLOCKSIZE)):
            raise UnreadableArchiveError(failure_reason)
        return tar


def index_archives(located_chunks: DataFrame, checksums: bool = False) -> DataFrame:
    """Return one row per regular file in each archive, plus one summary row per archive.

    The summary row has a null `member_no` and the total `bytes_read`. An unreadable archive has only
    a summary row, with `problem` set. Member contents are read only if `checksums` is true.
    """

    def list_members(tar: tarfile.TarFile) -> Iterator[dict]:
        for member_no, member in enumerate(tar.getmembers()):
            if member.isreg():
                yield {
                    "member_no": member_no,
                    "file_path": member.name,
                    "n_bytes": member.size,
                    "sha256": (
                        storage.sha256(tar.extractfile(member)) if checksums else None
                    ),
                    "header_at": member.offset,
                }

    def index_partition(archives: Iterator[dict]) -> Iterator[dict]:
        for row in archives:
            chunk, failure_reason = {"chunk_url": row["chunk_url"]}, None
            with _ArchiveReader(row) as archive:
                try:
                    yield from (
                        chunk | member for member in list_members(archive.checked())
                    )
                except UnreadableArchiveError as error:
                    failure_reason = str(error)
            yield chunk | {"problem": failure_reason, "bytes_read": archive.bytes_read}

    return map_partitions(located_chunks, index_partition, _INDEX_SCHEMA)


def extract_members(located_chunks: DataFrame, folder: str, staging: str) -> DataFrame:
    """Atomically write each archive's `wanted` members (`member_no`, `header_at`, `target`) to `<folder>/<target>`.

    Only those members are read. Extraction is lazy: files are written when the result is evaluated,
    and a retried task overwrites the same files.
    """

    def extract_partition(archives: Iterator[dict]) -> Iterator[dict]:
        for row in archives:
            with _ArchiveReader(row) as archive:
                for requested_member in row["wanted"]:
                    bytes_read_before = archive.bytes_read
                    tar = archive.from_header(requested_member["header_at"])
                    content = tar.extractfile(member := tar.next()).read()
                    storage.write_bytes(
                        f"{folder}/{requested_member['target']}", content, staging
                    )
                    yield requested_member | {
                        "file_path": member.name,
                        "chunk_url": row["chunk_url"],
                        "n_bytes": len(content),
                        "sha256": hashlib.sha256(content).hexdigest(),
                        "bytes_read": archive.bytes_read - bytes_read_before,
                    }

    return map_partitions(located_chunks, extract_partition, EXTRACTED_SCHEMA)
