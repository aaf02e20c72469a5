"""Read one split of a bzip2-compressed tar, so that a large archive can be processed in parallel.

A split owns the bzip2 streams that start in its byte range. Stream boundaries can fall anywhere in the
tar. As with lines in a split text file, each split after the first therefore skips the first member whose
header it finds (its *entry*) and reads through the first member that it does not own (its *exit*).

File content can be mistaken for a stream signature or a tar header. The result is therefore valid
only if every exit matches the entry of another split, which the caller must verify.
"""

import bz2
import io
import re
import tarfile
from bisect import bisect_right
from collections.abc import Callable, Iterator
from contextlib import suppress
from typing import BinaryIO

from citeloom.runtime.stores import COPY_BUFFER_BYTES

# Magic bytes of a bzip2 stream and its first block, and the magic bytes of a tar header with their offset.
_BZIP2_HEADER = re.compile(rb"BZh[1-9]1AY&SY")
_BZIP2_HEADER_BYTES = 10
_HEADER_MARK, _HEADER_MARK_AT = b"ustar", 257


class CorruptArchiveError(Exception):
    """The data contains invalid bzip2, is not a tar archive, or is truncated inside a member."""


class ArchiveSplit:
    """The byte range `start` to `end` of an open archive. `entry` and `exit` are set once `members` is exhausted."""

    def __init__(self, file: BinaryIO, start: int, end: int):
        self._file = file
        self._start = start
        self._end = end
        self.entry: str | None = None
        self.exit: str | None = None

    def members[T](
        self, read_member: Callable[[BinaryIO], T]
    ) -> Iterator[tuple[str, T]]:
        """Yield each regular member's path and `read_member` result. The split at the tar's end validates trailing data."""
        first_stream_offset = self._first_stream() if self._start else 0
        if first_stream_offset is None:
            return
        streams = _Streams(self._file, first_stream_offset)
        if self._start and not self._skip_to_header(streams):
            return
        n_skipped = streams.n_read
        reader = io.BufferedReader(streams)
        try:
            with tarfile.open(
                fileobj=reader, mode="r|", encoding="utf-8", errors="replace"
            ) as archive:
                while member := archive.next():
                    archive.members.clear()
                    stream_start, offset = streams.place_of(
                        n_skipped + member.offset_data - tarfile.BLOCKSIZE
                    )
                    if self._start and self.entry is None:
                        self.entry = f"{stream_start}+{offset}"
                    elif member.isreg():
                        yield member.name, read_member(archive.extractfile(member))
                    if stream_start >= self._end:
                        self.exit = f"{stream_start}+{offset}"
                        return
        except tarfile.TarError as error:
            raise CorruptArchiveError(str(error)) from error
        while reader.read(COPY_BUFFER_BYTES):
            pass

    def _first_stream(self) -> int | None:
        for offset in range(self._start, self._end, COPY_BUFFER_BYTES):
            self._file.seek(offset)
            chunk = self._file.read(
                min(COPY_BUFFER_BYTES, self._end - offset) + _BZIP2_HEADER_BYTES - 1
            )
            if match := _BZIP2_HEADER.search(chunk):
                return offset + match.start()
        return None

    def _skip_to_header(self, streams: "_Streams") -> bool:
        buffer = b""
        while streams.place_of(streams.n_read - len(buffer))[0] < self._end and (
            chunk := streams.read(COPY_BUFFER_BYTES)
        ):
            buffer += chunk
            for match in re.finditer(_HEADER_MARK, buffer[_HEADER_MARK_AT:]):
                with suppress(tarfile.HeaderError):
                    tarfile.TarInfo.frombuf(
                        buffer[match.start() : match.start() + tarfile.BLOCKSIZE],
                        "utf-8",
                        "replace",
                    )
                    streams.put_back(buffer[match.start() :])
                    return True
            buffer = buffer[1 - tarfile.BLOCKSIZE :]
        return False


class _Streams(io.RawIOBase):
    """Decompresses concatenated bzip2 streams. Unlike `bz2.open`, it does not ignore corruption after the first."""

    def __init__(self, compressed: BinaryIO, offset: int):
        compressed.seek(offset)
        self._compressed = compressed
        self._stream = bz2.BZ2Decompressor()
        self._returned = io.BytesIO()
        self._offsets = [offset]
        self._plain_offsets = [0]
        self.n_read = 0

    def place_of(self, decompressed_offset: int) -> tuple[int, int]:
        """Map an already-read byte to its stream's file offset and its decompressed offset within that stream."""
        stream_index = bisect_right(self._plain_offsets, decompressed_offset) - 1
        return (
            self._offsets[stream_index],
            decompressed_offset - self._plain_offsets[stream_index],
        )

    def put_back(self, decompressed: bytes) -> None:
        self._returned = io.BytesIO(decompressed)
        self.n_read -= len(decompressed)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        decompressed = self._returned.read(len(buffer)) or self._decompress(len(buffer))
        buffer[: len(decompressed)] = decompressed
        self.n_read += len(decompressed)
        return len(decompressed)

    def _decompress(self, max_bytes: int) -> bytes:
        decompressed = b""
        while not decompressed:
            data = b""
            if self._stream.eof:
                if not (
                    data := self._stream.unused_data
                    or self._compressed.read(COPY_BUFFER_BYTES)
                ):
                    break
                self._stream = bz2.BZ2Decompressor()
                self._offsets.append(self._compressed.tell() - len(data))
                self._plain_offsets.append(self.n_read)
            elif self._stream.needs_input and not (
                data := self._compressed.read(COPY_BUFFER_BYTES)
            ):
                raise CorruptArchiveError("the compressed data is cut off")
            try:
                decompressed = self._stream.decompress(data, max_bytes)
            except OSError as error:
                raise CorruptArchiveError("the compressed data is invalid") from error
        return decompressed
