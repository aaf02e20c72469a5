"""File I/O for Python tasks on any storage backend. URIs must be fully qualified, like `SharedPath.uri`."""

import hashlib
import io
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from typing import BinaryIO
from uuid import uuid4

from citeloom.runtime.stores import Access, FileEntry, HadoopStore, MountedStore

# Maximum number of attempts to write a file before the task fails.
MAX_WRITE_ATTEMPTS = 3

# The current task's `access` configuration and its lazily created `hadoop` store.
_task_state: dict[str, Access | HadoopStore] = {}


def set_access(access: Access) -> None:
    _task_state.clear()
    _task_state["access"] = access


def store_of(uri: str) -> MountedStore | HadoopStore:
    if uri.startswith("file:"):
        return MountedStore()
    if "hadoop" not in _task_state:
        _task_state["hadoop"] = HadoopStore(_task_state["access"])
    return _task_state["hadoop"]


def exists(uri: str) -> bool:
    return store_of(uri).exists(uri)


def children(uri: str) -> Iterator[FileEntry]:
    """Lazily list a folder's immediate files and subfolders. Yield nothing if the folder does not exist."""
    return store_of(uri).children(uri)


def open_range_reader(uri: str) -> io.RawIOBase:
    """Open a seekable reader that fetches only the requested byte ranges. It may return short reads."""
    return store_of(uri).open(uri)


def open_file(
    uri: str, buffer_bytes: int = io.DEFAULT_BUFFER_SIZE
) -> io.BufferedReader:
    return io.BufferedReader(open_range_reader(uri), buffer_bytes)


def read_bytes(uri: str) -> bytes:
    with open_range_reader(uri) as file:
        return file.readall()


def size(file: BinaryIO) -> int:
    """Return the size of an open file in bytes and rewind it to the start."""
    n_bytes = file.seek(0, io.SEEK_END)
    file.seek(0)
    return n_bytes


def sha256(file: BinaryIO) -> str:
    """Return the SHA-256 hex digest of an open file, reading it in chunks."""
    return hashlib.file_digest(file, "sha256").hexdigest()


@contextmanager
def whole_file(uri: str, staging: str) -> Iterator[BinaryIO]:
    """Yield an atomic writer whose file appears at `uri` only once it is complete.

    Data goes to a uniquely named temporary file in the `staging` folder, on the same store. A retried
    task therefore never collides with an earlier attempt, and a lost task leaves no partial file next
    to the target.
    """
    store = store_of(uri)
    temp_uri = f"{staging}/{uuid4().hex}"
    try:
        with store.create(temp_uri) as writer:
            yield writer
        store.replace(temp_uri, uri)
    except BaseException:
        with suppress(OSError):
            store.discard(temp_uri)
        raise


def write_bytes(
    uri: str, content: bytes, staging: str, attempts: int = MAX_WRITE_ATTEMPTS
) -> None:
    """Write a file atomically, retrying on storage errors."""
    for attempts_left in reversed(range(attempts)):
        try:
            with whole_file(uri, staging) as writer:
                writer.write(content)
            return
        except OSError:
            if not attempts_left:
                raise
