"""File system backends for tasks: direct access to a mounted directory, or the Hadoop FileSystem client.

The Hadoop backend uses the same client as Spark, with the session's full configuration, so mount
tables, credentials, requester-pays settings and ACLs apply in a task just as they do in a table scan.
"""

import io
import os
import shutil
import sys
from collections.abc import Iterator, Sequence
from datetime import UTC, datetime
from glob import glob
from typing import BinaryIO, NamedTuple

from pyspark import SparkFiles
from pyspark.sql import SparkSession

from citeloom.runtime.java import Java, JavaObject

COPY_BUFFER_BYTES = 1 << 20

_JAVA_IMPORTS = (
    "java.io.ByteArrayInputStream",
    "java.io.DataInput",
    "java.io.DataInputStream",
    "java.io.InputStream",
    "org.apache.hadoop.conf.Configuration",
    "org.apache.hadoop.fs.FSDataInputStream",
    "org.apache.hadoop.fs.FSDataOutputStream",
    "org.apache.hadoop.fs.FileStatus",
    "org.apache.hadoop.fs.FileSystem",
    "org.apache.hadoop.fs.FileUtil",
    "org.apache.hadoop.fs.Options$Rename",
    "org.apache.hadoop.fs.Path",
    "org.apache.hadoop.fs.RemoteIterator",
)


class FileEntry(NamedTuple):
    """A directory entry. Mounted stores leave size and mtime to `measure`, since these cost one stat call per file."""

    name: str
    n_bytes: int | None
    modified: datetime | None
    is_folder: bool


class Access(NamedTuple):
    """The session's storage settings for use in tasks: the serialized Hadoop configuration and connector classpath."""

    configuration: bytes
    extra_class_path: str

    @classmethod
    def of(cls, spark: SparkSession) -> "Access":
        output_stream = getattr(spark._jvm, "java.io.ByteArrayOutputStream")()
        configuration = spark._jsparkSession.sessionState().newHadoopConf()
        configuration.write(
            getattr(spark._jvm, "java.io.DataOutputStream")(output_stream)
        )
        return cls(
            bytes(output_stream.toByteArray()),
            spark.conf.get("spark.executor.extraClassPath", ""),
        )


class MountedStore:
    """Backend for `file:` URIs on a POSIX file system that is mounted on every node."""

    @staticmethod
    def path(uri: str) -> str:
        return "/" + uri.removeprefix("file:").lstrip("/")

    def exists(self, uri: str) -> bool:
        return os.path.exists(self.path(uri))

    def children(self, uri: str) -> Iterator[FileEntry]:
        if os.path.isdir(self.path(uri)):
            with os.scandir(self.path(uri)) as entries:
                for entry in entries:
                    if entry.is_file() or entry.is_dir():
                        yield FileEntry(entry.name, None, None, entry.is_dir())

    def measure(self, uri: str) -> dict:
        file_stat = os.stat(self.path(uri))
        return {
            "n_bytes": file_stat.st_size,
            "modified": _to_utc_datetime(file_stat.st_mtime),
        }

    def open(self, uri: str) -> io.RawIOBase:
        return io.FileIO(self.path(uri))

    def create(self, uri: str) -> BinaryIO:
        return open(self._with_folder(uri), "wb")

    def replace(self, temp_uri: str, uri: str) -> None:
        os.replace(self.path(temp_uri), self._with_folder(uri))

    def discard(self, temp_uri: str) -> None:
        os.remove(self.path(temp_uri))

    def copy_into(self, temp_uri: str, offset: int, part_uri: str) -> bool:
        with open(self.path(part_uri), "rb") as source, open(
            self.path(temp_uri), "r+b"
        ) as target:
            target.seek(offset)
            # Without a lock, a network file system may flush whole pages and overwrite an adjacent writer's bytes.
            os.lockf(target.fileno(), os.F_LOCK, os.fstat(source.fileno()).st_size)
            shutil.copyfileobj(source, target, COPY_BUFFER_BYTES)
        return True

    def concatenate(self, temp_uri: str, part_uris: Sequence[str]) -> bool:
        return False

    def _with_folder(self, uri: str) -> str:
        if not os.path.isdir(parent_dir := os.path.dirname(self.path(uri))):
            os.makedirs(parent_dir, exist_ok=True)
        return self.path(uri)


class HadoopStore:
    """Backend for any store with a Hadoop connector on the executors. `s3:` maps to `s3a:` unless `fs.s3.impl` is set."""

    def __init__(self, access: Access):
        self._java = java = Java(
            _get_class_path(access.extra_class_path), _JAVA_IMPORTS
        )
        input_stream = java["ByteArrayInputStream"]("new(byte[])", access.configuration)
        self._configuration = java["Configuration"]("new(boolean)", False)
        self._configuration(
            "void readFields(DataInput)",
            java["DataInputStream"]("new(InputStream)", input_stream),
        )
        self._systems: dict[str, JavaObject] = {}

    def setting(self, name: str) -> str | None:
        return self._configuration("String get(String)", name)

    def exists(self, uri: str) -> bool:
        return self._system(uri)("boolean exists(Path)", self._path(uri))

    def children(self, uri: str) -> Iterator[FileEntry]:
        if self._system(uri)("boolean isDirectory(Path)", self._path(uri)):
            listing = self._system(uri)(
                "RemoteIterator listStatusIterator(Path)", self._path(uri)
            )
            while listing("boolean hasNext()"):
                status = listing("Object next()")
                name = status("Path getPath()")("String getName()")
                mtime_ms = status("long getModificationTime()")
                yield FileEntry(
                    name,
                    status("long getLen()"),
                    _to_utc_datetime(mtime_ms / 1000),
                    status("boolean isDirectory()"),
                )

    def open(self, uri: str) -> io.RawIOBase:
        fs, path = self._system(uri), self._path(uri)
        n_bytes = fs("FileStatus getFileStatus(Path)", path)("long getLen()")
        return _HadoopReader(fs("FSDataInputStream open(Path)", path), n_bytes)

    def create(self, uri: str) -> BinaryIO:
        stream = self._system(uri)("FSDataOutputStream create(Path)", self._path(uri))
        return io.BufferedWriter(_HadoopWriter(stream), COPY_BUFFER_BYTES)

    def replace(self, temp_uri: str, uri: str) -> None:
        java = self._java
        fs = self._system(uri)
        path = self._path(uri)
        fs("boolean mkdirs(Path)", path("Path getParent()"))
        overwrite = java["Options$Rename"](
            "static Options$Rename valueOf(String)", "OVERWRITE"
        )
        rename_args = (
            fs,
            self._path(temp_uri),
            path,
            java.array("Options$Rename", [overwrite]),
        )
        java["FileUtil"](
            "static void rename(FileSystem, Path, Path, Options$Rename[])", *rename_args
        )

    def discard(self, temp_uri: str) -> None:
        self._system(temp_uri)(
            "boolean delete(Path, boolean)", self._path(temp_uri), False
        )

    def copy_into(self, temp_uri: str, offset: int, part_uri: str) -> bool:
        return False

    def concatenate(self, temp_uri: str, part_uris: Sequence[str]) -> bool:
        fs = self._system(temp_uri)
        path = self._path(temp_uri)
        if not fs(
            "boolean hasPathCapability(Path, String)",
            path,
            "fs.capability.paths.concat",
        ):
            return False
        fs(
            "void concat(Path, Path[])",
            path,
            self._java.array("Path", list(map(self._path, part_uris))),
        )
        return True

    def _path(self, uri: str) -> JavaObject:
        if uri.startswith("s3:") and not self.setting("fs.s3.impl"):
            uri = "s3a:" + uri.removeprefix("s3:")
        return self._java["Path"]("new(String)", uri)

    def _system(self, uri: str) -> JavaObject:
        fs_uri = "/".join(uri.split("/")[:3])
        if fs_uri not in self._systems:
            self._systems[fs_uri] = self._path(uri)(
                "FileSystem getFileSystem(Configuration)", self._configuration
            )
        return self._systems[fs_uri]


class _HadoopStream(io.RawIOBase):
    def __init__(self, stream: JavaObject):
        self._stream = stream

    def close(self) -> None:
        if not self.closed:
            super().close()
            self._stream("void close()")


class _HadoopReader(_HadoopStream):
    def __init__(self, stream: JavaObject, n_bytes: int):
        super().__init__(stream)
        self._n_bytes, self._position = n_bytes, 0

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        self._position = (
            offset
            + {io.SEEK_SET: 0, io.SEEK_CUR: self._position, io.SEEK_END: self._n_bytes}[
                whence
            ]
        )
        return self._position

    def readinto(self, buffer: memoryview) -> int:
        if self._position >= self._n_bytes:
            return 0
        self._stream("void seek(long)", self._position)
        data = self._stream(
            "byte[] readNBytes(int)", min(len(buffer), COPY_BUFFER_BYTES)
        )
        buffer[: len(data)] = data
        self._position += len(data)
        return len(data)

    def readall(self) -> bytes:
        return b"".join(
            iter(
                lambda: self.read(
                    min(max(self._n_bytes - self._position, 0), COPY_BUFFER_BYTES)
                ),
                b"",
            )
        )


class _HadoopWriter(_HadoopStream):
    def writable(self) -> bool:
        return True

    def write(self, buffer: memoryview) -> int:
        data = buffer[:COPY_BUFFER_BYTES]
        self._stream("void write(byte[])", data)
        return len(data)


def _to_utc_datetime(epoch_seconds: float) -> datetime:
    return datetime.fromtimestamp(epoch_seconds, UTC).replace(tzinfo=None)


def _get_class_path(extra_class_path: str) -> list[str]:
    """Infer the executor's classpath (Spark, cluster and job jars) from a Python worker, on a best-effort basis."""
    class_paths = [
        extra_class_path,
        *(os.environ.get(name, "") for name in ("SPARK_DIST_CLASSPATH", "CLASSPATH")),
    ]
    # Spark adds one of its own jars to every worker's sys.path.
    jar_dirs = [os.path.dirname(entry) for entry in sys.path if entry.endswith(".jar")]
    jar_dirs += [
        SparkFiles.getRootDirectory(),
        os.path.dirname(SparkFiles.getRootDirectory()),
    ]
    entries = [
        *os.pathsep.join(class_paths).split(os.pathsep),
        *(os.path.join(jar_dir, "*") for jar_dir in jar_dirs),
    ]
    jar_lists = (
        sorted(glob(f"{entry}.jar")) if entry.endswith("*") else [entry]
        for entry in entries
        if entry
    )
    return list(dict.fromkeys(jar for jars in jar_lists for jar in jars))
