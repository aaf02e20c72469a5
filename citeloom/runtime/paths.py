"""Driver-side access to folders and small files, using Spark's Hadoop file systems and credentials."""

from collections.abc import Iterator
from contextlib import closing, contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class SharedPath:
    """A path on any file system that Spark can access. Its `uri` is fully qualified, so it is the same on every node."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._system = hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._location = self._system.makeQualified(hadoop_path)
        self.uri: str = self._location.toString()

    def exists(self) -> bool:
        return self._system.exists(self._location)

    def is_file(self) -> bool:
        return self._system.isFile(self._location)

    def has_entries(self) -> bool:
        return self.exists() and len(self._system.listStatus(self._location)) > 0

    def make_folder(self) -> None:
        self._system.mkdirs(self._location)

    def read_text(self) -> str:
        with closing(self._system.open(self._location)) as file:
            return file.readAllBytes().decode()

    def write_new(self, text: str) -> None:
        """Create this file atomically. Raise `FileExistsError` rather than overwrite an existing file."""
        temp_path = SharedPath(self._spark, f"{self.uri}.{uuid4().hex}.draft")._location
        with closing(self._system.create(temp_path)) as file:
            file.write(text.encode())
        if self.exists() or not self._system.rename(temp_path, self._location):
            self._system.delete(temp_path, False)
            raise FileExistsError(self.uri)

    def remove_scratch(self) -> None:
        """Recursively delete this folder. Only use on randomly named folders that the current job created."""
        self._system.delete(self._location, True)

    @contextmanager
    def temporary_folder(self) -> Iterator[str]:
        """Yield the URI of a new hidden subfolder. Only that subfolder is deleted on exit."""
        temp_dir = SharedPath(self._spark, f"{self.uri}/_temporary-{uuid4().hex}")
        temp_dir.make_folder()
        try:
            yield temp_dir.uri
        finally:
            temp_dir.remove_scratch()
