"""A minimal wrapper around the Hadoop FileSystem API, for any storage that Spark is configured to use."""

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


class Location:
    """A file or folder on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._system.makeQualified(hadoop_path)
        self.uri: str = self._path.toString()

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self.uri}/{name}")

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of this folder's entries, or an empty list if it doesn't exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )

    def size(self) -> int:
        """Return the total size in bytes of this file or folder, including subfolders."""
        return self._system.getContentSummary(self._path).getLength()

    def read_text(self) -> str:
        with closing(self._system.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, text: str) -> None:
        self.create_bytes(text.encode())

    def create_bytes(self, content: bytes) -> None:
        """Atomically create a small file, failing if it already exists."""
        temp_file = Location(self._spark, f"{self.uri}.{uuid.uuid4().hex}.draft")
        with closing(self._system.create(temp_file._path, False)) as stream:
            stream.write(content)
        temp_file.move_to(self)

    def move_to(self, destination: "Location") -> None:
        """Atomically rename this file or folder, failing if the destination already exists."""
        self._system.mkdirs(destination._path.getParent())
        if destination.exists() or not self._system.rename(
            self._path, destination._path
        ):
            raise FileExistsError(destination.uri)


class TemporaryFolder(Location):
    """A randomly named folder, created on construction and deleted on application exit unless removed earlier.

    These folders are the only paths that the library ever deletes.
    """

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)

    def remove(self) -> None:
        self._system.cancelDeleteOnExit(self._path)
        self._system.delete(self._path, True)
