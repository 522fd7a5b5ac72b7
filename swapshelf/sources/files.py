"""File utilities for any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on HDFS, an object store or a local disk."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark.sparkContext._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path(str(path))
        self._fs = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    @property
    def uri(self) -> str:
        """The fully qualified URI, independent of the working directory."""
        return self._fs.makeQualified(self._path).toString()

    def holds(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def children(self) -> list[str]:
        """List the names of the files and subfolders, without recursing."""
        return [
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        ]

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        return self._fs.getContentSummary(self._path).getLength()

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. The file must not already exist."""
        temp_path = self._child(f".{name}.{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.holds(name) or not self._fs.rename(temp_path, self._child(name)):
            raise FileExistsError(f"another job wrote {self.uri}/{name} first")

    def _child(self, name: str):
        return self._path.suffix(f"/{name}")


class TemporaryFolder(Folder):
    """A uniquely named folder under `parent` that is deleted when the context exits."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/temporary-{uuid.uuid4().hex}")

    def __enter__(self) -> str:
        return self.uri

    def __exit__(self, *exc_info) -> None:
        self._fs.delete(self._path, True)
