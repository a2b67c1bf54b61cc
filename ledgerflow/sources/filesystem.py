"""File operations not covered by the DataFrame API, for any file system that Spark supports."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on HDFS, an object store or a local disk, accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._path_class = getattr(spark.sparkContext._jvm, "org.apache.hadoop.fs.Path")
        self._handle = self._path_class(path)
        self._fs = self._handle.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    @property
    def uri(self) -> str:
        """The fully qualified URI of the folder, independent of the working directory."""
        return self._fs.makeQualified(self._handle).toString()

    def has(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def stamp(self, name: str) -> dict[str, int]:
        """Return a child path's fingerprint (size and modification time) to detect changes without reading it."""
        child = self._child(name)
        size = self._fs.getContentSummary(child).getLength()
        return {
            "content": size,
            "modified": self._fs.getFileStatus(child).getModificationTime(),
        }

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically, raising ``FileExistsError`` if it already exists."""
        temp_path = self._child(f".{name}.{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._fs.rename(temp_path, self._child(name)):
            raise FileExistsError(f"{self.uri}/{name}")

    def _child(self, name: str):
        return self._path_class(self._handle, name)


class TemporaryFolder(Folder):
    """A randomly named temporary folder under ``parent``. No other kind of folder is ever deleted."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/ledgerflow-scratch-{uuid.uuid4().hex}")

    def remove(self) -> None:
        self._fs.delete(self._handle, True)

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._handle)
