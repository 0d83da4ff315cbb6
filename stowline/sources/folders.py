"""Small-file operations on any file system Spark can read, using the Hadoop FileSystem API."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder on a local, HDFS or object-store path."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._location = self._hadoop_path(path)
        self._fs = self._location.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    @property
    def address(self) -> str:
        """The fully qualified path, including the scheme."""
        return self._fs.makeQualified(self._location).toString()

    def has(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> bool:
        return self.publish(name, text.encode())

    def publish(self, name: str, content: bytes) -> bool:
        """Write a temporary file and rename it, so readers never see a partial file. Return False if ``name`` exists."""
        temp_path = self._child(f"_draft-{uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        return not self.has(name) and self._fs.rename(temp_path, self._child(name))

    def _child(self, name: str):
        return self._hadoop_path(self._location, name)


def read_first_bytes(spark: SparkSession, uri: str, num_bytes: int) -> bytes:
    """Read up to ``num_bytes`` raw bytes from the start of the file at ``uri``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(spark._jvm.java.net.URI(uri))
    stream = path.getFileSystem(
        spark._jsparkSession.sessionState().newHadoopConf()
    ).open(path)
    try:
        return bytes(stream.readNBytes(num_bytes))
    finally:
        stream.close()


class TempFolder(Folder):
    """A randomly named folder, created on construction. These are the only folders the library deletes."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent.rstrip('/')}/stowline-{uuid4().hex}")
        self._fs.mkdirs(self._location)

    def remove(self) -> None:
        self._fs.delete(self._location, True)

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._location)
