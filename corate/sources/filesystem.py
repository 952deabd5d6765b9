"""Hadoop file system operations that DataFrame readers and writers do not provide."""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession


class SharedPath:
    """A file or directory on storage accessible from every node in the cluster."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(location)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.location = location

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def names(self) -> list[str]:
        """Return the directory's entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        ]

    def size(self) -> int:
        """Return the total size of this path in bytes, including subdirectories."""
        return self._fs.getContentSummary(self._path).getLength()

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        self.publish(text.encode())

    def publish(self, content: bytes) -> None:
        """Create the file atomically, raising ``FileExistsError`` if it already exists."""
        temp_file = SharedPath(self._spark, f"{self.location}.{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_file._path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        if self.exists() or not self._fs.rename(temp_file._path, self._path):
            raise FileExistsError(self.location)

    def delete(self) -> None:
        self._fs.delete(self._path, True)

    def delete_on_exit(self) -> None:
        """Create the directory and register it for deletion when the application exits."""
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)


def overwrite_output(
    df: DataFrame, path: str, file_format: str, **options: bool | str
) -> None:
    """Write ``df`` to ``path``, overwriting existing data only if a previous run produced it.

    The first run creates an empty marker file next to the path before writing. This lets an
    interrupted run be retried while preventing a mistyped path from overwriting input data.
    """
    parent, name = posixpath.split(path.rstrip("/"))
    marker = SharedPath(df.sparkSession, posixpath.join(parent, f"_{name}.output"))
    if not marker.exists():
        if SharedPath(df.sparkSession, path).names():
            raise FileExistsError(
                f"{path} holds data that is not the output of an earlier run."
            )
        marker.publish_text("")
    df.write.save(path, file_format, "overwrite", **options)
