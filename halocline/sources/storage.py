"""Path utilities for any file system Spark is configured to use: local, HDFS or an object store."""

import uuid

from pyspark.sql import SparkSession


class StoragePath:
    """Hadoop FileSystem wrapper for directory and small-file operations that Spark's readers and writers lack."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._made_here = False
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(hadoop_path)
        self._text = self._path.toString()

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> "StoragePath":
        return StoragePath(self._spark, f"{self}/{name}")

    def url(self) -> str:
        """Return the path in the URI format that Spark uses for ``_metadata.file_path``."""
        return self._path.toUri().toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._files.getContentSummary(self._path).getLength()

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of entries in this directory that match a glob pattern."""
        return [
            status.getPath().getName()
            for status in self._files.globStatus((self / pattern)._path) or []
        ]

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create a small text file. An existing file is never overwritten."""
        temp_path = StoragePath(self._spark, f"{self}.{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path._path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self.exists() or not self._files.rename(temp_path._path, self._path):
            raise FileExistsError(str(self))

    def make_folder(self) -> None:
        if self.exists():
            raise FileExistsError(str(self))
        self._made_here = self._files.mkdirs(self._path)

    def remove(self) -> None:
        """Recursively delete the directory, which must have been created by `make_folder` on this instance."""
        self._require_own()
        self._files.delete(self._path, True)

    def remove_on_exit(self) -> None:
        """Like `remove`, but defer deletion until the application exits."""
        self._require_own()
        self._files.deleteOnExit(self._path)

    def _require_own(self) -> None:
        if not self._made_here:
            raise PermissionError(
                f"{self} was not created by this run and will not be removed."
            )
