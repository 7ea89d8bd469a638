"""Small-file I/O and listings on any Spark file system: local, HDFS or an object store."""

import re
import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed through the Hadoop FileSystem API. Names are relative to the folder."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        self._glob_filter = spark._jvm.org.apache.hadoop.fs.GlobFilter
        self._path = self._path_class(path)
        self._store = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the scheme."""
        return self._store.makeQualified(self._path).toUri().toASCIIString()

    @property
    def arrow_uri(self) -> str:
        """The URI for PyArrow, which uses the ``s3`` scheme instead of Hadoop's ``s3a``."""
        return re.sub("^s3a:", "s3:", self.uri)

    @property
    def is_mounted(self) -> bool:
        """Whether the folder is on a local or network-mounted file system."""
        return self.uri.startswith("file:")

    def create(self) -> None:
        self._store.mkdirs(self._path)

    def has(self, name: str) -> bool:
        return self._store.exists(self._child(name))

    def names_in(self, name: str) -> list[str]:
        """Return the sorted names of the entries in a subfolder."""
        entries = self._store.listStatus(self._child(name))
        return sorted(entry.getPath().getName() for entry in entries)

    def names_like(self, pattern: str) -> list[str]:
        """Return the sorted names of the entries that match a glob ``pattern``."""
        entries = self._store.listStatus(self._path, self._glob_filter(pattern))
        return sorted(entry.getPath().getName() for entry in entries)

    def count_like(self, pattern: str) -> int:
        return len(self._store.listStatus(self._path, self._glob_filter(pattern)))

    def size_of(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files in a subfolder."""
        return self._store.getContentSummary(self._child(name)).getLength()

    def read_text(self, name: str) -> str:
        stream = self._store.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a file atomically, never overwriting an existing one."""
        temp_path = self._child(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._store.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._store.rename(temp_path, self._child(name)):
            raise FileExistsError(f"{self.uri}/{name}")

    def _child(self, name: str):
        return self._path_class(self._path, name)
