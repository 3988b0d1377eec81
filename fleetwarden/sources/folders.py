"""Hadoop file system operations that Spark's reader and writer do not provide."""

import re
from collections.abc import Iterator

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob characters in a literal path, since Spark readers treat every path as a glob."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Folder:
    """A folder on shared storage."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._locate = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._locate(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    @property
    def uri(self) -> str:
        """The fully qualified URI of the folder, including the file system scheme."""
        return self._fs.makeQualified(self._locate(self.path)).toString()

    def has(self, name: str) -> bool:
        """Return whether a file or folder exists at the given relative path."""
        return self._fs.exists(self._locate(f"{self.path}/{name}"))

    def find_backwards(self, pattern: str) -> Iterator[str]:
        """Iterate over the names matching a glob in reverse order, fetching each name lazily."""
        statuses = (
            self._fs.globStatus(self._locate(f"{escape_glob(self.path)}/{pattern}"))
            or []
        )
        return (
            statuses[index].getPath().getName()
            for index in reversed(range(len(statuses)))
        )

    def make(self, name: str) -> None:
        """Create a subfolder if it is missing."""
        self._fs.mkdirs(self._locate(f"{self.path}/{name}"))

    def touch(self, name: str) -> None:
        """Create an empty file; fail if it exists."""
        self._fs.create(self._locate(f"{self.path}/{name}"), False).close()
