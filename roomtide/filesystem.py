"""A minimal wrapper around the Hadoop FileSystem API, for any URI scheme Spark can read."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession


class FileSystemPath:
    """A file or directory on the Hadoop file system resolved from its path."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path_type = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._path_type(path)
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(hadoop_path)

    @property
    def uri(self) -> str:
        """The fully qualified path, including its scheme."""
        return self._path.toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def is_smaller_than(self, num_bytes: int) -> bool:
        """Return whether the total file size is below ``num_bytes``. Stop listing at that limit."""
        files = self._fs.listFiles(self._path, True)
        while num_bytes > 0 and files.hasNext():
            num_bytes -= files.next().getLen()
        return num_bytes > 0

    def names(self, pattern: str) -> list[str]:
        """List entry names matching a regex, which must not contain capture groups or commas."""
        if not self.exists():
            return []
        # Fetch the listing as a single string to avoid a Py4J round trip per entry.
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
            self._fs.listStatus(self._path)
        )
        listing = self._jvm.org.apache.commons.lang3.ArrayUtils.toString(paths)
        return re.findall(rf"/({pattern})(?=,|}}$)", listing)

    def has_data(self) -> bool:
        """Return whether any entries exist, ignoring hidden ones (e.g. from incomplete writes)."""
        entries = self._fs.listStatus(self._path) if self.exists() else ()
        return any(entry.getPath().getName()[0] not in "._" for entry in entries)

    def holds(self, relative_path: str) -> bool:
        return self._fs.exists(self._path_type(self._path, relative_path))

    def remove_subfolder(self, name: str) -> None:
        self._fs.delete(self._path_type(self._path, name), True)
