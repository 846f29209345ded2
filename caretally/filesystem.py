"""File operations not covered by the DataFrame API, for any file system that Spark supports.

This module never deletes or moves files.
"""

import re
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark and Hadoop treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Folder:
    """A directory that may not exist yet. Names and glob patterns are relative to its root."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = str(root).rstrip("/")
        self._jvm = spark._jvm
        self._hadoop_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._file_util = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil")
        self._files = self._hadoop_path(self.root).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def path(self, name: str) -> str:
        """Return the full path for a relative name."""
        return f"{self.root}/{name}"

    def qualified_root(self) -> str:
        """Return the absolute root path, including the file system scheme."""
        return self._files.makeQualified(self._hadoop_path(self.root)).toString()

    def depth(self) -> int:
        """Return the directory's depth below the file system root."""
        return self._hadoop_path(self.qualified_root()).depth()

    def exists(self, name: str) -> bool:
        """Return whether the named file or directory exists."""
        return self._files.exists(self._hadoop_path(self.path(name)))

    def is_file(self, name: str) -> bool:
        """Return whether ``name`` is an existing regular file."""
        return self._files.isFile(self._hadoop_path(self.path(name)))

    def glob(self, pattern: str) -> list[str]:
        """Return the full paths that match a glob pattern."""
        statuses = self._files.globStatus(
            self._hadoop_path(f"{escape_glob(self.root)}/{pattern}")
        )
        return (
            []
            if statuses is None
            else self._as_text(self._file_util.stat2Paths(statuses))
        )

    def names_at_depth(self, depth: int) -> list[str]:
        """List the relative paths of all files and directories at ``depth``, including hidden and empty ones."""
        paths, root_part_count = (
            self._hadoop_path(self.root),
            self.qualified_root().count("/") + 1,
        )
        for _ in range(depth):
            paths = self._file_util.stat2Paths(self._files.listStatus(paths))
        relative_parts = (
            path.split("/")[root_part_count:] for path in self._as_text(paths)
        )
        return ["/".join(parts) for parts in relative_parts if len(parts) == depth]

    def length_and_time(self, name: str) -> tuple[int, int]:
        """Return a file's size in bytes and its modification time in epoch milliseconds."""
        status = self._files.getFileStatus(self._hadoop_path(self.path(name)))
        return status.getLen(), status.getModificationTime()

    def copy(self, name: str, target: "Folder", target_name: str) -> None:
        """Stream a file to another directory, ignoring any checksum sidecar file."""
        source_fs = (
            self._files.getRawFileSystem()
            if self._files.getUri().getScheme() == "file"
            else self._files
        )
        with (
            closing(source_fs.open(self._hadoop_path(self.path(name)))) as input_stream,
            closing(
                target._files.create(self._hadoop_path(target.path(target_name)))
            ) as output_stream,
        ):
            input_stream.transferTo(output_stream)

    def count_files(self, name: str) -> int:
        """Count the files in a subdirectory recursively."""
        return self._files.getContentSummary(
            self._hadoop_path(self.path(name))
        ).getFileCount()

    def read_text(self, name: str) -> str:
        """Read a small text file, returning an empty string if it does not exist."""
        if not self.exists(name):
            return ""
        with closing(self._files.open(self._hadoop_path(self.path(name)))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file."""
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write a small binary file."""
        with closing(self._files.create(self._hadoop_path(self.path(name)))) as stream:
            stream.write(bytearray(content))

    def allows_unicode_names(self) -> bool:
        """Return whether non-ASCII names are safe. On a local disk, a JVM without a UTF-8 locale corrupts them."""
        is_local = self._files.getUri().getScheme() == "file"
        return (
            not is_local or self._jvm.System.getProperty("sun.jnu.encoding") == "UTF-8"
        )

    def _as_text(self, paths: JavaObject) -> list[str]:
        """Convert a JVM array of paths to strings, fetching them all in one call."""
        joined = (
            getattr(self._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
        )
        return joined.split("\0") if joined else []
