"""Directory operations on the cluster's file system, using the session's credentials."""

from __future__ import annotations

import re
from urllib.parse import quote

from pyarrow.fs import FileInfo, FileSelector, FileSystem
from pyspark.sql import SparkSession

# Hadoop URI schemes that have a different name in Arrow.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


class StoragePath:
    """A file or directory accessible to Spark."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._files = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(path)
        self.uri: str = self._path.toString()

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self.spark, f"{self.uri}/{name}")

    @property
    def arrow_uri(self) -> str:
        return arrow_uri(self.uri)

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_folder(self) -> bool:
        return self._files.isDirectory(self._path)

    def names(self) -> list[str]:
        """List sorted entry names, skipping dotfiles (checksums, in-progress writes). Empty if the path is missing."""
        if not self.exists():
            return []
        return sorted(
            entry.base_name
            for entry in self._entries()
            if not entry.base_name.startswith(".")
        )

    def file_sizes(self) -> dict[str, int]:
        """Map each file name in this directory to its size in bytes, including hidden files."""
        return {
            entry.base_name: entry.size for entry in self._entries() if entry.is_file
        }

    def total_bytes(self) -> int:
        return self._files.getContentSummary(self._path).getLength()

    def partitions(self) -> dict[str, StoragePath]:
        """Return the ``column=value`` partition directories, keyed by partition value."""
        return {
            name.partition("=")[2]: self / name for name in self.names() if "=" in name
        }

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def create(self, text: str = "") -> None:
        """Create a small text file, failing if it already exists."""
        stream = self._files.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def move_to(self, target: StoragePath) -> None:
        if not self._files.rename(self._path, target._path):
            raise OSError(f"could not move {self.uri} to {target.uri}")

    def _entries(self) -> list[FileInfo]:
        """List directory entries with Arrow to avoid several JVM calls per entry."""
        filesystem, root = FileSystem.from_uri(self.arrow_uri)
        return filesystem.get_file_info(FileSelector(root))


def arrow_uri(uri: str) -> str:
    """Convert a Hadoop URI to a ``pyarrow.fs`` URI, for tasks that open files directly."""
    scheme, _, rest = uri.partition(":")
    return f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, safe='/:@')}"


def escape_glob_path(path: str) -> str:
    """Escape ``path`` so that Spark's readers don't treat a name like ``export [1].csv`` as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
