"""Path operations on any file system configured for Spark."""

from __future__ import annotations

from pyspark.sql import SparkSession


class FileSystem:
    """Minimal Hadoop file system wrapper for publishing and locating Parquet directories.

    No operation overwrites an existing path, and an instance can only delete directories it created.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._hadoop = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._made: set[str] = set()

    def exists(self, path: str) -> bool:
        return self._hadoop.exists(self._path(path))

    def uri(self, path: str) -> str:
        """Return the fully qualified URI, with the scheme and authority non-Hadoop libraries need."""
        return self._hadoop.makeQualified(self._path(path)).toUri().toASCIIString()

    def matches(self, pattern: str) -> list[str]:
        """Return the names of the entries matching a glob pattern."""
        statuses = self._hadoop.globStatus(self._path(pattern)) or ()
        return [status.getPath().getName() for status in statuses]

    def last_match(self, pattern: str) -> str | None:
        """Return the name of the last glob match in sort order, or None if nothing matches."""
        statuses = self._hadoop.globStatus(self._path(pattern))
        return statuses[len(statuses) - 1].getPath().getName() if statuses else None

    def read_text(self, path: str) -> str:
        stream = self._hadoop.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write text to a new file, failing if it already exists."""
        stream = self._hadoop.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def make_folder(self, path: str) -> None:
        """Create a directory, failing if the path already exists."""
        self._require_absent(path)
        self._hadoop.mkdirs(self._path(path))
        self._made.add(path)

    def rename(self, source: str, target: str) -> None:
        """Move a directory to an unused path. This instance does not gain ownership by moving it."""
        self._require_absent(target)
        self._hadoop.mkdirs(self._path(target).getParent())
        if not self._hadoop.rename(self._path(source), self._path(target)):
            raise OSError(f"could not rename {source} to {target}")
        if source in self._made:
            self._made.remove(source)
            self._made.add(target)

    def remove(self, path: str) -> None:
        """Recursively delete a directory created by this instance."""
        self._require_own(path)
        self._hadoop.delete(self._path(path), True)
        self._made.remove(path)

    def _require_absent(self, path: str) -> None:
        if self.exists(path):
            raise FileExistsError(
                f"{path} exists; is another job writing to the same table?"
            )

    def _require_own(self, path: str) -> None:
        if path not in self._made:
            raise PermissionError(f"{path} was not made by this run")
