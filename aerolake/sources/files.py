"""A Hadoop FileSystem wrapper for the few file operations that the DataFrame API does not provide."""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop file system. Methods take relative paths and never delete or overwrite a file."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = str(location).rstrip("/")
        self._jvm = spark._jvm
        self._new_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._new_path(self.location).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def __truediv__(self, relative_path: str) -> str:
        return f"{self.location}/{relative_path}" if relative_path else self.location

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves to the same location in every session."""
        return self._fs.makeQualified(self._new_path(self.location)).toString()

    def exists(self, relative_path: str = "") -> bool:
        """Return whether the file or directory exists. File system errors propagate."""
        return self._fs.exists(self._new_path(self / relative_path))

    def make(self) -> None:
        """Create this directory if it does not exist."""
        self._fs.mkdirs(self._new_path(self.location))

    def glob(self, pattern: str) -> list[str]:
        """Return the matching relative paths, sorted. They are fetched as one string to avoid a Py4J call per path."""
        statuses = self._fs.globStatus(self._new_path(self / pattern))
        if not statuses:
            return []
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined_paths = getattr(
            self._jvm, "org.apache.commons.lang3.ArrayUtils"
        ).toString(paths)[1:-1]
        root = paths[0].toString().rsplit("/", pattern.count("/") + 1)[0] + "/"
        return sorted(joined_paths.removeprefix(root).split(f",{root}"))

    def size(self, pattern: str) -> int:
        """Return the total size in bytes of all matching files and directories."""
        statuses = self._fs.globStatus(self._new_path(self / pattern)) or []
        return sum(
            self._fs.getContentSummary(status.getPath()).getLength()
            for status in statuses
        )

    def create(self, relative_path: str, text: str = "") -> None:
        """Create a small text file. Raises an error if it already exists."""
        stream = self._fs.create(self._new_path(self / relative_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, source: str, target: str) -> None:
        """Rename a file or directory without overwriting. Tolerates the same rename by a concurrent job."""
        source_path = self._new_path(self / source)
        target_path = self._new_path(self / target)
        self._fs.mkdirs(target_path.getParent())
        try:
            if self._fs.exists(target_path) or not self._fs.rename(
                source_path, target_path
            ):
                raise OSError(f"Cannot rename {self / source} to {target}")
        except (OSError, Py4JJavaError):
            if self._fs.exists(source_path) or not self._fs.exists(target_path):
                raise

    def read(self, relative_path: str) -> str:
        """Read a small file as text."""
        stream = self._fs.open(self._new_path(self / relative_path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()
