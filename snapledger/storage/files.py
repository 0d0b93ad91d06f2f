"""File operations that the DataFrame API lacks, implemented with the session's Hadoop file systems."""

import re
from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import SparkSession

from snapledger.session import shared_folder

# Deletes a folder recursively. A missing folder is not an error.
Remover = Callable[[str], None]


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in a path, since Spark readers treat every path as a glob."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class FileSystem:
    """A wrapper around the Hadoop file system that contains ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._configuration = spark._jsc.hadoopConfiguration()
        self._system = self._path(root).getFileSystem(self._configuration)
        self.root: str = self._system.makeQualified(self._path(root)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def names(self, folder: str) -> list[str]:
        """Return the sorted names directly inside ``folder``, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        return sorted(
            path.rpartition("/")[2]
            for path in self._paths(self._system.listStatus(self._path(folder)))
        )

    def matching(self, folder: str, pattern: str) -> list[str]:
        """Return the sorted paths under ``folder`` that match a glob pattern."""
        return sorted(self._paths(self._glob(folder, pattern)))

    def has_match(self, folder: str, pattern: str) -> bool:
        return bool(self._glob(folder, pattern))

    def is_folder(self, path: str) -> bool:
        return self._system.isDirectory(self._path(path))

    def make_folder(self, path: str) -> None:
        if not self._system.mkdirs(self._path(path)):
            raise OSError(f"cannot create {path}")

    def write_text(self, path: str, text: str = "") -> None:
        self.write_bytes(path, text.encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        """Create a small file. Never overwrites an existing file."""
        stream = self._system.create(self._path(path), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def copy(self, source: str, destination: str) -> None:
        """Copy a small file or folder to a path that does not exist yet."""
        src_path = self._path(source)
        dst_path = self._path(destination)
        delete_source = overwrite = False
        self._jvm.org.apache.hadoop.fs.FileUtil.copy(
            self._system,
            src_path,
            self._system,
            dst_path,
            delete_source,
            overwrite,
            self._configuration,
        )

    def rename(self, source: str, destination: str) -> None:
        if not self._system.rename(self._path(source), self._path(destination)):
            raise OSError(f"cannot rename {source} to {destination}")

    def _glob(self, folder: str, pattern: str):
        return self._system.globStatus(self._path(f"{escape_glob(folder)}/{pattern}"))

    def _paths(self, statuses) -> list[str]:
        """Extract paths from file statuses, joining them in the JVM to avoid a slow Py4J call per path."""
        if not statuses:
            return []
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        return (
            getattr(self._jvm, "scala.Predef")
            .genericWrapArray(paths)
            .mkString("\0")
            .split("\0")
        )


class WriteOnceSetting:
    """A short text setting stored in a file. The value is immutable after the first write."""

    def __init__(self, fs: FileSystem, name: str):
        self._files, self._path = fs, f"{fs.root}/{name}"

    def stored(self) -> str | None:
        return (
            self._files.read_text(self._path)
            if self._files.exists(self._path)
            else None
        )

    def fix(self, value: str) -> None:
        if not self._files.exists(self._path):
            self._files.write_text(self._path, value)


class Workspace(FileSystem):
    """A new, uniquely named folder under ``spark.checkpoint.dir`` for the stores and streams of one job.

    :meth:`remove` is the only code in the library that deletes a file, and it reaches no further than the folder
    that this object created.
    """

    def __init__(self, spark: SparkSession, prefix: str):
        super().__init__(spark, f"{shared_folder(spark)}/{prefix}-{uuid4().hex}")
        self.spark = spark
        self.make_folder(self.root)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def remove(self, path: str) -> None:
        """Recursively delete a path inside this workspace. Implements :data:`Remover`."""
        if not path.startswith(self.path("")) or ".." in path.split("/"):
            raise PermissionError(f"{path} was not made in this workspace")
        if not self._system.delete(self._path(path), True) and self.exists(path):
            raise OSError(f"cannot remove {path}")
