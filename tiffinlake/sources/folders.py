"""File operations that the DataFrame API lacks, on any Hadoop file system that Spark is configured for."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession


class HadoopFolder:
    """A folder on a Hadoop-compatible file system. File and subfolder names are relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._file_tools = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil")
        self._settings = spark._jsc.hadoopConfiguration()
        self._files = self._hadoop_path(self.path).getFileSystem(self._settings)

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def exists(self, name: str = "") -> bool:
        """Return whether a file or subfolder exists. With no name, check the path itself."""
        return self._files.exists(self._at(name))

    def names(self, subfolder: str = "") -> list[str]:
        """Return the sorted names of a subfolder's direct children, or an empty list if it does not exist."""
        if not self.exists(subfolder):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._files.listStatus(self._at(subfolder))
        )

    def files(self, prefix: str = "") -> Iterator[tuple[str, int]]:
        """Recursively yield each file's name and modification time in epoch milliseconds, skipping in-progress copies."""
        for status in self._files.listStatus(self._at(prefix)):
            name = prefix + status.getPath().getName()
            if status.isDirectory():
                yield from self.files(f"{name}/")
            elif not name.endswith("._COPYING_"):
                yield name, status.getModificationTime()

    def usage(self) -> tuple[int, int]:
        """Return the file count and total size in bytes, including subfolders."""
        summary = self._files.getContentSummary(self._at(""))
        return summary.getFileCount(), summary.getLength()

    def qualified_path(self) -> str:
        """Return the absolute path, including its scheme."""
        return self._files.makeQualified(self._at("")).toString()

    def copy(self, name: str, target_path: str) -> None:
        """Copy a file to a new `target_path` on any file system."""
        # Bypass the local checksum layer, which cannot build a checksum path for file names containing a colon.
        source_fs = (
            self._files.getRawFileSystem()
            if self._files.getScheme() == "file"
            else self._files
        )
        target = self._hadoop_path(target_path)
        target_fs = target.getFileSystem(self._settings)
        self._file_tools.copy(
            source_fs, self._at(name), target_fs, target, False, self._settings
        )

    def make(self, subfolder: str) -> None:
        """Create a subfolder if it does not exist."""
        self._files.mkdirs(self._at(subfolder))

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or subfolder. Raises `OSError` if the target exists or the rename fails."""
        if self.exists(new_name) or not self._files.rename(
            self._at(name), self._at(new_name)
        ):
            raise OSError(
                f"Cannot move {name} to {new_name} in {self.path}. Is another job writing there?"
            )

    def read_text(self, name: str) -> str:
        """Return the contents of a small text file."""
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a small text file atomically by writing a temporary file and renaming it."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._files.create(self._at(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self._files.mkdirs(self._at(name).getParent())
        self.move(temp_name, name)
