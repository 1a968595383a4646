"""Hadoop FileSystem operations that the DataFrame API does not provide."""

import uuid

from pyspark.sql import SparkSession


class Location:
    """A file or directory on any file system that Spark is configured for."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._path.toString()

    def qualified(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.getFileStatus(self._path).isFile()

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._files.getContentSummary(self._path).getLength()

    def stamp(self) -> str:
        """Return a fingerprint of the size and modification time, for detecting rewrites."""
        return f"{self.size()}@{self._files.getFileStatus(self._path).getModificationTime()}"

    def child_names(self) -> list[str]:
        return sorted(
            child.getPath().getName() for child in self._files.listStatus(self._path)
        )

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_folder(self) -> None:
        self._files.mkdirs(self._path)

    def remove(self) -> None:
        self._files.delete(self._path, True)

    def move_to(self, path: str) -> None:
        """Rename to ``path`` on the same file system, failing if the target exists."""
        target = self._new_path(path)
        self._files.mkdirs(target.getParent())
        if self._files.exists(target) or not self._files.rename(self._path, target):
            raise OSError(f"Could not move {self} to {path}.")

    def create_text(self, text: str) -> None:
        """Create a text file atomically, failing if it already exists."""
        temp_path = self._new_path(self._path.getParent(), f".draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self.exists() or not self._files.rename(temp_path, self._path):
            raise FileExistsError(f"Another writer has already made {self}.")
