"""File system operations not provided by DataFrame readers and writers."""

import uuid
from urllib.parse import unquote

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper for the Hadoop file system at ``location``: local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._hadoop = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._hadoop.exists(self._path(path))

    def size(self, path: str) -> int:
        return self._hadoop.getFileStatus(self._path(path)).getLen()

    def is_inside(self, uri: str, folder: str) -> bool:
        """Return whether a Spark input file URI refers to ``folder`` or a path under it."""
        folder_uri = self._hadoop.makeQualified(self._path(folder)).toString()
        return f"{self._path(unquote(uri)).toString()}/".startswith(f"{folder_uri}/")

    def mounted_path(self, path: str) -> str | None:
        """Return the local OS path, or None on HDFS or an object store."""
        is_mounted = self._hadoop.getUri().getScheme() == "file"
        return self._path(path).toUri().getPath() if is_mounted else None

    def list_names(self, folder: str) -> list[str]:
        """Return the sorted entry names in a folder, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        entries = self._hadoop.listStatus(self._path(folder))
        return sorted(entry.getPath().getName() for entry in entries)

    def make_folder(self, folder: str) -> None:
        self._hadoop.mkdirs(self._path(folder))

    def make_temporary_folder(self, folder: str) -> None:
        """Create a folder that is deleted when the JVM exits. Fail if it already exists."""
        if self.exists(folder):
            raise FileExistsError(folder)
        self.make_folder(folder)
        self._hadoop.deleteOnExit(self._path(folder))

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder. Fail if the target already exists."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._hadoop.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    def read_text(self, path: str) -> str:
        stream = self._hadoop.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_new_text(self, path: str, text: str) -> None:
        """Create a text file atomically by writing a temporary file and renaming it."""
        temp_path = f"{path}.{uuid.uuid4().hex}.tmp"
        stream = self._hadoop.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, path)
