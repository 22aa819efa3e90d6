"""Directory listing and marker file I/O on any file system Spark is configured to access."""

import json
from typing import Any

from pyspark.sql import SparkSession


class Location:
    """A file or folder path, resolved using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, uri: str):
        self.spark = spark
        self.uri = uri.rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.uri}/{name}")

    def absolute(self) -> str:
        """Return the normalized, fully qualified URI, including its scheme."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def has_data(self) -> bool:
        """Return whether this is a file, or a folder with entries other than markers and hidden files."""
        return self.is_file() or bool(self._system.globStatus((self / "[^_.]*")._path))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted, fully qualified URIs of the entries under this folder that match ``pattern``."""
        statuses = self._system.globStatus((self / pattern)._path)
        return sorted(status.getPath().toString() for status in statuses or ())

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        stream = self._system.create(self._path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_json(self) -> Any:
        """Return the parsed JSON, or None if the file is missing or invalid (e.g. truncated by a crash)."""
        try:
            return json.loads(self.read_text()) if self.exists() else None
        except json.JSONDecodeError:
            return None

    def write_json(self, content: Any) -> None:
        self.write_text(json.dumps(content))

    def make_temporary_folder(self) -> None:
        """Create this folder, which must not already exist, and mark it for deletion on application exit."""
        if self.exists():
            raise FileExistsError(self.uri)
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._system.makeQualified(self._path))

    def remove_temporary_folder(self) -> None:
        """Delete this folder immediately if ``make_temporary_folder`` created it; otherwise do nothing."""
        if self._system.cancelDeleteOnExit(self._system.makeQualified(self._path)):
            self._system.delete(self._path, True)
