"""File operations that Spark has no API for, on any Hadoop-compatible file system."""

from __future__ import annotations

import re
import uuid
from urllib.parse import quote

from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop file system. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        root = self._hadoop_path(path)
        self._system = root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.url = self._system.makeQualified(root).toString()

    @property
    def pattern(self) -> str:
        """The URL with glob characters escaped so that Spark's readers treat them literally."""
        return re.sub(r"[][{}*?\\]", r"\\\g<0>", self.url)

    @property
    def arrow_url(self) -> str:
        """The URL for PyArrow's file systems, which tasks use to access individual files."""
        return quote(re.sub(r"\As3[an]:", "s3:", self.url), safe=":/@")

    def _path(self, name: str):
        return self._hadoop_path(f"{self.url}/{name}")

    def create(self) -> None:
        """Create the folder if it does not exist."""
        self._system.mkdirs(self._path(""))

    def exists(self, name: str) -> bool:
        """Return whether the file or folder exists."""
        return self._system.exists(self._path(name))

    def names_in(self, name: str) -> list[str]:
        """List the entry names in a subfolder, or return an empty list if it does not exist."""
        if not self.exists(name):
            return []
        return [
            entry.getPath().getName()
            for entry in self._system.listStatus(self._path(name))
        ]

    def mean_file_bytes(self, name: str) -> float:
        """Return the mean size in bytes of the files in a subfolder."""
        summary = self._system.getContentSummary(self._path(name))
        return summary.getLength() / max(summary.getFileCount(), 1)

    def read_text(self, name: str) -> str:
        """Read a small file as UTF-8 text."""
        stream = self._system.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a small text file atomically; raise ``FileExistsError`` if it already exists."""
        temp_path = self._path(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(name) or not self._system.rename(temp_path, self._path(name)):
            raise FileExistsError(f"{self.url}/{name}")
