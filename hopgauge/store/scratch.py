"""Temporary folders that a job creates and cleans up."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from hopgauge.session import materialized, get_checkpoint_folder
from hopgauge.store.folders import Folder


class ScratchFolder(Folder):
    """A temporary folder with a random name. The library never deletes any other folder."""

    def __init__(self, spark: SparkSession, parent: str, label: str) -> None:
        super().__init__(spark, f"{parent}/{label}-{uuid.uuid4().hex}")
        self.create()

    def hand_over(self, subfolder: str, target: Folder) -> None:
        """Move a subfolder's files to ``target`` on the same file system, with unique names."""
        target.create()
        prefix = uuid.uuid4().hex
        for file_name in self.names_in(subfolder):
            source = self._path(f"{subfolder}/{file_name}")
            if not self._system.rename(source, target._path(f"{prefix}-{file_name}")):
                raise OSError(
                    f"cannot move {self.url}/{subfolder}/{file_name} to {target.url}"
                )

    def remove(self) -> None:
        """Recursively delete the folder and its contents."""
        self._system.delete(self._path(""), True)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that materializes DataFrames on shared storage until the block exits."""
    folder = ScratchFolder(spark, get_checkpoint_folder(spark), "temporary")
    try:
        yield lambda df: materialized(df, f"{folder.url}/{uuid.uuid4().hex}")
    finally:
        folder.remove()
