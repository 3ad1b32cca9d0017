"""Staged folder overwrites that leave the current data intact if a write fails."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from shelfledger.sources import files


class ReplaceableFolder:
    """A table folder with a staging folder at ``_previous/<name>`` under the same parent.

    A new version is written to the staging folder and the two are then swapped, so the staging folder retains the
    previous version until the next write. If the application crashes between renames, the old version remains
    readable and the next replacement recovers from the interrupted swap. Assumes a single writer.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        parent, _, name = path.rpartition("/")
        self._spare = files.join(parent, "_previous", name)
        self._parked = files.join(parent, "_previous", f"{name}.leaving")

    def current(self) -> str:
        """Return the path of the latest committed version."""
        swap_interrupted = not files.exists(self.spark, self.path) and files.exists(
            self.spark, self._parked
        )
        return self._parked if swap_interrupted else self.path

    @contextmanager
    def replacement(self) -> Iterator[str]:
        """Yield the staging path for a new version, and commit it if the block exits without an error."""
        self.settle()
        yield self._spare
        if files.exists(self.spark, self.path):
            files.rename(self.spark, self.path, self._parked)
        files.rename(self.spark, self._spare, self.path)
        self.settle()
        self.spark.catalog.refreshByPath(self.path)

    def settle(self) -> None:
        """Complete a pending swap, or roll it back if the new version was never moved into place."""
        if files.exists(self.spark, self._parked):
            files.rename(
                self.spark,
                self._parked,
                self._spare if files.exists(self.spark, self.path) else self.path,
            )
