"""A versioned log of small JSON commit records. Appending a commit atomically publishes new data."""

from bisect import bisect_left

from pyspark.sql import SparkSession

from lendgauge.errors import IntegrityError, MissingInputError
from lendgauge.sources import files


class CommitLog:
    """An append-only log of atomic, immutable commits, versioned consecutively from 1.

    Uses optimistic concurrency control: if two writers share a base version, the second is rejected. This is guaranteed
    on HDFS. File systems whose rename overwrites the target have a short race window, so use a single writer there.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def _path(self, version: int) -> str:
        return f"{self._folder}/{version:010d}.json"

    def _lacks(self, version: int) -> bool:
        return not files.exists(self._spark, self._path(version))

    def latest_version(self) -> int:
        """Return the latest version, or 0 if the log is empty. Uses binary search to avoid listing a long history."""
        upper_bound = 1
        while not self._lacks(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=self._lacks
        )

    def read(self, version: int) -> dict:
        """Read a commit record, including its `version` field."""
        if self._lacks(version):
            raise MissingInputError(f"There is no version {version} in {self._folder}.")
        return files.read_json(self._spark, self._path(version))

    def latest(self) -> dict | None:
        """Return the latest commit record, or None if the log is empty."""
        return self.read(version) if (version := self.latest_version()) else None

    def append(self, record: dict, built_on: int) -> dict:
        """Commit `record` as version `built_on + 1`, and return it with its `version` field set."""
        record = record | {"version": built_on + 1}
        if not files.write_json_if_absent(
            self._spark, self._path(built_on + 1), record
        ):
            raise IntegrityError(
                f"Another writer has added version {built_on + 1} to {self._folder}. Run again."
            )
        return record
