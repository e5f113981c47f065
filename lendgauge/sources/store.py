"""Storage for a job's outputs."""

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from json import JSONDecodeError
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from lendgauge.errors import MissingInputError
from lendgauge.session import map_concurrently, get_checkpoint_dir
from lendgauge.sources import files
from lendgauge.sources.commits import CommitLog


class Store:
    """Named Parquet tables and JSON documents in `<output_dir>/<job>`.

    Writing to an existing name overwrites it. Write related outputs to a `draft` and read them from `current`, so that
    readers always see a consistent snapshot. If no output directory is given, a new one is used under the cluster's
    shared checkpoint directory.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str | None, job: str, prefix: str = ""
    ):
        self.spark = spark
        self.job = job
        self.output_dir = str(
            output_dir or f"{get_checkpoint_dir(spark)}/lendgauge-{uuid.uuid4().hex}"
        )
        self._prefix = prefix

    def of(self, job: str) -> "Store":
        """Return the store of another job in the same output directory."""
        return Store(self.spark, self.output_dir, job)

    def within(self, folder: str) -> "Store":
        """Return a store for the same job, rooted at a subdirectory of this one."""
        return Store(self.spark, self.output_dir, self.job, f"{self._prefix}{folder}/")

    def path(self, name: str = "") -> str:
        """Return the full path of an output."""
        return f"{self.output_dir}/{self.job}/{self._prefix}{name}"

    @property
    def commits(self) -> CommitLog:
        """The commit log of all published versions."""
        return CommitLog(self.spark, self.path("commits"))

    @contextmanager
    def draft(self, **notes: Any) -> Iterator["Store"]:
        """Yield an empty staging store, and atomically commit its outputs as the next version if the block succeeds.

        After an error or interruption, the previous version stays current. The commit records `outputs` and `notes`.
        """
        folder = f"versions/{uuid.uuid4().hex}"
        try:
            yield self.within(folder)
        except Exception as exc:
            exc.add_note(
                f"Nothing was published. What had been written is in {self.path(folder)}."
            )
            raise
        record = {
            "folder": folder,
            "outputs": files.list_names(self.spark, self.path(folder)),
            **notes,
        }
        self.commits.append(record, built_on=self.commits.latest_version())

    def version(self, version_number: int) -> "Store":
        """Return the immutable snapshot of a published version. Version numbers start at 1."""
        return self.within(self.commits.read(version_number)["folder"])

    def current(self) -> "Store":
        """Return the latest snapshot, unaffected by later commits, or this store if it has no versions."""
        return (
            self.version(version_number)
            if (version_number := self.commits.latest_version())
            else self
        )

    def has(self, name: str) -> bool:
        """Return whether a table was fully written, based on its `_SUCCESS` marker."""
        return files.exists(self.spark, self.path(f"{name}/_SUCCESS"))

    def find(self, name: str) -> DataFrame | None:
        """Read a table, or return None if it is missing."""
        return self.spark.read.parquet(self.path(name)) if self.has(name) else None

    def read(self, name: str) -> DataFrame:
        """Read a table, or raise `MissingInputError` naming the job that produces it."""
        if (df := self.find(name)) is None:
            raise MissingInputError(
                f"{self.path(name)} is missing. Run the '{self.job}' stage first."
            )
        return df

    def _reread(self, name: str, df: DataFrame) -> DataFrame:
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table and read it back, so that downstream steps don't recompute it."""
        df.write.parquet(self.path(name), mode="overwrite")
        return self._reread(name, df)

    def write_all(self, **builders: Callable[[], DataFrame]) -> dict[str, DataFrame]:
        """Build and write independent tables concurrently."""
        return map_concurrently(
            self.spark, lambda name: self.write(name, builders[name]()), builders
        )

    def write_csv(self, name: str, df: DataFrame) -> None:
        """Write a table as standard CSV with a header, preserving string values exactly."""
        options = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
        writer = df.write.option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
        writer.csv(
            self.path(name), mode="overwrite", header=True, escape='"', **options
        )

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append rows to a table and return the full table."""
        df.write.parquet(self.path(name), mode="append")
        return self._reread(name, df)

    def replace_partitions(
        self, name: str, df: DataFrame, partition_by: Sequence[str]
    ) -> None:
        """Overwrite only the partitions present in `df` (dynamic partition overwrite)."""
        writer = df.write.option("partitionOverwriteMode", "dynamic").partitionBy(
            *partition_by
        )
        writer.parquet(self.path(name), mode="overwrite")

    def write_json(self, name: str, document: Any) -> None:
        """Write a JSON document."""
        files.write_json(self.spark, self.path(f"{name}.json"), document)

    def find_json(self, name: str) -> Any:
        """Read a JSON document, or return None if it is missing or was truncated by an interrupted write."""
        path = self.path(f"{name}.json")
        try:
            return (
                files.read_json(self.spark, path)
                if files.exists(self.spark, path)
                else None
            )
        except JSONDecodeError:
            return None

    def pointer(self, name: str) -> dict | None:
        """Return the latest complete record written by `point_to`, including its `version` (starting at 1)."""
        records = filter(
            None, (self.find_json(f"{name}/manifest_{slot}") for slot in (0, 1))
        )
        return max(records, key=lambda record: record["version"], default=None)

    def point_to(self, name: str, record: dict) -> None:
        """Write a new pointer version. Two files alternate, so the old version stays valid until the write completes."""
        version = (self.pointer(name) or {"version": 0})["version"] + 1
        self.write_json(f"{name}/manifest_{version % 2}", record | {"version": version})

    def publish(self, name: str, df: DataFrame) -> None:
        """Replace a table that may have concurrent readers: write to the inactive directory, then swap the pointer."""
        folder = "b" if (self.pointer(name) or {}).get("folder") == "a" else "a"
        self.write(f"{name}/{folder}", df)
        self.point_to(name, {"folder": folder})

    def published(self, name: str) -> DataFrame:
        """Read the current version of a published table."""
        if (pointer := self.pointer(name)) is None:
            raise MissingInputError(f"Nothing has been published in {self.path(name)}.")
        return self.read(f"{name}/{pointer['folder']}")


def checkpoint_columnar(df: DataFrame) -> DataFrame:
    """Checkpoint to Parquet. Prefer this to `checkpoint` for wide tables whose readers benefit from column pruning."""
    return Store(df.sparkSession, None, "pinned").write("rows", df)
