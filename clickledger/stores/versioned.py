"""Versioned Parquet tables with atomic commits.

Overwriting a Parquet partition deletes it before the new files are in place, so a crash in
between loses data. Here every change is written to a new folder and takes effect only when a small
manifest of the current folders is committed. Until then, readers see the previous version.
"""

import json
import time
import uuid
from collections.abc import Callable, Container, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, format_string, lit

from clickledger.files import Location
from clickledger.functions.times import utc_date, utc_hour
from clickledger.schemas import conform_to_schema, create_empty_df
from clickledger.session import fallback_settings
from clickledger.stores.batches import Batch
from clickledger.workspace import cached

# Each table partition is a separate file, so even tiny ones are worth spreading across tasks.
_SMALL_PARTITION_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"
}

# How long a table version stays readable after it has been superseded.
RETENTION_CONF_KEY = "spark.clickledger.retentionSeconds"
_DEFAULT_RETENTION_SECONDS = 3600


class PartitionSpec(NamedTuple):
    """A partition column's name and the expression for its path-safe, non-null value."""

    name: str
    label: Column


def by_date(time: str) -> PartitionSpec:
    return PartitionSpec("date", utc_date(time).cast("string"))


def by_hour(time: str) -> PartitionSpec:
    return PartitionSpec(
        "hour", format_string("%sT%02d", by_date(time).label, utc_hour(time))
    )


def tier_of(folder: str) -> int:
    """Return the number of times a data folder's rows have been compacted."""
    return int(folder.split("/")[1].partition("-")[2] or 0)


def _manifest_name(version: int) -> str:
    return f"versions/{version:012d}.json"


class _Manifest(NamedTuple):
    """One table version: the folders of each partition and the last committed batch of each run."""

    version: int
    division: str
    parts: dict[str, list[str]]
    batches: dict[str, int]

    def folders_of(self, partitions: Iterable[str]) -> set[str]:
        return {
            folder
            for partition in partitions
            for folder in self.parts.get(partition, [])
        }


class VersionedTable:
    """A table in which each change is all or nothing. It takes one writer at a time.

    A change rewrites only the parts it touches. A writer deletes what it has written itself once
    that has been superseded for the retention time. It deletes nothing else; ``superseded`` also
    tells what earlier writers have left behind.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partitioning: PartitionSpec | None = None,
    ):
        self._spark = spark
        self._schema = schema
        self._root = Location(spark, path)
        self._divided = partitioning is not None
        self._division = partitioning or PartitionSpec("part", lit("all"))
        self._version = 0
        self._own: set[str] = set()
        self._superseded_at: dict[str, float] = {}

    def version(self) -> int:
        return self._listing().version

    def parts(self) -> list[str]:
        return sorted(self.folders())

    def folders(self) -> dict[str, list[str]]:
        return self._listing().parts

    def has_batch(self, batch: Batch) -> bool:
        return batch.batch_id <= self._listing().batches.get(batch.run_id, -1)

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Return a snapshot of the table or the given partitions, unaffected by later commits."""
        current = self.folders()
        selected = current if partitions is None else partitions
        return self.read_folders(
            [folder for p in selected for folder in current.get(p, [])]
        )

    def append(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Append rows. If given, ``batch`` is recorded in the commit and skipped on replay."""
        if not (batch and self.has_batch(batch)):
            self._change(self._listing(), df, batch, keep_stored=True)

    def replace(
        self, df: DataFrame, partitions: Iterable[str] = (), batch: Batch | None = None
    ) -> None:
        """Overwrite the partitions present in ``df`` and drop any others in ``partitions``."""
        manifest = self._listing()
        self._change(manifest, df, batch, dropped=manifest.folders_of(partitions))

    def compact(
        self, folders: Sequence[str], combine: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Replace the given folders with their combined rows at the next compaction tier."""
        df = combine(self.read_folders(folders))
        tier = max(map(tier_of, folders)) + 1
        self._change(
            self._listing(), df, dropped=set(folders), keep_stored=True, tier=tier
        )

    def merge(
        self,
        df: DataFrame,
        combine: Callable[[DataFrame, DataFrame], DataFrame],
        batch: Batch | None = None,
    ) -> None:
        """Overwrite the partitions present in ``df`` with ``combine(existing_df, df)``.

        If given, ``batch`` is recorded in the same commit and skipped on replay.
        """
        if batch and self.has_batch(batch):
            return
        manifest = self._listing()
        df = conform_to_schema(df, self._schema)
        if not manifest.parts:
            self._change(manifest, combine(self.read(()), df), batch)
            return
        with cached(df):
            affected = {
                value
                for (value,) in df.select(self._division.label).distinct().collect()
            }
            if affected:
                merged_df = combine(self.read(affected), df)
                self._change(
                    manifest, merged_df, batch, dropped=manifest.folders_of(affected)
                )

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert rows on ``keys`` using null-safe equality. Keys must be unique within ``df``."""

        def apply_upsert(stored: DataFrame, new: DataFrame) -> DataFrame:
            join_condition = expr(
                " AND ".join(f"stored.{key} <=> new.{key}" for key in keys)
            )
            return (
                stored.alias("stored")
                .join(new.alias("new"), join_condition, "anti")
                .union(new)
            )

        self.merge(df, apply_upsert)

    def superseded(self) -> list[str]:
        """List unreferenced folders: those replaced or left behind by uncommitted writes."""
        current = self._listing().folders_of(self.parts())
        write_dirs = [f"data/{name}" for name in (self._root / "data").names()]
        folders = [
            f"{path}/{name}"
            for path in write_dirs
            for name in (self._root / path).names()
        ]
        return [
            f"{self._root.path}/{folder}" for folder in folders if folder not in current
        ]

    def read_folders(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return create_empty_df(self._spark, self._schema)
        paths = (f"{self._root.path}/{folder}" for folder in folders)
        return self._spark.read.schema(self._schema).parquet(*paths)

    def _change(
        self,
        manifest: _Manifest,
        df: DataFrame,
        batch: Batch | None = None,
        dropped: Container[str] = (),
        keep_stored: bool = False,
        tier: int = 0,
    ) -> None:
        """Commit the version after ``manifest``. Fails if another writer already committed it."""
        new_folders = self._write(df, tier)
        partitions = {
            value: retained
            for value, folders in manifest.parts.items()
            if (retained := [folder for folder in folders if folder not in dropped])
        }
        for value, folder in new_folders.items():
            partitions[value] = (
                [*partitions.get(value, []), folder] if keep_stored else [folder]
            )
        batches = manifest.batches | dict([batch] if batch else [])
        if (partitions, batches) == (manifest.parts, manifest.batches):
            return
        updated = _Manifest(
            manifest.version + 1, manifest.division, partitions, batches
        )
        (self._root / _manifest_name(updated.version)).create_text(
            json.dumps(updated._asdict())
        )
        self._own |= set(new_folders.values())
        self._expire(in_use=updated.folders_of(partitions))

    def _expire(self, in_use: set[str]) -> None:
        """Delete this writer's superseded folders once their retention period has passed."""
        now = time.monotonic()
        self._superseded_at |= dict.fromkeys(self._own - in_use, now)
        self._own &= in_use
        retention = float(
            self._spark.conf.get(RETENTION_CONF_KEY, str(_DEFAULT_RETENTION_SECONDS))
        )
        for folder, superseded_at in list(self._superseded_at.items()):
            if now - superseded_at >= retention:
                (self._root / folder).remove()
                del self._superseded_at[folder]
                write_dir = self._root / folder.rpartition("/")[0]
                if not write_dir.names():
                    write_dir.remove()

    def _write(self, df: DataFrame, tier: int) -> dict[str, str]:
        """Write ``df`` to a new folder and return the subfolder for each partition value."""
        partition_col, value_expr = self._division
        folder = f"data/{uuid.uuid4().hex}-{tier}"
        output_df = conform_to_schema(df, self._schema).withColumn(
            partition_col, value_expr
        )
        if self._divided:
            # Unlike repartitioning, this coalesces small partitions and still splits skewed ones.
            output_df = output_df.hint("rebalance", partition_col)
        with fallback_settings(output_df.sparkSession, _SMALL_PARTITION_SETTINGS):
            output_df.write.partitionBy(partition_col).parquet(
                (self._root / folder).path
            )
        partition_dirs = (self._root / folder).names()
        if not partition_dirs:
            (self._root / folder).remove()
        return {name.split("=")[1]: f"{folder}/{name}" for name in partition_dirs}

    def _listing(self) -> _Manifest:
        if not self._version:
            manifest_files = (self._root / "versions").names()
            if not manifest_files:
                return _Manifest(0, self._division.name, {}, {})
            self._version = int(manifest_files[-1].removesuffix(".json"))
        while (self._root / _manifest_name(self._version + 1)).exists():
            self._version += 1
        manifest = _Manifest(
            **json.loads((self._root / _manifest_name(self._version)).read_text())
        )
        if manifest.division != self._division.name:
            raise ValueError(f"{self._root.path} is divided by {manifest.division}")
        return manifest
