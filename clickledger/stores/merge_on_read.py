"""A merge-on-read table whose append cost depends on batch size rather than table size."""

from collections import defaultdict
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from clickledger.stores.batches import Batch
from clickledger.stores.versioned import PartitionSpec, VersionedTable, tier_of

# Compaction threshold: this many folders in one tier are merged into one folder in the next tier.
FOLDERS_PER_TIER = 12


class MergeOnReadTable:
    """Appends batches as they arrive and merges related rows with ``combine`` at read time.

    ``combine`` must preserve the schema and each row's partition, and return the same result on
    partially merged input. Each partition uses tiered compaction, so both its folder count and
    its write amplification grow only logarithmically with the number of batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        combine: Callable[[DataFrame], DataFrame],
        division: PartitionSpec | None = None,
    ):
        self.appended = VersionedTable(spark, path, schema, division)
        self._combine = combine

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the merged rows. Partitions with a single folder are read without a shuffle."""
        folders = self.appended.folders()
        folder_groups = [
            folders.get(key, [])
            for key in (folders if partitions is None else partitions)
        ]
        merged_df = self.appended.read_folders(
            [group[0] for group in folder_groups if len(group) == 1]
        )
        unmerged_folders = [
            folder for group in folder_groups if len(group) > 1 for folder in group
        ]
        if not unmerged_folders:
            return merged_df
        return merged_df.unionByName(
            self._combine(self.appended.read_folders(unmerged_folders))
        )

    def add(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Append pre-merged rows unless ``batch`` was already committed, then compact full tiers."""
        self.appended.append(df, batch)
        while full_tiers := self._full_tiers():
            self.appended.compact(full_tiers[min(full_tiers)], self._combine)

    def _full_tiers(self) -> dict[int, list[str]]:
        """Return the folders due for compaction, by tier. The threshold applies per partition."""
        full_tiers = defaultdict(list)
        for folders in self.appended.folders().values():
            for tier in set(map(tier_of, folders)):
                tier_folders = [folder for folder in folders if tier_of(folder) == tier]
                if len(tier_folders) >= FOLDERS_PER_TIER:
                    full_tiers[tier] += tier_folders
        return full_tiers
