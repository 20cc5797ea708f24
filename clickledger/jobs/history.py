"""Metric history maintenance: backfill, restatement, compaction, deduplication and copying.

Jobs are idempotent: they can be interrupted and rerun without losing or duplicating data.
"""

import logging
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, expr, lit

from clickledger.functions.times import DAY, HOUR
from clickledger.operators.history import downsample_deltas, mark_replays, dedupe_deltas
from clickledger.operators.metrics import aggregate_by_event_time
from clickledger.schemas import CAMPAIGN, Level
from clickledger.stores.batches import Batch
from clickledger.stores.metric_store import MetricStore
from clickledger.stores.screened import ScreenedTables
from clickledger.stores.versioned import PartitionSpec, VersionedTable, by_date
from clickledger.workspace import cached

logger = logging.getLogger(__name__)

# Partition label suffix that identifies compacted partitions without scanning them.
_COMPACTED_SUFFIX = "_day"


class History:
    """One level's deltas in a table divided by date. A job rewrites only the dates it concerns.

    Beside the stored columns, ``grain`` tells whether a row is a 'batch' or a compacted 'day',
    and ``restated`` whether it replaced rows that were stored before.
    """

    def __init__(self, spark: SparkSession, path: str, level: Level):
        suffix = expr(f"if(grain = 'day', '{_COMPACTED_SUFFIX}', '')")
        partition_spec = PartitionSpec(
            "date", concat(by_date("batch_time").label, suffix)
        )
        schema = f"{level.delta_schema}, grain string, restated boolean"
        self.table = VersionedTable(spark, path, schema, partition_spec)
        self._level = level

    def read(self, start: date | None = None, end: date | None = None) -> DataFrame:
        """Read the dates in ``[start, end)``, pruning other partitions before file listing."""
        return self.table.read(self._parts(start, end))

    def append(self, deltas: DataFrame) -> None:
        """Append deltas to the table. Unlike the other jobs here, this is not idempotent."""
        self.table.append(_with_history_metadata(deltas))

    def take_over(self, store: MetricStore, start: date, end: date) -> None:
        """Overwrite the dates in ``[start, end)`` with the deltas a stream wrote to ``store``."""
        deltas = store.read(self._level, _utc_midnight(start), _utc_midnight(end))
        self.table.replace(_with_history_metadata(deltas), self._parts(start, end))

    def backfill(self, events: DataFrame, bucket_seconds: int = HOUR) -> int:
        """Rebuild every date that has events, aggregating by event time.

        Return the number of events skipped because ``event_time`` is null.
        """
        deltas = aggregate_by_event_time(events, self._level, bucket_seconds)
        self.table.replace(
            _with_history_metadata(deltas), self._compacted_dates_of(events)
        )
        null_time_count = events.filter("event_time IS NULL").count()
        if null_time_count:
            logger.warning(
                "Left %d events without a time out of the backfill", null_time_count
            )
        return null_time_count

    def restate(
        self, events: DataFrame, start: date, end: date, bucket_seconds: int = HOUR
    ) -> None:
        """Recompute and overwrite all dates in ``[start, end)``, clearing those with no events."""
        start_time = lit(_utc_midnight(start))
        end_time = lit(_utc_midnight(end))
        events_in_range = events.filter(
            (col("event_time") >= start_time) & (col("event_time") < end_time)
        )
        deltas = aggregate_by_event_time(events_in_range, self._level, bucket_seconds)
        self.table.replace(
            _with_history_metadata(deltas, restated=True), self._parts(start, end)
        )

    def compact(self, keep_days: int = 7) -> None:
        """Roll up partitions more than ``keep_days`` older than the latest date to daily grain."""
        partitions = self.table.parts()
        if not partitions:
            return
        old_partitions = self._parts(
            None, max(map(_parse_partition_date, partitions)) - timedelta(keep_days)
        )
        dates_to_compact = {
            _parse_partition_date(part)
            for part in old_partitions
            if not part.endswith(_COMPACTED_SUFFIX)
        }
        partitions_to_rewrite = [
            part
            for part in old_partitions
            if _parse_partition_date(part) in dates_to_compact
        ]
        if partitions_to_rewrite:
            daily_deltas = downsample_deltas(
                self.table.read(partitions_to_rewrite), self._level, DAY
            )
            self.table.replace(
                _with_history_metadata(daily_deltas, grain="day"), partitions_to_rewrite
            )

    def _compacted_dates_of(self, events: DataFrame) -> list[str]:
        compacted_partitions = [
            part for part in self.table.parts() if part.endswith(_COMPACTED_SUFFIX)
        ]
        if not compacted_partitions:
            return []
        labels = events.select(
            concat(by_date("event_time").label, lit(_COMPACTED_SUFFIX))
        )
        return [
            part
            for (part,) in labels.filter(labels[0].isin(compacted_partitions))
            .distinct()
            .collect()
        ]

    def _parts(self, start: date | None, end: date | None) -> list[str]:
        return [
            part
            for part in self.table.parts()
            if (start is None or start <= _parse_partition_date(part))
            and (end is None or _parse_partition_date(part) < end)
        ]


def _utc_midnight(day: date) -> datetime:
    return datetime.combine(day, time(), UTC)


def _parse_partition_date(part: str) -> date:
    return date.fromisoformat(part.removesuffix(_COMPACTED_SUFFIX))


def _with_history_metadata(
    deltas: DataFrame, grain: str = "batch", restated: bool = False
) -> DataFrame:
    return deltas.withColumns({"grain": lit(grain), "restated": lit(restated)})


def deduplicate_campaign_deltas(
    campaign_deltas: DataFrame, ad_deltas: DataFrame, path: str
) -> ScreenedTables:
    """Write the deduplicated campaign history, with the removed rows in a separate table."""
    columns = tuple(CAMPAIGN.delta_columns)
    return ScreenedTables.write(
        mark_replays(campaign_deltas.select(*columns), ad_deltas),
        path,
        accepted=columns,
        rejected=(*columns, "reason", "copies"),
    )


def upsert_to_keyed_store(deltas: DataFrame, level: Level, store: MetricStore) -> None:
    """Upsert an append-only history into a keyed store, keeping the most complete row per key."""
    with cached(dedupe_deltas(deltas, level)) as deduped_deltas:
        store.write(level, deduped_deltas, Batch.single())
