"""Incremental merge of new topic events into the event archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from clickledger.operators.messages import parse_events
from clickledger.operators.picking import min_row_per_key
from clickledger.schemas import (
    ARRIVAL_COLUMNS,
    EVENT_COLUMNS,
    EVENT_SCHEMA,
    MESSAGE_SCHEMA,
)
from clickledger.stores.screened import ScreenedTables
from clickledger.stores.versioned import VersionedTable, by_date
from clickledger.workspace import generate_scratch_path


class EventArchive:
    """An archive of ``events``, each tagged with its ``origin``.

    Messages without an event ID are quarantined in the ``unidentified`` table.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.events = VersionedTable(
            spark, f"{path}/events", f"{EVENT_SCHEMA}, origin string"
        )
        self.unidentified = VersionedTable(
            spark, f"{path}/unidentified", MESSAGE_SCHEMA, by_date("broker_time")
        )

    def load(self, events: DataFrame) -> None:
        """Append previously archived events without validation or deduplication."""
        self.events.append(events.withColumn("origin", lit("archive")))

    def merge(self, messages: DataFrame) -> None:
        """Insert the first arrival of each event ID that is not already in the archive.

        New rows are appended atomically, and existing rows are not rewritten.
        """
        staged = ScreenedTables.write(
            parse_events(messages).selectExpr(
                "*", "nvl2(event_id, NULL, 'missing_id') AS reason"
            ),
            generate_scratch_path(self._spark, "parsed"),
            accepted=(*ARRIVAL_COLUMNS, *EVENT_COLUMNS),
            rejected=(*ARRIVAL_COLUMNS, "msg_key", "msg_value"),
        )
        self.unidentified.upsert(staged.rejected(), ["partition_id", "msg_offset"])
        deduped_events = min_row_per_key(
            staged.accepted(), ["event_id"], ARRIVAL_COLUMNS + EVENT_COLUMNS[1:]
        )
        # Deduplicate the archived IDs so a heavily duplicated ID does not skew the join.
        # Hint a sort-merge join: both sides are co-partitioned, and Spark badly underestimates
        # their size.
        existing_ids = self.events.read().select("event_id").distinct().hint("merge")
        new_events = deduped_events.join(existing_ids, "event_id", "anti")
        self.events.append(new_events.withColumn("origin", lit("topic")))
