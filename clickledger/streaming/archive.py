"""Archive the topic to a typed table, so that history can be rebuilt after messages expire."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from clickledger.functions.expressions import aliased_exprs
from clickledger.functions.measures import event_sums, round_money
from clickledger.functions.times import utc_date
from clickledger.operators.messages import parse_events_with_arrival
from clickledger.schemas import EVENT_WITH_ARRIVAL_SCHEMA
from clickledger.streaming.runs import Run


def start_archiving(messages: DataFrame, path: str, run: Run) -> StreamingQuery:
    """Write each message as an event with its topic partition and offset, partitioned by event date.

    Spark's file sink records each committed batch's files in a metadata log that readers use, so a
    replayed batch creates no duplicates.
    """
    spark = messages.sparkSession
    run.claim(spark, "archive")
    events = parse_events_with_arrival(messages).withColumn(
        "event_date", utc_date("event_time")
    )
    writer = (
        events.writeStream.format("parquet")
        .partitionBy("event_date")
        .option("path", path)
    )
    return run.start(spark, writer)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"{EVENT_WITH_ARRIVAL_SCHEMA}, event_date date").parquet(
        path
    )


def summarize_archive(archive_df: DataFrame) -> DataFrame:
    """Return the offset range, row counts and event totals per event date and topic partition."""
    coverage_aggs = aliased_exprs(
        stored_rows="count(*)",
        first_offset="min(msg_offset)",
        last_offset="max(msg_offset)",
        event_ids="count(DISTINCT event_id)",
    )
    return (
        archive_df.groupBy("event_date", "partition_id")
        .agg(*coverage_aggs, *event_sums())
        .withColumn("cost", round_money("cost"))
        .drop("interactions")
    )
