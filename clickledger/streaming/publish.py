"""Publish a stream of events to a topic."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from clickledger.operators.messages import encode_events
from clickledger.sources.topics import Topic
from clickledger.streaming.runs import Run, start_foreach_batch


def start_publishing(events: DataFrame, topic: Topic, run: Run) -> StreamingQuery:
    """Publish timestamped events with at-least-once delivery: a failed batch is resent in full."""
    return start_foreach_batch(
        encode_events(events), lambda df, _: topic.publish(df), run, "publish"
    )
