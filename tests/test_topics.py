import json
from dataclasses import replace
from unittest.mock import MagicMock, patch

import pytest
from pyspark.sql import DataFrameWriter

from clickledger.addresses import open_topic
from clickledger.files import Location
from clickledger.jobs.archive import EventArchive
from clickledger.jobs.consume import Consumer
from clickledger.operators.messages import encode_events
from clickledger.sources.topics import FolderTopic
from tests.support import (
    timestamp_at,
    event,
    make_df,
    make_message,
    make_messages_df,
    rows,
)


def test_folder_topic_partitions_by_key_with_increasing_offsets(spark, tmp_path):
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    messages = encode_events(
        make_df(spark, [event(n, campaign_id=f"c{n % 40}") for n in range(200)])
    )
    topic.publish(messages)
    (max_offset,) = max(rows(topic.read(), "msg_offset"))
    topic.publish(messages)
    assert len(set(rows(topic.read(), "msg_offset"))) == 400
    assert topic.read(dict.fromkeys(range(8), max_offset + 1)).count() == 200
    key_partitions = set(rows(topic.read(), "msg_key", "partition_id"))
    assert len(key_partitions) == 40
    assert {partition for _, partition in key_partitions} == set(range(8))


def test_publish_does_not_read_existing_messages(spark, tmp_path):
    topic = FolderTopic(spark, str(tmp_path))
    messages = encode_events(make_df(spark, [event()]))
    topic.publish(messages)
    [existing_file] = tmp_path.glob("*/*/*.parquet")
    content = existing_file.read_bytes()
    existing_file.write_text("made unreadable for this test")
    topic.publish(messages)
    existing_file.write_bytes(content)
    assert len(set(rows(topic.read(), "msg_offset"))) == 2


def test_publish_does_not_read_back_new_messages(spark, tmp_path):
    topic = FolderTopic(spark, str(tmp_path))
    with patch.object(FolderTopic, "read", side_effect=AssertionError("read back")):
        topic.publish(encode_events(make_df(spark, [event()] * 9)))
    (max_offset,) = max(rows(topic.read(), "msg_offset"))
    assert Location(spark, topic.path).names() == [f"before_{max_offset + 1:019d}"]


def test_publish_writes_nothing_for_empty_input(spark, tmp_path):
    topic = FolderTopic(spark, str(tmp_path))
    messages = encode_events(make_df(spark, [event()]))
    for empty_df in (messages.limit(0), messages.exceptAll(messages)):
        topic.publish(empty_df)
    assert Location(spark, topic.path).names() == []


def poll(consumer: Consumer, ending=None) -> list[int]:
    with consumer.poll(ending) as messages:
        return [offset for (offset,) in rows(messages, "msg_offset")]


def test_consumer_resumes_from_committed_offsets(spark, inbox):
    topic = FolderTopic(spark, str(inbox.path))
    inbox.deliver(
        make_message(),
        make_message(),
        make_message(),
        {**make_message(), "partition_id": 1},
    )
    assert poll(Consumer(topic, "g", inbox.output), ending={0: 2}) == [0, 1, 3]
    consumer = Consumer(topic, "g", inbox.output)
    assert poll(consumer, ending={0: 1}) == []
    assert poll(consumer) == [2]
    assert poll(consumer) == []
    assert rows(consumer.positions.read()) == [("g", 0, 3), ("g", 1, 4)]
    assert poll(Consumer(topic, "other", inbox.output)) == [0, 1, 2, 3]


def test_failed_poll_does_not_commit_offsets(spark, inbox):
    inbox.deliver(make_message())
    consumer = Consumer(FolderTopic(spark, str(inbox.path)), "g", inbox.output)
    with pytest.raises(OSError), consumer.poll():
        raise OSError("could not store the messages")
    assert poll(consumer) == [0]


def test_archive_merge_is_atomic_and_idempotent(spark, tmp_path):
    archive = EventArchive(spark, str(tmp_path))
    archive.load(make_df(spark, [event(event_id="old")]))
    messages = make_messages_df(
        spark, [make_message(event_id=event_id) for event_id in ("old", "new", None)]
    )
    with patch.object(Location, "move_to", side_effect=OSError), pytest.raises(OSError):
        archive.merge(messages.filter("msg_offset < 2"))
    assert rows(archive.events.read(), "event_id") == [("old",)]
    for _ in range(2):
        archive.merge(messages)
        merged_rows = rows(archive.events.read(), "event_id", "origin")
        assert merged_rows == [("new", "topic"), ("old", "archive")]
        assert rows(archive.unidentified.read(), "msg_offset") == [(2,)]


class TestKafkaOptions:
    """Verify Kafka connector options using mocks and a dummy address, without a broker."""

    CONNECTION = {"kafka.bootstrap.servers": "one:9092,two:9092", "minPartitions": "64"}

    @pytest.fixture
    def topic(self):
        address = "kafka://one:9092,two:9092/ads"
        spark = MagicMock()
        admin = getattr(
            spark._jvm, "org.apache.kafka.clients.admin.AdminClient"
        ).create()
        admin.describeTopics().allTopicNames().get().get().partitions().size.return_value = (
            2
        )
        return open_topic(
            spark, address, max_batch=500, options={"minPartitions": "64"}
        )

    @pytest.mark.parametrize(
        ("start", "option", "value"),
        [
            ("latest", "startingOffsets", "latest"),
            ({1: 7}, "startingOffsets", '{"ads": {"0": -2, "1": 7}}'),
            (timestamp_at(0.0005), "startingTimestamp", "1704067200001"),
        ],
    )
    def test_stream_accepts_starting_offsets_or_timestamp(
        self, topic, start, option, value
    ):
        topic.stream(start)
        assert (
            topic.spark.readStream.format().option().load.call_args.kwargs[option]
            == value
        )

    def test_options_override_default_starting_offsets(self, topic):
        replace(topic, options={"startingOffsets": "latest"}).stream()
        load = topic.spark.readStream.format().option().load
        assert load.call_args.kwargs["startingOffsets"] == "latest"

    def test_stream_defaults_to_earliest_offsets_with_rate_limit(self, topic):
        topic.stream()
        topic.spark.readStream.format.assert_called_once_with("kafka")
        option_mock = topic.spark.readStream.format.return_value.option
        option_mock.assert_called_once_with("maxOffsetsPerTrigger", 500)
        option_mock.return_value.load.assert_called_once_with(
            subscribe="ads", startingOffsets="earliest", **self.CONNECTION
        )

    def test_read_sets_offsets_for_all_partitions_and_returns_messages(
        self, spark, topic
    ):
        record = {
            "key": b"k",
            "value": b"v",
            "partition": 1,
            "offset": 7,
            "timestamp": timestamp_at(0),
        }
        schema = "key binary, value binary, partition int, offset bigint, timestamp timestamp"
        load = topic.spark.read.format.return_value.load
        load.return_value = make_df(spark, [record], schema)
        assert rows(topic.read({1: 7}, {0: 9})) == [(1, 7, timestamp_at(0), b"k", b"v")]
        assert json.loads(load.call_args.kwargs["startingOffsets"]) == {
            "ads": {"0": -2, "1": 7}
        }
        assert json.loads(load.call_args.kwargs["endingOffsets"]) == {
            "ads": {"0": 9, "1": -1}
        }

    def test_publish_sends_key_and_value(self, spark, topic):
        with patch.object(DataFrameWriter, "save", autospec=True) as save:
            topic.publish(encode_events(make_df(spark, [event()])))
        assert save.call_args.kwargs == {"topic": "ads", **self.CONNECTION}
        assert save.call_args.args[0]._df.dtypes == [
            ("key", "binary"),
            ("value", "binary"),
        ]
