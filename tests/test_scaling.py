"""Test physical plan properties that affect performance on large, skewed data."""

import pytest

from clickledger.operators.clicks import attribute_clicks
from clickledger.operators.csv_events import validate_lines
from clickledger.operators.lookup import join_lookup
from clickledger.operators.messages import validate_messages
from clickledger.plans.catalog import all_queries
from clickledger.sources.tables import open_message_topic, read_table
from tests.support import configured, get_physical_plan, rows


@pytest.mark.parametrize(
    "name",
    [
        "campaign_metrics",
        "ad_metrics",
        "ad_totals",
        "ad_metrics_over_time",
        "dedupe_events",
        "hour_of_week_profile",
        "reconcile_campaign_and_ad_deltas",
    ],
)
def test_query_shuffles_once_after_partial_aggregation(spark, sample_dir, name):
    plan = get_physical_plan(all_queries()[name](spark, sample_dir))
    _, pre_shuffle_plan = plan.split("Exchange")
    assert "partial_" in pre_shuffle_plan


def test_metrics_scan_prunes_unused_columns(spark, sample_dir):
    plan = get_physical_plan(all_queries()["campaign_metrics"](spark, sample_dir))
    assert (
        "struct<event_type:string,campaign_id:string,cost_per_click:decimal(18,6)>"
        in plan
    )


def test_filters_do_not_reparse_messages(spark, sample_dir):
    validated_df = validate_messages(read_table(spark, sample_dir, "ad_messages"))
    plan = get_physical_plan(validated_df.filter("reason IS NULL AND partition_id = 3"))
    assert plan.count("from_json") == 1
    assert "EqualTo(partition_id,3)" in plan


def test_filters_do_not_reparse_csv_lines(spark, sample_dir):
    validated_df = validate_lines(read_table(spark, sample_dir, "event_csv_lines"))
    assert (
        get_physical_plan(validated_df.filter("reason IS NULL")).count(
            "regexp_extract_all"
        )
        == 1
    )


def test_offset_bounds_are_pushed_down_to_scan(spark, sample_dir):
    plan = get_physical_plan(
        open_message_topic(spark, sample_dir).read(starting={1: 7, 2: 9})
    )
    assert "Or(Not(EqualTo(partition_id,1)),GreaterThanOrEqual(msg_offset,7))" in plan


@pytest.mark.parametrize("partitions", [8, 33, 1000])
def test_offset_bounds_apply_for_any_partition_count(spark, sample_dir, partitions):
    high_offsets = {partition: 2**40 + partition for partition in range(1, partitions)}
    topic = open_message_topic(spark, sample_dir)
    assert set(rows(topic.read(high_offsets, high_offsets), "partition_id")) == {(0,)}
    assert topic.read(ending=high_offsets).count() == topic.read().count()


def compute_max_task_share(df) -> float:
    partition_ids = df.selectExpr("spark_partition_id() AS task", "*").toArrow()["task"]
    return max(partition_ids.value_counts().field("counts").to_pylist()) / len(
        partition_ids
    )


def test_join_broadcasts_small_lookup_and_mitigates_skew_otherwise(spark):
    facts = spark.range(30_000).selectExpr(
        "id", "if(id % 10 > 0, 0, nullif(id, 10)) AS key"
    )
    lookup = spark.range(100).selectExpr("id AS key", "-id AS value")
    broadcast_df, shuffled_df = (
        join_lookup(facts, lookup, ["key"], limit) for limit in (10_000, 100)
    )
    assert "SortMergeJoin" not in get_physical_plan(broadcast_df)
    assert "SortMergeJoin" in get_physical_plan(shuffled_df)
    assert (
        rows(broadcast_df)
        == rows(shuffled_df)
        == rows(facts.join(lookup, "key", "left"))
    )
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert compute_max_task_share(shuffled_df) < 0.5


@pytest.mark.parametrize("hot_key", ["0", "NULL"])
def test_duplicate_rows_stay_distributed_without_exploding_lookup(spark, hot_key):
    facts = spark.range(0, 200_000, numPartitions=16).selectExpr(
        f"if(id % 10 > 0, {hot_key}, id) AS key"
    )
    lookup = spark.range(50_000).selectExpr("id AS key", "-id AS value")
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = join_lookup(facts, lookup, ["key"], broadcast_bytes=100)
        assert "Generate" not in get_physical_plan(joined_df)
        assert compute_max_task_share(joined_df) < 0.1


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("broadcast_bytes", [0, 200])
def test_skew_join_matches_standard_join(spark, how, broadcast_bytes):
    facts = spark.range(2_000).selectExpr(
        "id", "if(id % 2 = 0, id % 4, nullif(id, 7)) AS key"
    )
    lookup = spark.range(100).selectExpr("nullif(id div 2, 2) AS key", "-id AS value")
    joined_df = join_lookup(facts, lookup, ["key"], broadcast_bytes, how)
    assert rows(joined_df) == rows(facts.join(lookup, "key", how))


def test_attribution_distributes_duplicate_clicks_across_tasks(spark):
    events = spark.range(0, 200_000, numPartitions=16).selectExpr(
        "md5(string(id)) AS event_id",
        "timestamp_seconds(if(id % 10 = 0, 0, 60)) AS event_time",
        "if(id % 10 = 0, 'impression', 'click') AS event_type",
        *(
            f"if(id % 100 = 1, string(id), 'x') AS {name}"
            for name in ("user_id", "ad_id")
        ),
        "'c' AS campaign_id",
    )
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert compute_max_task_share(attribute_clicks(events)) < 0.3
