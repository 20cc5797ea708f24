"""Maintenance and audit jobs for the metrics history. Jobs that modify it work on a copy."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from clickledger.jobs.history import (
    History,
    upsert_to_keyed_store,
    deduplicate_campaign_deltas,
)
from clickledger.operators.history import find_level_mismatches, find_outages
from clickledger.plans.shared_sql import (
    round_to_cents,
    delta_measures,
    event_measures,
    exact,
    to_utc,
)
from clickledger.schemas import AD, CAMPAIGN
from clickledger.sources.tables import read_table
from clickledger.stores.metric_store import KeyedMetricStore
from clickledger.stores.versioned import by_date
from clickledger.workspace import generate_scratch_path


def backfill_metrics_by_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill hourly ad metrics from archived events, grouped by event time."""
    history = History(spark, generate_scratch_path(spark, "ad-history"), AD)
    history.backfill(read_table(spark, data_dir, "ad_events"))
    return history.read().select(*AD.delta_columns)


BACKFILL_METRICS_BY_EVENT_TIME_SQL = f"""
    SELECT campaign_id, ad_id, {event_measures("ad_")},
        date_trunc('hour', {to_utc("event_time")}) AS batch_time
    FROM ad_events WHERE event_time IS NOT NULL GROUP BY campaign_id, ad_id, batch_time
"""


def restate_history_from_events(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2024, 2, 19),
    end: date = date(2024, 2, 26),
) -> DataFrame:
    """Return the campaign history with ``[start, end)`` recomputed by hour from archived events."""
    history = History(spark, generate_scratch_path(spark, "campaign-history"), CAMPAIGN)
    history.append(read_table(spark, data_dir, "campaign_deltas"))
    history.restate(read_table(spark, data_dir, "ad_events"), start, end)
    return history.read().drop("grain")


RESTATE_HISTORY_FROM_EVENTS_SQL = f"""
    SELECT * REPLACE ({to_utc("batch_time")} AS batch_time), false AS restated FROM campaign_deltas
    WHERE {to_utc("batch_time")}::DATE NOT BETWEEN '2024-02-19' AND '2024-02-25'
    UNION ALL
    SELECT campaign_id, {event_measures()}, date_trunc('hour', {to_utc("event_time")}) AS hour, true
    FROM ad_events WHERE {to_utc("event_time")}::DATE BETWEEN '2024-02-19' AND '2024-02-25'
    GROUP BY campaign_id, hour
"""


def compact_stored_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the ad history to daily grain, except for its most recent week."""
    history = History(spark, generate_scratch_path(spark, "ad-history"), AD)
    history.append(read_table(spark, data_dir, "ad_deltas"))
    history.compact(keep_days=7)
    return history.read().drop("restated")


COMPACT_STORED_DELTAS_SQL = f"""
    WITH dated AS (
        SELECT * REPLACE ({to_utc("batch_time")} AS batch_time), {to_utc("batch_time")}::DATE AS day
        FROM ad_deltas
    ),
    cutoff AS (SELECT max(day) - 7 FROM dated)
    SELECT * EXCLUDE day, 'batch' AS grain FROM dated WHERE day >= (FROM cutoff)
    UNION ALL
    SELECT campaign_id, ad_id, {delta_measures("ad")}, day::TIMESTAMP, 'day'
    FROM dated WHERE day < (FROM cutoff) GROUP BY campaign_id, ad_id, day
"""


def copy_history_to_keyed_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the append-only campaign history into a store keyed by campaign and batch."""
    store = KeyedMetricStore(
        spark, generate_scratch_path(spark, "keyed-metrics"), divide=by_date
    )
    upsert_to_keyed_store(
        read_table(spark, data_dir, "campaign_deltas"), CAMPAIGN, store
    )
    return store.read(CAMPAIGN)


COPY_HISTORY_TO_KEYED_STORE_SQL = f"""
    SELECT * REPLACE ({to_utc("batch_time")} AS batch_time) FROM campaign_deltas
    WHERE campaign_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY campaign_id, batch_time
        ORDER BY campaign_interactions DESC, campaign_clicks DESC, campaign_impressions DESC,
            campaign_cost DESC, campaign_ctr DESC
    ) = 1
"""


def repair_replayed_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicates caused by retries and crashes from the campaign history."""
    return deduplicate_campaign_deltas(
        read_table(spark, data_dir, "campaign_deltas"),
        read_table(spark, data_dir, "ad_deltas"),
        generate_scratch_path(spark, "repaired-history"),
    ).accepted()


REPAIR_REPLAYED_DELTAS_SQL = f"""
    SELECT DISTINCT * REPLACE ({to_utc("batch_time")} AS batch_time)
    FROM campaign_deltas SEMI JOIN ad_deltas USING (batch_time)
"""


def reconcile_campaign_and_ad_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mismatches between the campaign and ad delta tables, by batch and campaign."""
    return find_level_mismatches(
        read_table(spark, data_dir, "campaign_deltas"),
        read_table(spark, data_dir, "ad_deltas"),
    )


def _batch_sums(level: str) -> str:
    return f"""
        SELECT {to_utc("batch_time")} AS stamp, campaign_id,
            sum({level}_clicks)::BIGINT AS {level}_clicks,
            sum({level}_impressions)::BIGINT AS {level}_impressions,
            {round_to_cents(f"sum({exact(f'{level}_cost')})")} AS {level}_cost
        FROM {level}_deltas GROUP BY stamp, campaign_id
    """


RECONCILE_CAMPAIGN_AND_AD_DELTAS_SQL = f"""
    SELECT coalesce(c.stamp, a.stamp) AS batch_time,
        coalesce(c.campaign_id, a.campaign_id) AS campaign_id,
        CASE WHEN a.stamp IS NULL THEN 'no_ad_rows' WHEN c.stamp IS NULL THEN 'no_campaign_row'
             ELSE 'differs' END AS issue,
        campaign_clicks, campaign_impressions, campaign_cost, ad_clicks, ad_impressions, ad_cost
    FROM ({_batch_sums("campaign")}) c FULL JOIN ({_batch_sums("ad")}) a
        ON c.stamp = a.stamp AND c.campaign_id IS NOT DISTINCT FROM a.campaign_id
    WHERE campaign_clicks IS DISTINCT FROM ad_clicks OR campaign_impressions <> ad_impressions
        OR campaign_cost <> ad_cost
"""


def batch_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gaps of over an hour between stored batches, each with its catch-up batch."""
    return find_outages(read_table(spark, data_dir, "campaign_deltas"))


BATCH_OUTAGES_SQL = f"""
    WITH gaps AS (
        SELECT lag(batch_time) OVER (ORDER BY batch_time) AS earlier, batch_time AS later,
            sum(campaign_interactions)::BIGINT AS catchup_interactions
        FROM campaign_deltas GROUP BY batch_time
    )
    SELECT {to_utc("earlier")} AS gap_start, {to_utc("later")} AS gap_end,
        (epoch_us(later) - epoch_us(earlier)) // 1000000 AS gap_seconds, catchup_interactions
    FROM gaps WHERE epoch_us(later) - epoch_us(earlier) > 3600000000
"""
