"""Tests for deployment-specific behavior. Cluster sessions are mocked."""

from unittest.mock import MagicMock, patch

import pytest

from clickledger.plans.relational import JDBC_URL_CONF_KEY, create_relational_store
from clickledger.schemas import CAMPAIGN
from clickledger.session import fallback_settings
from clickledger.stores.batches import Batch
from clickledger.stores.database import Database
from clickledger.stores.metric_store import ParquetMetricStore
from clickledger.streaming.runs import await_termination
from clickledger.streaming.totals import RunningTotals
from clickledger.workspace import SHARED_DIR_CONF_KEY, generate_scratch_path
from tests.support import (
    timestamp_at,
    configured,
    make_delta,
    make_df,
    make_message,
    rows,
)


@pytest.fixture
def separate_executors(spark):
    with patch.object(spark.sparkContext, "master", "local-cluster[2,2,1024]"):
        yield


def test_scratch_path_is_under_shared_dir(spark):
    assert generate_scratch_path(spark, "x").startswith(
        spark.conf.get(SHARED_DIR_CONF_KEY)
    )


def test_cluster_without_shared_dir_raises():
    cluster_session = MagicMock()
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match=SHARED_DIR_CONF_KEY):
        generate_scratch_path(cluster_session, "x")


def test_fallback_settings_apply_only_to_unset_keys_and_are_reverted(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with fallback_settings(spark, {configured_key: "99", unset_key: "99"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == (
            "4",
            "99",
        )
    assert spark.conf.get(unset_key, None) is None


def test_cluster_uses_rocksdb_state_store(spark, inbox, separate_executors):
    totals = RunningTotals(spark, inbox.output)
    for _ in range(2):
        inbox.deliver(make_message())
        query = await_termination(totals.start(inbox.stream(), inbox.run))
    assert "rocksdbPutCount" in query.lastProgress.stateOperators[0].customMetrics
    assert rows(totals.read(), "ad_clicks") == [(2,)]


def test_cluster_uses_parquet_instead_of_embedded_database(
    spark, tmp_path, caplog, separate_executors
):
    with pytest.raises(ValueError, match="local session"):
        Database.embedded(spark, str(tmp_path))
    assert isinstance(create_relational_store(spark), ParquetMetricStore)
    assert JDBC_URL_CONF_KEY in caplog.text


def test_relational_store_uses_configured_jdbc_url(spark, tmp_path):
    url = Database.embedded(spark, str(tmp_path)).url
    deltas = make_df(
        spark, [make_delta(CAMPAIGN, timestamp_at(0), "c")], CAMPAIGN.delta_schema
    )
    with configured(spark, {JDBC_URL_CONF_KEY: url}):
        create_relational_store(spark).write(CAMPAIGN, deltas, Batch.single())
    database = Database(spark, url, {"driver": "org.apache.derby.jdbc.EmbeddedDriver"})
    assert (
        database.scalar("SELECT count(*) FROM sys.systables WHERE tabletype = ?", "T")
        == "1"
    )
