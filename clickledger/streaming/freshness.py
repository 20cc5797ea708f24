"""Throughput and data freshness log for the metrics stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from clickledger.stores.batches import BatchTable
from clickledger.streaming.deltas import BatchReport

_REPORT_FIELD_TYPES = {
    "stamp": "bigint",
    "messages": "bigint",
    "clicks": "bigint",
    "first_arrival": "double",
    "mean_arrival": "double",
    "started": "double",
    "stored": "double",
}


class FreshnessLog:
    """Logs one row per stored batch. Pass ``record`` as the stream's ``on_stored`` callback."""

    def __init__(self, spark: SparkSession, path: str):
        schema = ", ".join(
            f"{name} {data_type}" for name, data_type in _REPORT_FIELD_TYPES.items()
        )
        self._table = BatchTable(spark, path, schema)

    def record(self, report: BatchReport) -> None:
        columns = {name: lit(getattr(report, name)) for name in _REPORT_FIELD_TYPES}
        report_df = self._table.spark.range(1, numPartitions=1).withColumns(columns)
        self._table.write(report_df, report.batch)

    def read(self) -> DataFrame:
        """Return each batch's clicks per second of processing and arrival-to-storage latency.

        ``batch_time`` matches the batch's stored metrics, so it can be used as a join key.
        """
        return self._table.read(with_batch=True).selectExpr(
            "batch_id",
            "timestamp_seconds(stamp) AS batch_time",
            "messages",
            "clicks",
            "stored - started AS processing_seconds",
            "try_divide(clicks, stored - started) AS clicks_per_second",
            "stored - mean_arrival AS mean_delay_seconds",
            "stored - first_arrival AS max_delay_seconds",
        )
