"""Compute campaign metrics directly from event CSV files landing in a folder, without a topic."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from clickledger.operators.csv_events import REJECTED_LINE_COLUMNS, validate_lines
from clickledger.operators.csv_records import join_quoted_lines
from clickledger.operators.messages import CAMPAIGN_METRIC_COLUMNS
from clickledger.operators.metrics import aggregate_event_metrics
from clickledger.schemas import CAMPAIGN
from clickledger.sources.event_csv import number_lines, read_text
from clickledger.stores.batches import Batch, BatchTable
from clickledger.stores.screened import ScreenedTables
from clickledger.streaming.runs import Run, start_foreach_batch
from clickledger.workspace import Scratch

_REJECTS_SCHEMA = "file_id string, line_no bigint, line_text string, reason string"


class CsvFolderMetrics:
    """Writes ``metrics`` per file and campaign, and sends invalid files and lines to ``rejects``.

    ``file_id`` is the file's path. If a delivery spans several files, ``delivery_id`` derives
    its id from ``file_id``, and files that arrive together are aggregated under that id. Disable
    ``multiline`` to treat every line as a record, regardless of quoting.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        delivery_id: Column | None = None,
        line_sep: str = "\n",
        multiline: bool = True,
    ):
        self._spark = spark
        self._delivery = col("file_id") if delivery_id is None else delivery_id
        self._line_end = line_sep
        self._multiline = multiline
        schema = f"file_id string, {CAMPAIGN.totals_schema}"
        self.metrics = BatchTable(spark, f"{path}/metrics", schema)
        self.rejects = BatchTable(spark, f"{path}/rejects", _REJECTS_SCHEMA)

    def start(
        self, folder: str, run: Run, max_batch_files: int | None = None
    ) -> StreamingQuery:
        """Process each new file once, even across restarts. Files must appear atomically."""
        text_df = read_text(self._spark, folder, True, self._line_end, max_batch_files)
        return start_foreach_batch(text_df, self._store, run, "csv folder")

    def _store(self, text_df: DataFrame, batch: Batch) -> None:
        with Scratch(self._spark, "csv-batch") as scratch:
            lines = number_lines(text_df, scratch)
            records = (
                join_quoted_lines(lines, self._line_end) if self._multiline else lines
            )
            validated = ScreenedTables.write(
                validate_lines(records),
                scratch.new_path(),
                accepted=("file_id", *CAMPAIGN_METRIC_COLUMNS),
                rejected=REJECTED_LINE_COLUMNS,
            )
            delivery_id = self._delivery.alias("file_id")
            metrics = aggregate_event_metrics(
                validated.accepted(), delivery_id, "campaign_id"
            )
            self.metrics.write(CAMPAIGN.add_prefix(metrics), batch)
            self.rejects.write(validated.rejected(), batch)
