"""Read and write event CSVs: a header, six columns, no timestamp, and empty fields as nulls."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id

from clickledger.functions.expressions import aliased_exprs
from clickledger.operators.csv_events import with_headers
from clickledger.operators.csv_records import (
    join_quoted_lines,
    get_header_candidates,
    profile_files,
)
from clickledger.operators.lookup import join_lookup
from clickledger.schemas import CSV_SCHEMA, conform_to_schema
from clickledger.workspace import Scratch, checkpointed

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable (one task reads each file), so limit their size.
_ROWS_PER_FILE = 2_000_000


def write_events_csv(events: DataFrame, path: str) -> None:
    """Export events to a new directory of CSVs with headers. Empty strings are written as nulls."""
    writer = conform_to_schema(events, CSV_SCHEMA).write.option(
        "maxRecordsPerFile", _ROWS_PER_FILE
    )
    writer.csv(path, emptyValue="", **_CSV_OPTIONS)


def read_events_csv(
    spark: SparkSession, path: str, streaming: bool = False
) -> DataFrame:
    """Read CSV files in the export format, failing on a header mismatch or malformed record.

    For files of unknown quality use ``read_records`` and ``validate_lines``.
    """
    reader = spark.readStream if streaming else spark.read
    return reader.csv(
        path,
        schema=CSV_SCHEMA,
        multiLine=True,
        enforceSchema=False,
        mode="FAILFAST",
        **_CSV_OPTIONS,
    )


def read_text(
    spark: SparkSession,
    path: str,
    streaming: bool = False,
    line_sep: str = "\n",
    max_batch_files: int | None = None,
) -> DataFrame:
    """Recursively read the lines of all files, each with its file path and split start offset."""
    # With the default maxFileAge, a stream would skip files moved in a week after being written.
    reader = (
        spark.readStream.option("maxFileAge", "36500d") if streaming else spark.read
    )
    if max_batch_files:
        reader = reader.option("maxFilesPerTrigger", max_batch_files)
    lines = reader.schema("line_text string").text(
        path, lineSep=line_sep, recursiveFileLookup=True
    )
    return lines.selectExpr(
        "_metadata.file_path AS file_id",
        "_metadata.file_block_start AS split_start",
        "line_text",
    )


def number_lines(lines: DataFrame, scratch: Scratch) -> DataFrame:
    """Add a 1-based ``line_no`` per file. ``lines`` must come directly from ``read_text``.

    Lines are numbered within each split, then offset by the line count of the preceding splits,
    so a large file never passes through a single task. The input is materialized once in the
    scratch directory because a second scan might produce different splits.
    """
    indexed_lines = scratch.store(
        lines.withColumn("position", monotonically_increasing_id())
    )
    lines_before = "sum(lines) OVER (PARTITION BY file_id ORDER BY split_start) - lines"
    splits = (
        indexed_lines.groupBy("file_id", "split_start")
        .agg(*aliased_exprs(first_position="min(position)", lines="count(*)"))
        .selectExpr(
            "file_id", "split_start", f"{lines_before} - first_position + 1 AS shift"
        )
    )
    return join_lookup(
        indexed_lines, checkpointed(splits), ["file_id", "split_start"]
    ).selectExpr("file_id", "position + shift AS line_no", "line_text")


def read_records(spark: SparkSession, path: str, scratch: Scratch) -> DataFrame:
    """Recursively read CSV records. The result is valid only while the scratch directory exists.

    ``with_headers`` is applied here so that validation does not have to assemble records twice.
    """
    lines = number_lines(read_text(spark, path), scratch)
    file_profiles = profile_files(lines)
    records = join_quoted_lines(lines, files=file_profiles)
    return with_headers(records, get_header_candidates(records, file_profiles))
