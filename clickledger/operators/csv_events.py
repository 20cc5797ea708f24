"""Parse events from the lines of CSV files, each with its own header and column order.

The input has ``file_id``, ``line_no`` and ``line_text``; a file's first line is its header.
Each line is a complete record unless the optional ``unclosed`` column flags it as incomplete.
Headers are joined to the lines as a lookup, so even a single large file is parsed in parallel.
Header parsing is skipped for lines that have already been through ``with_headers``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from clickledger.functions.csv_text import parse_csv_fields
from clickledger.functions.expressions import aliased_exprs, select_without_inlining
from clickledger.functions.numbers import price
from clickledger.operators.lookup import join_lookup
from clickledger.schemas import CSV_COLUMNS
from clickledger.workspace import checkpointed

REJECTED_LINE_COLUMNS = ("file_id", "line_no", "line_text", "reason")


def _parse_headers(lines: DataFrame) -> DataFrame:
    """Return each file's header line number, event column positions and missing columns."""
    required = "array({})".format(", ".join(f"'{name}'" for name in CSV_COLUMNS))
    return (
        lines.groupBy("file_id")
        .agg(
            *aliased_exprs(
                header_no="min(line_no)", header="min_by(line_text, line_no)"
            )
        )
        .withColumn("names", parse_csv_fields("header"))
        .selectExpr(
            "file_id",
            "header_no",
            f"transform({required}, name -> int(array_position(names, name)) - 1) AS positions",
            f"array_join(array_except({required}, names), ',') AS missing_columns",
        )
    )


def with_headers(lines: DataFrame, header_candidates: DataFrame) -> DataFrame:
    """Add header metadata, parsed from each file's first line in ``header_candidates``."""
    return join_lookup(
        lines, checkpointed(_parse_headers(header_candidates)), ["file_id"]
    )


def _parse_lines(lines: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Parse the requested event columns from each line and add its rejection reason, if any."""
    raw_fields = {
        name: expr(f"nullif(get(fields, positions[{index}]), '')")
        for index, name in enumerate(CSV_COLUMNS)
    }
    reason = f"""
        CASE WHEN missing_columns <> '' THEN 'missing_columns: ' || missing_columns
             WHEN {"unclosed" if "unclosed" in lines.columns else "false"} THEN 'unclosed_quote'
             WHEN price_text IS NOT NULL AND cost_per_click IS NULL THEN 'bad_price' END
    """
    lines_with_headers = (
        lines if "header_no" in lines.columns else with_headers(lines, lines)
    )
    parsed = (
        lines_with_headers.withColumn("fields", parse_csv_fields("line_text"))
        .withColumns(raw_fields)
        .withColumnRenamed("cost_per_click", "price_text")
        .withColumn("cost_per_click", price("price_text"))
        .select(
            "*",
            *aliased_exprs(
                is_data="line_no > header_no AND line_text <> ''", reason=reason
            ),
        )
    )
    line_columns = [
        "file_id",
        "line_no",
        "line_text",
        "header_no",
        "missing_columns",
        "is_data",
    ]
    return select_without_inlining(parsed, line_columns, ["reason", *columns])


def validate_lines(lines: DataFrame) -> DataFrame:
    """Parse data lines into events without timestamps; ``reason`` is null for accepted lines.

    A file missing an event column is rejected entirely, header included. A line is rejected if
    it has a non-numeric price or an unclosed quote. Empty and missing fields become null, and
    extra fields are ignored.
    """
    return (
        _parse_lines(lines, CSV_COLUMNS)
        .filter("is_data OR (line_no = header_no AND reason <> 'bad_price')")
        .select(*REJECTED_LINE_COLUMNS, *CSV_COLUMNS)
    )


def build_file_report(lines: DataFrame) -> DataFrame:
    """Report each file's missing columns and its data, empty, accepted and rejected line counts."""
    counts = aliased_exprs(
        data_lines="count_if(is_data)",
        empty_lines="count_if(line_no > header_no AND line_text = '')",
        accepted_lines="count_if(is_data AND reason IS NULL)",
        rejected_lines="count_if(is_data AND reason IS NOT NULL)",
    )
    return _parse_lines(lines).groupBy("file_id", "missing_columns").agg(*counts)


def find_duplicate_files(lines: DataFrame) -> DataFrame:
    """Find files with the same header and lines as a file with a lower id (``first_file_id``).

    A file's fingerprint sums two 64-bit hashes of each line, so it is independent of line numbers
    and order, and no task needs the whole file. Header-only files contain no data and
    are skipped.
    """
    hashes = {
        f"hash_{seed}": f"sum(CAST(xxhash64({seed}, line_text) AS decimal(20, 0)))"
        for seed in (1, 2)
    }
    hashes["header_hash"] = "min_by(xxhash64(line_text), line_no)"
    fingerprints = lines.groupBy("file_id").agg(
        *aliased_exprs(line_count="count(*)", **hashes)
    )
    files = checkpointed(fingerprints.filter("line_count > 1"))
    fingerprint_columns = ["line_count", *hashes]
    first_files = files.groupBy(*fingerprint_columns).agg(
        *aliased_exprs(first_file_id="min(file_id)")
    )
    return (
        join_lookup(files, first_files, fingerprint_columns)
        .filter("file_id > first_file_id")
        .select("file_id", "first_file_id", "line_count")
    )
