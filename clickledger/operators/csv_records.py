"""Assemble CSV lines into records whose quoted fields may contain line breaks.

Whether a line ends inside quotes depends on its starting state, so both cases are computed:
``opens`` for a start outside quotes and ``stays`` for a start inside. These state transitions are
composed within blocks of lines and then across blocks, so no single task has to scan a whole file.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, count_if, expr, lag, last, lit

from clickledger.functions.csv_text import ends_inside_quotes
from clickledger.functions.expressions import aliased_exprs
from clickledger.operators.lookup import join_lookup
from clickledger.workspace import checkpointed

BLOCK_LINES = 100_000


def _compose_quote_transitions(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Make ``opens`` and ``stays`` cumulative from the start of the window through each row.

    Each transition either sets the quote state to a constant, preserves it or inverts it.
    """
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    reset_parity = expr("if(opens = stays, int(opens) + turns, NULL)")
    return (
        transitions.withColumn(
            "turns", expr("count_if(opens AND NOT stays)").over(running_window)
        )
        .withColumn("fixed", last(reset_parity, ignorenulls=True).over(running_window))
        .withColumn("opens", expr("(nvl(fixed, 0) + turns) % 2 = 1"))
        .withColumn("stays", expr("(nvl(fixed, 1) + turns) % 2 = 1"))
        .drop("turns", "fixed")
    )


def _compute_block_start_states(lines: DataFrame) -> DataFrame:
    """Find each block's initial quote state and count records ended before it and in its file."""
    blocks = lines.groupBy("file_id", "block").agg(
        *aliased_exprs(
            ends_from_outside="count_if(NOT opens)",
            ends_from_inside="count_if(NOT stays)",
            opens="max_by(opens, line_no)",
            stays="max_by(stays, line_no)",
        )
    )
    file_window = Window.partitionBy("file_id").orderBy("block")
    return (
        _compose_quote_transitions(blocks, file_window)
        .withColumn("from_inside", lag("opens", default=False).over(file_window))
        .withColumn(
            "ends", expr("if(from_inside, ends_from_inside, ends_from_outside)")
        )
        .withColumn("ended_before", F.sum("ends").over(file_window) - col("ends"))
        .withColumn("ended", expr("sum(ends) OVER (PARTITION BY file_id)"))
        .select("file_id", "block", "from_inside", "ended_before", "ended")
    )


def _assemble_records(lines: DataFrame, line_sep: str, block_lines: int) -> DataFrame:
    block_window = Window.partitionBy("file_id", "block").orderBy("line_no")
    transitions = lines.withColumns(
        {
            "block": expr(f"line_no div {block_lines}"),
            "opens": ends_inside_quotes("line_text"),
            "stays": ends_inside_quotes("""'"' || line_text"""),
        }
    )
    transitions = _compose_quote_transitions(transitions, block_window)
    preceding_window = block_window.rowsBetween(Window.unboundedPreceding, -1)
    indexed_lines = (
        join_lookup(
            transitions,
            checkpointed(_compute_block_start_states(transitions)),
            ["file_id", "block"],
        )
        .withColumn("ends", expr("NOT if(from_inside, stays, opens)"))
        .withColumn(
            "record", col("ended_before") + count_if("ends").over(preceding_window)
        )
        .withColumn("unclosed", expr("record = ended"))
    )
    sorted_lines = expr(
        "sort_array(collect_list(struct(line_no, line_text))).line_text"
    )
    return (
        indexed_lines.groupBy(
            "file_id", "unclosed", expr("if(unclosed, line_no, record)")
        )
        .agg(
            F.min("line_no").alias("line_no"),
            array_join(sorted_lines, line_sep).alias("line_text"),
        )
        .select("file_id", "line_no", "line_text", "unclosed")
    )


def _strip_trailing_cr(records: DataFrame) -> DataFrame:
    trimmed = "if(endswith(line_text, '\\r'), left(line_text, length(line_text) - 1), line_text)"
    return records.withColumn("line_text", expr(trimmed))


def profile_files(lines: DataFrame) -> DataFrame:
    """Flag files with multiline records (``spans``) and extract line 1 (``top``) in one pass."""
    has_open_quote = ends_inside_quotes("line_text").alias("opens")
    line_info = lines.select(
        "file_id",
        has_open_quote,
        *aliased_exprs(top="if(line_no = 1, line_text, NULL)"),
    )
    aggregations = aliased_exprs(
        spans="file_id IS NOT NULL AND count_if(opens) > 0", top="max(top)"
    )
    # Aggregating strings forces a sort, so deduplicate down to a few rows per file first.
    return checkpointed(line_info.distinct().groupBy("file_id").agg(*aggregations))


def join_quoted_lines(
    lines: DataFrame,
    line_sep: str = "\n",
    block_lines: int = BLOCK_LINES,
    files: DataFrame | None = None,
) -> DataFrame:
    """Merge lines into records numbered by their first line, stripping a trailing carriage return.

    A record with an unclosed quote could span the rest of its file, so its lines stay separate
    and are flagged ``unclosed``. Files without multiline records are not shuffled.
    Pass an existing ``profile_files`` result as ``files`` to avoid recomputing it.
    """
    files = profile_files(lines) if files is None else files
    any_multiline, all_multiline = files.selectExpr(
        "bool_or(spans)", "bool_and(spans)"
    ).first()
    records = lines.withColumn("unclosed", lit(False))
    if all_multiline:
        records = _assemble_records(lines, line_sep, block_lines)
    elif any_multiline:
        multiline_files = files.filter("spans").select("file_id")
        lines_to_merge = join_lookup(
            lines, multiline_files, ["file_id"], how="left_semi"
        )
        records = join_lookup(records, multiline_files, ["file_id"], how="left_anti")
        records = records.unionByName(
            _assemble_records(lines_to_merge, line_sep, block_lines)
        )
    return _strip_trailing_cr(records)


def get_header_candidates(records: DataFrame, files: DataFrame) -> DataFrame:
    """Return records that include each profiled file's header. Line numbers must start at 1.

    Uses only the first lines, falling back to all records if any header ends inside quotes.
    """
    first_lines = files.selectExpr("file_id", "1L AS line_no", "top AS line_text")
    if first_lines.filter(ends_inside_quotes("line_text")).isEmpty():
        return _strip_trailing_cr(first_lines)
    return records
