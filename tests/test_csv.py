import csv
import io
from pathlib import Path
from random import Random

import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from clickledger.functions.csv_text import parse_csv_fields
from clickledger.jobs.ingest import load_csv, publish_csv
from clickledger.operators.csv_events import find_duplicate_files, validate_lines
from clickledger.operators.csv_records import join_quoted_lines
from clickledger.operators.messages import parse_events, add_event_time
from clickledger.schemas import CSV_COLUMNS
from clickledger.sources.event_csv import (
    number_lines,
    read_events_csv,
    read_records,
    read_text,
    write_events_csv,
)
from clickledger.sources.topics import FolderTopic
from clickledger.streaming.csv_folder import CsvFolderMetrics
from clickledger.streaming.publish import start_publishing
from clickledger.streaming.runs import await_termination
from clickledger.workspace import Scratch, checkpointed, generate_scratch_path
from tests.support import (
    timestamp_at,
    configured,
    event,
    make_df,
    get_physical_plan,
    rows,
)

HEADER = ",".join(CSV_COLUMNS)


@pytest.fixture
def scratch(spark):
    with Scratch(spark, "test") as scratch_dir:
        yield scratch_dir


@given(
    records=st.lists(st.lists(st.text('a,"\\ #é\0'), min_size=1), min_size=50),
    quoting=st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
@example(records=[['"x,' * 100_000, "y"]], quoting=csv.QUOTE_MINIMAL)
def test_csv_fields_round_trip(spark, records, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(records)
    lines_df = make_df(
        spark,
        [{"line": line} for line in buffer.getvalue().splitlines()],
        "line string",
    )
    assert [
        fields for (fields,) in rows(lines_df.select(parse_csv_fields("line")))
    ] == sorted(records)


@given(st.lists(st.text('a,"\\ #é\r\n\t﻿', min_size=1), min_size=50))
@example(
    ["\r", "\n", "\r\n", "a\rb", '"', '""', " ", "#", "null", "event_id", "a\0b", "\0"]
)
def test_export_preserves_text(spark, texts):
    events_df = make_df(
        spark, [event(event_id=text, user_id=text, ad_id=None) for text in texts]
    )
    export_dir = generate_scratch_path(spark, "export")
    write_events_csv(events_df, export_dir)
    assert rows(read_events_csv(spark, export_dir)) == rows(events_df, *CSV_COLUMNS)


def test_export_writes_header_and_empty_fields_for_nulls(spark, tmp_path):
    events_df = make_df(spark, [event(user_id="", price=None)]).coalesce(1)
    write_events_csv(events_df, str(tmp_path / "export"))
    (file,) = tmp_path.glob("export/*.csv")
    assert file.read_text() == f"{HEADER}\n,click,,a,c,\n"


def test_strict_reader_rejects_reordered_columns(spark, tmp_path):
    (tmp_path / "events.csv").write_text(
        ",".join(reversed(CSV_COLUMNS)) + "\n1,c,a,u,click,2\n"
    )
    with pytest.raises(Exception, match="CSV header does not conform"):
        read_events_csv(spark, str(tmp_path)).collect()


def test_lines_are_numbered_across_file_splits(spark, tmp_path, scratch):
    for name in ("a.csv", "b.csv"):
        (tmp_path / name).write_text(
            "".join(f"{line_no}\r\n" for line_no in range(1, 1001))
        )
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        text_df = read_text(spark, str(tmp_path))
        assert text_df.select("split_start").distinct().count() > 3
        records_df = join_quoted_lines(number_lines(text_df, scratch))
    # With maxPartitionBytes restored, rescanning the files would produce different splits.
    actual = rows(records_df, "line_no", "line_text")
    assert actual == sorted([(line_no, str(line_no)) for line_no in range(1, 1001)] * 2)


@pytest.mark.parametrize("block_lines", [1, 7])
def test_record_boundaries_match_sequential_parsing(spark, block_lines):
    rng = Random(block_lines)
    fields = [
        "a",
        "",
        '5" disc',
        '""',
        '"x,y"',
        '"\n"',
        '"\n\n"""',
        '",""\n,"',
        '"""\n""a"',
    ]
    records = [",".join(rng.choices(fields, k=3)) for _ in range(300)]
    lines = [(1, *line) for line in enumerate("\n".join(records).split("\n"))]
    lines_df = spark.createDataFrame(
        lines, "file_id int, line_no bigint, line_text string"
    )
    actual = rows(
        join_quoted_lines(lines_df, block_lines=block_lines), "line_no", "line_text"
    )
    assert [text for _, text in actual] == records


def test_exported_text_is_published_unchanged(spark, tmp_path, scratch):
    texts = ["line\nbreak", "\r", "\n", "a\r\n", '"\n,', '""', "\\", " é ", "plain"]
    events_df = make_df(
        spark, [event(event_id=text, user_id=text, campaign_id=text) for text in texts]
    )
    export_dir = str(tmp_path / "files")
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    write_events_csv(events_df, export_dir)
    publish_csv(
        read_records(spark, export_dir, scratch), topic, str(tmp_path / "rejects")
    )
    assert rows(parse_events(topic.read()), *CSV_COLUMNS) == rows(
        events_df, *CSV_COLUMNS
    )


def test_header_extraction_avoids_reassembling_records(
    spark, inbox, scratch, monkeypatch
):
    plans = []

    def capture_plan(headers_df):
        plans.append(get_physical_plan(headers_df))
        return checkpointed(headers_df)

    monkeypatch.setattr("clickledger.operators.csv_events.checkpointed", capture_plan)
    (inbox.path / "1.csv").write_text(f'{HEADER}\ne,click,"u\nv",a,c,1\n')
    validated_df = validate_lines(read_records(spark, str(inbox.path), scratch))
    assert [
        plan.count("FileScan") for plan in (*plans, get_physical_plan(validated_df))
    ] == [0, 1]
    assert rows(validated_df, "event_id", "user_id", "reason") == [("e", "u\nv", None)]


# The malformed files are synthetic test data.
@pytest.mark.parametrize(
    ("texts", "expected"),
    [
        ([""], []),
        (
            [
                f'{HEADER}\r\n,click,"\r\n",a,c,1\r\n',
                f"{HEADER}\ne\ne\n",
                HEADER,
                "\n",
                "",
            ],
            [
                (1, None, f"missing_columns: {HEADER}"),
                (2, None, None),
                (2, "e", None),
                (3, "e", None),
            ],
        ),
        (
            [f'"a\nnote",{HEADER}\nn,e\n', f'{HEADER},"note\nf\n'],
            [
                (1, "event_id", "unclosed_quote"),
                (2, "f", "unclosed_quote"),
                (3, "e", None),
            ],
        ),
    ],
    ids=["empty", "mixed", "spanning_headers"],
)
def test_edge_case_files_use_first_record_as_header(
    spark, inbox, scratch, texts, expected
):
    for i, text in enumerate(texts):
        (inbox.path / f"{i}.csv").write_text(text, newline="")
    validated_df = validate_lines(read_records(spark, str(inbox.path), scratch))
    assert rows(validated_df, "line_no", "event_id", "reason") == expected


def test_lines_with_null_file_id_or_text_are_unchanged(spark):
    lines = [
        (None, 1, '"a'),
        (None, 2, 'b"'),
        (None, 3, None),
        (1, 1, '"a'),
        (1, 2, 'b"'),
    ]
    lines_df = spark.createDataFrame(
        lines, "file_id int, line_no bigint, line_text string"
    )
    assert rows(join_quoted_lines(lines_df), *lines_df.columns) == [
        *lines[:3],
        (1, 1, '"a\nb"'),
    ]


def test_finds_duplicate_files_regardless_of_line_numbering(spark):
    files = {
        1: ["h", "a", "b"],
        2: ["h", "b", "a"],
        3: ["a", "h", "b"],
        4: ["h", "a", "b", "b"],
    }
    lines = [
        (file_id, *line)
        for file_id, texts in files.items()
        for line in enumerate(texts, file_id)
    ]
    lines_df = spark.createDataFrame(
        lines, "file_id int, line_no bigint, line_text string"
    )
    assert rows(find_duplicate_files(lines_df)) == [(2, 1, 3)]


def test_quarantine_records_file_line_and_reason(spark, inbox, scratch):
    (inbox.path / "open.csv").write_text(
        f'{HEADER}\ng,click,"u,a,c,1\nh,click,u,a,c,1\n'
    )
    (inbox.path / "good.csv").write_text(
        f"{HEADER}\ne,click,u,a,c,1\n\nf,click,u,a,c,$1\n"
    )
    (inbox.path / "narrow.csv").write_text("event_id,event_type,user_id,ad_id\n")
    tables = load_csv(
        read_records(spark, str(inbox.path), scratch), inbox.output, timestamp_at(7)
    )
    assert rows(tables.accepted(), "line_no", "event_id", "event_time") == [
        (2, "e", timestamp_at(7))
    ]
    rejected = rows(tables.rejected(), "file_id", "line_no", "reason")
    assert [(Path(file).name, *rest) for file, *rest in rejected] == [
        ("good.csv", 4, "bad_price"),
        ("narrow.csv", 1, "missing_columns: campaign_id,cost_per_click"),
        ("open.csv", 2, "unclosed_quote"),
        ("open.csv", 3, "unclosed_quote"),
    ]


def test_stream_processes_files_exactly_once_and_quarantines_bad_records(spark, inbox):
    job = CsvFolderMetrics(spark, inbox.output)
    (inbox.path / "1.csv").write_text(f"{HEADER}\ne,click,u,a,c,1\nf,click,u,a,c,n/a\n")
    (inbox.path / "2.csv").write_text("campaign_id\nc\n")
    await_termination(job.start(str(inbox.path), inbox.run))
    inbox.lose_last_commit()
    (inbox.path / "3.csv").write_text(
        ",".join(reversed(CSV_COLUMNS)) + '\n2,c,a,"\n",click,g\n'
    )
    await_termination(job.start(str(inbox.path), inbox.run, max_batch_files=1))
    metrics = rows(job.metrics.read(), "file_id", "campaign_clicks", "campaign_cost")
    assert [(Path(file).name, *rest) for file, *rest in metrics] == [
        ("1.csv", 1, 1.0),
        ("3.csv", 1, 2.0),
    ]
    assert job.rejects.read().count() == 3


def test_exported_files_can_be_published_as_a_stream(spark, inbox):
    (inbox.path / "1.csv").write_text(f"{HEADER}\ne,click,u,a,c,1\n")
    events_df = add_event_time(
        read_events_csv(spark, str(inbox.path), streaming=True), timestamp_at(3)
    )
    topic = FolderTopic(spark, inbox.output)
    await_termination(start_publishing(events_df, topic, inbox.run))
    assert rows(parse_events(topic.read()), "event_id", "event_time") == [
        ("e", timestamp_at(3))
    ]
