"""Read WARC archives into a DataFrame, reassembling segmented records.

Each task streams whole files. Unsegmented records need no shuffle. Segments are shuffled by their
origin record ID, so they can appear in any order and span multiple files.
"""

import base64
import gzip
import hashlib
import io
import zlib
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from clickledger.llm.task_files import open_file
from clickledger.llm.tasks import map_groups, map_partitions
from clickledger.llm.warc_records import (
    WarcFormatError,
    extract_http_payload,
    parse_int_field,
    read_records,
)
from clickledger.operators.lookup import join_skewed

RECORD_SCHEMA = """
    record_id string, record_type string, url string, date string, page_id bigint,
    refers_to_record string, segments int, payload binary, problem string
"""

_SEGMENT_SCHEMA = (
    "origin string, number bigint, fields map<string, string>, block binary"
)
_SEGMENT_NUMBER_FIELD = "warc-segment-number"
_GZIP_MAGIC = b"\x1f\x8b"


def _check_digest(payload: bytes, labelled_digest: str) -> None:
    """Verify a payload against a base16 or base32 digest (``sha1:...``); skip unknown algorithms."""
    algorithm, _, expected = labelled_digest.lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, payload).digest()
        if expected != digest.hex():
            if expected.rstrip("=") != base64.b32encode(digest).decode().lower().rstrip(
                "="
            ):
                raise WarcFormatError("payload differs from its digest")


def _extract_payload(fields: dict[str, str], block: bytes) -> bytes | None:
    if fields.get("warc-type") == "revisit":
        return None
    is_http = fields.get("content-type", "").lower().startswith("application/http")
    payload = extract_http_payload(block) if is_http else block
    _check_digest(payload, fields.get("warc-payload-digest", ""))
    return payload


def _build_row(
    fields: dict[str, str], segments: int, block: bytes, error: str | None = None
) -> tuple:
    payload = None
    if not error:
        try:
            payload = _extract_payload(fields, block)
        except WarcFormatError as exc:
            error = str(exc)
    header_values = map(
        fields.get, ("warc-record-id", "warc-type", "warc-target-uri", "warc-date")
    )
    page_id = parse_int_field(fields, "page-id")
    refers_to = fields.get("warc-refers-to")
    return *header_values, page_id, refers_to, segments, payload, error


def _iter_records(
    files: Iterator[tuple],
) -> Iterator[tuple[dict[str, str], bytes, str | None]]:
    """Yield ``(fields, block, error)`` per record, and once for a file's unreadable remainder."""
    for (path,) in files:
        with open_file(path) as file:
            archive = io.BufferedReader(file, 1 << 20)
            if archive.peek(2).startswith(_GZIP_MAGIC):
                archive = gzip.GzipFile(fileobj=archive)
            try:
                for fields, block in read_records(archive):
                    yield fields, block, None
            except (WarcFormatError, EOFError, gzip.BadGzipFile, zlib.error) as exc:
                yield {}, b"", f"{path}: {exc}"


def _iter_unsegmented_records(files: Iterator[tuple]) -> Iterator[tuple]:
    for fields, block, error in _iter_records(files):
        if _SEGMENT_NUMBER_FIELD not in fields:
            yield _build_row(fields, 1, block, error)


def _iter_segments(files: Iterator[tuple]) -> Iterator[tuple]:
    for fields, block, _ in _iter_records(files):
        if _SEGMENT_NUMBER_FIELD in fields:
            origin = fields.get("warc-segment-origin-id", fields.get("warc-record-id"))
            yield origin, parse_int_field(
                fields, _SEGMENT_NUMBER_FIELD
            ) or 0, fields, block


def _reassemble_segments(origin: str, segments: Iterator[tuple]) -> Iterator[tuple]:
    """Reassemble a record from sorted segments, emitting one row per copy of its first segment."""
    header = {"warc-record-id": origin}
    num_copies = 0
    total_length = None
    blocks = {}
    error = None
    for segment_number, fields, block in segments:
        fields = dict(fields)
        if segment_number == 1:
            header, num_copies = fields, num_copies + 1
        if blocks.setdefault(segment_number, block) != block:
            error = "different segments share a number"
        total_length = parse_int_field(fields, "warc-segment-total-length")
    block = b"".join(blocks.values())
    if total_length is None or list(blocks) != list(range(1, len(blocks) + 1)):
        error = "a segment is missing"
    elif total_length != len(block):
        error = error or "segments do not add up to their total length"
    return iter([_build_row(header, len(blocks), block, error)] * max(num_copies, 1))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped archives into one ``RECORD_SCHEMA`` row per logical record.

    For HTTP records, ``payload`` is the body with chunked transfer encoding removed, verified
    against its digest. Content encoding is preserved. Revisit records have no payload, and all
    other records use their content block. Missing fields are null.

    Corrupt data is never dropped silently. Records with missing or conflicting segments, a total
    length mismatch, invalid framing or a digest mismatch have ``problem`` set and a null payload.
    The unreadable remainder of a file is reported as one such row. The result is empty if there
    are no archives.
    """
    files_df = spark.read.format("binaryFile").load(path).select("path")
    segments_df = map_partitions(files_df, _iter_segments, _SEGMENT_SCHEMA)
    reassembled_df = map_groups(
        segments_df, _reassemble_segments, RECORD_SCHEMA, order_by=["number"]
    )
    return map_partitions(files_df, _iter_unsegmented_records, RECORD_SCHEMA).union(
        reassembled_df
    )


def resolve_revisits(
    records: DataFrame, inherited_columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Join each revisit to its response, copying ``inherited_columns`` and setting ``refers_to``.

    ``refers_to`` is the response's page ID. If the response is missing or corrupt, the revisit
    gets nulls and a ``problem``. The input is scanned several times, so materialize it first,
    keeping only the payload data you need.
    """
    responses_df = records.filter(
        "record_type = 'response' AND problem IS NULL"
    ).selectExpr(
        "record_id AS refers_to_record",
        "page_id AS refers_to",
        "true AS found",
        *inherited_columns,
    )
    revisits_df = records.filter("record_type = 'revisit'").drop(*inherited_columns)
    resolved_df = join_skewed(
        revisits_df,
        responses_df.dropDuplicates(["refers_to_record"]),
        ["refers_to_record"],
    )
    problem_col = expr("if(found, problem, 'the revisited record is missing')")
    return records.filter("record_type IS DISTINCT FROM 'revisit'").unionByName(
        resolved_df.withColumn("problem", problem_col).drop("found"),
        allowMissingColumns=True,
    )
