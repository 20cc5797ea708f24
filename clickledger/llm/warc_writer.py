"""Write web pages to WARC archives, deduplicating payloads with revisit records."""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote
from uuid import NAMESPACE_URL, UUID, uuid5

from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    length,
    make_valid_utf8,
    md5,
    sha1,
    struct,
    to_json,
)

from clickledger.llm.task_files import create_output_dir, create_file
from clickledger.llm.tasks import map_partitions
from clickledger.llm.texts import text_bytes
from clickledger.llm.warc_records import build_http_response, pack_record, pack_segments
from clickledger.operators.lookup import join_skewed
from clickledger.workspace import Scratch

# Standard WARC profile URI for revisit records with an identical payload digest.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_UNSAFE_URI_CHARS = re.compile(r"[\x00-\x20\x7f<>]")


@dataclass(frozen=True)
class WarcLayout:
    """Size limits in bytes: max record block, max HTTP chunk and min payload to deduplicate."""

    segment_bytes: int = 32 * 1024
    chunk_bytes: int = 4 * 1024
    min_revisit_bytes: int = 1000

    def __post_init__(self):
        if self.segment_bytes < 1 or self.chunk_bytes < 1:
            raise ValueError("Segments and chunks cannot be empty")


def _record_id(record_hash: str) -> str:
    return f"<{UUID(record_hash, version=3).urn}>"


def _target_uri(url: str | None) -> str:
    return (
        _UNSAFE_URI_CHARS.sub(lambda match: quote(match[0]), url)
        if url
        else "about:blank"
    )


def _with_record_metadata(pages: DataFrame) -> DataFrame:
    """Return each page with its ``payload``, payload ``digest`` and record hash (``name``)."""
    payloads_df = pages.select(
        col("page_id").cast("bigint"),
        make_valid_utf8("url").alias("url"),
        text_bytes("html").alias("payload"),
    )
    return payloads_df.withColumn("digest", sha1("payload")).withColumn(
        "name", md5(to_json(struct("page_id", "url", "digest")))
    )


def _find_revisits(records: DataFrame, min_bytes: int, scratch: Scratch) -> DataFrame:
    """Return each revisit's record hash (``name``) with the hash and URL of its original."""
    candidates_df = scratch.store(
        records.filter(length("payload") >= min_bytes).drop("payload")
    )
    originals_df = candidates_df.groupBy("digest").agg(
        F.max(struct("page_id", "name", "url")).alias("original"),
        F.count("*").alias("copies"),
    )
    duplicates_df = scratch.store(originals_df.filter("copies > 1"))
    return (
        join_skewed(
            candidates_df.select("digest", "name"),
            duplicates_df,
            ["digest"],
            how="inner",
        )
        .filter("name != original.name")
        .selectExpr(
            "name", "original.name AS original_name", "original.url AS original_url"
        )
        .distinct()
    )


def _pack_page_records(page: tuple, date: str, layout: WarcLayout) -> Iterator[bytes]:
    record_hash, page_id, url, payload, digest, original_hash, original_url = page
    fields = {
        "WARC-Type": "revisit" if original_hash else "response",
        "WARC-Record-ID": _record_id(record_hash),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page_id,
    }
    if original_hash:
        fields["WARC-Profile"] = _IDENTICAL_PAYLOAD_PROFILE
        fields["WARC-Refers-To"] = _record_id(original_hash)
        fields["WARC-Refers-To-Target-URI"] = _target_uri(original_url)
        fields["WARC-Refers-To-Date"] = date
        block = b""
    else:
        fields["Content-Type"] = "application/http; msgtype=response"
        block = build_http_response(payload, layout.chunk_bytes)
    return pack_segments(fields, block, layout.segment_bytes)


def _pack_warcinfo_record(output_path: str, file_name: str, date: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid5(NAMESPACE_URL, f'{output_path}/{file_name}').urn}>",
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return pack_record(
        fields, b"software: clickledger\r\nformat: WARC File Format 1.1\r\n"
    )


def write_archives(
    pages: DataFrame,
    path: str,
    layout: WarcLayout = WarcLayout(),
    captured_at: datetime | None = None,
) -> int:
    """Write one record per ``page_id, url, html`` row to a new directory and return the count.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the
    highest ID is written as the response and the rest as revisits. The ID is stored in the
    ``Page-ID`` field. Each task streams one ``.warc.gz`` file, and ``_SUCCESS`` marks the
    directory as complete. Records are timestamped with ``captured_at``, which defaults to now.

    Null HTML becomes an empty payload, and large payloads are split into segments. Null IDs sort
    lowest, and ties are broken by a hash of the URL. A null or empty URL becomes ``about:blank``,
    and whitespace and control characters in URLs are percent-encoded. Duplicate rows produce
    duplicate records. Empty input produces a directory with no archives.
    """
    output_dir = create_output_dir(pages.sparkSession, path)
    output_path = output_dir.path
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(records: Iterator[tuple]) -> Iterator[tuple]:
        first_record = next(records, None)
        if first_record is None:
            return
        file_name = f"pages-{TaskContext.get().partitionId():06d}.warc.gz"
        count = 0
        with create_file(output_path, file_name) as file:
            file.write(_pack_warcinfo_record(output_path, file_name, date))
            for count, page in enumerate(chain([first_record], records), 1):
                file.writelines(_pack_page_records(page, date, layout))
        yield (count,)

    with Scratch(pages.sparkSession, "revisits") as scratch:
        records_df = _with_record_metadata(pages)
        revisits_df = _find_revisits(records_df, layout.min_revisit_bytes, scratch)
        counts_df = map_partitions(
            records_df.join(revisits_df, "name", "left"), write_partition, "n bigint"
        )
        num_written = scratch.store(counts_df).agg(F.sum("n")).first()[0] or 0
    (output_dir / "_SUCCESS").create_text("")
    return num_written
