"""Exact substring deduplication using the maximal LCP intervals of suffix arrays.

A suffix array over a whole corpus does not fit on one machine. However, suffixes with a common
prefix of ``min_bytes`` bytes start in candidate passages (``stretches``) with the same key, so the
array can be partitioned into independent sections, each built and scanned in one task. Duplicate
passages are pre-aggregated into counts, which keeps sections small however often a passage occurs.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, size

from clickledger.llm.stretches import (
    TEXTS_PER_KEY,
    Windows,
    remove_spans,
    merge_spans,
    find_candidate_passages,
)
from clickledger.llm.suffix_arrays import (
    LEFT_DIVERSE,
    LcpInterval,
    byte_before,
    iter_lcp_intervals,
)
from clickledger.llm.tasks import map_groups, map_partitions
from clickledger.llm.texts import doc_id, doc_key, text_bytes
from clickledger.operators.lookup import join_skewed
from clickledger.workspace import Scratch, stored

MIN_BYTES = 400


class _Suffix(NamedTuple):
    text: bytes
    before: int
    digest: bytes
    offset: int


def _iter_suffix_array_sections(
    stretches: Iterator[tuple], min_bytes: int
) -> Iterator[tuple[list[_Suffix], list[LcpInterval]]]:
    """Yield the suffix array sections for one key's passages, each with its maximal repeats.

    Matching suffixes start at the same distance before the anchor. Their preceding bytes can only
    differ where the texts diverge when read backwards from the anchor. Only suffixes at those
    offsets are indexed, since no maximal repeat can start anywhere else.
    """
    reversed_prefixes = sorted(
        (text[:anchor][::-1], digest, text)
        for digest, text, anchor, num_copies in stretches
        for _ in range(min(num_copies, 2))
    )
    for branch in iter_lcp_intervals(
        (prefix, LEFT_DIVERSE) for prefix, _, _ in reversed_prefixes
    ):
        suffixes = []
        for prefix, digest, text in reversed_prefixes[branch.first : branch.end]:
            offset = len(prefix) - branch.length
            if len(text) - offset >= min_bytes:
                suffixes.append(
                    _Suffix(text[offset:], byte_before(text, offset), digest, offset)
                )
        suffixes.sort()
        intervals = iter_lcp_intervals(suffix[:2] for suffix in suffixes)
        if repeats := [
            lcp for lcp in intervals if lcp.length >= min_bytes and lcp.is_maximal
        ]:
            yield suffixes, repeats


def _find_longest_repeats(
    min_bytes: int, key: int, stretches: Iterator[tuple]
) -> Iterator[tuple]:
    """Yield each passage's repeat offsets and the merged spans of the longest repeat at each."""
    spans_by_digest = defaultdict(dict)
    for suffixes, repeats in _iter_suffix_array_sections(stretches, min_bytes):
        max_lengths = np.zeros(len(suffixes), np.int64)
        for repeat in reversed(repeats):
            max_lengths[repeat.first : repeat.end] = repeat.length
        for suffix, length in zip(suffixes, max_lengths.tolist()):
            if length:
                spans_by_digest[suffix.digest][suffix.offset] = suffix.offset + length
    for digest, end_by_start in spans_by_digest.items():
        yield key, digest, list(end_by_start), merge_spans(list(end_by_start.items()))


def locate_repeats(
    docs: DataFrame, min_bytes: int, texts_per_key: int, scratch: Scratch
) -> DataFrame:
    """Return repeat start offsets (``begins``) and span boundaries (``edges``) per ``doc_key``.

    ``edges`` is a flat array of alternating start and end offsets. A repeat that extends past its
    candidate passage gets another start offset in the next one.
    """
    windows = Windows.of(min_bytes, words=False)
    candidates = find_candidate_passages(docs, windows, scratch, True, texts_per_key)
    candidate_counts = candidates.groupBy("key", "digest", "text", "anchor").agg(
        F.sum(size("starts"))
    )
    repeats = map_groups(
        candidate_counts,
        partial(_find_longest_repeats, min_bytes),
        "key bigint, digest binary, offsets array<int>, spans array<struct<start: int, end: int>>",
    )
    locations = candidates.select("key", "digest", "doc_key", "starts")
    doc_repeats = join_skewed(
        locations, scratch.store(repeats), ["key", "digest"], how="inner"
    )
    occurrences = doc_repeats.selectExpr(
        "doc_key", "offsets", "spans", "explode(starts) AS origin"
    )
    edges_sql = "flatten(transform(spans, span -> array(origin + span.start, origin + span.end)))"
    return occurrences.groupBy("doc_key").agg(
        expr(
            "flatten(collect_set(transform(offsets, offset -> origin + offset))) AS begins"
        ),
        expr(f"flatten(collect_set({edges_sql})) AS edges"),
    )


def edges_to_merged_spans(edges: np.ndarray | None) -> list[tuple[int, int]]:
    return [] if edges is None else merge_spans(edges.reshape(-1, 2).tolist())


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    return docs.select(doc_key(), doc_id(), text_bytes().alias("text"))


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = MIN_BYTES, texts_per_key: int = TEXTS_PER_KEY
) -> DataFrame:
    """Remove every occurrence of any repeated substring of at least ``min_bytes`` UTF-8 bytes.

    Returns one row per document: ``doc_id``, ``n_bytes``, the ``removed`` spans and the ``kept``
    bytes. Occurrences can be in different rows or the same row, and may overlap. Spans are maximal,
    zero-based, half-open byte ranges. They may split a multi-byte character, so ``kept`` is binary.
    ``texts_per_key`` bounds task memory and does not affect the result.

    Null text is treated as empty, and texts are never truncated. Matching ignores ids, so null and
    duplicate ids are safe, and duplicate rows count as repeats of each other. Empty input returns
    an empty result.
    """
    with Scratch(docs.sparkSession, "suffixes") as scratch:
        repeats = locate_repeats(docs, min_bytes, texts_per_key, scratch)
        repeat_edges = stored(repeats.select("doc_key", "edges"), "repeats")

    def remove_repeats(records: Iterator[tuple]) -> Iterator[tuple]:
        for _, document_id, text, edges in records:
            spans = edges_to_merged_spans(edges)
            yield document_id, len(text), spans, remove_spans(text, spans)

    return map_partitions(
        select_keyed_texts(docs).join(repeat_edges, "doc_key", "left"),
        remove_repeats,
        "doc_id bigint, n_bytes bigint, removed array<struct<start: bigint, end: bigint>>, "
        "kept binary",
    )
