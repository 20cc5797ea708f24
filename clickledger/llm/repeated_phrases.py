"""Cross-document passage deduplication using Aho-Corasick automata.

1. Group candidate passages (``stretches``) that may share an n-gram, then compare their words to
   verify which passages are repeated and find the first document that contains each.
2. Hash-partition the documents into shards. Each shard's automaton is built only from passages that
   can occur in that shard, so automata stay small and more shards do not mean more scans.
3. Stream each document through its shard's automaton to find all occurrences.
"""

import re
from collections.abc import Iterator
from functools import partial
from itertools import groupby

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, xxhash64

from clickledger.llm.stretches import (
    TEXTS_PER_KEY,
    Windows,
    remove_spans,
    merge_spans,
    find_candidate_passages,
    hash_words,
)
from clickledger.llm.tasks import map_groups
from clickledger.llm.texts import NON_WHITESPACE_PATTERN, doc_id, doc_key, text_bytes
from clickledger.session import get_shuffle_partitions
from clickledger.workspace import Scratch, stored

WINDOW_WORDS = 50

_PASSAGE_BYTES_PER_SHARD = 4 * 1024**2
_MIN_SHARDS_PER_TASK = 8
# Substituted for null ids so that those documents sort last.
_MAX_DOC_ID = 2**63 - 1
_SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"
_SCHEMA = f"doc_id bigint, text binary, n_words bigint, recurring {_SPANS_TYPE}, removed {_SPANS_TYPE}"


def _verify_repeats(size: int, key: int, stretches: Iterator[tuple]) -> Iterator[tuple]:
    """Yield each candidate's maximal runs of repeated n-grams with the same first document."""
    stretches = list(stretches)
    if len(stretches) == 1:
        [(digest, text, _, min_doc_id, max_doc_id)] = stretches
        if min_doc_id < max_doc_id:
            yield key, digest, text, min_doc_id
        return

    id_range_by_ngram, candidates = {}, []
    for digest, text, _, min_doc_id, max_doc_id in stretches:
        words = text.split()
        id_ranges = []
        for start in range(len(words) - size + 1):
            ngram = b" ".join(words[start : start + size])
            id_range = id_range_by_ngram.setdefault(ngram, [min_doc_id, max_doc_id])
            id_range[:] = min(id_range[0], min_doc_id), max(id_range[1], max_doc_id)
            id_ranges.append(id_range)
        candidates.append((digest, words, id_ranges))
    for digest, words, id_ranges in candidates:
        start = 0
        for min_doc_id, run in groupby(
            low if low < high else None for low, high in id_ranges
        ):
            end = start + len(list(run))
            if min_doc_id is not None:
                yield key, digest, b" ".join(words[start : end + size - 1]), min_doc_id
            start = end


def _find_verified_passages(stretches: DataFrame, size: int) -> DataFrame:
    sort_id = coalesce("doc_id", lit(_MAX_DOC_ID))
    distinct_candidates = stretches.groupBy("key", "digest", "text", "anchor").agg(
        F.min(sort_id), F.max(sort_id)
    )
    schema = "key bigint, digest binary, text binary, doc_id bigint"
    return map_groups(distinct_candidates, partial(_verify_repeats, size), schema)


def _hash_words_to_letters(words: list[bytes]) -> str:
    """Hash each word to one of 64 characters. A small alphabet keeps automata small and fast."""
    return (hash_words(words) % 64 + ord("0")).astype(np.uint8).tobytes().decode()


class _PassageMatcher:
    """Matches one shard's passages on hashed words, then verifies hits against the actual words."""

    def __init__(self):
        self._trie = ahocorasick.Automaton()

    def add(self, passage: bytes, min_doc_id: int) -> None:
        pattern = _hash_words_to_letters(passage.split())
        if pattern not in self._trie:
            self._trie.add_word(pattern, (len(pattern), {}))
        self._trie.get(pattern)[1][passage] = min_doc_id

    def find(self, words: list[bytes]) -> Iterator[tuple[int, int, int]]:
        """Yield ``(start, end, min_doc_id)`` for every occurrence of a passage."""
        if self._trie.kind == ahocorasick.EMPTY:
            return
        if self._trie.kind == ahocorasick.TRIE:
            self._trie.make_automaton()
        for last_index, (length, passages) in self._trie.iter(
            _hash_words_to_letters(words)
        ):
            start = last_index + 1 - length
            end = last_index + 1
            min_doc_id = passages.get(b" ".join(words[start:end]))
            if min_doc_id is not None:
                yield start, end, min_doc_id


def _remove_word_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    if not spans:
        return text
    offsets = [
        *(word.start() for word in re.finditer(NON_WHITESPACE_PATTERN.encode(), text)),
        len(text),
    ]
    return remove_spans(text, [(offsets[start], offsets[end]) for start, end in spans])


def _scan_shard(_: int, records: Iterator[tuple]) -> Iterator[tuple]:
    matcher = _PassageMatcher()
    for is_document, document_id, text in records:
        if not is_document:
            matcher.add(text, document_id)
            continue
        words, sort_id = text.split(), (
            _MAX_DOC_ID if document_id is None else document_id
        )
        matches = list(matcher.find(words))
        recurring = merge_spans([(start, end) for start, end, _ in matches])
        removed = merge_spans(
            [(start, end) for start, end, min_doc_id in matches if min_doc_id < sort_id]
        )
        yield document_id, _remove_word_spans(text, removed), len(
            words
        ), recurring, removed


def remove_repeated_phrases(
    docs: DataFrame,
    window_words: int = WINDOW_WORDS,
    texts_per_key: int = TEXTS_PER_KEY,
) -> DataFrame:
    """Remove passages that also occur in a document with a smaller id.

    Returns one row per document: ``doc_id``, the remaining ``text``, ``n_words`` and two span
    lists. ``recurring`` covers every n-gram of ``window_words`` words that also occurs under a
    different id, and ``removed`` covers those that occur under a smaller id. Spans are zero-based,
    half-open ranges of input words. Words are split on ASCII whitespace and compared exactly.
    Removing a word also removes its trailing whitespace; all other text is unchanged.
    ``texts_per_key`` bounds task memory and does not affect the result.

    Null text is treated as empty, and texts are never truncated. Rows with the same id each produce
    an output row and are not deduplicated against each other. Null ids sort last. Empty input
    returns an empty result.
    """
    spark = docs.sparkSession
    windows = Windows.of(window_words, words=True)
    with Scratch(spark, "phrases") as scratch:
        candidates = find_candidate_passages(
            docs, windows, scratch, False, texts_per_key
        )
        total_bytes = candidates.selectExpr("sum(octet_length(text))").first()[0] or 0
        num_shards = max(
            total_bytes // _PASSAGE_BYTES_PER_SHARD,
            _MIN_SHARDS_PER_TASK * get_shuffle_partitions(spark),
        )
        shard = pmod(xxhash64("doc_key"), lit(num_shards)).alias("shard")
        candidate_shards = candidates.select("key", "digest", shard).distinct()
        passages = candidate_shards.join(
            _find_verified_passages(candidates, window_words), ["key", "digest"]
        )
        passages = stored(passages.select("shard", "doc_id", "text"), "passages")

    texts = docs.select(doc_key(), doc_id(), text_bytes().alias("text"))
    shard_records = passages.select(
        "shard", lit(False).alias("is_document"), "doc_id", "text"
    ).union(texts.select(shard, lit(True), "doc_id", "text"))
    deduplicated = map_groups(
        shard_records, _scan_shard, _SCHEMA, order_by=["is_document"]
    )
    return deduplicated.withColumn("text", col("text").cast("string"))
