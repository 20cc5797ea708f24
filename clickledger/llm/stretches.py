"""Group identical windows across a corpus without shuffling one row per window.

A *window* is a fixed number of consecutive units (words or bytes). Its *anchor* is its minimizer:
the shorter n-gram inside it with the lowest hash, taking the leftmost on a tie. A *passage* is the
text covered by all consecutive windows that share an anchor, and its *key* is the anchor's hash.
It follows that:

- every window belongs to exactly one passage;
- identical windows belong to passages with the same key, at the same offset from the anchor;
- a passage whose key occurs only once contains no duplicate window and is never materialized.

If a key is skewed by too many distinct passages, as with a common phrase, those passages are split
again with a longer anchor. Once the anchor spans the whole window, each key has only one text.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, count_distinct, explode
from xxhash import xxh3_64_digest

from clickledger.llm.tasks import map_partitions
from clickledger.llm.texts import doc_id, doc_key, doc_hash64, text_bytes
from clickledger.operators.lookup import join_lookup, join_skewed
from clickledger.session import get_shuffle_partitions
from clickledger.workspace import Scratch

TEXTS_PER_KEY = 5_000

_SCHEMA = """
    key bigint, digest binary, text binary, anchor int,
    doc_id bigint, doc_key string, starts array<bigint>
"""
# 2^64 divided by the golden ratio, the standard Fibonacci hashing multiplier.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)
_WINDOW_BATCH_SIZE = 1 << 16


def hash_words(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(crc32, words), np.uint64, len(words))


def _doubling_steps(length: int) -> Iterator[int]:
    """Yield the offsets at which to combine values until each one covers ``length`` elements."""
    covered = 1
    while covered < length:
        step = min(covered, length - covered)
        yield step
        covered += step


@dataclass(frozen=True)
class Windows:
    """Sliding window and anchor sizes, measured in bytes or in words split on ASCII whitespace."""

    size: int
    anchor_size: int
    of_words: bool

    @classmethod
    def of(cls, size: int, words: bool) -> "Windows":
        if size < 1:
            raise ValueError("A window cannot be empty")
        return cls(size, (size + 2) // 3, words)

    def with_longer_anchors(self) -> "Windows":
        return replace(
            self, anchor_size=self.size - (self.size - self.anchor_size) // 4
        )

    def units(self, text: bytes) -> list[bytes] | bytes:
        return text.split() if self.of_words else text

    def _anchors(self, units: list[bytes] | bytes) -> np.ndarray:
        hashes = hash_words(units) if self.of_words else np.frombuffer(units, np.uint8)
        hashes = hashes.astype(np.uint64)
        for step in _doubling_steps(self.anchor_size):
            hashes = hashes[:-step] * _HASH_MULTIPLIER + hashes[step:]
            hashes ^= hashes >> 29
        # Pack the position into the low 32 bits so the minimum retains it and ties go to the left.
        minimizers = hashes * _HASH_MULTIPLIER & ~_LOW_32_BITS_MASK | np.arange(
            len(hashes), dtype=np.uint64
        )
        for step in _doubling_steps(self.size - self.anchor_size + 1):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        starts = np.append(0, np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1)
        positions = (minimizers[starts] & _LOW_32_BITS_MASK).view(np.int64)
        return np.array([hashes[positions].view(np.int64), positions, starts])

    def anchors(self, units: list[bytes] | bytes) -> np.ndarray:
        """Return a (3, n) array with each passage's key, anchor position and start position."""
        batches = [np.empty((3, 0), np.int64)]
        for offset in range(0, len(units) - self.size + 1, _WINDOW_BATCH_SIZE):
            batches.append(
                self._anchors(
                    units[offset : offset + _WINDOW_BATCH_SIZE + self.size - 1]
                )
            )
            batches[-1][1:] += offset
        anchors = np.concatenate(batches, axis=1)
        return anchors[:, np.diff(anchors[1], prepend=-1) > 0]

    def cut(self, text: bytes, only_keys: np.ndarray | None = None) -> Iterator[tuple]:
        """Yield each distinct passage's key, digest, text, anchor offset and start positions."""
        units = self.units(text)
        keys, positions, starts = self.anchors(units)
        ends = np.append(starts[1:] + self.size - 1, len(units))[: len(starts)]
        table = np.stack([keys, positions - starts, starts, ends], axis=1)
        allowed_keys = None if only_keys is None else set(only_keys.tolist())
        starts_by_passage = defaultdict(list)
        for key, anchor, start, end in table.tolist():
            if allowed_keys is None or key in allowed_keys:
                passage = (
                    b" ".join(units[start:end]) if self.of_words else units[start:end]
                )
                starts_by_passage[key, passage, anchor].append(start)
        for (key, passage, anchor), passage_starts in starts_by_passage.items():
            yield key, xxh3_64_digest(passage), passage, anchor, passage_starts


def _find_repeated_keys(
    docs: DataFrame, windows: Windows, within_text: bool, scratch: Scratch
) -> DataFrame:
    """Return each ``doc_no`` with those of its ``keys`` that also occur elsewhere."""

    def extract_keys(records: Iterator[tuple]) -> Iterator[tuple]:
        for doc_hash, text in records:
            keys, counts = np.unique(
                windows.anchors(windows.units(text))[0], return_counts=True
            )
            yield doc_hash, np.append(keys, keys[counts > 1]) if within_text else keys

    texts_df = docs.select(doc_hash64(), text_bytes())
    keys_df = map_partitions(
        texts_df, extract_keys, "doc_no bigint, keys array<bigint>"
    )
    occurrences_df = scratch.store(
        keys_df.select("doc_no", explode("keys").alias("key"))
    )
    repeated_df = scratch.store(
        occurrences_df.groupBy("key").count().filter("count > 1").select("key")
    )
    matched_df = join_skewed(occurrences_df, repeated_df, ["key"], how="left_semi")
    return matched_df.groupBy("doc_no").agg(collect_set("key").alias("keys"))


def _split_documents(
    docs: DataFrame, keys_df: DataFrame, windows: Windows
) -> DataFrame:
    def split_texts(records: Iterator[tuple]) -> Iterator[tuple]:
        for _, document_id, document_key, text, repeated_keys in records:
            for *passage, starts in windows.cut(text, repeated_keys):
                yield *passage, document_id, document_key, starts

    texts_df = docs.select(
        doc_hash64(), doc_id(), doc_key(), text_bytes().alias("text")
    )
    return map_partitions(texts_df.join(keys_df, "doc_no"), split_texts, _SCHEMA)


def _split_passages(passages_df: DataFrame, windows: Windows) -> DataFrame:
    def split_texts(records: Iterator[tuple]) -> Iterator[tuple]:
        for document_id, document_key, text, base_offsets in records:
            for *passage, starts in windows.cut(text):
                yield *passage, document_id, document_key, np.add.outer(
                    base_offsets, starts
                ).ravel()

    texts_df = passages_df.select("doc_id", "doc_key", "text", "starts")
    num_partitions = get_shuffle_partitions(passages_df.sparkSession)
    return map_partitions(
        texts_df.repartition(num_partitions, "doc_key"), split_texts, _SCHEMA
    )


def find_candidate_passages(
    docs: DataFrame,
    windows: Windows,
    scratch: Scratch,
    within_text: bool,
    texts_per_key: int = TEXTS_PER_KEY,
) -> DataFrame:
    """Return passages covering all windows repeated across rows or, if ``within_text``, within one.

    Each output row represents one ``text`` in one document, with its ``starts`` measured in units.
    ``anchor`` is the anchor's offset in the text, and ``digest`` distinguishes texts with the same
    ``key``. Each key has at most ``texts_per_key`` distinct texts, but the number of rows per text
    is unbounded.
    """
    keys_df = _find_repeated_keys(docs, windows, within_text, scratch)
    passages_df = scratch.store(_split_documents(docs, keys_df, windows))
    completed_dfs = []
    while windows.anchor_size < windows.size:
        counts_df = passages_df.groupBy("key").agg(
            count_distinct("digest").alias("texts")
        )
        hot_keys_df = scratch.store(
            counts_df.filter(col("texts") > texts_per_key).select("key")
        )
        if hot_keys_df.isEmpty():
            break
        completed_dfs.append(
            join_lookup(passages_df, hot_keys_df, ["key"], how="left_anti")
        )
        windows = windows.with_longer_anchors()
        skewed_df = join_lookup(passages_df, hot_keys_df, ["key"], how="left_semi")
        passages_df = scratch.store(_split_passages(skewed_df, windows))
    return reduce(DataFrame.unionByName, completed_dfs, passages_df)


def merge_spans(spans: list) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent ``(start, end)`` spans and return them in sorted order."""
    merged = []
    for start, end in sorted(spans):
        if not merged or start > merged[-1][1]:
            merged.append((start, end))
        elif end > merged[-1][1]:
            merged[-1] = merged[-1][0], end
    return merged


def remove_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """Remove byte spans from the text. The spans must be sorted and non-overlapping."""
    bounds = [0, *(bound for span in spans for bound in span), len(text)]
    return b"".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2]))
