"""Detection of all maximal repeats in a corpus, with their full lengths and occurrences.

The chunk scan (see ``stretches``) finds the start offsets of repeats. Only those suffixes are then
fully sorted, range-partitioned across tasks. Each task resolves the LCP intervals inside its
partition and emits one representative for each. A second scan, over the representatives, finds the
enclosing intervals.
"""

from bisect import bisect_right
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, expr, when
from xxhash import xxh3_128_digest

from clickledger.llm.repeated_bytes import (
    MIN_BYTES,
    edges_to_merged_spans,
    select_keyed_texts,
    locate_repeats,
)
from clickledger.llm.stretches import TEXTS_PER_KEY
from clickledger.llm.suffix_arrays import (
    LEFT_DIVERSE,
    LcpInterval,
    byte_before,
    iter_lcp_intervals,
)
from clickledger.llm.tasks import map_groups, map_partitions
from clickledger.operators.lookup import join_skewed
from clickledger.workspace import Scratch, stored

_GROUP_SCHEMA = "group_id string, length bigint"
_SCANNED_SCHEMA = f"""
    name binary, groups array<struct<{_GROUP_SCHEMA}>>, stand_in binary,
    head binary, suffix binary, before int
"""


def _is_left_diverse() -> Column:
    return expr(f"min(before) < max(before) OR min(before) = {LEFT_DIVERSE}")


def _find_repeat_starts(
    repeats: DataFrame, min_bytes: int, scratch: Scratch
) -> DataFrame:
    """Return left-diverse ``begins`` per ``doc_key``, excluding continuations of a prior chunk."""

    def hash_prefixes(records: Iterator[tuple]) -> Iterator[tuple]:
        for key, text, starts in records:
            for start in set(starts.tolist()):
                prefix_hash = xxh3_128_digest(text[start : start + min_bytes])
                yield prefix_hash, key, start, byte_before(text, start)

    schema = "head binary, doc_key string, begin bigint, before int"
    candidates = scratch.store(
        map_partitions(
            repeats.select("doc_key", "text", "begins"), hash_prefixes, schema
        )
    )
    left_diverse = (
        candidates.groupBy("head")
        .agg(_is_left_diverse().alias("diverse"))
        .filter("diverse")
    )
    repeat_starts = join_skewed(candidates, left_diverse, ["head"], how="left_semi")
    return repeat_starts.groupBy("doc_key").agg(collect_set("begin").alias("begins"))


def _extract_repeated_suffixes(
    min_bytes: int, records: Iterator[tuple]
) -> Iterator[tuple]:
    """Yield each suffix truncated to its repeated span, which no common prefix can extend past."""
    for _, document_id, text, edges, starts in records:
        span_ends = [end for _, end in edges_to_merged_spans(edges)]
        for start in starts.tolist():
            suffix = text[start : span_ends[bisect_right(span_ends, start)]]
            hashes = xxh3_128_digest(suffix[:min_bytes]), xxh3_128_digest(suffix)
            yield *hashes, suffix, byte_before(text, start), document_id, start


def _group_id_and_length(
    interval: LcpInterval, suffix_ids: list[bytes]
) -> tuple[str, int]:
    return f"{suffix_ids[interval.first].hex()}-{interval.length}", interval.length


def _scan_range(records: Iterator[tuple]) -> Iterator[tuple]:
    """Yield each suffix's partition-local repeat groups and the id of its representative.

    A representative's suffix and preceding byte are emitted only on the first row that uses it.
    """
    for prefix_hash, prefix_records in groupby(records, itemgetter(0)):
        suffix_ids, entries = [], []
        for _, suffix_id, suffix, prev_byte, count in prefix_records:
            suffix_ids += [suffix_id] * min(count, 2)
            entries += [(suffix, prev_byte)] * min(count, 2)
        groups = [[] for _ in suffix_ids]
        rep_ids = list(suffix_ids)
        rep_entries = list(entries)
        for interval in iter_lcp_intervals(entries):
            length, first, end, prev_byte = interval
            if first == 0 or end == len(entries):
                continue
            for rank in range(first, end):
                rep_ids[rank], rep_entries[rank] = suffix_ids[first], (None, None)
                if interval.is_maximal:
                    groups[rank].append(_group_id_and_length(interval, suffix_ids))
            rep_entries[first] = entries[first][0][:length], prev_byte
        for suffix_id, suffix_groups, rep_id, entry in zip(
            suffix_ids, groups, rep_ids, rep_entries
        ):
            yield suffix_id, suffix_groups, rep_id, prefix_hash, *entry


def _scan_representatives(_: bytes, stand_ins: Iterator[tuple]) -> Iterator[tuple]:
    rep_ids = []

    def iter_entries() -> Iterator[tuple[bytes, int]]:
        for rep_id, suffix, prev_byte in stand_ins:
            rep_ids.append(rep_id)
            yield suffix, prev_byte

    for interval in iter_lcp_intervals(iter_entries()):
        if interval.is_maximal:
            for rep_id in set(rep_ids[interval.first : interval.end]):
                yield rep_id, *_group_id_and_length(interval, rep_ids)


def _find_group_memberships(suffixes: DataFrame, scratch: Scratch) -> DataFrame:
    """Return ``name, group_id, length`` for each distinct suffix and repeat group it belongs to."""
    distinct_suffixes = suffixes.groupBy("head", "name", "suffix").agg(
        when(_is_left_diverse(), LEFT_DIVERSE).otherwise(F.min("before")), F.count("*")
    )
    partitioned = distinct_suffixes.repartitionByRange(
        "head", "suffix"
    ).sortWithinPartitions("head", "suffix")
    scanned = scratch.store(map_partitions(partitioned, _scan_range, _SCANNED_SCHEMA))
    representatives = scanned.filter("suffix IS NOT NULL").select(
        "head", "stand_in", "suffix", "before"
    )
    enclosing_groups = map_groups(
        representatives,
        _scan_representatives,
        f"stand_in binary, {_GROUP_SCHEMA}",
        ["suffix"],
    )
    suffix_to_rep = scanned.select("name", "stand_in")
    inherited_groups = join_skewed(
        suffix_to_rep, scratch.store(enclosing_groups), ["stand_in"], how="inner"
    )
    local_groups = scanned.selectExpr("name", "inline(groups)")
    return scratch.store(
        local_groups.unionByName(inherited_groups.drop("stand_in")).distinct()
    )


def find_maximal_repeats(
    docs: DataFrame, min_bytes: int = MIN_BYTES, texts_per_key: int = TEXTS_PER_KEY
) -> DataFrame:
    """Return ``group_id, length, doc_id, start`` for every occurrence of every maximal repeat.

    A maximal repeat is a substring of at least ``min_bytes`` bytes that occurs at least twice and
    cannot be extended in either direction without losing an occurrence.

    Groups can be nested, so periodic text and large near-duplicate clusters produce far more
    occurrences than input bytes; ``remove_repeated_bytes`` avoids enumerating them. Edge-case rows
    are handled the same way as in that function.
    """
    with Scratch(docs.sparkSession, "suffixes") as scratch:
        texts = select_keyed_texts(docs)
        repeats = scratch.store(locate_repeats(docs, min_bytes, texts_per_key, scratch))
        repeat_starts = _find_repeat_starts(
            texts.join(repeats, "doc_key"), min_bytes, scratch
        )
        suffixes = map_partitions(
            texts.join(repeats.drop("begins"), "doc_key").join(
                repeat_starts, "doc_key"
            ),
            partial(_extract_repeated_suffixes, min_bytes),
            "head binary, name binary, suffix binary, before int, doc_id bigint, start bigint",
        )
        suffixes = scratch.store(suffixes)
        positions = suffixes.select("name", "doc_id", "start")
        occurrences = join_skewed(
            positions, _find_group_memberships(suffixes, scratch), ["name"], how="inner"
        )
        return stored(
            occurrences.select("group_id", "length", "doc_id", "start"), "groups"
        )
