import random
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickledger.llm import queries
from clickledger.llm.maximal_repeats import find_maximal_repeats
from clickledger.llm.repeated_bytes import remove_repeated_bytes
from clickledger.llm.stretches import Windows, find_candidate_passages
from clickledger.llm.suffix_arrays import byte_before, iter_lcp_intervals
from clickledger.workspace import Scratch
from tests.llm.corpus import (
    generate_edge_case_rows,
    normalize_rows,
    documents,
    prose,
    generate_texts_with_duplicates,
    stored_rows,
)
from tests.support import configured


def remove_repeated_bytes_reference(rows: list[tuple], ngram_size: int) -> list[tuple]:
    """Return (ID, byte length, removed span count, kept bytes) by counting all byte n-grams."""
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[i : i + ngram_size]
        for text in texts
        for i in range(len(text) - ngram_size + 1)
    )
    results = []
    for (doc_id, _), text in zip(rows, texts):
        removal_mask = bytearray(len(text))
        for i in range(len(text) - ngram_size + 1):
            if counts[text[i : i + ngram_size]] > 1:
                removal_mask[i : i + ngram_size] = b"\1" * ngram_size
        kept_bytes = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        results.append(
            (
                doc_id,
                len(text),
                sum(is_removed for is_removed, _ in groupby(removal_mask)),
                kept_bytes,
            )
        )
    return results


def find_reference_maximal_repeats(texts: list[bytes], min_length: int) -> list[tuple]:
    """Return the length and occurrences of each repeat that is both left- and right-maximal."""
    occurrences = defaultdict(list)
    for row, text in enumerate(texts):
        for start in range(len(text)):
            for end in range(start + min_length, len(text) + 1):
                occurrences[text[start:end]].append((row, start))
    repeats = []
    for substring, positions in occurrences.items():
        left_contexts = {texts[row][:start][-1:] or row for row, start in positions}
        right_contexts = {
            texts[row][start + len(substring) :][:1] or row for row, start in positions
        }
        if len(left_contexts) > 1 and len(right_contexts) > 1:
            repeats.append((len(substring), positions))
    return sorted(repeats)


@settings(max_examples=200)
@given(st.text("ab\0", max_size=40))
def test_maximal_lcp_intervals_match_reference_repeats(raw_text):
    text = raw_text.encode()
    suffix_array = sorted(range(len(text)), key=lambda start: text[start:])
    intervals = iter_lcp_intervals(
        (text[start:], byte_before(text, start)) for start in suffix_array
    )
    actual = [
        (
            interval.length,
            [
                (0, start)
                for start in sorted(suffix_array[interval.first : interval.end])
            ],
        )
        for interval in intervals
        if interval.length and interval.is_maximal
    ]
    assert sorted(actual) == find_reference_maximal_repeats([text], 1)


@settings(max_examples=200)
@given(st.text("ab", max_size=80), st.integers(1, 12))
def test_identical_windows_share_key_and_anchor_offset(raw_text, size):
    text, seen, starts = raw_text.encode(), {}, []
    for key, _, passage, anchor, offsets in Windows.of(size, words=False).cut(text):
        assert all(text.startswith(passage, offset) for offset in offsets)
        for i in range(len(passage) - size + 1):
            alignment = key, anchor - i
            assert seen.setdefault(passage[i : i + size], alignment) == alignment
            starts += [offset + i for offset in offsets]
    assert sorted(starts) == list(range(len(text) - size + 1))


def test_byte_removal_report_matches_reference(spark, corpus_dir):
    reference = remove_repeated_bytes_reference(
        stored_rows(corpus_dir, "documents", "doc_id", "text"), 400
    )
    expected = [
        (
            doc_id,
            length,
            length - len(kept_bytes),
            n_spans,
            sha256(kept_bytes).hexdigest(),
        )
        for doc_id, length, n_spans, kept_bytes in reference
    ]
    assert sum(0 < n_removed < length for _, length, n_removed, _, _ in expected) > 20
    assert normalize_rows(
        queries.repeated_byte_removal(spark, corpus_dir)
    ) == normalize_rows(expected)


@pytest.mark.parametrize(("size", "texts_per_key"), [(400, 2), (17, 5000)])
def test_handles_edge_case_rows_and_skewed_keys(spark, size, texts_per_key):
    rows = generate_edge_case_rows(generate_texts_with_duplicates())
    cleaned = remove_repeated_bytes(
        documents(spark, rows), size, texts_per_key
    ).collect()
    actual = [
        (row.doc_id, row.n_bytes, len(row.removed), bytes(row.kept)) for row in cleaned
    ]
    assert normalize_rows(actual) == normalize_rows(
        remove_repeated_bytes_reference(rows, size)
    )


def test_shared_boilerplate_does_not_cause_key_skew(spark):
    boilerplate = prose(0, 10)
    rows = [
        (seed, prose(seed, 20) + boilerplate + prose(1000 + seed, 20))
        for seed in range(1, 300)
    ]
    with Scratch(spark, "test") as scratch:
        windows = Windows.of(60, words=False)
        passages = find_candidate_passages(
            documents(spark, rows), windows, scratch, True, 20
        )
        texts_per_key = Counter(
            key for key, _ in passages.select("key", "text").distinct().collect()
        )
    assert max(texts_per_key.values()) <= 20


def test_repeat_groups_are_maximal_at_full_length_and_list_every_occurrence(spark):
    rng = random.Random(1)
    base_text = prose(1, 30)
    texts = [
        base_text,
        base_text,
        base_text[40:],
        f"é{base_text[20:90]}!",
        f"{base_text[:70]}?{base_text[71:]}",
        "",
        None,
    ]
    texts += ["ab" * 15, *("".join(rng.choices("xy", k=90)) for _ in range(4))]
    texts += [f"{n % 3}stock phrase {n % 64:06b}" for n in range(150)]
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        occurrences = find_maximal_repeats(
            documents(spark, list(enumerate(texts))), 10
        ).collect()
    groups = defaultdict(list)
    for row in occurrences:
        groups[row.group_id, row.length].append((row.doc_id, row.start))
    actual = sorted(
        (length, sorted(positions)) for (_, length), positions in groups.items()
    )
    assert actual == find_reference_maximal_repeats(
        [(text or "").encode() for text in texts], 10
    )
