import math
from hashlib import sha256

import pytest

from clickledger.llm import queries
from clickledger.llm.repeated_phrases import remove_repeated_phrases
from tests.llm.corpus import (
    generate_edge_case_rows,
    normalize_rows,
    documents,
    generate_texts_with_duplicates,
    split_on_whitespace,
    stored_rows,
)


def remove_repeated_phrases_reference(
    rows: list[tuple], ngram_size: int
) -> list[tuple]:
    """Return (ID, word count, kept words) for each row, using a lookup table of all n-grams."""
    tokenized = [
        (math.inf if doc_id is None else doc_id, split_on_whitespace(text))
        for doc_id, text in rows
    ]
    min_rank_by_ngram = {}
    for rank, words in sorted(tokenized):
        for i in range(len(words) - ngram_size + 1):
            min_rank_by_ngram.setdefault(tuple(words[i : i + ngram_size]), rank)
    results = []
    for (doc_id, _), (rank, words) in zip(rows, tokenized):
        removed_positions = set()
        for i in range(len(words) - ngram_size + 1):
            if min_rank_by_ngram[tuple(words[i : i + ngram_size])] < rank:
                removed_positions.update(range(i, i + ngram_size))
        results.append(
            (
                doc_id,
                len(words),
                [w for i, w in enumerate(words) if i not in removed_positions],
            )
        )
    return results


def test_phrase_removal_report_matches_reference(spark, corpus_dir):
    reference = remove_repeated_phrases_reference(
        stored_rows(corpus_dir, "documents", "doc_id", "text"), 50
    )
    expected = [
        (
            doc_id,
            n_words,
            n_words - len(kept_words),
            sha256(" ".join(kept_words).encode()).hexdigest(),
        )
        for doc_id, n_words, kept_words in reference
    ]
    assert sum(0 < n_removed < n_words for _, n_words, n_removed, _ in expected) > 20
    assert normalize_rows(
        queries.repeated_phrase_removal(spark, corpus_dir)
    ) == normalize_rows(expected)


@pytest.mark.parametrize(("size", "texts_per_key"), [(50, 2), (1, 5000), (7, 5000)])
def test_handles_edge_case_rows_and_skewed_keys(spark, size, texts_per_key):
    rows = generate_edge_case_rows(generate_texts_with_duplicates())
    cleaned = remove_repeated_phrases(
        documents(spark, rows), size, texts_per_key
    ).collect()
    actual = [
        (row.doc_id, row.n_words, split_on_whitespace(row.text)) for row in cleaned
    ]
    assert normalize_rows(actual) == normalize_rows(
        remove_repeated_phrases_reference(rows, size)
    )


def test_reports_first_occurrences_and_preserves_whitespace(spark):
    rows = [
        (1, "start a b c\n\nend"),
        (2, " x\ty  a\nb c\ny\n\nz "),
        (3, "q r s q r s"),
    ]
    first, second, third = sorted(
        remove_repeated_phrases(documents(spark, rows), 3).collect()
    )
    assert (first.text, first.recurring, first.removed) == (rows[0][1], [(1, 4)], [])
    assert (second.text, second.recurring, second.removed) == (
        " x\ty  y\n\nz ",
        [(2, 5)],
        [(2, 5)],
    )
    assert (third.text, third.recurring) == (rows[2][1], [])
