import random

import pytest

from clickledger.llm import queries
from clickledger.llm.licenses import (
    LICENSE_NOTICES,
    LicenseNotice,
    find_license_notices,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    tokenize_alphanumeric,
    generate_edge_case_rows,
    normalize_rows,
    documents,
    prose,
    stored_rows,
)

BASE_LABELS = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for source_char in source:
        prev_row, row = row, [row[0] + 1]
        for i, target_char in enumerate(target):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[i + 1] + 1,
                    prev_row[i] + (source_char != target_char),
                )
            )
    return row[-1]


def find_reference_matches(text: str) -> list[tuple]:
    """Compare every word span with every notice, resolving overlaps by lowest edit distance."""
    words, matches = tokenize_alphanumeric(text), []
    for notice in LICENSE_NOTICES:
        phrase, matched_positions = (
            " ".join(tokenize_alphanumeric(notice.phrase)),
            set(),
        )
        candidates = [
            (edit_distance(phrase, span_text), start, end)
            for start in range(len(words))
            for end in range(start + 1, len(words) + 1)
            if abs(len(span_text := " ".join(words[start:end])) - len(phrase))
            <= notice.max_edits
        ]
        for edits, start, end in sorted(candidates):
            if edits == 0 or (
                edits <= notice.max_edits
                and matched_positions.isdisjoint(range(start, end))
            ):
                matched_positions.update(range(start, end))
                matches.append((start, end, notice.phrase, edits))
    return sorted(matches)


def add_typos(phrase: str, n_edits: int, rng: random.Random) -> str:
    """Apply random character insertions, deletions and substitutions to the phrase."""
    for _ in range(n_edits):
        i = rng.randint(0, len(phrase))
        phrase = (
            phrase[:i]
            + rng.choice(["", " ", "x", "é"])
            + phrase[i + rng.randint(0, 1) :]
        )
    return phrase


def test_report_counts_all_exact_matches(spark, corpus_dir):
    expected = []
    for doc_id, text in stored_rows(corpus_dir, "documents", "doc_id", "text"):
        words = tokenize_alphanumeric(text)
        matches = {
            i: label
            for phrase, label in BASE_LABELS.items()
            for i in range(len(words))
            if words[i : i + len(phrase.split())] == phrase.split()
        }
        first_position = min(matches, default=None)
        last_position = max(matches, default=None)
        labels = ",".join(sorted(set(matches.values())))
        expected.append(
            (doc_id, len(words), len(matches), first_position, last_position, labels)
        )
    report = queries.license_notices(spark, corpus_dir).collect()
    assert normalize_rows(row[:6] for row in report) == normalize_rows(expected)
    assert {(row.base_labels, row.labels, row.score) for row in report} == {
        ("", "", 0.0),
        ("mit", "gpl,mit", 1.0),
        ("apache", "apache", 1.0),
    }


def test_seeded_search_finds_all_matches_within_max_edit_distance(spark):
    rng = random.Random(1)
    texts = [
        prose(seed, seed % 3)
        + add_typos(notice.phrase, n_edits, rng)
        + " "
        + prose(seed, seed % 2)
        for notice in LICENSE_NOTICES
        for n_edits in range(notice.max_edits + 2)
        for seed in range(12)
    ]
    results = find_license_notices(documents(spark, list(enumerate(texts)))).collect()
    assert sum(any(match.edits for match in row.matches) for row in results) > 100
    for row in results:
        actual = sorted(
            (m.first_word, m.end_word, m.phrase, m.edits) for m in row.matches
        )
        assert actual == find_reference_matches(texts[row.doc_id]), texts[row.doc_id]


def test_match_offsets_refer_to_original_text_for_every_row(spark):
    text = f"{prose(1, 30_000)}😀 — under the APACHE\n  Licence."
    rows = generate_edge_case_rows([*EDGE_CASE_TEXTS, text, text, text])
    results = find_license_notices(documents(spark, rows)).collect()
    assert normalize_rows(
        (row.doc_id, len(row.matches)) for row in results
    ) == normalize_rows((doc_id, int(doc_text == text)) for doc_id, doc_text in rows)
    for [match] in (row.matches for row in results if row.matches):
        assert text[match.start : match.end] == match.excerpt == "APACHE\n  Licence"
        assert (match.label, match.edits, match.score) == (
            "apache",
            1,
            pytest.approx(13 / 14),
        )


def test_rejects_notice_too_short_for_max_edits(spark):
    with pytest.raises(ValueError, match="cannot allow"):
        find_license_notices(documents(spark, []), [LicenseNotice("x", "gpl", 3)])
