"""Fuzzy matching of license notices, tolerant of typos and OCR errors.

A notice that allows ``k`` edits is split into ``k + 1`` seeds, so any match must contain at least
one seed unchanged. A single Aho-Corasick pass finds all seeds, and the ``regex`` library's fuzzy
matching then verifies only the few words around each hit. Documents are not shuffled.
"""

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from itertools import accumulate, pairwise, product
from typing import NamedTuple

import ahocorasick
import regex
from pyspark.sql import DataFrame

from clickledger.llm.tasks import map_partitions
from clickledger.llm.texts import ALPHANUMERIC_WORD_PATTERN, doc_id, text_bytes


class LicenseNotice(NamedTuple):
    """A phrase that identifies a license, and the maximum edit distance allowed for a match."""

    label: str
    phrase: str
    max_edits: int


# Names and boilerplate of common licenses. Phrases within one edit of ordinary text or of
# another license require an exact match.
LICENSE_NOTICES = (
    LicenseNotice("agpl", "affero general public license", 3),
    LicenseNotice("all-rights-reserved", "all rights reserved", 2),
    LicenseNotice("apache", "apache license", 2),
    LicenseNotice("bsd", "bsd license", 1),
    LicenseNotice("bsd", "redistribution and use in source and binary forms", 4),
    LicenseNotice("cc-by", "cc by 4.0", 0),
    LicenseNotice("cc-by-nc", "cc by-nc", 0),
    LicenseNotice("cc-by-nd", "cc by-nd", 0),
    LicenseNotice("cc-by-sa", "cc by-sa", 0),
    LicenseNotice("creative-commons", "creative commons", 2),
    LicenseNotice("epl", "eclipse public license", 2),
    LicenseNotice("gpl", "general public license", 3),
    LicenseNotice("lgpl", "lesser general public license", 2),
    LicenseNotice("mit", "mit license", 1),
    LicenseNotice("mit", "permission is hereby granted, free of charge", 4),
    LicenseNotice("mpl", "mozilla public license", 2),
    LicenseNotice("public-domain", "released into the public domain", 3),
)

_SCHEMA = """
    doc_id bigint, n_words bigint,
    matches array<struct<
        first_word: bigint, end_word: bigint, start: bigint, end: bigint,
        label: string, phrase: string, edits: int, score: double, excerpt: string>>
"""
# Lowercases A-Z and maps non-alphanumeric ASCII characters to spaces.
_NORMALIZATION_TABLE = re.sub(rb"[^a-z0-9\x80-\xff]", b" ", bytes(range(256)).lower())


def _normalize_text(text: bytes) -> str:
    return b" ".join(text.translate(_NORMALIZATION_TABLE).split()).decode(
        errors="replace"
    )


class _NoticePattern:
    """A license notice compiled into seeds and fuzzy regexes."""

    def __init__(self, notice: LicenseNotice):
        phrase = _normalize_text(notice.phrase.encode())
        if not 0 <= notice.max_edits < len(phrase):
            raise ValueError(f"{notice.phrase!r} cannot allow {notice.max_edits} edits")
        self.notice = notice
        self.length = len(phrase)
        num_seeds = notice.max_edits + 1
        boundaries = [len(phrase) * i // num_seeds for i in range(num_seeds + 1)]
        self.seeds = [(phrase[start:end], end) for start, end in pairwise(boundaries)]
        escaped = regex.escape(phrase)
        self._within = [
            regex.compile(f"(?:{escaped}){{e<={edits}}}") for edits in range(num_seeds)
        ]

    def edits(self, candidate: str) -> int | None:
        """Return the candidate's edit distance from the phrase, or None if above ``max_edits``."""
        if abs(len(candidate) - self.length) > self.notice.max_edits:
            return None
        return next(
            (
                n
                for n, matcher in enumerate(self._within)
                if matcher.fullmatch(candidate)
            ),
            None,
        )


class _NoticeScanner:
    def __init__(self, patterns: Sequence[_NoticePattern]):
        self._patterns = patterns
        self._seeds = ahocorasick.Automaton()
        for pattern_idx, pattern in enumerate(patterns):
            for seed, seed_end in pattern.seeds:
                self._seeds.add_word(
                    seed, [*self._seeds.get(seed, []), (pattern_idx, seed_end)]
                )
        self._seeds.make_automaton()

    def _verified(self, normalized: str) -> set[tuple[int, int, int, int]]:
        """Return ``(edits, first_word, end_word, pattern_idx)`` for every matching word span."""
        candidates = {
            (pattern_idx, last_char + 1 - seed_end)
            for last_char, seed_entries in self._seeds.iter(normalized)
            for pattern_idx, seed_end in seed_entries
        }
        if not candidates:
            return set()
        offsets = list(
            accumulate((len(word) + 1 for word in normalized.split(" ")), initial=0)
        )

        def find_nearby_words(offset: int, radius: int) -> range:
            return range(
                bisect_left(offsets, offset - radius),
                bisect_right(offsets, offset + radius),
            )

        matches = set()
        for pattern_idx, start in candidates:
            pattern = self._patterns[pattern_idx]
            max_edits = pattern.notice.max_edits
            end_words = find_nearby_words(start + pattern.length + 1, max_edits)
            for first_word, end_word in product(
                find_nearby_words(start, max_edits), end_words
            ):
                if first_word < end_word:
                    edits = pattern.edits(
                        normalized[offsets[first_word] : offsets[end_word] - 1]
                    )
                    if edits is not None:
                        matches.add((edits, first_word, end_word, pattern_idx))
        return matches

    def _best(self, normalized: str) -> Iterator[tuple[int, int, int, int]]:
        """Yield matches, skipping fuzzy ones that overlap a better match of the same notice."""
        covered = set()
        for edits, first_word, end_word, pattern_idx in sorted(
            self._verified(normalized)
        ):
            match_words = {
                (pattern_idx, word_idx) for word_idx in range(first_word, end_word)
            }
            if not edits or covered.isdisjoint(match_words):
                covered |= match_words
                yield edits, first_word, end_word, pattern_idx

    def scan(self, text: bytes) -> tuple[int, list[tuple]]:
        normalized = _normalize_text(text)
        matches = []
        if best_matches := list(self._best(normalized)):
            original = text.decode(errors="replace")
            spans = [
                word.span() for word in re.finditer(ALPHANUMERIC_WORD_PATTERN, original)
            ]
            for edits, first_word, end_word, pattern_idx in best_matches:
                pattern = self._patterns[pattern_idx]
                start = spans[first_word][0]
                end = spans[end_word - 1][1]
                label, phrase, _ = pattern.notice
                score = 1 - edits / pattern.length
                excerpt = original[start:end]
                matches.append(
                    (
                        first_word,
                        end_word,
                        start,
                        end,
                        label,
                        phrase,
                        edits,
                        score,
                        excerpt,
                    )
                )
        return (normalized.count(" ") + 1 if normalized else 0), sorted(matches)


def find_license_notices(
    docs: DataFrame, notices: Sequence[LicenseNotice] = LICENSE_NOTICES
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``n_words`` and ``matches`` sorted by position.

    Texts and phrases are normalized to ASCII-lowercased alphanumeric words separated by single
    spaces. A match is a span of whole words within a notice's maximum edit distance. It includes
    word and character offsets into the original text (zero-based, end-exclusive), the matched
    ``excerpt``, and a ``score`` of one minus the edit distance divided by the phrase length.

    All exact matches are reported. Among overlapping fuzzy matches of a notice, the one with the
    fewest edits is kept, with ties broken by earliest start, then shortest span. Null and empty
    texts have no words or matches, and texts are never truncated. Rows are processed independently
    regardless of id, and empty input yields an empty result.
    """
    if not notices:
        raise ValueError("There is no notice to search for")
    patterns = [_NoticePattern(notice) for notice in notices]

    def scan_partition(records: Iterator[tuple]) -> Iterator[tuple]:
        scanner = _NoticeScanner(patterns)
        return ((document_id, *scanner.scan(text)) for document_id, text in records)

    return map_partitions(docs.select(doc_id(), text_bytes()), scan_partition, _SCHEMA)
