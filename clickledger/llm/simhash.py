"""Near-duplicate detection with SimHash fingerprints and meet-in-the-middle ball hashing.

Two fingerprints are within a given Hamming distance if and only if some 64-bit value, a *variant*,
is within half that distance of both. Each fingerprint therefore emits all its variants (2,081 for
a distance of 4), and matching variants produce candidate pairs.

The shuffle key is a variant's bit prefix, its *bucket* (the ``cell`` column). A fingerprint's
variants in one bucket are shuffled as a single row and expanded afterwards, which reduces 2,081
rows to 137. Oversized buckets are split on a longer prefix, down to single variants if necessary.
The number of distinct fingerprints per variant is bounded by the size of a Hamming ball.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import combinations, repeat
from math import comb

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_list, expr
from xxhash import xxh64_intdigest

from clickledger.llm.components import find_component_roots
from clickledger.llm.tasks import map_partitions
from clickledger.llm.texts import doc_id, doc_key, select_distinct_docs, text_bytes
from clickledger.operators.lookup import join_lookup, join_skewed
from clickledger.session import get_shuffle_partitions
from clickledger.workspace import Scratch, stored

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
MAX_VARIANTS_PER_BUCKET = 2_000_000

_SEED = 42
# Bucket prefix lengths in bits: the initial length, then the length after each split.
_BUCKET_PREFIX_BITS = (16, 24, 32, 40, 48, 56, 64)


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the signed 64-bit SimHash: the bits set in over half of the shingles' XXH64 hashes."""
    words = text.lower().split()
    shifted = (words[shift:] for shift in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view("<i8")[0])


def _bit_flip_masks(num_bits: int, max_flips: int) -> list[int]:
    """Return every mask with at most ``max_flips`` of the lowest ``num_bits`` bits set."""
    bit_masks = [1 << bit for bit in range(num_bits)]
    return [
        sum(combo) for n in range(max_flips + 1) for combo in combinations(bit_masks, n)
    ]


def _choose_by_flip_count(choices: list[str], prefix_bits: int) -> str:
    """Build SQL that indexes ``choices`` by the number of bits flipped in a row's bucket prefix."""
    if not prefix_bits:
        return choices[0]
    flip_count_sql = (
        f"bit_count(shiftrightunsigned(fingerprint, {64 - prefix_bits}) ^ cell)"
    )
    return f"array({', '.join(choices)})[{flip_count_sql}]"


def _emit_variants(
    df: DataFrame, prev_bits: int, prefix_bits: int, radius: int
) -> DataFrame:
    """Extend each bucket prefix with the next fingerprint bits, emitting every remaining flip."""
    added_bits = prefix_bits - prev_bits
    masks = [
        ", ".join(map(str, _bit_flip_masks(added_bits, r)))
        for r in range(radius, -1, -1)
    ]
    flips_sql = _choose_by_flip_count(
        [f"array({mask_list})" for mask_list in masks], prev_bits
    )
    next_bits_sql = (
        f"shiftrightunsigned(fingerprint, {64 - prefix_bits}) & {(1 << added_bits) - 1}"
    )
    return df.selectExpr("*", f"explode({flips_sql}) AS flip").selectExpr(
        f"shiftleft(cell, {added_bits}) | (({next_bits_sql}) ^ flip) AS cell",
        "fingerprint",
    )


def _find_oversized_buckets(
    df: DataFrame, prefix_bits: int, radius: int, limit: int
) -> DataFrame:
    ball_sizes = [
        sum(comb(64 - prefix_bits, n) for n in range(r + 1))
        for r in range(radius, -1, -1)
    ]
    variant_count = expr(
        f"sum({_choose_by_flip_count(list(map(str, ball_sizes)), prefix_bits)}) AS variants"
    )
    return (
        df.groupBy("cell")
        .agg(variant_count)
        .filter(col("variants") > limit)
        .select("cell")
    )


def _colliding_pairs(variants: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    """Pair fingerprints that share a variant only with the fingerprint nearest to that variant.

    If two fingerprints are within the distance threshold, both are also within it of the
    fingerprint nearest to their midpoint variant. This gives the same connected components as
    emitting all pairs.
    """
    order = np.argsort(variants)
    duplicates = np.flatnonzero(np.diff(variants[order]) == 0)
    if not len(duplicates):
        return np.empty((0, 2), np.uint64)
    colliding = order[np.union1d(duplicates, duplicates + 1)]
    distances = np.bitwise_count(variants[colliding] ^ fingerprints[colliding])
    colliding = colliding[np.lexsort((fingerprints[colliding], distances))]
    _, nearest, group_ids = np.unique(
        variants[colliding], return_index=True, return_inverse=True
    )
    pairs = np.stack(
        [fingerprints[colliding], fingerprints[colliding[nearest]][group_ids]], axis=1
    )
    return pairs[pairs[:, 0] != pairs[:, 1]]


def _find_candidate_pairs(df: DataFrame, prefix_bits: int, radius: int) -> DataFrame:
    """Return fingerprint pairs ``one, other`` that share a variant. Bucket sizes must be bounded."""
    suffix_bits = np.uint64(64 - prefix_bits)
    suffix_mask = np.uint64((1 << (64 - prefix_bits)) - 1)

    def find_collisions(buckets: Iterator[tuple]) -> Iterator[tuple]:
        flip_masks = [
            np.array(_bit_flip_masks(64 - prefix_bits, r), np.uint64)
            for r in range(radius, -1, -1)
        ]
        for bucket, members in buckets:
            members, prefix = members.view(np.uint64), np.int64(bucket).view(np.uint64)
            flip_counts = np.bitwise_count((members >> suffix_bits) ^ prefix)
            balls = [
                (members[flip_counts == n], masks) for n, masks in enumerate(flip_masks)
            ]
            fingerprints = np.concatenate(
                [np.repeat(centres, len(masks)) for centres, masks in balls]
            )
            flipped = np.concatenate(
                [centres[:, None] ^ masks for centres, masks in balls], None
            )
            pairs = _colliding_pairs(
                flipped & suffix_mask | prefix << suffix_bits, fingerprints
            )
            yield from set(map(tuple, np.sort(pairs).view(np.int64).tolist()))

    partitioned_df = df.repartition(get_shuffle_partitions(df.sparkSession), "cell")
    buckets_df = partitioned_df.groupBy("cell").agg(
        collect_list("fingerprint").alias("members")
    )
    return map_partitions(
        buckets_df.filter("size(members) > 1"),
        find_collisions,
        "one bigint, other bigint",
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    scratch: Scratch,
    max_distance: int = MAX_DISTANCE,
    max_variants: int = MAX_VARIANTS_PER_BUCKET,
) -> DataFrame:
    """Return enough verified edges ``high, low`` to connect near-duplicate ``fingerprint`` values.

    ``max_variants`` limits how many variants a task expands at once. It does not affect the
    connected components.
    """
    radius = (max_distance + 1) // 2
    num_partitions = get_shuffle_partitions(fingerprints.sparkSession)
    distinct_df = (
        fingerprints.select("fingerprint").distinct().repartition(num_partitions)
    )
    pending_df = distinct_df.selectExpr("0L AS cell", "fingerprint")
    prev_bits = 0
    pair_dfs = []
    for prefix_bits in _BUCKET_PREFIX_BITS:
        variants_df = _emit_variants(pending_df, prev_bits, prefix_bits, radius)
        oversized_df = scratch.store(
            _find_oversized_buckets(variants_df, prefix_bits, radius, max_variants)
        )
        if prefix_bits == 64 or oversized_df.isEmpty():
            pair_dfs.append(_find_candidate_pairs(variants_df, prefix_bits, radius))
            break
        bounded_df = join_lookup(variants_df, oversized_df, ["cell"], how="left_anti")
        pair_dfs.append(_find_candidate_pairs(bounded_df, prefix_bits, radius))
        pending_df = scratch.store(
            join_lookup(variants_df, oversized_df, ["cell"], how="left_semi")
        )
        prev_bits = prefix_bits
    return (
        reduce(DataFrame.union, pair_dfs)
        .selectExpr("greatest(one, other) AS high", "least(one, other) AS low")
        .distinct()
        .filter(f"bit_count(high ^ low) <= {max_distance}")
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id, root, doc_key`` for each document.

    A group is a connected component whose edges have a Hamming distance of at most
    ``max_distance``. Its ``component_id`` is its smallest id. Its ``root`` is its smallest
    fingerprint, which identifies the group even when ids are duplicated. Words are split on ASCII
    whitespace, and A to Z are lowercased.

    A text shorter than a shingle counts as one shingle. Null and empty texts have a fingerprint of
    zero and are grouped together. Texts are never truncated. Duplicate rows are preserved, null
    ids are ignored when choosing the smallest id, and empty input gives an empty result.
    """
    if shingle_words < 1 or max_distance < 0:
        raise ValueError("A shingle needs a word, and a distance cannot be negative")

    def compute_fingerprints(records: Iterator[tuple]) -> Iterator[tuple]:
        return (
            (document_id, key, simhash(text, shingle_words))
            for document_id, key, text in records
        )

    texts_df = docs.select(doc_id(), doc_key(), text_bytes())
    with Scratch(docs.sparkSession, "simhash") as scratch:
        fingerprints_df = map_partitions(
            texts_df,
            compute_fingerprints,
            "doc_id bigint, doc_key string, fingerprint bigint",
        )
        fingerprints_df = scratch.store(fingerprints_df)
        roots_df = find_component_roots(
            find_near_duplicate_edges(fingerprints_df, scratch, max_distance), scratch
        )
        groups_df = join_skewed(
            fingerprints_df, roots_df.toDF("fingerprint", "root"), ["fingerprint"]
        )
        groups_df = stored(
            groups_df.withColumn("root", coalesce("root", "fingerprint")), "groups"
        )
    component_ids_df = groups_df.groupBy("root").agg(
        F.min("doc_id").alias("component_id")
    )
    return join_skewed(groups_df, component_ids_df, ["root"]).select(
        "doc_id", "fingerprint", "component_id", "root", "doc_key"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row with the smallest id per near-duplicate group, with all its columns."""
    groups_df = find_near_duplicate_groups(docs, shingle_words, max_distance)
    candidates_by_root = groups_df.filter("doc_id <=> component_id").groupBy("root")
    return select_distinct_docs(
        docs, candidates_by_root.agg(F.min("doc_key").alias("doc_key"))
    )
