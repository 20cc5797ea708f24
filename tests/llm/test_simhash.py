import random
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from clickledger.llm import queries
from clickledger.llm.components import find_component_roots
from clickledger.llm.simhash import drop_near_duplicates, find_near_duplicate_edges
from clickledger.workspace import Scratch
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_edge_case_rows,
    normalize_rows,
    documents,
    replace_random_words,
    lowercase_ascii,
    prose,
    split_on_whitespace,
    stored_rows,
)


def compute_reference_fingerprint(text: str | None) -> int:
    words = split_on_whitespace(lowercase_ascii(text))
    shingles = (
        [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def find_reference_cluster_roots(fingerprints, radius: int) -> dict:
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]
    return find_connected_components(fingerprints, edges)


def test_clusters_match_brute_force_comparison(spark, corpus_dir):
    docs = stored_rows(corpus_dir, "documents", "doc_id", "text")
    fingerprints = {
        doc_id: compute_reference_fingerprint(text) for doc_id, text in docs
    }
    roots = find_reference_cluster_roots(set(fingerprints.values()), 4)
    expected = [
        (
            doc_id,
            f"{fp:016x}",
            min(n for n, other in fingerprints.items() if roots[other] == roots[fp]),
        )
        for doc_id, fp in fingerprints.items()
    ]
    assert len(set(roots.values())) < len(roots)
    assert normalize_rows(queries.near_duplicates(spark, corpus_dir)) == normalize_rows(
        expected
    )


@pytest.mark.parametrize(
    ("radius", "cell_variants"), [(0, 10**6), (3, 200), (4, 10**6), (4, 40_000)]
)
def test_edges_preserve_connectivity_regardless_of_cell_splitting(
    spark, radius, cell_variants
):
    rng = random.Random(radius)
    fingerprints = {0, -1, -(2**63), 2**63 - 1}
    for centre, bits in (
        (rng.getrandbits(64), 64),
        (rng.getrandbits(64), 14),
        (2**64 - 1, 64),
    ):
        for _ in range(120):
            flipped = centre ^ sum(
                1 << bit for bit in rng.sample(range(bits), rng.randint(1, 6))
            )
            fingerprints.add((flipped + 2**63) % 2**64 - 2**63)
    fingerprints_df = spark.createDataFrame(
        [(fp,) for fp in fingerprints], "fingerprint bigint"
    )
    with Scratch(spark, "test") as scratch:
        edges = find_near_duplicate_edges(
            fingerprints_df, scratch, radius, cell_variants
        ).collect()
    assert all(((high ^ low) % 2**64).bit_count() <= radius for high, low in edges)
    assert find_connected_components(
        fingerprints, edges
    ) == find_reference_cluster_roots(fingerprints, radius)


def test_finds_component_roots_in_chain_and_star_graphs(spark):
    chain = random.Random(1).sample(range(100), 100)
    edges = [*zip(chain, chain[1:]), *((1000, leaf) for leaf in range(500, 900))]
    edges_df = spark.createDataFrame(
        [sorted(edge) for edge in edges], "low bigint, high bigint"
    )
    with Scratch(spark, "test") as scratch:
        roots = dict(find_component_roots(edges_df, scratch).collect())
    assert roots == dict.fromkeys(range(1, 100), 0) | dict.fromkeys(
        [*range(501, 900), 1000], 500
    )


def test_deduplication_keeps_one_row_per_cluster_and_all_columns(spark):
    long_text = prose(1, 3000)
    rows = generate_edge_case_rows(
        [
            *EDGE_CASE_TEXTS,
            long_text,
            replace_random_words(long_text, 1),
            prose(2, 50),
            prose(3, 50),
        ]
    )
    rows.append((None, prose(4, 50)))
    docs_df = documents(spark, rows)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns

    roots = find_reference_cluster_roots(
        {compute_reference_fingerprint(text) for _, text in rows}, 4
    )
    ids_by_root = {}
    for doc_id, text in rows:
        ids_by_root.setdefault(roots[compute_reference_fingerprint(text)], set()).add(
            doc_id
        )
    expected = [
        (root, min(ids - {None}, default=None)) for root, ids in ids_by_root.items()
    ]
    assert normalize_rows(
        (roots[compute_reference_fingerprint(row.text)], row.doc_id)
        for row in deduped_df.collect()
    ) == normalize_rows(expected)
