from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from clickledger.llm import queries
from clickledger.llm.sharding import FeistelPermutation, assign_shards, write_shards
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_edge_case_rows,
    normalize_rows,
    documents,
    prose,
    stored_rows,
)
from tests.support import configured


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 16, 17, 1000, 65_537])
def test_permutation_is_bijective_and_round_trips(size):
    permutation = FeistelPermutation(size, seed=3)
    positions = permutation.forward(np.arange(size))
    assert sorted(positions) == list(range(size))
    assert permutation.backward(positions).tolist() == list(range(size))


def test_permutation_is_uncorrelated_seed_dependent_and_needs_no_lookup_table():
    indices = np.arange(20_000)
    seed0_positions, seed1_positions = (
        FeistelPermutation(len(indices), seed).forward(indices) for seed in (0, 1)
    )
    correlations = np.corrcoef(
        [indices, seed0_positions, seed1_positions, np.roll(seed0_positions, 1)]
    )
    assert np.abs(correlations - np.eye(4)).max() < 0.03
    large_permutation = FeistelPermutation(10**18 + 7)
    assert large_permutation.backward(large_permutation.forward(10**18)).tolist() == [
        10**18
    ]
    with pytest.raises(ValueError, match="are permuted"):
        large_permutation.forward(-1)


def test_every_document_is_read_back_from_its_computed_slot(spark, corpus_dir):
    docs = sorted(stored_rows(corpus_dir, "documents", "doc_id", "text"))
    positions = FeistelPermutation(len(docs)).forward(np.arange(len(docs))).tolist()
    expected = [
        (
            doc_id,
            len(content) + 1,
            crc32(content),
            "rows",
            position % 8,
            position // 8,
            None,
        )
        for (doc_id, text), position in zip(docs, positions)
        for content in [(text or "").encode()]
    ]
    assert normalize_rows(queries.shuffled_shards(spark, corpus_dir)) == normalize_rows(
        expected
    )


def test_edge_case_rows_get_same_slots_regardless_of_partitioning(spark, tmp_path):
    rows = generate_edge_case_rows(
        [*EDGE_CASE_TEXTS, *(prose(seed, 5) for seed in range(200))]
    )
    docs = documents(spark, rows).withColumn("a.b", lit(1))
    assigned_docs = assign_shards(docs.coalesce(1), 3)
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        written_docs = write_shards(docs.repartition(7), str(tmp_path / "shards"), 3)
    assert normalize_rows(
        written_docs.select(*(f"`{name}`" for name in assigned_docs.columns))
    ) == normalize_rows(assigned_docs)
    assert normalize_rows(
        assigned_docs.select("doc_id", "text", "position")
    ) == normalize_rows((*r, "position") for r in rows)
    assert normalize_rows(
        assigned_docs.selectExpr("slot * 3 + shard")
    ) == normalize_rows([n] for n in range(len(rows)))
    for shard_dir in (tmp_path / "shards").glob("shard=*"):
        files = sorted(shard_dir.glob("*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(len(slots)))
