"""Deterministic shuffling and sharding using a Feistel permutation of global row numbers.

The permutation is computed directly, so no sort on random keys is needed, and a data loader can
independently map a row to its slot or a slot back to its row.
"""

from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pandas as pd
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, pandas_udf, struct, to_json, xxhash64

from clickledger.llm.ordering import compute_run_offsets, sort_into_runs
from clickledger.workspace import Scratch, generate_scratch_path, write_table

_FEISTEL_ROUNDS = 8
_SHARD_COLUMNS = ("row_no", "shard", "slot")


def _splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, using its standard shifts and multipliers."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


@dataclass(frozen=True)
class FeistelPermutation:
    """A seeded permutation of the integers in ``[0, size)``.

    A Feistel network permutes all integers of a given even bit width. Cycle walking reapplies the
    network until the result is below ``size``, which takes fewer than four passes on average.
    """

    size: int
    seed: int = 0

    def forward(self, indices: ArrayLike) -> np.ndarray:
        return self._walk(indices, self._keys())

    def backward(self, positions: ArrayLike) -> np.ndarray:
        return self._walk(positions, self._keys()[::-1])

    def _keys(self) -> np.ndarray:
        digest = blake2b(
            str(self.seed).encode(), digest_size=8 * _FEISTEL_ROUNDS
        ).digest()
        return np.frombuffer(digest, "<u8")

    def _network(self, values: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        half_bits = ((self.size - 1).bit_length() + 1) // 2
        mask = (1 << half_bits) - 1
        left, right = values >> half_bits, values & mask
        for key in round_keys:
            left, right = right, left ^ (_splitmix64_finalize(right + key) & mask)
        return right << half_bits | left

    def _walk(self, indices: ArrayLike, round_keys: np.ndarray) -> np.ndarray:
        values = np.array(indices, np.int64, ndmin=1).view(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"Only the numbers from 0 to {self.size - 1} are permuted")
        pending = np.arange(len(values))
        while len(pending):
            values[pending] = self._network(values[pending], round_keys)
            pending = pending[values[pending] >= self.size]
        return values.view(np.int64)


def _assign_shards(
    df: DataFrame, num_shards: int, seed: int, key_col: str, staging_path: str
) -> DataFrame:
    if num_shards < 1:
        raise ValueError("There must be a shard")
    keyed_df = df.select(col(key_col).alias("key"), struct("*").alias("row"))
    sorted_df = sort_into_runs(
        keyed_df.withColumn("tie", xxhash64(to_json("row"))), "key", "tie"
    )
    runs = write_table(sorted_df.drop("key", "tie"), staging_path)
    run_offset, num_rows = compute_run_offsets(runs, lit(1))
    permutation = FeistelPermutation(num_rows, seed)

    @pandas_udf("bigint")
    def permute(row_numbers: pd.Series) -> pd.Series:
        return pd.Series(permutation.forward(row_numbers))

    numbered_df = runs.select("row", (run_offset + col("place")).alias("row_no"))
    return numbered_df.withColumn("position", permute("row_no")).select(
        *(
            col("row")[name].alias(name)
            for name in df.columns
            if name.lower() not in _SHARD_COLUMNS
        ),
        "row_no",
        expr(f"int(position % {num_shards}) AS shard"),
        expr(f"position div {num_shards} AS slot"),
    )


def assign_shards(
    df: DataFrame, num_shards: int, seed: int = 0, key_col: str = "doc_id"
) -> DataFrame:
    """Add ``row_no``, ``shard`` and ``slot``, replacing any existing columns with those names.

    Rows are numbered from 0 in ``key_col`` order, nulls first, with ties broken by a hash of the
    whole row. ``FeistelPermutation(num_rows, seed)`` maps each row number to
    ``slot * num_shards + shard``. As a result, shard sizes differ by at most one row, slots are
    contiguous, and the assignment is independent of input order and partitioning.

    Every row gets its own slot, including duplicates and rows with nulls or with empty or very
    long text. Empty input returns an empty result.
    """
    return _assign_shards(
        df,
        num_shards,
        seed,
        key_col,
        generate_scratch_path(df.sparkSession, "numbered"),
    )


def write_shards(
    df: DataFrame, path: str, num_shards: int, seed: int = 0, key_col: str = "doc_id"
) -> DataFrame:
    """Write the output of ``assign_shards`` to a new directory and read it back as a DataFrame.

    Each shard is a ``shard=N`` partition whose Parquet files are in slot order when sorted by
    name. Multiple tasks can write to the same shard.
    """
    with Scratch(df.sparkSession, "sharding") as scratch:
        sharded_df = _assign_shards(df, num_shards, seed, key_col, scratch.new_path())
        sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
            "shard", "slot"
        )
        sorted_df.write.parquet(path, partitionBy="shard", compression="zstd")
    return df.sparkSession.read.schema(sharded_df.schema).parquet(path)
