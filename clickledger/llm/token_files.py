"""Write and read a tokenized corpus in parallel as entropy-coded binary files.

The output directory contains:

- ``<first token>.rans``: consecutive blocks of whole documents, each independently decodable
- ``checkpoints/``: a Parquet index of each block's location and token range
- ``frequencies.json``: the frequency table shared by all blocks. It is written last, so it also
  serves as the completion marker.
"""

import json
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from clickledger.files import Location
from clickledger.llm.ordering import compute_run_offsets, sort_into_runs
from clickledger.llm.rans import RansCoder, normalize_frequencies
from clickledger.llm.task_files import create_output_dir, create_file, open_file
from clickledger.llm.tasks import batch_by_weight, map_partitions
from clickledger.llm.texts import doc_id, text_bytes
from clickledger.llm.token_blocks import pack_block, unpack_block
from clickledger.llm.tokenizing import Vocabulary
from clickledger.session import get_shuffle_partitions
from clickledger.workspace import Scratch, write_table

BLOCK_TOKENS = 1 << 20

_TOKENIZE_BATCH_BYTES = 12 << 20
_COUNT_BATCH_BYTES = 1 << 20
_ROW_BYTES = 200
_FREQUENCIES_FILE = "frequencies.json"
_CHECKPOINTS_DIR = "checkpoints"
_CHECKPOINT_SCHEMA = (
    "file string, offset bigint, size bigint, start bigint, n_tokens bigint"
)


def _tokenize_documents(
    docs: DataFrame, vocabulary: Vocabulary, end_id: int
) -> DataFrame:
    """Return ``run, before, doc_id, n_tokens, ids``; ``before`` is the token offset in the run."""
    # Broadcast values outlive tasks, so each worker reuses one encoder and its word cache.
    encoder_cache = docs.sparkSession.sparkContext.broadcast([])
    end_bytes = vocabulary.pack([end_id])

    def estimate_size(record: tuple) -> int:
        return len(record[1]) + _ROW_BYTES

    def tokenize(records: Iterator[tuple]) -> Iterator[tuple]:
        if not encoder_cache.value:
            encoder_cache.value.append(vocabulary.encoder())
        encoder, token_offset = encoder_cache.value[0], 0
        for batch in batch_by_weight(records, estimate_size, _TOKENIZE_BATCH_BYTES):
            document_ids, texts, runs, _ = zip(*batch)
            for document_id, run, ids in zip(
                document_ids, runs, encoder.encode_all(texts)
            ):
                n_tokens = len(ids) // len(end_bytes) + 1
                yield run, token_offset, document_id, n_tokens, ids + end_bytes
                token_offset += n_tokens

    sorted_df = sort_into_runs(
        docs.select(doc_id(), text_bytes().alias("text")), "doc_id", xxhash64("text")
    )
    schema = "run int, before bigint, doc_id bigint, n_tokens bigint, ids binary"
    return map_partitions(sorted_df, tokenize, schema)


def _count_tokens(
    tokenized_df: DataFrame, dtype: np.dtype, vocabulary_size: int
) -> np.ndarray:
    def count_partition(records: Iterator[tuple]) -> Iterator[tuple]:
        counts = np.zeros(vocabulary_size, np.int64)
        for batch in batch_by_weight(
            map(itemgetter(0), records), len, _COUNT_BATCH_BYTES
        ):
            counts += np.bincount(
                np.frombuffer(b"".join(batch), dtype), minlength=len(counts)
            )
        yield np.flatnonzero(counts), counts[counts > 0]

    partial_counts_df = map_partitions(
        tokenized_df.select("ids"),
        count_partition,
        "id array<bigint>, uses array<bigint>",
    )
    totals = (
        partial_counts_df.selectExpr("inline(arrays_zip(id, uses))")
        .groupBy("id")
        .sum("uses")
        .toArrow()
    )
    counts = np.zeros(vocabulary_size, np.int64)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    return counts


def _tag_contiguous_ranges(documents: Iterator[tuple]) -> Iterator[tuple]:
    """Prefix each ``start, n_tokens, ...`` record with the start of its contiguous token range."""
    range_start = expected_start = None
    for start, n_tokens, *rest in documents:
        range_start = range_start if start == expected_start else start
        expected_start = start + n_tokens
        yield range_start, start, n_tokens, *rest


def _write_blocks(
    df: DataFrame,
    output_dir: str,
    frequencies: np.ndarray,
    dtype: np.dtype,
    block_tokens: int,
) -> DataFrame:
    """Return the block checkpoints. Evaluating the result writes the blocks as a side effect."""

    def write_partition(records: Iterator[tuple]) -> Iterator[tuple]:
        coder = RansCoder(frequencies)
        for range_start, group in groupby(
            _tag_contiguous_ranges(records), itemgetter(0)
        ):
            filename, offset = f"{range_start:016d}.rans", 0
            with create_file(output_dir, filename) as file:
                for batch in batch_by_weight(group, itemgetter(2), block_tokens):
                    _, starts, counts, document_ids, packed_ids = zip(*batch)
                    tokens = (np.frombuffer(ids, dtype) for ids in packed_ids)
                    size = file.write(
                        pack_block(coder, starts[0], list(zip(document_ids, tokens)))
                    )
                    yield filename, offset, size, starts[0], sum(counts)
                    offset += size

    return map_partitions(
        df.select("start", "n_tokens", "doc_id", "ids"),
        write_partition,
        _CHECKPOINT_SCHEMA,
    )


def write_token_files(
    docs: DataFrame,
    path: str,
    vocabulary: Vocabulary,
    end_id: int,
    block_tokens: int = BLOCK_TOKENS,
) -> None:
    """Tokenize documents, append ``end_id`` to each, and write them to a new directory in id order.

    Each text is tokenized once, and frequencies are counted over all tokens. A block ends at the
    first document boundary at or after ``block_tokens`` tokens.

    Null and empty texts produce only ``end_id``, and texts are never split or truncated. Null ids
    sort first, ties on id are broken by text hash, and duplicate rows are preserved. Empty input
    produces a directory that reads back as empty.
    """
    if not 0 <= end_id < vocabulary.size:
        raise ValueError(f"The vocabulary has no id {end_id}")
    output_dir = create_output_dir(docs.sparkSession, path)
    with Scratch(docs.sparkSession, "tokens") as scratch:
        tokenized_df = scratch.store(_tokenize_documents(docs, vocabulary, end_id))
        counts = _count_tokens(tokenized_df, vocabulary.dtype, vocabulary.size)
        frequencies = normalize_frequencies(counts)
        run_offset, _ = compute_run_offsets(tokenized_df, col("n_tokens"))
        with_offsets_df = tokenized_df.withColumn("start", run_offset + col("before"))
        checkpoints_df = _write_blocks(
            with_offsets_df,
            output_dir.path,
            frequencies,
            vocabulary.dtype,
            block_tokens,
        )
        write_table(checkpoints_df, (output_dir / _CHECKPOINTS_DIR).path)
    (output_dir / _FREQUENCIES_FILE).create_text(json.dumps(frequencies.tolist()))


def read_token_files(
    spark: SparkSession, path: str, first_token: int = 0, end_token: int | None = None
) -> DataFrame:
    """Return ``doc_id, start, n_tokens, ids`` for documents that overlap the given token range.

    ``start`` is the document's token offset in the corpus, and ``ids`` holds packed little-endian
    uint32 values. Only blocks that overlap the range are read, and a corrupt block fails the job.
    """
    input_dir = Location(spark, path)
    base_uri = input_dir.address()
    frequencies = np.array(json.loads((input_dir / _FREQUENCIES_FILE).read_text()))
    in_range = col("start") + col("n_tokens") > first_token
    if end_token is not None:
        in_range &= col("start") < end_token

    def read_blocks(checkpoints: Iterator[tuple]) -> Iterator[tuple]:
        coder = RansCoder(frequencies)
        for filename, offset, size, _, _ in checkpoints:
            with open_file(f"{base_uri}/{filename}") as file:
                block = file.read_at(size, offset)
            try:
                yield from unpack_block(coder, block)
            except ValueError as error:
                raise ValueError(
                    f"{filename} is damaged at byte {offset}: {error}"
                ) from error

    checkpoints_df = spark.read.schema(_CHECKPOINT_SCHEMA).parquet(
        (input_dir / _CHECKPOINTS_DIR).path
    )
    partitioned_df = checkpoints_df.filter(in_range).repartitionByRange(
        get_shuffle_partitions(spark), "start"
    )
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    return map_partitions(partitioned_df, read_blocks, schema).filter(in_range)
