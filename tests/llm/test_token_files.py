import os
from itertools import accumulate
from pathlib import Path
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from clickledger.llm import queries, tokenizing
from clickledger.llm.rans import RansCoder, normalize_frequencies
from clickledger.llm.tables import TOKENIZER_FILE, load_word_vocabulary
from clickledger.llm.token_files import read_token_files, write_token_files
from clickledger.llm.tokenizing import TextEncoder, Vocabulary
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_edge_case_rows,
    normalize_rows,
    documents,
    prose,
    stored_rows,
)
from tests.support import configured

TEXT_FRAGMENTS = [
    *"aZßÉµª'’.,!#1 \t\n\x0b\x01\x1c\x85\xa0́　Σ漢😀",
    "'s",
    "'LL",
    "<|endoftext|>",
]


def definition(filename: str) -> str:
    return (Path(os.environ["TOKENIZER_DIR"]) / filename).read_text(encoding="utf-8")


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_str(definition(TOKENIZER_FILE))


@pytest.fixture(scope="module")
def encoder() -> TextEncoder:
    return load_word_vocabulary().encoder()


def get_reference_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def pack_token_ids(tokenizer: Tokenizer, text: str) -> bytes:
    return np.array(get_reference_token_ids(tokenizer, text), "<u2").tobytes()


@pytest.mark.parametrize("length", [0, 1, 511, 512, 513, 200_001])
@pytest.mark.parametrize("symbols", [1, 2, 70_000])
def test_rans_blocks_round_trip_and_compress_near_entropy(length, symbols):
    ids = np.random.default_rng(length).zipf(1.3, length) % symbols
    counts = np.bincount(ids, minlength=symbols)
    coder = RansCoder(normalize_frequencies(counts))
    states, words = coder.encode(ids)
    assert np.array_equal(coder.decode(states, words, length), ids)
    assert 32 * len(words) <= 1.01 * -np.log2(counts[ids] / length).sum()


@settings(max_examples=500)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join))
def test_per_word_encoding_matches_full_text_encoding(tokenizer, encoder, text):
    assert encoder.encode(text.encode()) == pack_token_ids(tokenizer, text)


def test_word_cache_is_bounded(tokenizer, monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_WORDS", 100)
    encoder = load_word_vocabulary().encoder()
    for text in (prose(1, 2000).title(), prose(2, 2000), prose(1, 2000).title()):
        assert encoder.encode(text.encode()) == pack_token_ids(tokenizer, text)
        assert len(encoder._known) <= 100


def test_batch_encoding_preserves_text_boundaries(tokenizer, monkeypatch):
    monkeypatch.setattr(tokenizing, "_BYTES_CUT_AT_ONCE", 300)
    monkeypatch.setattr(tokenizing, "_WORDS_LEARNT_AT_ONCE", 7)
    texts = [
        "",
        "",
        "end",
        ".start",
        " ",
        *TEXT_FRAGMENTS,
        *(prose(seed, 40) for seed in range(9)),
        "",
    ]
    encoder = load_word_vocabulary().encoder()
    assert encoder.encode_all([]) == []
    assert encoder.encode_all([text.encode() for text in texts]) == [
        pack_token_ids(tokenizer, text) for text in texts
    ]


def test_invalid_utf8_is_decoded_as_replacement_characters(tokenizer, encoder):
    # Synthetic texts, deliberately truncated in the middle of a multibyte character.
    texts = [b"caf\xc3", b"\xa9 noir,\xff. \xe6\xbc word\x85\xa0"]
    expected = [
        pack_token_ids(tokenizer, text.decode(errors="replace")) for text in texts
    ]
    assert encoder.encode_all(texts) == expected


def test_per_word_encoding_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="each word by itself"):
        Vocabulary(definition("byte_bpe_50k.json"), by_word=True).encoder()


def test_token_files_contain_all_documents_in_order(spark, corpus_dir, tokenizer):
    expected, offset = [], 0
    for doc_id, text in sorted(stored_rows(corpus_dir, "documents", "doc_id", "text")):
        ids = np.array([*get_reference_token_ids(tokenizer, text), 2], "<u4")
        expected.append((doc_id, offset, len(ids), crc32(ids)))
        offset += len(ids)
    assert normalize_rows(queries.token_files(spark, corpus_dir)) == normalize_rows(
        expected
    )


def test_edge_case_rows_round_trip_across_blocks_and_corruption_is_detected(
    spark, tmp_path
):
    rows = generate_edge_case_rows(
        [*EDGE_CASE_TEXTS, *(prose(seed, 60) for seed in range(60))]
    )
    output_dir = tmp_path / "token files"
    tokenizer_json = definition("byte_bpe_50k.json")
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_token_files(
            documents(spark, rows), str(output_dir), Vocabulary(tokenizer_json), 0, 500
        )
    files = sorted(output_dir.glob("*.rans"))
    assert len(files) > 1

    actual = read_token_files(spark, str(output_dir)).orderBy("start").collect()
    tokenizer = Tokenizer.from_str(tokenizer_json)
    assert normalize_rows(
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in actual
    ) == normalize_rows(
        (doc_id, [*get_reference_token_ids(tokenizer, text), 0])
        for doc_id, text in rows
    )
    assert [row.doc_id for row in actual] == [
        None,
        None,
        *sorted(n for n, _ in rows[:-2]),
    ]
    assert [row.start for row in actual] == [
        0,
        *accumulate(row.n_tokens for row in actual[:-1]),
    ]

    # Corrupt the first block by flipping one bit.
    content = bytearray(files[0].read_bytes())
    content[60] ^= 1
    files[0].write_bytes(content)
    intact_df = read_token_files(
        spark, str(output_dir), actual[-3].start, actual[-1].start
    )
    assert sorted(intact_df.collect()) == sorted(actual[-3:-1])
    with pytest.raises(PythonException, match="is damaged at byte 0"):
        read_token_files(spark, str(output_dir)).collect()
    with pytest.raises(FileExistsError):
        write_token_files(
            documents(spark, rows), str(output_dir), Vocabulary(tokenizer_json), 0
        )
