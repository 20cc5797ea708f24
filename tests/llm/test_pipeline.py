import pytest

import corpus_pipeline
from clickledger.llm import queries
from clickledger.llm.token_files import read_token_files
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_edge_case_rows,
    normalize_rows,
    documents,
    replace_random_words,
    prose,
    write_corpus,
)


@pytest.mark.parametrize(
    "report",
    [
        queries.near_duplicates,
        queries.license_notices,
        queries.repeated_phrase_removal,
        queries.repeated_byte_removal,
        queries.domain_mix,
        queries.token_files,
        queries.benchmark_contamination,
        queries.quality_verdicts,
        queries.shuffled_shards,
        queries.web_archives,
        corpus_pipeline.run,
    ],
)
def test_empty_tables_produce_no_rows(spark, empty_dir, report):
    assert report(spark, empty_dir).collect() == []


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows(spark, corpus_dir, name, stage):
    docs = documents(
        spark,
        generate_edge_case_rows(
            [*EDGE_CASE_TEXTS, *(prose(seed, 50) for seed in range(4))]
        ),
    )
    result = stage(spark, docs, corpus_dir)
    if name == "token_files":
        assert normalize_rows(result.select("doc_id")) == normalize_rows(
            docs.select("doc_id")
        )
    else:
        assert result.columns == docs.columns
        assert set() < set(normalize_rows(result)) <= set(normalize_rows(docs))


def test_mixing_keeps_clean_documents_when_toxic_text_is_rare(spark, tmp_path):
    """The word "grawlix" is a placeholder for toxic content."""
    texts = {doc_id: prose(doc_id, 400) for doc_id in range(100)}
    texts |= {doc_id: f"grawlix {prose(doc_id, 2)}" for doc_id in range(100, 130)}
    labels = [
        {"doc_id": doc_id, "quality": 1, "toxic": int(doc_id >= 100)}
        for doc_id in texts
    ]
    docs = documents(spark, list(texts.items()))
    mixed_docs = corpus_pipeline.mix_domains(
        spark, docs, write_corpus(tmp_path, labels=labels)
    )
    assert mixed_docs.filter("doc_id < 100").count() == 100


def test_pipeline_applies_every_stage(spark, tmp_path):
    """The word "grawlix" is a placeholder for toxic content."""
    item_text = prose(900, 20)
    base_text = prose(901, 4000)
    texts = {doc_id: prose(doc_id, 80) for doc_id in range(120)}
    texts |= {doc_id: f"{prose(doc_id, 80)} grawlix" for doc_id in range(200, 240)}
    texts |= {
        doc_id: prose(doc_id, 80).replace(" ", " | ") for doc_id in range(300, 320)
    }
    texts |= {
        400: "too short",
        401: None,
        500: base_text,
        501: replace_random_words(base_text, 1),
        502: base_text,
    }
    texts[600] = prose(600, 60) + item_text
    labels = [
        {
            "doc_id": doc_id,
            "quality": int(doc_id < 300),
            "toxic": int(200 <= doc_id < 300),
        }
        for doc_id in texts
        if doc_id % 5 and doc_id < 400
    ]
    data_dir = write_corpus(
        tmp_path,
        documents=[
            {"doc_id": n, "text": text, "lang": "xx"} for n, text in texts.items()
        ],
        labels=labels,
        benchmark=[{"item_id": 1, "text": item_text}],
    )
    output_dir = str(tmp_path / "tokens")
    results = sorted(corpus_pipeline.run(spark, data_dir, output_dir).collect())
    assert [row.doc_id for row in results if not 200 <= row.doc_id < 300] == [
        *range(120),
        500,
    ]
    assert sum(200 <= row.doc_id < 300 for row in results) < 10
    assert results[-1].start == sum(row.n_tokens for row in results[:-1])
    assert normalize_rows(
        read_token_files(spark, output_dir).drop("ids")
    ) == normalize_rows(row[:3] for row in results)


def test_cli_writes_to_empty_directory_and_rejects_existing_output(
    spark, empty_dir, tmp_path, capsys
):
    corpus_pipeline.main([empty_dir, str(tmp_path)])
    assert capsys.readouterr().out == f"Wrote 0 tokens of 0 documents to {tmp_path}\n"
    with pytest.raises(FileExistsError):
        corpus_pipeline.main([str(tmp_path / "never read"), str(tmp_path)])
