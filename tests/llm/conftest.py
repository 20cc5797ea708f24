import pytest

from tests.llm.corpus import prose, generate_texts_with_duplicates, write_corpus


@pytest.fixture(scope="session")
def corpus_dir(spark, tmp_path_factory) -> str:
    """Write a synthetic corpus with edge cases, duplicates, license notices and contamination."""
    benchmark_texts = [
        prose(50, 30),
        prose(51, 12),
        "Kalo-mi 42?",
        "",
        None,
        prose(50, 14),
    ]
    texts = [
        *generate_texts_with_duplicates(),
        f"{prose(60, 30)} MIT License, mit\nlicense; GNU General Public Licence. {benchmark_texts[0]}",
        f"{benchmark_texts[1].upper()} Apache_License KALO mi 42 {prose(61, 40)} submit license",
    ]
    pages = ["<p>é</p>" * 200, None, "", "x" * 999, "x" * 1000, prose(70, 20_000)] * 3
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        documents=[
            {"doc_id": 7 * n % 101, "text": text} for n, text in enumerate(texts)
        ],
        labels=[{"doc_id": n, "quality": 1, "toxic": n % 2 or None} for n in range(40)],
        benchmark=[
            {"item_id": 2 * n + 2, "text": text}
            for n, text in enumerate(benchmark_texts)
        ],
        pages=[{"page_id": 5 * n % 19, "html": html} for n, html in enumerate(pages)],
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"))
