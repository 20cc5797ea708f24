from hashlib import sha256

from pyspark.sql.functions import lit

from clickledger.llm import queries
from clickledger.llm.decontamination import (
    find_contamination_in_index,
    drop_contaminated,
)
from clickledger.llm.phrase_index import PhraseIndex, text_terms
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    tokenize_alphanumeric,
    generate_edge_case_rows,
    normalize_rows,
    documents,
    prose,
    stored_rows,
)


def find_reference_hits(
    text: str | None, items: list[tuple], ngram_size: int
) -> tuple[int, list, list]:
    """Return the word count, hit positions and matched item IDs by brute-force n-gram search."""
    words = tokenize_alphanumeric(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = tokenize_alphanumeric(item_text)
        length = min(ngram_size, len(item_words))
        ngrams = {
            tuple(item_words[i : i + length])
            for i in range(len(item_words) - length + 1)
        }
        for i in range(len(words) if item_words else 0):
            if tuple(words[i : i + length]) in ngrams:
                hit_positions.update(range(i, i + length))
                matched_ids.add(item_id)
    return len(words), sorted(hit_positions), sorted(matched_ids - {None})


def benchmark(spark, items: list[tuple]):
    return spark.createDataFrame(items, "item_id bigint, text string").withColumn(
        "terms", lit(1)
    )


def test_contamination_report_matches_reference(spark, corpus_dir):
    items = stored_rows(corpus_dir, "benchmark", "item_id", "text")
    expected = []
    for doc_id, text in stored_rows(corpus_dir, "documents", "doc_id", "text"):
        n_words, hit_positions, matched_ids = find_reference_hits(text, items, 10)
        digest = sha256(",".join(sorted(map(str, matched_ids))).encode()).hexdigest()
        expected.append(
            (
                doc_id,
                n_words,
                len(hit_positions),
                len(matched_ids),
                digest,
                bool(hit_positions),
            )
        )
    assert max(row[3] for row in expected) == 2
    report = queries.benchmark_contamination(spark, corpus_dir).collect()
    assert normalize_rows(row[:6] for row in report) == normalize_rows(expected)


def test_handles_edge_case_rows_and_items_with_broadcast_disabled(spark, tmp_path):
    base_text = prose(1, 60)
    items = [
        (1, base_text[:90]),
        (1, base_text[:90]),
        (1, "ONE"),
        (2, "again again"),
        (3, "again " * 9),
    ]
    items += [
        (None, base_text[200:260]),
        (4, None),
        (5, "?!"),
        (6, "nowhere to be found"),
        (7, "äöü"),
    ]
    rows = generate_edge_case_rows(
        [*EDGE_CASE_TEXTS, prose(2, 40), base_text, base_text[30:], base_text[:50] * 2]
    )
    PhraseIndex.build(documents(spark, rows), str(tmp_path))
    index = PhraseIndex(spark, str(tmp_path), broadcast_bytes=0)
    report = find_contamination_in_index(index, benchmark(spark, items), window_words=4)
    assert normalize_rows(
        report.select("doc_id", "n_words", "hit_words", "items")
    ) == normalize_rows(
        (doc_id, *find_reference_hits(text, items, 4)) for doc_id, text in rows
    )


def test_proximity_search_applies_slop_per_word(spark, tmp_path):
    texts = [
        "x the quick brown fox jumps",
        "x the quick brown old fox jumps",
        "quick the brown jumps fox",
        "the quick brown very old fox jumps",
        "the quick fox jumps",
    ]
    index = PhraseIndex.build(documents(spark, list(enumerate(texts))), str(tmp_path))
    phrase = benchmark(spark, [(1, "The quick, brown fox jumps!")])
    phrase = phrase.select(lit(1).alias("phrase_id"), text_terms().alias("terms"))
    matches = index.search(phrase, slop=1)
    actual = matches.join(index.documents(), "doc_no").select(
        "doc_id", "start", "exact"
    )
    assert normalize_rows(actual) == normalize_rows(
        [(0, 1, True), (1, 1, False), (2, 0, False)]
    )


def test_drops_only_contaminated_rows(spark):
    item_text, clean_text = prose(1, 15), prose(2, 40)
    expected = [(1, clean_text), (1, clean_text), (None, clean_text), (2, None)]
    docs = documents(spark, [*expected, (1, clean_text + item_text), (None, item_text)])
    clean_docs = drop_contaminated(docs, benchmark(spark, [(1, item_text)]))
    assert clean_docs.columns == docs.columns
    assert normalize_rows(clean_docs.select("doc_id", "text")) == normalize_rows(
        expected
    )
