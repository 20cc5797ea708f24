"""Benchmark contamination detection for training documents, using a positional index."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, expr, xxhash64

from clickledger.llm.phrase_index import PhraseIndex, text_terms
from clickledger.llm.texts import exclude_docs
from clickledger.operators.lookup import join_lookup
from clickledger.workspace import Scratch, stored

WINDOW_WORDS = 10
SLOP = 1


def build_benchmark_ngrams(
    benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return ``item_id, phrase_id, terms`` for each distinct n-gram of each benchmark item.

    A non-empty item shorter than ``window_words`` produces a single n-gram.
    """
    if window_words < 1:
        raise ValueError("A window cannot be empty")
    items = benchmark.select("item_id", explode(array(text_terms())).alias("item"))
    starts_sql = f"sequence(1, greatest(size(item) - {window_words - 1}, 1))"
    ngrams = expr(
        f"explode(transform({starts_sql}, at -> slice(item, at, {window_words})))"
    )
    return (
        items.filter("size(item) > 0")
        .select("item_id", ngrams.alias("terms"))
        .select("item_id", xxhash64("terms").alias("phrase_id"), "terms")
        .distinct()
    )


def find_contamination_in_index(
    index: PhraseIndex,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = SLOP,
) -> DataFrame:
    """Return the ``find_contamination`` report using a prebuilt, reusable corpus index."""
    ngrams = stored(build_benchmark_ngrams(benchmark, window_words), "windows")
    matches = index.search(ngrams.select("phrase_id", "terms").distinct(), slop)
    item_matches = join_lookup(
        matches, ngrams.select("phrase_id", "item_id"), ["phrase_id"]
    )
    positions_sql = (
        "collect_set(sequence(start, start + length - 1)) FILTER (WHERE exact)"
    )
    matches_by_doc = item_matches.groupBy("doc_no").agg(
        expr(f"array_distinct(flatten({positions_sql})) AS hit_words"),
        expr("collect_set(item_id) FILTER (WHERE exact) AS items"),
        expr("collect_set(item_id) AS all_items"),
    )
    return (
        index.documents()
        .join(matches_by_doc, "doc_no", "left")
        .selectExpr(
            "doc_id",
            "bigint(n_words) AS n_words",
            "coalesce(sort_array(hit_words), array()) AS hit_words",
            "coalesce(sort_array(items), array()) AS items",
            "coalesce(sort_array(array_except(all_items, items)), array()) AS near_items",
            "coalesce(array_size(hit_words), 0) > 0 AS contaminated",
            "doc_key",
        )
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = SLOP,
) -> DataFrame:
    """Return one row per document with the benchmark items it matches and the match positions.

    ``benchmark`` has ``item_id`` and ``text``. Words are alphanumeric and ASCII-lowercased.
    An n-gram is ``window_words`` consecutive words of an item, or the whole item if it is shorter.

    - ``doc_id``, ``n_words``, ``doc_key``
    - ``hit_words``: zero-based positions of all words covered by an exact n-gram match
    - ``items``: items with an exact match; ``contaminated`` is true if any n-gram matches exactly
    - ``near_items``: other items with an n-gram whose words all match within ``slop`` positions

    Null and empty texts have no words, and such items match nothing. Texts are never truncated.
    Each row of ``docs`` is checked on its own text and produces one output row, even if its id is
    null or duplicated. Duplicate items count once. An item with a null id contributes to
    ``hit_words`` but is not listed. Empty ``docs`` yield no rows; an empty benchmark yields no
    matches.
    """
    with Scratch(docs.sparkSession, "index") as scratch:
        index = PhraseIndex.build(docs, scratch.new_path())
        return stored(
            find_contamination_in_index(index, benchmark, window_words, slop),
            "contamination",
        )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Drop documents that contain an exact benchmark n-gram match, preserving all columns."""
    report = find_contamination(docs, benchmark, window_words, slop=0)
    return exclude_docs(docs, report.filter("contaminated"))
