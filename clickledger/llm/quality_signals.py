"""Text quality signals, computed per row with built-in Spark functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat_ws,
    expr,
    inline,
    length,
    lit,
    regexp_count,
    size,
    split,
    struct,
)

from clickledger.llm.texts import NON_WHITESPACE_PATTERN, text_or_empty, extract_words

REPEAT_WINDOW = 8

_SYMBOL_PATTERN = r"[#*$%&|<>]"
_UPPERCASE_PATTERN = r"\p{Lu}"
_NON_LETTER_PATTERN = r"[^a-z\x20\x09-\x0D\p{L}\p{M}]"

_PAIR_HASHES = (
    "zip_with(words, slice(words, 2, size(words)), (word, next) -> hash(word, next))"
)
_WINDOW_PAIRS = ", ".join(
    f"get(pairs, start + {offset})" for offset in range(2, REPEAT_WINDOW, 2)
)
_WINDOW_HASHES = f"transform(pairs, (pair, start) -> xxhash64(pair, {_WINDOW_PAIRS}))"
# Fast path: most texts have no duplicate window hashes, so skip building and sorting their n-grams.
_SORTED_WINDOWS = f"""
    if(size(array_distinct({_WINDOW_HASHES})) = size(pairs),
       array(),
       sort_array(transform(slice(words, {REPEAT_WINDOW}, size(words)), (word, start) -> struct(
           concat_ws(' ', slice(words, start + 1, {REPEAT_WINDOW})) AS phrase, start))))
"""
_REPEAT_STARTS = """
    sort_array(
        filter(sorted, (one, rank) ->
            one.phrase = get(sorted, rank - 1).phrase OR one.phrase = get(sorted, rank + 1).phrase
        ).start)
"""
_COVERED_WORDS = f"""
    aggregate(
        transform(starts, (start, rank) -> least({REPEAT_WINDOW}, start - get(starts, rank - 1))),
        0L,
        (total, added) -> total + added)
"""


def _add_columns_without_inlining(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns through a generator so that Spark cannot inline them into filters or lambdas."""
    fields = (column.alias(name) for name, column in columns.items())
    return df.select("*", inline(array(struct(*fields))))


def compute_text_signals(docs: DataFrame, *passthrough_cols: Column) -> DataFrame:
    """Return ``passthrough_cols`` and these counts over each full text (zero if null or empty).

    - ``n_words``, ``n_distinct_words``: words delimited by ASCII whitespace
    - ``word_chars``: code points in words, of which ``n_capitals`` are uppercase letters,
      ``n_non_letters`` are neither letters nor marks, and ``n_symbols`` are among ``#*$%&|<>``
    - ``n_lines``: non-blank lines, of which ``n_dup_lines`` duplicate an earlier line
    - ``n_repeat_words``: words covered by an 8-gram that occurs more than once in the text
    """

    def count_matches(pattern: str) -> Column:
        return regexp_count("text", lit(pattern))

    df = docs.select(
        struct(*passthrough_cols).alias("carried"), text_or_empty().alias("text")
    )
    lines = F.filter(
        split("text", "\n"), lambda line: line.rlike(NON_WHITESPACE_PATTERN)
    )
    df = _add_columns_without_inlining(
        df, words=extract_words(NON_WHITESPACE_PATTERN), lines=lines
    )
    counts = {
        "n_words": size("words"),
        "n_distinct_words": size(array_distinct("words")),
        "word_chars": length(concat_ws("", "words")),
        "n_capitals": count_matches(_UPPERCASE_PATTERN),
        "n_non_letters": count_matches(_NON_LETTER_PATTERN),
        "n_symbols": count_matches(_SYMBOL_PATTERN),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
    }
    df = _add_columns_without_inlining(df, pairs=expr(_PAIR_HASHES), **counts)
    df = _add_columns_without_inlining(df, sorted=expr(_SORTED_WINDOWS))
    df = _add_columns_without_inlining(df, starts=expr(_REPEAT_STARTS))
    return df.select(
        "carried.*",
        *(col(name).cast("bigint") for name in counts),
        expr(_COVERED_WORDS).alias("n_repeat_words"),
    )
