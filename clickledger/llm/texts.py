"""Word extraction and document key helpers shared by the operators.

A document table has an integer ``doc_id`` and a string ``text``. Both are nullable, and ids need
not be unique. Operators read only the columns they reference, so other columns can have any name.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    struct,
    translate,
    when,
    xxhash64,
)

# A sequence of characters other than ASCII whitespace.
NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]+"
# A sequence of ASCII letters, ASCII digits and non-ASCII characters.
ALPHANUMERIC_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def doc_id() -> Column:
    return col("doc_id").cast("bigint").alias("doc_id")


def text_or_empty(column: str = "text") -> Column:
    return coalesce(col(column), lit(""))


def text_bytes(column: str = "text") -> Column:
    """Return the text as UTF-8 bytes, treating null as empty."""
    return text_or_empty(column).cast("binary")


def extract_words(pattern: str) -> Column:
    return regexp_extract_all(text_or_empty(), lit(pattern), 0)


def lower_ascii(word: Column) -> Column:
    """Lowercase only the letters A to Z, with a fast path for pure ASCII words."""
    is_ascii = octet_length(word) == length(word)
    return when(is_ascii, lower(word)).otherwise(
        translate(word, ascii_uppercase, ascii_lowercase)
    )


def doc_key() -> Column:
    """Return a non-null join key that distinguishes different texts with the same id."""
    return concat_ws(":", col("doc_id"), xxhash64(text_or_empty())).alias("doc_key")


def doc_hash64() -> Column:
    """Return a 64-bit hash of ``doc_key``, a compact key for tables with many rows per document."""
    return xxhash64(doc_key()).alias("doc_no")


def _pack_with_doc_key(docs: DataFrame) -> DataFrame:
    return docs.select(doc_key(), struct("*").alias("row"))


def exclude_docs(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Drop documents whose ``doc_key`` is in ``keys_df``, preserving all columns."""
    return (
        _pack_with_doc_key(docs)
        .join(keys_df.select("doc_key"), "doc_key", "left_anti")
        .select("row.*")
    )


def select_distinct_docs(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return one document for each ``doc_key`` in ``keys_df``, preserving all columns."""
    matched_df = _pack_with_doc_key(docs).join(
        keys_df.select("doc_key"), "doc_key", "left_semi"
    )
    return matched_df.dropDuplicates(["doc_key"]).select("row.*")
