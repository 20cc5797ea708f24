"""Loaders for the corpus tables in a data directory, and defaults for the built-in jobs."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from clickledger.llm.tokenizing import Vocabulary

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_domain_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``doc_id`` and ``domain``: toxic, low_quality, clean, or null for missing labels."""
    return read_table(spark, data_dir, "labels").selectExpr(
        "doc_id",
        """CASE WHEN toxic = 1 THEN 'toxic'
                WHEN quality = 0 THEN 'low_quality'
                WHEN quality = 1 AND toxic = 0 THEN 'clean' END AS domain""",
    )


def load_word_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the word-level BPE tokenizer from a local directory, by default ``$TOKENIZER_DIR``."""
    path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / TOKENIZER_FILE
    return Vocabulary(path.read_text(encoding="utf-8"), by_word=True)
