"""Report queries that each apply one operator to a full table and summarize the result per row."""

from pyspark.sql import DataFrame, SparkSession

from clickledger.llm.decontamination import find_contamination
from clickledger.llm.licenses import find_license_notices
from clickledger.llm.mixing import plan_mix
from clickledger.llm.quality import evaluate_quality
from clickledger.llm.repeated_bytes import remove_repeated_bytes
from clickledger.llm.repeated_phrases import remove_repeated_phrases
from clickledger.llm.sharding import write_shards
from clickledger.llm.simhash import find_near_duplicate_groups
from clickledger.llm.tables import (
    END_OF_DOCUMENT_ID,
    load_domain_labels,
    read_table,
    load_word_vocabulary,
)
from clickledger.llm.token_files import read_token_files, write_token_files
from clickledger.llm.warc_reader import read_archives, resolve_revisits
from clickledger.llm.warc_writer import write_archives
from clickledger.workspace import generate_scratch_path, stored

SHARDS = 8
DOMAIN_TARGETS = {"clean": 0.94, "low_quality": 0.04, "toxic": 0.02}

# License names whose exact matches are reported separately.
_BASE_LICENSE_PHRASES = ("mit license", "apache license", "general public license")
_REMOVED_LENGTH = (
    "aggregate(removed, 0L, (total, span) -> total + span.end - span.start)"
)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licenses, with exact match positions for the three most common."""
    notices = find_license_notices(read_table(spark, data_dir, "documents")).selectExpr(
        "*",
        f"filter(matches, one -> one.edits = 0 AND one.phrase IN {_BASE_LICENSE_PHRASES}) AS base",
    )
    return notices.selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.first_word) AS first_word",
        "array_max(base.first_word) AS last_word",
        "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
        "array_join(sort_array(array_distinct(matches.label)), ',') AS labels",
        "coalesce(array_max(matches.score), 0) AS score",
        "array_join(transform(matches, one -> concat(one.start, '-', one.end)), ',') AS spans",
    )


def repeated_phrase_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate phrases and return each document's removed word count and remaining text hash."""
    normalized_text_sql = (
        r"regexp_replace(text, '[\\x20\\x09-\\x0D]{2,}|[\\x09-\\x0D]', ' ')"
    )
    return remove_repeated_phrases(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_words",
        f"{_REMOVED_LENGTH} AS n_removed",
        f"sha2(trim({normalized_text_sql}), 256) AS kept_sha256",
    )


def domain_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's domain posteriors, sampling rate and copies for ``DOMAIN_TARGETS``."""
    docs = read_table(spark, data_dir, "documents")
    mix = plan_mix(docs, load_domain_labels(spark, data_dir), DOMAIN_TARGETS)
    posteriors = (
        f"coalesce(posterior['{domain}'], 0) AS p_{domain}" for domain in DOMAIN_TARGETS
    )
    return mix.rates.selectExpr("doc_id", "n_tokens", *posteriors, "rate", "copies")


def token_file_contents(docs: DataFrame, path: str) -> DataFrame:
    """Write token files and read back each document's offset, token count and token id checksum."""
    write_token_files(docs, path, load_word_vocabulary(), END_OF_DOCUMENT_ID)
    return read_token_files(docs.sparkSession, path).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the corpus through binary token files and return each document's location."""
    docs = read_table(spark, data_dir, "documents")
    return token_file_contents(docs, generate_scratch_path(spark, "token-files"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark and the items they match."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(hit_words)) AS n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(array_join(sort_array(CAST(items AS array<string>)), ','), 256) AS items_sha256",
        "contaminated",
        "bigint(size(near_items)) AS n_near_items",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's signals and whether it passes its language's calibrated rules."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return evaluate_quality(docs, labels).selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "array_join(failed_rules, ',') AS failed_rules",
        "stratum",
        "risk_bound",
    )


def repeated_byte_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of bytes in long repeats and a hash of the remaining bytes."""
    return remove_repeated_bytes(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        f"{_REMOVED_LENGTH} AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write shards balanced by row count and read back each document's shard and slot."""
    docs = read_table(spark, data_dir, "documents")
    return write_shards(
        docs, generate_scratch_path(spark, "shards"), SHARDS
    ).selectExpr(
        "doc_id",
        "octet_length(coalesce(text, '')) + 1L AS size",
        "crc32(binary(coalesce(text, ''))) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def web_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all pages through WARC and return their payload size, digest and record type."""
    path = generate_scratch_path(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), path)
    records = read_archives(spark, path).filter(
        "record_type IS DISTINCT FROM 'warcinfo'"
    )
    record_summaries = records.selectExpr(
        "* EXCEPT (payload)",
        "bigint(length(payload)) AS payload_bytes",
        "sha1(payload) AS payload_digest",
    )
    payload_cols = ["payload_bytes", "payload_digest"]
    return resolve_revisits(stored(record_summaries, "records"), payload_cols).select(
        "page_id", *payload_cols, "record_type", "refers_to", "segments", "problem"
    )
