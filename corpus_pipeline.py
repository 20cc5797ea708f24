"""From raw documents to token files: filter, deduplicate, decontaminate, mix and encode.

Each stage takes the Spark session, the previous stage's output, and the data directory containing
the ``labels`` and ``benchmark`` tables. Every stage but the last returns a subset of its input
rows unchanged, including any extra columns. Texts are never truncated, and every stage accepts
empty input.
"""

import argparse
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from clickledger.llm.decontamination import drop_contaminated
from clickledger.llm.mixing import apply_mix, plan_mix
from clickledger.llm.quality import drop_low_quality
from clickledger.llm.queries import token_file_contents
from clickledger.llm.simhash import drop_near_duplicates
from clickledger.llm.tables import load_domain_labels, read_table
from clickledger.llm.task_files import create_output_dir
from clickledger.session import build_session
from clickledger.workspace import Scratch, generate_scratch_path, stored

# Target token share per domain in the final corpus. For capped domains it is only an upper bound.
TARGET_WEIGHTS = {"clean": 0.99, "toxic": 0.01, "low_quality": 0.0}
CAPPED_DOMAINS = ("toxic",)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text.

    Null languages are calibrated as one language. Rows with null or duplicate ids are each
    evaluated on their own text.
    """
    return drop_low_quality(docs, read_table(spark, sf_dir, "labels"))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each group of near-duplicates.

    Exact duplicates are removed too, null and empty texts form one group, and null ids sort last.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text overlaps the benchmark, regardless of id. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample documents to the target weights, without replacement.

    Clean text is never dropped to reach the toxic share. Duplicate rows are kept or dropped
    together, and null and empty texts have zero weight. If no documents are labelled, all are kept.
    """
    labels = load_domain_labels(spark, sf_dir)
    return apply_mix(
        docs,
        plan_mix(docs, labels, TARGET_WEIGHTS, max_rate=1, ceilings=CAPPED_DOMAINS),
    )


def encode_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write token files and return each row's ``start``, ``n_tokens``, checksum and ``folder``.

    Null and empty texts encode to just the EOS token, null ids sort first, and duplicates are kept.
    """
    output_dir = output or generate_scratch_path(spark, "corpus")
    return token_file_contents(docs, output_dir).withColumn("folder", lit(output_dir))


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("domain_mixing", mix_domains),
    ("token_files", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output.

    Token files are written to ``output``, which defaults to a new directory under
    ``spark.checkpoint.dir``. A non-empty output directory is rejected before any stage runs.
    """
    *filter_stages, (_, final_stage) = STAGES
    if output:
        final_stage = partial(final_stage, output=create_output_dir(spark, output).path)
    docs = read_table(spark, sf_dir, "documents")
    with Scratch(spark, "pipeline") as scratch:
        for _, stage in filter_stages:
            docs = scratch.store(stage(spark, docs, sf_dir))
        return stored(final_stage(spark, docs, sf_dir), "corpus-contents")


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="folder of the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="new folder for the token files")
    args = parser.parse_args(argv)
    manifest_df = run(build_session(), args.data, args.output)
    doc_count, token_count = manifest_df.selectExpr(
        "count(*)", "coalesce(sum(n_tokens), 0)"
    ).first()
    print(f"Wrote {token_count} tokens of {doc_count} documents to {args.output}")


if __name__ == "__main__":
    main()
