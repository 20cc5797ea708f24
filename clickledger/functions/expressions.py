"""Helpers for building columns from SQL expressions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def aliased_exprs(**expressions: str) -> list[Column]:
    """Return one aliased column per keyword: ``total="sum(x)"`` becomes ``sum(x) AS total``."""
    return [
        expr(f"{expression} AS {alias}") for alias, expression in expressions.items()
    ]


def select_without_inlining(
    df: DataFrame, cheap_exprs: Sequence[str], expensive_exprs: Sequence[str]
) -> DataFrame:
    """Select columns, evaluating ``expensive_exprs`` only once per row.

    Predicate pushdown inlines projected expressions into the filter, so each predicate on a
    parsed column would parse the text again. Wrapping the expressions in a generator prevents
    this. Filters on ``cheap_exprs`` are still pushed down to the scan.
    """
    return df.selectExpr(
        *cheap_exprs, f"inline(array(struct({', '.join(expensive_exprs)})))"
    )


def partition_bucket(num_buckets: int = 100) -> Column:
    """Return a bucket ID derived from the Spark partition ID, for two-stage sketch merging.

    Each task still builds one sketch, but no single task has to merge them all.
    """
    return expr(f"spark_partition_id() % {num_buckets}")
