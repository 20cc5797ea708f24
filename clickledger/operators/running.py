"""Running totals over groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, struct


def with_prefix_sums(
    df: DataFrame,
    keys: Sequence[str],
    order_expr: str,
    block_span: int,
    **measures: Column,
) -> DataFrame:
    """Add an exclusive prefix sum of each measure within each ``keys`` group, defaulting to 0.

    ``order_expr`` must be an integer expression that is unique within a group. Null keys are
    grouped like any other value. Each sort covers only one block of ``block_span`` consecutive
    ``order_expr`` values, or one row per block of a group.
    """

    def add_exclusive_sums(
        input_df: DataFrame, partition_by: Sequence[str], order_by: Column
    ) -> DataFrame:
        preceding_window = (
            Window.partitionBy(*partition_by)
            .orderBy(order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return input_df.withColumns(
            {
                name: coalesce(F.sum(name).over(preceding_window), lit(0))
                for name in measures
            }
        )

    block_key = struct(*keys, expr(f"({order_expr}) div {block_span}").alias("number"))
    block_rows = df.withColumns({"block": block_key, **measures})
    block_totals = block_rows.groupBy("block").agg(
        *(F.sum(name).alias(name) for name in measures)
    )
    block_offsets = add_exclusive_sums(
        block_totals, [f"block.{key}" for key in keys], col("block.number")
    )
    return (
        add_exclusive_sums(block_rows, ["block"], expr(order_expr))
        .join(
            block_offsets.select("block", struct(*measures).alias("carried")), "block"
        )
        .withColumns({name: col(name) + col("carried")[name] for name in measures})
        .drop("block", "carried")
    )
