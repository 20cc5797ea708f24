"""Global row numbers and offsets for a sorted DataFrame, without a single-partition shuffle."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, monotonically_increasing_id, spark_partition_id

# Number of low bits ``monotonically_increasing_id`` uses for the row index within a partition.
_ROW_INDEX_BITS = 33


def sort_into_runs(df: DataFrame, *sort_keys: Column | str) -> DataFrame:
    """Sort globally and add each row's partition id (``run``) and index within it (``place``).

    Partition boundaries vary between executions, so materialize the result before reusing it.
    """
    return df.orderBy(*sort_keys).select(
        "*",
        spark_partition_id().alias("run"),
        (monotonically_increasing_id() % (1 << _ROW_INDEX_BITS)).alias("place"),
    )


def compute_run_offsets(runs: DataFrame, row_size: Column) -> tuple[Column, int]:
    """Return a column with the cumulative size of all preceding runs, and the grand total.

    Only one value per sorted partition is collected to the driver.
    """
    size_by_run = dict(runs.groupBy("run").agg(F.sum(row_size)).collect())
    ordered_sizes = (
        size_by_run.get(run, 0) for run in range(max(size_by_run, default=0) + 1)
    )
    offsets = list(accumulate(ordered_sizes, initial=0))
    return (
        expr(f"array({', '.join(f'{offset}L' for offset in offsets)})[run]"),
        offsets[-1],
    )
