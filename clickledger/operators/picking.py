"""Select one row per key.

Both functions use aggregates, so partial aggregation reduces each task's rows to one per key
before the shuffle, and hot keys do not cause skew.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def min_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the key and ``order_by`` columns of each key's minimum row, sorting nulls last."""
    sort_fields = ", ".join(f"{name} IS NULL AS no_{name}, {name}" for name in order_by)
    min_rows = df.groupBy(*keys).agg(expr(f"min(struct({sort_fields})) AS picked"))
    return min_rows.selectExpr(*keys, *(f"picked.{name}" for name in order_by))


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the key and ``order_by`` columns of each key's maximum row.

    Null sorts lowest and NaN highest.
    """
    max_rows = df.groupBy(*keys).agg(
        expr(f"max(struct({', '.join(order_by)})) AS picked")
    )
    return max_rows.selectExpr(*keys, "picked.*")
