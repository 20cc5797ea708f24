"""Join a large, possibly skewed table to a lookup table of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc, expr

BROADCAST_BYTES = 64 * 1024 * 1024

# Hot keys bypass the shuffle. These set how many keys can qualify and the rows each one needs.
_MAX_HOT_KEYS = 4096
_MIN_HOT_KEY_ROWS = 200


def estimate_size_bytes(df: DataFrame) -> int:
    """Estimate the size in bytes from the rows' JSON encoding, which tends to overestimate."""
    return df.selectExpr("sum(octet_length(to_json(struct(*))))").first()[0] or 0


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    broadcast_bytes: int = BROADCAST_BYTES,
    how: str = "left",
) -> DataFrame:
    """Join a lookup table without shuffling all rows of a hot key into one task.

    Estimating the lookup's size triggers a job, so checkpoint it if it is expensive to compute.
    A small lookup is broadcast, and a large one is joined with ``join_skewed``.
    """
    if estimate_size_bytes(lookup) <= broadcast_bytes:
        return df.join(broadcast(lookup), list(on), how)
    return join_skewed(df, lookup, on, broadcast_bytes, how)


def join_skewed(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    broadcast_bytes: int = BROADCAST_BYTES,
    how: str = "left",
) -> DataFrame:
    """Left, inner, semi or anti join two large tables whose join keys have the same types.

    Key counts are computed eagerly. Hot keys, which may include null, use a broadcast join to
    avoid the shuffle. The rest use a sort-merge join, in which no key holds more than about
    1/4000 of the rows. If even the lookup rows for the hot keys exceed ``broadcast_bytes``,
    skew handling is left to adaptive query execution.
    """
    on = list(on)
    key_hash = f"xxhash64({', '.join(f'`{name}`' for name in on)})"
    key_counts = df.groupBy(expr(key_hash).alias("key")).count()
    frequent_keys = key_counts.filter(col("count") >= _MIN_HOT_KEY_ROWS).orderBy(
        desc("count"), "key"
    )
    if hot_keys := [
        str(row.key) for row in frequent_keys.limit(_MAX_HOT_KEYS).collect()
    ]:
        is_hot = expr(f"{key_hash} IN ({', '.join(hot_keys)})")
        if estimate_size_bytes(lookup.filter(is_hot)) <= broadcast_bytes:
            hot_joined = df.filter(is_hot).join(
                broadcast(lookup.filter(is_hot)), on, how
            )
            return hot_joined.union(
                df.filter(~is_hot).join(lookup.hint("merge"), on, how)
            )
    return df.join(lookup.hint("merge"), on, how)
