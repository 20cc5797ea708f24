"""Apply a Python generator to the rows of each partition, using Arrow batches of bounded size."""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickledger.session import get_shuffle_partitions

T = TypeVar("T")

_CONVERSION_BATCH_ROWS = 256
# Flush an output batch at this many bytes or list elements, including a fixed overhead per row.
_BATCH_WEIGHT = 1 << 20
_ROW_WEIGHT = 100


def batch_by_weight(
    items: Iterable[T], weight_func: Callable[[T], int], limit: int
) -> Iterator[list[T]]:
    """Batch consecutive items, flushing each batch once its total weight reaches ``limit``."""
    batch, weight = [], 0
    for item in items:
        batch.append(item)
        weight += weight_func(item)
        if weight >= limit:
            yield batch
            batch, weight = [], 0
    if batch:
        yield batch


def _column_values(column: pa.Array) -> Iterable:
    if pa.types.is_list(column.type):
        return column.to_numpy(zero_copy_only=False)
    return column.to_pylist()


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for offset in range(0, len(batch), _CONVERSION_BATCH_ROWS):
            yield from zip(
                *map(
                    _column_values, batch.slice(offset, _CONVERSION_BATCH_ROWS).columns
                )
            )


def map_partitions(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Call ``func`` once per partition with its rows as tuples. Lists become NumPy arrays."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    varlen_indices = [
        i
        for i, dtype in enumerate(arrow_schema.types)
        if not pa.types.is_primitive(dtype)
    ]

    def estimate_size(record: tuple) -> int:
        return _ROW_WEIGHT + sum(
            len(record[i]) for i in varlen_indices if record[i] is not None
        )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for records in batch_by_weight(
            func(_iter_rows(batches)), estimate_size, _BATCH_WEIGHT
        ):
            yield pa.record_batch(
                list(map(pa.array, zip(*records), arrow_schema.types)),
                schema=arrow_schema,
            )

    return df.mapInArrow(process_batches, schema)


def map_groups(
    df: DataFrame,
    func: Callable[[object, Iterator[tuple]], Iterable[tuple]],
    schema: str,
    order_by: Iterable[str] = (),
) -> DataFrame:
    """Group by the first column and call ``func`` with each key and its rows' remaining columns.

    Rows are streamed, so a group is held in memory only to the extent that ``func`` buffers it.
    """
    key_col = df.columns[0]
    partitioned_df = df.repartition(get_shuffle_partitions(df.sparkSession), key_col)

    def process_groups(records: Iterator[tuple]) -> Iterator[tuple]:
        for key, group in groupby(records, itemgetter(0)):
            yield from func(key, (record[1:] for record in group))

    return map_partitions(
        partitioned_df.sortWithinPartitions(key_col, *order_by), process_groups, schema
    )
