"""Helpers for running NumPy and Arrow code over a DataFrame in batches of bounded size.

A kernel is a generator that yields dicts mapping column names to arrays or lists.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import count, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Kernel = Callable[[pa.RecordBatch], Iterable[dict]]

# Kernels use tens of bytes of memory per byte of text, so Spark's default of 64 MB per batch is too large.
BATCH_BYTES = 4 << 20
# Groups are buffered into one batch until it reaches this many rows or BATCH_BYTES.
GROUPED_ROWS = 16_384


def map_partitions(
    df: DataFrame, kernel: Callable[[Iterator], Iterable[dict]], schema: str
) -> DataFrame:
    """Run ``kernel`` on the batches of each partition. This sets the session's Arrow batch size to ``BATCH_BYTES``."""
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    return df.mapInArrow(
        lambda batches: (
            pa.record_batch(out, schema=arrow_schema) for out in kernel(batches)
        ),
        spark_schema,
    )


def map_batches(df: DataFrame, kernel: Kernel, schema: str) -> DataFrame:
    """Run ``kernel`` on each batch."""
    return map_partitions(
        df, lambda batches: (out for batch in batches for out in kernel(batch)), schema
    )


def map_groups(
    df: DataFrame,
    group_col: str,
    kernel: Kernel,
    schema: str,
    order: Iterable[str] = (),
) -> DataFrame:
    """Run ``kernel`` on batches of complete groups, sorted by ``group_col`` and ``order``.

    The caller is responsible for bounding the size of each group.
    """
    sorted_df = df.repartition(group_col).sortWithinPartitions(group_col, *order)
    return map_partitions(
        sorted_df,
        lambda batches: (
            out
            for batch in _rebatch_by_group(batches, group_col)
            for out in kernel(batch)
        ),
        schema,
    )


def _rebatch_by_group(
    batches: Iterator[pa.RecordBatch], group_col: str
) -> Iterator[pa.RecordBatch]:
    pending = None
    for batch in batches:
        pending = batch if pending is None else pa.concat_batches([pending, batch])
        if len(pending) >= GROUPED_ROWS or pending.nbytes >= BATCH_BYTES:
            if last_group_start := pc.index(
                pending[group_col], pending[group_col][-1]
            ).as_py():
                yield pending[:last_group_start]
                pending = pending[last_group_start:]
    if pending is not None:
        yield pending


def split_batch(batch: pa.RecordBatch, sizes) -> Iterator[pa.RecordBatch]:
    """Split a batch into slices that expand to about ``BATCH_BYTES``, given each row's expanded size in bytes."""
    byte_offsets = np.cumsum(sizes) - sizes
    starts = np.flatnonzero(np.diff(byte_offsets // BATCH_BYTES, prepend=-1)).tolist()
    return (batch[start:end] for start, end in zip(starts, [*starts[1:], len(batch)]))


def select_columns(
    batch: pa.RecordBatch, names: Iterable[str], row_indices=None
) -> dict[str, pa.Array]:
    """Select columns from a batch for a kernel's output, optionally taking only the rows at ``row_indices``."""
    return {
        name: (
            batch[name]
            if row_indices is None
            else batch[name].take(pa.array(row_indices, pa.int64()))
        )
        for name in names
    }


def rows_with_duplicate_keys(
    df: DataFrame, extract_keys: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    """Derive rows from each batch and keep those whose ``key``, a 64-bit hash, occurs more than once overall.

    Each row counts as ``n`` occurrences. This takes one shuffle and uses salting to avoid skew on hot keys:
    a key that repeats within a batch is marked as a duplicate on the map side, so one representative row keeps
    the original key and the rest are salted across partitions.
    """

    def salt_duplicate_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        prev_duplicate_keys = np.empty(0, np.int64)
        for columns in map(extract_keys, batches):
            codes, keys = pd.factorize(columns["key"])
            is_known_duplicate = pd.Index(keys).isin(prev_duplicate_keys)
            is_duplicate = is_known_duplicate | (np.bincount(codes, columns["n"]) > 1)
            needs_salt = is_known_duplicate[codes] | pd.Index(codes).duplicated()
            prev_duplicate_keys = keys[is_duplicate]
            salt = np.where(needs_salt, np.arange(len(codes)) + 1, 0)
            yield columns | {
                "key": columns["key"] ^ salt,
                "salt": pa.array(salt, mask=~is_duplicate[codes]),
            }

    # The salt is non-null only for duplicates detected on the map side, and is 0 for the representative row.
    salted_df = map_partitions(df, salt_duplicate_keys, f"{schema}, salt int")
    salted_df = salted_df.withColumn(
        "met", count("*").over(Window.partitionBy("key")) > 1
    ).where("met OR salt IS NOT NULL")
    return salted_df.withColumn("key", expr("key ^ coalesce(salt, 0)")).drop(
        "salt", "met"
    )
