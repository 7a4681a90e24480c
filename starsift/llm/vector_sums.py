"""Distributed sums of dense vectors."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starsift.llm import arrays
from starsift.llm.batches import map_partitions

# Maximum number of vectors summed per group at each level of the tree.
FAN_IN = 16


def tree_sum(vectors: DataFrame, n_parts: int) -> DataFrame:
    """Sum ``(name, part, vector)`` rows by name with a tree aggregation, returning ``(name, vector)``.

    Each name must have at most one row per ``part``, with ``part`` below ``n_parts``. The summation order is
    deterministic, so floating-point results do not depend on the order in which tasks finish.
    """
    sorted_terms = expr(
        "sort_array(collect_list(struct(part, vector))).vector AS terms"
    )
    sum_expr = "reduce(slice(terms, 2, size(terms)), terms[0], (a, b) -> zip_with(a, b, (x, y) -> x + y)) AS vector"
    while n_parts > 1:
        branches = vectors.groupBy("name", expr(f"part DIV {FAN_IN} AS branch")).agg(
            sorted_terms
        )
        vectors = branches.selectExpr("name", "branch AS part", sum_expr)
        n_parts = -(-n_parts // FAN_IN)
    return vectors.select("name", "vector")


def sum_over_batches(
    df: DataFrame, batch_fn: Callable[[pa.RecordBatch], np.ndarray], shape: tuple
) -> np.ndarray:
    """Sum the fixed-shape result of ``batch_fn`` over all batches of a materialized table.

    Only the final total is collected to the driver.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        total = sum(map(batch_fn, batches), np.zeros(shape))
        yield {
            "name": [0],
            "part": [TaskContext.get().partitionId()],
            "vector": arrays.to_list_array([total.ravel()]),
        }

    partial_sums = map_partitions(
        df, sum_partition, "name int, part int, vector array<double>"
    )
    totals = tree_sum(partial_sums, df.rdd.getNumPartitions()).collect()
    return np.reshape(totals[0].vector, shape) if totals else np.zeros(shape)
