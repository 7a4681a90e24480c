"""Top-k selection and global row numbering without a single-partition window."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    desc,
    negative,
    posexplode,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
)

from starsift.operators.skew import HotKeys
from starsift.workspace import (
    get_cached_row_count,
    materialize,
    ensure_materialized,
    project,
)

SortOrder = Sequence[Column | str]


def top_k(df: DataFrame, score_col: str, name_col: str, k: int) -> DataFrame:
    """Return ``(rank, name_col, score_col)`` for the ``k`` highest scores, breaking ties by ascending name."""
    top_rows = df.orderBy(desc(score_col), name_col).limit(k)
    sorted_rows = top_rows.agg(
        sort_array(
            collect_list(struct(negative(score_col), name_col, score_col))
        ).alias("rows")
    )
    return sorted_rows.select(posexplode("rows")).selectExpr(
        "pos + 1 AS rank", f"col.{name_col}", f"col.{score_col}"
    )


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order: SortOrder, k: int
) -> DataFrame:
    """Keep the first ``k`` rows of each group and add their 1-based ``rank``.

    Spark also applies the limit before the shuffle (for ``k`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``), so a skewed group shuffles at most ``k`` rows per task.
    """
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return df.withColumn("rank", rank).where(f"rank <= {k}")


def _range_offsets(
    partitioned: DataFrame, value_exprs: Mapping[str, str]
) -> dict[str, str]:
    """Return SQL for the sum of each integer expression over the range partitions preceding a row's ``_range``.

    Collects one row per range, i.e. per shuffle partition, to the driver.
    """
    if len(partitioned.inputFiles()) == 1:
        return dict.fromkeys(value_exprs, "0L")
    sums = partitioned.groupBy("_range").agg(
        *(F.expr(f"sum({expr}) AS {name}") for name, expr in value_exprs.items())
    )
    sums_by_range = {row["_range"]: row for row in sums.collect()}

    def build_offset_expr(name: str) -> str:
        totals = (
            sums_by_range[index][name] if index in sums_by_range else 0
            for index in range(max(sums_by_range, default=0))
        )
        return f"array({', '.join(f'{total}L' for total in accumulate(totals, initial=0))})[_range]"

    return {name: build_offset_expr(name) for name in value_exprs}


def with_running_totals(
    df: DataFrame, order_col: str, value_exprs: Mapping[str, str]
) -> DataFrame:
    """Add an inclusive cumulative sum of each integer expression, ordered by the unique column ``order_col``.

    Rows are range-partitioned. Each partition is summed independently and offset by the preceding partitions' totals.
    """
    partitioned = materialize(
        df.repartitionByRange(order_col).withColumn("_range", spark_partition_id())
    )
    offsets = _range_offsets(partitioned, value_exprs)
    window_clause = (
        f"OVER (PARTITION BY _range ORDER BY {order_col} ROWS UNBOUNDED PRECEDING)"
    )
    totals = {
        name: F.expr(f"sum({expr}) {window_clause} + {offsets[name]}")
        for name, expr in value_exprs.items()
    }
    return partitioned.withColumns(totals).drop("_range")


def with_row_numbers(
    df: DataFrame, order: SortOrder, output_col: str, start: int = 0
) -> DataFrame:
    """Return a materialized table with consecutive row numbers in ``output_col``. ``order`` must have no ties."""
    # The low 33 bits of the id are the row index within a partition. Sorting makes it deterministic across task retries.
    row_index_expr = "monotonically_increasing_id() % shiftleft(1L, 33) AS _row"
    partitioned = materialize(
        df.orderBy(*order).selectExpr(
            "*", "spark_partition_id() AS _range", row_index_expr
        )
    )
    return project(
        partitioned,
        *df.columns,
        f"{_range_offsets(partitioned, {output_col: '1'})[output_col]} + _row + {start} AS {output_col}",
    )


def build_dense_index(df: DataFrame, column: str, index_col: str) -> DataFrame:
    """Return a lookup table ``(column, index_col)`` that indexes the distinct non-null values from 0 in ascending order."""
    return with_row_numbers(df.select(column).dropna().distinct(), [column], index_col)


def with_group_rank(df: DataFrame, key: str, order: SortOrder) -> DataFrame:
    """Add each row's 1-based ``rank`` within its non-null ``key``, handling groups too large for a single task."""
    df = ensure_materialized(df)
    hot_keys = HotKeys(df, key)
    if not hot_keys:
        return df.withColumn(
            "rank",
            row_number().over(Window.partitionBy(key).orderBy(*order)).cast("bigint"),
        )
    numbered = with_row_numbers(df, [key, *order], "_place")
    group_offsets = numbered.groupBy(key).agg(F.min("_place").alias("_start"))
    return hot_keys.join(numbered, group_offsets, key).select(
        *df.columns, F.expr("_place - _start + 1 AS rank")
    )


def join_top_entries(
    lookups: DataFrame, entries: DataFrame, key: str, order: SortOrder
) -> DataFrame:
    """Join each lookup row to the top ``depth`` entries with the same ``key``, where ``depth`` is a ``lookups`` column.

    Ranks are bucketed into tiers that double in size, and the tier is part of the join key. Each lookup row
    therefore matches fewer than ``2 * depth`` entries regardless of group size, and a tier is replicated across
    tasks only if it is itself a hot key.
    """

    def build_tier_expr(rank_col: str) -> str:
        return f"length(bin({rank_col}))"

    lookups = ensure_materialized(lookups)
    tiered = lookups.selectExpr(
        "*", f"explode(sequence(1, {build_tier_expr('depth')})) AS _tier"
    )
    tiered = tiered.withColumn("_tier", struct(key, "_tier"))
    ranked = with_group_rank(entries, key, order).withColumn(
        "_tier", F.expr(f"struct({key}, {build_tier_expr('rank')} AS _tier)")
    )
    joined = HotKeys(tiered, "_tier", at_most=get_cached_row_count(lookups)).join(
        tiered, ranked.drop(key), "_tier"
    )
    return joined.where(f"{key} IS NOT NULL AND rank <= depth").drop(
        "_tier", "rank", "depth"
    )
