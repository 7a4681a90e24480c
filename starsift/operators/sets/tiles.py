"""Tiled self-join for candidate generation, with bounded work per tile."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starsift.operators.skew import shuffle_partitions

# A bucket with more rows than this is split into blocks of about this size.
BLOCK_ROWS = 1_000


def _replicate_to_tiles(
    side: DataFrame,
    large_buckets: DataFrame,
    bucket_col: str,
    suffix: int,
    other_suffix: int,
) -> DataFrame:
    """Hash each row of one join side to a block of its bucket, and replicate it for every block of the other side."""
    return (
        side.join(large_buckets, bucket_col, "left")
        .fillna({"n_blocks1": 1, "n_blocks2": 1})
        .selectExpr(
            *side.columns,
            f"pmod(hash(id{suffix}), n_blocks{suffix}) AS block{suffix}",
            f"explode(sequence(0, n_blocks{other_suffix} - 1)) AS block{other_suffix}",
        )
    )


def bucket_matches(
    df: DataFrame, bucket_col: str, largest: int | None = None, focus: str | None = None
) -> DataFrame:
    """Self-join ``df`` on ``bucket_col``, returning each pair of rows with different ``id`` values once.

    The other columns are returned for both sides, suffixed 1 and 2, with ``id1 < id2``. If ``focus`` names a boolean
    column, only pairs that include a focused row are returned; side 1 is then focused and may have the greater id.

    Callers should filter out frequent bucket values, and may pass ``largest``, an upper bound on the bucket size.
    Any bucket that is still large is split into blocks, and each pair of blocks is joined as a separate tile, so
    that no single task processes the whole bucket.
    """

    def add_suffix(side: DataFrame, suffix: int) -> DataFrame:
        return side.toDF(
            *(
                column if column == bucket_col else f"{column}{suffix}"
                for column in df.columns
            )
        )

    is_focused = focus or "true"
    left, right, join_keys = (
        add_suffix(df.where(is_focused), 1),
        add_suffix(df, 2),
        [bucket_col],
    )
    if largest is None or largest > BLOCK_ROWS:
        block_counts = df.groupBy(bucket_col).agg(
            expr(
                f"greatest(int(ceil(count_if({is_focused}) / {BLOCK_ROWS})), 1) AS n_blocks1"
            ),
            expr(f"int(ceil(count(*) / {BLOCK_ROWS})) AS n_blocks2"),
        )
        large_buckets = block_counts.where("n_blocks2 > 1")
        left, right = _replicate_to_tiles(
            left, large_buckets, bucket_col, 1, 2
        ), _replicate_to_tiles(right, large_buckets, bucket_col, 2, 1)
        join_keys += ["block1", "block2"]
    left, right = (
        side.repartition(shuffle_partitions(df), *join_keys) for side in (left, right)
    )
    dedup_condition = f"id1 < id2 OR NOT {focus}2" if focus else "id1 < id2"
    return (
        left.join(right.hint("merge"), join_keys)
        .where(dedup_condition)
        .drop("block1", "block2")
    )
