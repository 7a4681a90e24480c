"""Data skew handling: hot key detection, salted joins and partition sizing."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, expr, pmod, spark_partition_id

from starsift.workspace import (
    get_cached_row_count,
    materialize_bucketed,
    ensure_materialized,
)

# A key with more rows than this is hot.
HOT_KEY_ROWS = 100_000
# Salt values per HOT_KEY_ROWS rows of a hot key. Small salt groups balance better when they are hashed to tasks.
_SAMPLE_SHARDS = 16
# Caps the size of the broadcast hot key list. Any key left out holds under 0.01% of the rows.
MAX_HOT_KEYS = 10_000
# Rows sampled per HOT_KEY_ROWS input rows to detect hot keys.
_PROBED_ROWS = 200
# A lookup table of up to this many bytes is broadcast. Each entry counts as ENTRY_BYTES plus the length of its key.
MAX_BROADCAST_BYTES = 128 << 20
ENTRY_BYTES = 64


def shuffle_partitions(df: DataFrame) -> int:
    """Return the partition count for CPU-bound stages, whose partitions AQE would otherwise coalesce by data size."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def partitions_for_rows(df: DataFrame, n_rows: int, max_task_rows: int) -> int:
    """Return ``shuffle_partitions``, or more if ``n_rows`` would exceed ``max_task_rows`` per task and spill."""
    return max(shuffle_partitions(df), -(-n_rows // max_task_rows))


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan that has fewer splits than the cluster has cores; a large scan is left unshuffled."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or df.rdd.getNumPartitions() >= n_cores:
        return df
    return df.repartition(n_cores)


class HotKeys:
    """The values of a column that have too many rows for one task, with salted joins that spread them out.

    Hot keys are estimated in one sampling pass over ``rows``; the estimate only affects partitioning and never
    changes a result. The pass is skipped if no key can be hot, based on the row count of a materialized table or on
    ``at_most``, an upper bound on the rows per key.
    """

    def __init__(
        self, rows: DataFrame, column: str, at_most: int | None = None
    ) -> None:
        self._shares, self._n_keys = None, 0
        at_most = get_cached_row_count(rows) if at_most is None else at_most
        if at_most is not None and at_most <= HOT_KEY_ROWS:
            return
        sample_threshold = min(_PROBED_ROWS, HOT_KEY_ROWS)
        sampled_keys = rows.selectExpr(f"{column} AS _hot_key").sample(
            sample_threshold / HOT_KEY_ROWS, seed=0
        )
        self._keep_hottest(sampled_keys.groupBy("_hot_key").count(), sample_threshold)

    @classmethod
    def from_counts(
        cls, counts: DataFrame, column: str, count_expr: str, at_most: int | None = None
    ) -> HotKeys:
        """Build the hot keys from precomputed per-key row counts instead of scanning the rows."""
        hot_keys = cls(counts, column, at_most=0)
        if at_most is None or at_most > HOT_KEY_ROWS:
            hot_keys._keep_hottest(
                counts.selectExpr(f"{column} AS _hot_key", f"{count_expr} AS count"),
                HOT_KEY_ROWS,
            )
        return hot_keys

    def _keep_hottest(self, counts: DataFrame, threshold: int) -> None:
        n_salts_sql = f"int(least(count * {_SAMPLE_SHARDS} DIV {threshold}, {4 * shuffle_partitions(counts)})) AS _shares"
        hot_counts = (
            counts.where(f"count > {threshold}")
            .orderBy(desc("count"))
            .limit(MAX_HOT_KEYS)
        )
        salt_counts = hot_counts.selectExpr("_hot_key", n_salts_sql).toArrow()
        if len(salt_counts):
            self._shares, self._n_keys = counts.sparkSession.createDataFrame(
                salt_counts
            ), len(salt_counts)

    def __len__(self) -> int:
        return self._n_keys

    def join(
        self, rows: DataFrame, table: DataFrame, on: str, how: str = "inner"
    ) -> DataFrame:
        """Return ``rows.join(table, on, how)`` for inner and left joins, with the hot values of ``on`` salted.

        The rows of a hot key are spread across salt values, and only that key's rows of ``table`` are replicated.
        """
        if not self:
            return rows.join(table, on, how)
        return (
            self.deal(rows, on, "_salt")
            .join(self.repeat(table, on, "_salt"), [on, "_salt"], how)
            .drop("_salt")
        )

    def join_distinct(self, rows: DataFrame, table: DataFrame, on: str) -> DataFrame:
        """Inner join and deduplicate ``rows`` in the same shuffle. A hot key's row can remain once per salt value."""
        join_keys = [on]
        if self:
            rows = self.deal(rows, on, "_salt")
            table = self.repeat(table, on, "_salt")
            join_keys = [on, "_salt"]
        return (
            rows.repartition(*join_keys).distinct().join(table, join_keys).drop("_salt")
        )

    def bucketed(self, rows: DataFrame, on: str, n_buckets: int) -> DataFrame:
        """Materialize ``rows`` bucketed by ``on``, for ``join_bucketed``. Hot keys are salted across several buckets."""
        if not self:
            return materialize_bucketed(rows, [on], n_buckets)
        return materialize_bucketed(
            self.deal(rows, on, "_salt"), [on, "_salt"], n_buckets
        )

    def join_bucketed(self, rows: DataFrame, table: DataFrame, on: str) -> DataFrame:
        """Inner join the output of ``bucketed`` to ``table`` without shuffling the bucketed side."""
        if not self:
            return rows.join(table, on)
        return rows.join(self.repeat(table, on, "_salt"), [on, "_salt"]).drop("_salt")

    def colocate(self, rows: DataFrame, on: str) -> DataFrame:
        """Repartition ``rows`` by ``on`` so that several aggregations share one shuffle. No-op if any key is hot."""
        return rows if self else rows.repartition(on)

    def partition(self, rows: DataFrame, on: str) -> DataFrame:
        """Repartition ``rows`` by ``on``; only hot keys are salted across several partitions."""
        return (
            self.deal(rows, on, "_salt").repartition(on, "_salt").drop("_salt")
            if self
            else rows.repartition(on)
        )

    def split(self, rows: DataFrame, on: str) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into ``(non-hot rows, hot rows)`` by the value of ``on``."""
        if not self:
            return rows, rows.limit(0)
        hot_keys = broadcast(self._shares)
        is_hot = col(on).eqNullSafe(col("_hot_key"))
        return rows.join(hot_keys, is_hot, "left_anti"), rows.join(
            hot_keys, is_hot, "left_semi"
        )

    def aggregate(
        self,
        rows: DataFrame,
        on: str,
        n_partitions: int,
        agg_fn: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Apply ``agg_fn``, an aggregation whose grouping keys include ``on`` and whose partial results are larger than the rows.

        Non-hot keys gain little from map-side aggregation, so their rows are shuffled as is. Hot keys are pre-aggregated.
        """
        non_hot_rows, hot_rows = self.split(rows, on)
        non_hot_result = agg_fn(non_hot_rows.repartition(n_partitions, on))
        return non_hot_result.union(agg_fn(hot_rows)) if self else non_hot_result

    def deal(self, rows: DataFrame, on: str, salt_col: str) -> DataFrame:
        """Add each row's salt value as the column ``salt_col``.

        The salt is a hash of the input partition id, which spreads identical rows, and the string and integer columns.
        It must be deterministic across task retries, which rules out random numbers and floating-point sums.
        """
        hash_cols = [
            column
            for column, dtype in rows.dtypes
            if dtype in ("string", "int", "bigint")
        ]
        salt = pmod(F.hash(spark_partition_id(), *hash_cols), col("_shares"))
        return self._with_shares(rows, on).select(*rows.columns, salt.alias(salt_col))

    def repeat(self, table: DataFrame, on: str, salt_col: str) -> DataFrame:
        """Replicate each row for every salt value of its key, adding the salt as the column ``salt_col``."""
        return self._with_shares(table, on).select(
            *table.columns, expr(f"explode(sequence(0, _shares - 1)) {salt_col}")
        )

    def _with_shares(self, df: DataFrame, on: str) -> DataFrame:
        joined = df.join(
            broadcast(self._shares), col(on).eqNullSafe(col("_hot_key")), "left"
        )
        return joined.fillna({"_shares": 1})


def skew_join(
    rows: DataFrame, table: DataFrame, on: str, how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to ``table``, salting the hot keys of ``rows``, which must be cheap to read twice."""
    return HotKeys(rows, on).join(rows, table, on, how)


def lookup_join(
    rows: DataFrame, lookup_table: DataFrame, on: str, n_bytes: int
) -> DataFrame:
    """Join ``rows`` to a ``lookup_table`` of ``n_bytes``, using a broadcast join if it fits and a skew join otherwise."""
    if n_bytes <= MAX_BROADCAST_BYTES:
        return rows.join(broadcast(lookup_table), on)
    return skew_join(ensure_materialized(rows), lookup_table, on)


def two_sided_skew_join(
    left: DataFrame, right: DataFrame, on: str, hot_left: HotKeys, hot_right: HotKeys
) -> DataFrame:
    """Inner join with the hot keys of both sides salted. A key that is hot on both is spread over all salt combinations."""
    salt_cols = []
    if hot_left:
        left = hot_left.deal(left, on, "_left_salt")
        right = hot_left.repeat(right, on, "_left_salt")
        salt_cols.append("_left_salt")
    if hot_right:
        left = hot_right.repeat(left, on, "_right_salt")
        right = hot_right.deal(right, on, "_right_salt")
        salt_cols.append("_right_salt")
    return left.join(right, [on, *salt_cols]).drop(*salt_cols)
