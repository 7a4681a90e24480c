"""Stream history stored as a plain Parquet table, hash-partitioned by a single key."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starsift.operators.bloom import apply_bloom_filter
from starsift.operators.skew import skew_join
from starsift.sources.filesystem import glob
from starsift.workspace import get_cached_row_count, materialize

# Maximum number of keys pushed down as a scan filter to skip row groups. Larger key sets use a join.
PUSHED_KEYS = 1_000


@dataclass(frozen=True)
class BucketedTable:
    """An append-only table of ``schema`` rows tagged with their ``batch`` ID, stored under ``path/bucket=<n>``.

    A batch replayed after a restart appends its rows again, so lookups deduplicate their results.
    """

    spark: SparkSession
    path: str
    schema: str
    key: str
    n_buckets: int

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Append a batch of distinct rows, writing a Parquet Bloom filter on the key for each row group."""
        bucketed = rows.selectExpr("*", f"{batch_id}L AS batch", self._bucket).hint(
            "rebalance", "bucket"
        )
        bloom_options = {
            f"parquet.bloom.filter.enabled#{self.key}": "true",
            "parquet.bloom.filter.adaptive.enabled": "true",
        }
        writer = bucketed.sortWithinPartitions("bucket", self.key).write.options(
            **bloom_options
        )
        writer.partitionBy("bucket").mode("append").parquet(self.path)

    def lookup(self, rows: DataFrame, before: int) -> DataFrame:
        """Return the stored rows with ``batch < before`` that match the keys in ``rows``, as a scratch table.

        Only the buckets for those keys are listed and read.
        """
        schema = f"{self.schema}, batch bigint"
        empty_df = self.spark.createDataFrame([], schema).limit(0)
        if not before:
            return empty_df
        keys = materialize(rows.select(self.key).distinct())
        bucket_ids = ",".join(
            str(row.bucket)
            for row in keys.selectExpr(self._bucket).distinct().collect()
        )
        if not bucket_ids or not (
            bucket_dirs := glob(self.spark, f"{self.path}/bucket={{{bucket_ids}}}")
        ):
            return empty_df
        stored = (
            self.spark.read.schema(schema)
            .parquet(*bucket_dirs)
            .where(f"batch < {before}")
        )
        if get_cached_row_count(keys) <= PUSHED_KEYS:
            matched = stored.where(
                col(self.key).isin(keys.toArrow()[self.key].to_pylist())
            )
        else:
            matched = skew_join(
                materialize(apply_bloom_filter(stored, keys, self.key)), keys, self.key
            )
        return materialize(matched.select(stored.columns).distinct())

    @property
    def _bucket(self) -> str:
        return f"pmod(xxhash64({self.key}), {self.n_buckets}) AS bucket"
