"""Distribution of reviews across partitions, either as read or partitioned by a key derived from the business id."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    lit,
    pmod,
    spark_partition_id,
    substring,
)

from starsift.workspace import materialize


@dataclass(frozen=True)
class PartitionLayout:
    """Review counts per business and per partition, including empty partitions."""

    counts: DataFrame
    partition_rows: list[int]

    def busy_businesses(self, threshold: int) -> DataFrame:
        """Return the review counts of businesses with more than ``threshold`` reviews."""
        return self.counts.where(
            isnotnull("business_id") & (col("n_reviews") > threshold)
        )


def first_last_char_key(identifier: Column | str) -> Column:
    """Return the code point of an id's first character minus that of its last, or 0 for a null or empty id."""
    return coalesce(F.ascii(identifier) - F.ascii(substring(identifier, -1, 1)), lit(0))


def partition_by_business(df: DataFrame, n_partitions: int) -> DataFrame:
    """Repartition rows by ``first_last_char_key(business_id)`` modulo ``n_partitions``."""
    return df.repartitionById(
        n_partitions, pmod(first_last_char_key("business_id"), n_partitions)
    )


def _partition_row_counts(counts: DataFrame, n_partitions: int) -> list[int]:
    sizes = dict(counts.groupBy("partition_id").sum("n_reviews").collect())
    return [sizes.get(partition, 0) for partition in range(n_partitions)]


def measure_input_layout(reviews: DataFrame) -> PartitionLayout:
    """Count reviews per business and per input partition in one pass."""
    ids = reviews.select("business_id")
    counts = materialize(
        ids.withColumn("partition_id", spark_partition_id())
        .groupingSets(
            [["business_id"], ["partition_id"]], "business_id", "partition_id"
        )
        .agg(count("*").alias("n_reviews"))
    )
    sizes = _partition_row_counts(
        counts.where("partition_id IS NOT NULL"), ids.rdd.getNumPartitions()
    )
    return PartitionLayout(
        counts.where("partition_id IS NULL").drop("partition_id"), sizes
    )


def _count_by_business_partition(reviews: DataFrame, n_partitions: int) -> DataFrame:
    """Return ``(business_id, n_reviews, partition_id)`` with the partition assigned to each business.

    Reviews are projected to their business id, repartitioned and counted in place, so there is only one shuffle.
    """
    keyed = reviews.select(
        "business_id",
        pmod(first_last_char_key("business_id"), n_partitions).alias("partition_id"),
    )
    partitioned = keyed.repartitionById(n_partitions, "partition_id")
    counts = partitioned.groupBy("partition_id", "business_id").agg(
        count("*").alias("n_reviews")
    )
    return counts.select("business_id", "n_reviews", "partition_id")


def measure_business_layout(reviews: DataFrame, n_partitions: int) -> PartitionLayout:
    """Partition reviews by business key and return counts that include ``partition_id`` and ``partition_rows``."""
    size_expr = "sum(n_reviews) OVER (PARTITION BY partition_id) AS partition_rows"
    observation = Observation()
    with_sizes = _count_by_business_partition(reviews, n_partitions).selectExpr(
        "*", size_expr
    )
    counts = materialize(
        with_sizes.observe(
            observation, expr("collect_set((partition_id, partition_rows)) AS sizes")
        )
    )
    sizes = dict(observation.get["sizes"])
    return PartitionLayout(
        counts, [sizes.get(partition, 0) for partition in range(n_partitions)]
    )


def profile_partitions(reviews: DataFrame, n_partitions: int) -> DataFrame:
    """Return ``(partition_id, n_rows, n_businesses, largest_business_rows)`` for every business-key partition."""
    all_partitions = reviews.sparkSession.range(
        n_partitions, numPartitions=1
    ).selectExpr("int(id) AS partition_id")
    return (
        _count_by_business_partition(reviews, n_partitions)
        .unionByName(all_partitions, allowMissingColumns=True)
        .groupBy("partition_id")
        .agg(
            expr("coalesce(sum(n_reviews), 0) AS n_rows"),
            count("business_id").alias("n_businesses"),
            expr("max(IF(business_id IS NULL, 0, n_reviews)) AS largest_business_rows"),
        )
    )
