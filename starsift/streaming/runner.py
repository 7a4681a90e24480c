"""Helpers for running streaming queries and writing their results.

A query stores everything under its ``output`` directory, including Spark's checkpoint, and resumes from there.
Writes are versioned by micro-batch ID, so replaying a batch after a restart is idempotent.
No query uses a watermark, because reviews can arrive years late and must not be dropped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from starsift.sources.versions import KeyedTable
from starsift.workspace import materialize, scratch_scope

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class Pace:
    """Trigger settings for a query. Without an ``interval``, it processes the available files and stops."""

    files_per_batch: int | None = None
    interval: str | None = None


AVAILABLE_NOW = Pace()


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB unless a state store is already configured, since state without a watermark outgrows the heap."""
    if spark.conf.get(_STATE_STORE_SETTING, None):
        yield
        return
    spark.conf.set(_STATE_STORE_SETTING, _ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        spark.conf.unset(_STATE_STORE_SETTING)


def run(
    stream: DataFrame,
    output: str,
    on_batch: Callable[[DataFrame, int], None],
    pace: Pace,
) -> None:
    """Pass each micro-batch of new or updated rows to ``on_batch`` until the query terminates or fails.

    Each batch is materialized exactly once into a scratch table. This commits Spark's state even when
    ``on_batch`` skips an already committed, replayed batch without reading it.
    """
    spark = stream.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            on_batch(materialize(batch_df, session=spark), batch_id)

    trigger_options = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger_options)
    )
    with _use_rocksdb_state_store(spark):
        query = writer.option("checkpointLocation", f"{output}/checkpoint").start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def upsert_streaming_aggregate(
    aggregate: DataFrame, output: str, keys: Sequence[str], pace: Pace
) -> DataFrame:
    """Upsert the updated rows of a streaming aggregate into ``output/table`` after each batch, and return the table."""
    table = KeyedTable(
        aggregate.sparkSession, f"{output}/table", aggregate.schema.toDDL(), keys
    )
    run(aggregate, output, table.merge, pace)
    return table.read()


def deduplicate_stream(stream: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate on the ``keys`` columns over the lifetime of the stream, using Spark's keyed state.

    Streaming deduplication has no map-side combine. To stop a hot key from overloading a single task,
    rows are first reduced to one per key and input partition.
    """
    deduplicated_per_partition = stream.withColumn(
        "_origin", spark_partition_id()
    ).dropDuplicates([*keys, "_origin"])
    return deduplicated_per_partition.drop("_origin").dropDuplicates(list(keys))


def add_to_totals(
    table: KeyedTable, increments: DataFrame, batch_id: int, **derived_columns: Column
) -> None:
    """Add a batch's ``increments`` to the stored totals for their non-null keys, and recompute ``derived_columns``."""
    increments = materialize(increments)
    previous_totals = (
        table.read(before=batch_id)
        .join(increments, table.keys, "left_semi")
        .drop(*derived_columns)
    )
    sum_exprs = (
        F.sum(column).alias(column)
        for column in increments.columns
        if column not in table.keys
    )
    table.merge(
        previous_totals.unionByName(increments)
        .groupBy(*table.keys)
        .agg(*sum_exprs)
        .withColumns(derived_columns),
        batch_id,
    )
