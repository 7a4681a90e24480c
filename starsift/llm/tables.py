"""Helpers for reading input tables, persisting models, and materializing intermediates with shuffle cleanup."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession

from starsift.operators.skew import ensure_min_parallelism
from starsift.sources.dataset import Dataset
from starsift.workspace import materialize

_MATERIALIZE_CONF_KEYS = (
    # Shuffle files are no longer needed once a table is written, and several are as large as the corpus.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
    # Tasks that aggregate per batch may partition their output differently when retried after executor loss.
    # Checksums let Spark detect this and also rerun the stages that read the shuffle.
    "spark.sql.shuffle.orderIndependentChecksum.enabled",
    "spark.sql.shuffle.orderIndependentChecksum.enableFullRetryOnMismatch",
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``, repartitioning it across all cores if it has too few splits."""
    return ensure_min_parallelism(
        spark.read.parquet(Dataset(spark, data_dir).path(name))
    )


def save_record(spark: SparkSession, values: dict, path: str) -> None:
    """Write model parameters or other fixed-size values as a new single-row Parquet table."""
    spark.createDataFrame(pa.Table.from_pylist([values])).write.parquet(path)


def load_record(spark: SparkSession, path: str) -> Row:
    """Read the row written by ``save_record``."""
    return spark.read.parquet(path).first()


def store(df: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize ``df`` as a table, by default in the cluster's shared directory, and delete its shuffle files."""
    conf = df.sparkSession.conf
    original_conf = {key: conf.get(key) for key in _MATERIALIZE_CONF_KEYS}
    for key in original_conf:
        conf.set(key, "true")
    try:
        return materialize(df, path)
    finally:
        for key, value in original_conf.items():
            conf.set(key, value)
