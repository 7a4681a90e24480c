"""Intermediate tables on the cluster's shared storage.

Lineage is truncated by writing Parquet under ``spark.checkpoint.dir``. These tables survive executor
loss and give the planner accurate size statistics for choosing a join strategy.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from starsift.sources.filesystem import resolve_hadoop_path

_scopes: ContextVar[tuple[list[str], ...]] = ContextVar("scopes", default=())
_scratch_dirs: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_row_counts: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="starsift-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path in the shared directory."""
    path = f"{get_shared_dir(spark)}/starsift-{spark.sparkContext.applicationId}/{prefix}-{uuid4().hex}"
    if scopes := _scopes.get():
        scopes[-1].append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch directories created inside the block on exit. Write any durable output before then."""
    scratch_dirs: list[str] = []
    token = _scopes.set((*_scopes.get(), scratch_dirs))
    try:
        yield
    finally:
        _scopes.reset(token)
        for scratch_dir in scratch_dirs:
            fs, hadoop_path = resolve_hadoop_path(spark, scratch_dir)
            fs.delete(hadoop_path, True)


def promote_to_parent_scope(table: DataFrame) -> DataFrame:
    """Transfer ownership of a table materialized in the current ``scratch_scope`` to the parent scope, if any."""
    *outer_scopes, current_scope = _scopes.get()
    current_scope.remove(_scratch_dirs[table])
    if outer_scopes:
        outer_scopes[-1].append(_scratch_dirs[table])
    return table


def release(table: DataFrame) -> None:
    """Delete the files of a scratch table that is no longer needed. This is a no-op for any other table."""
    if scratch_dir := _scratch_dirs.pop(table, None):
        fs, hadoop_path = resolve_hadoop_path(table.sparkSession, scratch_dir)
        fs.delete(hadoop_path, True)


def materialize(
    df: DataFrame, path: str | None = None, session: SparkSession | None = None
) -> DataFrame:
    """Write ``df`` to Parquet and read it back, by default at a new scratch path and in the same session."""
    spark = session or df.sparkSession
    table_dir = path or new_scratch_path(spark, "table")
    observation = Observation()
    # Disabling dictionary encoding speeds up the write and makes file size a fair estimate for broadcast decisions.
    df.observe(observation, expr("count(*) AS n_rows")).write.option(
        "parquet.enable.dictionary", "false"
    ).parquet(table_dir)
    table = spark.read.schema(df.schema).parquet(table_dir)
    _row_counts[table] = observation.get["n_rows"]
    if not path:
        _scratch_dirs[table] = table_dir
    return table


def materialize_with_metrics(
    df: DataFrame, *aggregates: str
) -> tuple[DataFrame, *tuple[int, ...]]:
    """Materialize ``df`` and return it with SQL aggregates computed in the same pass. Null aggregates become 0."""
    observation = Observation()
    metrics = (
        expr(f"coalesce({aggregate}, 0) AS value{i}")
        for i, aggregate in enumerate(aggregates)
    )
    return materialize(df.observe(observation, *metrics)), *(
        observation.get[f"value{i}"] for i in range(len(aggregates))
    )


def materialize_bucketed(
    df: DataFrame, keys: Sequence[str], n_buckets: int
) -> DataFrame:
    """Materialize ``df`` as a bucketed, sorted scratch table that can be joined on ``keys`` without a shuffle."""
    spark = df.sparkSession
    table_name = f"starsift_{uuid4().hex}"
    writer = (
        df.repartition(n_buckets, *keys).write.bucketBy(n_buckets, *keys).sortBy(*keys)
    )
    writer.saveAsTable(table_name, "parquet", path=new_scratch_path(spark, "buckets"))
    # Bucketing requires a catalog entry. The resolved plan retains the bucket spec, so the entry can be dropped now.
    table = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return table


def ensure_materialized(df: DataFrame) -> DataFrame:
    """Materialize ``df`` unless it is already a scratch table."""
    return df if df in _row_counts else materialize(df)


def mark_materialized(table: DataFrame) -> DataFrame:
    """Register an immutable Parquet table as already materialized, so it is neither copied nor deleted."""
    _row_counts[table] = table.count()
    return table


def project(table: DataFrame, *columns: str) -> DataFrame:
    """Select cheap row-wise SQL expressions from a scratch table. The result is still treated as materialized."""
    projected = table.selectExpr(*columns)
    _row_counts[projected] = _row_counts[table]
    return projected


def get_cached_row_count(df: DataFrame) -> int | None:
    """Return the row count of a materialized table without running a job, or None for any other DataFrame."""
    return _row_counts.get(df)


def is_empty(df: DataFrame) -> bool:
    """Return whether ``df`` has no rows. Scratch tables use the cached row count, so no job is run."""
    return _row_counts[df] == 0 if df in _row_counts else df.isEmpty()
