"""Versioned outputs, stored as numbered, immutable directories.

Data is never overwritten. A version is committed once Spark writes its ``_SUCCESS`` marker, so readers
still see the previous version after an interrupted job, and writes of the same version are idempotent.
Concurrent writers are not supported.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from hashlib import sha256
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import expr, max_by, struct
from pyspark.sql.types import StructType

from starsift.sources.filesystem import create_text_file, glob, move


def claim_checkpoint_dir(
    spark: SparkSession, path: str, **parameters: str | int
) -> None:
    """Record the run's parameters in a checkpoint directory, so a run with different parameters cannot resume from it."""
    parameters_json = json.dumps(parameters, sort_keys=True)
    marker_name = f"_run-{sha256(parameters_json.encode()).hexdigest()[:16]}.json"
    existing_markers = glob(spark, f"{path}/_run-*.json")
    if not existing_markers:
        create_text_file(spark, f"{path}/{marker_name}", parameters_json)
    elif not existing_markers[0].endswith(marker_name):
        raise ValueError(
            f"{path} holds a run with other parameters; see {existing_markers[0]}"
        )


def replace_partitions(spark: SparkSession, path: str, writer: DataFrameWriter) -> None:
    """Replace all ``column=value`` partitions under ``path`` with the output of a partitioned ``writer``.

    New partitions are fully staged before any is swapped in, and old ones are archived under ``_replaced``.
    Raises ``ValueError`` if the existing partitions were not written by this function. An interrupted run
    is repaired by the next one.
    """
    old_partitions = glob(spark, f"{path}/*=*")
    if old_partitions and not glob(spark, f"{path}/_runs"):
        raise ValueError(f"{path} holds partitions that another job wrote")
    run_store = Versions(spark, f"{path}/_runs")
    staging_dir = run_store.save(run_id := run_store.latest() + 1, writer)
    for partition_dir in old_partitions:
        move(spark, partition_dir, f"{path}/_replaced/by-run-{run_id}")
    for partition_dir in glob(spark, f"{staging_dir}/*=*"):
        move(spark, partition_dir, path)


class Versions:
    """A store of numbered, immutable versions under ``path``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def folders(self) -> dict[int, str]:
        """Return a mapping from each committed version to its directory."""
        committed_dirs = (
            marker.removesuffix("/_SUCCESS")
            for marker in glob(self.spark, f"{self.path}/v*-*/_SUCCESS")
        )
        return {
            int(version_dir.rpartition("/v")[2].partition("-")[0]): version_dir
            for version_dir in committed_dirs
        }

    def folder(self, version: int) -> str | None:
        """Return the directory of ``version``, or None if it is not committed, without inspecting other versions."""
        markers = glob(self.spark, f"{self.path}/v{version:08d}-*/_SUCCESS")
        return markers[-1].removesuffix("/_SUCCESS") if markers else None

    def latest(self) -> int:
        """Return the latest committed version, or -1 if there is none."""
        return max(self.folders(), default=-1)

    def save(self, version: int, writer: DataFrameWriter) -> str:
        """Run ``writer`` unless ``version`` is already committed, and return the version's directory."""
        version_dir = self.folder(version)
        if version_dir is None:
            version_dir = f"{self.path}/v{version:08d}-{uuid4().hex[:8]}"
            writer.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
            ).save(version_dir)
        return version_dir

    def write(self, version: int, df: DataFrame) -> DataFrame:
        """Write ``df`` as Parquet unless ``version`` is already committed, and return the version's rows."""
        return self.spark.read.schema(df.schema).parquet(
            self.save(version, df.write.format("parquet"))
        )

    def read(self, version: int, schema: StructType | str | None = None) -> DataFrame:
        """Read one Parquet version; raise ``KeyError`` if it is not committed."""
        version_dir = self.folder(version)
        if version_dir is None:
            raise KeyError(version)
        return (self.spark.read.schema(schema) if schema else self.spark.read).parquet(
            version_dir
        )

    def read_all(
        self, schema: StructType | str, start: int = 0, stop: int | None = None
    ) -> DataFrame:
        """Read the Parquet versions from ``start`` (inclusive) to ``stop`` (exclusive)."""
        version_dirs = [
            path
            for version, path in self.folders().items()
            if version >= start and (stop is None or version < stop)
        ]
        if not version_dirs:
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.schema(schema).parquet(
            *version_dirs, recursiveFileLookup=True
        )


class KeyedTable:
    """A merge-on-read Parquet table with one row per key that supports upserts and deletes.

    A merge writes only the changed rows, and a read applies them to the latest snapshot. Every
    ``snapshot_every`` versions, a merge writes a full snapshot instead. Directories older than the
    last two snapshots are no longer read and can be expired.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        snapshot_every: int = 32,
    ) -> None:
        self.schema = schema
        self.keys = list(keys)
        self.snapshot_every = snapshot_every
        self._columns = StructType.fromDDL(schema).names
        self._snapshots = Versions(spark, f"{path}/snapshots")
        self._changes = Versions(spark, f"{path}/changes")

    def next_version(self) -> int:
        """Return the version that the next merge will write, or 0 if nothing has been committed yet."""
        return max(self._snapshots.latest(), self._changes.latest()) + 1

    def read(self, before: int | None = None) -> DataFrame:
        """Return the current rows, or the rows as they were before version ``before``."""
        before = self.next_version() if before is None else before
        snapshot_version = max(
            (version for version in self._snapshots.folders() if version < before),
            default=-1,
        )
        snapshot = self._snapshots.read_all(
            self.schema, snapshot_version, snapshot_version + 1
        )
        if snapshot_version + 1 == before:
            return snapshot
        changes = self._changes.read_all(
            f"{self.schema}, _deleted boolean, _version bigint",
            snapshot_version + 1,
            before,
        )
        latest_changes = changes.groupBy(*self.keys).agg(
            max_by(struct("*"), "_version").alias("_row")
        )
        return self._overlay(snapshot, latest_changes.select("_row.*"))

    def merge(
        self,
        updates: DataFrame,
        version: int | None = None,
        delete_where: str = "false",
    ) -> None:
        """Upsert ``updates``, which must have unique keys; rows matching ``delete_where`` are deleted instead.

        An already committed ``version`` is skipped, so a stream can pass its batch ID for idempotent writes.
        """
        next_version = self.next_version()
        version = next_version if version is None else version
        if version < next_version:
            return
        changes = updates.selectExpr(
            *self._columns, f"{delete_where} AS _deleted", f"{version}L AS _version"
        )
        if next_version == 0:
            self._snapshots.write(
                version, changes.where("NOT _deleted").select(*self._columns)
            )
        elif version - self._snapshots.latest() >= self.snapshot_every:
            self._snapshots.write(version, self._overlay(self.read(), changes))
        else:
            self._changes.write(version, changes)

    def _overlay(self, stored: DataFrame, changes: DataFrame) -> DataFrame:
        join_condition = expr(
            " AND ".join(f"stored.{key} <=> changes.{key}" for key in self.keys)
        )
        unchanged = stored.alias("stored").join(
            changes.alias("changes"), join_condition, "left_anti"
        )
        return unchanged.unionByName(
            changes.where("NOT _deleted").select(*self._columns)
        )
