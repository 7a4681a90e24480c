"""Scratch tables are stored only under the shared directory."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from starsift.workspace import (
    get_cached_row_count,
    materialize,
    ensure_materialized,
    promote_to_parent_scope,
    release,
    scratch_scope,
    get_shared_dir,
)


def local(uri):
    return Path(urlparse(uri).path)


def test_scratch_table_is_written_once_under_shared_dir(spark):
    df = materialize(spark.range(7))
    assert get_cached_row_count(df) == df.count() == 7
    assert ensure_materialized(df) is df
    assert all(
        local(file).is_relative_to(local(get_shared_dir(spark)))
        for file in df.inputFiles()
    )


def test_scope_deletes_only_its_own_scratch_dirs(spark, tmp_path):
    outer_df = materialize(spark.range(1))
    with scratch_scope(spark):
        scoped_files = materialize(spark.range(1)).inputFiles()
        explicit_path_df = materialize(spark.range(1), str(tmp_path / "given"))
    assert not any(local(file).exists() for file in scoped_files)
    assert outer_df.count() == explicit_path_df.count() == 1


def test_promoted_table_outlives_scope_and_release_deletes_only_scratch_tables(
    spark, tmp_path
):
    with scratch_scope(spark):
        promoted_df = promote_to_parent_scope(materialize(spark.range(1)))
    explicit_path_df = materialize(spark.range(1), str(tmp_path / "given"))
    promoted_files = promoted_df.inputFiles()
    assert promoted_df.count() == 1
    for df in (
        promoted_df,
        explicit_path_df,
        spark.read.parquet(str(tmp_path / "given")),
    ):
        release(df)
    assert explicit_path_df.count() == 1 and not any(
        local(file).exists() for file in promoted_files
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_shared_dir(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(session)
