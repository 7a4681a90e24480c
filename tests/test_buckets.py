"""Test that lookups of earlier micro-batches read only the partitions containing the requested keys."""

from pathlib import Path

import pyarrow.parquet as pq

from starsift.streaming import buckets, visits
from starsift.streaming.buckets import BucketedTable
from starsift.streaming.runner import Pace
from tests.support.results import assert_same_rows, collect_rows


def batch(spark, start, stop):
    return spark.range(start, stop).selectExpr(
        """concat("o'", id % 20) AS owner""", "id AS item"
    )


def test_lookup_deduplicates_replayed_rows_and_prunes_buckets(
    spark, tmp_path, monkeypatch
):
    table = BucketedTable(
        spark, str(tmp_path), "owner string, item bigint", "owner", n_buckets=8
    )
    assert table.lookup(batch(spark, 3, 4), before=1).collect() == []
    for batch_id in (0, 1, 1, 2):
        table.append(batch(spark, 20 * batch_id, 20 * batch_id + 20), batch_id)
    target_bucket = spark.read.parquet(str(tmp_path)).where("item = 3").first().bucket
    # Corrupt all other buckets so that reading any of them fails.
    for file in Path(tmp_path).glob(f"bucket=[!{target_bucket}]/*.parquet"):
        file.write_text("spoilt for the test")
    for pushed_keys in (1, 0):
        monkeypatch.setattr(buckets, "PUSHED_KEYS", pushed_keys)
        assert_same_rows(
            table.lookup(batch(spark, 3, 4), before=2), [("o'3", 3, 0), ("o'3", 23, 1)]
        )
    assert table.lookup(batch(spark, 0, 0), before=2).collect() == []


def test_lookup_skips_files_without_matching_keys_despite_overlapping_key_range(
    spark, tmp_path
):
    table = BucketedTable(
        spark, str(tmp_path), "owner string, item bigint", "owner", n_buckets=1
    )
    even_df, odd_df = (
        spark.range(start, 140, 2).selectExpr("string(id) AS owner", "id AS item")
        for start in (100, 101)
    )
    table.append(even_df, 0)
    # Corrupt the first batch's item column so that reading it fails.
    [file] = tmp_path.glob("bucket=0/*.parquet")
    file.with_name(f".{file.name}.crc").unlink()
    item_chunk = pq.read_metadata(file).row_group(0).column(1)
    with file.open("r+b") as handle:
        handle.seek(item_chunk.data_page_offset)
        handle.write(b"\xff" * item_chunk.total_compressed_size)
    table.append(odd_df, 1)
    assert_same_rows(
        table.lookup(odd_df, before=2), [(str(n), n, 1) for n in range(101, 140, 2)]
    )


def test_edge_through_hot_business_is_found_without_reading_all_its_visits(
    spark, tmp_path, monkeypatch
):
    input_dir = tmp_path / "arrivals"
    output_dir = str(tmp_path / "output")
    row_counts = []
    original_lookup = BucketedTable.lookup

    def lookup_spy(*args):
        result_df = original_lookup(*args)
        row_counts.append(result_df.count())
        return result_df

    monkeypatch.setattr(BucketedTable, "lookup", lookup_spy)
    input_dir.mkdir()
    hot_key_lines = "".join(f"u{n},mall\n" for n in range(5_000))
    for name, lines in [
        ("first", f"{hot_key_lines}u1,cafe\nu2,bar\nu3,bar\n"),
        ("second", "new,mall\nnew,cafe\nu2,mall\n"),
    ]:
        (input_dir / name).write_text(f"user_id,business_id\n{lines}")
        edges_df = visits.follow_user_graph(
            spark, 2, str(input_dir), output_dir, Pace(1), n_buckets=4
        )
    assert sorted(collect_rows(edges_df)) == [("new", "u1"), ("u2", "u3")]
    assert 0 < sum(row_counts) < 10
