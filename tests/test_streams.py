"""Each stream must match its batch result despite out-of-order input, restarts and a replayed micro-batch."""

import json
import random
import time
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

from starsift.jobs.collaborative import train_neighbourhood_model
from starsift.sources.versions import KeyedTable, Versions
from starsift.streaming import baskets, feeds, reviews, scoring, visits
from starsift.streaming.buckets import BucketedTable
from starsift.streaming.runner import Pace
from tests.support import odd_tables
from tests.support.faults import stopped_before
from tests.support.results import (
    STATEMENTS,
    assert_same_rows,
    collect_rows,
    run_sql,
    selected_queries,
)

# Query name -> (stream function, source parameter, streamed table, static tables).
STREAMS = {
    "stream_review_ingest": (feeds.follow_review_feed, "feed", "review_feed", []),
    "stream_feed_daily_quality": (feeds.follow_feed_quality, "feed", "review_feed", []),
    "stream_monthly_reviews": (
        reviews.follow_monthly_reviews,
        "reviews",
        "reviews",
        [],
    ),
    "stream_busy_businesses": (
        reviews.follow_busy_businesses,
        "reviews",
        "reviews",
        [],
    ),
    "stream_category_ratings": (
        reviews.follow_category_ratings,
        "reviews",
        "reviews",
        ["businesses"],
    ),
    "stream_top_words": (reviews.follow_top_words, "reviews", "reviews", ["stopwords"]),
    "stream_latest_ratings": (reviews.follow_latest_ratings, "reviews", "reviews", []),
    "stream_item_cf_scoring": (
        scoring.follow_requests,
        "pairs",
        "test_pairs",
        ["reviews"],
    ),
    "stream_covisit_edges": (visits.follow_user_graph, "visits", "visits", []),
    "stream_candidate_support": (
        visits.follow_set_support,
        "visits",
        "visits",
        ["candidate_sets"],
    ),
}


def write_stream_input(base_dir, table, parts):
    """Split a table's shuffled rows into three parts and write the given parts to the stream's input directory."""
    rows = odd_tables.build_tables()[table]
    random.Random(0).shuffle(rows)
    input_dir = base_dir / "arrivals.parquet"
    input_dir.mkdir(exist_ok=True)
    for part in parts:
        pq.write_table(
            odd_tables.to_arrow(table, rows[part::3]), input_dir / f"{part}.parquet"
        )
    return str(input_dir)


@pytest.fixture(scope="module")
def final_states(spark, odd_dir, tmp_path_factory, request):
    def run_with_replay(name, base_dir):
        stream_fn, source_param, table, static_tables = STREAMS[name]
        kwargs = {
            static_table: f"{odd_dir}/{static_table}.parquet"
            for static_table in static_tables
        }
        if stream_fn is visits.follow_user_graph:
            kwargs["min_common"] = 7
        if stream_fn is scoring.follow_requests:
            kwargs["model"] = str(base_dir / "model")
            train_neighbourhood_model(spark, **kwargs, kind="item_based")
        kwargs |= {
            source_param: write_stream_input(base_dir, table, [0, 1]),
            "output": str(base_dir / "output"),
            "pace": Pace(1),
        }
        stream_fn(spark, **kwargs)
        # Delete the second batch's commit file to force a replay, simulating a crash just before the commit.
        for commit_file in ("1", ".1.crc"):
            (base_dir / "output" / "checkpoint" / "commits" / commit_file).unlink()
        write_stream_input(base_dir, table, [2])
        return stream_fn(spark, **kwargs).toArrow()

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(5) as pool:
        # Lower the hot-key threshold so each user's candidate lookup skips some businesses and uses only the rest.
        patch.setattr(visits, "CROWD_VISITORS", 4)
        return {
            name: pool.submit(run_with_replay, name, tmp_path_factory.mktemp(name))
            for name in selected_queries(request)
        }


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_batch_result_after_restart_and_replay(
    final_states, odd_dir, name
):
    assert_same_rows(final_states[name].result(), run_sql(odd_dir, STATEMENTS[name])[1])


@pytest.mark.parametrize("overflowing", [False, True])
def test_crash_between_writes_of_a_batch_loses_no_data(
    spark, odd_dir, tmp_path, monkeypatch, overflowing
):
    if overflowing:
        monkeypatch.setattr(baskets, "STATE_BUSINESSES", 4)
    else:
        # Baskets that fit in the state store need no lookup of earlier visits.
        monkeypatch.delattr(BucketedTable, "lookup")
    args = (
        write_stream_input(tmp_path, "visits", range(3)),
        f"{odd_dir}/candidate_sets.parquet",
        str(tmp_path / "output"),
    )
    with stopped_before("table/changes", version=1):
        visits.follow_set_support(spark, *args, Pace(1))
    expected = run_sql(odd_dir, STATEMENTS["stream_candidate_support"])[1]
    assert_same_rows(visits.follow_set_support(spark, *args, Pace(1)), expected)
    assert (tmp_path / "output" / "overflow").exists() == overflowing


def test_invalid_text_feed_lines_are_quarantined_unchanged(spark, tmp_path):
    # Both the valid line and the malformed line are synthetic.
    valid_line = '{"review_id": "r", "user_id": "u", "business_id": "b", "stars": 4, "date": "2024-01-01"}'
    (tmp_path / "feed").write_text(f'{valid_line}\n {{"cut \n{valid_line}\n')
    stored_reviews = feeds.follow_review_feed(
        spark, str(tmp_path / "feed"), str(tmp_path / "output")
    )
    assert collect_rows(stored_reviews) == [("r", "u", "b", 4.0, None, "2024-01-01")]
    quarantine = Versions(spark, str(tmp_path / "output" / "quarantine")).read_all(
        "line string, status string"
    )
    assert collect_rows(quarantine) == [(' {"cut ', "malformed")]


def test_json_review_stream_processes_new_files_until_stopped(spark, tmp_path):
    input_dir = tmp_path / "arrivals"
    output = str(tmp_path / "output")
    input_dir.mkdir()
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            reviews.follow_latest_ratings,
            spark,
            str(input_dir),
            output,
            Pace(interval="0 seconds"),
        )
        while not spark.streams.active and not future.done():
            time.sleep(0.1)
        [query] = spark.streams.active
        try:
            for review_id, stars, date in [("newer", 5, "2022"), ("late", 1, "2020")]:
                review = {
                    "review_id": review_id,
                    "user_id": "u",
                    "business_id": "b",
                    "stars": stars,
                    "date": date,
                }
                (tmp_path / review_id).write_text(json.dumps(review))
                (input_dir / review_id).hardlink_to(tmp_path / review_id)
                query.processAllAvailable()
        finally:
            query.stop()
    assert collect_rows(future.result()) == [("u", "b", "newer", 5.0, "2022")]


def test_csv_visit_stream_processes_one_file_per_trigger(spark, tmp_path):
    input_dir = tmp_path / "arrivals"
    input_dir.mkdir()
    (input_dir / "first").write_text("user_id,business_id\n07,1\n07,2\n7,1\n")
    (input_dir / "second").write_text(
        "user_id,business_id\n7,2\nuser_id,business_id\n8,1\n8,1\n"
    )
    edges = visits.follow_user_graph(
        spark, 2, str(input_dir), str(tmp_path / "output"), Pace(1)
    )
    assert collect_rows(edges) == [("07", "7")]


def test_stream_fails_on_two_records_in_one_line(spark, tmp_path):
    (tmp_path / "reviews").write_text('{"business_id": "a"}{"business_id": "b"}\n')
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        reviews.follow_busy_businesses(
            spark, str(tmp_path / "reviews"), str(tmp_path / "output")
        )


def test_stored_support_table_includes_every_candidate_set(spark, tmp_path):
    (tmp_path / "visits").write_text("user_id,business_id\nu,a\n")
    (tmp_path / "sets").write_text(
        '{"set_id": 1, "business_ids": ["a"]}\n{"set_id": 2, "business_ids": ["b"]}\n'
    )
    visits.follow_set_support(
        spark, *(str(tmp_path / name) for name in ("visits", "sets", "output"))
    )
    support_table = KeyedTable(
        spark,
        str(tmp_path / "output" / "table"),
        "set_id bigint, support bigint",
        ["set_id"],
    )
    assert_same_rows(support_table.read(), [(1, 1), (2, 0)])


def test_support_is_counted_across_batches_when_user_state_overflows(spark, tmp_path):
    input_dir = tmp_path / "arrivals"
    business_ids = range(2, 3 * baskets.STATE_BUSINESSES)
    input_dir.mkdir()
    set_lines = (
        json.dumps({"set_id": n, "business_ids": ["0", "1", str(n)]})
        for n in business_ids
    )
    (tmp_path / "sets").write_text("\n".join(set_lines))
    for name, visited_ids in [
        ("first", [0]),
        ("second", business_ids),
        ("third", [0, 1, 2]),
    ]:
        (input_dir / name).write_text(
            "user_id,business_id\n" + "".join(f"u,{n}\n" for n in visited_ids)
        )
        supports = visits.follow_set_support(
            spark, str(input_dir), str(tmp_path / "sets"), str(tmp_path / "output")
        )
    assert collect_rows(supports.groupBy("support").count()) == [(1, len(business_ids))]


def test_sets_without_members_have_zero_support(spark, tmp_path):
    (tmp_path / "visits").write_text("user_id,business_id\nu,a\n")
    (tmp_path / "sets").write_text(
        '{"set_id": 1, "business_ids": [null]}\n{"set_id": 2}\n'
    )
    supports = visits.follow_set_support(
        spark, *(str(tmp_path / name) for name in ("visits", "sets", "output"))
    )
    assert_same_rows(supports, [(1, 0), (2, 0)])
