"""End-to-end tests of the CLI jobs, from input files to written output."""

import csv
import json
from ast import literal_eval
from urllib.parse import unquote

import pyarrow.parquet as pq
import pytest

from starsift import cli
from starsift.jobs import communities, ingest, itemsets
from starsift.sources.readers import read_visits
from starsift.sources.versions import Versions, replace_partitions
from tests.support import brute_force, odd_tables
from tests.support.faults import stopped_before
from tests.support.results import (
    STATEMENTS,
    assert_same_rows,
    read_part_files,
    collect_rows,
    run_sql,
)


@pytest.fixture(scope="module")
def files(tmp_path_factory):
    """Write the edge-case tables as JSON Lines, CSV and text files, and return their directory."""
    input_dir = tmp_path_factory.mktemp("files")
    tables = odd_tables.build_tables()
    for table in ("reviews", "businesses", "test_pairs"):
        records = odd_tables.to_arrow(table, tables[table]).to_pylist()
        (input_dir / table).write_text("\n".join(map(json.dumps, records)))
    for table in ("stopwords", "user_averages", "review_feed"):
        (input_dir / table).write_text(
            "".join(f"{row[-1]}\n" for row in tables[table]), encoding="utf-8"
        )
    return input_dir


@pytest.fixture
def run(spark):
    return lambda *args: cli.main([str(arg) for arg in args])


@pytest.fixture
def expected(odd_dir):
    return lambda query: run_sql(odd_dir, STATEMENTS[query])[1]


def read_json_rows(output_dir, *fields):
    records = [json.loads(line) for line in read_part_files(output_dir).splitlines()]
    assert records and all(tuple(record) == fields for record in records)
    return [tuple(record.values()) for record in records]


def test_every_job_has_a_command_with_help(capsys):
    for job in cli.JOBS:
        with pytest.raises(SystemExit, match="0"):
            cli.main([job.__name__.replace("_", "-"), "--help"])
        assert job.__doc__.split()[0] in capsys.readouterr().out


def test_summary_report(run, files, expected, tmp_path):
    run(
        "report-summary",
        files / "reviews",
        tmp_path / "out",
        files / "stopwords",
        2021,
        "--n-users",
        3,
    )
    [(n_reviews, n_reviews_in_year, n_users, users, words)] = expected(
        "review_summary_report"
    )
    top_users = [list(user.values()) for user in users[:3]]
    report = json.loads(read_part_files(tmp_path / "out"))
    assert report == {
        "A": n_reviews,
        "B": n_reviews_in_year,
        "C": n_users,
        "D": top_users,
        "E": words,
    }


def test_category_report(run, files, expected, tmp_path):
    run(
        "report-top-categories",
        files / "reviews",
        files / "businesses",
        tmp_path / "out",
        "--n-categories",
        4,
    )
    top_categories = [
        [category, stars]
        for _, category, stars in sorted(expected("top_categories_report"))[:4]
    ]
    assert json.loads(read_part_files(tmp_path / "out")) == {"result": top_categories}


@pytest.mark.parametrize("layout", ["default", "customized"])
def test_layout_report(run, files, expected, tmp_path, layout):
    run(
        "report-busy-businesses",
        files / "reviews",
        tmp_path / "out",
        "--layout",
        layout,
    )
    report = json.loads(read_part_files(tmp_path / "out"))
    partition_sizes = [row[1] for row in sorted(expected("partition_size_profile"))]
    assert_same_rows(report["result"], expected("busy_businesses_default_layout"))
    assert len(report["n_items"]) == report["n_partitions"] and sum(
        report["n_items"]
    ) == sum(partition_sizes)
    assert layout == "default" or report["n_items"] == partition_sizes


def test_customized_layout_copy_partitions_reviews_by_key(run, files, tmp_path):
    options = "--layout", "customized", "--n-partitions", 7, "--copy", tmp_path / "copy"
    run("report-busy-businesses", files / "reviews", tmp_path / "out", *options)
    partition_assignments = [
        (int(part_file.name.split("-")[1]), business)
        for part_file in (tmp_path / "copy").glob("part-*")
        for business in pq.read_table(part_file)["business_id"].to_pylist()
    ]
    businesses = [review[2] for review in odd_tables.build_tables()["reviews"]]
    assert_same_rows(
        partition_assignments,
        [((ord(b[0]) - ord(b[-1])) % 7 if b else 0, b) for b in businesses],
    )


def test_profile_recall_is_fraction_of_exact_top_matches_found(run, files, tmp_path):
    model_path = tmp_path / "model"
    metrics = ("n_profiles", "recall", "sim_share")
    run("train-content-model", files / "reviews", model_path, files / "stopwords")
    run(
        "find-similar-profiles",
        model_path,
        tmp_path / "four",
        "--exact",
        "--n-neighbours",
        4,
    )
    run(
        "measure-profile-recall",
        model_path,
        tmp_path / "four",
        tmp_path / "of_four",
        "--one-in",
        2,
    )
    ((_, recall, sim_share),) = read_json_rows(tmp_path / "of_four", *metrics)
    assert recall == 0.8 < sim_share < 1

    run(
        "recommend-from-profiles",
        model_path,
        files / "reviews",
        tmp_path / "five",
        "--n-trees",
        1,
    )
    user_options = "--reviews", files / "reviews", "--one-in", 1
    run(
        "measure-profile-recall",
        model_path,
        tmp_path / "five",
        tmp_path / "of_five",
        *user_options,
    )
    assert read_json_rows(tmp_path / "of_five", *metrics)[0][1:] == pytest.approx(
        (1, 1)
    )


@pytest.mark.parametrize(
    ("kind", "ids", "model_query", "query"),
    [
        ("item_based", ["b1", "b2"], "item_cf_train", "item_cf_predict"),
        ("user_based", ["u1", "u2"], "user_cf_train_exact", "user_cf_predict"),
    ],
)
def test_neighbourhood_model_and_predictions(
    run, files, expected, tmp_path, kind, ids, model_query, query
):
    model_path = tmp_path / "model"
    output_path = tmp_path / "out"
    run("train-neighbourhood-model", files / "reviews", model_path, kind)
    averages_option = "--averages", files / "user_averages"
    run(
        "predict-stars",
        files / "reviews",
        files / "test_pairs",
        model_path,
        output_path,
        kind,
        *averages_option,
    )
    assert_same_rows(read_json_rows(model_path, *ids, "sim"), expected(model_query))
    assert_same_rows(
        read_json_rows(output_path, "user_id", "business_id", "stars"), expected(query)
    )


def test_exact_similar_businesses(run, files, expected, tmp_path):
    run("find-similar-businesses", files / "reviews", tmp_path / "out", "--exact")
    pairs = [
        (b1, b2, sim) for b1, b2, _, _, sim in expected("similar_businesses_exact")
    ]
    assert_same_rows(read_json_rows(tmp_path / "out", "b1", "b2", "sim"), pairs)


def test_itemset_report_filters_baskets_by_size(run, tmp_path):
    (tmp_path / "visits").write_text(
        "user_id,business_id\n1,3\n1,28\n2,3\n2,28\n2,3\n3,9\n4,9\n"
    )
    run(
        "report-itemsets",
        "user",
        2,
        tmp_path / "visits",
        tmp_path / "out",
        "--more-than",
        1,
    )
    itemset_text = "('28'),('3')\n\n('28', '3')"
    assert (
        read_part_files(tmp_path / "out")
        == f"Candidates:\n{itemset_text}\n\nFrequent Itemsets:\n{itemset_text}"
    )


def test_graph_reports(run, tmp_path):
    visits_path = tmp_path / "visits"
    with visits_path.open("w", newline="") as file:
        edges = "ab ac bc cd de df ef xy".split()
        csv.writer(file).writerows(
            [
                ("user_id", "business_id"),
                *((user, edge) for edge in edges for user in edge),
            ]
        )
    run("report-cut-communities", 1, visits_path, tmp_path / "scores", tmp_path / "cut")
    run("report-modularity-communities", 1, visits_path, tmp_path / "optimised")
    scores = [
        literal_eval(line) for line in read_part_files(tmp_path / "scores").splitlines()
    ]
    assert [("".join(edge), score) for edge, score in scores][:3] == [
        ("cd", 9.0),
        ("ac", 4.0),
        ("bc", 4.0),
    ]
    expected_report = "'x', 'y'\n'a', 'b', 'c'\n'd', 'e', 'f'\n"
    assert (
        read_part_files(tmp_path / "cut")
        == read_part_files(tmp_path / "optimised")
        == expected_report
    )


def test_cutting_log_resumes_only_with_same_parameters(
    spark, run, odd_dir, expected, tmp_path
):
    paths = f"{odd_dir}/visits.parquet", tmp_path
    with stopped_before("/cuts", version=0):
        run("store-cutting-log", 7, *paths)
    with pytest.raises(ValueError, match="other parameters"):
        run("store-cutting-log", 6, *paths)
    run("store-cutting-log", 7, *paths)
    log, cuts, _ = brute_force.edge_cutting(
        [row[:2] for row in expected("covisit_graph_edges")]
    )
    assert_same_rows(Versions(spark, f"{tmp_path}/rounds").read(0), log)
    assert_same_rows(Versions(spark, f"{tmp_path}/cuts").read(0), cuts)


def test_writes_user_graph_and_rating_matrix(spark, run, odd_dir, expected, tmp_path):
    run("store-user-graph", 7, f"{odd_dir}/visits.parquet", tmp_path)
    run("export-rating-matrix", f"{odd_dir}/reviews.parquet", tmp_path)
    tables = {
        table_dir.name: spark.read.parquet(str(table_dir))
        for table_dir in tmp_path.iterdir()
    }
    assert_same_rows(tables["edges"], expected("covisit_graph_edges"))
    assert_same_rows(
        tables["vertices"], [row[:1] for row in expected("graph_adjacency")]
    )
    decoded_df = (
        tables["matrix"]
        .join(tables["users"], "user_idx")
        .join(tables["businesses"], "business_idx")
    )
    columns = "user_id", "business_id", "user_idx", "business_idx", "stars"
    assert_same_rows(decoded_df.select(*columns), expected("indexed_rating_matrix"))


def test_review_ingest_splits_valid_and_invalid_lines(
    spark, run, files, expected, tmp_path
):
    run(
        "ingest-reviews",
        files / "review_feed",
        tmp_path / "out",
        tmp_path / "quarantine",
    )
    lines = [row[-1] for row in odd_tables.build_tables()["review_feed"]]
    statuses = expected("review_json_ingest")
    valid = [
        (line_id + 1, *fields)
        for line_id, status, *fields in statuses
        if status == "ok"
    ]
    invalid = [
        (line_id + 1, lines[line_id], status)
        for line_id, status, *_ in statuses
        if status != "ok"
    ]
    assert_same_rows(spark.read.parquet(str(tmp_path / "out")), valid)
    assert_same_rows(spark.read.parquet(str(tmp_path / "quarantine")), invalid)


def test_review_upsert_recovers_from_interruption_and_is_idempotent(
    spark, run, odd_dir, expected, tmp_path
):
    table = str(tmp_path / "stored")
    quarantine = str(tmp_path / "quarantine")
    command = (
        "upsert-reviews",
        f"{odd_dir}/reviews.parquet",
        f"{odd_dir}/review_feed.parquet",
        table,
        quarantine,
    )
    with stopped_before("stored/changes", version=1):
        run(*command)
    for _ in range(2):
        run(*command)
        assert_same_rows(
            ingest.review_table(spark, table).read(),
            [row[:6] for row in expected("review_table_upsert")],
        )
    rejected = [row[:2] for row in expected("review_json_ingest") if row[1] != "ok"]
    assert_same_rows(
        ingest.quarantine_table(spark, quarantine).read().drop("line"), rejected
    )


def test_all_states_export_overwrites_previous_export(
    spark, run, files, expected, tmp_path
):
    (tmp_path / "old").write_text('{"business_id": "b1", "state": "gone"}')
    for businesses_path in (
        tmp_path / "old",
        files / "businesses",
        files / "businesses",
    ):
        run("export-all-states", files / "reviews", businesses_path, tmp_path / "out")
    partition_dirs = (tmp_path / "out").glob("state=*")
    rows_by_state = {
        unquote(path.name[6:]): collect_rows(
            read_visits(spark, str(path), multiline=True)
        )
        for path in partition_dirs
    }
    manifest = {
        state: n_rows for state, n_rows, *_ in expected("all_states_visits_export")
    }
    assert {state: len(rows) for state, rows in rows_by_state.items()} == manifest
    assert_same_rows(rows_by_state["NV"], expected("state_visits_export"))
    assert read_visits(spark, str(tmp_path / "out"), multiline=True).count() == sum(
        manifest.values()
    )


def test_export_refuses_to_overwrite_partitions_of_another_job(spark, tmp_path):
    (tmp_path / "state=NV").mkdir()
    with pytest.raises(ValueError, match="another job"):
        replace_partitions(spark, str(tmp_path), spark.range(1).write)


def test_ingested_visits_are_stored_or_quarantined(spark, tmp_path):
    (tmp_path / "lines").write_text("user_id,business_id\n1,2\n1;2\n\n07,2\n")
    ingest.ingest_visits(
        spark, *(str(tmp_path / name) for name in ("lines", "visits", "quarantine"))
    )
    assert_same_rows(pq.read_table(tmp_path / "visits"), [("1", "2"), ("07", "2")])
    assert_same_rows(
        pq.read_table(tmp_path / "quarantine"), [(3, "1;2", "bad"), (4, "", "bad")]
    )


def test_business_upsert_writes_catalog_table(spark, odd_dir, expected, tmp_path):
    table = str(tmp_path / "table")
    sources = (f"{odd_dir}/{name}.parquet" for name in ("businesses", "business_feed"))
    ingest.upsert_businesses(spark, *sources, table, str(tmp_path / "quarantine"))
    records = [row[:4] for row in expected("business_catalog_upsert")]
    assert_same_rows(ingest.catalog_table(spark, table).read(), records)


def test_state_itemsets_job_writes_visits_export_and_report(spark, tmp_path):
    visits = [(user, business) for user in "xyz" for business in "abc"] + [
        ("light", "a")
    ]
    (tmp_path / "reviews").write_text(
        "\n".join(json.dumps({"user_id": u, "business_id": b}) for u, b in visits)
    )
    states = {"a": "NV", "b": "NV", "c": "AZ"}
    (tmp_path / "businesses").write_text(
        "\n".join(json.dumps({"business_id": b, "state": states[b]}) for b in states)
    )
    paths = [
        str(tmp_path / name) for name in ("reviews", "businesses", "export", "out")
    ]
    itemsets.report_state_itemsets(spark, "NV", 1, 3, *paths)
    assert_same_rows(
        read_visits(spark, paths[2]), [visit for visit in visits if visit[1] != "c"]
    )
    assert read_part_files(tmp_path / "out").split()[-3:] == [
        "('a'),('b')",
        "('a',",
        "'b')",
    ]


def test_label_communities_are_written_one_per_line(spark, tmp_path):
    (tmp_path / "visits").write_text(
        "user_id,business_id\n" + "".join(f"{u},{u < 'd'}\n" for u in "abcdefg")
    )
    communities.report_label_communities(
        spark, 1, str(tmp_path / "visits"), str(tmp_path / "out")
    )
    assert read_part_files(tmp_path / "out") == "'a', 'b', 'c'\n'd', 'e', 'f', 'g'\n"
