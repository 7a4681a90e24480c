"""Tests for file readers, writers and versioned tables. The malformed lines are synthetic."""

import json

import pytest

from starsift.operators.feeds import parse_user_averages
from starsift.sources import models, readers, reports, schemas, writers
from starsift.sources.versions import KeyedTable, Versions
from tests.support.odd_tables import USERS
from tests.support.results import assert_same_rows, read_part_files, collect_rows

ITEMSETS_SCHEMA = "itemset array<string>, size int"


@pytest.fixture
def file_with(tmp_path):
    def write_input(text):
        (tmp_path / "input").write_text(text, encoding="utf-8", newline="")
        return str(tmp_path / "input")

    return write_input


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


def test_json_reader_ignores_extra_fields_and_fills_missing_with_null(spark, file_with):
    path = file_with('{"review_id": "r", "stars": 4, "useful": {"n": 1}}\n')
    assert collect_rows(readers.read_reviews(spark, path)) == [
        ("r", None, None, 4.0, None, None)
    ]


@pytest.mark.parametrize(
    "line",
    [
        '{"review_id": "cut", "text": "of',
        "not json",
        "{'review_id': 'r'}",
        "{}{}",
        "{} junk",
        "[{},{}]",
        "[]",
        "{}]",
    ],
)
def test_json_reader_fails_on_malformed_line(spark, file_with, line):
    reviews = readers.read_reviews(spark, file_with(f'{{"review_id": "r"}}\n{line}\n'))
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        reviews.where("review_id = 'r'").select("review_id").collect()


def test_review_columns_are_parsed_once(spark, file_with):
    stars = readers.read_review_columns(
        spark, file_with('{"review_id": "r", "stars": 4, "text": "long"}\n'), "stars"
    )
    file_with("a second scan of the input would fail on this line\n")
    assert collect_rows(stars) == [(4.0,)]


def test_csv_reader_drops_repeated_headers_and_keeps_ids_as_strings(spark, file_with):
    path = file_with("user_id,business_id\r\n07,1\r\nuser_id,business_id\r\n7, 2")
    assert collect_rows(readers.read_visits(spark, path)) == [("07", "1"), ("7", " 2")]


def test_csv_round_trip(spark, output):
    visits = [(user, "b") for user in [*USERS, None]] * 2
    writers.write_visits(spark.createDataFrame(visits, schemas.PAIRS), output)
    assert read_part_files(output).startswith("user_id,business_id\n")
    assert_same_rows(readers.read_visits(spark, output, multiline=True), visits)


def test_stopword_reader_trims_whitespace_and_preserves_case(spark, file_with):
    assert collect_rows(
        readers.read_stopwords(spark, file_with(" the\t\r\nAND\n"))
    ) == [("the",), ("AND",)]


def test_lines_are_numbered_across_file_splits_in_filename_order(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "200")
    lines = [f"line {number}" for number in range(1, 101)]
    (tmp_path / "a").write_text("\n".join(lines[:10]))
    (tmp_path / "b").write_text("\n".join(lines[10:]))
    assert_same_rows(
        readers.read_numbered_lines(session, str(tmp_path)), enumerate(lines, 1)
    )


def test_user_averages_round_trip_across_multiple_lines(spark, output):
    averages = [(user, 1 + i / 17) for i, user in enumerate(USERS)]
    writers.write_user_averages(
        spark.createDataFrame(averages, "user_id string, avg_stars double"), output, 10
    )
    assert len(read_part_files(output).splitlines()) > 1
    assert sorted(
        collect_rows(parse_user_averages(readers.read_numbered_lines(spark, output)))
    ) == sorted(averages)


def test_similarity_reader_accepts_pairs_in_either_order(spark, file_with):
    records = [
        {"b1": a, "b2": b, "sim": sim}
        for a, b, sim in [("b", "a", 0.5), ("a", "b", 0.5), ("d", "c", 1)]
    ]
    path = file_with("\n".join(map(json.dumps, records)))
    assert_same_rows(
        models.read_similarities(spark, path, "item_based"),
        [("a", "b", 0.5), ("c", "d", 1.0)],
    )
    with pytest.raises(Exception, match="without u1 and u2"):
        models.read_similarities(spark, path, "user_based").collect()


def test_content_model_round_trip(spark, output):
    profiles = [("business", "same", [2, 0]), ("user", "same", [1, 1])]
    models.write_content_model(
        spark.createDataFrame(profiles, ["kind", "id", "features"]), output
    )
    assert (
        read_part_files(output)
        == '{"business":"same","features":[2,0]}\n{"user":"same","features":[1,1]}\n'
    )
    assert_same_rows(models.read_content_model(spark, output), profiles)


@pytest.mark.parametrize(
    ("candidates", "frequent", "expected"),
    [
        (
            [["3"], ["28"], ["1"], ["28", "3"], ["1", "3"]],
            [["3"], ["28"], ["28", "3"]],
            "Candidates:\n('1'),('28'),('3')\n\n('1', '3'),('28', '3')\n\n"
            "Frequent Itemsets:\n('28'),('3')\n\n('28', '3')",
        ),
        ([["1"]], [], "Candidates:\n('1')\n\nFrequent Itemsets:\n"),
        ([], [], "Candidates:\n\n\nFrequent Itemsets:\n"),
    ],
    ids=["both sections", "nothing frequent", "nothing at all"],
)
def test_itemset_report_is_complete_across_part_files(
    unmerged_spark, output, candidates, frequent, expected
):
    section_rows = (
        [(itemset, len(itemset)) for itemset in section]
        for section in (candidates, frequent)
    )
    section_dfs = (
        unmerged_spark.createDataFrame(rows, ITEMSETS_SCHEMA) for rows in section_rows
    )
    reports.write_itemset_report(*section_dfs, output)
    assert read_part_files(output) == expected


@pytest.mark.parametrize(
    "counts", [[], [[user, 51] for user in sorted(USERS)]], ids=["none", "many"]
)
def test_layout_report_is_one_json_object_across_part_files(
    unmerged_spark, output, counts
):
    review_counts = unmerged_spark.createDataFrame(
        counts, "business_id string, n_reviews bigint"
    )
    reports.write_layout_report(review_counts, [3, 0], output)
    assert json.loads(read_part_files(output)) == {
        "n_partitions": 2,
        "n_items": [3, 0],
        "result": counts,
    }


def test_betweenness_report_is_sorted_and_avoids_scientific_notation(
    unmerged_spark, output
):
    scores = [
        ("b", "c", 4.0),
        ("a", "d", 4.0),
        ("x", "y", 25e6),
        ("a", "b", 12345678.25),
    ]
    reports.write_betweenness_report(
        unmerged_spark.createDataFrame(scores, ["src", "dst", "betweenness"]), output
    )
    expected = [
        "('x', 'y'), 25000000.0",
        "('a', 'b'), 12345678.25",
        "('a', 'd'), 4.0",
        "('b', 'c'), 4.0",
    ]
    assert read_part_files(output).splitlines() == expected


def test_writer_does_not_overwrite_existing_output(spark, tmp_path):
    (tmp_path / "precious").write_text("keep")
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        writers.write_json_lines(spark.range(1), str(tmp_path))
    assert (tmp_path / "precious").read_text() == "keep"


def test_uncommitted_version_is_ignored_and_committed_version_is_immutable(
    spark, tmp_path
):
    store = Versions(spark, str(tmp_path))
    with pytest.raises(Exception, match="half way"):
        store.write(
            0,
            spark.range(9).selectExpr("IF(id = 8, raise_error('half way'), id) AS id"),
        )
    assert store.latest() == -1
    assert (
        store.write(0, spark.range(2)).count()
        == store.write(0, spark.range(5)).count()
        == 2
    )


def test_keyed_table_upserts_and_deletes_match_reference_dict_across_snapshots(
    spark, tmp_path
):
    table = KeyedTable(
        spark, str(tmp_path), "key string, value int", ["key"], snapshot_every=3
    )
    assert collect_rows(table.read()) == []
    expected_states = [{}]
    for changes in [
        {"a": 1, None: 2},
        {"a": 3, "b": 4},
        {"a": None, None: 5},
        {"c": 6},
        {"a": 7, "b": None},
        {},
    ]:
        table.merge(
            spark.createDataFrame(changes.items(), table.schema),
            delete_where="value IS NULL",
        )
        expected_states.append(
            {
                key: value
                for key, value in (expected_states[-1] | changes).items()
                if value is not None
            }
        )
    table.merge(spark.createDataFrame([("replayed", 0)], table.schema), version=2)
    assert_same_rows(table.read(), expected_states[-1].items())
    for version, state in enumerate(expected_states):
        assert_same_rows(table.read(before=version), state.items())


def test_duplicate_key_in_nested_value_invalidates_only_that_entry(spark):
    line = r'{"e":1,"f":{"k":1,"k":2},"g":3e0,"h":"4","\"":5}'
    averages = parse_user_averages(
        spark.createDataFrame([(1, line)], schemas.NUMBERED_LINES)
    )
    assert_same_rows(averages, [("e", 1.0), ("g", 3.0), ('"', 5.0)])
