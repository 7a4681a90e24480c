"""Test that Spark's physical plans keep the properties needed to scale to large data."""

import re
from functools import partial

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame

from starsift.operators.bloom import apply_bloom_filter
from starsift.operators.graph.communities import label_propagation
from starsift.operators.graph.pagerank import pagerank
from starsift.operators.reviews import visits_in_state
from starsift.sources.dataset import Dataset
from tests.support.graphs import make_graph, tree
from tests.support.results import QUERIES


@pytest.fixture
def plans_of(spark, odd_dir, monkeypatch, capsys):
    """Return a function that captures the physical plans of a query's result and its intermediate writes."""
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, path):
        writer._df.explain("formatted")
        original_write(writer, path)

    def capture_plans(query):
        monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
        query(spark, odd_dir).explain("formatted")
        return capsys.readouterr().out

    return capture_plans


@pytest.mark.parametrize(
    "name",
    [
        "top_categories_report",
        "indexed_rating_matrix",
        "similar_business_neighbours",
        "hybrid_rating_predict",
    ],
)
def test_rating_queries_avoid_python_udfs_use_equi_joins_and_prune_text_column(
    plans_of, name
):
    plans = plans_of(QUERIES[name])
    assert "reviews.parquet" in plans
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|InArrow|InPandas", plans
    )
    assert not re.search(
        r"windowspecdefinition\([^,]* (ASC|DESC) NULLS", plans
    ), "a window without partitions"
    assert not re.search(r"ReadSchema: struct<[^>]*\btext:", plans)


def test_top_k_applies_partial_limit_before_shuffle(plans_of):
    assert re.search(
        r"row_number\(\), 10, Partial", plans_of(QUERIES["top_reviewers_per_state"])
    )


def test_state_filter_is_pushed_down_and_reviews_are_scanned_once(
    plans_of, any_limits, monkeypatch
):
    def query(spark, data_dir):
        dataset = Dataset(spark, data_dir)
        return visits_in_state(dataset.reviews, dataset.businesses, "NV")

    sampled_files = []
    original_sample = DataFrame.sample
    monkeypatch.setattr(
        DataFrame,
        "sample",
        lambda df, *a, **k: sampled_files.extend(df.inputFiles())
        or original_sample(df, *a, **k),
    )
    plans = plans_of(query)
    assert re.search(r"PushedFilters: .*EqualTo\(state,NV\)", plans)
    assert plans.count("reviews.parquet") == 1 and not any(
        "reviews.parquet" in file for file in sampled_files
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(unmerged_spark):
    df = unmerged_spark.range(200_000).selectExpr(
        "string(id) AS key", "id % 20 = 0 AS is_wanted"
    )
    filtered_df = apply_bloom_filter(df, df.where("is_wanted").select("key"), "key")
    counts = dict(filtered_df.groupBy("is_wanted").count().collect())
    assert counts[True] == 10_000 and counts[False] < 0.015 * 190_000


@pytest.mark.parametrize(
    "algorithm",
    [label_propagation, partial(pagerank, max_error=0.5)],
    ids=["labels", "pagerank"],
)
def test_iterative_joins_do_not_shuffle_bucketed_edges(
    unmerged_spark, any_limits, monkeypatch, algorithm
):
    monkeypatch.setattr("starsift.operators.repeated_join.BUCKETED_ROWS", 1)
    graph = make_graph(unmerged_spark, tree(40, 0, n_extra=40))
    plans = []
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer, path):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    algorithm(graph)
    # The edges are the left side of each join, so any operator between the join and the bucketed scan applies to them.
    edge_subplans = re.findall(
        r"SortMergeJoin((?:(?!SortMergeJoin).)*?)Bucketed: true",
        "".join(plans),
        re.DOTALL,
    )
    assert len(edge_subplans) >= 4 and not any(
        "Exchange" in subplan for subplan in edge_subplans
    )
    assert not unmerged_spark.catalog.listTables()
