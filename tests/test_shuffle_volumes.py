"""Shuffle volume stays small relative to each job's input. All ids and texts are synthetic."""

import json
import math
from pathlib import Path

import pytest
from pyspark.sql.functions import col, expr, lit

from starsift.jobs.collaborative import (
    item_model_tables,
    refresh_item_model,
    store_item_model,
)
from starsift.operators.baskets.sequences import first_review_days, frequent_sequences
from starsift.operators.graph import louvain
from starsift.operators.graph.model import Graph
from starsift.operators.learning.categories import predict_categories
from starsift.operators.learning.factors import fit_factors
from starsift.operators.recommend.correlation import fit_item_model, fit_user_model
from starsift.operators.recommend.evaluation import (
    evaluate_neighbourhood_models,
    evaluate_top_k_hits,
)
from starsift.operators.recommend.neighbour_descent import (
    DescentConfig,
    match_within_catalog,
)
from starsift.operators.recommend.prediction import (
    predict_user_based,
    predict_with_fallbacks,
)
from starsift.operators.recommend.ratings import rating_matrix
from starsift.operators.recommend.top_lists import recommend_user_based
from starsift.operators.sets.minhash import recall_by_hash_count
from starsift.operators.sets.neighbours import nearest_sets
from starsift.operators.sets.overlap import (
    OverlapThreshold,
    changed_pairs,
    to_memberships,
    overlapping_pairs,
)
from starsift.workspace import materialize
from tests.support.results import assert_same_rows, collect_rows
from tests.support.shuffles import force_evaluation, generate_reviews, traffic


@pytest.fixture(scope="module")
def reviews(spark):
    return generate_reviews(spark, n_users=400, n_businesses=800, per_user=20)


@pytest.fixture(scope="module")
def texts(spark, reviews):
    word_expr = (
        "translate(string(pmod(hash(review_id, i), 900)), '0123456789', 'abcdefghij')"
    )
    text_col = expr(f"array_join(transform(sequence(1, 30), i -> {word_expr}), ' ')")
    return materialize(reviews.withColumn("text", text_col)), materialize(
        spark.sql("SELECT 'a' AS word")
    )


def test_neighbour_search_cleans_up_shuffle_files_and_preserves_session_conf(spark):
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files():
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).rglob("shuffle_*.data")
        }

    catalog = spark.range(60).selectExpr(
        "string(id) AS id", "sequence(id, id + 9) AS terms"
    )
    files_before = list_shuffle_files()
    conf_before = spark.conf.getAll
    result = match_within_catalog(catalog, 1, DescentConfig(n_trees=1, min_gain=1))
    assert {row[3] for row in collect_rows(result.matches)} == {0.9}
    assert (
        list_shuffle_files() <= files_before
        and spark.conf.getAll == conf_before
        and result.matches.sparkSession is spark
    )


def test_category_votes_are_shuffled_as_one_row_per_term_and_business(unmerged_spark):
    categories_expr = "concat_ws(',', transform(sequence(0, 9), i -> string(id % 4 * 10 + i))) AS categories"
    businesses = unmerged_spark.range(400).selectExpr(
        "string(id) AS business_id", categories_expr, "id % 4 AS kind"
    )
    terms = businesses.selectExpr(
        "business_id", "explode(sequence(kind * 20, kind * 20 + 19)) AS term"
    )
    with traffic(unmerged_spark) as metrics:
        predictions = collect_rows(predict_categories(terms, businesses, 1))
    assert_same_rows(predictions, [(str(n), 1, str(n % 4 * 10)) for n in range(400)])
    n_votes = 400 * 20 * 10
    assert metrics.rows < n_votes


def test_candidate_pairs_are_shuffled_once_with_encoded_ids(spark, reviews):
    n_matches = 400 * math.comb(20, 2)
    with traffic(spark) as metrics:
        force_evaluation(
            overlapping_pairs(
                to_memberships(reviews, "business_id", "user_id"),
                OverlapThreshold(min_common=3),
            )
        )
    assert metrics.bytes < 50 * n_matches


def test_sequence_mining_shuffles_encoded_ids(spark, reviews):
    first_reviews = materialize(first_review_days(reviews))
    with traffic(spark) as metrics:
        force_evaluation(frequent_sequences(first_reviews, 2, max_size=3))
    assert metrics.bytes < 3e6


def test_fallback_prediction_joins_neighbours_on_encoded_ids(unmerged_spark, reviews):
    reviews = materialize(reviews, session=unmerged_spark)
    models = [
        make_ring_model(reviews, side, n_partners=10)
        for side in ("business_id", "user_id")
    ]
    with traffic(unmerged_spark) as metrics:
        force_evaluation(
            predict_with_fallbacks(
                reviews.select("user_id", "business_id"), reviews, *models
            )
        )
    assert metrics.bytes < 25e6


def make_ring_model(reviews, side, n_partners):
    """Build a similarity model that pairs each id with the next `n_partners` ids in sort order."""
    next_ids_expr = f"collect_list({side}) OVER (ORDER BY {side} ROWS BETWEEN 1 FOLLOWING AND {n_partners} FOLLOWING) AS later"
    ids = reviews.select(side).distinct().selectExpr(f"{side} AS id1", next_ids_expr)
    return materialize(ids.selectExpr("id1", "explode(later) AS id2", "0.5D AS sim"))


def test_louvain_does_not_broadcast_on_large_graph(spark):
    graph = Graph(spark.range(2_500).selectExpr("2 * id AS src", "2 * id + 1 AS dst"))
    with traffic(spark) as metrics:
        communities = louvain.louvain(graph, min_gain=5)
    assert communities.count() == 5_000 and communities.sparkSession is spark
    assert metrics.broadcasts == 0


def test_factorization_shuffles_ratings_instead_of_normal_equations(spark, reviews):
    with traffic(spark) as metrics:
        fit_factors(reviews, iterations=2)
    assert metrics.bytes < 3e6


def test_top_k_evaluation_shuffles_encoded_ids(spark, reviews):
    with traffic(spark) as metrics:
        force_evaluation(evaluate_top_k_hits(reviews, 2023, k=5))
    assert metrics.bytes < 6e6


def test_user_based_recommendation_shuffles_encoded_ids(spark, reviews):
    model = make_ring_model(reviews, "user_id", n_partners=5)
    with traffic(spark) as metrics:
        force_evaluation(recommend_user_based(reviews, model))
    assert metrics.bytes < 4e6


def test_prediction_error_evaluation_shuffles_encoded_ids(unmerged_spark, reviews):
    reviews = materialize(reviews, session=unmerged_spark)
    with traffic(unmerged_spark) as metrics:
        force_evaluation(evaluate_neighbourhood_models(reviews, 2023))
    assert metrics.bytes < 10e6


def test_nearest_set_ranking_shuffles_encoded_ids(spark, reviews):
    with traffic(spark) as metrics:
        force_evaluation(
            nearest_sets(
                reviews.selectExpr("business_id AS id", "user_id AS member"), k=10
            )
        )
    assert metrics.bytes < 4e6


def test_minhash_recall_shuffles_encoded_ids(spark, reviews):
    sets = reviews.selectExpr("business_id AS id", "user_id AS member")
    with traffic(spark) as metrics:
        force_evaluation(
            recall_by_hash_count(sets, OverlapThreshold(min_jaccard=0.05), [50])
        )
    assert metrics.bytes < 8e6


def test_changed_pairs_shuffles_encoded_ids(spark, reviews):
    sets = reviews.selectExpr("business_id AS id", "user_id AS member")
    with traffic(spark) as metrics:
        force_evaluation(
            changed_pairs(sets, materialize(sets.select("id").distinct()), min_common=3)
        )
    assert metrics.bytes < 6e6


def test_ids_are_decoded_last_when_one_shared_member_meets_threshold(spark, reviews):
    with traffic(spark) as metrics:
        force_evaluation(
            overlapping_pairs(
                to_memberships(reviews, "business_id", "user_id"),
                OverlapThreshold(min_jaccard=0.05),
            )
        )
    assert metrics.bytes < 6e6


def test_user_correlation_shuffles_encoded_ids(spark, reviews):
    with traffic(spark) as metrics:
        force_evaluation(fit_user_model(reviews))
    assert metrics.bytes < 4e6


def test_small_incremental_refresh_avoids_shuffling_most_stored_ratings(
    unmerged_spark, reviews, tmp_path
):
    reviews_path = str(tmp_path / "reviews.parquet")
    feed_path = tmp_path / "feed.json"
    store_path = str(tmp_path / "store")
    reviews.write.parquet(reviews_path)
    business_id = min(
        collect_rows(store_item_model(unmerged_spark, reviews_path, store_path))
    )[0]
    inverted_reviews = reviews.where(col("business_id") == business_id).withColumn(
        "stars", 6 - col("stars")
    )
    feed_path.write_text(
        "".join(json.dumps(row.asDict()) + "\n" for row in inverted_reviews.collect())
    )
    with traffic(unmerged_spark) as metrics:
        changes = collect_rows(
            refresh_item_model(unmerged_spark, str(feed_path), store_path)
        )
    assert changes and metrics.rows < 8_000
    ratings, model = item_model_tables(unmerged_spark, store_path)
    assert_same_rows(model.read(), collect_rows(fit_item_model(ratings.read())))


def test_user_based_prediction_joins_neighbours_on_encoded_ids(unmerged_spark, reviews):
    reviews = materialize(reviews, session=unmerged_spark)
    model = make_ring_model(reviews, "user_id", n_partners=10)
    requests = reviews.where("date > '2023'")
    with traffic(unmerged_spark) as metrics:
        predictions = collect_rows(
            predict_user_based(
                requests.select("user_id", "business_id"), reviews, model
            )
        )
    assert predictions and metrics.bytes < 8e6


def test_both_pair_ids_are_decoded_in_one_shuffle(unmerged_spark):
    sets = unmerged_spark.range(300).selectExpr("string(id) AS id", "0 AS member")
    n_pairs = math.comb(300, 2)
    with traffic(unmerged_spark) as metrics:
        pairs = collect_rows(
            overlapping_pairs(sets, OverlapThreshold(min_jaccard=0.05))
        )
    assert (
        len({(id1, id2) for id1, id2, *_ in pairs if id1 < id2})
        == len(pairs)
        == n_pairs
    )
    assert metrics.rows < 2.2 * n_pairs


def test_matches_are_shuffled_without_set_sizes(spark):
    shared_members = (
        spark.range(20_000)
        .selectExpr("pmod(hash(id), 2000) AS id", "id DIV 200 AS member")
        .distinct()
    )
    unique_members = spark.range(2_000).selectExpr(
        "int(id)", "explode(sequence(0, pmod(hash(id), 20))) AS n"
    )
    sets = materialize(
        shared_members.union(unique_members.selectExpr("id", "-1 - 20 * id - n"))
    )
    with traffic(spark) as metrics:
        force_evaluation(overlapping_pairs(sets, OverlapThreshold(min_jaccard=0.05)))
    n_matches = 100 * math.comb(200, 2)
    assert metrics.bytes < 9 * n_matches


def test_ratings_are_shuffled_by_user_once(unmerged_spark):
    ratings = unmerged_spark.range(20_000).selectExpr(
        "id % 100 AS user_id", "id AS business_id", "3D AS stars"
    )
    with traffic(unmerged_spark) as metrics:
        force_evaluation(fit_user_model(ratings))
    # The other two shuffles come from counting raters per business and joining those counts.
    assert metrics.rows < 3.2 * 20_000


def test_rating_deduplication_shuffles_only_pairs_with_multiple_reviews(spark, reviews):
    newer_reviews = reviews.where("user_id < '04'").withColumns(
        {"date": lit("2024-01-01"), "stars": lit(2.5)}
    )
    with traffic(spark) as metrics:
        ratings = collect_rows(
            rating_matrix(reviews.union(newer_reviews).union(newer_reviews))
        )
    expected = reviews.selectExpr(
        "user_id", "business_id", "IF(user_id < '04', 2.5D, stars)"
    )
    assert_same_rows(ratings, collect_rows(expected))
    assert not newer_reviews.isEmpty() and metrics.bytes < 50 * 8_000
