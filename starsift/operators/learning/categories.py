"""Predict business categories from the terms in their reviews.

Each term votes for the tags that are overrepresented among the businesses that have it. Businesses are hashed
into folds by id and scored with out-of-fold votes. This prevents label leakage, so the predictions can validate
existing categories as well as fill in missing ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
)

from starsift.functions.categories import distinct_tags
from starsift.operators.ranking import (
    join_top_entries,
    with_row_numbers,
    top_k_per_group,
)
from starsift.operators.skew import HotKeys, partitions_for_rows, skew_join
from starsift.workspace import (
    get_cached_row_count,
    materialize,
    materialize_with_metrics,
)

N_FOLDS = 10
# Pseudo-count added to a term's business count, which shrinks its tag frequencies towards zero.
SHRINKAGE = 10
# Maximum number of tags a term can vote for.
TAGS_PER_TERM = 10
# Approximate maximum number of (business, term) pairs per task when counting tags or votes.
TERMS_PER_TASK = 500_000

# Votes are stored as fixed-point integers so that sums do not depend on aggregation order.
_FIXED_POINT_SCALE = 1_000_000


def predict_categories(profiles: DataFrame, businesses: DataFrame, k: int) -> DataFrame:
    """Return ``(business_id, rank, category)``: the top ``k`` tags for each business in ``(business_id, term)``.

    Training examples are businesses with at least one term and one tag. If too few tags receive votes, the most
    frequent tags among the other examples are the fallback, so a business gets fewer than ``k`` only if those run out.
    """
    fold_expr = f"int(pmod(xxhash64(business_id), {N_FOLDS})) AS fold"
    labels = businesses.select("business_id", distinct_tags("categories").alias("tags"))
    terms = profiles.groupBy("business_id").agg(collect_list("term").alias("terms"))
    documents = terms.join(labels, "business_id", "left").selectExpr(
        "business_id",
        "monotonically_increasing_id() AS number",
        fold_expr,
        "terms",
        "coalesce(tags, array()) AS tags",
    )
    documents, n_terms = materialize_with_metrics(documents, "sum(size(terms))")
    examples = documents.where("size(tags) > 0")
    n_tasks = partitions_for_rows(documents, n_terms, TERMS_PER_TASK)
    tag_counts = _count_out_of_fold(
        examples.select("fold", explode("tags").alias("category")), "of_tag", "category"
    )
    tag_counts = with_row_numbers(tag_counts, ["category"], "tag")

    top_tags = _aggregate_votes(
        documents,
        _compute_term_votes(examples, tag_counts, n_tasks),
        get_cached_row_count(tag_counts),
        n_tasks,
        k,
    )
    decoded = HotKeys.from_counts(tag_counts, "tag", "n").join(
        top_tags, tag_counts.select("tag", "category"), "tag"
    )
    predictions = decoded.join(documents, "number").selectExpr(
        "business_id", "category", "votes", "0 AS n_others"
    )
    candidates = predictions.unionByName(
        _most_common_tags(documents, tag_counts, k)
    ).groupBy("business_id", "category")
    candidates = candidates.agg(
        *(F.max(name).alias(name) for name in ("votes", "n_others"))
    )
    sort_order = [desc("votes"), expr("IF(votes > 0, 0, -n_others)"), "category"]
    return top_k_per_group(candidates, ["business_id"], sort_order, k).select(
        "business_id", "rank", "category"
    )


def _count_out_of_fold(df: DataFrame, output_col: str, *keys: str) -> DataFrame:
    """Return each key's total row count as ``n`` and its out-of-fold counts as the array ``output_col``."""
    out_of_fold_counts = array(
        *(count_if(col("fold") != fold) for fold in range(N_FOLDS))
    )
    return df.groupBy(*keys).agg(
        count("*").alias("n"), out_of_fold_counts.alias(output_col)
    )


def _compute_term_votes(
    examples: DataFrame, tag_counts: DataFrame, n_tasks: int
) -> DataFrame:
    """Return ``(voter, votes)``, where ``voter`` is a ``(term, fold)`` key and votes come from out-of-fold counts.

    Each element of ``votes`` is packed into one integer as ``vote * n_tags + tag``.
    """

    def count_term_tag_pairs(df: DataFrame) -> DataFrame:
        return _count_out_of_fold(
            df.withColumn("category", explode("tags")), "of_pair", "term", "category"
        )

    term_rows = examples.select(explode("terms").alias("term"), "fold", "tags")
    term_counts, max_count = materialize_with_metrics(
        _count_out_of_fold(term_rows, "of_term", "term"), "max(n)"
    )
    pairs = HotKeys.from_counts(term_counts, "term", "n", max_count).aggregate(
        term_rows, "term", n_tasks, count_term_tag_pairs
    )
    pairs = materialize(pairs.where("n > 1").drop("n"))
    counts = HotKeys(pairs, "category").join(
        skew_join(pairs, term_counts.drop("n"), "term"),
        tag_counts.drop("n"),
        "category",
    )
    counts = counts.withColumn(
        "of_all", _count_out_of_fold(examples, "of_all").select("of_all").scalar()
    )
    fold_counts = counts.selectExpr("*", "posexplode(of_pair) AS (fold, n)").where(
        "n > 1"
    )
    # Discount the observed count by one, since a single business can have any tag by chance.
    excess_expr = "n - 1 - try_divide(of_term[fold] * of_tag[fold], of_all[fold])"
    vote_expr = f"bigint({_FIXED_POINT_SCALE} * ({excess_expr}) / (of_term[fold] + {SHRINKAGE})) AS vote"
    votes = fold_counts.selectExpr("term", "fold", "tag", vote_expr).where("vote > 0")
    top_votes = top_k_per_group(
        votes, ["term", "fold"], [desc("vote"), "tag"], TAGS_PER_TERM
    ).groupBy("term", "fold")
    packed_votes = top_votes.agg(
        expr(f"collect_list(vote * {get_cached_row_count(tag_counts)} + tag) AS votes")
    )
    return materialize(packed_votes.selectExpr("struct(term, fold) AS voter", "votes"))


def _aggregate_votes(
    documents: DataFrame, votes: DataFrame, n_tags: int, n_tasks: int, k: int
) -> DataFrame:
    """Return ``(number, tag, votes)`` for each business's top ``k`` tags. A term's votes are shuffled as one row."""
    term_keys = documents.withColumn("term", explode("terms")).selectExpr(
        "number", "struct(term, fold) AS voter"
    )
    joined = (
        HotKeys(term_keys, "voter", get_cached_row_count(documents))
        .join(term_keys, votes, "voter")
        .drop("voter")
    )
    exploded = joined.repartition(n_tasks, "number").selectExpr(
        "number", "explode(votes) AS vote"
    )
    exploded = exploded.selectExpr(
        "number", f"vote % {n_tags} AS tag", f"vote DIV {n_tags} AS amount"
    )
    totals = exploded.groupBy("number", "tag").agg(F.sum("amount").alias("votes"))
    return top_k_per_group(totals, ["number"], [desc("votes"), "tag"], k).drop("rank")


def _most_common_tags(documents: DataFrame, tag_counts: DataFrame, k: int) -> DataFrame:
    """Return fallback tags per business, with counts, covering the ``k`` most frequent among the other examples."""
    lookups = documents.selectExpr(
        "business_id", "tags", "0 AS list", f"size(tags) + {k} AS depth"
    )
    top_tags = join_top_entries(
        lookups,
        tag_counts.selectExpr("0 AS list", "category", "n"),
        "list",
        [desc("n"), "category"],
    )
    n_others_expr = "n - int(array_contains(tags, category)) AS n_others"
    return top_tags.selectExpr(
        "business_id", "category", "0 AS votes", n_others_expr
    ).where("n_others > 0")
