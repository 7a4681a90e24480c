"""Two-pass mining (Savasere, Omiecinski and Navathe, 1995).

A set that is frequent overall is frequent in at least one chunk of the baskets, at the support scaled
down to that chunk. A chunk is a label here, not a task: each is mined by the whole cluster.
"""

from __future__ import annotations

from collections import defaultdict
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count_distinct, expr, pmod

from starsift.operators.baskets.containment import with_support
from starsift.operators.baskets.itemsets import frequent_itemsets
from starsift.workspace import materialize, ensure_materialized


def mine_chunk_candidates(
    baskets: DataFrame,
    min_support: int,
    n_chunks: int,
    chunk_key: Column | None = None,
    max_size: int | None = None,
) -> DataFrame:
    """Return ``(itemset, size, n_chunks)`` for the sets of text items that are frequent in some chunk.

    A basket belongs to chunk ``chunk_key`` modulo ``n_chunks``; the default key is a hash of the basket id.
    """
    key = F.hash("basket") if chunk_key is None else chunk_key
    chunked = ensure_materialized(baskets).withColumn("chunk", pmod(key, n_chunks))
    sizes = dict(chunked.groupBy("chunk").agg(count_distinct("basket")).collect())
    total = sum(sizes.values())
    chunks_by_support = defaultdict(list)
    for chunk, n_baskets in sizes.items():
        chunks_by_support[(min_support * n_baskets + total - 1) // total].append(chunk)

    # With its chunk in every item's name, chunks that have the same threshold are mined in one run.
    tagged = chunked.withColumn("item", concat_ws(":", "chunk", "item"))
    runs = [
        frequent_itemsets(
            tagged.where(col("chunk").isin(chunks)).drop("chunk"), support, max_size
        )
        for support, chunks in (chunks_by_support or {min_support: []}).items()
    ]
    untagged = expr("transform(itemset, item -> substring(item, instr(item, ':') + 1))")
    found = reduce(DataFrame.union, runs).withColumn("itemset", untagged)
    return found.groupBy("itemset", "size").agg(expr("int(count(*)) AS n_chunks"))


def two_pass_itemsets(
    baskets: DataFrame, min_support: int, n_chunks: int = 1, max_size: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return the candidates and the frequent ``(itemset, size, support)``. With one chunk they are the same."""
    if n_chunks == 1:
        frequent = materialize(frequent_itemsets(baskets, min_support, max_size))
        return frequent, frequent
    if not 1 < n_chunks < min_support:
        raise ValueError(
            "n_chunks must be below the support, or every subset of every basket is a candidate"
        )
    baskets = ensure_materialized(baskets)
    candidates = materialize(
        mine_chunk_candidates(baskets, min_support, n_chunks, max_size=max_size)
    )
    counted = with_support(candidates.select("itemset", "size"), baskets)
    return candidates, materialize(counted.where(col("support") >= min_support))
