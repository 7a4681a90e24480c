"""Approximate nearest neighbour search over profiles, with cost roughly linear in the number of profiles.

*Seeds* (initial candidates) come from an LSH forest (Bawa et al., 2005). Each tree sorts the profiles by a sequence
of MinHash values of their terms and splits the result into blocks. Oversized buckets are therefore subdivided by
further MinHash values, which keeps similar profiles together at any catalogue size.

*NN-Descent* then refines the neighbour lists (Dong et al., 2011): a neighbour's neighbours are likely good matches.
Each iteration compares a profile with the neighbourhoods of its matches, if the match is new or its neighbourhood
changed, until the gain falls below a threshold. All sampling is hash-based, so results are deterministic.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, lit, xxhash64

from starsift.operators.ranking import with_running_totals, top_k_per_group
from starsift.operators.recommend.packing import terms_of, with_packed_terms
from starsift.operators.recommend.profile_tiles import (
    Found,
    TileSearch,
    best_per_profile,
)
from starsift.operators.skew import ENTRY_BYTES, lookup_join, skew_join
from starsift.session import clone_session
from starsift.workspace import (
    get_cached_row_count,
    materialize,
    materialize_with_metrics,
    promote_to_parent_scope,
    release,
    scratch_scope,
)

# Every step materializes its output, so Spark does not need to retain shuffle files across iterations.
_SPARK_CONF = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


@dataclass(frozen=True)
class DescentConfig:
    """Search parameters. Increasing any of them except ``min_gain`` improves recall at a linear cost.

    Each of the ``n_trees`` trees sorts by ``tree_depth`` MinHash values and has blocks of up to ``block_profiles``
    profiles. Each profile keeps ``n_spare`` more matches than requested. A tile holds the neighbourhoods of
    ``tile_pivots`` similar profiles. Iteration stops when the relative gain in total similarity is at most ``min_gain``.
    """

    n_trees: int = 8
    tree_depth: int = 5
    block_profiles: int = 512
    n_spare: int = 3
    tile_pivots: int = 32
    min_gain: float = 0.005

    def __post_init__(self) -> None:
        sizes = self.n_trees, self.tree_depth, self.block_profiles, self.tile_pivots
        if min(sizes) < 1 or min(self.n_spare, self.min_gain) < 0:
            raise ValueError(
                "n_spare and min_gain must not be negative, and the other settings must be positive"
            )


class _CatalogIndex(NamedTuple):
    """A catalogue's search index.

    Holds the terms shared by at least two profiles (``shared_terms``), the MinHash signatures (``paths``), the tile
    assigned to each pivot (``homes``) and the neighbour lists within the catalogue (``lists``).
    """

    search: TileSearch
    shared_terms: DataFrame
    paths: DataFrame
    homes: DataFrame
    lists: DataFrame


def match_within_catalog(
    catalog: DataFrame, k: int, config: DescentConfig = DescentConfig()
) -> Found:
    """Find ``k`` approximate nearest neighbours for each ``(id, terms)`` profile among the other profiles."""
    index = _build_index(catalog, k, config)
    return Found(
        _materialize_top_k(index.lists, k, catalog.sparkSession), index.search.n_scored
    )


def match_against_catalog(
    profiles: DataFrame,
    catalog: DataFrame,
    excluded: DataFrame,
    k: int,
    config: DescentConfig = DescentConfig(),
) -> Found:
    """Find ``k`` approximate nearest neighbours in the catalogue for each profile.

    ``excluded`` holds distinct ``(id, match_id)`` pairs to omit from the results. The search traverses the
    catalogue's neighbour graph, starting from each profile's seeds and a sample of its excluded matches.
    """
    index = _build_index(catalog, k, config)
    excluded = materialize(excluded, session=index.lists.sparkSession)
    search = TileSearch(profiles, index.search.catalog, excluded, k + config.n_spare)
    paths = _min_hash_paths(search.profiles, index.shared_terms, config)
    forest = _build_lsh_forest(index.paths, paths, config)
    seeds = search.score(
        *(
            forest.where(condition).select("tile", "id")
            for condition in ("is_visitor", "NOT is_visitor")
        )
    )
    neighbourhoods = _build_neighbourhoods(index.lists, search.depth).withColumn(
        "round", lit(-1)
    )
    matches = _run_nn_descent(search, seeds, index.homes, k, config, neighbourhoods)
    return Found(
        _materialize_top_k(matches, k, catalog.sparkSession),
        index.search.n_scored + search.n_scored,
    )


def _materialize_top_k(matches: DataFrame, k: int, session: SparkSession) -> DataFrame:
    return materialize(
        matches.where(f"rank <= {k}").select("id", "match_id", "rank", "sim"),
        session=session,
    )


def _build_index(catalog: DataFrame, k: int, config: DescentConfig) -> _CatalogIndex:
    catalog = materialize(
        with_packed_terms(catalog),
        session=clone_session(catalog.sparkSession, _SPARK_CONF),
    )
    search = TileSearch(
        catalog, catalog, catalog.selectExpr("id", "id AS match_id"), k + config.n_spare
    )
    term_counts = (
        catalog.select(explode(terms_of(catalog)).alias("term")).groupBy("term").count()
    )
    shared_terms = materialize(term_counts.where("count > 1").select("term"))
    paths = _min_hash_paths(catalog, shared_terms, config)
    forest = _build_lsh_forest(paths, paths.limit(0), config)
    blocks = materialize(forest.select("tile", "id"))
    pivot_tiles = forest.where("tree = 0").selectExpr(
        "id AS pivot", f"place DIV {config.tile_pivots} AS tile"
    )
    return _CatalogIndex(
        search,
        shared_terms,
        paths,
        pivot_tiles,
        _run_nn_descent(search, search.score(blocks, blocks), pivot_tiles, k, config),
    )


def _min_hash_paths(
    profiles: DataFrame, shared_terms: DataFrame, config: DescentConfig
) -> DataFrame:
    """Return ``(id, paths)`` with one MinHash signature per tree. Unshared terms only add noise, so they are ignored."""
    terms = profiles.select("id", explode(terms_of(profiles)).alias("term"))
    terms = lookup_join(
        terms, shared_terms, "term", get_cached_row_count(shared_terms) * ENTRY_BYTES
    )
    levels = range(config.tree_depth)
    trees = range(config.n_trees)
    path_exprs = (
        f"array({', '.join(f'min(hash(term, {tree << 16 | level}))' for level in levels)})"
        for tree in trees
    )
    signatures = terms.groupBy("id").agg(
        expr(f"array({', '.join(path_exprs)}) AS paths")
    )
    paths_or_default = expr(
        f"coalesce(paths, array_repeat(array(0), {config.n_trees}))"
    )
    return materialize(
        profiles.select("id")
        .join(signatures, "id", "left")
        .withColumn("paths", paths_or_default)
    )


def _build_lsh_forest(
    catalog_paths: DataFrame, query_paths: DataFrame, config: DescentConfig
) -> DataFrame:
    """Sort the catalogue and query paths within each tree and return ``(id, is_visitor, tree, place, tile)``.

    ``place`` is the position among catalogue profiles only. A query profile (``is_visitor``) takes the position
    of the preceding catalogue profile.
    """
    catalog_size = max(get_cached_row_count(catalog_paths), 1)
    n_blocks = -(-catalog_size // config.block_profiles)
    all_paths = catalog_paths.selectExpr("*", "false AS is_visitor").union(
        query_paths.selectExpr("*", "true")
    )
    entries = all_paths.selectExpr(
        "id", "is_visitor", "posexplode(paths) AS (tree, path)"
    )
    entries = entries.selectExpr(
        "struct(tree, path, xxhash64(id, tree) AS lot, id, is_visitor) AS key"
    )
    running_counts = with_running_totals(
        entries, "key", {"n_so_far": "int(NOT key.is_visitor)"}
    )
    position_expr = f"greatest(n_so_far - 1 - key.tree * {catalog_size}L, 0) AS place"
    positions = running_counts.selectExpr(
        "key.id", "key.is_visitor", "key.tree", position_expr
    )
    return materialize(
        positions.selectExpr(
            "*",
            f"tree * {n_blocks}L + place DIV {-(-catalog_size // n_blocks)} AS tile",
        )
    )


def _build_neighbourhoods(matches: DataFrame, max_reverse: int) -> DataFrame:
    """Return ``(pivot, id, round)`` with each profile's neighbours and its top ``max_reverse`` reverse neighbours."""
    reverse_matches = best_per_profile(
        matches.selectExpr("match_id AS id", "id AS match_id", "sim", "round"),
        max_reverse,
    )
    return materialize(
        matches.unionByName(reverse_matches).selectExpr(
            "id AS pivot", "match_id AS id", "round"
        )
    )


def _run_nn_descent(
    search: TileSearch,
    seeds: DataFrame,
    pivot_tiles: DataFrame,
    k: int,
    config: DescentConfig,
    fixed_neighbourhoods: DataFrame | None = None,
) -> DataFrame:
    """Refine ``seeds`` until convergence and return the final neighbour lists.

    Neighbourhoods are rebuilt from the current lists in each iteration, unless ``fixed_neighbourhoods`` is given.
    """

    def materialize_top_matches(candidates: DataFrame) -> tuple[DataFrame, int]:
        return materialize_with_metrics(
            search.best(candidates), f"sum(IF(rank <= {k}, bigint(sim * 1e6), 0))"
        )

    excluded_sample = top_k_per_group(
        search.excluded, ["id"], [xxhash64("id", "match_id")], search.depth
    )
    excluded_sample = materialize(
        excluded_sample.selectExpr("id", "match_id AS pivot", "0 AS round")
    )
    matches, total_sim = materialize_top_matches(seeds.withColumn("round", lit(0)))
    for prev_round in count():
        prev_matches, prev_total_sim = matches, total_sim
        with scratch_scope(matches.sparkSession):
            neighbourhoods = (
                _build_neighbourhoods(matches, search.depth)
                if fixed_neighbourhoods is None
                else fixed_neighbourhoods
            )
            pivots = (
                neighbourhoods.groupBy("pivot")
                .agg(F.max("round").alias("changed"))
                .join(pivot_tiles, "pivot")
            )
            probes = skew_join(
                materialize(
                    excluded_sample.union(matches.select("id", "match_id", "round"))
                ),
                pivots,
                "pivot",
            )
            probes = materialize(
                probes.where(f"{prev_round} IN (round, changed)").select(
                    "tile", "pivot", "id"
                )
            )
            blocks = neighbourhoods.join(
                probes.select("tile", "pivot").distinct(), "pivot"
            )
            scored = search.score(
                *(df.select("tile", "id").distinct() for df in (probes, blocks)),
                matches,
            )
            matches, total_sim = materialize_top_matches(
                matches.drop("rank").unionByName(
                    scored.withColumn("round", lit(prev_round + 1))
                )
            )
            promote_to_parent_scope(matches)
        release(prev_matches)
        if total_sim - prev_total_sim <= config.min_gain * prev_total_sim:
            return matches
