"""Merkle manifest of a dataset, with inclusion proofs that show a document is present and unmodified.

Each row is a leaf. The leaves of each source are sorted by ``doc_id`` and hashed in groups of ``fan_out`` until
one node remains, the source's subroot. The subroots, sorted by source with nulls first, are hashed into the root
in the same way.

Leaves are ranked in that order, and each node is labelled with the interval ``[low, high)`` of the ranks it covers.
This nested set encoding needs no parent pointers: a node's ancestors are the nodes whose intervals contain its
own, and its siblings cover the rest of its parent's interval.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import count, takewhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    first,
    lit,
    octet_length,
    sha2,
)

from starsift.llm.tables import store
from starsift.operators.ranking import with_row_numbers, with_group_rank
from starsift.operators.skew import HotKeys, shuffle_partitions
from starsift.workspace import get_cached_row_count, materialize_with_metrics

DEFAULT_HASH_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
# Approximate minimum number of rank buckets per task in the ancestor join.
TASK_BUCKETS = 8


@dataclass(frozen=True)
class Manifest:
    """The tables of a Merkle manifest and the settings used to compute its digests.

    ``leaves`` has ``(doc_id, leaf, rank, run)``, where ``run`` is the first rank in the leaf's sibling group.
    ``nodes`` has ``(is_top, level, low, high, digest, children)``; ``is_top`` flags the nodes above the subroots,
    whose levels restart at 1. ``root`` is None for an empty dataset.
    """

    leaves: DataFrame
    nodes: DataFrame
    root: str | None
    fields: tuple[str, ...]
    fan_out: int

    def save(self, path: str) -> None:
        """Write the manifest to a new directory."""
        self.leaves.write.parquet(f"{path}/leaves")
        self.nodes.write.parquet(f"{path}/nodes")
        metadata_cols = (
            lit(self.root).cast("string"),
            lit(list(self.fields)),
            lit(self.fan_out),
        )
        single_row_df = self.leaves.sparkSession.range(1, numPartitions=1)
        single_row_df.select(*metadata_cols).toDF(
            "root", "fields", "fan_out"
        ).write.parquet(f"{path}/about")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Manifest:
        """Read a saved manifest."""
        leaves, nodes, metadata = (
            spark.read.parquet(f"{path}/{name}")
            for name in ("leaves", "nodes", "about")
        )
        root, fields, fan_out = metadata.first()
        return cls(leaves, nodes, root, tuple(fields), fan_out)


def build_manifest(
    docs: DataFrame, fields: Sequence[str] = DEFAULT_HASH_FIELDS, fan_out: int = 16
) -> Manifest:
    """Hash the ``fields`` of each row and build the Merkle trees. Texts are read once and never shuffled.

    Each digest is the hex SHA-256 of its concatenated inputs. A field is encoded as its byte length, a colon and
    its value, or as ``-`` if it is null, so null and empty texts hash differently; texts may have any length.
    Null sources form one group and null ids sort first. Rows with the same id are ordered by digest, and
    duplicate rows produce duplicate leaves. Other columns are ignored, and empty input gives an empty manifest.
    """
    if fan_out < 2:
        raise ValueError("fan_out must be at least 2")
    tree_key = expr("binary(coalesce('+' || string(source), '')) AS tree")
    hashed = store(
        docs.select(
            tree_key, col("doc_id").cast("long"), _leaf_hash(fields).alias("leaf")
        )
    )
    ranked = with_row_numbers(hashed, ["tree", "doc_id", "leaf"], "rank")
    sources = ranked.groupBy("tree").agg(
        F.min("rank").alias("first"), F.count("*").alias("n_peers")
    )
    sources, max_leaves = materialize_with_metrics(sources, "max(n_peers)")
    indexed = HotKeys.from_counts(sources, "tree", "n_peers", max_leaves).join(
        ranked, sources, "tree"
    )
    indexed = store(indexed.withColumn("place", expr("rank - first")).drop("first"))

    leaf_nodes = indexed.selectExpr(
        "tree", "place", "n_peers", "rank AS low", "rank + 1 AS high", "leaf AS digest"
    )
    source_nodes, subroots = _build_merkle_trees(leaf_nodes, max_leaves, fan_out)
    n_sources = get_cached_row_count(sources)
    subroots = with_row_numbers(subroots, ["low"], "place").selectExpr(
        "0 AS tree", f"{n_sources}L AS n_peers", "*"
    )
    top_nodes, roots = _build_merkle_trees(subroots, n_sources, fan_out)

    nodes = source_nodes.selectExpr("false AS is_top", "*").union(
        top_nodes.selectExpr("true", "*")
    )
    leaves = indexed.selectExpr(
        "doc_id", "leaf", "rank", f"rank - place % {fan_out} AS run"
    )
    return Manifest(
        leaves, nodes, roots.agg(F.max("digest")).first()[0], tuple(fields), fan_out
    )


def build_inclusion_proofs(manifest: Manifest) -> DataFrame:
    """Return ``(doc_id, rank, leaf, subroot, proof)`` for each leaf.

    A proof has one step per level up to the root. Each step holds the concatenated sibling digests ``before``
    and ``after`` the node on the path. The proof is empty for a single-row dataset.
    """
    return _with_proofs(manifest.leaves, manifest).select(
        "doc_id", "rank", "leaf", "subroot", "proof"
    )


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the Merkle root from a leaf digest and its inclusion proof."""
    return F.reduce(
        proof,
        leaf,
        lambda digest, step: sha2(concat(step.before, digest, step.after), 256),
    )


def verify_documents(docs: DataFrame, manifest: Manifest) -> DataFrame:
    """Verify a copy of the dataset against its manifest.

    Returns the columns of ``build_inclusion_proofs``, the manifest's ``root``, the ``folded_root`` recomputed from
    the copy's row, and ``verified``, which is true if the roots match. A row missing from the manifest has a null
    leaf, a leaf missing from the copy has a null ``folded_root``, and neither is verified. Rows with duplicate or
    null ids are matched to that id's leaves in digest order. Edge cases are hashed as in ``build_manifest``.
    """

    def with_join_keys(df: DataFrame, *order_by: str) -> DataFrame:
        keyed = df.withColumn("id", expr("coalesce(string(bigint(doc_id)), '')")).drop(
            "doc_id"
        )
        return with_group_rank(keyed, "id", order_by).withColumnRenamed(
            "rank", "occurrence"
        )

    actual = with_join_keys(
        docs.select("doc_id", _leaf_hash(manifest.fields).alias("shown")), "shown"
    )
    expected = with_join_keys(
        manifest.leaves.withColumnRenamed("rank", "leaf_rank"), "leaf", "leaf_rank"
    )
    joined = store(
        expected.join(actual, ["id", "occurrence"], "full").withColumnRenamed(
            "leaf_rank", "rank"
        )
    )
    proofs = _with_proofs(joined, manifest).unionByName(
        joined.where("leaf IS NULL"), allowMissingColumns=True
    )
    recomputed = proofs.select(
        expr("bigint(nullif(id, '')) AS doc_id"),
        *("rank", "leaf", "subroot", "proof"),
        lit(manifest.root).cast("string").alias("root"),
        compute_root_from_proof(col("shown"), col("proof")).alias("folded_root"),
    )
    return recomputed.withColumn("verified", expr("(folded_root = root) IS TRUE"))


def _leaf_hash(fields: Sequence[str]) -> Column:
    values = (col(name).cast("string") for name in fields)
    encoded = (
        coalesce(concat(octet_length(value), lit(":"), value), lit("-"))
        for value in values
    )
    return sha2(concat(*encoded), 256)


def _build_merkle_trees(
    leaves: DataFrame, max_level_size: int, fan_out: int
) -> tuple[DataFrame, DataFrame]:
    """Build all trees at once from ``(tree, place, n_peers, low, high, digest)``; return internal nodes and roots.

    ``n_peers`` is the number of nodes in one level of a tree, and ``max_level_size`` is its upper bound.
    """
    child_sql = "struct(low, high, digest)"
    internal = [
        leaves.selectExpr(
            "0 AS level", "low", "high", "digest", f"array({child_sql}) AS children"
        ).limit(0)
    ]
    levels = [leaves]
    while max_level_size > 1:
        siblings = (
            levels[-1]
            .where("n_peers > 1")
            .groupBy("tree", "n_peers", expr(f"place DIV {fan_out} AS run"))
        )
        parents = siblings.agg(
            expr(f"sort_array(collect_list({child_sql})) AS children")
        ).selectExpr(
            "tree",
            "run AS place",
            f"(n_peers - 1) DIV {fan_out} + 1 AS n_peers",
            f"{len(levels)} AS level",
            "array_min(children.low) AS low",
            "array_max(children.high) AS high",
            "sha2(array_join(children.digest, ''), 256) AS digest",
            "children",
        )
        levels.append(store(parents))
        internal.append(levels[-1].select(internal[0].columns))
        max_level_size = (max_level_size - 1) // fan_out + 1
    roots = (
        nodes.where("n_peers = 1").select("low", "high", "digest") for nodes in levels
    )
    return reduce(DataFrame.union, internal), reduce(DataFrame.union, roots)


def _proof_step_sql(children_col: str, rank_col: str) -> str:
    """Return SQL for one proof step: a node's child digests, excluding the child whose interval contains the rank."""
    before = f"array_join(filter({children_col}, child -> child.high <= {rank_col}).digest, '')"
    after = f"array_join(filter({children_col}, child -> child.low > {rank_col}).digest, '')"
    return f"struct({before} AS before, {after} AS after)"


def _join_ancestors(runs: DataFrame, manifest: Manifest) -> DataFrame:
    """Join each ``run`` to the nodes whose intervals contain it.

    Bucketing turns this range join into an equi-join. Each level splits the ranks into buckets as wide as a full
    node of that level. A node is assigned to the lowest level whose buckets are at least as wide as its interval,
    so it overlaps at most two. Bucket width is capped below one task's share of the ranks, so the root is
    replicated to every bucket instead of becoming a hot key.
    """
    n_leaves = manifest.nodes.agg(expr("coalesce(max(high), 0)")).first()[0]
    max_width = n_leaves // (TASK_BUCKETS * shuffle_partitions(runs)) + manifest.fan_out
    level_widths = takewhile(
        lambda width: width < max_width, (manifest.fan_out**level for level in count(1))
    )
    widths_sql = (
        f"array({', '.join(f'{width}L' for width in (*level_widths, max_width))})"
    )

    node_width_sql = f"array_min(filter({widths_sql}, width -> width >= least(high - low, {max_width}))) AS width"
    buckets_sql = "explode(sequence(low DIV width, (high - 1) DIV width)) AS bucket"
    nodes = manifest.nodes.selectExpr("*", node_width_sql).selectExpr("*", buckets_sql)
    probes = runs.selectExpr("run", f"explode({widths_sql}) AS width").selectExpr(
        "*", "run DIV width AS bucket"
    )
    return probes.join(nodes, ["width", "bucket"]).where("low <= run AND run < high")


def _with_proofs(leaves: DataFrame, manifest: Manifest) -> DataFrame:
    """Add ``subroot`` and ``proof``. Sibling leaves share all steps after the first, so those are shuffled per group."""
    ancestors = _join_ancestors(
        manifest.leaves.where("rank = run").select("run"), manifest
    ).selectExpr(
        "run",
        "is_top",
        "level",
        "digest",
        f"{_proof_step_sql('children', 'run')} AS step",
        "IF(is_top OR level > 1, NULL, children) AS own",
    )
    sorted_steps_sql = "sort_array(collect_list(struct(is_top, level, step)) FILTER (WHERE own IS NULL))"
    paths = ancestors.groupBy("run").agg(
        first("own", ignorenulls=True).alias("own"),
        expr("max_by(digest, level) FILTER (WHERE NOT is_top) AS subroot"),
        expr(f"{sorted_steps_sql}.step AS shared"),
    )
    first_step_sql = (
        f"IF(own IS NULL, array(), array({_proof_step_sql('own', 'rank')}))"
    )
    joined = leaves.where("run IS NOT NULL").join(paths, "run", "left")
    proof_sql = f"{first_step_sql} || coalesce(shared, array()) AS proof"
    return joined.selectExpr(
        *leaves.columns, "coalesce(subroot, leaf) AS subroot", proof_sql
    )
