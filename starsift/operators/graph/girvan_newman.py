"""Community detection by repeatedly removing the highest-betweenness edges (Newman and Girvan, 2004).

Running one Spark job per round would take roughly one job per edge. Since a cut only affects the scores
in its own component, components are instead cut independently and in parallel, and the global order of
rounds is reconstructed afterwards.

The order is derived from each cut's *history*: the top scores of the cuts that led to it, ending with its
own, omitting any score that was followed by a lower one. A low-scoring cut must come after all higher-scoring
cuts in other components, and so must the cuts that depend on it. Cuts are therefore ordered lexicographically
by history, higher scores first, and cuts with equal histories belong to the same round.

The algorithm runs in passes. Each pass checkpoints one table with two kinds of rows:

* *Event* rows have a null ``component``. They hold a history, optionally the ``src`` and ``dst`` of a removed edge,
  and deltas to the totals used for modularity: ``new_communities``, ``parted_edges`` and ``degree_squares``.
* *Component* rows (``kind=pieces``) hold the unfinished connected components. Each ``component`` has the history
  of its last cut and all original edges between its vertices; ``alive`` marks the edges not yet cut.
  The next pass supersedes these rows, so a run retains only the latest and checkpoint size stays linear in the edges.

Scoring dominates the cost, so scores are carried across cuts and passes. A cut only changes scores within its
biconnected block, and only for roots whose shortest paths used the edge (``kernels.BetweennessPlan``). A task applies
this incremental update locally when that is faster than another pass. Otherwise it returns the component with the cut
edge marked ``pending``, and the roots are split into ``n_slices`` slices across the cluster. A task also returns early
once its component has split into subcomponents that other cores could process in parallel.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    count,
    count_if,
    element_at,
    expr,
    floor,
    lit,
    ln,
    posexplode,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starsift.operators.graph import cutting_kernels
from starsift.operators.graph.components import connected_components
from starsift.operators.graph.model import Graph
from starsift.operators.graph.paths import edge_betweenness
from starsift.operators.ranking import with_running_totals
from starsift.operators.skew import HotKeys, shuffle_partitions, skew_join
from starsift.sources.filesystem import resolve_hadoop_path
from starsift.sources.versions import Versions
from starsift.workspace import materialize, new_scratch_path, scratch_scope

# Relative tolerance within which a score is considered tied with the highest.
TIE_TOLERANCE = 1e-9
# Maximum edges in a component processed by a single task. Larger components are cut and split using joins.
TASK_EDGES = 200_000
# Scoring that costs more than CUT_WORK (roots * edges) is distributed in slices of SLICE_WORK.
CUT_WORK = 40_000_000
SLICE_WORK = 5_000_000
# Edge count that justifies a separate task. Lowered to the graph's edges per core, down to a quarter of this value.
SPREAD_EDGES = 500
# Work budget (roots * edges) per task, after which its unfinished components are checkpointed and redistributed.
PASS_WORK = 2_000_000_000

_COMPONENT_COLUMNS = (
    "component",
    "src",
    "dst",
    "src_degree",
    "dst_degree",
    "alive",
    "history",
)
_SCORE_COLUMNS = ("betweenness", "pending", "turnover")
_INITIAL_SCORE_EXPRS = (
    "double(NULL) AS betweenness",
    "false AS pending",
    "0D AS turnover",
    "0L AS n_slices",
)
_DELTA_COLUMNS = ("new_communities", "parted_edges", "degree_squares")


@dataclass(frozen=True)
class GirvanNewmanResult:
    """The result of a completed Girvan-Newman run.

    ``rounds`` has ``round_no``, ``top_betweenness``, ``n_cut``, ``n_left``, ``n_communities``, ``modularity``
    and ``exact_score``, an integer proportional to modularity. ``cuts`` is ``(src, dst, round_no)``.
    """

    graph: Graph
    rounds: DataFrame
    cuts: DataFrame

    def best_partition(self) -> DataFrame:
        """Return ``(id, community)`` after the earliest round with maximum modularity."""
        best_round = self.rounds.agg(
            expr("max_by(round_no, struct(exact_score, -round_no))")
        ).first()[0]
        return connected_components(
            self.cuts.where(col("round_no") > lit(best_round)), self.graph.arcs
        )


def _pass_schema(graph: Graph) -> StructType:
    id_ddl = ", ".join(
        f"{column} {graph.id_type}" for column in ("src", "dst", "component")
    )
    count_columns = (
        "component_size",
        "n_slices",
        "src_degree",
        "dst_degree",
        *_DELTA_COLUMNS,
    )
    state_ddl = "history array<double>, alive boolean, betweenness double, pending boolean, turnover double"
    return StructType.fromDDL(
        f"{id_ddl}, {state_ddl}, {', '.join(f'{column} bigint' for column in count_columns)}"
    )


def _cut_in_tasks(graph: Graph, components: DataFrame) -> DataFrame:
    schema = _pass_schema(graph)
    edges_per_core = (
        graph.n_edges // components.sparkSession.sparkContext.defaultParallelism
    )
    spread_edges = min(SPREAD_EDGES, max(edges_per_core, SPREAD_EDGES // 4))
    limits = cutting_kernels.CutLimits(CUT_WORK, PASS_WORK, spread_edges, SLICE_WORK)
    kernel_args = to_arrow_schema(schema), TIE_TOLERANCE, limits
    partitioned = components.select(*_COMPONENT_COLUMNS, *_SCORE_COLUMNS).repartition(
        shuffle_partitions(components), "component"
    )
    return partitioned.groupBy("component").applyInArrow(
        lambda edges: cutting_kernels.cut_component(edges, *kernel_args), schema
    )


def _refresh_scores(graph: Graph, components: DataFrame) -> DataFrame:
    """Apply the score updates that were deferred as too expensive for one task, using one task per root slice."""
    deferred = components.where("n_slices > 0")
    n_partitions = shuffle_partitions(components)
    if deferred.isEmpty():
        return components
    slices = deferred.selectExpr(
        *_COMPONENT_COLUMNS,
        *_SCORE_COLUMNS,
        f"int(least(n_slices, {n_partitions})) AS n_slices",
    )
    slices = slices.selectExpr("*", "explode(sequence(0, n_slices - 1)) AS slice")
    # Assign a component's slices to consecutive partitions; hashing would give some tasks several and others none.
    slices = slices.withColumn(
        "task", expr(f"int(pmod(bigint(hash(component)) + slice, {n_partitions}))")
    )
    deltas = (
        slices.repartitionById(n_partitions, "task")
        .groupBy("task", "component")
        .applyInArrow(
            cutting_kernels.rescoring_part,
            f"src {graph.id_type}, dst {graph.id_type}, change double",
        )
    )
    with_deltas = components.join(
        deltas.groupBy("src", "dst").agg(F.sum("change").alias("change")),
        ["src", "dst"],
        "left",
    )
    score_expr = (
        "IF(n_slices > 0, zeroifnull(betweenness) + zeroifnull(change), betweenness)"
    )
    return with_deltas.withColumns(
        {"betweenness": expr(score_expr), "pending": expr("pending AND n_slices = 0")}
    )


def _with_betweenness(
    components: DataFrame, scores: DataFrame | None = None
) -> DataFrame:
    """Populate ``betweenness`` for the remaining edges, computing it unless ``scores`` is provided."""
    if scores is None:
        live_edges = components.where("alive").select(
            "src", "dst", "component", "component_size"
        )
        scores = edge_betweenness(Graph.of_components(live_edges))
    return components.drop("betweenness").join(scores, ["src", "dst"], "left")


def _cut_by_joins(graph: Graph, components: DataFrame) -> DataFrame:
    """Apply one cut to each scored component using joins; return the events and the remaining components."""
    scored_edges = materialize(components.select(*_COMPONENT_COLUMNS, "betweenness"))
    top_scores = scored_edges.groupBy("component").agg(
        F.max("betweenness").alias("top")
    )
    top_score = col("top")
    tie_factor = 1 - TIE_TOLERANCE
    flagged_edges = skew_join(scored_edges, top_scores, "component").withColumns(
        {
            "cut": col("alive") & (col("betweenness") >= top_score * tie_factor),
            "history": array_append(
                F.filter(
                    "history", lambda past_score: past_score * tie_factor <= top_score
                ),
                top_score,
            ),
        }
    )
    vertices = scored_edges.selectExpr(
        "stack(2, src, src_degree, dst, dst_degree) AS (id, degree)", "component"
    ).distinct()
    labels = materialize(
        connected_components(flagged_edges.where("alive AND NOT cut"), vertices)
    )
    flagged_edges = materialize(graph.label_ends(flagged_edges, labels, "community"))

    edge_events = flagged_edges.where(
        "cut OR src_community <> dst_community"
    ).selectExpr(
        "history",
        "IF(cut, src, NULL) AS src",
        "IF(cut, dst, NULL) AS dst",
        "IF(src_community = dst_community, 0L, 1L) AS parted_edges",
    )
    split_events = (
        vertices.join(labels, "id")
        .groupBy("component", "community")
        .agg(F.sum("degree").alias("total"))
        .groupBy("component")
        .agg(
            expr("count(*) - 1 AS new_communities"),
            expr("sum(total * total) - sum(total) * sum(total) AS degree_squares"),
        )
        .join(flagged_edges.select("component", "history").distinct(), "component")
        .drop("component")
    )
    internal_edges = flagged_edges.where("src_community = dst_community")
    remaining = internal_edges.withColumns(
        {"component": internal_edges.src_community, "alive": expr("alive AND NOT cut")}
    )
    sizes = remaining.groupBy("component").agg(count("*").alias("component_size"))
    next_components = skew_join(
        remaining.select(*_COMPONENT_COLUMNS), sizes, "component"
    ).selectExpr("*", *_INITIAL_SCORE_EXPRS)
    return edge_events.unionByName(split_events, allowMissingColumns=True).unionByName(
        next_components, allowMissingColumns=True
    )


def _run_cut_passes(
    graph: Graph, checkpoint_dir: str, initial_scores: DataFrame | None
) -> DataFrame:
    """Run passes until no components remain, resuming from the latest checkpoint, and return all events."""
    spark = graph.edges.sparkSession
    schema = _pass_schema(graph)
    checkpoints = Versions(spark, checkpoint_dir)

    def run_pass(
        pass_no: int, components: DataFrame, scores: DataFrame | None = None
    ) -> str:
        """Run and checkpoint one pass, and return the directory containing its remaining components."""
        with scratch_scope(spark):
            small, large = (
                components.where(f"component_size {op} {TASK_EDGES}")
                for op in ("<=", ">")
            )
            result = _cut_in_tasks(
                graph,
                (
                    _refresh_scores(graph, small)
                    if scores is None
                    else _with_betweenness(small, scores)
                ),
            )
            if graph.n_edges > TASK_EDGES and not large.isEmpty():
                large_result = _cut_by_joins(graph, _with_betweenness(large, scores))
                result = result.unionByName(large_result, allowMissingColumns=True)
            result = result.selectExpr(
                "*", "IF(component IS NULL, 'events', 'pieces') AS kind"
            )
            return (
                checkpoints.save(
                    pass_no, result.write.format("parquet").partitionBy("kind")
                )
                + "/kind=pieces"
            )

    components_dir = None
    if checkpoints.latest() < 0:
        initial_exprs = (
            "true AS alive",
            "CAST(array() AS array<double>) AS history",
            *_INITIAL_SCORE_EXPRS,
        )
        initial_components = graph.label_ends(
            graph.component_edges, graph.degrees, "degree"
        ).selectExpr("*", *initial_exprs)
        components_dir = run_pass(0, initial_components, initial_scores)
    last_pass = checkpoints.latest()
    while not (
        remaining := checkpoints.read(last_pass, schema).where("component IS NOT NULL")
    ).isEmpty():
        last_pass += 1
        superseded_dir = components_dir
        components_dir = run_pass(last_pass, remaining)
        if superseded_dir:
            fs, path = resolve_hadoop_path(spark, superseded_dir)
            fs.delete(path, True)
    return checkpoints.read_all(schema).where("component IS NULL")


def _with_cut_order(steps: DataFrame, n_edges: int) -> DataFrame:
    """Add the sort key ``turn``: the history with tied scores made equal, negated so that it sorts in cut order.

    Scores are bucketed into log-scale bins one tolerance wide. Each score is replaced by the maximum of the
    next bin if it is tied with that value, and by the maximum of its own bin otherwise.
    """
    scores = steps.select("*", posexplode("history").alias("place", "score"))
    scores = scores.withColumn("bin", floor(ln("score") / TIE_TOLERANCE))
    bin_max = scores.groupBy("bin").agg(F.max("score").alias("own_top"))
    hot_bins = HotKeys(scores, "bin", at_most=n_edges)
    next_bin_max = bin_max.selectExpr("bin - 1 AS bin", "own_top AS next_top")
    binned = hot_bins.join(
        hot_bins.join(scores, bin_max, "bin"), next_bin_max, "bin", "left"
    )
    level_expr = f"-IF(score >= next_top * (1 - {TIE_TOLERANCE}), next_top, own_top)"
    sort_key_expr = (
        f"sort_array(collect_list(struct(place, {level_expr} AS level))).level AS turn"
    )
    return binned.groupBy(*steps.columns).agg(expr(sort_key_expr))


def _totals() -> list[Column]:
    return [
        expr(f"coalesce(sum({column}), 0) AS {column}") for column in _DELTA_COLUMNS
    ]


def _aggregate_rounds(graph: Graph, steps: DataFrame) -> DataFrame:
    """Group steps into rounds by ``turn`` and compute running totals of their deltas, starting from the original graph."""
    rounds = steps.groupBy("turn").agg(
        F.max(element_at("history", -1)).alias("top_betweenness"),
        F.sum("n_cut").alias("n_cut"),
        *_totals(),
    )
    cumulative = with_running_totals(
        rounds,
        "turn",
        {"round_no": "1", "cut": "n_cut"}
        | {column: column for column in _DELTA_COLUMNS},
    )
    m = graph.n_edges
    components = graph.component_edges.select("component", "component_size").distinct()
    n_components, degree_squares = components.selectExpr(
        "count(*)", "sum(4 * component_size * component_size)"
    ).first()
    # Modularity scaled by 4m^2: 4m times the intra-community edge count, minus the sum of squared community degrees.
    score_expr = f"CAST({4 * m} AS decimal(18, 0)) * ({m} - parted_edges) - ({degree_squares or 0} + degree_squares)"
    return cumulative.selectExpr(
        "turn",
        "round_no",
        "top_betweenness",
        "n_cut",
        f"{m} - cut AS n_left",
        f"{n_components} + new_communities AS n_communities",
        f"double({score_expr}) / {4 * m * m}D AS modularity",
        f"{score_expr} AS exact_score",
    )


def girvan_newman(
    graph: Graph, checkpoint_dir: str | None = None, scores: DataFrame | None = None
) -> GirvanNewmanResult:
    """Run Girvan-Newman until no edges remain. Each round removes all edges tied for the highest betweenness.

    An interrupted run resumes from ``checkpoint_dir``, which must not be shared with another graph.
    ``scores`` may supply the graph's exact, precomputed ``edge_betweenness``. Modularity is always
    measured against the original graph.
    """
    events = _run_cut_passes(
        graph,
        checkpoint_dir or new_scratch_path(graph.edges.sparkSession, "cutting"),
        scores,
    )
    totals_by_history = events.groupBy("history").agg(
        count("src").alias("n_cut"), *_totals()
    )
    steps = materialize(_with_cut_order(totals_by_history, graph.n_edges))
    rounds = materialize(_aggregate_rounds(graph, steps))
    round_numbers = steps.join(rounds.select("turn", "round_no"), "turn").select(
        "history", "round_no"
    )
    removed_edges = events.where("src IS NOT NULL").select("history", "src", "dst")
    cuts = HotKeys(removed_edges, "history", at_most=graph.n_edges).join(
        removed_edges, round_numbers, "history"
    )
    return GirvanNewmanResult(graph, rounds.drop("turn"), cuts.drop("history"))


def cut_top_edges(graph: Graph) -> DataFrame:
    """Run only the first round and return ``(id, component_before, component_after, edges_lost)``."""
    scores = materialize(edge_betweenness(graph))
    top_score = scores.agg(F.max("betweenness")).scalar()
    flagged_edges = scores.withColumn(
        "cut", col("betweenness") >= top_score * (1 - TIE_TOLERANCE)
    )
    endpoints = flagged_edges.selectExpr("explode(array(src, dst)) AS id", "cut")
    components_after = connected_components(
        flagged_edges.where("NOT cut"), graph.arcs
    ).toDF("id", "component_after")
    cut_counts = endpoints.groupBy("id").agg(count_if("cut").alias("edges_lost"))
    return (
        graph.components.toDF("id", "component_before")
        .join(components_after, "id")
        .join(cut_counts, "id")
    )
