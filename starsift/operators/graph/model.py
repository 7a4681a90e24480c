"""A materialized edge table and the derived DataFrames shared by the graph algorithms."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, count, expr, greatest, least, sort_array

from starsift.operators.graph.components import connected_components
from starsift.operators.repeated_join import RepeatedJoin
from starsift.operators.skew import HotKeys
from starsift.workspace import get_cached_row_count, materialize, ensure_materialized


class Graph:
    """An undirected graph. ``edges`` has one row per edge, with ``src < dst`` and optional attribute columns."""

    def __init__(self, edges: DataFrame) -> None:
        self.edges = ensure_materialized(edges)
        self.n_edges = get_cached_row_count(self.edges)

    @classmethod
    def of_components(cls, component_edges: DataFrame) -> Graph:
        """Build a graph from the already labelled edges of whole components, without recomputing the components."""
        graph = cls(component_edges)
        graph.component_edges = graph.edges
        return graph

    @property
    def id_type(self) -> str:
        """The SQL type of the vertex ids."""
        return self.edges.schema["src"].dataType.simpleString()

    @cached_property
    def arcs(self) -> DataFrame:
        """``(id, neighbour)`` for both directions of every edge, with the edge's attribute columns."""
        return self.edges.selectExpr(
            "stack(2, src, dst, dst, src) AS (id, neighbour)", "*"
        ).drop("src", "dst")

    @property
    def degrees(self) -> DataFrame:
        """``(id, degree)`` for every vertex."""
        return self.arcs.groupBy("id").agg(count("*").alias("degree"))

    @property
    def adjacency(self) -> DataFrame:
        """``(id, neighbours, degree)``, for display. The algorithms use ``arcs`` to avoid collecting lists."""
        neighbours = sort_array(collect_list("neighbour"))
        return self.arcs.groupBy("id").agg(
            neighbours.alias("neighbours"), count("*").alias("degree")
        )

    @cached_property
    def hubs(self) -> HotKeys:
        """High-degree vertices whose edges must be split across tasks to avoid join skew."""
        return HotKeys(self.arcs, "id", at_most=self.n_edges)

    @cached_property
    def by_neighbour(self) -> RepeatedJoin:
        """The ``arcs`` prepared for repeated joins on ``neighbour`` without a shuffle in every iteration."""
        return RepeatedJoin(self.arcs, "neighbour", self.hubs, 2 * self.n_edges)

    @cached_property
    def components(self) -> DataFrame:
        """``(id, community)``, where ``community`` is the minimum id in the vertex's connected component."""
        return connected_components(self.edges)

    @cached_property
    def component_edges(self) -> DataFrame:
        """The edges with their ``component`` and its edge count, ``component_size``."""
        labelled = self.hubs.join(
            self.edges, self.components.toDF("src", "component"), "src"
        )
        sizes = labelled.groupBy("component").agg(count("*").alias("component_size"))
        return materialize(
            HotKeys(labelled, "component", at_most=self.n_edges).join(
                labelled, sizes, "component"
            )
        )

    def split_by_size(self, max_edges: int) -> tuple[DataFrame, Graph | None]:
        """Return the ``component_edges`` of components with up to ``max_edges``, and a graph of the rest, if any."""
        small_edges = self.component_edges.where(f"component_size <= {max_edges}")
        large_edges = self.component_edges.where(f"component_size > {max_edges}")
        return small_edges, (
            None
            if self.n_edges <= max_edges or large_edges.isEmpty()
            else Graph(large_edges)
        )

    def label_ends(
        self, edges: DataFrame, labels: DataFrame, column: str, how: str = "inner"
    ) -> DataFrame:
        """Join ``column`` from ``labels``, keyed by ``id``, onto the edges as ``src_<column>`` and ``dst_<column>``."""
        for endpoint in ("src", "dst"):
            edges = self.hubs.join(
                edges,
                labels.selectExpr(
                    f"id AS {endpoint}", f"{column} AS {endpoint}_{column}"
                ),
                endpoint,
                how,
            )
        return edges

    def contracted(
        self, labels: DataFrame, agg_sql: str = "sum(weight) AS weight"
    ) -> Graph:
        """Contract each community to a single vertex, merging parallel edges with the SQL aggregate ``agg_sql``."""
        community_cols = ("src_community", "dst_community")
        cut_edges = self.label_ends(self.edges, labels, "community").where(
            "src_community <> dst_community"
        )
        cut_edges = cut_edges.groupBy(
            least(*community_cols).alias("src"), greatest(*community_cols).alias("dst")
        )
        return Graph(cut_edges.agg(expr(agg_sql)))
