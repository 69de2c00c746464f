"""Connected components of an undirected graph, as iterated DataFrame joins.

Edges are rewritten until each component is a star around its smallest vertex.
A round has two steps: every vertex links its larger neighbours to the smallest
vertex it knows, then its smaller ones. Distances shrink by a constant factor,
so the rounds grow with the logarithm of a component's longest path, and the
number of edges never grows. Each step is checkpointed to the shared folder,
which cuts the lineage: a lost executor never replays earlier rounds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.session import scratch_root


def _link_to_smallest(edges: DataFrame, passed_on: Column) -> DataFrame:
    """Link neighbours ``b`` of each ``a`` to the smallest vertex among ``a`` and its neighbours.

    ``passed_on`` selects the neighbours that are linked.
    """
    # Checkpointed, so that both sides of the join are dealt anew and Spark can split a vertex with very many edges.
    smallest = edges.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least")).checkpoint()
    return edges.join(smallest, "a").where(passed_on).select(F.col("b").alias("a"), F.col("least").alias("b"))


def star_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    """Edges (a, b) from every vertex to the smallest of its component, and the rounds it took.

    ``edges`` has ``a`` and ``b`` in either direction; loops and repeats are ignored.
    """
    scratch_root(edges.sparkSession)
    larger_first = lambda df: df.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    edges = larger_first(edges).checkpoint()
    state, rounds = None, 0
    while True:
        now = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if now == state or not now[0]:
            return edges, rounds
        state, rounds = now, rounds + 1
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = larger_first(_link_to_smallest(both, F.col("b") > F.col("a"))).checkpoint()
        own = edges.groupBy("a").agg(F.min("b").alias("b"))
        edges = larger_first(_link_to_smallest(edges, F.lit(True)).unionByName(own)).checkpoint()


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each vertex with the smallest vertex id of its component.

    ``vertices`` has column ``id``; ``edges`` has ``a`` and ``b`` (either
    direction). Returns ``id`` and ``component``.
    """
    stars, _ = star_edges(edges)
    ids = vertices.select("id").distinct()
    return ids.join(stars.withColumnsRenamed({"a": "id", "b": "smallest"}), "id", "left").select("id", F.coalesce("smallest", "id").alias("component"))
