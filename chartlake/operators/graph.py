"""Region graphs: clusters linked by shared number ones, and a trendsetter ranking.

Graphs are kept as DataFrames of edges and node labels; iterative
algorithms run as a sequence of joins and aggregations, with lineage cut by
``checkpoint()`` into the session's checkpoint folder so long runs neither
grow their plans without bound nor lose work when an executor is lost.

Edges come from a self-join of distinct (region, url) pairs on url. Each url
contributes at most one row per region on each side, so the pairs per url are
bounded by the number of regions, not by the number of chart rows; the pairs
stream straight into a partial aggregation in the same stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartlake.operators.history import not_global
from chartlake.schema import TOP200

def shared_number_one_links(rows: DataFrame, min_shared: int = 3, chart: str = TOP200) -> tuple[DataFrame, DataFrame]:
    """Nodes (regions other than Global with number ones) and undirected links.

    Two regions are linked when they share at least ``min_shared`` distinct
    number-one urls. Returns ``(nodes[region], edges[src, dst])`` with each
    link listed in both directions.
    """
    ones = rows.where(
        (F.col("rank") == 1) & (F.col("chart") == chart) & F.col("url").isNotNull() & not_global()
    )
    pairs = ones.groupBy("region", "url").agg(F.lit(1).alias("_one")).select("region", "url")
    nodes = pairs.select("region").distinct()
    a, b = pairs.alias("a"), pairs.alias("b")
    shared = (
        a.join(b, (F.col("a.url") == F.col("b.url")) & (F.col("a.region") < F.col("b.region")))
        .groupBy(F.col("a.region").alias("src"), F.col("b.region").alias("dst"))
        .agg(F.count(F.lit(1)).alias("shared"))
        .where(F.col("shared") >= min_shared)
        .select("src", "dst")
    )
    edges = shared.unionByName(shared.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return nodes, edges


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of an undirected graph with the smallest node of its component.

    ``edges`` holds ``src`` and ``dst`` of any one orderable type; direction,
    repeats and loops do not matter. Returns ``node, label`` for every node
    named by an edge.

    Each round points every node at its smallest neighbour, follows those
    pointers to their ends, and contracts the graph to the nodes they end in.
    At least half of the nodes of each unfinished component go in a round, so
    rounds and pointer steps grow with the logarithm of the graph, not with
    its diameter; the loop ends when no edge is left.
    """
    edges = _undirected(edges).checkpoint()
    labels = edges.select(F.col("src").alias("node"), F.col("src").alias("label")).distinct()
    while not edges.isEmpty():
        parents = edges.groupBy("src").agg(F.min("dst").alias("lowest")).select(
            F.col("src").alias("node"), F.least("src", "lowest").alias("parent")
        ).checkpoint()
        while True:
            above = parents.select(F.col("node").alias("parent"), F.col("parent").alias("above"))
            stepped = parents.join(above, "parent").select(
                "node", F.col("above").alias("parent"), (F.col("above") != F.col("parent")).alias("moved")
            ).checkpoint()
            parents = stepped.select("node", "parent")
            if stepped.where("moved").isEmpty():
                break
        by_label = parents.select(F.col("node").alias("label"), "parent")
        labels = labels.join(by_label, "label", "left").select(
            "node", F.coalesce("parent", "label").alias("label")
        ).checkpoint()
        src = parents.select(F.col("node").alias("src"), F.col("parent").alias("new_src"))
        dst = parents.select(F.col("node").alias("dst"), F.col("parent").alias("new_dst"))
        edges = _undirected(
            edges.join(src, "src").join(dst, "dst").select(F.col("new_src").alias("src"), F.col("new_dst").alias("dst"))
        ).checkpoint()
    return labels


def _undirected(edges: DataFrame) -> DataFrame:
    """Each edge once in either direction, without loops."""
    ends = F.explode(F.array(F.struct("src", "dst"), F.struct(F.col("dst").alias("src"), F.col("src").alias("dst"))))
    return edges.where(F.col("src") != F.col("dst")).select(ends.alias("e")).select("e.src", "e.dst").distinct()


def region_similarity_components(rows: DataFrame, min_shared: int = 3, chart: str = TOP200) -> DataFrame:
    """Regions grouped into connected clusters by shared number-one tracks."""
    nodes, edges = shared_number_one_links(rows, min_shared, chart)
    labels = connected_components(edges).withColumnRenamed("node", "region")
    labelled = nodes.join(labels, "region", "left").select("region", F.coalesce("label", "region").alias("component"))
    size = F.count(F.lit(1)).over(Window.partitionBy("component"))
    return labelled.select("region", "component", size.cast("bigint").alias("size"))


def debut_edges(rows: DataFrame, chart: str = TOP200) -> tuple[DataFrame, DataFrame]:
    """Nodes and weighted edges of the "who charted it first" graph.

    ``w(src, dst)`` counts urls whose debut (first chart day) in ``dst`` is
    strictly earlier than in ``src``: ``src`` followed ``dst``.
    """
    base = rows.where(
        (F.col("chart") == chart) & F.col("url").isNotNull() & F.col("chart_date").isNotNull() & not_global()
    )
    debuts = base.groupBy("url", "region").agg(F.min("chart_date").alias("debut"))
    nodes = debuts.select("region").distinct()
    first, later = debuts.alias("first"), debuts.alias("later")
    edges = (
        later.join(first, (F.col("later.url") == F.col("first.url")) & (F.col("first.debut") < F.col("later.debut")))
        .groupBy(F.col("later.region").alias("src"), F.col("first.region").alias("dst"))
        .agg(F.count(F.lit(1)).alias("w"))
    )
    return nodes, edges


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, doublings: int = 9) -> DataFrame:
    """Weighted PageRank with uniform teleport and uniform spreading of dangling score.

    ``score(A) = (1 - d) / N + d * (sum_B score(B) * w(B, A) / W(B) + dangling / N)``
    with ``W(B)`` the total outgoing weight of B and ``dangling`` the score held
    by nodes without outgoing weight.

    With uniform teleport and uniform dangling spread the solution is
    proportional to ``x = (I - d P^T)^-1 1``, P being the weight-normalised
    transition matrix with empty rows for dangling nodes. ``x`` is the series
    ``sum_k (d P^T)^k 1``, summed by repeated squaring: after ``j`` rounds
    ``2^j`` terms are in, so 9 rounds leave an error below ``d^512``. Each
    round is one sparse matrix product (a join on the middle node and a
    grouped sum) and one matrix-vector product, checkpointed.
    """
    out_weight = edges.groupBy("src").agg(F.sum("w").alias("_W"))
    a = (
        edges.join(out_weight, "src")
        .select(F.col("dst").alias("i"), F.col("src").alias("j"), (F.lit(damping) * F.col("w") / F.col("_W")).alias("v"))
        .checkpoint(eager=True)
    )
    x = nodes.select(F.col("region").alias("node"), F.lit(1.0).alias("x")).checkpoint(eager=True)
    for _ in range(doublings):
        ax = a.join(x.select(F.col("node").alias("j"), "x"), "j").groupBy(F.col("i").alias("node")).agg(
            F.sum(F.col("v") * F.col("x")).alias("_ax")
        )
        x = (
            x.join(ax, "node", "left")
            .select("node", (F.col("x") + F.coalesce(F.col("_ax"), F.lit(0.0))).alias("x"))
            .checkpoint(eager=True)
        )
        left, right = a.alias("l"), a.alias("r")
        a = (
            left.join(right, F.col("l.j") == F.col("r.i"))
            .groupBy(F.col("l.i").alias("i"), F.col("r.j").alias("j"))
            .agg(F.sum(F.col("l.v") * F.col("r.v")).alias("v"))
            .checkpoint(eager=True)
        )
    total = x.agg(F.sum("x")).first()[0]
    return x.select(F.col("node").alias("region"), (F.col("x") / F.lit(total)).alias("score"))


def region_trendsetter_rank(rows: DataFrame, damping: float = 0.85, chart: str = TOP200) -> DataFrame:
    """Regions scored by PageRank over the graph of which regions chart tracks first."""
    nodes, edges = debut_edges(rows, chart)
    return pagerank(nodes, edges, damping=damping)
