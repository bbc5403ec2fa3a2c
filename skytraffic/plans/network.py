"""The route network: PageRank, connected components, hops from the hub.

Nodes are the known airport codes of flights with both codes known; each such
flight is a directed edge origin -> destination, weighted by flight count.
The algorithms iterate joins between a small per-node table and the edge
table. Every round the per-node table is checkpointed to the shared
checkpoint folder, which cuts the growing lineage and survives executor loss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytraffic.functions.codes import all_known
from skytraffic.operators.components import component_roots

DAMPING = 0.85
# PageRank stops once no rank moves by more than this between rounds.
PAGERANK_TOL = 1e-12
# PageRank rounds chained lazily between two checkpoints of the per-node table.
ROUNDS_PER_CHECKPOINT = 8
# Breadth-first levels chained in the same way.
LEVELS_PER_CHECKPOINT = 4


def route_edges(flights: DataFrame) -> DataFrame:
    """(src, dst, w): flights per directed route, self-loops included."""
    pop = flights.where(all_known("origin_airport_iata", "destination_airport_iata"))
    return pop.groupBy(F.col("origin_airport_iata").alias("src"),
                       F.col("destination_airport_iata").alias("dst")).agg(
        F.count(F.lit(1)).alias("w"))


def route_nodes(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("src").alias("iata")).union(
        edges.select(F.col("dst").alias("iata"))).distinct()


def pagerank(edges: DataFrame, damping: float = DAMPING, tol: float = PAGERANK_TOL,
             rounds_per_checkpoint: int = ROUNDS_PER_CHECKPOINT) -> DataFrame:
    """PageRank with uniform teleport and dangling mass spread uniformly,
    iterated until the largest change of a rank is below ``tol``.

    When dangling mass is spread like the teleport, the PageRank vector is the
    solution x of x = (1 - d)/N + d * P'^T x, where P' leaves the rows of
    dangling nodes empty, divided by its sum. That iteration needs no global
    value per round, so several rounds are chained lazily between two
    checkpoints and the change is measured only at each checkpoint.

    Every node also links to itself through a marker row without a weight; a
    round is then one join of the per-node values with the links and one
    aggregation per destination, which yields the new value and, from the
    marker, the previous one.
    """
    edges = edges.checkpoint(eager=True)
    out_w = edges.groupBy("src").agg(F.sum("w").alias("out_w"))
    nodes = route_nodes(edges).checkpoint(eager=True)
    n = nodes.count()
    if n == 0:
        return nodes.select("iata", F.lit(0.0).alias("rank"))
    weighted = edges.join(out_w, "src").select(
        "src", "dst", (F.col("w") / F.col("out_w")).alias("p"))
    markers = nodes.select(F.col("iata").alias("src"), F.col("iata").alias("dst"),
                           F.lit(None).cast("double").alias("p"))
    links = weighted.unionByName(markers).checkpoint(eager=True)
    teleport = F.lit((1 - damping) / n)

    def step(values: DataFrame) -> DataFrame:
        sent = values.join(links, values["iata"] == links["src"]).select(
            "dst", "p", "x")
        return sent.groupBy(F.col("dst").alias("iata")).agg(
            (teleport + F.lit(damping) * F.coalesce(F.sum(F.col("x") * F.col("p")), F.lit(0.0))
             ).alias("x"),
            F.max(F.when(F.col("p").isNull(), F.col("x"))).alias("old"))

    values = nodes.select("iata", F.lit(1.0 / n).alias("x"))
    while True:  # every round shrinks the change by the damping factor
        for _ in range(rounds_per_checkpoint):
            values = step(values.select("iata", "x"))
        values = values.checkpoint(eager=True)
        moved, total = values.agg(F.max(F.abs(F.col("x") - F.col("old"))), F.sum("x")).first()
        if moved / total < tol:
            break
    total = values.agg(F.sum("x")).first()[0]
    return values.select("iata", (F.col("x") / F.lit(total)).alias("rank"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Undirected components, each named by its smallest airport code."""
    roots = component_roots(edges.select(F.col("src").alias("a"), F.col("dst").alias("b")))
    nodes = route_nodes(edges)
    labels = nodes.join(roots, nodes["iata"] == roots["node"], "left").select(
        "iata", F.coalesce("root", "iata").alias("component"))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select("iata", "component", "component_size")


def hub(edges: DataFrame) -> DataFrame:
    """The node with the most outgoing flights (ties to the smallest code)."""
    out = edges.groupBy(F.col("src").alias("iata")).agg(F.sum("w").alias("out_w"))
    return out.orderBy(F.col("out_w").desc(), F.col("iata").asc()).limit(1).select("iata")


def hops_from_hub(edges: DataFrame, levels_per_checkpoint: int = LEVELS_PER_CHECKPOINT) -> DataFrame:
    """Fewest directed legs from the hub to every node it reaches.

    Each level is one join that offers every reached node's neighbours one leg
    more; several levels are chained between two checkpoints, until a
    checkpoint changes nothing. A link of no leg from each node to itself
    carries the nodes that are reached already.
    """
    links = edges.select("src", "dst", F.lit(1).alias("legs")).where(F.col("src") != F.col("dst")).distinct()
    links = links.union(route_nodes(edges).select("iata", "iata", F.lit(0))).checkpoint(eager=True)
    reached = hub(edges).select("iata", F.lit(0).alias("hops")).checkpoint(eager=True)
    before = None
    while True:
        state = reached.agg(F.count(F.lit(1)), F.sum("hops")).first()
        if state == before:
            return reached.select("iata", F.col("hops").cast("int").alias("hops"))
        before = state
        for _ in range(levels_per_checkpoint):
            offered = reached.join(links, reached["iata"] == links["src"]).select(
                F.col("dst").alias("iata"), (F.col("hops") + F.col("legs")).alias("hops"))
            reached = offered.groupBy("iata").agg(F.min("hops").alias("hops"))
        reached = reached.checkpoint(eager=True)
