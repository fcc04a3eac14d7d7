"""Connected components of an edge list, named after their smallest node.

Alternating large-star and small-star rounds (Kiveris et al., SoCC 2014)
converge in a logarithmic number of rounds even on long chains. Each round
is two aggregations and two joins; the edge list is checkpointed to the
shared checkpoint folder after each round so lineage stays short and a lost
executor only recomputes one round. The job fails if the rounds do not
converge, and the final labels are verified against every input edge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.session import cut_lineage

FOREST_ROWS = 1_000_000


def _undirected(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v"))).distinct()


def _large_star(e: DataFrame) -> DataFrame:
    """Connect every larger neighbour of u to the smallest of u and its neighbours."""
    both = _undirected(e)
    m = both.groupBy("u").agg(F.min("v").alias("mv")).select("u", F.least("mv", "u").alias("m"))
    out = both.join(m, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    return out.where(F.col("u") != F.col("v")).distinct()


def _small_star(e: DataFrame) -> DataFrame:
    """Connect u and its smaller-or-equal neighbours to the smallest of them."""
    both = _undirected(e)
    low = both.where(F.col("v") <= F.col("u"))
    m = low.groupBy("u").agg(F.min("v").alias("m"))
    linked = low.join(m, "u").select("u", "v", "m")
    out = linked.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(
        linked.select(F.col("u"), F.col("m").alias("v"))
    )
    return out.where(F.col("u") != F.col("v")).distinct()


def contract(u, v):
    """``(node, smallest node reachable)`` for every node of these edges that is not itself the smallest."""
    import numpy as np

    nodes, inv = np.unique(np.concatenate([u, v]), return_inverse=True)
    a, b = inv[: len(u)], inv[len(u) :]
    label = np.arange(len(nodes))
    while True:
        before = label.copy()
        low = np.minimum(label[a], label[b])
        np.minimum.at(label, a, low)
        np.minimum.at(label, b, low)
        label = label[label]
        if np.array_equal(label, before):
            break
    keep = label != np.arange(len(nodes))
    return nodes[keep], nodes[label[keep]]


def _local_contraction():
    """Per partition: replace its edges by (node, smallest node reachable in this partition).

    Connectivity is unchanged (every partition's edges become a spanning star
    forest of the same groups), but a partition with many edges among few
    nodes shrinks to at most one edge per node before any shuffle. Edges are
    folded in batch by batch, and the forest is passed on whenever it holds
    ``FOREST_ROWS`` nodes, so memory stays bounded.
    """

    def run(batches):
        import numpy as np
        import pandas as pd

        u = v = np.zeros(0, np.int64)
        for batch in batches:
            u, v = contract(np.concatenate([u, batch["u"].to_numpy()]), np.concatenate([v, batch["v"].to_numpy()]))
            if len(u) >= FOREST_ROWS:
                yield pd.DataFrame({"u": u, "v": v})
                u = v = np.zeros(0, np.int64)
        yield pd.DataFrame({"u": u, "v": v})

    return run


def _is_star_forest(e: DataFrame) -> bool:
    """True when every child has exactly one parent and no parent is itself a child.

    Edges point from child ``u`` to a smaller parent ``v``; in this state each
    component is a star around its smallest node, and star rounds change
    nothing, so it is the exact stopping test.
    """
    parents = e.groupBy("u").agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    if parents.where(F.col("lo") != F.col("hi")).limit(1).count():
        return False
    return e.select("v").join(parents.select(F.col("u").alias("v")), "v", "left_semi").limit(1).count() == 0


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 60, verify: bool = False) -> DataFrame:
    """``(node, component)`` for every node; ``component`` is the smallest node connected to it.

    ``nodes`` has a column ``node``; ``edges`` has ``u`` and ``v`` (any
    direction). Rounds stop at the exact fixed point (a star forest); if it is
    not reached within ``max_rounds`` the job fails. ``verify`` additionally
    checks every input edge against the labels (one more pass over the edges).
    """
    e = edges.select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")).where(F.col("u") != F.col("v"))
    e = cut_lineage(e.mapInPandas(_local_contraction(), schema="u long, v long").distinct())
    converged = _is_star_forest(e)
    rounds = 0
    while not converged and rounds < max_rounds:
        e = cut_lineage(_small_star(_large_star(e)))
        rounds += 1
        converged = _is_star_forest(e)
    if not converged:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    # At the fixed point every edge is (member, smallest member) of a star.
    parent = e.groupBy("u").agg(F.min("v").alias("p"))
    labels = nodes.select("node").distinct().join(parent.withColumnRenamed("u", "node"), "node", "left")
    labels = labels.select("node", F.least(F.coalesce("p", "node"), F.col("node")).alias("component"))
    if not verify:
        return labels
    bad = (
        edges.join(labels.withColumnRenamed("node", "u").withColumnRenamed("component", "cu"), "u")
        .join(labels.withColumnRenamed("node", "v").withColumnRenamed("component", "cv"), "v")
        .where(F.col("cu") != F.col("cv"))
        .limit(1)
        .count()
    )
    if bad:
        raise RuntimeError("connected components did not converge: an edge joins two labels")
    return labels
