"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.tables import keep


def connected_components(edges: DataFrame, job: str = "components") -> DataFrame:
    """(node, component) for every node of ``edges``, whose first two columns are its ends.

    The component is the smallest node that can be reached.  Edges with a NULL end are
    ignored; a node that only links to itself is its own component; no edges give no rows.

    Large-star and small-star steps alternate until every node points straight at the
    smallest node of its component, which takes a number of rounds logarithmic in the
    graph's size.  Edges never outnumber the first round's, a hub's minimum is aggregated
    before the shuffle, and its edges meet that minimum in a join that adaptive execution
    can split.
    """
    a, b = (F.col(c) for c in edges.columns[:2])
    ends = edges.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
    links = keep(ends.where(a.isNotNull() & b.isNotNull()).distinct(), job)
    alone = links.where("high = low").select(F.col("low").alias("node"))
    links = links.where("high > low")
    state = None
    while (now := _state(links)) != state:
        state = now
        links = keep(_small_star(_large_star(links)), job)
    linked = links.select(F.col("high").alias("node"), F.col("low").alias("component"))
    roots = links.select(F.col("low").alias("node")).union(alone).distinct()
    roots = roots.join(links.select(F.col("high").alias("node")), "node", "left_anti")
    return linked.union(roots.select("node", F.col("node").alias("component")))


def _state(links: DataFrame) -> tuple:
    """Count and order-free hash of the edges: equal only when a round changed nothing."""
    each = F.xxhash64("high", "low")
    return tuple(links.agg(F.count("*"), F.bit_xor(each), F.sum(F.shiftright(each, 20))).first())


def _large_star(links: DataFrame) -> DataFrame:
    """Every node's larger neighbours point at the smallest node it knows."""
    known = links.select(F.col("low").alias("hub"), F.col("low").alias("seen")).union(
        links.select("high", "low"))
    least = known.groupBy("hub").agg(F.min("seen").alias("least"))
    moved = links.join(least, F.col("low") == F.col("hub"))
    return moved.select("high", F.col("least").alias("low")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """A node and its smaller neighbours point at the smallest of them."""
    least = links.groupBy(F.col("high").alias("hub")).agg(F.min("low").alias("least"))
    moved = links.join(least, F.col("high") == F.col("hub")).where("low > least")
    return (moved.select(F.col("low").alias("high"), F.col("least").alias("low"))
            .union(least.select("hub", "least")).distinct())
