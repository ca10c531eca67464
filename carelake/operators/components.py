"""Connected components by alternating star joins.

Each round points every node's larger neighbours at the smallest node in its
neighbourhood, then does the same for the smaller ones, until every component is
a star around its smallest node. The number of rounds grows with the logarithm of
a component's size, not with the length of its chains. Each step is a minimum
per node, summed up before the shuffle, and a join, so a node with very many
neighbours does not meet in one task. Rounds are checkpointed to the shared
folder, which cuts the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.session import shared_dir


#: Rows that one task of a round should have at least; many tiny tasks cost more than they do.
_ROWS_PER_TASK = 20_000


def compact_checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` and read them back in no more tasks than they are worth."""
    rows = rows.checkpoint()
    return rows.coalesce(1 + rows.count() // _ROWS_PER_TASK)


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Columns node and component (its smallest node) for all nodes of ``links``.

    ``links`` has a row for each link between nodes ``a`` and ``b``; nulls link
    nothing, and a node linked to itself alone is a component.
    """
    shared_dir(links.sparkSession)
    links = links.select(F.col(a).alias("_a"), F.col(b).alias("_b")).where(F.col("_a").isNotNull() & F.col("_b").isNotNull())
    nodes = links.select("_a").union(links.select("_b")).distinct()
    stars = links.select(F.greatest("_a", "_b").alias("_high"), F.least("_a", "_b").alias("_low"))
    stars = compact_checkpoint(stars.where("_high <> _low").distinct())
    state = _fingerprint(stars)
    while True:
        stars = compact_checkpoint(_small_star(_large_star(stars)))
        before, state = state, _fingerprint(stars)
        if state == before:
            break
    found = nodes.join(stars, F.col("_a") == F.col("_high"), "left")
    return found.select(F.col("_a").alias("node"), F.coalesce("_low", "_a").alias("component"))


def _fingerprint(stars: DataFrame) -> tuple:
    hashed = F.sum(F.xxhash64("_high", "_low").cast("decimal(20,0)"))
    return tuple(stars.agg(F.count("*"), hashed).first())


def _large_star(stars: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node around it."""
    around = stars.select(F.col("_high").alias("_node"), F.col("_low").alias("_next"))
    around = around.union(stars.select(F.col("_low").alias("_node"), F.col("_high").alias("_next")))
    least = around.groupBy("_node").agg(F.min("_next").alias("_least"))
    larger = around.where("_next > _node").join(least, "_node")
    return larger.select(F.col("_next").alias("_high"), F.least("_least", "_node").alias("_low")).distinct()


def _small_star(stars: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = stars.groupBy("_high").agg(F.min("_low").alias("_least"))
    smaller = stars.join(least, "_high").where("_low <> _least")
    moved = smaller.select(F.col("_low").alias("_high"), F.col("_least").alias("_low"))
    return moved.union(least.select("_high", F.col("_least").alias("_low"))).distinct()


def min_label_components(nodes: DataFrame, links: DataFrame, node: str = "node", label: str = "label") -> DataFrame:
    """Component label of every node: the smallest ``label`` in its component.

    ``nodes`` has columns (node, label); ``links`` has (node, link_key) with
    one row per key a node carries: nodes with a common key are connected. Nodes
    without links keep their own label.
    """
    carried = links.select(F.col(node).alias("_node"), "link_key").where(F.col("link_key").isNotNull())
    first = carried.groupBy("link_key").agg(F.min("_node").alias("_first"))
    found = connected_components(carried.join(first, "link_key"), "_node", "_first")
    placed = nodes.select(F.col(node).alias("_node"), F.col(label).alias("_label")).join(
        found.withColumnRenamed("node", "_member"), F.col("_node") == F.col("_member"), "left"
    )
    placed = placed.select("_node", "_label", F.coalesce("component", "_node").alias("_component"))
    labels = placed.groupBy("_component").agg(F.min("_label").alias("_least"))
    return placed.join(labels, "_component").select(F.col("_node").alias(node), F.col("_least").alias(label))
