"""Person identity links: connected components of the person / member-id graph.

Each reservation row links a person id and a member id.  Components are
found with the alternating large-star / small-star rounds of Kiveris et al.
(2014, "Connected Components in MapReduce and Beyond"), which converge in
O(log^2 n) rounds whatever the graph's diameter.  Every round is a pair of
aggregations and joins over the edge list; the edge list is checkpointed to
the shared checkpoint folder each round so lineage stays short and a lost
executor costs one round, not the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kissa.session import ensure_checkpoint_dir


def _undirected(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _large_star(edges: DataFrame) -> DataFrame:
    both = _undirected(edges)
    low = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    return (both.join(low, on="u").where(F.col("v") > F.col("u"))
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    both = _undirected(edges)
    down = both.where(F.col("v") <= F.col("u"))
    low = down.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    linked = (down.join(low, on="u").select(F.col("v").alias("u"), F.col("m").alias("v"))
              .unionByName(low.select("u", F.col("m").alias("v"))))
    return linked.where(F.col("u") != F.col("v")).distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of an undirected edge list (u, v).

    The component id is the smallest node of the component.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    current = edges.where(F.col("u") != F.col("v")).select(
        F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct().checkpoint()
    changed = 1
    while changed:
        nxt = _small_star(_large_star(current)).checkpoint()
        changed = nxt.exceptAll(current).limit(1).count() + current.exceptAll(nxt).limit(1).count()
        current = nxt
    nodes = edges.select(F.col("u").alias("node")).unionByName(edges.select(F.col("v").alias("node"))).distinct()
    labels = current.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return (nodes.join(labels, on="node", how="left")
            .select("node", F.coalesce("component", "node").alias("component")))


def person_identity_links(reservations: DataFrame) -> DataFrame:
    """Group person ids tied together by shared member ids.

    The group id is the smallest person id of the group; member_ids and persons
    count the group's distinct member ids and person ids.
    """
    pairs = (reservations.where(F.col("connected_id").isNotNull() & F.col("member_id").isNotNull())
             .select("connected_id", "member_id").distinct())
    edges = pairs.select(F.concat(F.lit("p:"), F.col("connected_id")).alias("u"),
                         F.concat(F.lit("m:"), F.col("member_id").cast("string")).alias("v"))
    comp = components(edges)
    persons = (comp.where(F.col("node").startswith("p:"))
               .select(F.expr("substring(node, 3)").alias("connected_id"), "component"))
    members = (comp.where(F.col("node").startswith("m:"))
               .select(F.expr("substring(node, 3)").alias("member_id"), "component"))
    per_group = (persons.groupBy("component")
                 .agg(F.min("connected_id").alias("group_id"), F.count(F.lit(1)).alias("persons"))
                 .join(members.groupBy("component").agg(F.count(F.lit(1)).alias("member_ids")),
                       on="component", how="left"))
    return (persons.join(per_group, on="component")
            .select("connected_id", "group_id",
                    F.coalesce("member_ids", F.lit(0)).cast("long").alias("member_ids"),
                    F.col("persons").cast("long").alias("persons")))
