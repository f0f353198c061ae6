"""Connected components of a graph too large for one machine.

Alternates two steps on a table of links until it holds only stars.  In the
first every node hands its larger neighbours to the smallest node it knows; in
the second it hands over its smaller ones.  Each step is an aggregation and a
join, so no task ever holds all links of a node, and each result is written to
the shared folder, so a lost executor costs one step at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.session import stage_table


def _towards_smallest(links: DataFrame, larger: bool) -> DataFrame:
    """Links from neighbours to the smallest node next to (or at) their common node."""
    both = links.select("node", "other").union(links.select("other", "node")).toDF("node", "other")
    if not larger:
        both = both.where(F.col("other") < F.col("node"))
    least = both.groupBy("node").agg(F.min("other").alias("found")).select(
        F.col("node").alias("at"), F.least("node", "found").alias("least"))
    moved = both.join(least, F.col("node") == F.col("at"))
    if larger:
        return moved.where(F.col("other") > F.col("node")).select(F.col("other").alias("node"), F.col("least").alias("other"))
    own = least.select(F.col("at").alias("node"), F.col("least").alias("other"))
    return moved.select(F.col("other").alias("node"), F.col("least").alias("other")).union(own)


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of the links ``(node, other)``.

    ``component`` is the smallest node reachable.  Links of a node to itself
    and repeated links are allowed; links with a null end are ignored.  A node
    linked only to itself is not returned, nor is any node of an empty table.
    """
    links = links.toDF("node", "other").where(F.col("node") != F.col("other")).distinct()
    links, before = stage_table(links, "links"), None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        for larger in (True, False):
            # Written after each step: a plan of both would join, and broadcast, the first one's links many times over.
            links = stage_table(_towards_smallest(links, larger).where(F.col("node") != F.col("other")).distinct(), "links")
    members = links.select("node", F.col("other").alias("component"))
    return members.union(links.select("other", "other").distinct())
