"""Connected components of a table of links, found by Spark joins alone.

Links are turned into stars around each component's smallest id by two steps in turn:
the large step ties every larger neighbour of a node to the node's smallest one, the
small step does so for the node and its smaller neighbours.  Hub nodes only ever meet
one aggregated row of their own, so a component may hold any share of all rows.  Links that
form stars already, as most pairs do, take no step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetally.llm.storage import stored


def _smallest(links: DataFrame) -> DataFrame:
    """(node, smallest): the smallest value of b for each a of links (a, b)."""
    return links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("smallest"))


def _tidy(links: DataFrame) -> DataFrame:
    return stored(links.where("a != b").distinct(), "links")


def _are_stars(links: DataFrame) -> bool:
    """Whether every larger end of links (a, b), a > b, has no other link."""
    ends = [F.struct(F.col(x).alias("node"), F.lit(x == "a").alias("larger")) for x in ("a", "b")]
    nodes = links.select(F.explode(F.array(*ends)).alias("end")).groupBy("end.node").agg(
        F.count("*").alias("n"), F.max("end.larger").alias("larger")
    )
    return nodes.agg(F.count_if(F.col("larger") & (F.col("n") > 1))).first()[0] == 0


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component_id) of every id in links (a, b): the smallest id that it is tied to.

    Links may repeat, point either way or from an id to itself; a null end is no link.
    """
    known = links.where("a is not null and b is not null")
    links = _tidy(known.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    while not _are_stars(links):
        large = links.join(_smallest(links), F.col("b") == F.col("node"), "left").select(
            "a", F.coalesce("smallest", "b").alias("b")
        )
        small = large.join(_smallest(large), F.col("a") == F.col("node"))
        links = _tidy(
            small.select(F.explode(F.array("a", "b")).alias("a"), F.col("smallest").alias("b"))
        )
    hubs = links.select(F.col("b").alias("id"), F.col("b").alias("component_id")).distinct()
    return links.select(F.col("a").alias("id"), F.col("b").alias("component_id")).unionAll(hubs)
