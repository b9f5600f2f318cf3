"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.shared import written


def _least(links: DataFrame) -> DataFrame:
    """(node, root): the least neighbour of each node that has a smaller one."""
    return links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root"))


def _link_larger(links: DataFrame) -> DataFrame:
    """Each node's larger neighbours are linked to its least one instead, or to itself if it is less."""
    least = _least(links)
    return links.join(least, links["b"] == least["node"], "left").select("a", F.coalesce("root", "b").alias("b")).distinct()


def _link_smaller(links: DataFrame) -> DataFrame:
    """Each node's smaller neighbours, and itself, are linked to its least one instead."""
    least = _least(links)
    smaller = links.join(least, links["a"] == least["node"]).filter("b <> root").select(F.col("b").alias("a"), F.col("root").alias("b"))
    return smaller.unionByName(least.select(F.col("node").alias("a"), F.col("root").alias("b"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, root) of every node of ``links``, a frame of two long columns a and b, but the roots.

    ``root`` is the least node that can be reached. Two steps alternate until
    neither changes a link: the first shortens paths, the second joins the
    smaller neighbours of a node, which the first never brings together. Links
    never grow in number. Only minima are gathered per node, never its
    neighbours; each step is a written table.
    """
    links = written(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or now[0] == 0:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now
        for step in (_link_larger, _link_smaller):
            links = written(step(links), "links")
