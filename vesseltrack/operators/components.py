"""Connected components of a graph whose links are a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vesseltrack.session import stored


def _stars(links: DataFrame, keep_centre: bool) -> DataFrame:
    """Hang the neighbours of every ``a`` on the smallest of them and ``a`` itself."""
    least = links.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
    moved = links.join(least, "a")
    hung = moved.where("a < b" if keep_centre else "a > b").select(F.col("b").alias("a"), F.col("m").alias("b"))
    if not keep_centre:
        hung = hung.union(least.select("a", F.col("m").alias("b")))
    return hung.where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (columns ``a, b``); the component is the
    smallest node that links reach. Nodes linked only with themselves are left out.

    Neighbours above each node, then those below it, are hung on its smallest neighbour until
    every component is a star. That takes rounds in the order of the logarithm of the longest
    path, each one a few joins and aggregates; no task holds a component."""
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    state = None
    while True:
        links = stored(links, "links")
        now = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            break
        state = now
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        links = _stars(_stars(both, keep_centre=True), keep_centre=False)
    stars = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.union(links.select("b", "b").distinct())
