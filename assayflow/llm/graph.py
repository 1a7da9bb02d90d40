"""Connected components of a link table, as rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayflow.llm.common import settled


def _stars(links: DataFrame, larger: bool) -> DataFrame:
    """Link each node's neighbours (those above or below it) to the smallest id around it."""
    both = links if not larger else links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    hubs = both.groupBy("a").agg(F.least("a", F.min("b")).alias("hub"))
    met = both.join(hubs, "a")
    if larger:
        moved = met.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("hub").alias("b"))
    else:
        moved = met.select(F.col("b").alias("a"), F.col("hub").alias("b")).union(hubs.select("a", F.col("hub").alias("b")))
    return moved.where(F.col("a") > F.col("b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """node and component (the smallest id it is linked with) of every node but the smallest itself.

    ``links`` holds two long ids ``a`` and ``b``.  Each round turns neighbourhoods into stars
    around their smallest ids; a few rounds, as the logarithm of the longest path, leave one
    star per component.  Only a count and a checksum per round reach the driver.
    """
    links = links.where(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    checksum = lambda df: df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    links = settled(links)
    before = checksum(links)
    while before[0]:
        links = settled(_stars(_stars(links, larger=True), larger=False))
        now = checksum(links)
        if now == before:
            break
        before = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
