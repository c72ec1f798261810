"""Connected components of links between rows, in a number of steps that grows with their logarithm."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipcheck.llm.blocks import stored


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Point neighbours to the smallest one: the larger neighbours of each node, or the smaller ones and itself."""
    turned = links.select(F.col("low").alias("node"), F.col("high").alias("near"))
    both = links.select(F.col("high").alias("node"), F.col("low").alias("near"))
    sides = both.unionAll(turned) if large else both
    least = sides.groupBy("node").agg(F.least(F.min("near"), F.col("node")).alias("least"))
    if large:
        moved = sides.where(F.col("near") > F.col("node")).join(least, "node").select(F.col("near").alias("high"), F.col("least").alias("low"))
    else:
        moved = (sides.join(least, "node").select(F.col("near").alias("high"), F.col("least").alias("low"))
                 .unionAll(least.select(F.col("node").alias("high"), F.col("least").alias("low"))))
    return moved.where(F.col("high") != F.col("low")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest member of each node's component, as ``node`` and ``root``.

    ``links`` has two columns of numbers.  Roots themselves have no row.
    """
    a, b = links.columns
    links = stored(links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
                   .where(F.col("high") != F.col("low")).distinct(), "links")
    before = None
    while True:
        links = stored(_star(_star(links, large=True), large=False), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("high").alias("node"), F.col("low").alias("root"))
        before = now
