"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.sources.files import stored


def connected_components(links: DataFrame, label: str = "components") -> DataFrame:
    """(node, root) for every node that is linked with a smaller one, where root is the
    smallest node of its component. ``links`` has two columns of one type that has an order.

    Links turn into stars step by step: first every node's larger neighbours are linked
    with its smallest neighbour, then its smaller ones. This takes about log2 steps of the
    longest chain, moves no more links than there were, and ends when a step changes none.
    """
    a, b = links.columns
    links = stored(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
                   .where("node != root").distinct(), label)
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links
        before = state
        around = links.union(links.select("root", "node")).toDF("center", "near")
        least = around.groupBy("center").agg(F.min("near").alias("low"))
        larger = (around.join(least, "center").where("near > center")
                  .select(F.col("near").alias("node"), F.least("low", "center").alias("root")).distinct())
        least = larger.groupBy("node").agg(F.min("root").alias("low"))
        smaller = larger.join(least, "node").select(
            F.when(F.col("root") == F.col("low"), F.col("node")).otherwise(F.col("root")).alias("node"),
            F.col("low").alias("root"))
        links = stored(smaller.distinct(), label)
