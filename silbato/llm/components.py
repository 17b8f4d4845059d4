"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from silbato.llm.columns import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Columns node and component, the least node it is linked with, for links in columns a and b.

    Every round each node takes the least component among its neighbours, and
    then that node's own component, so paths shorten quickly. Rounds are
    written out, as later ones build on them. Components of any size are
    spread over all tasks.
    """
    both = stored(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
                  .where("a is not null and b is not null").distinct(), "links")
    found = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("node")).alias("component")),
                   "components")
    while True:
        near = (both.join(found, both.b == found.node).groupBy("a").agg(F.min("component").alias("near")))
        nearest = found.join(near, found.node == near.a).select("node", F.col("component").alias("old"),
                                                                F.least("component", "near").alias("component"))
        above = found.select(F.col("node").alias("component"), F.col("component").alias("higher"))
        new = stored(nearest.join(above, "component", "left")
                     .select("node", "old", F.least("component", F.coalesce("higher", "component")).alias("component")),
                     "components")
        found = new.select("node", "component")
        if new.where("component != old").isEmpty():
            return found
