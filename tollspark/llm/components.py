"""Connected components of links that are too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """``doc`` and ``component``, the smallest id that links lead to, for every
    id in the columns ``a`` and ``b`` of ``links``.

    Each round takes the smallest component among the neighbours and then that
    component's own, so a chain shrinks by a factor with every round.
    """
    both = links.select("a", "b").union(links.select("b", "a")).distinct().checkpoint()
    found = both.groupBy("a").agg(F.least("a", F.min("b")).alias("component")).withColumnRenamed("a", "doc").checkpoint()
    while True:
        near = (both.join(found.withColumnRenamed("doc", "b"), "b").groupBy("a")
                .agg(F.min("component").alias("near")).withColumnRenamed("a", "doc"))
        closer = found.join(near, "doc").select("doc", F.col("component").alias("old"),
                                                F.least("component", "near").alias("via"))
        jump = found.select(F.col("doc").alias("via"), F.col("component").alias("end"))
        moved = closer.join(jump, "via").select("doc", "old", F.least("via", "end").alias("component")).checkpoint()
        found = moved.select("doc", "component")
        if moved.where("component <> old").isEmpty():
            return found
