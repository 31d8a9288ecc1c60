"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.frames import saved


def components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach, from links of columns a and b: columns id and component.

    Each round takes the smallest label next to an id and then that label's own label, so even long chains end
    after few rounds. Labels stay in tables; the driver only learns whether one of them changed.
    """
    both = links.select("a", "b").unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    both = saved(both)
    labels = saved(both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("label")).withColumnRenamed("a", "id"))
    while True:
        near = both.join(labels, both["b"] == labels["id"]).groupBy("a").agg(F.min("label").alias("near"))
        near = near.join(labels, near["a"] == labels["id"]).select(
            "id", "label", F.least("label", "near").alias("near"))
        jump = labels.select(F.col("id").alias("near"), F.col("label").alias("far"))
        step = saved(near.join(jump, "near").select("id", F.least("near", "far").alias("new"), "label"))
        labels = step.select("id", F.col("new").alias("label"))
        if step.where("new <> label").isEmpty():
            return labels.withColumnRenamed("label", "component")
