"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentiflow.llm.stored import stored


def components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in `links` (a, b); component is the smallest id reachable.

    Every round gives a node the smallest label among its neighbours and then the
    label of that label, so chains shorten to a fraction of their length each time.
    Labels are written to the shared folder between rounds; only the number of
    changed labels comes to the driver.  No links give no rows.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a"))
                  .where("a <> b").distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("id"))
                    .agg(F.least(F.min("b"), F.first("a")).alias("component")), "labels")
    while True:
        near = (both.join(labels.withColumnRenamed("id", "b"), "b")
                .groupBy(F.col("a").alias("id")).agg(F.min("component").alias("near")))
        lower = (labels.join(near, "id")
                 .select("id", F.col("component").alias("was"),
                         F.least("component", "near").alias("component")))
        jump = labels.select(F.col("id").alias("component"), F.col("component").alias("next"))
        moved = stored(lower.join(jump, "component", "left")
                       .select("id", "was", F.least("component", "next").alias("component")),
                       "labels")
        labels = moved.select("id", "component")
        if moved.where("component < was").isEmpty():
            return labels
