"""Connected components of a graph held as a table of links."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobpulse.llm.shared import stored


def components(links: DataFrame) -> DataFrame:
    """(id, component) of every node of links (a, b): the smallest id it can reach.

    Every round takes the smallest label among a node and its neighbours, then the
    label of that label, so long chains shorten by half. It ends when none changes.
    """
    both = stored(links.select("a", "b").unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b"))), "links")
    labels = stored(both.groupBy(F.col("a").alias("id")).agg(F.least(F.first("a"), F.min("b")).alias("component")), "labels")
    while True:
        near = (
            both.join(labels, both.b == labels.id)
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("component").alias("near"))
        )
        own = labels.join(near, F.col("id") == F.col("node")).select(
            "id", F.col("component").alias("old"), F.least("component", "near").alias("new")
        )
        further = labels.select(F.col("id").alias("new"), "component")
        moved = stored(own.join(further, "new").select("id", "old", F.least("new", "component").alias("component")), "labels")
        labels = moved.select("id", "component")
        if moved.filter("old != component").isEmpty():
            return labels
