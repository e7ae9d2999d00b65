"""Connected components of an edge list, kept in tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandkit.llm.tables import beside, written


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every end of ``edges`` (``a``, ``b``).

    Every round, each node takes the smallest label among its neighbours and then that
    node's own label.  Long chains so need few rounds.  All state is in written tables.
    """
    both = edges.select("a", "b").unionAll(edges.select("b", "a")).where("a != b").distinct()
    both = written(both.toDF("node", "near"), "edges")
    labels = written(both.groupBy("node").agg(F.least("node", F.min("near")).alias("component")), "labels")
    while True:
        own = beside(labels)
        near = both.join(own.withColumnRenamed("node", "near"), "near").groupBy("node").agg(F.min("component").alias("low"))
        lower = near.join(own, "node").select("node", F.least("component", "low").alias("component"),
                                              F.col("component").alias("was"))
        jump = own.select(F.col("node").alias("component"), F.col("component").alias("next"))
        new = written(lower.join(jump, "component", "left").select(
            "node", F.coalesce("next", "component").alias("component"), "was"), "labels")
        labels = new.select("node", "component")
        if new.where("component != was").isEmpty():
            return labels
