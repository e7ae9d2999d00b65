"""Grouping series by their features: k-means with a stated start, so that reruns agree."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandkit.operators.ranking import running_sum
from demandkit.session import written

KEY = "series_id"


def standardised(features: DataFrame, columns: list[str]) -> DataFrame:
    """Each column less its mean, over its sample deviation; 0 where all values are equal."""
    stats = features.agg(*(f(c).alias(f"{name}_{c}") for c in columns for name, f in (("mean", F.avg), ("sd", F.stddev_samp)))).first()
    scaled = {c: (F.col(c) - F.lit(stats[f"mean_{c}"])) / F.lit(stats[f"sd_{c}"]) if stats[f"sd_{c}"] else F.lit(0.0) for c in columns}
    return features.withColumns(scaled)


def nearest(columns: list[str], centres: dict[int, list[float]]) -> Column:
    """Squared distance and number of the nearest centre, the lowest number on ties."""
    squares = lambda centre: reduce(Column.__add__, ((F.col(c) - F.lit(x)) * (F.col(c) - F.lit(x)) for c, x in zip(columns, centre)))
    return F.array_min(F.array(*(F.struct(squares(centre).alias("square"), F.lit(k).alias("cluster"))
                                 for k, centre in sorted(centres.items()))))


def clusters(features: DataFrame, columns: list[str], k: int = 4, key: str = KEY) -> DataFrame:
    """``key``, ``cluster`` and ``distance`` to its centre; rows with a null feature are left out.

    The first clusters are equal shares of the order by the first column.  Only the ``k``
    centres travel between rounds, so a round is one pass over the features.
    """
    known = written(features.select(key, *columns).dropna(subset=columns), "cluster_features")
    n = known.count()
    if not n:
        return known.select(key, F.lit(1).alias("cluster"), F.lit(0.0).alias("distance"))
    placed = running_sum(known.withColumn("_one", F.lit(1)), "_one", [F.col(columns[0]).asc(), F.col(key).asc()], "_place")
    rows = written(standardised(placed, columns), "scaled_features")
    own = (F.floor(k * (F.col("_place") - 1) / n) + 1).cast("int")
    while True:
        means = rows.groupBy(own.alias("cluster")).agg(*(F.avg(c).alias(c) for c in columns)).collect()
        best = nearest(columns, {r["cluster"]: [r[c] for c in columns] for r in means})
        if rows.where(best["cluster"] != own).isEmpty():
            return rows.select(key, own.alias("cluster"), F.sqrt(best["square"]).alias("distance"))
        own = best["cluster"]
