"""Exact and approximate quantiles that scale with the data.

``exact_quantiles`` finds linearly interpolated quantiles (positions
(n - 1) * p of the sorted values) without sorting all rows in one task: it
counts rows per distinct value, runs a distributed running count over the
distinct values, and picks the values whose rank range covers each target
position with a join against the few target positions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandkit.operators.joins import join_checked
from demandkit.operators.ranking import running_sum


def to_long_values(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """One row per (column_name, v) for non-null values of the given expressions."""
    pairs = F.explode(F.array(*[
        F.struct(F.lit(name).alias("column_name"), expr.alias("v")) for name, expr in columns.items()
    ]))
    return df.select(pairs.alias("_p")).select("_p.column_name", "_p.v").where(F.col("v").isNotNull())


def exact_quantiles(values: DataFrame, probs: list[float], key: str = "column_name",
                    value: str = "v") -> DataFrame:
    """Per ``key``: n and the interpolated quantile ``q{i}`` for each of ``probs``.

    ``values`` holds one row per observation; keys without values are absent.
    """
    counts = values.groupBy(key, value).agg(F.count(F.lit(1)).alias("_cnt"))
    cum = running_sum(counts, "_cnt", [F.col(value).asc()], "_cum", partition_by=[key], total="_n")
    # group sizes come from the checkpointed counts, not from another pass over the input
    sizes = cum.groupBy(key).agg(F.max("_n").alias("n"))
    # Target positions: for each key and prob, the floor and ceiling ranks.
    targets = sizes.select(
        key, "n",
        F.explode(F.array(*[
            F.struct(F.lit(i).alias("qi"), F.lit(float(p)).alias("p")) for i, p in enumerate(probs)
        ])).alias("_t"),
    ).select(key, "n", "_t.qi", "_t.p",
             ((F.col("n") - 1) * F.col("_t.p")).alias("pos"))
    targets = targets.select(
        "*",
        F.floor("pos").cast("long").alias("lo_rank"),
        F.ceil("pos").cast("long").alias("hi_rank"),
    )
    ranks = targets.select(key, "qi", F.explode(F.array(
        F.struct(F.lit("lo").alias("side"), F.col("lo_rank").alias("rank")),
        F.struct(F.lit("hi").alias("side"), F.col("hi_rank").alias("rank")),
    )).alias("_r")).select(key, "qi", "_r.side", "_r.rank")
    # ranks has keys * len(probs) * 2 rows: broadcast while that is proven
    # small, so one key's many distinct values are not pulled into one task;
    # with many keys it is a shuffle join on the key.
    ranks = ranks.withColumnRenamed(key, "_tkey")
    covering = join_checked(
        cum, ranks,
        (F.col(key) == F.col("_tkey")) & (F.col("rank") >= F.col("_cum") - F.col("_cnt"))
        & (F.col("rank") < F.col("_cum")),
    ).select(F.col("_tkey").alias(key), "qi", "side", F.col(value).cast("double").alias("qv"))
    picked = covering.groupBy(key, "qi").agg(
        F.max(F.when(F.col("side") == "lo", F.col("qv"))).alias("lo_v"),
        F.max(F.when(F.col("side") == "hi", F.col("qv"))).alias("hi_v"),
    )
    interp = targets.join(picked, [key, "qi"]).select(
        key, "n", "qi",
        (F.col("lo_v") + (F.col("pos") - F.col("lo_rank")) * (F.col("hi_v") - F.col("lo_v"))).alias("q"),
        "lo_v", "hi_v",
    )
    wide = interp.groupBy(key, "n").agg(*[
        F.max(F.when(F.col("qi") == i, F.col("q"))).alias(f"q{i}") for i in range(len(probs))
    ] + [
        F.max(F.when(F.col("qi") == i, F.col("lo_v"))).alias(f"lo{i}") for i in range(len(probs))
    ] + [
        F.max(F.when(F.col("qi") == i, F.col("hi_v"))).alias(f"hi{i}") for i in range(len(probs))
    ])
    return wide


def approx_quantiles(values: DataFrame, probs: list[float], key: str = "column_name",
                     value: str = "v", accuracy: int = 10_000) -> DataFrame:
    """Per ``key``: exact n and ``percentile_approx`` estimates in one aggregation pass.

    With the default accuracy the rank error is at most n / 10000.
    """
    return values.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(value, probs, accuracy).alias("qs"),
    )
