"""Running shares, Pareto classes and top-k selections.

A running sum over a total order is the one place a naive window would pull
a whole table into one task.  ``running_sum`` instead range-partitions the
rows on the order, checkpoints them so partition numbers are stable, sums
each partition, joins the per-partition offsets back (broadcast when their
count is proven small) and finishes with a window inside each partition.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandkit.functions.exprs import MONEY
from demandkit.operators.joins import join_checked


def _shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def running_sum(df: DataFrame, value: str, order: list[Column], out: str,
                partition_by: list[str] | None = None,
                num_partitions: int | None = None, total: str | None = None) -> DataFrame:
    """Add ``out`` = sum of ``value`` over all rows up to and including this one.

    Rows advance one at a time in ``order`` (a ROWS frame), so ties in the
    leading sort key still get distinct running values.  With
    ``partition_by`` the sum restarts for each group.  ``order`` must be a
    total order for results to be deterministic.  With ``total`` the group's
    grand total is added too, taken from the per-partition sums so the input
    is not computed again.
    """
    from demandkit.session import shared_dir
    shared_dir(df.sparkSession)  # checkpoint() needs the shared checkpoint folder
    keys = list(partition_by or [])
    n = num_partitions or _shuffle_partitions(df)
    full_order = [F.col(k).asc() for k in keys] + list(order)
    ranged = (df.repartitionByRange(n, *full_order)
              .withColumn("_part", F.spark_partition_id())
              .checkpoint())
    sums = ranged.groupBy("_part", *keys).agg(F.sum(value).alias("_psum"))
    before = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select("_part", *keys, F.sum("_psum").over(before).alias("_offset"),
                          F.sum("_psum").over(Window.partitionBy(*keys)).alias("_grand"))
    # offsets has one row per (partition, group) pair present: the partition
    # count without groups, the group count plus boundary pairs with them.
    # It is broadcast only when that count is proven small.
    within = (Window.partitionBy("_part", *keys).orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    joined = join_checked(ranged, offsets, ["_part", *keys], "left")
    running = F.coalesce(F.col("_offset"), F.lit(0).cast(joined.schema[value].dataType)) \
        + F.sum(value).over(within)
    result = joined.withColumn(out, running.cast(joined.schema[value].dataType))
    if total is not None:
        result = result.withColumn(total, F.col("_grand").cast(joined.schema[value].dataType))
    return result.drop("_part", "_offset", "_grand")


def _within_cut(running: Column, total: Column, cut) -> Column:
    """running <= cut * total, compared exactly as integers or decimals."""
    frac = Fraction(str(cut))
    return running * F.lit(frac.denominator) <= total * F.lit(frac.numerator)


def pareto_labels(df: DataFrame, value: str, order: list[Column], running: str,
                  label: str, cut=0.8, head: str = "A", tail: str = "B") -> DataFrame:
    """Label rows in the head of the Pareto curve of ``value``.

    The row whose running sum first crosses ``cut`` of the total is in the
    tail, and a single row above the cut leaves the head empty.
    """
    labelled = running_sum(df, value, order, running, total="_total")
    return labelled.withColumn(
        label, F.when(_within_cut(F.col(running), F.col("_total"), cut), F.lit(head)).otherwise(F.lit(tail))
    ).drop("_total")


def revenue_order() -> list[Column]:
    return [F.col("revenue").desc(), F.col("product_code").asc()]


def orders_order() -> list[Column]:
    return [F.col("orders").desc(), F.col("revenue").desc(), F.col("product_code").asc()]


def pareto_class(totals: DataFrame, cut=0.8) -> DataFrame:
    """Revenue Pareto label per product: 'A' in the head, 'B' in the tail."""
    out = pareto_labels(totals.select("product_code", "revenue"), "revenue", revenue_order(),
                        "running", "cls", cut)
    return out.select("product_code", "revenue", F.col("running").cast(MONEY).alias("running"), "cls")


def two_axis_classes(totals: DataFrame, cut=0.8) -> DataFrame:
    """A/B by revenue and H/L by orders, and their segment name such as 'AH'."""
    base = totals.select("product_code", "revenue", "orders")
    ab = pareto_labels(base, "revenue", revenue_order(), "_run_rev", "ab", cut, "A", "B")
    hl = pareto_labels(ab, "orders", orders_order(), "_run_ord", "hl", cut, "H", "L")
    return hl.select("product_code", "revenue", "orders", "ab", "hl",
                     F.concat("ab", "hl").alias("segment"))


def share_of_total(totals: DataFrame) -> DataFrame:
    total = totals.agg(F.sum("revenue").alias("_rev_total"), F.sum("orders").alias("_ord_total"))
    joined = totals.crossJoin(F.broadcast(total))  # one-row side
    return joined.select(
        "product_code", "revenue", "orders",
        F.try_divide(F.col("revenue").cast("double"), F.col("_rev_total").cast("double")).alias("revenue_share"),
        F.try_divide(F.col("orders").cast("double"), F.col("_ord_total").cast("double")).alias("orders_share"),
    )


def class_crosstab(classes: DataFrame) -> DataFrame:
    """Products per (ab, hl) cell; both revenue classes always present, empty cells 0."""
    counts = classes.groupBy("ab").agg(
        F.count_if(F.col("hl") == "H").alias("n_h"),
        F.count_if(F.col("hl") == "L").alias("n_l"),
    )
    spark = classes.sparkSession
    both = spark.createDataFrame([("A",), ("B",)], "ab string")
    return (both.join(counts, "ab", "left")
            .select("ab", F.coalesce("n_h", F.lit(0)).cast("bigint").alias("n_h"),
                    F.coalesce("n_l", F.lit(0)).cast("bigint").alias("n_l")))


def top_k(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    """Exactly ``n`` rows (all if fewer) first in ``order``; a distributed top-k."""
    return df.orderBy(*order).limit(n)


def top_k_with_ties(df: DataFrame, value: str, n: int) -> DataFrame:
    """Rows whose ``value`` is at least the n-th largest, so ties at the cut stay."""
    cut = (df.select(value).where(F.col(value).isNotNull())
           .orderBy(F.col(value).desc()).limit(n)
           .agg(F.min(value).alias("_cut")))
    return (df.crossJoin(F.broadcast(cut))  # one-row side
            .where(F.col(value) >= F.col("_cut")).drop("_cut"))


def rank_desc(df: DataFrame, value: str, out: str = "rank") -> DataFrame:
    """1 + the number of rows with a strictly larger value, without a global window.

    Counts per distinct value and their running sum are computed with
    ``running_sum``, then joined back on the value.
    """
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    ranked = running_sum(counts, "_n", [F.col(value).desc()], "_cum")
    ranks = ranked.select(value, (F.col("_cum") - F.col("_n") + 1).cast("int").alias(out))
    return df.join(ranks, value, "left")
