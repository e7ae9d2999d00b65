"""Small hand-checked cases for the relational and series operators."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from demandkit.operators import evaluate, forecast, ranking, sales, series

D0 = dt.date(2024, 1, 1)


def day(i: int) -> dt.date:
    return D0 + dt.timedelta(days=i)


def test_exclusion_keeps_null_invoice(spark):
    lines = spark.createDataFrame([("a",), ("b",), (None,)], "invoice_no string")
    excl = spark.createDataFrame([("a",)], "invoice_no string")
    from demandkit.operators.joins import exclude_keys
    got = sorted((r[0] or "") for r in exclude_keys(lines, excl, "invoice_no").collect())
    assert got == ["", "b"]


def test_variants_roll_up_to_one_order(spark):
    rows = [("1", "10001", 2, Decimal("1.500")), ("1", "10001A", 3, Decimal("2.000"))]
    df = spark.createDataFrame(rows, "invoice_no string, stock_code string, quantity long, unit_price decimal(12,3)")
    df = df.withColumn("invoice_ts", F.lit("2024-01-02 10:00:00").cast("timestamp_ntz"))
    roll = sales.invoice_product_rollup(sales.with_sale_columns(df))
    tot = sales.product_totals(roll).collect()
    assert len(tot) == 1 and tot[0]["orders"] == 1 and tot[0]["quantity"] == 5
    assert tot[0]["revenue"] == Decimal("9.000")


def _totals(spark, revenues, orders=None):
    orders = orders or [1] * len(revenues)
    rows = [(f"p{i}", Decimal(r), o) for i, (r, o) in enumerate(zip(revenues, orders))]
    return spark.createDataFrame(rows, "product_code string, revenue decimal(38,3), orders long")


def test_pareto_cut_is_inclusive(spark):
    out = ranking.pareto_class(_totals(spark, ["50", "30", "15", "5"])).orderBy("product_code").collect()
    assert [r["cls"] for r in out] == ["A", "A", "B", "B"]
    out = ranking.pareto_class(_totals(spark, ["90", "10"])).orderBy("product_code").collect()
    assert [r["cls"] for r in out] == ["B", "B"]


def test_order_axis_splits_ties(spark):
    out = ranking.two_axis_classes(_totals(spark, ["5", "4", "3", "2", "1"])).orderBy("product_code").collect()
    assert [r["hl"] for r in out] == ["H", "H", "H", "H", "L"]


def test_running_sum_matches_cumsum_across_partitions(spark):
    rows = [(f"k{i:04d}", i % 7) for i in range(500)]
    df = spark.createDataFrame(rows, "code string, v long")
    out = ranking.running_sum(df, "v", [F.col("v").desc(), F.col("code").asc()], "run", num_partitions=5)
    got = [r["run"] for r in out.orderBy(F.col("v").desc(), "code").collect()]
    expect, acc = [], 0
    for _c, v in sorted(rows, key=lambda r: (-r[1], r[0])):
        acc += v
        expect.append(acc)
    assert got == expect


def test_top_k_with_and_without_ties(spark):
    df = spark.createDataFrame([(9,), (7,), (7,), (1,)], "x long")
    assert ranking.top_k(df, [F.col("x").desc()], 2).count() == 2
    assert ranking.top_k_with_ties(df, "x", 2).count() == 3


def test_gaps_own_and_full_span(spark):
    rows = [(1, day(1), 1.0), (1, day(2), 1.0), (1, day(5), 1.0), (2, day(2), 1.0), (2, day(3), 1.0)]
    df = spark.createDataFrame(rows, "series_id long, ds date, y double")
    own = {(r[0], r[1], r[2]) for r in series.count_gaps(df, full=False).collect()}
    full = {(r[0], r[1], r[2]) for r in series.count_gaps(df, full=True).collect()}
    assert own == {(1, day(3), day(4))}
    assert full == {(1, day(3), day(4)), (2, day(1), day(1)), (2, day(4), day(5))}


def test_fill_forward(spark):
    rows = [(1, day(i), v) for i, v in enumerate([None, 3.0, None, None, 8.0])]
    df = spark.createDataFrame(rows, "series_id long, ds date, y double")
    out = series.fill_forward(df).orderBy("ds").collect()
    assert [r["y_filled"] for r in out] == [None, 3.0, 3.0, 3.0, 8.0]


def test_quartiles_and_fences(spark):
    vals = [1, 2, 3, 4, 5, 6, 7, 19, 20]
    df = spark.createDataFrame([(1, day(i), float(v)) for i, v in enumerate(vals)], "series_id long, ds date, y double")
    q = series.quartiles_iqr(df).collect()[0]
    assert (q["q1"], q["q3"]) == (3.0, 7.0)
    flagged = series.fence_flags(df, "y").where("is_outlier").collect()
    assert [r["y"] for r in flagged] == [20.0]


def test_holdout_split_counts(spark):
    df = spark.createDataFrame([(1, day(i), 1.0) for i in range(100)], "series_id long, ds date, y double")
    out = series.holdout_split(df, F.lit(day(99)))
    counts = {r["split"]: r["count"] for r in out.groupBy("split").count().collect()}
    assert counts == {"train": 44, "test": 28, "validate": 28}


def test_acf_small_case(spark):
    df = spark.createDataFrame([(1, day(i), float(v)) for i, v in enumerate([1, 2, 3, 4, 5])],
                               "series_id long, ds date, y double")
    out = {r["lag"]: r["acf"] for r in series.autocorrelation(df, 28).collect()}
    assert sorted(out) == [1, 2, 3, 4]
    for lag, want in {1: 0.4, 2: -0.1, 3: -0.4, 4: -0.4}.items():
        assert abs(out[lag] - want) < 1e-12


def test_constant_series_has_null_acf(spark):
    df = spark.createDataFrame([(1, day(i), 0.1) for i in range(10)], "series_id long, ds date, y double")
    assert all(r["acf"] is None for r in series.autocorrelation(df, 5).collect())


def test_snaive_small_case(spark):
    df = spark.createDataFrame([(1, day(i), float(i + 1)) for i in range(14)], "series_id long, ds date, y double")
    out = forecast.snaive(df, horizon=8).orderBy("h").collect()
    assert [r["mean"] for r in out] == [8.0, 9.0, 10.0, 11.0, 12.0, 13.0, 14.0, 8.0]
    assert [r["variance"] for r in out] == [49.0] * 7 + [98.0]


def test_mape_skips_zero_actuals(spark):
    df = spark.createDataFrame([(1, 100.0, 110.0), (1, 200.0, 150.0), (1, 0.0, 5.0)],
                               "series_id long, actual double, mean double")
    r = evaluate.mape_scores(df, ["series_id"]).collect()[0]
    assert (r["n_scored"], r["n_zero"]) == (2, 1) and abs(r["mape"] - 17.5) < 1e-12


def test_bagged_mean_counts_successful_replicates(spark):
    rows = [(1, 1, day(1), 1, 10.0), (1, 2, day(1), 1, 20.0), (1, 3, day(1), 1, None)]
    df = spark.createDataFrame(rows, "series_id long, rep int, ds date, h int, mean double")
    r = evaluate.bagged_mean(df).collect()[0]
    assert r["mean"] == 15.0 and r["n_reps"] == 2


def test_gap_fill_keeps_every_date(spark):
    rows = [(1, day(0), 1.0), (1, day(3), None), (1, day(3), 4.0), (2, day(10), 2.0)]
    df = spark.createDataFrame(rows, "series_id long, ds date, y double")
    out = series.fill_gaps(series.day_values(df)).orderBy("series_id", "ds").collect()
    assert [(r["series_id"], r["ds"], r["y"], r["was_gap"]) for r in out] == [
        (1, day(0), 1.0, False), (1, day(1), None, True), (1, day(2), None, True), (1, day(3), 4.0, False),
        (2, day(10), 2.0, False)]


def test_damaged_workbook_raises_only_its_own_error():
    import pytest

    from demandkit.functions import xlsx
    for content in (b"", b"PK\x03\x04 made-up damaged bytes", bytes(100)):
        with pytest.raises(xlsx.WorkbookError):
            xlsx.decode(content)


def test_series_are_dealt_over_all_partitions_however_small(spark):
    rows = spark.range(100).select(F.col("id").alias("series_id"))
    assert series.by_series(rows).rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
