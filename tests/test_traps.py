"""Regression tests for semantic edge cases and for independence from partitioning."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from demandkit.functions.exprs import is_number_text, to_number
from demandkit.operators import  evaluate, profile, series
from demandkit.operators.evaluate import mape_scores as scores
from demandkit.plans import demand as plans
from demandkit.plans import evaluation, modelling
from demandkit.sources import tables

from .conftest import tables_dir

D0 = dt.date(2024, 1, 1)


def test_suffixed_codes_are_not_numbers(spark):
    df = spark.createDataFrame([("8421F",), ("8421D",), ("GIFTW",), ("10002",), ("-1.5",), (".",)], "s string")
    got = {r["s"]: (r["ok"], r["x"]) for r in df.select("s", is_number_text("s").alias("ok"),
                                                        to_number("s").alias("x")).collect()}
    assert got["8421F"] == (False, None) and got["8421D"] == (False, None) and got["GIFTW"] == (False, None)
    assert got["10002"] == (True, 10002.0) and got["-1.5"] == (True, -1.5) and got["."] == (False, None)


def test_masking_keeps_first_and_last_dates(spark):
    vals = [100.0] + [1.0, 2.0, 1.5, 2.5, 1.2, 1.8, 2.2, 1.1, 1.9] + [90.0]
    df = spark.createDataFrame([(1, D0 + dt.timedelta(days=i), v) for i, v in enumerate(vals)],
                               "series_id long, ds date, remainder double")
    out = series.fence_flags(df, "remainder").orderBy("ds").collect()
    assert len(out) == len(vals) and out[0]["is_outlier"] and out[-1]["is_outlier"]


def test_day_values_ignore_row_order(spark):
    demand = tables.daily_demand(spark, tables_dir("odd"))
    a = series.day_values(demand).orderBy("series_id", "ds").collect()
    b = series.day_values(demand.orderBy(F.rand(7)).repartition(5)).orderBy("series_id", "ds").collect()
    assert a == b


@pytest.fixture(scope="module")
def small_tables(spark, tmp_path_factory):
    """Demand and a stored forecast of two series, made up for the tests."""
    folder = str(tmp_path_factory.mktemp("small"))
    demand = [(key, D0 + dt.timedelta(days=k), 20.0 + key * (k % 7) + k / 9) for key in (1, 2) for k in range(90)]
    spark.createDataFrame(demand, tables.DAILY_DEMAND).write.parquet(f"{folder}/daily_demand.parquet")
    ahead = [(1, "ses", None, D0 + dt.timedelta(days=89 + h), h, 25.0, 4.0) for h in range(1, 29)]
    spark.createDataFrame(ahead, tables.FORECAST_ROWS).write.parquet(f"{folder}/forecast_rows.parquet")
    return folder


def test_rows_are_dealt_before_they_are_grouped_by_day(spark, small_tables):
    """Grouped where they are scanned, a task would hold all days of its part of a file."""
    demand, forecasts = tables.daily_demand(spark, small_tables), plans._forecasts(spark, small_tables)
    for grouped in (series.prepared_series(demand), evaluate.actuals(demand), forecasts):
        plan = grouped._jdf.queryExecution().executedPlan().toString()
        assert "Aggregate" in plan and "Aggregate" not in plan[plan.rindex("Exchange hashpartitioning"):]


def test_baseline_scores_join_held_out_days_only(spark, small_tables, monkeypatch):
    joined = []
    monkeypatch.setattr(plans.evaluate, "mape_scores", lambda pairs, keys: joined.append(pairs) or scores(pairs, keys))
    plans.baseline_model_scores(spark, small_tables)
    plan = joined[0]._jdf.queryExecution().optimizedPlan().toString()
    assert "date_sub" in plan[plan.index("Join"):]


def test_series_are_prepared_once_for_all_models(spark, small_tables):
    for select in (modelling.model_selection, evaluation.model_selection_scores):
        read = select(spark, small_tables).inputFiles()
        assert read and not any("daily_demand" in name for name in read)


def test_median_timestamp_is_the_same_in_every_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    # Clocks in New York skip this hour.
    skipped = dt.datetime(2024, 3, 10, 2, 30, 0, 123457)
    df = spark.createDataFrame([(skipped,), (skipped,), (None,)], "ts timestamp_ntz")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert profile.profile_timestamp(df, ["ts"]).first().median_ts == skipped
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
