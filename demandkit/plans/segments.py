"""From raw lines to segment demand series, and forecasts validated on held-out days.

The segment pipeline classifies products on all dates of the home market,
writes the product classes and the daily units per segment, then builds
the gap-filled daily series of one calendar year per segment.  Daily units
are aggregated per product and date before the class join, so the join
sees one row per product-day instead of one per line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandkit.functions.exprs import MONEY, ape
from demandkit.operators import evaluate, forecast, ranking, sales, series
from demandkit.operators.joins import join_checked
from demandkit.session import run_path
from demandkit.sources import tables

SEG = "segment"
YEAR = 2024
HORIZON = 28


def _rollup(spark, d):
    lines = tables.invoice_lines(spark, d)
    excl = tables.invoice_exclusions(spark, d)
    return sales.invoice_product_rollup(sales.valid_sales(lines, excl))


def segment_units_all_dates(rollup: DataFrame, classes: DataFrame) -> DataFrame:
    """Daily units (double) and exact revenue per segment and date, no filling."""
    per_day = (rollup.groupBy("product_code", "ds")
               .agg(F.sum("quantity").alias("quantity"), F.sum("revenue").alias("revenue")))
    tagged = join_checked(per_day, classes.select("product_code", SEG), "product_code", "left")
    return (tagged.groupBy(SEG, "ds")
            .agg(F.sum("quantity").cast("double").alias("y"),
                 F.sum("revenue").cast(MONEY).alias("revenue")))


def _write_segment_tables(spark: SparkSession, tables_dir: str, cut=0.8) -> tuple[DataFrame, DataFrame]:
    """Write product classes and all-dates segment units; return both as read back."""
    rollup = _rollup(spark, tables_dir)
    classes = ranking.two_axis_classes(sales.product_totals(rollup), cut)
    classes_path = run_path(spark, "product_classes")
    classes.write.parquet(classes_path)
    classes = spark.read.parquet(classes_path)
    units_path = run_path(spark, "segment_daily_units")
    segment_units_all_dates(rollup, classes).write.parquet(units_path)
    return classes, spark.read.parquet(units_path)


def year_series(units: DataFrame, year: int = YEAR) -> DataFrame:
    """Units of one calendar year per segment, filled over each segment's own span."""
    start = F.lit(f"{year}-01-01").cast("date")
    end = F.lit(f"{year + 1}-01-01").cast("date")
    in_year = units.where((F.col("ds") >= start) & (F.col("ds") < end)).select(SEG, "ds", "y")
    filled = series.fill_gaps(series.by_series(in_year, SEG), SEG, carry=True)
    return filled.select(SEG, "ds", F.col("y_filled").alias("y"), "was_gap")


def segment_daily_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    rollup = _rollup(spark, tables_dir)
    classes = ranking.two_axis_classes(sales.product_totals(rollup))
    return segment_units_all_dates(rollup, classes)


def segment_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    _classes, units = _write_segment_tables(spark, tables_dir)
    return year_series(units)


def _segment_year_units(spark, d):
    rollup = _rollup(spark, d)
    classes = ranking.two_axis_classes(sales.product_totals(rollup))
    return segment_units_all_dates(rollup, classes)


def segment_autocorrelation(spark: SparkSession, tables_dir: str, max_lag: int = 84) -> DataFrame:
    filled = year_series(_segment_year_units(spark, tables_dir))
    return series.autocorrelation(filled, max_lag, key=SEG).select(SEG, "lag", "acf", "band")


def segment_gap_report(spark: SparkSession, tables_dir: str, year: int = YEAR) -> DataFrame:
    units = _segment_year_units(spark, tables_dir)
    start = F.lit(f"{year}-01-01").cast("date")
    end = F.lit(f"{year + 1}-01-01").cast("date")
    present = units.where((F.col("ds") >= start) & (F.col("ds") < end)).select(SEG, "ds")
    return series.gap_runs(present, SEG, series.panel_span(present))


def segment_lag_pairs(spark: SparkSession, tables_dir: str, segment: str = "AH") -> DataFrame:
    filled = year_series(_segment_year_units(spark, tables_dir)).where(F.col(SEG) == segment)
    pairs = series.lag_pairs(filled.select(SEG, "ds", "y"), key=SEG, max_lag=9, skip_month=1)
    return pairs.select("ds", "k", "weekday", "y", "y_lag")


def validation_forecast(filled: DataFrame, key: str, horizon: int = HORIZON) -> DataFrame:
    """Seasonal-naive forecast of each series' last ``horizon`` days from the days before.

    Returns one row per key and validation date with the actual, the forecast,
    its variance, bounds and APE.
    """
    last = F.max("ds").over(Window.partitionBy(key))
    marked = filled.withColumn("_T", last)
    train = marked.where(F.col("ds") <= F.date_sub("_T", horizon)).select(key, "ds", "y")
    valid = marked.where(F.col("ds") > F.date_sub("_T", horizon)).select(key, "ds", "y")
    fc = forecast.snaive(train, key=key, horizon=horizon)
    out = fc.join(valid, [key, "ds"], "left")
    return out.withColumn("ape", ape(F.col("y"), F.col("mean")))


def forecast_validation(spark: SparkSession, tables_dir: str, segment: str = "AH") -> DataFrame:
    """AH segment: seasonal-naive forecast of the last 28 days against the actuals.

    Writes the forecast table and a one-row score table under the shared folder.
    """
    _classes, units = _write_segment_tables(spark, tables_dir)
    filled = year_series(units).where(F.col(SEG) == segment).select(SEG, "ds", "y")
    fc = validation_forecast(filled, SEG)
    fc_path = run_path(spark, "validation_forecast")
    fc.write.parquet(fc_path)
    stored = spark.read.parquet(fc_path)
    score = evaluate.mape_scores(stored.withColumnRenamed("y", "actual"), [SEG])
    score.write.parquet(run_path(spark, "validation_score"))
    return stored.select("ds", "h", "y", "mean", "variance", "lo80", "hi80", "lo95", "hi95", "ape")


def product_demand_forecast(spark: SparkSession, tables_dir: str, horizon: int = HORIZON) -> DataFrame:
    """Seasonal-naive validation of every product's own daily series at once.

    T is the last sale date over all products.  Each product's series is
    filled over its own span; dates after T - 28 are validated against the
    value 7, 14, 21 or 28 days earlier, when that source date is in the series.
    """
    key = "product_code"
    rollup = _rollup(spark, tables_dir)
    units = series.by_series(rollup.groupBy(key, "ds").agg(F.sum("quantity").cast("double").alias("y")), key)
    filled = series.fill_gaps(units, key, carry=True).select(key, "ds", F.col("y_filled").alias("y"))
    cutoff = units.agg(F.date_sub(F.max("ds"), horizon).alias("_cut"))
    marked = filled.crossJoin(F.broadcast(cutoff))  # one-row side
    w = Window.partitionBy(key).orderBy("ds")
    h = F.datediff("ds", "_cut")
    back = (F.floor((h - 1) / 7) + 1) * 7
    lagged = marked.withColumns({f"_y{k}": F.lag("y", k).over(w) for k in (7, 14, 21, 28)}) \
        .withColumns({f"_d{k}": F.lag("ds", k).over(w) for k in (7, 14, 21, 28)})
    pick_y = F.coalesce(*[F.when(back == k, F.col(f"_y{k}")) for k in (7, 14, 21, 28)])
    pick_d = F.coalesce(*[F.when(back == k, F.col(f"_d{k}")) for k in (7, 14, 21, 28)])
    is_valid = F.col("ds") > F.col("_cut")
    has_source = is_valid & (pick_d == F.date_sub("ds", back.cast("int")))
    scored = lagged.select(key, F.col("ds") <= F.col("_cut"), "y",
                           F.when(has_source, pick_y).alias("mean")).toDF(key, "_fit", "y", "mean")
    per = scored.groupBy(key).agg(
        F.count_if("_fit").cast("int").alias("n_fit"),
        F.count_if(F.col("mean").isNotNull() & (F.col("y") != 0)).cast("int").alias("n_scored"),
        F.count_if(F.col("mean").isNotNull() & (F.col("y") == 0)).cast("int").alias("n_zero"),
        F.avg(F.when(F.col("mean").isNotNull() & (F.col("y") != 0),
                     F.lit(100.0) * F.abs(F.col("y") - F.col("mean")) / F.col("y"))).alias("mape"),
    )
    return per

