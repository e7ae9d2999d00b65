"""Jobs over daily demand series, decompositions, stored model states and forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandkit.operators import evaluate, forecast, series
from demandkit.operators.bootstrap import block_bootstrap as _block_bootstrap
from demandkit.operators.stats import approx_quantiles
from demandkit.sources import tables

KEY = "series_id"


def _demand(spark, d):
    return tables.daily_demand(spark, d)


def _days(spark, d):
    return series.day_values(_demand(spark, d))


# --- structure and gaps ----------------------------------------------------------

def describe_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.describe_series(_demand(spark, tables_dir))


def has_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.has_gaps(_demand(spark, tables_dir))


def count_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.count_gaps(_demand(spark, tables_dir), full=True)


def gap_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.gap_histogram(count_gaps(spark, tables_dir), bins=20)


def fill_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.fill_gaps(_days(spark, tables_dir))


def fill_forward(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.fill_forward(_days(spark, tables_dir))


def holdout_split(spark: SparkSession, tables_dir: str, horizon: int = 28) -> DataFrame:
    demand = _demand(spark, tables_dir)
    filled = series.fill_gaps(series.day_values(demand))
    anchor = series.panel_span(demand).select(F.col("span_hi").alias("_anchor"))
    labelled = filled.crossJoin(F.broadcast(anchor))  # one-row side
    return series.holdout_split(labelled, F.col("_anchor"), horizon=horizon)


def lag_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.lag_pairs(_days(spark, tables_dir), max_lag=9, skip_month=1)


def quartiles_iqr(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.quartiles_iqr(_days(spark, tables_dir))


def approx_series_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-series quartile sketches and fences for very many series in one pass."""
    days = _days(spark, tables_dir).where(F.col("y").isNotNull())
    q = approx_quantiles(days, [0.25, 0.75], key=KEY, value="y")
    q1, q3 = F.col("qs")[0], F.col("qs")[1]
    return q.select(KEY, "n", q1.alias("q1"), q3.alias("q3"),
                    (q1 - 3 * (q3 - q1)).alias("lower"), (q3 + 3 * (q3 - q1)).alias("upper"))


def linear_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.linear_trend(_days(spark, tables_dir))


def series_health_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One quality line per series before modelling."""
    days = _days(spark, tables_dir)
    w = Window.partitionBy(KEY).orderBy("ds")
    flagged = series.fence_flags(days, "y").withColumn(
        "_run", F.datediff(F.lead("ds").over(w), F.col("ds")) - 1)
    per = flagged.groupBy(KEY).agg(
        F.min("ds").alias("first_ds"), F.max("ds").alias("last_ds"),
        F.count(F.lit(1)).alias("n_dates"),
        F.count_if(F.col("n_values") >= 2).alias("n_conflicts"),
        F.count_if(F.col("_run") > 0).alias("n_gaps"),
        F.coalesce(F.max(F.when(F.col("_run") > 0, F.col("_run"))), F.lit(0)).cast("int").alias("longest_gap"),
        F.count_if(F.col("y").isNull()).alias("n_null"),
        F.count_if(F.col("y") < 0).alias("n_negative"),
        F.count_if(F.col("is_outlier")).alias("n_outliers"),
    )
    return per.select(
        KEY, "first_ds", "last_ds", "n_dates", "n_conflicts",
        (F.datediff("last_ds", "first_ds") + 1 - F.col("n_dates")).cast("bigint").alias("n_missing_days"),
        "n_gaps", "longest_gap", "n_null", "n_negative", "n_outliers",
    )


# --- decompositions ----------------------------------------------------------------

def _components(spark, d):
    return tables.series_components(spark, d)


def iqr_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    flagged = series.fence_flags(series.by_series(_components(spark, tables_dir)), "remainder")
    return flagged.where("is_outlier").select(KEY, "ds", "y", "remainder", "lower", "upper")


def mask_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    flagged = series.fence_flags(series.by_series(_components(spark, tables_dir)), "remainder")
    return flagged.select(KEY, "ds", "y", F.when(~F.col("is_outlier"), F.col("y")).alias("y_masked"),
                          F.col("is_outlier").alias("was_outlier"))


def acf(spark: SparkSession, tables_dir: str, max_lag: int = 28) -> DataFrame:
    comps = series.by_series(_components(spark, tables_dir))
    return series.autocorrelation(comps, max_lag)


def stl_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    from demandkit.operators.decompose import stl_features as _features
    return _features(series.by_series(_components(spark, tables_dir)))


def block_bootstrap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _block_bootstrap(series.by_series(_components(spark, tables_dir)), times=100, block=28, seed=2022)


# --- native forecasts and scores ---------------------------------------------------

def snaive(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast.snaive(series.prepared_series(_demand(spark, tables_dir)))


def tslm(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast.tslm(series.prepared_series(_demand(spark, tables_dir)))


def accuracy_one_step(spark: SparkSession, tables_dir: str) -> DataFrame:
    demand = _demand(spark, tables_dir)
    fits = forecast.snaive_one_step(series.prepared_series(demand))
    scores = evaluate.mape_scores(fits.withColumnRenamed("fitted", "mean").withColumnRenamed("y", "actual"),
                                  [KEY])
    every = demand.select(KEY).distinct()
    out = every.join(scores, KEY, "left")
    return out.select(KEY, F.coalesce("n_scored", F.lit(0)).cast("bigint").alias("n_scored"),
                      F.coalesce("n_zero", F.lit(0)).cast("bigint").alias("n_zero"), "mape")


def baseline_forecasts(prepared: DataFrame, horizon: int = 28) -> DataFrame:
    """Seasonal-naive and trend-season forecasts of each series' last ``horizon`` dates."""
    last = F.max("ds").over(Window.partitionBy(KEY))
    train = prepared.withColumn("_last", last).where(F.col("ds") <= F.date_sub("_last", horizon)).drop("_last")
    sn = forecast.snaive(train, horizon=horizon).withColumn("model", F.lit("snaive"))
    lm = forecast.tslm(train, horizon=horizon).withColumn("model", F.lit("tslm"))
    return sn.unionByName(lm)


def baseline_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hold out each series' last 28 dates, forecast with snaive and tslm, score both.

    The forecasts are written under the shared folder, then scored; so are the scores.
    """
    from demandkit.session import run_path
    prepared = series.prepared_series(_demand(spark, tables_dir))
    fc = baseline_forecasts(prepared)
    path = run_path(spark, "baseline_forecasts")
    fc.write.parquet(path)
    stored = spark.read.parquet(path)
    # Only the held-out days meet the forecasts: whole series in a join's hash table would fill a task's memory.
    last = F.max("ds").over(Window.partitionBy(KEY))
    held = prepared.withColumn("_last", last).where(F.col("ds") > F.date_sub("_last", 28)).select(KEY, "ds", F.col("y").alias("actual"))
    pairs = stored.join(held, [KEY, "ds"], "left")
    scores = evaluate.mape_scores(pairs, [KEY, "model"]).select(KEY, "model", "n_scored", "n_zero", "mape")
    scores_path = run_path(spark, "baseline_scores")
    scores.write.parquet(scores_path)
    return spark.read.parquet(scores_path)


def forecast_from_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    states = tables.model_states(spark, tables_dir).dropDuplicates([KEY, "model"])
    return forecast.forecast_from_states(states)


def _forecasts(spark, d):
    return series.dealt(tables.forecast_rows(spark, d), KEY, "h").dropDuplicates([KEY, "model", "rep", "h"])


def direct_forecasts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored forecasts of models fitted on the series themselves."""
    return _forecasts(spark, tables_dir).where(F.col("rep").isNull())


def replicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored forecasts of models fitted on bootstrap replicates."""
    return _forecasts(spark, tables_dir).where(F.col("rep").isNotNull())


def prediction_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluate.prediction_intervals(tables.forecast_rows(spark, tables_dir))


def align_actuals(spark: SparkSession, tables_dir: str) -> DataFrame:
    fc = tables.forecast_rows(spark, tables_dir)
    out = evaluate.align_actuals(fc, evaluate.actuals(_demand(spark, tables_dir)))
    return out.select(KEY, "model", "rep", "ds", "h", "mean", "actual", "error", "ape")


def _direct_scores(spark, d):
    direct = _forecasts(spark, d).where(F.col("rep").isNull())
    pairs = evaluate.align_actuals(direct, evaluate.actuals(_demand(spark, d)))
    return evaluate.mape_scores(pairs, [KEY, "model"])


def accuracy_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _direct_scores(spark, tables_dir).select(KEY, "model", "n_scored", "n_zero", "mape")


def select_best_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lowest-MAPE model per series; its forecast rows are written beside the choice."""
    from demandkit.session import run_path
    best = evaluate.select_best_model(_direct_scores(spark, tables_dir))
    path = run_path(spark, "best_model_choice")
    best.write.parquet(path)
    chosen = spark.read.parquet(path)
    direct = _forecasts(spark, tables_dir).where(F.col("rep").isNull())
    kept = direct.join(chosen.select(KEY, "model"), [KEY, "model"], "left_semi")
    kept.write.parquet(run_path(spark, "best_model_forecasts"))
    return chosen


def bagged_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    reps = _forecasts(spark, tables_dir).where(F.col("rep").isNotNull())
    return evaluate.bagged_mean(reps).select(KEY, "ds", "h", "mean", "n_reps")


def point_forecast_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluate.point_forecast_table(bagged_mean(spark, tables_dir))


def bagged_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bagged versus direct damped forecasts, scored on the same actual days."""
    fc = _forecasts(spark, tables_dir)
    bagged_series = fc.where(F.col("rep").isNotNull()).select(KEY).distinct()
    bagged = point_forecast_table(spark, tables_dir).select(KEY, "model", "ds", "mean")
    direct = (fc.where(F.col("rep").isNull() & (F.col("model") == "hw_damped"))
              .join(bagged_series, KEY, "left_semi").select(KEY, "model", "ds", "mean"))
    pairs = evaluate.align_actuals(bagged.unionByName(direct), evaluate.actuals(_demand(spark, tables_dir)))
    scores = evaluate.mape_scores(pairs, [KEY, "model"])
    grid = bagged_series.crossJoin(
        spark.createDataFrame([("bagged",), ("hw_damped",)], "model string"))  # two-row side
    out = grid.join(scores, [KEY, "model"], "left")
    return out.select(KEY, "model", F.coalesce("n_scored", F.lit(0)).cast("bigint").alias("n_scored"),
                      F.coalesce("n_zero", F.lit(0)).cast("bigint").alias("n_zero"), "mape")
