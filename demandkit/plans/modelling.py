"""Model fitting jobs: smoothing forms, decompositions, selection and bagging.

Every job starts from Spark-built regular series (gaps filled, nulls carried
forward) and fans the series out over grouped pandas workers; splitting,
scoring, choosing and averaging stay native Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandkit.operators import decompose, ets, evaluate, forecast, loess, series
from demandkit.operators.bootstrap import block_bootstrap
from demandkit.session import run_path, written
from demandkit.sources import tables

KEY = "series_id"
HORIZON = 28
ETS_FORMS = ["ses", "holt", "hw_additive", "hw_multiplicative", "hw_damped"]
FORECAST_COLUMNS = [KEY, "model", "status", "ds", "h", "mean", "variance", "lo80", "hi80", "lo95", "hi95"]


def _prepared(spark, d):
    return series.prepared_series(tables.daily_demand(spark, d))


def _ets_job(spark, d, form):
    models = ets.fit_ets(_prepared(spark, d), [form], horizon=HORIZON)
    return ets.model_forecasts(models).select(*FORECAST_COLUMNS)


def ets_simple(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Simple exponential smoothing per series; a flat 28-day forecast."""
    return _ets_job(spark, tables_dir, "ses")


def ets_holt(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ets_job(spark, tables_dir, "holt")


def ets_additive(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ets_job(spark, tables_dir, "hw_additive")


def ets_multiplicative(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Multiplicative Holt-Winters; a series with any value <= 0 gets a failed status row."""
    return _ets_job(spark, tables_dir, "hw_multiplicative")


def ets_damped(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ets_job(spark, tables_dir, "hw_damped")


def refit_one_step(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-step fitted values and errors on the days after each stored model's fit end."""
    states = tables.model_states(spark, tables_dir).dropDuplicates([KEY, "model"])
    return ets.refit_one_step(states, _prepared(spark, tables_dir))


# --- decompositions ---------------------------------------------------------------

def trend_decompose(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Super-smoother trend and remainder per demand series, seasonality suppressed."""
    return decompose.decompose(_prepared(spark, tables_dir), method="supsmu")


def _component_series(spark, d):
    return tables.series_components(spark, d).dropDuplicates([KEY, "ds"]).select(KEY, "ds", "y")


def stl_periodic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """STL with a fixed weekly pattern and a seven-point trend window."""
    return decompose.decompose(_component_series(spark, tables_dir), method="stl",
                               periodic=True, trend_window=7)


def stl_default(spark: SparkSession, tables_dir: str) -> DataFrame:
    """STL with default windows: a slowly changing weekly pattern."""
    return decompose.decompose(_component_series(spark, tables_dir), method="stl")


# --- replicates and bagging ---------------------------------------------------------

def replicate_models(replicates: DataFrame, form: str = "hw_damped", horizon: int = HORIZON) -> DataFrame:
    """Fit one form to every (series, rep) replicate and return forecast rows."""
    models = ets.fit_ets_replicates(replicates, form, key=KEY, batch="rep", horizon=horizon)
    return ets.model_forecasts(models, keys=[KEY, "rep"])


def replicate_forecasts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Damped multiplicative fits and 28-day forecasts for 100 bootstrap replicates per series."""
    comps = series.by_series(tables.series_components(spark, tables_dir).dropDuplicates([KEY, "ds"]))
    reps = block_bootstrap(comps, times=100, block=28, seed=2022)
    fc = replicate_models(reps)
    return fc.select(KEY, "rep", "model", "status", "ds", "h", "mean", "variance")


def split_last(prepared: DataFrame, horizon: int = HORIZON, key: str = KEY):
    """(fit, held) rows: each series' last ``horizon`` dates are held out."""
    marked = prepared.withColumn("_last", F.max("ds").over(Window.partitionBy(key)))
    fit = marked.where(F.col("ds") <= F.date_sub("_last", horizon)).drop("_last")
    held = marked.where(F.col("ds") > F.date_sub("_last", horizon)).drop("_last")
    return fit, held


def bagged_damped(earlier: DataFrame, times: int = 100, block: int = 28, seed: int = 2022) -> DataFrame:
    """Average of damped multiplicative forecasts over ``times`` replicates of each regular series.

    Series are decomposed and resampled on the log scale, so every replicate is positive
    and none is clipped.  Series shorter than one block, or with a value that isn't
    positive, get no rows.
    """
    low = earlier.groupBy(KEY).agg(F.min("y").alias("low")).where(F.col("low") > 0)
    logs = earlier.join(low, KEY, "left_semi").withColumn("y", F.ln("y"))
    parts = written(loess.stl(logs), "bagging_components")
    # Drawing the replicates again is cheaper than shuffling them from a table.
    replicates = block_bootstrap(series.by_series(parts), times=times, block=block, seed=seed).withColumn("y", F.exp("y"))
    if not series.rekey_check(replicates, [KEY, "rep"]).where(F.col("n_repeated") > 0).isEmpty():
        raise ValueError("series, replicate and date don't identify the replicate rows")
    forecasts = written(replicate_models(replicates), "bagging_replicate_forecasts")
    return evaluate.bagged_mean(forecasts.where(F.col("status") == "ok"))


def bagged_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bagged damped multiplicative forecast of each series' last 28 days, beside what came."""
    fit, held = split_last(_prepared(spark, tables_dir))
    bagged = written(bagged_damped(fit), "bagged_forecasts")
    actual = held.select(KEY, "ds", F.col("y").alias("actual"))
    return (evaluate.point_forecast_table(bagged).join(bagged.select(KEY, "ds", "n_reps"), [KEY, "ds"])
            .join(actual, [KEY, "ds"], "left"))


# --- model selection ----------------------------------------------------------------

def all_model_forecasts(train: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Forecasts of the seven candidate models fitted on ``train``."""
    native = [forecast.snaive(train, horizon=horizon).withColumn("model", F.lit("snaive")),
              forecast.tslm(train, horizon=horizon).withColumn("model", F.lit("tslm"))]
    cols = [KEY, "model", "ds", "h", "mean", "variance", "lo80", "hi80", "lo95", "hi95"]
    smoothed = ets.model_forecasts(ets.fit_ets(train, ETS_FORMS, horizon=horizon)) \
        .where(F.col("status") == "ok")
    out = smoothed.select(*cols)
    for n in native:
        out = out.unionByName(n.select(*cols))
    return out


def model_selection(spark: SparkSession, tables_dir: str, horizon: int = HORIZON) -> DataFrame:
    """Seven models per series: test score (fit on train), validation score (fit on
    train + test), and the validation forecast of the lowest-MAPE model.

    Windows count back from each series' own last date: validate is the last
    28 days, test the 28 before, train the rest.  Per-model scores are
    written beside the result.
    """
    # Both phases and all models start from the same series, which are prepared once.
    prepared = series.by_series(written(_prepared(spark, tables_dir), "prepared_series"))
    fit, validate = split_last(prepared, horizon)
    train, test = split_last(fit, horizon)
    test_fc = all_model_forecasts(train, horizon)
    val_fc = all_model_forecasts(fit, horizon)
    val_path = run_path(spark, "selection_validation_forecasts")
    val_fc.write.parquet(val_path)
    val_fc = spark.read.parquet(val_path)
    test_scores = evaluate.mape_scores(
        test_fc.join(test.withColumnRenamed("y", "actual"), [KEY, "ds"], "left"), [KEY, "model"])
    val_pairs = val_fc.join(validate.withColumnRenamed("y", "actual"), [KEY, "ds"], "left")
    val_scores = evaluate.mape_scores(val_pairs, [KEY, "model"])
    scores = (val_scores.withColumnRenamed("mape", "validation_mape")
              .withColumnRenamed("n_scored", "validation_n_scored").drop("n_zero")
              .join(test_scores.select(KEY, "model", F.col("mape").alias("test_mape")), [KEY, "model"], "left"))
    score_path = run_path(spark, "selection_scores")
    scores.write.parquet(score_path)
    scores = spark.read.parquet(score_path)
    best = evaluate.select_best_model(
        scores.select(KEY, "model", F.col("validation_mape").alias("mape"),
                      F.col("validation_n_scored").alias("n_scored")))
    chosen = val_pairs.join(best.select(KEY, "model"), [KEY, "model"], "left_semi")
    return (chosen.join(scores.select(KEY, "model", "test_mape", "validation_mape"), [KEY, "model"])
            .select(KEY, "model", "ds", "h", "mean", "variance", "lo80", "hi80", "lo95", "hi95",
                    "actual", "test_mape", "validation_mape"))
