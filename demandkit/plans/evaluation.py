"""Models carried on, refitted, compared over many dates, and used for what comes next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandkit.operators import cluster, ets, evaluate, forecast, loess, refit, series, states
from demandkit.plans import demand, segments
from demandkit.plans.modelling import ETS_FORMS, all_model_forecasts, bagged_damped, split_last
from demandkit.plans.repair import repaired
from demandkit.session import written
from demandkit.sources import tables

KEY = "series_id"
HORIZON = 28
MODELS = ["snaive", "tslm", *ETS_FORMS]


def _prepared(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.prepared_series(tables.daily_demand(spark, tables_dir))


def _states(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.model_states(spark, tables_dir).dropDuplicates([KEY, "model"])


# --- stored models --------------------------------------------------------------------

def ets_fixed_parameters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bring every stored smoothing model up to its series' last day and forecast the next 28.

    A data team refits rarely; between fits, this keeps the forecasts current at the cost
    of one pass over the new days.
    """
    carried = states.carry_states(_states(spark, tables_dir), _prepared(spark, tables_dir))
    return forecast.forecast_from_states(carried).select(KEY, "model", "h", "ds", "mean")


def state_forecast_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecasts with 80 % and 95 % bounds straight from the stored states of all five forms."""
    return states.state_forecast_intervals(_states(spark, tables_dir))


def refit_reinitialised(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-step fits of the stored models on each series' last 28 days, with starting states estimated there."""
    stored = _states(spark, tables_dir)
    earlier, test = split_last(_prepared(spark, tables_dir).join(stored.select(KEY).distinct(), KEY, "left_semi"))
    fits = refit.one_step_fits(stored, earlier, test)
    wide = fits.groupBy(KEY, "ds").agg(*[F.max(F.when(F.col("model") == m, F.col("fitted"))).alias(m) for m in MODELS])
    return test.join(wide, [KEY, "ds"], "left").select(KEY, "ds", "y", *MODELS)


# --- scores ---------------------------------------------------------------------------

def rolling_origin_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error of seasonal naive and the regression by forecast horizon, over forecasts from many past dates."""
    pairs = forecast.rolling_origin_pairs(_prepared(spark, tables_dir))
    return evaluate.mape_scores(pairs, [KEY, "model", "h"]).select(KEY, "model", "h", "n_scored", "n_zero", "mape")


def selection_scores(prepared: DataFrame) -> DataFrame:
    """Test and validation error of all seven models per regular series, and the best model of each phase.

    Test: fitted on all but the last 56 days, then one step ahead through the next 28.
    Validation: fitted on all but the last 28 days, which are forecast at once.
    """
    enough = prepared.groupBy(KEY).count().where(F.col("count") >= 2 * HORIZON + 8)
    earlier, validation = split_last(prepared.join(enough, KEY, "left_semi"))
    training, test = split_last(earlier)
    models = written(ets.fit_ets(training, ETS_FORMS).drop("fc_mean", "fc_var"), "selection_models")
    columns = [KEY, "model", "ds", "fitted"]
    one_step = refit.one_step_fits(models, training, test).select(*columns, F.lit("test").alias("phase"))
    ahead = all_model_forecasts(earlier).withColumnRenamed("mean", "fitted").select(*columns, F.lit("validate").alias("phase"))
    days = test.withColumn("phase", F.lit("test")).unionByName(validation.withColumn("phase", F.lit("validate")))
    n_zero = days.groupBy(KEY, "phase").agg(F.count_if(F.col("y") == 0).alias("n_zero"))
    pairs = days.join(one_step.unionByName(ahead), [KEY, "phase", "ds"])
    scores = evaluate.mape_scores(pairs, [KEY, "phase", "model"], actual="y", forecast="fitted")
    own = F.col("mape").isNotNull()
    wide = scores.groupBy(KEY, "phase").agg(
        *[F.max(F.when(F.col("model") == m, F.col("mape"))).alias(m) for m in MODELS],
        F.min(F.when(own, F.struct("mape", "model")))["model"].alias("best_model"))
    return n_zero.join(wide, [KEY, "phase"], "left").select(KEY, "phase", "n_zero", *MODELS, "best_model")


def model_selection_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which model would have forecast each demand series best, one step ahead and a month ahead."""
    return selection_scores(series.by_series(written(_prepared(spark, tables_dir), "prepared_series")))


def model_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One line per model over all stored forecasts: error, gain over seasonal naive, wins and interval coverage."""
    direct = demand.direct_forecasts(spark, tables_dir)
    pairs = evaluate.prediction_intervals(direct).join(
        evaluate.actuals(tables.daily_demand(spark, tables_dir)), [KEY, "ds"], "left")
    actual, known = F.col("actual"), F.col("actual").isNotNull() & F.col("mean").isNotNull() & F.col("variance").isNotNull()
    inside = lambda level: F.count_if(known & actual.between(F.col(f"lo{level}"), F.col(f"hi{level}")))
    scored = F.col("mean").isNotNull() & (actual != 0)
    per = pairs.groupBy(KEY, "model").agg(
        F.avg(F.when(scored, 100 * F.abs(actual - F.col("mean")) / F.abs(actual))).alias("mape"),
        F.count_if(known).alias("n"), inside(80).alias("in80"), inside(95).alias("in95"))
    own = Window.partitionBy(KEY)
    beside = per.withColumns({
        "naive": F.max(F.when(F.col("model") == "snaive", F.col("mape"))).over(own),
        "best": F.min(F.when(F.col("mape").isNotNull(), F.struct("mape", "model"))).over(own)["model"],
    })
    return beside.groupBy("model").agg(
        F.count("mape").alias("n_series"), F.avg("mape").alias("mean_mape"),
        F.count_if(F.col("best") == F.col("model")).alias("n_best"), F.avg(F.col("naive") - F.col("mape")).alias("gain"),
        F.try_divide(F.sum("in80"), F.sum("n")).alias("coverage80"), F.try_divide(F.sum("in95"), F.sum("n")).alias("coverage95"))


def bagged_forecast_scores(spark: SparkSession, tables_dir: str, times: int = 100, seed: int = 2022) -> DataFrame:
    """Error of the bagged damped forecast on each series' held-out last 28 days.

    Series that aren't positive get no bagged forecast, but a row.
    """
    earlier, held = split_last(_prepared(spark, tables_dir))
    enough = earlier.groupBy(KEY).count().where(F.col("count") >= HORIZON)
    bagged = bagged_damped(earlier, times, seed=seed)
    pairs = held.join(enough, KEY, "left_semi").join(bagged.select(KEY, "ds", "mean", "n_reps"), [KEY, "ds"], "left")
    actual = F.col("y")
    return pairs.groupBy(KEY).agg(
        F.coalesce(F.max("n_reps"), F.lit(0)).cast("long").alias("n_reps"), F.count_if(actual != 0).alias("n_scored"),
        F.count_if(actual == 0).alias("n_zero"),
        F.avg(F.when(actual != 0, 100 * F.abs(actual - F.col("mean")) / F.abs(actual))).alias("mape"))


# --- what comes next --------------------------------------------------------------------

def next_month_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 28 days after each series' last date, by the model that did best on its held-out days."""
    prepared = _prepared(spark, tables_dir)
    columns = [KEY, "model", "h", "ds", "mean"]
    ahead = (forecast.snaive(prepared).withColumn("model", F.lit("snaive")).select(*columns)
             .unionByName(forecast.tslm(prepared).withColumn("model", F.lit("tslm")).select(*columns))
             .unionByName(ets_fixed_parameters(spark, tables_dir)))
    scores = demand.accuracy_forecast(spark, tables_dir).where(F.col("mape").isNotNull()).select(KEY, "model", "mape")
    candidates = ahead.join(scores, [KEY, "model"])
    best = F.min(F.struct("mape", "model")).over(Window.partitionBy(KEY))["model"]
    return (candidates.withColumn("_best", best).where(F.col("model") == F.col("_best"))
            .select(KEY, "h", "ds", "model", "mape", "mean"))


def month_forecasts(observed: DataFrame) -> DataFrame:
    """Repair series, choose each one's model on its last 28 days, and forecast these and the next 28.

    ``observed`` has ``series_id, ds, y, was_gap`` for every day.  Scores and the repaired series
    are written under the shared folder.  A model counts if it can also be fitted on all
    days; ``bagged`` averages damped forecasts over bootstrap replicates.
    """
    clean = written(repaired(observed).select(KEY, "ds", F.col("y_clean").alias("y")), "repaired_series")
    enough = clean.groupBy(KEY).count().where(F.col("count") >= HORIZON + 8)
    clean = clean.join(enough, KEY, "left_semi")
    written(selection_scores(clean).where(F.col("phase") == "test"), "one_step_scores")
    earlier, held = split_last(clean)
    phases = []
    for phase, days in (("validate", earlier), ("next", clean)):
        bagged = written(bagged_damped(days), "bagged_forecasts").select(KEY, "ds", F.col("mean").alias("bagged"))
        phases.append(all_model_forecasts(days).join(bagged, [KEY, "ds"], "left").withColumn("phase", F.lit(phase)))
    every = written(phases[0].unionByName(phases[1]), "month_forecasts")
    pairs = every.where(F.col("phase") == "validate").join(held.withColumnRenamed("y", "actual"), [KEY, "ds"])
    scores = written(evaluate.mape_scores(pairs, [KEY, "model"]), "month_ahead_scores")
    written(evaluate.mape_scores(pairs.where(F.col("model") == "snaive"), [KEY], forecast="bagged"), "bagged_scores")
    lasting = scores.join(every.where(F.col("phase") == "next").select(KEY, "model").distinct(), [KEY, "model"], "left_semi")
    best = evaluate.select_best_model(lasting).select(KEY, "model", "mape")
    return every.join(best, [KEY, "model"]).join(observed.select(KEY, "ds", F.col("y").alias("units")), [KEY, "ds"], "left")


def segment_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """From raw invoice lines to the coming month's units of each product segment."""
    # A segment's short name, read as a number, is its series.
    number = F.conv(F.hex("segment"), 16, 10).cast("long").alias(KEY)
    units = written(segments.segment_demand(spark, tables_dir), "segment_series").select(number, "ds", "y", "was_gap")
    return month_forecasts(units).select(
        F.decode(F.unhex(F.hex(KEY)), "UTF-8").alias("segment"), "phase", "h", "ds", "units", "model", "mape", "mean",
        "lo80", "hi80", "lo95", "hi95", "bagged")


def forecast_chart(spark: SparkSession, tables_dir: str, since: str = "2024-08-01") -> DataFrame:
    """History since a date beside the direct and the bagged damped forecast, ready to plot."""
    bagged = demand.point_forecast_table(spark, tables_dir).select(KEY, "ds", F.col("mean").alias("bagged"))
    shown = demand.replicate_rows(spark, tables_dir).select(KEY).distinct()
    history = series.fill_gaps(series.day_values(tables.daily_demand(spark, tables_dir))).select(
        KEY, "ds", F.col("y").alias("actual"))
    damped = demand.direct_forecasts(spark, tables_dir).where(F.col("model") == "hw_damped")
    direct = evaluate.prediction_intervals(damped).select(
        KEY, "ds", F.col("mean").alias("direct"), "lo80", "hi80", "lo95", "hi95")
    every = history.join(direct, [KEY, "ds"], "full").join(bagged, [KEY, "ds"], "full")
    return series.filter_since(every, since).join(shown, KEY, "left_semi").select(
        KEY, "ds", "actual", "direct", "lo80", "hi80", "lo95", "hi95", "bagged")


# --- decompositions ---------------------------------------------------------------------

def stl_fixed_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trend, weekly season and remainder of every stored series, by loess with stated windows."""
    return loess.stl(tables.series_components(spark, tables_dir).select(KEY, "ds", "y"))


def trend_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How strongly each decomposed series' trend rises or falls, and which way it bends."""
    return loess.trend_shape(tables.series_components(spark, tables_dir))


def remove_flagged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decomposed series without their outlying days, so that a later gap filling treats these as missing."""
    flagged = series.fence_flags(series.by_series(tables.series_components(spark, tables_dir)), "remainder")
    return flagged.where(~F.col("is_outlier")).select(KEY, "ds", "y", "trend", "season", "remainder")


def series_clusters(spark: SparkSession, tables_dir: str, k: int = 4) -> DataFrame:
    """Groups of decomposed series that behave alike, so that each can be given models of its own."""
    columns = ["trend_strength", "seasonal_strength", "e_acf1", "e_acf10"]
    return cluster.clusters(demand.stl_features(spark, tables_dir), columns, k)
