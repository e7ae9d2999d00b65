"""Scoring forecasts against actual demand, choosing models, and bagging.

MAPE is in percent and divides by the actual; pairs with a zero actual are
counted in ``n_zero`` and left out of the mean, so one closed day cannot
make a score infinite.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandkit.functions.exprs import ape, interval_bounds
from demandkit.operators.series import dealt

KEY = "series_id"


def actuals(demand: DataFrame, key: str = KEY) -> DataFrame:
    """Day value of each (key, ds): the largest non-null y over repeated rows."""
    return dealt(demand, key, "ds").groupBy(key, "ds").agg(F.max("y").alias("actual"))


def align_actuals(forecasts: DataFrame, actual_days: DataFrame, key: str = KEY) -> DataFrame:
    """Every forecast row beside the actual on its date, with error and APE."""
    joined = forecasts.join(actual_days, [key, "ds"], "left")
    err = F.col("actual") - F.col("mean")
    return joined.withColumns({"error": err, "ape": ape(F.col("actual"), F.col("mean"))})


def mape_scores(pairs: DataFrame, group: list[str], actual: str = "actual",
                forecast: str = "mean") -> DataFrame:
    """n_scored, n_zero and MAPE per group over pairs where both values exist."""
    both = F.col(actual).isNotNull() & F.col(forecast).isNotNull()
    zero = both & (F.col(actual) == 0)
    scored = both & (F.col(actual) != 0)
    return pairs.groupBy(*group).agg(
        F.count_if(scored).alias("n_scored"),
        F.count_if(zero).alias("n_zero"),
        F.avg(F.when(scored, F.lit(100.0) * F.abs(F.col(actual) - F.col(forecast)) / F.abs(F.col(actual))))
        .alias("mape"),
    )


def select_best_model(scores: DataFrame, key: str = KEY) -> DataFrame:
    """Per key the model with the smallest non-null MAPE; ties go to the first name."""
    ok = scores.where(F.col("mape").isNotNull())
    best = ok.groupBy(key).agg(F.min_by(F.struct("model", "mape", "n_scored"),
                                        F.struct("mape", "model")).alias("_b"))
    return best.select(key, "_b.model", "_b.mape", "_b.n_scored")


def prediction_intervals(forecasts: DataFrame) -> DataFrame:
    return forecasts.select("*", *interval_bounds(F.col("mean"), F.col("variance")))


def bagged_mean(replicates: DataFrame, key: str = KEY) -> DataFrame:
    """Average of replicate forecasts per key and date over replicates with a forecast."""
    return replicates.groupBy(key, "ds").agg(
        F.min("h").alias("h"),
        F.avg("mean").alias("mean"),
        F.count("mean").alias("n_reps"),
    )


def point_forecast_table(bagged: DataFrame, key: str = KEY, model: str = "bagged") -> DataFrame:
    """Point forecasts in the common forecast layout: variance 0, bounds equal to the mean."""
    ok = bagged.where(F.col("n_reps") > 0)
    m = F.col("mean")
    return ok.select(key, F.lit(model).alias("model"), "ds", "h", m.alias("mean"),
                     F.lit(0.0).alias("variance"), m.alias("lo80"), m.alias("hi80"),
                     m.alias("lo95"), m.alias("hi95"))
