"""Stored exponential-smoothing models carried forward, with forecasts and their variances.

Everything is a fold over one array per series or a closed formula, so no Python worker
runs.  A table of states has ``series_id, model, status, alpha, beta, gamma, phi, level,
slope, season, sigma2, fit_end``; the season's element k belongs to the k-th day after
``fit_end``, counted from 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandkit.functions.exprs import interval_bounds
from demandkit.operators.forecast import forecast_from_states

KEY = "series_id"
SEASON = 7
HORIZON = 28
ADDITIVE = ["ses", "holt", "hw_additive"]
MULTIPLICATIVE = ["hw_multiplicative", "hw_damped"]


def complete_weights(models: DataFrame) -> DataFrame:
    """Fitted models whose weights are known, with 0 for those that their form lacks and ``phi`` 1 unless it is damped."""
    trend, seasonal = F.col("model") != "ses", F.col("model").startswith("hw_")
    known = models.where((F.col("status") == "ok") & F.col("model").isin(*ADDITIVE, *MULTIPLICATIVE))
    return known.withColumns({
        "beta": F.when(trend, F.col("beta")).otherwise(0.0),
        "gamma": F.when(seasonal, F.col("gamma")).otherwise(0.0),
        "phi": F.when(F.col("model") == "hw_damped", F.col("phi")).otherwise(1.0),
    }).dropna(subset=["alpha", "beta", "gamma", "phi"])


def complete_states(states: DataFrame, m: int = SEASON) -> DataFrame:
    """Models whose weights and last states are all known, with 0 for the parts that their form lacks."""
    full = complete_weights(states).withColumns({
        "slope": F.when(F.col("model") != "ses", F.col("slope")).otherwise(0.0),
        "season": F.when(F.col("model").startswith("hw_"), F.col("season")).otherwise(F.array_repeat(F.lit(0.0), m)),
    })
    whole = (F.size("season") == m) & F.forall("season", lambda s: s.isNotNull())
    return full.dropna(subset=["level", "slope", "fit_end"]).where(whole)


def series_arrays(prepared: DataFrame, key: str = KEY) -> DataFrame:
    """One row per regular series: ``first_ds``, ``last_ds`` and its values ``ys`` in date order."""
    days = prepared.groupBy(key).agg(F.array_sort(F.collect_list(F.struct("ds", "y"))).alias("_days"))
    return days.select(key, F.col("_days")[0]["ds"].alias("first_ds"), F.element_at("_days", -1)["ds"].alias("last_ds"),
                       F.col("_days")["y"].alias("ys"))


def _after_day(s: Column, y: Column) -> Column:
    """States after a day with value ``y``; the season is turned so that its first element is the next day's."""
    q, season = s["level"] + F.col("phi") * s["slope"], s["season"][0]
    relative = F.col("model").isin(*MULTIPLICATIVE)
    error = F.when(relative, F.try_divide(y - q * season, q * season)).otherwise(y - q - season)
    # A relative error moves each state in proportion.
    size, share = F.when(relative, q).otherwise(1.0), F.when(relative, season).otherwise(1.0)
    return F.struct((q + F.col("alpha") * size * error).alias("level"),
                    (F.col("phi") * s["slope"] + F.col("beta") * size * error).alias("slope"),
                    F.concat(F.slice(s["season"], 2, SEASON - 1),
                             F.array(season + F.col("gamma") * share * error)).alias("season"))


def carry_states(states: DataFrame, prepared: DataFrame) -> DataFrame:
    """Run each model through the days since its ``fit_end``, weights unchanged.

    Returns the states table as of each series' last date.  A model is left out if a day
    since then has no value, or a value that is not positive in a multiplicative form.
    """
    own = complete_states(states).join(series_arrays(prepared), KEY)
    start = F.datediff("fit_end", "first_ds") + 2
    n = F.greatest(F.datediff("last_ds", "fit_end"), F.lit(0))
    since = own.where((n == 0) | (start >= 1)).withColumn(
        "_since", F.when(n > 0, F.slice("ys", F.greatest(start, F.lit(1)), n)).otherwise(F.array().cast("array<double>")))
    unfit = F.col("model").isin(*MULTIPLICATIVE) & F.exists("_since", lambda y: y <= 0)
    end = since.where(~unfit).withColumn(
        "_end", F.aggregate("_since", F.struct("level", "slope", "season"), _after_day))
    return end.select(*(F.col("_end")[c].alias(c) if c in ("level", "slope", "season")
                        else F.col("last_ds").alias(c) if c == "fit_end" else F.col(c) for c in states.columns))


def _additive_variance(h: Column) -> Column:
    """Closed sum of squared effects of the ``h - 1`` errors before the forecast day."""
    a, b, g = F.col("alpha"), F.col("beta"), F.col("gamma")
    n = (h - 1).cast("double")
    k = F.floor(n / SEASON)
    trend = a * a * n + a * b * n * (n + 1) + b * b * n * (n + 1) * (2 * n + 1) / 6
    return F.col("sigma2") * (1 + trend + g * g * k + 2 * g * a * k + g * b * SEASON * k * (k + 1))


def _square_means(horizon: int) -> Column:
    """Expected squares of level plus slope for each forecast day, as an array.

    Level and slope after each day have second moments that follow from those before it.
    """
    a, b, phi, s2 = (F.col(c) for c in ("alpha", "beta", "phi", "sigma2"))

    def day(s: Column, _: Column) -> Column:
        w = s["ll"] + 2 * phi * s["lb"] + phi * phi * s["bb"]
        return F.struct((w * (1 + a * a * s2)).alias("ll"),
                        (phi * (s["lb"] + phi * s["bb"]) + a * b * s2 * w).alias("lb"),
                        (phi * phi * s["bb"] + b * b * s2 * w).alias("bb"), F.concat(s["out"], F.array(w)).alias("out"))

    level, slope = F.col("level"), F.col("slope")
    start = F.struct((level * level).alias("ll"), (level * slope).alias("lb"), (slope * slope).alias("bb"),
                     F.array().cast("array<double>").alias("out"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(horizon)), start, day, lambda s: s["out"])


def state_forecast_intervals(states: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Means, variances and 80 % and 95 % bounds for ``horizon`` days after each model's last state."""
    usable = complete_states(states).where(F.col("sigma2") >= 0).withColumn(
        "_squares", F.when(F.col("model").isin(*MULTIPLICATIVE), _square_means(horizon)))
    keep = ["alpha", "beta", "gamma", "sigma2", "season", "_squares"]
    rows = forecast_from_states(usable, horizon, keep=keep)
    h = F.col("h")
    season = F.element_at("season", F.pmod(h - 1, F.lit(SEASON)) + 1)
    share = F.pow(1 + F.col("gamma") * F.col("gamma") * F.col("sigma2"), F.floor((h - 1) / SEASON))
    # The mean is the season times the expected level plus slope.
    relative = season * season * F.element_at("_squares", h) * (1 + F.col("sigma2")) * share - F.col("mean") * F.col("mean")
    variance = F.when(F.col("model").isin(*MULTIPLICATIVE), relative).otherwise(_additive_variance(h))
    out = rows.select(KEY, "model", "h", "ds", "mean", variance.alias("variance"))
    return out.select("*", *interval_bounds(F.col("mean"), F.col("variance")))
