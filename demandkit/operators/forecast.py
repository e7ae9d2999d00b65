"""Closed-form forecasts that run as native Spark expressions.

Seasonal naive and the trend-and-weekday regression need only sums per
series (and per weekday), so they are window and group aggregates with no
Python worker.  Forecast rows come from exploding a handful of rows per
series, not from joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandkit.functions.exprs import interval_bounds

KEY = "series_id"
SEASON = 7
HORIZON = 28


def _h_values(first_h, m: int, horizon: int):
    """All h in 1..horizon congruent to ``first_h`` modulo m (first_h in 1..m)."""
    return F.filter(F.array(*[first_h + F.lit(m * j) for j in range((horizon + m - 1) // m)]),
                    lambda h: h <= horizon)


def snaive(prepared: DataFrame, key: str = KEY, m: int = SEASON, horizon: int = HORIZON,
           min_obs: int = 8) -> DataFrame:
    """Seasonal-naive forecast: each future day repeats the same weekday of the last week.

    mean(T + h) = y(T + h - m(k + 1)), variance = s2 (k + 1) with
    k = (h - 1) div m and s2 the mean squared seasonal difference.
    ``prepared`` must be regular (one row per consecutive day).
    """
    p = Window.partitionBy(key)
    w = Window.partitionBy(key).orderBy("ds")
    stats = prepared.withColumns({
        "_T": F.max("ds").over(p),
        "_n": F.count(F.lit(1)).over(p),
        "_sd": F.pow(F.col("y") - F.lag("y", m).over(w), 2),
    }).withColumn("_s2", F.avg("_sd").over(p))
    last = stats.where((F.col("_n") >= min_obs) & (F.col("ds") > F.date_sub("_T", m)))
    # The source day T - m + j (j = 1..m) serves h = j, j + m, j + 2m, ...
    j = F.datediff("ds", "_T") + F.lit(m)
    rows = last.select(key, "_T", "_s2", F.col("y").alias("mean"),
                       F.explode(_h_values(j, m, horizon)).alias("h"))
    k1 = F.floor((F.col("h") - 1) / m) + 1
    out = rows.select(key, F.date_add("_T", F.col("h")).alias("ds"), F.col("h").cast("int").alias("h"),
                      "mean", (F.col("_s2") * k1).alias("variance"))
    return out.select(key, "ds", "h", "mean", "variance", *interval_bounds(F.col("mean"), F.col("variance")))


def snaive_one_step(prepared: DataFrame, key: str = KEY, m: int = SEASON) -> DataFrame:
    """One-step seasonal-naive fits: fitted = y(t - m) wherever that date exists."""
    # prepared is regular, so the row m places back is the date m days back
    w = Window.partitionBy(key).orderBy("ds")
    fitted = prepared.withColumns({
        "fitted": F.lag("y", m).over(w),
        "_back": F.lag("ds", m).over(w),
    }).where(F.col("_back") == F.date_sub("ds", m))
    return fitted.select(key, "ds", "y", "fitted", (F.col("y") - F.col("fitted")).alias("resid"))


def tslm(prepared: DataFrame, key: str = KEY, m: int = SEASON, horizon: int = HORIZON) -> DataFrame:
    """Least squares with one slope and one intercept per weekday, plus intervals.

    With t = 1..T by date, per weekday s: n_s, mean t and mean y; the common
    slope is b = sum (t - tbar_s)(y - ybar_s) / Sxx.  Series with T <= m + 1,
    a missing weekday or Sxx = 0 give no rows.
    """
    p = Window.partitionBy(key)
    ps = Window.partitionBy(key, "_wd")
    base = prepared.withColumns({
        "_tt": (F.datediff("ds", F.min("ds").over(p)) + 1).cast("double"),
        "_wd": F.weekday("ds"),
        "_T": F.count(F.lit(1)).over(p),
        "_last": F.max("ds").over(p),
    })
    dev = base.withColumns({
        "_ns": F.count(F.lit(1)).over(ps),
        "_tbar": F.avg("_tt").over(ps),
        "_ybar": F.avg("y").over(ps),
    }).withColumns({
        "_dt": F.col("_tt") - F.col("_tbar"),
        "_dy": F.col("y") - F.col("_ybar"),
    })
    slope = dev.withColumns({
        "_sxx": F.sum(F.col("_dt") * F.col("_dt")).over(p),
        "_sxy": F.sum(F.col("_dt") * F.col("_dy")).over(p),
        "_nwd": F.size(F.collect_set("_wd").over(p)),
    }).withColumn("_b", F.try_divide(F.col("_sxy"), F.col("_sxx")))
    resid = slope.withColumn("_e", F.col("_dy") - F.col("_b") * F.col("_dt"))
    per_wd = resid.groupBy(key, "_wd").agg(
        F.first("_T").alias("_T"), F.first("_last").alias("_last"),
        F.first("_ns").alias("_ns"), F.first("_tbar").alias("_tbar"), F.first("_ybar").alias("_ybar"),
        F.first("_sxx").alias("_sxx"), F.first("_b").alias("_b"), F.first("_nwd").alias("_nwd"),
        F.sum(F.col("_e") * F.col("_e")).alias("_sse_wd"),
    )
    sse = per_wd.withColumn("_sse", F.sum("_sse_wd").over(Window.partitionBy(key)))
    ok = sse.where((F.col("_T") > m + 1) & (F.col("_nwd") == m) & (F.col("_sxx") > 0))
    # First h whose date T + h falls on this weekday.
    first_h = F.pmod(F.col("_wd") - F.weekday(F.date_add("_last", 1)), F.lit(m)) + 1
    rows = ok.select("*", F.explode(_h_values(first_h, m, horizon)).alias("h"))
    t = F.col("_T") + F.col("h")
    s2 = F.col("_sse") / (F.col("_T") - (m + 1))
    mean = F.col("_ybar") + F.col("_b") * (t - F.col("_tbar"))
    var = s2 * (1 + 1 / F.col("_ns") + F.pow(t - F.col("_tbar"), 2) / F.col("_sxx"))
    out = rows.select(key, F.date_add("_last", F.col("h")).alias("ds"), F.col("h").cast("int").alias("h"),
                      mean.alias("mean"), var.alias("variance"))
    return out.select(key, "ds", "h", "mean", "variance", *interval_bounds(F.col("mean"), F.col("variance")))


def rolling_origin_pairs(prepared: DataFrame, key: str = KEY, m: int = SEASON, first: int = 4, weeks: int = 4,
                         min_dates: int = 56) -> DataFrame:
    """Forecasts of seasonal naive and the regression from many past dates, beside what came.

    Origins lie whole weeks before the last date: ``first`` weeks and more, as long as
    ``min_dates`` dates remain.  A day serves one origin, the next at or after it.  What the
    regression needs from all days up to there are running sums per weekday, so one pass
    over the series gives every fit.  Returns ``series, model, h, actual, mean``.
    """
    whole, weekday = Window.partitionBy(key), Window.partitionBy(key, "_r").orderBy("ds")
    running = weekday.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    back = F.datediff(F.max("ds").over(whole), "ds")
    days = prepared.withColumns({
        "_t": (F.datediff("ds", F.min("ds").over(whole)) + 1).cast("double"),
        "_k": F.floor(back / m), "_r": F.pmod(back, F.lit(m)),
    })
    sums = days.withColumns({
        "_tbar": F.avg("_t").over(running), "_ybar": F.avg("y").over(running),
        "_sxx": F.regr_sxx("y", "_t").over(running), "_sxy": F.regr_sxy("y", "_t").over(running),
        "_next": F.array(*[F.lead("y", j).over(weekday) for j in range(1, weeks + 1)]),
    }).where((F.col("_k") >= first) & (F.col("_t") + F.col("_r") >= min_dates))
    origin = Window.partitionBy(key, "_k")
    slope = F.sum("_sxy").over(origin) / F.sum("_sxx").over(origin)
    ahead = sums.withColumn("_b", slope).select("*", F.posexplode("_next").alias("_j", "actual"))
    days_on = m * (F.col("_j") + 1)
    line = F.col("_ybar") + F.col("_b") * (F.col("_t") + days_on - F.col("_tbar"))
    models = F.array(F.struct(F.lit("snaive").alias("model"), F.col("y").alias("mean")),
                     F.struct(F.lit("tslm").alias("model"), line.alias("mean")))
    return ahead.select(key, (days_on - F.col("_r")).cast("int").alias("h"), "actual", F.inline(models))


def forecast_from_states(states: DataFrame, horizon: int = HORIZON, m: int = SEASON,
                         keep: Sequence[str] = ()) -> DataFrame:
    """Point forecasts from stored exponential-smoothing states for h = 1..horizon.

    The states' columns named in ``keep`` stay beside them.
    """
    ok = states.where(F.col("status") == "ok")
    rows = ok.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"))
    h = F.col("h")
    phi = F.col("phi")
    # phi + phi^2 + ... + phi^h, or h when phi is 1
    phi_h = F.when(phi == 1, h.cast("double")).otherwise(phi * (1 - F.pow(phi, h)) / (1 - phi))
    s = F.element_at("season", (F.pmod(h - 1, F.lit(m)) + 1).cast("int"))
    level, slope = F.col("level"), F.col("slope")
    model = F.col("model")
    mean = (F.when(model == "ses", level)
            .when(model == "holt", level + h * slope)
            .when(model == "hw_additive", level + h * slope + s)
            .when(model == "hw_multiplicative", (level + h * slope) * s)
            .when(model == "hw_damped", (level + phi_h * slope) * s))
    return rows.select("series_id", "model", h.cast("int").alias("h"),
                       F.date_add("fit_end", h).alias("ds"), mean.alias("mean"), *keep)
