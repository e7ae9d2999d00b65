"""One-step fits of known models on held-out days, with starting states estimated anew.

Weights stay as fitted, but level, slope and season before the first held-out day are
those that leave the smallest squared errors.  In additive forms the errors are linear in
these states, so one least-squares step finds them; multiplicative forms take several
steps, on the logarithms.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandkit.operators.forecast import tslm
from demandkit.operators.states import ADDITIVE, MULTIPLICATIVE, complete_weights
from demandkit.session import ship_package

KEY = "series_id"
SEASON = 7
STEPS = 12


def _one_step(y: np.ndarray, start: np.ndarray, weights: np.ndarray, relative: bool) -> tuple[np.ndarray, np.ndarray]:
    """One-step means and what is left over, for many series side by side.

    The last axis runs over series, the first over days or states.
    """
    alpha, beta, gamma, phi = weights
    level, slope, season = start[0], start[1], list(start[2:])
    means, errors = [], []
    for t, value in enumerate(y):
        q, s = level + phi * slope, season[t % len(season)]
        mean = q * s if relative else q + s
        error = (value - mean) / mean if relative else value - mean
        means.append(mean)
        # The logarithm weighs a forecast of half the value like one of twice the value.
        errors.append(np.log(value / mean) if relative else error)
        level = q + alpha * error * (q if relative else 1)
        slope = phi * slope + beta * error * (q if relative else 1)
        season[t % len(season)] = s + gamma * error * (s if relative else 1)
    return np.array(means), np.array(errors)


def refitted(y: np.ndarray, weights: np.ndarray, form: str) -> np.ndarray:
    """One-step means of series of one form: days by series, NaN after a series' end."""
    relative = form in MULTIPLICATIVE
    used = [0] + [1] * (form != "ses") + list(range(2, 2 + SEASON)) * form.startswith("hw_")
    start = np.zeros((2 + SEASON, y.shape[1]))
    width = np.ones_like(start)
    if relative:
        start[0] = np.nanmean(y, axis=0)
        with np.errstate(invalid="ignore"):
            share = [np.nanmean(y[k::SEASON], axis=0) / start[0] if k < len(y) else start[0] * 0 + 1 for k in range(SEASON)]
        start[2:] = np.nan_to_num(share, nan=1.0)
        width[:] = 1e-6
        width[:2] *= start[0]
    with np.errstate(all="ignore"):
        return _estimated(y, start, width, weights, used, relative)


def _estimated(y: np.ndarray, start: np.ndarray, width: np.ndarray, weights: np.ndarray, used: list[int],
               relative: bool) -> np.ndarray:
    """One-step means after moving the ``used`` starting states by Gauss-Newton steps that lower the squares."""
    means, errors = _one_step(y, start, weights, relative)
    for _ in range(STEPS if relative else 1):
        slopes = []
        for state in used:
            moved = start.copy()
            moved[state] += width[state]
            slopes.append(np.nan_to_num(_one_step(y, moved, weights, relative)[1] - errors))
        # Level and season depend on each other; slopes taken as differences hide that behind rounding.
        change = np.linalg.pinv(np.stack(slopes, -1).transpose(1, 0, 2), rcond=1e-6 if relative else 1e-11) \
            @ np.nan_to_num(errors).T[:, :, None]
        step = np.zeros_like(start)
        step[used] = change[:, :, 0].T * width[used]
        for size in (1.0, 0.5, 0.1):
            new_means, new_errors = _one_step(y, start - size * step, weights, relative)
            better = np.nansum(new_errors ** 2, 0) < np.nansum(errors ** 2, 0)
            if relative:
                better &= (np.nan_to_num(new_means, nan=1.0) > 0).all(0)
            start = np.where(better, start - size * step, start)
            means, errors = np.where(better, new_means, means), np.where(better, new_errors, errors)
            step = np.where(better, 0, step)
    return means


def _fit_columns(days: pd.Series, model: pd.Series, alpha: pd.Series, beta: pd.Series, gamma: pd.Series,
                 phi: pd.Series) -> pd.Series:
    out = pd.Series([None] * len(days), dtype=object)
    weights = np.array([alpha, beta, gamma, phi])
    for form, rows in model.groupby(model.to_numpy()).indices.items():
        y = np.full((max(len(days[r]) for r in rows), len(rows)), np.nan)
        for k, r in enumerate(rows):
            y[:len(days[r]), k] = days[r]
        means = refitted(y, weights[:, rows], form)
        for k, r in enumerate(rows):
            out[r] = means[:len(days[r]), k]
    return out


def refit_smoothing(models: DataFrame, test_days: DataFrame) -> DataFrame:
    """``series_id, model, ds, fitted`` of every smoothing model on its series' test days (``series_id, ds, y``).

    Models that failed or lack a weight give no rows, nor do multiplicative forms where a
    test day is not positive.
    """
    ship_package(models.sparkSession)
    tests = test_days.groupBy(KEY).agg(F.array_sort(F.collect_list(F.struct("ds", "y"))).alias("_days"))
    own = complete_weights(models).join(tests, KEY).where(
        F.col("model").isin(*ADDITIVE) | F.forall("_days", lambda d: d["y"] > 0))
    fit = F.pandas_udf(_fit_columns, "array<double>")
    fitted = own.select(KEY, "model", "_days", fit(F.col("_days")["y"], "model", "alpha", "beta", "gamma", "phi").alias("_fit"))
    rows = fitted.select(KEY, "model", F.inline(F.arrays_zip(F.col("_days")["ds"].alias("ds"), F.col("_fit").alias("fitted"))))
    return rows.where(~F.isnan("fitted"))


def one_step_fits(models: DataFrame, earlier: DataFrame, test_days: DataFrame) -> DataFrame:
    """One-step fits of all seven models on the test days, as ``series_id, model, ds, fitted``.

    Seasonal naive repeats the test day a week before; the regression is fitted on ``earlier``.
    """
    back = Window.partitionBy(KEY).orderBy("ds")
    naive = test_days.select(KEY, F.lit("snaive").alias("model"), "ds", F.lag("y", SEASON).over(back).alias("fitted"))
    line = tslm(earlier).select(KEY, F.lit("tslm").alias("model"), "ds", F.col("mean").alias("fitted"))
    return (naive.where(F.col("fitted").isNotNull()).unionByName(line.join(test_days, [KEY, "ds"], "left_semi"))
            .unionByName(refit_smoothing(models, test_days)))
