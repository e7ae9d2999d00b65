"""Carried, refitted and compared models against plain recursions and least squares, on series made up for the tests."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F
from demandkit.operators import cluster, forecast, refit, sales, states
from demandkit.plans import evaluation

D0 = dt.date(2024, 1, 1)
FORMS = ["ses", "holt", "hw_additive", "hw_multiplicative", "hw_damped"]
STATE = ("series_id long, model string, status string, alpha double, beta double, gamma double, phi double, level double, "
         "slope double, season array<double>, sigma2 double, fit_end date, n_obs int")


def day(k: int) -> dt.date:
    return D0 + dt.timedelta(days=k)


def demand(spark, series: dict[int, np.ndarray]):
    rows = [(key, day(k), float(v)) for key, values in series.items() for k, v in enumerate(values)]
    return spark.createDataFrame(rows, "series_id long, ds date, y double")


def positive(seed: int, n: int) -> np.ndarray:
    rng = np.random.default_rng(seed)
    return np.exp(rng.normal(3, 0.3, n) + np.array([0, .2, .4, .1, -.3, -.5, .1])[np.arange(n) % 7])


def state(key: int, model: str, end: int, **other) -> tuple:
    """A model whose forms hold only the parts that they have; ``other`` replaces some."""
    trend, seasonal, relative = model != "ses", model.startswith("hw_"), model in states.MULTIPLICATIVE
    season = [1.1, .9, 1.3, .8, 1.0, .7, 1.2] if relative else [2.0, -1.0, 3.0, -2.0, 0.0, -4.0, 2.0]
    row = dict(key=key, model=model, status="ok", alpha=0.3, beta=0.1 if trend else None, gamma=0.2 if seasonal else None,
               phi=0.9 if model == "hw_damped" else 1.0 if trend else None, level=20.0, slope=0.4 if trend else None,
               season=season if seasonal else None, sigma2=0.05 if relative else 4.0, end=day(end), n_obs=end + 1)
    return tuple((row | other).values())


@pytest.fixture(scope="module")
def stored(spark):
    rows = [state(1, m, 39) for m in FORMS] + [state(2, "holt", 49), state(3, "hw_damped", 39), state(4, "ses", 10)]
    odd = [state(1, "unknown", 39), state(2, "ses", 39, alpha=None), state(2, "hw_additive", 39, season=[1.0, None] + [0.0] * 5),
           state(2, "hw_damped", 39, phi=None), state(2, "hw_multiplicative", 39, status="failed")]
    return spark.createDataFrame(rows + odd, STATE)


def test_refitted_additive_models_leave_the_least_squares(spark, stored):
    y = positive(2, 28)
    days = demand(spark, {1: y, 2: y[:5]})
    got = {}
    for r in refit.refit_smoothing(stored, days).orderBy("ds").collect():
        got.setdefault((r.series_id, r.model), []).append(r.fitted)
    assert set(got) == {(1, m) for m in FORMS} | {(2, "holt"), (2, "hw_additive")}

    def run(values, start, a, b, g):
        level, slope, season, means = start[0], start[1], list(start[2:]), []
        for k, value in enumerate(values):
            mean = level + slope + season[k % 7]
            error = value - mean
            means.append(mean)
            level, slope, season[k % 7] = level + slope + a * error, slope + b * error, season[k % 7] + g * error
        return np.array(means)

    for model, used, (b, g) in (("ses", [0], (0, 0)), ("holt", [0, 1], (.1, 0)), ("hw_additive", list(range(9)), (.1, .2))):
        base = run(y, np.zeros(9), .3, b, g)
        effects = np.stack([run(0 * y, np.eye(9)[k], .3, b, g) for k in used], 1)
        want = base + effects @ np.linalg.lstsq(effects, y - base, rcond=1e-12)[0]
        assert np.allclose(got[1, model], want)
    for model in states.MULTIPLICATIVE:
        assert np.mean(np.abs(got[1, model] - y) / y) < 0.35
    assert np.allclose(got[2, "hw_additive"], y[:5])


def test_past_origins_equal_a_fit_at_each(spark):
    y = np.round(positive(3, 100))
    y[80] = 0
    rows = forecast.rolling_origin_pairs(demand(spark, {1: y, 2: y[:83]})).collect()
    assert {r.series_id for r in rows} == {1}
    got = sorted((r.model, r.h, r.actual, round(r.mean, 8)) for r in rows)
    want = []
    for n in (58, 65, 72):
        t = np.arange(n + 28)
        columns = np.column_stack([t % 7 == k for k in range(7)] + [t]).astype(float)
        line = columns[n:] @ np.linalg.lstsq(columns[:n], y[:n], rcond=None)[0]
        want += [("tslm", h + 1, y[n + h], round(line[h], 8)) for h in range(28)]
        want += [("snaive", h + 1, y[n + h], y[n - 7 + h % 7]) for h in range(28)]
    assert [g[:3] for g in got] == [w[:3] for w in sorted(want)]
    assert np.allclose([g[3] for g in got], [w[3] for w in sorted(want)])


def plain_loess(values, at, window, degree):
    points, out = np.arange(len(values)), []
    for x in at:
        distance = np.abs(points - x)
        near = np.argsort(distance, kind="stable")[:window]
        reach = distance[near].max() + max(0, (window - len(values)) // 2)
        root = np.sqrt((1 - (distance[near] / reach) ** 3) ** 3)
        columns = np.column_stack([np.ones(len(near)), points[near] - x][:degree + 1])
        out.append(np.linalg.lstsq(columns * root[:, None], values[near] * root, rcond=None)[0][0])
    return np.array(out)


def test_selection_bagging_and_choice_on_small_tables(spark, tmp_path):
    series = {1: positive(4, 92), 2: np.r_[positive(5, 90), 0, 5], 3: np.r_[0, positive(6, 80)], 4: positive(7, 60)}
    folder = str(tmp_path)
    demand(spark, series).write.parquet(f"{folder}/daily_demand.parquet")
    scores = {(r.series_id, r.phase): r for r in evaluation.model_selection_scores(spark, folder).collect()}
    assert set(scores) == {(k, p) for k in (1, 2, 3) for p in ("test", "validate")}
    for (key, phase), r in scores.items():
        known = {m: r[m] for m in evaluation.MODELS if r[m] is not None}
        assert len(known) == (5 if key == 3 else 7)
        assert r.best_model == min(known, key=lambda m: (known[m], m)) and r.n_zero == (key == 2 and phase == "validate")
    y = series[1]
    assert np.isclose(scores[1, "test"].snaive, np.mean(100 * np.abs(y[43:64] / y[36:57] - 1) * y[36:57] / y[43:64]))
    bagged = {r.series_id: r for r in evaluation.bagged_forecast_scores(spark, folder, times=6).collect()}
    assert {k: (r.n_reps, r.n_scored, r.n_zero, r.mape is None) for k, r in bagged.items()} == {
        1: (6, 28, 0, False), 2: (6, 27, 1, False), 3: (0, 28, 0, True), 4: (6, 28, 0, False)}
    assert bagged[1].mape < 60

    stored = spark.createDataFrame([state(1, "ses", 63), state(1, "hw_damped", 63), state(2, "hw_damped", 63)], STATE)
    stored.write.parquet(f"{folder}/model_states.parquet")
    # Made up: errors of 10 %, 20 % and 30 %; the second series' damped model then meets a zero and can't go on.
    rows = [(key, model, None, day(len(series[key]) - 28), 1, float(series[key][-28] * share), 1.0)
            for key in (1, 2) for model, share in (("hw_damped", 1.1), ("snaive", 1.2), ("tslm", 1.3))]
    spark.createDataFrame(rows, "series_id long, model string, rep int, ds date, h int, mean double, variance double") \
        .write.parquet(f"{folder}/forecast_rows.parquet")
    ahead = evaluation.next_month_forecast(spark, folder).collect()
    assert {(r.series_id, r.model, round(r.mape)) for r in ahead} == {(1, "hw_damped", 10), (2, "snaive", 20)}
    assert sorted((r.series_id, r.h) for r in ahead) == [(k, h) for k in (1, 2) for h in range(1, 29)]
    assert {r.ds for r in ahead if r.series_id == 2 and r.h == 1} == {day(92)}
    wide = evaluation.refit_reinitialised(spark, folder).orderBy("series_id", "ds").collect()
    assert len(wide) == 56 and wide[7].snaive == wide[0].y and wide[0].snaive is None
    assert all(r.ses is not None and r.holt is None for r in wide[:28]) and all(r.hw_damped is None for r in wide[28:])


def test_clusters_equal_moving_every_series_by_hand(spark):
    rng = np.random.default_rng(8)
    x = np.round(rng.normal(size=(60, 2)) + 3 * rng.integers(0, 3, (60, 1)), 3)
    rows = [(k, float(a), float(b)) for k, (a, b) in enumerate(x)] + [(99, None, 1.0)]
    got = {r.series_id: r for r in cluster.clusters(spark.createDataFrame(rows, "series_id long, a double, b double"), ["a", "b"]).collect()}
    own = np.zeros(60, int)
    own[np.lexsort([np.arange(60), x[:, 0]])] = 4 * np.arange(60) // 60
    x = (x - x.mean(0)) / x.std(0, ddof=1)
    while True:
        far = np.stack([np.linalg.norm(x - x[own == k].mean(0), axis=1) if (own == k).any() else np.full(60, np.inf) for k in range(4)])
        if (far.argmin(0) == own).all():
            break
        own = far.argmin(0)
    assert set(got) == set(range(60)) and [got[k].cluster for k in range(60)] == (own + 1).tolist()
    assert np.allclose([got[k].distance for k in range(60)], far.min(0))
    same = spark.createDataFrame([(k, 1.0, 2.0) for k in range(3)], "series_id long, a double, b double")
    assert {(r.cluster, r.distance) for r in cluster.clusters(same, ["a", "b"]).collect()} == {(1, 0.0)}
    assert cluster.clusters(same.limit(0), ["a", "b"]).count() == 0


def test_cancelled_units_come_off_the_latest_sales(spark):
    rng = np.random.default_rng(9)
    rows, stacks, want = [], {}, {}
    # Made up: sales and cancellations of three customers, one of whom isn't known, an hour apart.
    for k in range(400):
        customer, code, n = [1, 2, None][rng.integers(3)], f"1000{rng.integers(3)}", int(rng.integers(1, 9))
        cancel = rng.random() < 0.45
        ts = dt.datetime(2024, 1, 1) + dt.timedelta(hours=k)
        rows.append((f"{'C' * cancel}{k}", code, -n if cancel else n, ts, 1.0, customer, "United Kingdom"))
        stack = stacks.setdefault((customer, code), [])
        if not cancel:
            want[str(k)] = 0
            stack.append([str(k), n])
        while cancel and customer and n and stack:
            taken = min(n, stack[-1][1])
            want[stack[-1][0]] += taken
            stack[-1][1] -= taken
            n -= taken
            if not stack[-1][1]:
                stack.pop()
    lines = spark.createDataFrame(rows, "invoice_no string, stock_code string, quantity long, invoice_ts timestamp_ntz, "
                                        "unit_price double, customer_id long, country string")
    got = {r.invoice_no: r.cancelled for r in sales.take_cancelled(lines).collect()}
    assert got == {r[0]: want[r[0]] for r in rows if r[2] > 0 and r[5]} and sum(got.values()) > 100


def test_months_are_forecast_by_the_best_model_that_lasts(spark):
    series = {1: positive(11, 100), 2: np.r_[positive(12, 39), 0.0], 3: positive(13, 35)}
    series[1][50] = 2000
    observed = demand(spark, series).withColumn("was_gap", F.lit(False))
    rows = evaluation.month_forecasts(observed).collect()
    got = {(r.series_id, r.phase, r.h): r for r in rows}
    assert set(got) == {(k, p, h) for k in (1, 2) for p in ("validate", "next") for h in range(1, 29)} and len(rows) == len(got)
    for (key, phase, h), r in got.items():
        y, first = series[key], len(series[key]) - 28 * (phase == "validate")
        assert r.ds == day(first + h - 1) and r.units == (y[first + h - 1] if phase == "validate" else None)
        assert r.lo95 <= r.lo80 <= r.mean <= r.hi80 <= r.hi95 and (r.model, r.mape) == (got[key, "next", 1].model, got[key, "next", 1].mape)
    # The odd day doesn't lift the forecast; a zero at the end rules multiplicative models out.
    assert max(got[1, "next", h].mean for h in range(1, 29)) < 60 and got[1, "next", 1].bagged < 60
    assert got[2, "next", 1].model not in states.MULTIPLICATIVE and got[2, "next", 1].bagged is None
