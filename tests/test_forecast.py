"""Forecasting: planted trend and seasonality, holdout against a seasonal-naive forecast, and the job's shape."""

import datetime as dt
import os

import numpy as np
import pytest

from oracle import duck_rows
from sellerflow.operators import forecast
from sellerflow.plans import forecasting
from sellerflow.sources.tables import read_table


def test_easter_dates():
    assert forecast.easter_sunday(2024) == dt.date(2024, 3, 31)
    assert forecast.easter_sunday(2025) == dt.date(2025, 4, 20)
    assert forecast.easter_sunday(2026) == dt.date(2026, 4, 5)
    hol = forecast.italian_holidays(2025, 2025)
    assert hol[dt.date(2025, 4, 21)] == "Lunedì dell'Angelo" and hol[dt.date(2025, 12, 25)] == "Natale"


def _planted(n, seed=7):
    rng = np.random.default_rng(seed)
    start = dt.date(2024, 1, 1)
    dates = [start + dt.timedelta(days=i) for i in range(n)]
    t = np.arange(n)
    y = (100 + 0.1 * t) * (1 + 0.3 * np.sin(2 * np.pi * t / 7)) + rng.normal(0, 5, n)
    return dates, y


def test_recovers_trend_and_weekly_season():
    dates, y = _planted(430)
    coef = forecast.fit_series(dates[:400], y[:400])
    pred = forecast.predict_series(coef, dates[400:])
    naive = np.array([y[393 + (i % 7)] for i in range(30)])
    mae = np.mean(np.abs(pred.yhat.to_numpy() - y[400:]))
    assert mae < np.mean(np.abs(naive - y[400:]))
    assert mae < 10
    inside = np.mean((y[400:] >= pred.yhat_lower) & (y[400:] <= pred.yhat_upper))
    assert inside >= 0.6
    assert (pred.yhat_lower <= pred.yhat).all() and (pred.yhat <= pred.yhat_upper).all()


def test_finds_planted_trend_changes_and_holds_its_intervals():
    inside = []
    for seed in range(12):
        t = np.arange(660)
        y = 100 + 0.2 * t - 0.5 * np.maximum(t - 200, 0) + 0.6 * np.maximum(t - 400, 0) + np.random.default_rng(seed).normal(0, 4, len(t))
        dates = [dt.date(2024, 1, 1) + dt.timedelta(days=int(i)) for i in t]
        coef = forecast.fit_series(dates[:600], y[:600])
        found = np.flatnonzero(coef["deltas"])
        assert 2 <= len(found) <= 4
        assert all(min(abs(599 * coef["changepoints"][k] - day) for day in (200, 400)) < 60 for k in found)
        pred = forecast.predict_series(coef, dates[600:])
        inside.append(np.mean((y[600:] >= pred.yhat_lower) & (y[600:] <= pred.yhat_upper)))
    assert 0.75 <= np.mean(inside) <= 0.85


def test_intervals_of_a_series_that_seldom_sells():
    y = np.where(np.random.default_rng(5).random(430) < 0.4, 50.0, 0.0)
    dates = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(430)]
    pred = forecast.predict_series(forecast.fit_series(dates[:400], y[:400]), dates[400:])
    assert (pred.yhat_lower == 0).all() and (pred.yhat_upper > pred.yhat).all()


def test_intermittent_series_beats_naive_on_average():
    rng = np.random.default_rng(3)
    wins = []
    for _ in range(20):
        n = 400
        dates = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(n)]
        y = np.where(rng.random(n) < 0.15, rng.gamma(2.0, 30.0, n), 0.0)
        coef = forecast.fit_series(dates[:370], y[:370])
        pred = forecast.predict_series(coef, dates[370:]).yhat.to_numpy()
        naive = np.array([y[363 + (i % 7)] for i in range(30)])
        wins.append(np.mean((pred - y[370:]) ** 2) - np.mean((naive - y[370:]) ** 2))
    assert np.mean(wins) < 0


def test_short_series_are_carried_on_near_their_level():
    for y in ([7.0], [2.0, 4.0], [1.0, 2.0, 3.0, 4.0, 5.0], [0.0] * 9):
        dates = [dt.date(2025, 1, 1) + dt.timedelta(days=i) for i in range(len(y) + 30)]
        pred = forecast.predict_series(forecast.fit_series(dates[:len(y)], np.array(y)), dates[len(y):]).yhat
        assert 0.6 * np.mean(y) <= pred.mean() <= 1.5 * np.mean(y) + 1e-6


def test_holdout_revenue(spark, sf_dir):
    """Over all stores, forecasts add up to about what was sold, and miss days by less than last week's do."""
    daily = forecast.daily_sales(read_table(spark, sf_dir, "shop_orders")).toPandas()
    cut, sold, expected, error, naive = dt.date(2025, 11, 1), 0.0, 0.0, 0.0, 0.0
    for _, rows in daily.groupby("store_id"):
        days = dict(zip(rows.ds, rows.y))
        first = min(days)
        if first >= cut or max(days) < cut:
            continue
        dates = [first + dt.timedelta(days=i) for i in range((cut - first).days + 30)]
        y = np.array([days.get(d, 0.0) for d in dates])
        pred = forecast.predict_series(forecast.fit_series(dates[:-30], y[:-30]), dates[-30:]).yhat.to_numpy()
        last = np.array([y[-37:-30][i % 7] if len(y) > 37 else 0.0 for i in range(30)])
        sold, expected = sold + y[-30:].sum(), expected + pred.sum()
        error, naive = error + ((pred - y[-30:]) ** 2).sum(), naive + ((last - y[-30:]) ** 2).sum()
    assert abs(expected - sold) < 0.25 * sold
    assert error < naive


HISTORY_END_SQL = """
WITH cur AS (
  SELECT * FROM shop_orders
  QUALIFY row_number() OVER (PARTITION BY order_number ORDER BY updated_at DESC, id DESC) = 1)
SELECT store_id, max(CAST(order_date AS DATE)) AS last_day
FROM cur WHERE store_id IS NOT NULL AND (status IS NULL OR status NOT IN ('cancelled', 'refunded'))
GROUP BY store_id
"""


def test_sales_forecast_covers_each_store_with_history(spark, sf_dir):
    out = forecasting.sales_forecast(spark, sf_dir).collect()
    _, ends = duck_rows(HISTORY_END_SQL, sf_dir)
    last = dict(ends)
    by_store = {}
    for r in out:
        by_store.setdefault(r["store_id"], []).append(r)
        assert r["yhat_lower"] <= r["yhat"] <= r["yhat_upper"]
    assert set(by_store) == set(last)
    for sid, rows in by_store.items():
        days = sorted(r["ds"] for r in rows)
        assert days == [last[sid] + dt.timedelta(days=i) for i in range(1, 31)]


def test_sales_model_fit_writes_one_model_per_store(spark, sf_dir):
    models = forecasting.sales_model_fit(spark, sf_dir)
    rows = models.collect()
    assert len(rows) == len({r["store_id"] for r in rows}) > 0
    assert all(len(r["terms"]) == len(r["betas"]) for r in rows)
    assert os.path.isdir(os.path.dirname(models.inputFiles()[0].replace("file:", "")))
