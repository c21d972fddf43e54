"""Per-series daily sales forecasting: fit on Spark, one series per task group.

The model follows Taylor and Letham, "Forecasting at Scale" (2018), in its multiplicative form::

    y(t) = trend(t) * (1 + yearly(t) + monthly(t) + weekly(t) + holidays(t))

The trend is piecewise linear with 25 potential changepoints in the first 80% of the history; their rate
changes have a sparse prior (Laplace, scale 0.05), so most of them are zero. Seasonalities are
Fourier series (yearly order 10, period 365.25; monthly order 5, period 30.5; weekly order 3). Holidays
are Italian public holidays, Easter included, with one effect per holiday. Trend and seasonal terms are
fitted by alternating weighted ridge regressions in NumPy.
The slope has a prior by the length of the history, so a short series is carried on near its level.

Store sales are intermittent (most stores sell nothing on most days). The point forecast is the expected
revenue of a day, so that forecasts add up to what a store will sell; it is not the most likely day.
Intervals (80% by default) come from simulated courses: the trend goes on changing as often and as much as it did, days
without sales keep their share, and the others miss the trend as days of the history did.

Each series is at most one row per day, so a group handed to ``applyInPandas`` stays small however many
orders a store has: the heavy part (summing orders per store and day) is a partial aggregation on the JVM.
Coefficients are a table of their own, so a forecast can be recomputed or audited without refitting.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellerflow.functions.columns import utc_date
from sellerflow.operators.orders import sale_orders
from sellerflow.session import ship_package

CHANGEPOINTS = 25
CHANGEPOINT_RANGE = 0.8
CHANGEPOINT_PRIOR = 0.05
SEASONALITY_PRIOR = 10.0
# (name, period in days, Fourier order) of each seasonal component.
SEASONALITIES = [("yearly", 365.25, 10), ("monthly", 30.5, 5), ("weekly", 7.0, 3)]
# Expected change of the trend within a year, as a part of the largest day.
SLOPE_PRIOR = 0.5
ALTERNATIONS = 4
# Reweighted regressions for the sparse prior, and the rate change below which there is none.
REWEIGHTINGS = 40
LEAST_CHANGE = 0.01
# Standard errors that a rate change must differ from zero by.
SURE_CHANGE = 3.0
# Courses that are simulated for an interval.
SIMULATIONS = 1000
# Steps between the residual quantiles that are stored with each model.
RESIDUAL_STEPS = 40

# Fixed-date Italian public holidays: (month, day, name).
ITALIAN_FIXED_HOLIDAYS = [
    (1, 1, "Capodanno"), (1, 6, "Epifania"), (4, 25, "Festa della Liberazione"), (5, 1, "Festa del Lavoro"),
    (6, 2, "Festa della Repubblica"), (8, 15, "Ferragosto"), (11, 1, "Ognissanti"), (12, 8, "Immacolata"),
    (12, 25, "Natale"), (12, 26, "Santo Stefano"),
]
EASTER_HOLIDAYS = [(0, "Pasqua"), (1, "Lunedì dell'Angelo")]

COEFFICIENT_SCHEMA = (
    "model string, t0 date, span_days double, y_scale double, k double, m double, changepoints array<double>, "
    "deltas array<double>, terms array<string>, betas array<double>, sigma double, "
    "resid_quantiles map<string,double>, n_days int, last_ds date"
)
FORECAST_FIELDS = "ds date, yhat double, yhat_lower double, yhat_upper double"


def easter_sunday(year: int) -> _dt.date:
    """Gregorian Easter Sunday (anonymous Gregorian algorithm)."""
    a, b, c = year % 19, year // 100, year % 100
    d, e = b // 4, b % 4
    f = (b + 8) // 25
    g = (b - f + 1) // 3
    h = (19 * a + b - d - g + 15) % 30
    i, k = c // 4, c % 4
    l_ = (32 + 2 * e + 2 * i - h - k) % 7
    m = (a + 11 * h + 22 * l_) // 451
    month = (h + l_ - 7 * m + 114) // 31
    day = (h + l_ - 7 * m + 114) % 31 + 1
    return _dt.date(year, month, day)


def italian_holidays(first_year: int, last_year: int) -> dict[_dt.date, str]:
    days: dict[_dt.date, str] = {}
    for year in range(first_year, last_year + 1):
        for month, day, name in ITALIAN_FIXED_HOLIDAYS:
            days[_dt.date(year, month, day)] = name
        easter = easter_sunday(year)
        for offset, name in EASTER_HOLIDAYS:
            days[easter + _dt.timedelta(days=offset)] = name
    return days


HOLIDAY_NAMES = sorted({n for _, _, n in ITALIAN_FIXED_HOLIDAYS} | {n for _, n in EASTER_HOLIDAYS})


def seasonal_terms() -> list[str]:
    terms = []
    for name, _period, order in SEASONALITIES:
        for n in range(1, order + 1):
            terms += [f"{name}_sin{n}", f"{name}_cos{n}"]
    return terms + [f"holiday:{h}" for h in HOLIDAY_NAMES]


def _seasonal_matrix(days: np.ndarray, dates: list[_dt.date]) -> np.ndarray:
    cols = []
    for _name, period, order in SEASONALITIES:
        for n in range(1, order + 1):
            angle = 2.0 * np.pi * n * days / period
            cols += [np.sin(angle), np.cos(angle)]
    years = [d.year for d in dates]
    hol = italian_holidays(min(years), max(years)) if dates else {}
    for h in HOLIDAY_NAMES:
        cols.append(np.array([1.0 if hol.get(d) == h else 0.0 for d in dates]))
    return np.column_stack(cols) if cols else np.zeros((len(days), 0))


def _trend_matrix(t: np.ndarray, changepoints: np.ndarray) -> np.ndarray:
    hinge = np.maximum(t[:, None] - changepoints[None, :], 0.0) if len(changepoints) else np.zeros((len(t), 0))
    return np.column_stack([t, np.ones_like(t), hinge])


def _ridge(x: np.ndarray, y: np.ndarray, penalty: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
    w = np.ones_like(y) if weights is None else weights
    xtw = x.T * w
    return np.linalg.solve(xtw @ x + np.diag(penalty) + 1e-9 * np.eye(x.shape[1]), xtw @ y)


def _sparse_trend(x: np.ndarray, y: np.ndarray, slope_penalty: float, noise: float) -> np.ndarray:
    """Slope, level and rate changes with the least squared error and absolute size of the changes.

    The absolute penalty is met by ridge regressions in which a change is penalized by the inverse of its last size.
    """
    gram, target = x.T @ x + 1e-9 * np.eye(x.shape[1]), x.T @ y
    sizes = np.full(x.shape[1] - 2, CHANGEPOINT_PRIOR)
    for _ in range(REWEIGHTINGS):
        penalty = np.concatenate([[slope_penalty, 0.0], noise / (CHANGEPOINT_PRIOR * np.maximum(sizes, LEAST_CHANGE / 100))])
        theta = np.linalg.solve(gram + np.diag(penalty), target)
        sizes = np.abs(theta[2:])
    # The changes that stay are fitted once more at their full size, without those that noise could explain.
    kept = [0, 1, *(np.flatnonzero(sizes >= LEAST_CHANGE) + 2)]
    while True:
        inverse = np.linalg.inv(gram[np.ix_(kept, kept)] + np.diag([slope_penalty] + [0.0] * (len(kept) - 1)))
        found = inverse @ target[kept]
        certainty = np.abs(found[2:]) / np.sqrt(noise * np.diag(inverse)[2:])
        if not len(certainty) or certainty.min() >= SURE_CHANGE:
            break
        del kept[2 + int(certainty.argmin())]
    theta = np.zeros(x.shape[1])
    theta[kept] = found
    return theta


def _epoch_days(dates: list[_dt.date]) -> np.ndarray:
    return np.array([(d - _dt.date(1970, 1, 1)).days for d in dates], dtype=float)


def fit_series(dates: list[_dt.date], y: np.ndarray) -> dict:
    """Coefficients of one daily series (dates consecutive, zeros filled)."""
    n = len(y)
    terms = seasonal_terms()
    last = dates[-1]
    scale = float(np.max(np.abs(y))) or 1.0
    ys = y / scale
    days = _epoch_days(dates)
    span = float(max(days[-1] - days[0], 1.0))
    t = (days - days[0]) / span
    n_cp = min(CHANGEPOINTS, max(n - 2, 0))
    cp_idx = np.linspace(0, int(np.floor(n * CHANGEPOINT_RANGE)) - 1, n_cp + 1).round().astype(int)[1:]
    changepoints = t[cp_idx]
    a = _trend_matrix(t, changepoints)
    s = _seasonal_matrix(days, dates)
    noise = max(float(np.var(ys)), 1e-6)
    # A short series says little about its slope, which would be carried far beyond it.
    slope_pen = noise / (SLOPE_PRIOR * span / 365.25) ** 2
    season_pen = np.full(s.shape[1], max(noise / SEASONALITY_PRIOR ** 2, 1e-4))
    seasonal, start = np.zeros(n), noise
    floor = 1e-3 * max(float(np.mean(np.abs(ys))), 1e-6)
    theta = np.zeros(a.shape[1])
    beta = np.zeros(s.shape[1])
    for _ in range(ALTERNATIONS):
        theta = _sparse_trend(a * (1.0 + seasonal)[:, None], ys, slope_pen * noise / start, noise)
        trend = np.maximum(a @ theta, floor)
        noise = max(float(np.mean((ys - trend * (1.0 + seasonal)) ** 2)), 1e-6)
        beta = _ridge(s, ys / trend - 1.0, season_pen, weights=trend ** 2)
        seasonal = s @ beta
    fitted = np.maximum(np.maximum(a @ theta, floor) * (1.0 + seasonal), 0.0)
    resid = ys - fitted
    sigma = float(np.sqrt(np.sum(resid ** 2) / max(n - 1, 1))) * scale
    coef = {"model": "piecewise", "t0": dates[0], "span_days": span, "y_scale": scale, "k": float(theta[0]),
            "m": float(theta[1]), "changepoints": changepoints.tolist(), "deltas": theta[2:].tolist(),
            "terms": terms, "betas": beta.tolist(), "sigma": sigma, "n_days": n, "last_ds": last}
    # Days that took no part in the fit would miss it by more, the more so the more terms there are.
    weighted = (s.T * trend ** 2) @ s
    freedom = np.trace(np.linalg.solve(weighted + np.diag(season_pen) + 1e-9 * np.eye(s.shape[1]), weighted)) + 2 + np.count_nonzero(theta[2:])
    return {**coef, "resid_quantiles": _residual_quantiles(y, fitted * scale, n / max(n - freedom, n / 2))}


def _residual_quantiles(y: np.ndarray, fitted: np.ndarray, stretch: float) -> dict:
    """The share of days without sales, and how far the other days lie from the fit."""
    sold = y != 0
    steps = np.linspace(0, 1, RESIDUAL_STEPS + 1)
    values = np.quantile((y - fitted)[sold], steps) * stretch if sold.any() else np.zeros(len(steps))
    return {"none_sold": float(1 - sold.mean()), **{f"{step:.3f}": float(value) for step, value in zip(steps, values)}}


def _simulated(coef: dict, yhat: np.ndarray, seasonal: np.ndarray, horizon: np.ndarray) -> np.ndarray:
    """Courses that the days may take, one a row; every call draws the same random numbers."""
    rng = np.random.default_rng(0)
    deltas = np.asarray(coef["deltas"], dtype=float)
    ahead, day = int(horizon.max()), 1.0 / float(coef["span_days"])
    size = float(np.abs(deltas).mean()) if len(deltas) else 0.0
    changes = rng.laplace(0.0, 1.0, (SIMULATIONS, ahead)) * size * (rng.random((SIMULATIONS, ahead)) < len(deltas) / CHANGEPOINT_RANGE * day)
    drift = np.column_stack([np.zeros(SIMULATIONS), np.cumsum(np.cumsum(changes, axis=1), axis=1) * day])
    drift = drift[:, horizon.astype(int)] * (1.0 + seasonal) * float(coef["y_scale"])
    quantiles = dict(coef["resid_quantiles"])
    none_sold = quantiles.pop("none_sold")
    steps = sorted(quantiles)
    missed = np.interp(rng.random(drift.shape), [float(step) for step in steps], [quantiles[step] for step in steps])
    return np.where(rng.random(drift.shape) < none_sold, 0.0, np.maximum(yhat + drift + missed, 0.0))


def predict_series(coef: dict, dates: list[_dt.date], interval: float = 0.8) -> pd.DataFrame:
    """Point forecast and interval for the given dates from one series' coefficients."""
    if not 0 < interval < 1:
        raise ValueError("interval must lie between 0 and 1")
    days = _epoch_days(dates)
    horizon = np.maximum(days - _epoch_days([coef["last_ds"]])[0], 0.0)
    t0 = _epoch_days([coef["t0"]])[0]
    t = (days - t0) / float(coef["span_days"])
    cps = np.asarray(coef["changepoints"], dtype=float)
    theta = np.concatenate([[coef["k"], coef["m"]], np.asarray(coef["deltas"], dtype=float)])
    trend = _trend_matrix(t, cps) @ theta
    seasonal = _seasonal_matrix(days, dates) @ np.asarray(coef["betas"], dtype=float)
    yhat = np.maximum(trend * (1.0 + seasonal) * float(coef["y_scale"]), 0.0)
    courses = np.sort(_simulated(coef, yhat, seasonal, horizon), axis=0)
    lower = courses[int((1 - interval) / 2 * SIMULATIONS)]
    # Where nothing lies below, as on days that mostly have no sales, the interval reaches up less far.
    below = (courses < lower).sum(axis=0)
    upper = courses[np.minimum(below + int(interval * SIMULATIONS), SIMULATIONS - 1), np.arange(len(dates))]
    return pd.DataFrame({"ds": dates, "yhat": yhat, "yhat_lower": np.minimum(lower, yhat),
                         "yhat_upper": np.maximum(upper, yhat)})


def daily_sales(orders: DataFrame, key: str = "store_id") -> DataFrame:
    """Revenue per store and UTC day on the days a store has sales (current, not cancelled or refunded).

    Orders are collapsed to their latest stored row and summed per store and day with a map-side partial
    aggregation, so a store with a large share of the orders is pre-aggregated before the shuffle.
    """
    sales = sale_orders(orders).filter(F.col(key).isNotNull())
    return sales.groupBy(key, utc_date("order_date").alias("ds")).agg(
        F.sum(F.coalesce(F.col("total_amount"), F.lit(0))).cast("double").alias("y"))


def _zero_filled(pdf: pd.DataFrame) -> tuple[list[_dt.date], np.ndarray]:
    """Consecutive days from the first to the last day of a series, missing days as zero."""
    days = pd.to_datetime(pdf["ds"])
    sums = pdf.assign(ds=days).groupby("ds")["y"].sum()
    full = sums.reindex(pd.date_range(days.min(), days.max(), freq="D"), fill_value=0.0)
    return list(full.index.date), full.to_numpy(dtype=float)


def fit_sales_models(history: DataFrame, key: str = "store_id", partitions: int | None = None) -> DataFrame:
    """One coefficient row per series of ``history`` (key, ds date, y double).

    Days missing from a series count as zero between its first and last day, so ``history`` may hold only
    the days with sales. History is small in bytes but each series costs a regression, so it is
    hash-partitioned by series into ``partitions`` tasks (default ``spark.sql.shuffle.partitions``) with an
    explicit repartition, which adaptive execution keeps instead of merging everything into one task.
    """
    key_type = dict(history.dtypes)[key]
    ship_package(history.sparkSession)
    n = partitions or int(history.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    history = history.repartition(n, key)

    def fit(pdf):
        dates, y = _zero_filled(pdf)
        coef = fit_series(dates, y)
        return pd.DataFrame([{key: pdf[key].iloc[0], **coef}])

    return history.groupBy(key).applyInPandas(fit, f"{key} {key_type}, {COEFFICIENT_SCHEMA}")


def forecast_sales(models: DataFrame, periods: int = 30, include_history: bool = False, key: str = "store_id",
                   interval: float = 0.8) -> DataFrame:
    """Daily forecasts for ``periods`` days after each series' last day (and its history when asked).

    One model row per series, so this is a map over the coefficient table with no shuffle.
    """
    key_type = dict(models.dtypes)[key]
    ship_package(models.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            frames = []
            for rec in batch.to_dict("records"):
                for name in ("t0", "last_ds"):
                    rec[name] = pd.Timestamp(rec[name]).date()
                last = rec["last_ds"]
                start = rec["t0"] if include_history else last + _dt.timedelta(days=1)
                n_days = (last - start).days + 1 + periods
                dates = [start + _dt.timedelta(days=i) for i in range(n_days)]
                out = predict_series(rec, dates, interval)
                out.insert(0, key, rec[key])
                frames.append(out)
            if frames:
                yield pd.concat(frames, ignore_index=True)

    return models.mapInPandas(run, f"{key} {key_type}, {FORECAST_FIELDS}")


def unmodelled_series(requested: DataFrame, models: DataFrame, key: str = "store_id") -> DataFrame:
    """Requested series without a fitted model, reported as errors."""
    return (requested.select(key).distinct().join(models.select(key), key, "left_anti")
            .withColumn("error", F.lit("no model for series: no sales history")))
