"""What the coming week's daily metrics should be, with a range that most days keep to.

Each metric has a level and a trend that fades, which follow recent days by exponential
smoothing, and a factor per weekday, drawn towards 1 where weekdays hardly differ.  How
fast level and trend follow is chosen by how well they would have told the days before.
The same model is run as of each of the weeks before; its errors for days equally far ahead
give the range.  Those of the next day are reported beside the errors of simply taking the
value of a week before.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.dates import as_date, window_rows
from daybook.operators.feed import activity_of
from daybook.operators.messages import day_totals, sender_day_base

METRICS = {"feed": ["dau", "posts", "views", "likes", "ctr"], "messenger": ["dau", "messages"]}
HISTORY = 28  # days a forecast looks back
TESTED = 14  # days of the back-test
AHEAD = 7
LEAST = 14  # known values among the last HISTORY days
SHARE = 0.8  # of days meant to lie within the range
SPEEDS = [(level, trend) for level in (0.1, 0.3, 0.6) for trend in (0.0, 0.1, 0.4)]
FADING = 0.95  # what is left of the trend after each day


def _smoothed(values: np.ndarray, speed: tuple[float, float]) -> tuple[np.ndarray, float, float]:
    """What was expected for each value, and the level and trend after the last; missing days change neither."""
    level, trend, told = values[~np.isnan(values)][:7].mean(), 0.0, []
    for v in values:
        trend *= FADING
        told.append(level + trend)
        if np.isnan(v):
            level += trend
        else:
            before, level = level, told[-1] + speed[0] * (v - told[-1])
            trend += speed[1] * (level - before - trend)
    return np.array(told), level, trend


def expected(history: np.ndarray, ahead: int = 1) -> np.ndarray:
    """Forecasts for the days after ``history``, daily values with NaN for missing days; NaN if too few are known."""
    history = history[-HISTORY:]
    known = ~np.isnan(history)
    if known.sum() < LEAST:
        return np.full(ahead, np.nan)
    day = np.arange(len(history) + ahead) % 7
    weekday = day[: len(history)]
    around = np.array([np.nansum(w) / max(1, (~np.isnan(w)).sum()) for w in (history[max(0, k - 3) : k + 4] for k in range(len(history)))])
    ratio = np.where(around > 0, history / np.where(around > 0, around, 1), np.nan)
    means = np.array([own.mean() if len(own := ratio[(weekday == d) & ~np.isnan(ratio)]) else 1.0 for d in range(7)])
    # Weekdays count as far as they differ by more than the spread within each explains.
    within = np.nansum((ratio - means[weekday]) ** 2) / max(1, known.sum() - 7) * 7 / known.sum()
    between = max(0.0, means.var(ddof=1) - within)
    factors = 1 + (means - 1) * (between / (between + within) if between else 0)
    plain = history / np.where(factors > 0, factors, 1)[weekday]
    fits = [_smoothed(plain, speed) for speed in SPEEDS]
    _, level, trend = min(fits, key=lambda fit: np.nanmean(np.abs(plain - fit[0])[7:]))
    return (level + trend * np.cumsum(FADING ** np.arange(1, ahead + 1))) * factors[day[len(history) :]]


def _forecast(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, float, float]:
    """(value, low, high) for the days ahead, and the mean errors of the model and of the week before."""
    end, value = len(values), expected(values, AHEAD)
    missed = np.full((AHEAD, TESTED), np.nan)  # by days ahead and day told
    for start in range(end - TESTED - AHEAD + 1, end):
        told = expected(values[:start], AHEAD)
        for k in range(max(0, end - TESTED - start), min(AHEAD, end - start)):
            missed[k, start + k - end + TESTED] = abs(values[start + k] - told[k])
    naive = np.abs(values[-TESTED:] - values[-TESTED - 7 : -7])
    width, widest = np.full(AHEAD, np.nan), 0.0
    for k, errors in enumerate(missed):
        errors = errors[~np.isnan(errors)]
        if len(errors):
            # With few errors known, a quantile further out covers the wanted share of new ones.
            # Forecasts k + 1 days ahead share k days with the next, so they count for fewer.
            count = len(errors) / (k + 1)
            widest = max(widest, np.quantile(errors, min(1.0, SHARE * (count + 1) / count)))
        width[k] = widest
    means = (e[~np.isnan(e)].mean() if (~np.isnan(e)).any() else np.nan for e in (missed[0], naive))
    return value, value - width, value + width, *means


def kpi_forecast(feed: DataFrame, msgs: DataFrame, as_of) -> DataFrame:
    """Forecast, range and back-test of each daily metric for the week that starts with ``as_of``.

    Always 49 rows.  A metric with fewer than 14 values in the 28 days before has nulls.
    """
    day = as_date(as_of)
    days = HISTORY + TESTED + AHEAD
    first = day - dt.timedelta(days=days)
    daily = {
        "feed": activity_of(window_rows(feed, as_of, days)),
        "messenger": day_totals(sender_day_base(window_rows(msgs, as_of, days))),
    }
    none = F.struct(F.lit(None).cast("date").alias("date"), F.lit(None).cast("double").alias("value"))
    series = None
    for service, metrics in METRICS.items():
        for_metric = [F.struct("date", F.col(m).cast("double").alias("value")) for m in metrics]
        values = daily[service].select(
            F.explode(F.array(*(F.struct(F.lit(m).alias("metric"), v.alias("v")) for m, v in zip(metrics, for_metric)))).alias("e")
        )
        # Metrics without any day still have their rows.
        spine = feed.sparkSession.range(1).select(
            F.explode(F.array(*(F.struct(F.lit(m).alias("metric"), none.alias("v")) for m in metrics))).alias("e")
        )
        long = values.union(spine).select(F.lit(service).alias("service"), "e.metric", "e.v.*")
        series = long if series is None else series.unionByName(long)

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        values = np.full(days, np.nan)  # one number per day of the window
        rows_known = rows.dropna(subset=["date"])
        at = [(d - first).days for d in rows_known["date"]]
        values[at] = rows_known["value"].to_numpy(float)
        value, low, high, model_error, naive_error = _forecast(values)
        if np.isnan(value).any():
            model_error = naive_error = np.nan
            low = high = value
        out = {"service": rows["service"].iloc[0], "metric": rows["metric"].iloc[0], "date": [day + dt.timedelta(days=k) for k in range(AHEAD)]}
        out |= {"value": value, "low": np.maximum(low, 0), "high": high, "model_error": model_error, "naive_error": naive_error}
        return pd.DataFrame(out)

    numbers = ["value", "low", "high", "model_error", "naive_error"]
    found = series.groupBy("service", "metric").applyInPandas(
        run, "service string, metric string, date date, " + ", ".join(f"{n} double" for n in numbers)
    )
    return found.select("service", "metric", "date", *(F.when(~F.isnan(n), F.col(n)).alias(n) for n in numbers))
