"""Monthly forecasts for many series at once.

Every series is a few dozen months, so one task fits many of them, each on its own.  The
forecast is a smoothed level times a seasonal factor.  How fast the level follows the
series and how much of the season counts is chosen per series by a backtest inside its
own history, so a forecast never sees later months.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

YEAR = 12
FOLLOW = (0.05, 0.1, 0.2, 0.35)
SEASON = (0.0, 0.3, 0.6)


def _season(values: np.ndarray, weight: float) -> np.ndarray:
    """A factor for each month of the year, counted from the first value; 1 where the history says nothing."""
    factors = np.ones(YEAR)
    if weight and len(values) >= 2 * YEAR and values.sum() > 0:
        level = np.convolve(np.pad(values, YEAR // 2, mode="edge"), np.ones(YEAR) / YEAR, "valid")[:len(values)]
        for month in range(YEAR):
            usual = level[month::YEAR].sum()
            if usual > 0:
                factors[month] = 1 + weight * (values[month::YEAR].sum() / usual - 1)
    return np.maximum(factors, 0.1)


def smoothed_forecast(values: np.ndarray, horizon: int, follow: float, weight: float) -> np.ndarray:
    factors = _season(values, weight)
    months = np.arange(len(values) + horizon) % YEAR
    plain = values / factors[months[:len(values)]]
    recent = (1 - follow) ** np.arange(len(values))[::-1]
    return (plain * recent).sum() / recent.sum() * factors[months[len(values):]]


def best_forecast(values: np.ndarray, horizon: int, tested: int = YEAR) -> np.ndarray:
    """Forecast the next ``horizon`` months with the settings that did best on the last ``tested`` ones."""
    values = np.asarray(values, float)
    starts = range(max(YEAR // 2, len(values) - tested), len(values))

    def error(setting: tuple[float, float]) -> float:
        return sum(np.abs(smoothed_forecast(values[:s], len(values[s:s + 3]), *setting) - values[s:s + 3]).sum()
                   for s in starts)

    settings = [(f, w) for f in FOLLOW for w in SEASON]
    return smoothed_forecast(values, horizon, *min(settings, key=error))


def monthly_forecast(history: DataFrame, horizon: int, first: int, last: int) -> DataFrame:
    """series, month and forecast for the ``horizon`` months after ``last``.

    ``history`` has series (string, may be NULL), month (a running number) and value; months of
    [first, last] without a row count as 0, and other months are left out.
    """
    def fit(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows[(rows["month"] >= first) & (rows["month"] <= last)]
        values = np.zeros(last - first + 1)
        np.add.at(values, rows["month"].to_numpy(int) - first, rows["value"].to_numpy(float))
        return pd.DataFrame({"series": key[0], "month": np.arange(last + 1, last + 1 + horizon),
                             "forecast": np.maximum(0.0, best_forecast(values, horizon))})

    return (history.select("series", "month", "value").groupBy("series")
            .applyInPandas(fit, "series string, month int, forecast double"))
