"""Months that are unusual for their season and year."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from starsales.operators.statistics import monthly_totals
from starsales.sources.star import read_fact

MEASURES = {"total_sales": "expected_sales", "total_profit": "expected_profit"}
#: Remainders below this share of the largest total come from rounding.
ROUNDING = 1e-11


def expected_by_season(months: pd.Series, values: np.ndarray) -> np.ndarray:
    """The least-squares fit of a year's level plus a calendar month's level; NaN where the value is."""
    present = ~np.isnan(values)
    out = np.full(len(values), np.nan)
    if present.any():
        years, seasons = (pd.get_dummies(part[present]).to_numpy(float) for part in (months.dt.year, months.dt.month))
        levels = np.hstack([years, seasons])
        # Levels are only fixed up to a shift between years and seasons; their sums are unique.
        out[present] = levels @ np.linalg.lstsq(levels, values[present], rcond=None)[0]
    return out


def seasonal_month_outliers(fact: DataFrame, threshold: float = 2.0) -> DataFrame:
    """Flag months whose sales or profit stray from what their year and season lead one to expect.

    A month's expected value is its year's level plus its calendar month's, fitted to all months.  It
    is an outlier if it misses that by more than ``threshold`` standard deviations of all misses.  So a
    usual year-end peak is no outlier, and a weak December is one.  Months without lines aren't filled.

    The lines are summed up by month first; the series that is fitted has twelve rows a year.
    """
    def score(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("order_month", ignore_index=True)
        months = pd.to_datetime(series["order_month"])
        for total, expected in MEASURES.items():
            values = series[total].astype(float).to_numpy()
            series[expected] = expected_by_season(months, values)
            missed = values - series[expected].to_numpy()
            missed[np.abs(missed) <= ROUNDING * np.nanmax(np.abs(values), initial=0)] = 0
            known = missed[~np.isnan(missed)]
            spread = known.std(ddof=1) if len(known) > 1 else 0.0
            series[f"{total}_is_outlier"] = (np.abs(missed) > threshold * spread) & (spread > 0)
        return series[[*series.columns[:3], *MEASURES.values(), *(f"{m}_is_outlier" for m in MEASURES)]]

    monthly = monthly_totals(fact).where("order_month is not null")
    return (monthly.groupBy().applyInPandas(
        score, "order_month date, total_sales decimal(20,2), total_profit decimal(20,2), expected_sales double, "
               "expected_profit double, total_sales_is_outlier boolean, total_profit_is_outlier boolean")
        .orderBy("order_month"))


def seasonal_month_outliers_job(spark: SparkSession, source: str) -> DataFrame:
    return seasonal_month_outliers(read_fact(spark, source))
