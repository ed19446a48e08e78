"""Estimate month, weekday and first-of-month effects on each borough's daily counts."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import dayofmonth

from blotter.functions.dates import month_start
from blotter.operators.aggregates import count_by_day_and_borough
from blotter.sources.tables import Source, scan_incidents

MAX_STEPS = 500


def _expected_counts(
    counts: np.ndarray, months: np.ndarray, features: np.ndarray
) -> np.ndarray:
    """Return expected counts from a multiplicative model that matches the totals of `counts` per month and feature.

    A month's factor only scales its days to the monthly total, so Newton's method solves for one coefficient
    per feature. Unlike iterative proportional fitting, it converges quickly even when a factor tends to zero.
    """
    _, month_idx = np.unique(months, return_inverse=True)
    month_totals = np.bincount(month_idx, counts)
    in_support = (month_totals[month_idx] > 0) & ~features[
        :, counts @ features == 0
    ].any(axis=1)
    coefs = np.zeros(features.shape[1])
    for _ in range(MAX_STEPS):
        weights = in_support * np.exp(features @ coefs)
        shares = np.divide(
            weights,
            np.bincount(month_idx, weights)[month_idx],
            out=np.zeros(len(counts)),
            where=in_support,
        )
        expected = month_totals[month_idx] * shares
        gradient = (counts - expected) @ features
        # The second tolerance term allows for rounding error in a small sum alongside very large ones.
        if np.all(
            np.abs(gradient) <= 1e-13 * (counts @ features) + 2e-14 * counts.sum()
        ):
            return expected
        centred = (
            features
            - np.column_stack(
                [np.bincount(month_idx, shares * feature) for feature in features.T]
            )[month_idx]
        )
        step = np.linalg.lstsq(centred.T * expected @ centred, gradient, rcond=1e-14)[0]
        coefs += step / max(1.0, np.ptp(centred[in_support] @ step))
    raise RuntimeError(f"the calendar factors did not converge in {MAX_STEPS} steps")


def _fit_borough(days: pa.Table) -> pa.Table:
    days = days.sort_by("date")
    weekday = days["weekday"].to_numpy()
    is_month_start = days["first"].to_numpy()
    features = np.column_stack(
        [*(weekday == day for day in range(7)), is_month_start, ~is_month_start]
    ).astype(float)
    expected = _expected_counts(
        days["n"].to_numpy().astype(float), days["month"].to_numpy(), features
    )
    return days.select(["date", "borough", "n"]).append_column(
        "expected", pa.array(expected)
    )


def calendar_factors(incidents: DataFrame) -> DataFrame:
    """Compute the expected count for each borough and recorded day from calendar features alone.

    `expected` is the product of factors for the year-month, the weekday and whether the day is the first
    of the month. Each borough is aggregated to one row per day before being fitted in a single task.
    Returns `date, borough, n, expected`.
    """
    daily_counts = count_by_day_and_borough(incidents).withColumns(
        {
            "month": month_start("date"),
            "weekday": F.weekday("date"),
            "first": dayofmonth("date") == 1,
        }
    )
    return daily_counts.groupBy("borough").applyInArrow(
        _fit_borough, "date DATE, borough STRING, n BIGINT, expected DOUBLE"
    )


def run_calendar_factors(spark: SparkSession, source: Source) -> DataFrame:
    """Compute a calendar-only baseline for each day, to separate real changes from calendar effects."""
    return calendar_factors(scan_incidents(spark, source))
