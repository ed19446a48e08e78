"""Forecast daily volume and hotspot cells, and nowcast counts for days with late-arriving entries."""

from collections.abc import Sequence
from datetime import date, timedelta

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    date_add,
    datediff,
    dayofmonth,
    desc,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    months_between,
    percentile,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from blotter.arguments import validate_day, validate_days, validate_positive
from blotter.domain import BOROUGHS, DEFAULT_CUTOFF
from blotter.functions.dates import iso_weekday, midnight
from blotter.functions.numbers import sum_if
from blotter.ingest.entries import accepted_entries
from blotter.operators.aggregates import (
    count_by,
    count_by_day_and_borough,
    count_by_month,
)
from blotter.operators.filters import filter_dated, filter_located
from blotter.operators.grid import CELL
from blotter.operators.ordering import top_rows
from blotter.operators.projections import with_cell
from blotter.runtime import materialize
from blotter.sources.tables import Source, scan_entries, scan_incidents

DAYS_PER_YEAR = 365.25

# Half-lives for the exponential decay of historical observation weights.
VOLUME_HALF_LIFE_YEARS = 2.0
CELL_HALF_LIFE_MONTHS = 4.0
DELAY_HALF_LIFE_YEARS = 2.0

# The trend saturates over this many years, so it stays bounded for a date with a mistyped century.
TREND_YEARS = 20.0
MAX_STEPS = 5000


def _borough_days(spark: SparkSession, first: date, count: int) -> DataFrame:
    """Build a `date, borough` spine for the five boroughs over `count` days starting at `first`."""
    day = date_add(lit(first), col("id").cast("int"))
    borough = explode(lit(list(BOROUGHS)))
    return spark.range(count, numPartitions=1).select(
        day.alias("date"), borough.alias("borough")
    )


def _calendar_terms(
    days: pd.DatetimeIndex, years: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the design matrix and the prior scale of each term's effect on the log count."""
    annual_phase = 2 * np.pi * days.dayofyear.to_numpy() / DAYS_PER_YEAR
    terms = [
        (np.ones(len(days)), 10.0),
        (TREND_YEARS * np.tanh(years / TREND_YEARS), 0.05),
        *((days.dayofweek == weekday, 0.2) for weekday in range(7)),
        (days.day == 1, 0.3),
        (days.dayofyear == 1, 1.0),
        *(
            (basis_fn(order * annual_phase), 0.2 / order**2)
            for order in (1, 2)
            for basis_fn in (np.sin, np.cos)
        ),
    ]
    return np.column_stack([values for values, _ in terms]).astype(float), np.array(
        [scale for _, scale in terms]
    )


def _fit_volume(
    terms: np.ndarray,
    prior_scales: np.ndarray,
    counts: np.ndarray,
    recency_weights: np.ndarray,
) -> np.ndarray:
    """Fit a ridge-penalised log-linear regression to overdispersed counts, using Huber weights to dampen outliers."""
    coefs = np.zeros(len(prior_scales))
    step = np.zeros(len(prior_scales))
    step_size = 1.0
    coefs[0] = np.log(np.median(counts) + 0.1)
    for _ in range(MAX_STEPS):
        mean = np.exp(terms @ coefs)
        variance = mean + (0.1 * mean) ** 2
        weights = recency_weights * np.minimum(
            1, 3 * np.sqrt(variance) / np.maximum(np.abs(counts - mean), 1e-9)
        )
        gradient = (
            terms.T @ (weights * mean / variance * (counts - mean))
            - coefs / prior_scales**2
        )
        fisher_info = terms.T * (weights * mean**2 / variance) @ terms + np.diag(
            prior_scales**-2.0
        )
        # A gradient that opposes the previous step means that the step overshot.
        step_size = step_size / 2 if gradient @ step < 0 else min(1.0, step_size * 1.2)
        step = np.linalg.solve(fisher_info, gradient)
        coefs += step_size * step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < 1e-8:
            return coefs
    raise RuntimeError(f"the volume model did not converge in {MAX_STEPS} steps")


def forecast_daily_counts(
    incidents: DataFrame, first_day: date | str = DEFAULT_CUTOFF, days: int = 90
) -> DataFrame:
    """Forecast each borough's daily count for `days` days starting at `first_day`, training on earlier incidents.

    The model includes a trend, yearly seasonality, and weekday, first-of-month and New Year's Day effects.
    Each borough is aggregated to one row per day before being fitted in a single task.
    Returns `date, borough, actual, forecast`.
    """
    first_day, days = validate_day(first_day), validate_positive("days", days)

    def forecast_borough(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("date")
        dates = pd.DatetimeIndex(series["date"].to_numpy("datetime64[s]"))
        years = (dates - pd.Timestamp(first_day)).days.to_numpy() / DAYS_PER_YEAR
        (terms, prior_scales), train_mask = _calendar_terms(dates, years), years < 0
        future = series[~train_mask].rename(columns={"n": "actual"})
        if not train_mask.any():
            return future.assign(forecast=0.0)
        recency_weights = 2 ** (years[train_mask] / VOLUME_HALF_LIFE_YEARS)
        coefs = _fit_volume(
            terms[train_mask],
            prior_scales,
            series["n"].to_numpy(float)[train_mask],
            recency_weights,
        )
        return future.assign(forecast=np.exp(terms[~train_mask] @ coefs))

    observed = count_by_day_and_borough(incidents).where(
        col("date") < first_day + timedelta(days)
    )
    horizon = _borough_days(incidents.sparkSession, first_day, days).withColumn(
        "n", lit(0)
    )
    series = count_by(
        observed.unionByName(horizon).repartition("borough"), "date", "borough"
    ).groupBy("borough")
    return series.applyInPandas(
        forecast_borough, "date DATE, borough STRING, actual BIGINT, forecast DOUBLE"
    )


def predict_hot_cells(
    incidents: DataFrame,
    months: Sequence[date] = tuple(
        DEFAULT_CUTOFF.replace(month=month) for month in (1, 2, 3)
    ),
    cell_size: int = 1000,
    k: int = 100,
) -> DataFrame:
    """Predict the top `k` cells by incident count for each of `months`, using only earlier months.

    The prediction is an exponentially weighted moving average of the cell's monthly counts.
    Returns `month_start, rank, cell_x, cell_y, predicted, actual`.
    """
    history = count_by_month(
        with_cell(filter_dated(filter_located(incidents)), cell_size), *CELL
    )
    decay = 0.5 ** (1 / CELL_HALF_LIFE_MONTHS)

    def predict_month(month: date) -> Column:
        age = months_between(lit(month), "month_start")
        # Integer weights make the sum, and therefore the ranking, independent of row order.
        weight = when(age >= 1, floor(1e6 * (1 - decay) * F.pow(lit(decay), age - 1)))
        predicted = F.sum(weight * col("n")) / 1e6
        actual = sum_if(age == 0)
        return struct(
            lit(month).alias("month_start"),
            predicted.alias("predicted"),
            actual.alias("actual"),
        )

    target_months = sorted({month.replace(day=1) for month in validate_days(months)})
    cells = history.groupBy(*CELL).agg(
        array(*map(predict_month, target_months)).alias("months")
    )
    candidates = cells.select(*CELL, inline("months")).where(
        col("predicted").isNotNull()
    )
    top_cells = top_rows(candidates, k, [desc("predicted"), *CELL], "month_start")
    return top_cells.select("month_start", "rank", *CELL, "predicted", "actual")


def nowcast_late_entries(
    entries: DataFrame,
    as_of_date: date | str = DEFAULT_CUTOFF,
    days: int = 31,
    settled_after_days: int = 120,
) -> DataFrame:
    """Estimate final entry counts for the `days` days before `as_of_date`, from the entries recorded by then.

    Days at least `settled_after_days` old provide each borough's reporting delay distribution and the baseline
    volume for each weekday and the first of the month, with older days weighted less. Recent days determine
    the borough's level. Expected late entries are added to the known count, as in the Cape Cod method.
    Returns `date, borough, n_known, n_final, estimate`; `n_final` is the count eventually observed.
    """
    as_of_date = validate_day(as_of_date)
    days = validate_positive("days", days)
    is_known = col("known")
    entered_at = col("entered_at")
    delay_days = least(
        greatest(datediff(entered_at.cast("date"), "date"), lit(0)), lit(days)
    )
    entries_with_delay = accepted_entries(entries).withColumns(
        {"age": delay_days, "known": entered_at < midnight(as_of_date)}
    )
    counts = materialize(
        count_by(entries_with_delay, "date", "borough", "age", "known")
    )
    day_type = (
        when(dayofmonth("date") == 1, 0).otherwise(iso_weekday("date")).alias("kind")
    )
    days_ago = datediff(lit(as_of_date), "date")
    # A mistyped year looks like a very long delay but gets negligible weight. Integer weights keep sums exact.
    recency_weight = ceil(
        1e4 * F.pow(lit(0.5), days_ago / (DELAY_HALF_LIFE_YEARS * DAYS_PER_YEAR))
    )
    settled = counts.where(
        is_known
        & (days_ago >= validate_positive("settled_after_days", settled_after_days))
    )
    baselines = (
        count_by(settled, "date")
        .groupBy(day_type)
        .agg(percentile("n", 0.5, recency_weight).alias("usual"))
    )
    delay_weights = settled.groupBy("borough", "age").agg(
        F.sum(recency_weight * col("n")).alias("weight")
    )
    share = col("weight") / F.sum("weight").over(Window.partitionBy("borough"))
    delay_distribution = delay_weights.select("borough", "age", share.alias("share"))
    observed = counts.groupBy("date", "borough").agg(
        sum_if(is_known).alias("n_known"), F.sum("n").alias("n_final")
    )

    borough_window = Window.partitionBy("borough")
    baseline = col("usual")
    reported_share = col("arrived")
    level = try_divide(
        F.sum("n_known").over(borough_window),
        F.sum(baseline * reported_share).over(borough_window),
    )
    # Use the Poisson median, approximately floor(mean + 1/3), because it minimises absolute error.
    n_unreported = floor(zeroifnull(level) * baseline * (1 - reported_share) + 1 / 3)
    return (
        _borough_days(entries.sparkSession, as_of_date - timedelta(days), days)
        .select("*", day_type, (datediff(lit(as_of_date), "date") - 1).alias("age"))
        .join(observed, ["date", "borough"], "left")
        .join(delay_distribution, ["borough", "age"], "left")
        .join(baselines, "kind", "left")
        .fillna({"n_known": 0, "n_final": 0, "share": 0.0, "usual": 1.0})
        .withColumn(
            "arrived",
            least(F.sum("share").over(borough_window.orderBy("age")), lit(1.0)),
        )
        .withColumn("estimate", (col("n_known") + n_unreported).cast("double"))
        .select("date", "borough", "n_known", "n_final", "estimate")
    )


def run_forecast_daily_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Forecast each borough's daily count for the quarter after the cut-off."""
    return forecast_daily_counts(scan_incidents(spark, source))


def run_predict_hot_cells(spark: SparkSession, source: Source) -> DataFrame:
    """Predict the top 100 cells by incident count for each of the three months after the cut-off."""
    return predict_hot_cells(scan_incidents(spark, source))


def run_nowcast_late_entries(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate final counts for the month before the cut-off, accounting for late-arriving entries."""
    return nowcast_late_entries(scan_entries(spark, source))
