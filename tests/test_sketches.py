"""Tests that approximate aggregations stay within their error bounds of the exact results."""

import math
from collections import Counter
from datetime import datetime, time

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from blotter.domain import BOROUGHS
from blotter.reports.sql import MONTHLY_BOROUGH_SHARE_SQL
from blotter.sketches import estimates, sampling
from blotter.sources.tables import scan_incidents
from tests import by_hand
from tests.by_hand import group_by
from tests.helpers import rows


def test_distinct_locations(spark, tables):
    locations = [
        ((month, borough), row.place)
        for row in by_hand.located(tables)
        if row.day and row.borough in BOROUGHS
        for month in (row.day.replace(day=1), None)
        for borough in (row.borough, None)
    ]
    groups = group_by(locations, lambda pair: pair[0])
    result = rows(estimates.run_approx_distinct_locations(spark, tables.folder))
    assert len(result) == len(groups)
    for month, borough, n, estimate in result:
        exact = len(set(groups[month, borough]))
        assert n == len(groups[month, borough]) and abs(estimate - exact) <= max(
            2, 0.05 * exact
        )


def test_delay_quantiles(spark, tables):
    by_borough = group_by(by_hand.typed(tables), lambda entry: entry.fact[1])
    result = sorted(rows(estimates.run_approx_delay_quantiles(spark, tables.folder)))
    expected = [
        (name, percentile, len(by_borough[name]))
        for name in sorted(by_borough)
        for percentile in (50, 90, 99)
    ]
    assert [row[:3] for row in result] == expected
    for borough, percentile, _, hours in result:
        delays = (
            entry.entered_at - datetime.combine(entry.fact[0], time())
            for entry in by_borough[borough]
        )
        delay_seconds = np.array([delay.total_seconds() for delay in delays])
        assert 100 * np.mean(delay_seconds <= 3600 * hours + 1) >= percentile - 0.5
        assert 100 * np.mean(delay_seconds < 3600 * hours - 1) <= percentile + 0.5


def assert_frequent(result: list[tuple], counts: Counter, total: int) -> None:
    assert {row[:2] for row in result} >= {
        location for location, n in counts.items() if 2000 * n >= total
    }
    for x, y, estimate, reported_total in result:
        assert reported_total == total and 2500 * counts[x, y] >= total
        assert 10_000 * abs(estimate - counts[x, y]) <= total


def test_frequent_locations(spark, tables):
    counts = Counter(row.place for row in by_hand.located(tables))
    assert_frequent(
        rows(estimates.run_approx_frequent_locations(spark, tables.folder)),
        counts,
        counts.total(),
    )


def test_frequent_locations_when_cardinality_exceeds_sketch_capacity(spark):
    # Ten locations are exactly at the threshold, ten are just below the minimum reportable count, the rest are unique.
    row_id = col("id")
    x = when(row_id % 2000 < 10, -(row_id % 2000)).when(
        (row_id % 2000 < 20) & (row_id < 798_000), -(row_id % 2000)
    )
    incidents = (
        spark.range(1_000_000)
        .select(coalesce(x, row_id).cast("int"), lit(-7))
        .toDF("coord_x", "coord_y")
    )
    counts = Counter({(-x, -7): 500 if x < 10 else 399 for x in range(20)})
    assert_frequent(
        rows(estimates.approx_frequent_locations(incidents)), counts, 1_000_000
    )


def test_sample_approximates_borough_shares(spark, tables):
    exact = {row[:2]: row[2] for row in rows(tables.sql(MONTHLY_BOROUGH_SHARE_SQL))}
    result = rows(sampling.run_sampled_borough_share(spark, tables.folder))
    sampled = Counter({row[:2]: row[2] for row in result})
    assert sampled.keys() <= exact.keys()
    assert all(
        abs(sampled[key] - n / 10) <= 5 + 1.5 * math.sqrt(n) for key, n in exact.items()
    )
    for month in group_by(result, lambda row: row[0]).values():
        assert [row[3] for row in month] == pytest.approx(
            [100 * row[2] / sum(r[2] for r in month) for row in month]
        )


def test_sample_is_independent_of_input_partitioning(spark, table_set):
    small_split_session = spark.newSession()
    small_split_session.conf.set("spark.sql.files.maxPartitionBytes", 500_000)
    scans = [
        scan_incidents(session, table_set("sf0.1").folder)
        for session in (spark, small_split_session)
    ]
    first, second = (
        rows(sampling.sample_incidents(scan).agg(count("*"), F.sum(F.hash("*"))))
        for scan in scans
    )
    assert first == second and first[0][0] == pytest.approx(
        scans[0].count() / 10, rel=0.02
    )
