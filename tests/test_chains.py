"""Tests for detecting incident series that span tile boundaries."""

import random
from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_from_unix_date, lit, pmod, xxhash64

from blotter.operators import chains
from blotter.operators.components import find_component_roots
from blotter.operators.proximity import Neighbourhood
from blotter.schemas import DESCRIPTIONS
from blotter.spatial.repeats import incident_series
from tests.helpers import assert_rows, make_df

INCIDENTS_SCHEMA = "crime_description_id BIGINT, date DATE, coord_x INT, coord_y INT"


def brute_force_series(
    incidents: list[tuple], radius: int, max_gap_days: int, min_days: int
) -> list[tuple]:
    columns = np.array(
        [(offence, day.toordinal(), x, y) for offence, day, x, y in incidents], float
    ).T
    offence_diff, day_diff, dx, dy = (column[:, None] - column for column in columns)
    edges = np.nonzero(
        (offence_diff == 0)
        & (abs(day_diff) <= max_gap_days)
        & (dx * dx + dy * dy <= radius**2)
    )
    components = defaultdict(list)
    for root, incident in zip(find_component_roots(len(incidents), *edges), incidents):
        components[root].append(incident)
    series_with_dates = (
        (series, {incident[1] for incident in series}) for series in components.values()
    )
    return [
        (*min(series), max(dates), len(dates), len(series))
        for series, dates in series_with_dates
        if len(dates) >= min_days
    ]


@pytest.mark.parametrize(
    ("radius", "days", "min_days", "size"),
    [(200, 7, 3, 32), (200, 7, 3, 4), (2, 1, 1, 4)],
)
def test_series_across_tile_boundaries_match_brute_force(
    spark, monkeypatch, radius, days, min_days, size
):
    monkeypatch.setattr(chains, "TILE_SIZES", (size,))
    rng, epoch = random.Random(size), date(1970, 1, 1)

    def jitter(max_offset: int) -> int:
        return rng.randint(-max_offset, max_offset)

    incidents = [
        (
            rng.randint(1, 2),
            epoch + timedelta(jitter(8 * days)),
            jitter(6 * radius),
            jitter(6 * radius),
        )
        for _ in range(1600)
    ]
    incidents += incidents[:100]
    incidents += [
        (1, epoch + timedelta(day), bound, bound)
        for day in range(3)
        for bound in (-(2**31), 2**31 - 1)
    ]
    for day in range(3):
        incidents += [
            (3, epoch + timedelta(day), 70 + 284 * day + jitter(43), 70 + jitter(43))
            for _ in range(300)
        ]
    offences_df = make_df(
        spark, DESCRIPTIONS, [(offence, None, None) for offence in (1, 2, 3)]
    )
    series_df = incident_series(
        make_df(spark, INCIDENTS_SCHEMA, incidents), offences_df, radius, days, min_days
    )
    assert_rows(series_df, brute_force_series(incidents, radius, days, min_days))


def test_tile_size_shrinks_for_many_distinct_points_but_not_duplicates(
    spark, monkeypatch
):
    monkeypatch.setattr(chains, "ROWS_PER_TASK", 1500)
    neighbourhood = Neighbourhood("kind", 200, 7)
    points_df = spark.range(4000).selectExpr(
        "1 AS kind", "0L AS day", "id AS x", "0L AS y"
    )
    assert chains._choose_tile_size(points_df, neighbourhood) == 8
    assert (
        chains._choose_tile_size(
            points_df.withColumn("x", col("x") % 10), neighbourhood
        )
        == 32
    )


def test_series_detection_stays_within_shuffle_budget(spark):
    def hash_to_int(seed: int, upper_bound: int):
        return pmod(xxhash64("id", lit(seed)), lit(upper_bound)).cast("int")

    columns = (
        lit(1).cast("bigint"),
        date_from_unix_date(hash_to_int(1, 400)),
        hash_to_int(2, 18_000),
        hash_to_int(3, 18_000),
    )
    incidents_df = (
        spark.range(200_000)
        .select(*columns)
        .toDF("crime_description_id", "date", "coord_x", "coord_y")
    )
    jvm_context = spark.sparkContext._jsc.sc()

    def get_shuffle_write_bytes() -> int:
        jvm_context.listenerBus().waitUntilEmpty()
        return jvm_context.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_shuffle_write_bytes()
    series_df = incident_series(
        incidents_df, make_df(spark, DESCRIPTIONS, [(1, None, None)]), min_days=1
    )
    assert series_df.agg(F.sum("n")).first()[0] == 200_000
    assert 0 < get_shuffle_write_bytes() - bytes_before < 120 * 200_000
