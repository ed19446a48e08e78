"""Tests for model invariants and accuracy on held-out data."""

import math
import random
from collections import Counter
from datetime import date, datetime, timedelta
from functools import partial

import numpy as np
import pytest
from pyspark.sql.functions import col, when, year

from blotter.domain import BOROUGHS
from blotter.functions.dates import parse_day
from blotter.models import calendar_effects, clusters, forecasts, missing_labels
from blotter.schemas import CRIME, DESCRIPTIONS, ENTRIES
from blotter.sources.tables import scan_entries, scan_incidents, scan_jurisdictions
from blotter.spatial import hotspots
from tests import by_hand
from tests.by_hand import group_by
from tests.helpers import assert_rows, make_df, rows

CUTOFF = date(2013, 1, 1)


@pytest.fixture(params=["sf0.001", "sf0.01"])
def city(request, table_set):
    """Return a dataset with enough signal to train the models."""
    return table_set(request.param)


def sum_squared_deviations(vectors: np.ndarray) -> float:
    return np.square(vectors - vectors.mean(axis=0)).sum()


def test_patrol_centres_converge_to_compact_clusters(spark, city):
    centres = group_by(
        sorted(clusters.run_patrol_centres(spark, city.folder).collect()),
        lambda row: row.borough,
    )
    for borough in BOROUGHS:
        points = np.array(
            [row.place for row in by_hand.located(city) if row.borough == borough],
            float,
        )
        centroids = [(row.x, row.y) for row in centres[borough]]
        assert [row.centre for row in centres[borough]] == list(
            range(1, 9)
        ) and centroids == sorted(centroids)
        squared_distances = np.square(points[:, None] - np.array(centroids)).sum(axis=2)
        cluster_masks = [
            squared_distances.argmin(axis=1) == centre for centre in range(8)
        ]
        costs = [squared_distances.min(axis=1)[mask].sum() for mask in cluster_masks]
        assert [row.n for row in centres[borough]] == [
            mask.sum() for mask in cluster_masks
        ]
        assert [row.cost for row in centres[borough]] == pytest.approx(costs)
        assert sum(
            sum_squared_deviations(points[mask]) for mask in cluster_masks
        ) >= 0.99 * sum(costs)
        assert sum(costs) <= 0.25 * sum_squared_deviations(points)


def test_patrol_centres_handle_few_locations_and_outliers(spark):
    sparse = [(None, "BRONX", x, -x, 1, 1) for x in (7, 7, 7, 1_000_001, 30)]
    dense = [(None, "QUEENS", x, y, 1, 1) for x in range(60) for y in range(60)] + [
        (None, "QUEENS", 10**9, 0, 1, 1)
    ]
    centres = sorted(
        rows(clusters.patrol_centres(make_df(spark, CRIME, sparse + dense)))
    )
    assert centres[:2] == [("BRONX", 1, 7, -7, 3, 0), ("BRONX", 2, 30, -30, 1, 0)]
    assert centres[2] == ("BRONX", 3, 1_000_001, -1_000_001, 1, 0)
    assert len(centres) == 11 and centres[-1] == ("QUEENS", 8, 10**9, 0, 1, 0)


def test_area_clusters_explain_profile_variance(spark, city):
    categories = {
        row.id: row.description
        for row in city.rows("crime_description")
        if row.description is not None
    }
    categorised = (
        row for row in by_hand.located(city) if row.crime_description_id in categories
    )
    counts = {
        cell: Counter(categories[row.crime_description_id] for row in group)
        for cell, group in group_by(
            categorised, lambda row: (row.coord_x // 2000, row.coord_y // 2000)
        ).items()
        if len(group) >= 30
    }
    cells = sorted(rows(clusters.run_area_offence_profiles(spark, city.folder)))
    assert [cell[:3] for cell in cells] == sorted(
        (*cell, counter.total()) for cell, counter in counts.items()
    )
    labels = np.array([label for *_, label in cells])
    assert list(dict.fromkeys(labels)) == list(range(1, min(6, len(cells)) + 1))
    profiles = np.array(
        [
            [counts[x, y][name] / n for name in sorted(set(categories.values()))]
            for x, y, n, _ in cells
        ]
    )
    assert sum(
        sum_squared_deviations(profiles[labels == label]) for label in set(labels)
    ) <= 0.65 * sum_squared_deviations(profiles)


@pytest.mark.parametrize("cells", [0, 2, 9])
def test_identical_profiles_leave_no_empty_clusters(spark, cells):
    incidents = make_df(
        spark, CRIME, [(None, None, 2000 * cell, 0, 1, 1) for cell in range(cells)] * 30
    )
    result = sorted(
        rows(
            clusters.area_offence_profiles(
                incidents, make_df(spark, DESCRIPTIONS, [(1, "THEFT", "")])
            )
        )
    )
    assert [label for *_, label in result] == [1, 2, 3, 4, 5, 6, 1, 1, 1][:cells]


def test_area_clusters_handle_hundreds_of_categories(spark):
    incidents = [
        (None, None, 2000 * x, 0, 50 * (x % 6) + offset, 1)
        for x in range(18)
        for offset in range(30 + x)
    ]
    offences = make_df(
        spark,
        DESCRIPTIONS,
        [(offence_id, f"CATEGORY {offence_id}", "") for offence_id in range(300)],
    )
    result = sorted(
        rows(clusters.area_offence_profiles(make_df(spark, CRIME, incidents), offences))
    )
    assert [label for *_, label in result] == [1, 2, 3, 4, 5, 6] * 3


def test_calendar_factors_match_marginal_totals_and_are_multiplicative(spark, tables):
    counts = Counter(fact[:2] for fact in by_hand.stored_facts(tables))
    result = calendar_effects.run_calendar_factors(spark, tables.folder).collect()
    observed_days = {day for day, _ in counts}
    assert sorted(row[:3] for row in result) == sorted(
        (d, b, counts[d, b]) for d in observed_days for b in BOROUGHS
    )
    features = (
        lambda row: row.date.replace(day=1),
        lambda row: row.date.weekday(),
        lambda row: row.date.day == 1,
    )
    for days in group_by(result, lambda row: row.borough).values():
        for group in (
            group for feature in features for group in group_by(days, feature).values()
        ):
            assert sum(row.expected for row in group) == pytest.approx(
                sum(row.n for row in group), rel=1e-9, abs=0
            )
        if nonzero_days := [row for row in days if row.expected > 1e-6]:
            levels = [
                (feature, value)
                for feature in features
                for value in set(map(feature, nonzero_days))
            ]
            design = np.array(
                [
                    [feature(row) == value for row in nonzero_days]
                    for feature, value in levels
                ]
            )
            logs = np.log([row.expected for row in nonzero_days])
            assert design.T @ np.linalg.lstsq(design.T.astype(float), logs)[
                0
            ] == pytest.approx(logs, abs=1e-7)


def test_calendar_factors_converge_when_a_factor_tends_to_zero(spark):
    # The only Monday incident in the Bronx is in January, so the expected count for February's Monday must be zero.
    incidents = [
        ("1/2/2012", "BRONX"),
        ("2/6/2012", "QUEENS"),
        *[("2/7/2012", "BRONX")] * 5,
    ]
    result = calendar_effects.calendar_factors(make_df(spark, CRIME, incidents)).filter(
        "borough = 'BRONX'"
    )
    assert [row[3] for row in sorted(rows(result))] == pytest.approx(
        [1, 0, 5], abs=1e-9
    )


def test_forecast_meets_prior_year_mean_baseline(spark, city):
    counts = Counter(
        fact[:2] for fact in by_hand.stored_facts(city) if fact[1] in BOROUGHS
    )
    baseline = {
        name: sum(n for (d, b), n in counts.items() if b == name and d.year == 2012)
        / 366
        for name in BOROUGHS
    }
    result = forecasts.run_forecast_daily_counts(spark, city.folder).collect()
    quarter = [
        (CUTOFF + timedelta(offset), borough)
        for offset in range(90)
        for borough in BOROUGHS
    ]
    assert sorted(row[:3] for row in result) == sorted(
        (*key, counts[key]) for key in quarter
    )
    assert all(0 <= row.forecast < math.inf for row in result)
    max_error_ratio = (
        0.85
        if sum(n for (day, _), n in counts.items() if day < CUTOFF) >= 40_000
        else 1.05
    )
    error = sum(abs(row.actual - row.forecast) for row in result)
    assert error <= max_error_ratio * sum(
        abs(row.actual - baseline[row.borough]) for row in result
    )


def test_forecast_trains_on_history_of_any_age(spark):
    history = [
        (f"{date(1990, 1, 1) + timedelta(day):%m/%d/%Y}", "BRONX") for day in range(730)
    ] * 10
    result = forecasts.forecast_daily_counts(
        make_df(spark, CRIME, [*history, ("3/4/0012", "BRONX")]), days=7
    )
    assert [
        row[3] for row in rows(result.filter("borough = 'BRONX'"))
    ] == pytest.approx([10] * 7, rel=0.05)


def test_nowcast_trains_on_history_of_any_age(spark):
    history = [("1/7/2003", datetime(2003, 1, 7)), ("1/7/2003", datetime(2003, 1, 9))]
    entry_dates = [*history, *[("12/31/2012", datetime(2012, 12, 31))] * 10]
    entries = make_df(
        spark,
        ENTRIES,
        [(0, entered_at, day, "3", "1", "1") for day, entered_at in entry_dates],
    )
    result = forecasts.nowcast_late_entries(entries, days=1)
    assert rows(result.filter("borough = 'BRONX'").select("estimate")) == [(20,)]


@pytest.mark.parametrize(
    ("module", "job"),
    [
        (forecasts, "run_forecast_daily_counts"),
        (calendar_effects, "run_calendar_factors"),
    ],
)
def test_fit_raises_when_not_converged(spark, table_set, monkeypatch, module, job):
    monkeypatch.setattr(module, "MAX_STEPS", 1)
    with pytest.raises(Exception, match="did not converge"):
        getattr(module, job)(spark, table_set("sf0.001").folder).collect()


def test_predicted_hot_cells_meet_previous_month_baseline(spark, city):
    months = group_by(
        (row for row in by_hand.located(city) if row.day),
        lambda row: row.day.replace(day=1),
    )
    counts = {
        month: Counter((r.coord_x // 1000, r.coord_y // 1000) for r in group)
        for month, group in months.items()
    }
    result = sorted(forecasts.run_predict_hot_cells(spark, city.folder).collect())
    baseline = 0
    quarter = [date(2013, month, 1) for month in (1, 2, 3)]
    assert [row[:2] for row in result] == [
        (month, rank) for month in quarter for rank in range(1, 101)
    ]
    for month, top_cells in group_by(result, lambda row: row.month_start).items():
        assert top_cells == sorted(
            top_cells, key=lambda row: (-row.predicted, row.cell_x, row.cell_y)
        )
        assert all(
            row.actual == counts[month][row.cell_x, row.cell_y] for row in top_cells
        )
        prev_counts = counts[(month - timedelta(1)).replace(day=1)]
        baseline += sum(
            counts[month][cell]
            for _, cell in sorted((-n, cell) for cell, n in prev_counts.items())[:100]
        )
    assert sum(row.actual for row in result) >= 0.97 * baseline


@pytest.mark.parametrize("name", ["sf0.001", "sf0.1"])
def test_nowcast_improves_on_known_counts(spark, table_set, name):
    entries = group_by(by_hand.typed(table_set(name)), lambda entry: entry.fact[:2])
    result = forecasts.run_nowcast_late_entries(spark, table_set(name).folder).collect()
    december = [
        (date(2012, 12, day), borough) for day in range(1, 32) for borough in BOROUGHS
    ]
    known = {
        key: sum(entry.entered_at.date() < CUTOFF for entry in entries[key])
        for key in december
    }
    assert sorted(row[:4] for row in result) == sorted(
        (*key, known[key], len(entries[key])) for key in december
    )
    assert all(row.n_known <= row.estimate < math.inf for row in result)
    if sum(known.values()) >= 1500:
        error = sum(abs(row.n_final - row.estimate) for row in result)
        assert error <= 0.8 * sum(row.n_final - row.n_known for row in result)


def split(incidents: list, is_labelled) -> tuple[list, list]:
    splits = group_by(
        incidents, lambda row: bool(is_labelled(row) and row.day and row.day < CUTOFF)
    )
    return splits[True], splits[False]


def test_predicted_boroughs_match_recorded_labels(spark, city):
    _, scored = split(by_hand.located(city), lambda row: row.borough in BOROUGHS)
    result = {
        row[:2]: row[2:]
        for row in rows(missing_labels.run_predict_missing_borough(spark, city.folder))
    }
    assert {point: row[:2] for point, row in result.items()} == {
        point: (len(group), sum(row.borough not in BOROUGHS for row in group))
        for point, group in group_by(scored, lambda row: row.place).items()
    }
    assert {row[2] for row in result.values()} <= set(BOROUGHS)
    assert (
        np.mean(
            [
                result[row.place][2] == row.borough
                for row in scored
                if row.borough in BOROUGHS
            ]
        )
        >= 0.93
    )


def test_predicted_jurisdictions_meet_majority_class_baseline(spark, city):
    ids = {row.id for row in city.rows("jurisdiction")}
    training, scored = split(
        by_hand.located(city), lambda row: row.jurisdiction_id in ids
    )
    result = {
        row[:3]: row[3:]
        for row in rows(
            missing_labels.run_predict_missing_jurisdiction(spark, city.folder)
        )
    }
    assert {key: row[:2] for key, row in result.items()} == {
        key: (len(group), sum(row.jurisdiction_id not in ids for row in group))
        for key, group in group_by(
            scored, lambda row: (*row.place, row.crime_description_id)
        ).items()
    }
    assert {row[2] for row in result.values()} <= ids
    [(majority_class, _)] = Counter(
        row.jurisdiction_id for row in training
    ).most_common(1)
    labelled = [row for row in scored if row.jurisdiction_id in ids]
    accuracy = np.mean(
        [
            result[*row.place, row.crime_description_id][2] == row.jurisdiction_id
            for row in labelled
        ]
    )
    gain = accuracy - np.mean(
        [row.jurisdiction_id == majority_class for row in labelled]
    )
    assert gain >= (0.03 if len(training) >= 40_000 else -0.02)


def test_borough_is_predicted_without_training_data(spark):
    incidents = make_df(
        spark, CRIME, [("1/1/2014", "QUEENS", -5, 9, 1, 1), (None, None, -5, 9, 1, 1)]
    )
    assert rows(missing_labels.predict_missing_borough(incidents)) == [
        (-5, 9, 2, 1, "BRONX")
    ]


def test_held_out_rows_do_not_leak_into_training(spark, table_set):
    folder = table_set("sf0.001").folder
    incidents, entries, lookup = (
        scan(spark, folder)
        for scan in (scan_incidents, scan_entries, scan_jurisdictions)
    )
    is_train = parse_day(col("date")) < CUTOFF
    for model in (
        forecasts.forecast_daily_counts,
        lambda df: forecasts.predict_hot_cells(df, [CUTOFF]),
    ):
        assert_rows(
            model(incidents).drop("actual"),
            rows(model(incidents.filter(is_train)).drop("actual")),
        )
    expected_df = forecasts.nowcast_late_entries(
        entries.filter(year("entered_at") < 2013)
    )
    assert_rows(
        forecasts.nowcast_late_entries(entries).drop("n_final"),
        rows(expected_df.drop("n_final")),
    )

    overrides = {"borough": "BRONX", "jurisdiction_id": 5}
    corrupted_df = incidents.withColumns(
        {c: when(is_train, col(c)).otherwise(overrides[c]) for c in overrides}
    )
    predict_jurisdiction = partial(
        missing_labels.predict_missing_jurisdiction, jurisdictions=lookup
    )
    for model in (missing_labels.predict_missing_borough, predict_jurisdiction):
        assert_rows(
            model(incidents).drop("n_missing"),
            rows(model(corrupted_df).drop("n_missing")),
        )


def test_emerging_hotspots_detect_local_spike_and_ignore_citywide_spike(spark):
    rng, end = random.Random(3), date(2012, 12, 31)

    def make_incidents(
        count: int, days: int, origin: int, side: int, offence_id: int
    ) -> list[tuple]:
        points = (
            (origin + rng.randrange(side), origin + rng.randrange(side))
            for _ in range(count)
        )
        return [
            (
                f"{end - timedelta(rng.randrange(days)):%m/%d/%Y}",
                None,
                *point,
                offence_id,
                1,
            )
            for point in points
        ]

    background = make_incidents(4000, 365, 0, 20_000, 1) + make_incidents(
        4000, 365, 0, 20_000, 2
    )
    stable_hotspot = make_incidents(1500, 365, 3000, 1000, 1)
    citywide_spike = make_incidents(2000, 14, 0, 20_000, 2)
    local_spike = make_incidents(40, 14, 12_000, 1000, 1)
    outliers = [("01/01/2102", None, 5, 5, 1, 1)]
    result = hotspots.emerging_hotspots(
        make_df(
            spark,
            CRIME,
            background + stable_hotspot + citywide_spike + local_spike + outliers,
        ),
        make_df(spark, DESCRIPTIONS, [(1, "THEFT", ""), (2, "FRAUD", "")]),
    )
    [hotspot] = result.filter("significant").collect()
    assert (hotspot.description, hotspot.first_day, hotspot.last_day) == (
        "THEFT",
        date(2012, 12, 18),
        end,
    )
    assert (
        abs(hotspot.cell_x - 12) <= 1
        and abs(hotspot.cell_y - 12) <= 1
        and hotspot.n >= 40 > 5 * hotspot.expected
    )


@pytest.mark.parametrize("day", [1, 3, 6])
def test_emerging_hotspots_detect_spike_at_start_of_month(spark, day):
    rng, end = random.Random(day), date(2013, 1, day)
    history = [
        (
            end - timedelta(rng.randrange(365)),
            rng.randrange(20_000),
            rng.randrange(20_000),
        )
        for _ in range(4000)
    ]
    spike = [(end, 12_500, 12_500)] * 40
    outliers = [(date(2102, 1, d), 5, 5) for d in range(1, 20)]
    incidents = make_df(
        spark,
        CRIME,
        [
            (f"{dt:%m/%d/%Y}", None, x, y, 1, 1)
            for dt, x, y in history + spike + outliers
        ],
    )
    result = hotspots.emerging_hotspots(
        incidents, make_df(spark, DESCRIPTIONS, [(1, "THEFT", "")])
    )
    [hotspot] = result.filter("significant").collect()
    assert hotspot.last_day == end and hotspot.n >= 40


@pytest.mark.parametrize("days_since", [7, 300])
def test_emerging_hotspots_tolerate_data_gap_and_exclude_outlier_years(
    spark, days_since
):
    rng = random.Random(days_since)
    end = date(2014, 6, 30)
    day_offsets = [*range(days_since), *range(days_since + 200, days_since + 565)]
    history = [
        (end - timedelta(offset), rng.randrange(20_000), rng.randrange(20_000))
        for offset in day_offsets * 10
    ]
    spike = [(end, 12_500, 12_500)] * 40
    outliers = [(date(2102, 1, 1), 5, 5)] * 2 + [(date(1900, 1, 1), 5, 5)]
    incidents = make_df(
        spark,
        CRIME,
        [
            (f"{dt:%m/%d/%Y}", None, x, y, 1, 1)
            for dt, x, y in history + spike + outliers
        ],
    )
    result = hotspots.emerging_hotspots(
        incidents, make_df(spark, DESCRIPTIONS, [(1, "THEFT", "")])
    )
    [hotspot] = result.filter("significant").collect()
    assert (hotspot.last_day, hotspot.n_left_out) == (end, 2) and hotspot.n >= 40


def test_emerging_hotspot_counts_match_source_data(spark, tables):
    categories = {row.id: row.description for row in tables.rows("crime_description")}
    dated_rows = (row for row in by_hand.located(tables) if row.day)
    by_category = group_by(
        dated_rows, lambda row: categories.get(row.crime_description_id)
    )
    for hotspot in hotspots.run_emerging_hotspots(spark, tables.folder).collect():
        city = [
            row
            for row in by_category[hotspot.description]
            if row.day <= hotspot.last_day
        ]
        in_x_range = [
            row for row in city if abs(row.coord_x // 1000 - hotspot.cell_x) <= 1
        ]
        area = [
            row for row in in_x_range if abs(row.coord_y // 1000 - hotspot.cell_y) <= 1
        ]
        n_recent = sum(row.day >= hotspot.first_day for row in area)
        assert (hotspot.n, hotspot.n_history) == (n_recent, len(area) - n_recent)
        assert hotspot.expected == pytest.approx(
            len(area) * np.mean([row.day >= hotspot.first_day for row in city])
        )
