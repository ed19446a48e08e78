"""Tests comparing the generic operators with plain Python reference results on generated input."""

import math
import random
from datetime import date, timedelta
from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, desc, least, lit

from blotter.operators.aggregates import count_by, count_by_day
from blotter.operators.components import connected_components
from blotter.operators.documents import (
    flatten_documents,
    nest_documents,
    parse_documents,
    render_documents,
)
from blotter.operators.filters import filter_year
from blotter.operators.groups import with_group_minimum, with_running_total
from blotter.operators.matching import with_nearest_offence
from blotter.operators.projections import with_parsed_date, with_stddev
from blotter.operators.proximity import MIN_POINTS_TO_OUTLINE, Neighbourhood
from blotter.schemas import CRIME, DESCRIPTIONS, RECORD_FIELDS
from blotter.spatial.repeats import incident_series, near_repeat_rates
from tests import by_hand
from tests.helpers import assert_rows, make_df, rows

date_like_texts = st.from_regex(
    r"[ +]?[0-9]{1,3}[/-][0-3]?[0-9][/-](2012|2100|0000|[0-9]{2,5})[ \n]?",
    fullmatch=True,
)
valid_looking_texts = st.from_regex(
    r"[01]?[0-9]/[0-3]?[0-9]/(2012|[0-9]{4})", fullmatch=True
)
printable = st.characters(min_codepoint=32, exclude_categories=["Cs", "Cn"])
xml_texts = st.text(printable | st.sampled_from("&<>]\r\n\t\x85"))


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.one_of(valid_looking_texts, date_like_texts, st.text(max_size=11)),
        min_size=60,
        max_size=120,
    )
)
def test_date_parsing_and_year_filter_match_reference(spark, texts):
    incidents = make_df(
        spark, "text STRING, date STRING", [(text, text) for text in texts]
    )
    assert_rows(
        with_parsed_date(incidents), [(text, by_hand.day(text)) for text in texts]
    )
    in_2012 = [
        (text, text)
        for text in texts
        if by_hand.day(text) and by_hand.day(text).year == 2012
    ]
    assert_rows(filter_year(incidents, 2012), in_2012)


@settings(max_examples=3, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.tuples(*[st.none() | xml_texts] * 4), min_size=20, max_size=40),
    st.integers(1, 9),
)
def test_xml_round_trip_preserves_arbitrary_labels(spark, records, part_size):
    schema = ", ".join(f"{column} STRING" for column in ("date", *RECORD_FIELDS))
    report_df = make_df(
        spark, schema, [("2/29/2012", *labels) for labels in records * 2]
    )
    xml_df = render_documents(nest_documents(report_df, "2/29", part_size)).select(
        "piece", "content"
    )
    actual = sorted(
        rows(
            flatten_documents(parse_documents(xml_df)).select(
                "piece", "position", *RECORD_FIELDS
            )
        )
    )
    expected_labels = sorted(
        tuple(label or "" for label in labels) for labels in records * 2
    )
    assert actual == [
        (i // part_size + 1, i % part_size + 1, *labels)
        for i, labels in enumerate(expected_labels)
    ]


def test_only_library_generated_counts_are_used_as_weights(spark):
    schema = f"n BIGINT, date STRING, {', '.join(f'{field} STRING' for field in RECORD_FIELDS)}"
    incidents = make_df(spark, schema, [(50, "1/1/2012")] * 2)
    for input_df in (
        incidents,
        with_parsed_date(incidents),
        count_by(incidents, "date", *RECORD_FIELDS),
    ):
        assert rows(count_by_day(input_df)) == [(date(2012, 1, 1), 2)]
        assert rows(nest_documents(input_df, "1/1").select("n_incidents")) == [(2,)]


def test_stddev_is_exact_near_large_perfect_squares(spark):
    variances = [
        root**2 + offset
        for root in (1, 94_906_267, 3_000_000_001)
        for offset in (-1, 0, 1)
    ]
    result = with_stddev(
        make_df(spark, "variance BIGINT", [(variance,) for variance in variances])
    )
    assert_rows(result, [(variance, math.isqrt(variance)) for variance in variances])


def test_running_total_accumulates_across_range_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    numbers = session.range(1000).select((col("id") * 37 % 1000).alias("number"))
    result = with_running_total(
        numbers, [desc("number")], place=lit(1), total=col("number")
    )
    descending = range(999, -1, -1)
    assert_rows(result, zip(descending, range(1, 1001), accumulate(descending)))


def test_group_minimum_is_added_to_every_row_of_large_group(spark):
    input_df = spark.range(5, 5000).select("id", least(col("id"), lit(8)).alias("key"))
    result = with_group_minimum(
        input_df, ["key"], col("id"), "first", row_id="id"
    ).select("id", "first")
    assert_rows(result, [(row_id, min(row_id, 8)) for row_id in range(5, 5000)])


def test_nearest_offence_returns_closest_match_and_flags_ties(spark):
    offences = [
        (5, "THEFT", "CAR"),
        (4, "Theft ", "car"),
        (3, "THEFT", "BAR"),
        (2, None, "CAR"),
        (1, "STRASSE", ""),
    ]
    pairs = [
        (" theft", "CART"),
        ("THEFT", "JAR"),
        ("straße", ""),
        ("THE", "CARS"),
        ("THE", "CARTS"),
    ]
    input_df = make_df(spark, "desc_crime STRING, desc_specificity STRING", pairs)
    matches = [
        (4, 1, False),
        (3, 1, True),
        (1, 0, False),
        (4, 3, False),
        (None, None, None),
    ]
    expected = [(*pair, *match) for pair, match in zip(pairs, matches)]
    assert_rows(
        with_nearest_offence(input_df, make_df(spark, DESCRIPTIONS, offences), 3),
        expected,
    )


@pytest.mark.parametrize("edges_per_task", [150, 10_000])
def test_connected_components_of_long_chains_and_star_graph(spark, edges_per_task):
    rng = random.Random(1)
    ordered, shuffled, star = (
        [(component, i) for i in range(-150, 150)] for component in range(3)
    )
    rng.shuffle(shuffled)
    edges = [
        *zip(ordered, ordered[1:]),
        *zip(shuffled, shuffled[1:]),
        *((star[-1], node) for node in star),
    ]
    graph = make_df(
        spark,
        "one STRUCT<a: INT, b: BIGINT>, other STRUCT<a: INT, b: BIGINT>",
        edges + edges[:9],
    )
    result = connected_components(graph, edges_per_task).selectExpr(
        "node.a", "node.b", "root.a AS c", "root.b AS d"
    )
    assert_rows(result, [(*node, node[0], -150) for node in ordered + shuffled + star])


@pytest.mark.parametrize("radius", [1, 5, 200, 1000])
def test_points_in_same_grid_cell_are_within_radius(radius):
    side = Neighbourhood("kind", radius, 7).side
    assert math.hypot(side - 1, side - 1) <= radius < math.hypot(side, side)


def test_near_repeats_between_dense_clusters(spark):
    rng = random.Random(2)
    side = Neighbourhood("kind", 200, 7).side
    incidents = []
    expected = []
    for offence_id in range(12):
        angle = rng.uniform(0, 2 * math.pi)
        centres = [
            (side / 2 + offset * math.cos(angle), side / 2 + offset * math.sin(angle))
            for offset in (0, 280)
        ]
        first, second = (
            [(round(rng.gauss(x, 20)), round(rng.gauss(y, 20))) for _ in range(400)]
            for x, y in centres
        )
        assert (
            len({(x, y) for x, y in first if x // side == y // side == 0})
            >= MIN_POINTS_TO_OUTLINE
        )
        incidents += [("12/30/2011", None, *point, offence_id, 1) for point in first]
        incidents += [("1/6/2012", None, *point, offence_id, 1) for point in second]
        n_repeats = sum(
            any(math.dist(point, other) <= 200 for other in first) for point in second
        )
        expected.append((str(offence_id), 800, n_repeats, n_repeats / 800))
    offences = make_df(
        spark,
        DESCRIPTIONS,
        [(offence_id, str(offence_id), None) for offence_id in range(12)],
    )
    assert all(0 < row[2] < 400 for row in expected)
    assert_rows(near_repeat_rates(make_df(spark, CRIME, incidents), offences), expected)


def test_incident_series_link_at_thresholds_but_not_beyond(spark):
    steps = {
        1: (120, 160, 7),
        2: (121, 160, 7),
        3: (120, 160, 8),
        4: (0, 0, 8),
        5: (-200, 0, 0),
    }
    incidents = [
        (
            f"{date(2012, 1, 1) + timedelta(step * days):%m/%d/%Y}",
            None,
            step * dx - 900,
            step * dy - 900,
            offence_id,
            1,
        )
        for offence_id, (dx, dy, days) in steps.items()
        for step in range(30)
    ]
    offences = make_df(
        spark, DESCRIPTIONS, [(offence_id, None, None) for offence_id in steps]
    )
    series = incident_series(make_df(spark, CRIME, incidents * 2), offences)
    assert rows(series) == [
        (1, date(2012, 1, 1), -900, -900, date(2012, 7, 22), 30, 60)
    ]
