"""Run every job that can be expressed in SQL on full table sets and compare it with its reference query."""

import pytest
from blotter.export import hand_over
from blotter.operators.projections import with_parsed_date
from blotter.plans import steps
from blotter.plans import sql as plans_sql
from blotter.reports import breakdowns, daily, standard, trends
from blotter.reports import sql as reports_sql
from blotter.sources import tables as scans
from tests.helpers import assert_matches_sql, rows


def find_functions_with_sql(sql_module, *modules) -> dict:
    """Map each NAME or run_NAME function in `modules` to its NAME_SQL query in `sql_module`, if one exists."""
    functions = {
        name.removeprefix("run_"): value
        for module in modules
        for name, value in vars(module).items()
    }
    queries = {
        name.removesuffix("_SQL").lower(): query
        for name, query in vars(sql_module).items()
        if name.endswith("_SQL")
    }
    return {
        functions[name]: query for name, query in queries.items() if name in functions
    }


def handed_over_files(spark, folder):
    return hand_over.run_hand_over_daily_files(spark, folder).drop("n_bytes")


@pytest.mark.parametrize(
    "report",
    [
        standard.hotspot_report,
        breakdowns.borough_top_offences,
        trends.category_level_shift,
        daily.busy_day_streaks,
    ],
)
def test_results_do_not_depend_on_partitioning_or_preparsed_dates(
    spark, table_set, report
):
    edge_cases = table_set("awkward")
    repartitioned_df = with_parsed_date(
        scans.scan_incidents(spark, edge_cases.folder)
    ).repartition(13)
    result_df = report(
        repartitioned_df,
        scans.scan_descriptions(spark, edge_cases.folder).repartition(3),
    )
    assert_matches_sql(
        result_df, edge_cases, getattr(reports_sql, f"{report.__name__.upper()}_SQL")
    )


def test_sort_order_matches_reference_sql(spark, tables):
    by_category = steps.sorted_borough_category_counts
    by_offence = steps.sorted_borough_offence_counts
    assert rows(by_category(spark, tables.folder)) == rows(
        tables.sql(plans_sql.BOROUGH_CATEGORY_COUNTS_SQL)
    )
    assert rows(by_offence(spark, tables.folder)) == rows(
        tables.sql(plans_sql.BOROUGH_OFFENCE_COUNTS_SQL)
    )
