"""Tests for physical plan properties that matter on a large cluster."""

import io
import pickle
import re
from datetime import date
from types import SimpleNamespace

import pytest
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from blotter import runtime
from blotter.audits import delays, deliveries, labels
from blotter.export.flat_table import labelled_incidents
from blotter.functions import documents
from blotter.models import calendar_effects, forecasts, missing_labels
from blotter.operators import components, kmeans
from blotter.operators.documents import nest_documents
from blotter.operators.joins import join_descriptions
from blotter.reports import breakdowns, standard, trends
from blotter.schemas import RECORD_FIELDS
from blotter.sources.tables import scan_catalogs, scan_descriptions, scan_incidents
from blotter.spatial import hotspots, repeats
from tests.helpers import make_df, as_weighted_incidents

TASK_HELPERS = (
    "_children",
    "_by_tag",
    "_label_share",
    "_one_start",
    "_fit_borough",
    "_calendar_terms",
    "_fit_volume",
)


def get_formatted_plan(df: DataFrame) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def get_operator_tree(df: DataFrame) -> str:
    """Return the physical plan's operator tree without the per-operator details."""
    return get_formatted_plan(df).split("\n\n")[0]


def test_daily_report_on_string_dates_uses_predicate_pushdown_and_column_pruning(
    spark, small_city
):
    incidents = scan_incidents(spark, small_city)
    offences = scan_descriptions(spark, small_city)
    report = standard.daily_category_counts(incidents, offences, "1/15")
    assert "PushedFilters: [In(date, [01/15/2012,1/15/2012])" in get_formatted_plan(
        report
    )
    assert (
        "ReadSchema: struct<date:string,borough:string,crime_description_id:bigint>"
        in get_formatted_plan(report)
    )


def test_labelling_avoids_shuffle_and_parses_dates_once(spark, small_city):
    labelled = labelled_incidents(
        scan_incidents(spark, small_city), *scan_catalogs(spark, small_city)
    )
    assert get_operator_tree(labelled).count(
        "BroadcastHashJoin"
    ) == 2 and " Exchange" not in get_operator_tree(labelled)
    assert get_formatted_plan(labelled).count("RLIKE") == 1


def test_large_catalog_is_not_broadcast(spark):
    incidents = spark.range(10**12).withColumnRenamed("id", "crime_description_id")
    assert "Broadcast" not in get_operator_tree(
        join_descriptions(incidents, spark.range(10**9))
    )


@pytest.mark.parametrize(
    "report",
    [
        standard.run_monthly_borough_share,
        standard.run_daily_count_summary,
        breakdowns.run_incident_rollup,
        breakdowns.run_borough_category_concentration,
        trends.run_monthly_borough_ranking,
        trends.run_year_over_year_change,
        hotspots.run_grid_hotspots,
        repeats.run_repeat_locations,
    ],
)
def test_reports_scan_incidents_once_without_python_udfs(spark, small_city, report):
    plan = get_formatted_plan(report(spark, small_city))
    assert plan.count("/crime.parquet") == 1
    assert not any(
        operator in plan
        for operator in ("EvalPython", "CartesianProduct", "NestedLoopJoin")
    )


@pytest.mark.parametrize(
    "audit",
    [
        labels.run_unresolved_labels,
        labels.run_suggest_offence_matches,
        deliveries.run_file_date_audit,
        deliveries.run_missing_deliveries,
        delays.run_reporting_delay,
    ],
)
def test_audits_parse_each_document_once(spark, small_city, audit):
    assert get_operator_tree(audit(spark, small_city)).count("ArrowEvalPython") == 1


@pytest.mark.parametrize(
    ("job", "key"),
    [
        (missing_labels.run_predict_missing_jurisdiction, "crime_description_id"),
        (hotspots.run_hotspot_zones, "zone_x"),
        (hotspots.run_emerging_hotspots, "description"),
    ],
)
def test_skewed_joins_broadcast_based_on_measured_size(spark, table_set, job, key):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan = get_formatted_plan(job(session, table_set("sf0.001").folder))
    assert re.findall(rf"(\w+Join)\nLeft keys \[\d\]: \[{key}#", plan) == [
        "BroadcastHashJoin"
    ]


def test_identical_incidents_on_one_day_are_distributed_across_partitions(spark):
    schema = f"date DATE, n BIGINT, {', '.join(f'{field} STRING' for field in RECORD_FIELDS)}"
    parts_df = nest_documents(
        as_weighted_incidents(make_df(spark, schema, [(date(2012, 1, 1), 10**9)])),
        "1/1",
    )
    partition_counts = [
        row[1]
        for row in parts_df.groupBy(spark_partition_id()).sum("n_incidents").collect()
    ]
    assert sum(partition_counts) == 10**9 and max(partition_counts) < 0.2 * 10**9


@pytest.mark.parametrize(
    "module", [documents, components, kmeans, calendar_effects, forecasts]
)
def test_task_helpers_are_pickled_by_value(module):
    """Task helpers must unpickle without importing anything from the blotter package."""
    helpers = {
        name: getattr(module, name) for name in TASK_HELPERS if hasattr(module, name)
    }

    class RestrictedUnpickler(pickle.Unpickler):
        def find_class(self, module_name, name):
            assert not module_name.startswith("blotter")
            return super().find_class(module_name, name)

    assert (
        helpers
        and RestrictedUnpickler(io.BytesIO(cloudpickle.dumps(helpers))).load().keys()
        == helpers.keys()
    )


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    cluster = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(cluster)
