"""High-cardinality aggregations must limit the number of groups each task processes."""

from datetime import date

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, spark_partition_id

from blotter.audits.incidents import repeated_incidents
from blotter.ingest.compaction import run_compact_incident_store
from blotter.schemas import CRIME
from blotter.sources.layout import deal_by_date
from blotter.spatial.repeats import repeat_locations
from tests.helpers import assert_rows, make_df, as_weighted_incidents


@pytest.fixture
def incidents(spark, monkeypatch):
    """Return a single-partition DataFrame with two incidents per day at each of 2,000 addresses over three days."""
    monkeypatch.setattr("blotter.runtime.ROWS_PER_TASK", 600, raising=False)
    incident_rows = [
        (f"1/{1 + day}/2012", None, x, 7, day or None, 1)
        for x in range(2000)
        for day in range(3)
    ]
    return make_df(spark, CRIME, incident_rows * 2).coalesce(1)


def max_partition_rows(df: DataFrame) -> int:
    return max(
        partition["count"]
        for partition in df.groupBy(spark_partition_id()).count().collect()
    )


def test_repeated_incidents_limits_partition_size(incidents):
    duplicates_df = repeated_incidents(incidents)
    assert_rows(duplicates_df.groupBy("copies").count(), [(2, 6000)])
    assert max_partition_rows(duplicates_df) <= 600
    assert_rows(
        repeated_incidents(as_weighted_incidents(incidents.withColumn("n", lit(4))))
        .select("copies")
        .distinct(),
        [(8,)],
    )


def test_compaction_repartitions_before_distinct_count(spark, small_city):
    plan = (
        run_compact_incident_store(spark, small_city)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    plan_nodes = [
        line
        for line in plan.splitlines()
        if "coord_x" in line and ("Aggregate" in line or "Exchange" in line)
    ]
    assert "Exchange" in plan_nodes[-1]


def test_months_share_write_partition_up_to_row_limit(spark, monkeypatch):
    monkeypatch.setattr("blotter.sources.layout.ROWS_PER_TASK", 250, raising=False)
    n_months = 10 * spark.sparkContext.defaultParallelism
    dates_df = spark.range(100 * n_months).selectExpr(
        "add_months(DATE '2012-01-01', int(id DIV 100)) AS date"
    )
    assert max_partition_rows(deal_by_date(dates_df)) == 200


def test_repeat_locations_limits_partition_size(incidents):
    locations_df = repeat_locations(incidents)
    summary_df = locations_df.groupBy(locations_df.columns[1:]).count()
    assert_rows(summary_df, [(7, 6, 3, date(2012, 1, 1), date(2012, 1, 3), 2, 1, 2000)])
    assert max_partition_rows(locations_df) <= 200
