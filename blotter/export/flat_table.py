"""Export labelled incidents as one denormalised table for analysts."""

from pyspark.sql import DataFrame, SparkSession

from blotter.operators.filters import filter_dated
from blotter.operators.joins import join_star
from blotter.operators.projections import project_report
from blotter.sources.store import Store
from blotter.sources.tables import Source, scan_catalogs, scan_incidents

LABELLED_INCIDENTS = "labelled_incidents"


def labelled_incidents(
    incidents: DataFrame, descriptions: DataFrame, jurisdictions: DataFrame
) -> DataFrame:
    """Join incidents with a valid date to both catalogs, dropping unmatched rows.

    Returns `date, borough, desc_crime, desc_specificity, jurisdiction`.
    """
    return project_report(
        join_star(filter_dated(incidents), descriptions, jurisdictions)
    )


def run_labelled_incidents(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Publish and return the `labelled_incidents` table without shuffling the incidents."""
    store = Store(spark, output)
    labelled = labelled_incidents(
        scan_incidents(spark, source), *scan_catalogs(spark, source)
    )
    store.commit(store.replacement(LABELLED_INCIDENTS, labelled))
    return store.read(LABELLED_INCIDENTS)
