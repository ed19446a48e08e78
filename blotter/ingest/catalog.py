"""Resolve imported incidents with an unknown offence, by correcting typos or extending the offence catalog."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    when,
    zeroifnull,
)

from blotter.ingest.xml_import import import_deliveries
from blotter.operators.groups import with_running_total
from blotter.operators.matching import with_nearest_offence
from blotter.runtime import broadcast_if_small, materialize
from blotter.schemas import DESCRIPTIONS
from blotter.sources.store import (
    INCIDENTS_TABLE,
    Store,
    TableWrite,
    build_incident_write,
)
from blotter.sources.tables import Source, scan_catalogs, scan_deliveries

_SENT_LABEL_COLUMNS = ["sent_description", "sent_specificity"]


def _is_unresolved() -> Column:
    return col("sent_description").isNotNull()


def _unresolved_pairs(store: Store) -> DataFrame:
    """Count incidents and distinct files for each label pair that has no offence id."""
    return (
        store.read(INCIDENTS_TABLE)
        .filter(_is_unresolved())
        .groupBy(*_SENT_LABEL_COLUMNS)
        .agg(count("*").alias("n_updated"), count_distinct("file_id").alias("n_files"))
    )


def _assign_ids(store: Store, id_mapping: DataFrame, *extra_writes: TableWrite) -> None:
    """Update unresolved incidents with the `id` for their labels in `id_mapping`, rewriting only affected segments."""
    id_mapping, is_unresolved = (
        broadcast_if_small(id_mapping.select("id", *_SENT_LABEL_COLUMNS)),
        _is_unresolved(),
    )
    segments = store.segments_holding(
        INCIDENTS_TABLE,
        lambda df: df.filter(is_unresolved).join(
            id_mapping, _SENT_LABEL_COLUMNS, "left_semi"
        ),
    )
    if not segments:
        return
    stored = store.read(INCIDENTS_TABLE, segments)
    label_updates = {
        label: when(col("id").isNull(), col(label)) for label in _SENT_LABEL_COLUMNS
    }
    # Resolved incidents bypass the join to avoid skew: their null labels would all be shuffled to one task.
    updated = (
        stored.filter(is_unresolved)
        .join(id_mapping, _SENT_LABEL_COLUMNS, "left")
        .withColumns(
            {
                "crime_description_id": coalesce("id", "crime_description_id"),
                **label_updates,
            }
        )
        .drop("id")
    )
    store.commit(
        build_incident_write(
            stored.filter(~is_unresolved).unionByName(updated), replaces=segments
        ),
        *extra_writes
    )


def extend_offence_catalog(store: Store, min_files: int = 3) -> DataFrame:
    """Add unknown offences found in at least `min_files` files to the catalog, and backfill their incidents' ids.

    New ids continue from the catalog's maximum id, in label order. The catalog and incidents are updated in one
    commit. Returns the added offences: `id, description, desc_specificity, n_updated`.
    """
    catalog = store.read(DESCRIPTIONS.name)
    known_labels = broadcast_if_small(
        catalog.select("description", "desc_specificity").toDF(*_SENT_LABEL_COLUMNS)
    )
    new_labels = (
        _unresolved_pairs(store)
        .filter(col("n_files") >= min_files)
        .join(known_labels, _SENT_LABEL_COLUMNS, "left_anti")
    )
    max_id = catalog.agg(zeroifnull(F.max("id"))).scalar()
    numbered = with_running_total(new_labels, _SENT_LABEL_COLUMNS, place=lit(1))
    additions = materialize(
        numbered.select(
            (max_id + col("place")).alias("id"), *_SENT_LABEL_COLUMNS, "n_updated"
        )
    )
    offences = additions.toDF(*DESCRIPTIONS.columns, "n_updated")
    _assign_ids(
        store, additions, TableWrite(DESCRIPTIONS.name, offences.drop("n_updated"))
    )
    return offences


def correct_misspelt_offences(store: Store, max_distance: int = 2) -> DataFrame:
    """Assign each unresolved incident the id of the offence closest to its labels by edit distance.

    Labels with no match within `max_distance` edits, or with a tie for the closest match, stay unresolved.
    Run this before `extend_offence_catalog`, which would otherwise add recurring typos as new offences.
    Returns the corrections: `sent_description, sent_specificity, id, distance, n_updated`.
    """
    pairs = (
        _unresolved_pairs(store)
        .drop("n_files")
        .toDF("desc_crime", "desc_specificity", "n_updated")
    )
    matches = with_nearest_offence(
        pairs, store.read(DESCRIPTIONS.name), max_distance
    ).filter(~col("tied"))
    matches = matches.select(
        "desc_crime", "desc_specificity", "suggested_id", "distance", "n_updated"
    )
    corrections = materialize(
        matches.toDF(*_SENT_LABEL_COLUMNS, "id", "distance", "n_updated")
    )
    _assign_ids(store, corrections)
    return corrections


def _store_with_deliveries(
    spark: SparkSession, source: Source, output: str | None
) -> Store:
    """Return the store at `output`, loading the source's offence catalog and deliveries if needed."""
    (descriptions, jurisdictions), store = scan_catalogs(spark, source), Store(
        spark, output
    )
    if not store.has(DESCRIPTIONS.name):
        store.commit(TableWrite(DESCRIPTIONS.name, descriptions))
    catalog = store.read(DESCRIPTIONS.name)
    import_deliveries(
        scan_deliveries(spark, source),
        catalog,
        jurisdictions,
        store,
        batch="deliveries",
    )
    return store


def run_extend_offence_catalog(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Import all deliveries and add recurring unknown offences to the store's catalog."""
    return extend_offence_catalog(_store_with_deliveries(spark, source, output))


def run_correct_misspelt_offences(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Import all deliveries and correct misspelt offences so that their incidents appear in reports."""
    return correct_misspelt_offences(_store_with_deliveries(spark, source, output))
