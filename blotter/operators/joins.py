"""Lookup joins with the offence and jurisdiction catalogs, mapping ids to labels and labels to ids.

A catalog is broadcast if it passes a size check, so incidents are normally not shuffled.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from blotter.domain import UNKNOWN_ID
from blotter.runtime import broadcast_if_small


def join_descriptions(
    incidents: DataFrame, descriptions: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add each incident's offence labels. The default inner join drops incidents with an unknown offence."""
    lookup = descriptions.withColumnRenamed("id", "crime_description_id")
    return incidents.join(broadcast_if_small(lookup), "crime_description_id", how)


def join_jurisdictions(
    incidents: DataFrame, jurisdictions: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add each incident's jurisdiction name. The default inner join drops incidents with an unknown jurisdiction."""
    lookup = jurisdictions.withColumnRenamed("id", "jurisdiction_id")
    return incidents.join(broadcast_if_small(lookup), "jurisdiction_id", how)


def join_star(
    incidents: DataFrame, descriptions: DataFrame, jurisdictions: DataFrame
) -> DataFrame:
    """Add the labels from both catalogs, keeping only incidents that match both."""
    return join_jurisdictions(join_descriptions(incidents, descriptions), jurisdictions)


def join_categories(incidents: DataFrame, descriptions: DataFrame) -> DataFrame:
    """Add `description` and keep the incidents that have one."""
    categories = descriptions.filter(col("description").isNotNull()).select(
        "id", "description"
    )
    return join_descriptions(incidents, categories)


def mark_known_offence(incidents: DataFrame, descriptions: DataFrame) -> DataFrame:
    """Left join the offence labels and flag matches in `known_offence`."""
    joined = join_descriptions(
        incidents, descriptions.withColumn("known_offence", lit(True)), "left"
    )
    return joined.fillna(False, "known_offence")


def mark_known_jurisdiction(
    incidents: DataFrame, jurisdictions: DataFrame
) -> DataFrame:
    """Left join the jurisdiction name and flag matches in `known_jurisdiction`."""
    joined = join_jurisdictions(
        incidents, jurisdictions.withColumn("known_jurisdiction", lit(True)), "left"
    )
    return joined.fillna(False, "known_jurisdiction")


def _resolve_id(
    df: DataFrame, catalog: DataFrame, join_keys: list[str], id_column: str
) -> DataFrame:
    # Several ids can have the same labels. Deduplicate the catalog first to avoid join fan-out.
    lookup = catalog.groupBy(*join_keys).agg(F.min("id").alias(id_column))
    return df.join(broadcast_if_small(lookup), join_keys, "left").fillna(
        UNKNOWN_ID, id_column
    )


def resolve_description_id(df: DataFrame, descriptions: DataFrame) -> DataFrame:
    """Add the lowest `crime_description_id` that exactly matches `desc_crime` and `desc_specificity`, or -1 if none."""
    offences = descriptions.withColumnRenamed("description", "desc_crime")
    return _resolve_id(
        df, offences, ["desc_crime", "desc_specificity"], "crime_description_id"
    )


def resolve_jurisdiction_id(df: DataFrame, jurisdictions: DataFrame) -> DataFrame:
    """Add the lowest `jurisdiction_id` whose name exactly matches `jurisdiction`, or -1 if none."""
    return _resolve_id(
        df,
        jurisdictions.withColumnRenamed("name", "jurisdiction"),
        ["jurisdiction"],
        "jurisdiction_id",
    )
