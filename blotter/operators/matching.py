"""Fuzzy matching of misspelt offence labels against the catalog."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    length,
    levenshtein,
    lit,
    min_by,
    sequence,
    struct,
    trim,
    upper,
    when,
)


def _normalize_label(column: str) -> Column:
    return upper(trim(column))


def _explode_length_deltas(max_delta: Column) -> Column:
    return explode(sequence(-max_delta, max_delta))


def with_nearest_offence(
    label_pairs: DataFrame, descriptions: DataFrame, max_distance: int
) -> DataFrame:
    """Add the closest matching offence to distinct pairs of `desc_crime` and `desc_specificity`.

    `distance` is the Levenshtein distance summed over both labels, ignoring case and surrounding spaces.
    `suggested_id` is the lowest id at that distance, and `tied` is true if a differently named offence is
    equally close. All three are null if no offence is within `max_distance`.

    The join uses label lengths as blocking keys. Each edit changes a length by at most one, so skipping
    offences whose lengths differ by more than `max_distance` in total never drops a match.
    """
    offences = (
        descriptions.dropna(subset=["description", "desc_specificity"])
        .groupBy(
            _normalize_label("description").alias("category"),
            _normalize_label("desc_specificity").alias("specificity"),
        )
        .agg(F.min("id").alias("id"))
        .withColumn("category_change", _explode_length_deltas(lit(max_distance)))
        .withColumn(
            "specificity_change",
            _explode_length_deltas(max_distance - F.abs("category_change")),
        )
    )
    normalized = label_pairs.withColumns(
        {
            "sent_category": _normalize_label("desc_crime"),
            "sent_specificity": _normalize_label("desc_specificity"),
        }
    )
    join_conditions = [
        length(f"sent_{label}") == length(label) + col(f"{label}_change")
        for label in ("category", "specificity")
    ]
    # With a threshold, levenshtein exits early and returns -1 once it is exceeded.
    category_distance = levenshtein("sent_category", "category", max_distance)
    specificity_distance = levenshtein("sent_specificity", "specificity", max_distance)
    distance = (category_distance + specificity_distance).alias("distance")
    is_match = (
        (category_distance >= 0)
        & (specificity_distance >= 0)
        & (distance <= max_distance)
    )
    lowest_id = min_by("id", when(is_match, struct(distance, "id")))
    highest_id = min_by("id", when(is_match, struct(distance, -col("id"))))
    return (
        normalized.join(offences, join_conditions, "left")
        .groupBy(label_pairs.columns)
        .agg(
            lowest_id.alias("suggested_id"),
            F.min(when(is_match, distance)).alias("distance"),
            (lowest_id != highest_id).alias("tied"),
        )
    )
