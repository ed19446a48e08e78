"""Predict a missing borough or jurisdiction from the locations of labelled incidents.

The model is a table of label counts on a hierarchical grid. A location's label distribution starts from the
citywide prior and is updated by each enclosing cell, coarsest to finest, weighted by that cell's incident count.
This allows boundaries of any shape, and a location without training data falls back to its parent cells.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_position,
    array_sort,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    get,
    lit,
    map_from_entries,
    map_keys,
    map_values,
    sort_array,
    struct,
    transform_values,
    when,
    zip_with,
)

from blotter.arguments import validate_day
from blotter.domain import BOROUGHS, DEFAULT_CUTOFF
from blotter.functions.numbers import sum_if
from blotter.functions.places import is_borough
from blotter.operators.aggregates import count_by
from blotter.operators.filters import filter_located
from blotter.operators.grid import CELL
from blotter.operators.joins import mark_known_jurisdiction
from blotter.operators.projections import with_cell, with_parsed_date
from blotter.runtime import broadcast_if_small, materialize, stage_as_parquet
from blotter.sources.tables import Source, scan_incidents, scan_jurisdictions

# Side length of the finest grid cell, in feet. It doubles at each coarser level.
FINEST_SQUARE = 500
LEVELS = 7

# Weight of the prior, as a pseudo-count of incidents, when smoothing the label shares of a cell or offence.
BOROUGH_SMOOTHING = 2.0
JURISDICTION_SMOOTHING = 12.0

_SQUARE = ["level", "square_x", "square_y"]


def _split_training_and_scoring(
    incidents: DataFrame,
    label: Column,
    is_labelled: Column,
    cutoff: date | str,
    *keys: str
) -> tuple[DataFrame, DataFrame]:
    """Return training counts by `keys` and `label`, and `n, n_missing` by `keys` for the rest, in one scan."""
    training_label = when(
        is_labelled & (col("date") < validate_day(cutoff)), label
    ).alias("label")
    counts = materialize(
        count_by(
            with_parsed_date(filter_located(incidents)),
            *keys,
            training_label,
            is_labelled.alias("labelled")
        )
    )
    scoring_groups = counts.filter(col("label").isNull()).groupBy(*keys)
    return (
        counts.filter(col("label").isNotNull()),
        scoring_groups.agg(
            F.sum("n").alias("n"), sum_if(~col("labelled")).alias("n_missing")
        ),
    )


def _aggregate_evidence(training: DataFrame, *keys: str) -> DataFrame:
    """Aggregate by `keys` into an `evidence` struct with the incident `total` and the `counts` per label."""
    counts = map_from_entries(sort_array(collect_list(struct("label", "n")))).alias(
        "counts"
    )
    evidence = struct(F.sum("n").alias("total"), counts)
    return (
        count_by(training, *keys, "label")
        .groupBy(*keys)
        .agg(evidence.alias("evidence"))
    )


def _smoothed_share(
    label: Column, prior: Column, evidence: Column, smoothing: float
) -> Column:
    """Return the label's observed share smoothed towards `prior`, or `prior` itself if `evidence` is null."""
    label_count = coalesce(evidence.counts[label], lit(0))
    total = coalesce(evidence.total, lit(0))
    return (label_count + smoothing * prior) / (total + smoothing)


def _city_shares(training: DataFrame, labels: DataFrame) -> Column:
    """Return a map of citywide label shares. Add-one smoothing gives each of `labels` a non-zero share."""
    smoothed_counts = training.select("label", "n").union(
        labels.withColumn("n", lit(1))
    )
    shares = transform_values("evidence.counts", lambda _, n: n / col("evidence.total"))
    return _aggregate_evidence(smoothed_counts).select(shares).scalar()


def _enclosing_squares(cells: DataFrame) -> DataFrame:
    return cells.withColumn("level", explode(lit(list(range(LEVELS))))).withColumns(
        {
            "square_x": expr("shiftright(cell_x, level)"),
            "square_y": expr("shiftright(cell_y, level)"),
        }
    )


def _with_place_shares(
    scoring: DataFrame, training: DataFrame, prior: Column, smoothing: float
) -> DataFrame:
    """Add the `place_shares` map, keyed by the labels in `prior`. It is computed once per finest grid cell."""

    def update_shares(shares: Column, cell: Column) -> Column:
        return transform_values(
            shares,
            lambda label, share: _smoothed_share(
                label, share, cell.evidence, smoothing
            ),
        )

    evidence = _aggregate_evidence(
        _enclosing_squares(
            count_by(with_cell(training, FINEST_SQUARE), *CELL, "label")
        ),
        *_SQUARE
    )
    scoring = with_cell(scoring, FINEST_SQUARE)
    coarsest_first = array_sort("squares", lambda left, right: right.level - left.level)
    cell_shares = (
        _enclosing_squares(scoring.select(*CELL).distinct())
        .join(evidence, _SQUARE, "left")
        # Repartition explicitly: the data is small but expensive to process, and would otherwise run in one task.
        .repartition(scoring.sparkSession.sparkContext.defaultParallelism, *CELL)
        .groupBy(*CELL)
        .agg(collect_list(struct("level", "evidence")).alias("squares"))
        .withColumn("city_shares", prior)
        .select(
            *CELL,
            aggregate(coarsest_first, "city_shares", update_shares).alias(
                "place_shares"
            )
        )
    )
    return scoring.join(cell_shares, CELL)


def _most_likely_label(scores: Column) -> Column:
    """Return the highest-scoring label, or the smallest on a tie. `scores` must be in `place_shares` key order."""
    return get(
        map_keys("place_shares"),
        (array_position(scores, array_max(scores)) - 1).cast("int"),
    )


def predict_missing_borough(
    incidents: DataFrame, cutoff: date | str = DEFAULT_CUTOFF
) -> DataFrame:
    """Train on labelled incidents before `cutoff` and predict a borough for all other incidents.

    Returns `coord_x, coord_y, n, n_missing, predicted_borough` for each scored location.
    """
    borough = col("borough")
    training, scoring = _split_training_and_scoring(
        incidents, borough, is_borough(borough), cutoff, "coord_x", "coord_y"
    )
    labels = incidents.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(BOROUGHS)))
    )
    scored = _with_place_shares(
        scoring, training, _city_shares(training, labels), BOROUGH_SMOOTHING
    )
    return scored.select(
        *scoring.columns,
        _most_likely_label(map_values("place_shares")).alias("predicted_borough")
    )


def predict_missing_jurisdiction(
    incidents: DataFrame, jurisdictions: DataFrame, cutoff: date | str = DEFAULT_CUTOFF
) -> DataFrame:
    """Train on labelled incidents before `cutoff` and predict a jurisdiction for all other incidents.

    Location and offence are treated as independent features, as in naive Bayes.
    Returns `coord_x, coord_y, crime_description_id, n, n_missing, predicted_id`.
    """

    def compute_lift(label: Column, city_share: Column) -> Column:
        return (
            _smoothed_share(label, city_share, col("evidence"), JURISDICTION_SMOOTHING)
            / city_share
        )

    flagged = mark_known_jurisdiction(incidents, jurisdictions)
    offence_key = "crime_description_id"
    training, scoring = _split_training_and_scoring(
        flagged,
        col("jurisdiction_id"),
        col("known_jurisdiction"),
        cutoff,
        "coord_x",
        "coord_y",
        offence_key,
    )
    prior = _city_shares(training, jurisdictions.select("id"))
    lifts = _aggregate_evidence(training, offence_key).withColumn("city_shares", prior)
    lifts = lifts.select(
        offence_key,
        map_values(transform_values("city_shares", compute_lift)).alias("lifts"),
    )
    shares = map_values("place_shares")
    return (
        _with_place_shares(scoring, training, prior, JURISDICTION_SMOOTHING)
        .join(broadcast_if_small(stage_as_parquet(lifts)), offence_key, "left")
        .withColumn(
            "scores",
            coalesce(
                zip_with(shares, "lifts", lambda share, lift: share * lift), shares
            ),
        )
        .select(
            *scoring.columns, _most_likely_label(col("scores")).alias("predicted_id")
        )
    )


def run_predict_missing_borough(spark: SparkSession, source: Source) -> DataFrame:
    """Predict a borough from coordinates for incidents outside the training set."""
    return predict_missing_borough(scan_incidents(spark, source))


def run_predict_missing_jurisdiction(spark: SparkSession, source: Source) -> DataFrame:
    """Predict a jurisdiction from location and offence for incidents outside the training set."""
    return predict_missing_jurisdiction(
        scan_incidents(spark, source), scan_jurisdictions(spark, source)
    )
