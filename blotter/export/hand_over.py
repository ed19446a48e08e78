"""Deliver one plain XML file per day to an external receiver, verify it and record it in a manifest."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    count_if,
    date_format,
    every,
    explode,
    lag,
    lit,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from blotter.arguments import Days, validate_days, list_days
from blotter.domain import DEFAULT_YEAR
from blotter.export.daily_xml import exported_counts
from blotter.functions.dates import day_from_parts, parse_file_name_date
from blotter.functions.documents import document_parser
from blotter.operators.documents import parse_documents
from blotter.operators.projections import project_report
from blotter.runtime import broadcast_if_small, stage_as_parquet
from blotter.sources.blocks import BLOCK_BYTES
from blotter.sources.files import Files
from blotter.sources.listing import list_files
from blotter.sources.store import Store, upsert_rows
from blotter.sources.tables import Source, scan_catalogs, scan_history
from blotter.sources.xml_files import read_slices, plan_slices
from blotter.sources.xml_slices import SLICE_BYTES
from blotter.sources.xml_whole import write_whole_documents

HANDED_OVER_FILES = "handed_over_files"


def _check_borough_order(slices: DataFrame) -> DataFrame:
    """Return each file's `n_boroughs` and whether its boroughs are in ascending order across slices."""
    boroughs = (
        slices.select("file_name", "n_before", explode("boroughs").alias("borough"))
        .groupBy("file_name", "borough")
        .agg(F.min("n_before").alias("first"), F.max("n_before").alias("last"))
    )
    overlaps = lag("last").over(
        Window.partitionBy("file_name").orderBy("borough")
    ) > col("first")
    return (
        boroughs.withColumn("overlaps", overlaps)
        .groupBy("file_name")
        .agg(
            count("*").alias("n_boroughs"),
            (count_if("overlaps") == 0).alias("slices_ascend"),
        )
    )


def inspect_daily_files(
    file_names: DataFrame, folder: str, slice_bytes: int = SLICE_BYTES
) -> DataFrame:
    """Summarize the files directly under `folder` that are listed in `file_names`, parsing each as one document.

    Returns `file_name, date, n_incidents, n_boroughs, n_bytes, in_order`. `date` combines the header's month and day
    with the year in the file name, and is null for a malformed file. Large files are split across tasks.
    """
    spark = file_names.sparkSession
    file_name = col("file_name")
    paths = file_names.select(
        "file_name",
        concat(lit(f"{Files(spark, str(folder)).uri}/"), file_name).alias("path"),
    )
    files = list_files(spark, [str(folder)]).join(broadcast_if_small(paths), "path")
    boroughs = coalesce("crimes.borough", array())
    year = date_format(parse_file_name_date(file_name), "yyyy")
    slices = stage_as_parquet(
        parse_documents(
            read_slices(
                plan_slices(files, slice_bytes=slice_bytes), parser=document_parser()
            )
        ).select(
            "file_name",
            "n_before",
            day_from_parts(col("mois"), col("jour"), year).alias("date"),
            size(boroughs).alias("n_incidents"),
            array_distinct(boroughs).alias("boroughs"),
            (boroughs == sort_array(boroughs)).alias("ascends"),
        )
    )
    aggs = (
        F.min("date").alias("date"),
        F.sum("n_incidents").alias("n_incidents"),
        every("ascends").alias("ascends"),
    )
    return (
        slices.groupBy("file_name")
        .agg(*aggs)
        .join(_check_borough_order(slices), "file_name", "left")
        .join(files, "file_name")
        .select(
            *("file_name", "date", "n_incidents"),
            zeroifnull("n_boroughs").alias("n_boroughs"),
            col("length").alias("n_bytes"),
            (col("ascends") & coalesce("slices_ascend", lit(True))).alias("in_order"),
        )
    )


def verify_daily_files(
    manifest: DataFrame, folder: str, slice_bytes: int = SLICE_BYTES
) -> DataFrame:
    """Validate the files in `folder` against a manifest of `file_name, n_incidents, n_bytes`, raising on any error.

    A receiver can run the same check on its copy. Returns the actual
    `file_name, date, n_incidents, n_boroughs, n_bytes`.
    """
    actual = stage_as_parquet(inspect_daily_files(manifest, folder, slice_bytes))
    expected = manifest.select(
        "file_name", struct("n_incidents", "n_bytes").alias("listed")
    )
    error = (
        when(col("n_bytes").isNull(), "is missing")
        .when(
            ~col("date").eqNullSafe(parse_file_name_date(col("file_name"))),
            "is no document of its day",
        )
        .when(
            col("n_incidents") != col("listed.n_incidents"),
            "has the wrong number of incidents",
        )
        .when(~col("in_order"), "is not in borough order")
        .when(col("n_bytes") != col("listed.n_bytes"), "has the wrong size")
    )
    if (
        invalid := expected.join(actual, "file_name", "left")
        .select("file_name", error.alias("fault"))
        .dropna()
        .first()
    ):
        raise RuntimeError(f"{invalid.file_name} in {folder} {invalid.fault}")
    return actual.drop("in_order")


def hand_over_daily_files(
    incidents: DataFrame,
    descriptions: DataFrame,
    jurisdictions: DataFrame,
    days: Days,
    folder: str,
    store: Store,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Export each of `days` as a single XML file directly under `folder`, regardless of size.

    Each file is read back and verified before its row is upserted into the `handed_over_files` table. Files and rows
    for other days are unchanged. On a shared mount, each file is written in parallel blocks of `block_bytes`.
    Returns `file_name, date, n_incidents, n_boroughs, n_bytes` for `days`.
    """
    days = validate_days(days)
    folder_uri = Files(store.spark, str(folder)).uri
    report = project_report(
        exported_counts(incidents, descriptions, jurisdictions, days)
    )
    files = verify_daily_files(
        write_whole_documents(report, days, folder, block_bytes), folder
    )
    manifest = upsert_rows(
        store,
        HANDED_OVER_FILES,
        files.withColumn("folder", lit(folder_uri)),
        ["folder", "file_name"],
    )
    store.commit(store.replacement(HANDED_OVER_FILES, manifest.hint("rebalance")))
    return files


def run_hand_over_daily_files(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    year: int = DEFAULT_YEAR,
) -> DataFrame:
    """Write one plain XML file per day of `year` to the `outbox` folder and return the manifest."""
    store = Store(spark, output)
    tables = (scan_history(spark, source), *scan_catalogs(spark, source))
    return hand_over_daily_files(
        *tables, list_days(year), f"{store.root}/outbox", store
    )
