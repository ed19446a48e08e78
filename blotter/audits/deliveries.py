"""File-level delivery audits: duplicates, date mismatches, gaps and per-sender quality metrics."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_prepend,
    arrays_zip,
    col,
    collect_set,
    concat,
    conv,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode_outer,
    inline,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    to_json,
    when,
)

from blotter.arguments import validate_year
from blotter.domain import DEFAULT_YEAR
from blotter.functions.dates import day_from_parts, parse_file_name_date
from blotter.functions.documents import read_header
from blotter.ingest.xml_import import validate_deliveries, missing_field, readable
from blotter.operators.documents import record_offset
from blotter.operators.groups import with_group_minimum
from blotter.runtime import limit_arrow_batch_size, materialize, repartition_if_small
from blotter.sources.tables import Source, scan_deliveries


def _multiset_digest(digest: str) -> Column:
    """Aggregate SHA-256 digests into an order-independent multiset hash by summing four 32-bit slices separately."""
    return array(
        *(
            F.sum(conv(substring(digest, start, 8), 16, 10).cast("bigint"))
            for start in (1, 9, 17, 25)
        )
    )


def duplicate_deliveries(deliveries: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Find files with the same records as an earlier file for the same sender and day, regardless of layout.

    Files are compared by sums of their record digests, which avoids shuffling text and lets a multipart delivery
    match a single-file one. `same_text` is true only for an exact copy split into the same parts.
    Returns `file_id, original_file_id, date, n_incidents, same_text`.
    """
    text_with_offset = concat(
        record_offset(deliveries).cast("string"), lit(":"), "content"
    )
    documents = validate_deliveries(
        deliveries.withColumn("text_digest", sha2(text_with_offset, 256)), year
    )
    complete_records = F.filter("crimes", lambda record: missing_field(record).isNull())
    file_digests = materialize(
        readable(documents)
        .withColumn("record", explode_outer(complete_records))
        .withColumn("record_digest", sha2(to_json("record"), 256))
        .groupBy("file_id", "sender", "date", "received_at")
        .agg(
            _multiset_digest("text_digest").alias("text_digest"),
            _multiset_digest("record_digest").alias("records_digest"),
            count("record_digest").alias("n_incidents"),
        )
    ).filter(col("n_incidents") > 0)
    sort_key = struct("received_at", "file_id", "text_digest")
    return (
        with_group_minimum(
            file_digests,
            ["sender", "date", "records_digest"],
            sort_key,
            "original",
            row_id="file_id",
        )
        .filter(col("file_id") != col("original.file_id"))
        .select(
            "file_id",
            col("original.file_id").alias("original_file_id"),
            "date",
            "n_incidents",
            (col("text_digest") == col("original.text_digest")).alias("same_text"),
        )
    )


def file_date_audit(deliveries: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Find well-formed files whose name, header tags and header field order do not all give the same date.

    Returns `file_id, file_name, name_date, tag_date, position_date`.
    """
    validate_year(year)
    limit_arrow_batch_size(deliveries.sparkSession)
    header = inline(array(read_header(col("content"))))
    headers = repartition_if_small(
        deliveries.filter(record_offset(deliveries) == 0)
    ).select("file_id", "file_name", header)
    dates = headers.filter("well_formed").select(
        "file_id",
        "file_name",
        parse_file_name_date(col("file_name")).alias("name_date"),
        day_from_parts(col("mois"), col("jour"), year).alias("tag_date"),
        day_from_parts(col("second"), col("first"), year).alias("position_date"),
    )
    dates_match = (col("name_date") == col("tag_date")) & (
        col("tag_date") == col("position_date")
    )
    return dates.filter(~dates_match.eqNullSafe(True))


def missing_deliveries(deliveries: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """For each sender, find the date ranges in `year` with no readable document.

    Returns `sender, first_day, last_day, n_days`.
    """
    # collect_set is bounded at 366 dates per sender, regardless of the number of files.
    covered_days = sort_array(collect_set("date"))
    senders = (
        validate_deliveries(deliveries, year)
        .groupBy("sender")
        .agg(covered_days.alias("days"))
    )
    lower_bounds = array_prepend("days", date_sub(lit(date(year, 1, 1)), 1))
    upper_bounds = array_append("days", date_add(lit(date(year, 12, 31)), 1))
    return (
        senders.select(
            "sender",
            inline(
                arrays_zip(lower_bounds.alias("after"), upper_bounds.alias("before"))
            ),
        )
        .select(
            "sender",
            date_add("after", 1).alias("first_day"),
            date_sub("before", 1).alias("last_day"),
            (datediff("before", "after") - 1).alias("n_days"),
        )
        .filter(col("n_days") > 0)
    )


def sender_scorecard(
    deliveries: DataFrame, year: int = DEFAULT_YEAR, late_after_days: int = 7
) -> DataFrame:
    """Summarise delivery volume, rejections and late files for each sender.

    Returns `sender, n_files, n_refused_files, n_late_files, n_days, n_records, n_refused_records`; the last
    four cover readable files only, and `n_days` counts the distinct dates those files report on.
    """
    records = when(col("date").isNotNull(), col("crimes")).otherwise(array())
    incomplete_records = F.filter(
        records, lambda record: missing_field(record).isNotNull()
    )
    is_first_part = record_offset(deliveries) == 0
    is_late = datediff(col("received_at").cast("date"), "date") > late_after_days
    return (
        validate_deliveries(deliveries, year)
        .groupBy("sender")
        .agg(
            count_if(is_first_part).alias("n_files"),
            count("reason").alias("n_refused_files"),
            count_if(is_first_part & is_late).alias("n_late_files"),
            count_distinct("date").alias("n_days"),
            F.sum(size(records)).alias("n_records"),
            F.sum(size(incomplete_records)).alias("n_refused_records"),
        )
    )


def run_sender_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Report late, invalid and incomplete deliveries by sender, to prioritise follow-up."""
    return sender_scorecard(scan_deliveries(spark, source))


def run_duplicate_deliveries(spark: SparkSession, source: Source) -> DataFrame:
    """Find the deliveries that would duplicate a day's incidents if imported."""
    return duplicate_deliveries(scan_deliveries(spark, source))


def run_file_date_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Find the deliveries that may be assigned to the wrong date."""
    return file_date_audit(scan_deliveries(spark, source))


def run_missing_deliveries(spark: SparkSession, source: Source) -> DataFrame:
    """List the date ranges with missing documents for each sender."""
    return missing_deliveries(scan_deliveries(spark, source))
