"""Operators that convert between daily documents and flat rows."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    flatten,
    format_string,
    greatest,
    inline,
    least,
    lit,
    min_by,
    posexplode,
    repeat,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from blotter.arguments import Days, validate_days, validate_positive
from blotter.functions.documents import read_document
from blotter.functions.markup import (
    XML_DECLARATION,
    EDITION_NOTE,
    PART_MARKER,
    element,
    escape,
    sanitize_xml_text,
)
from blotter.functions.numbers import is_weighted, quotient
from blotter.operators.aggregates import count_by
from blotter.operators.filters import filter_day
from blotter.operators.projections import with_date_parts, with_parsed_date
from blotter.runtime import (
    limit_arrow_batch_size,
    repartition_if_small,
    get_compute_partition_count,
)
from blotter.schemas import (
    HEADER_FIELDS,
    HEADER_TAG,
    PARSED_COLUMN,
    RECORD_FIELDS,
    RECORD_TAG,
    ROOT_TAG,
)

# Maximum number of a day's incidents per piece (one row or file) and per block (written by one task).
INCIDENTS_PER_PIECE = 20_000
INCIDENTS_PER_BLOCK = 1_000_000

CLOSING = f"\n</{ROOT_TAG}>"


def parse_documents(deliveries: DataFrame, positional: bool = False) -> DataFrame:
    """Parse each document's `content` and add `well_formed, n_before_header, jour, mois, crimes, untagged`.

    Files that were parsed on read reuse that parser's result.
    """
    if PARSED_COLUMN in deliveries.columns:
        return deliveries.select("*", inline(array(PARSED_COLUMN))).drop(PARSED_COLUMN)
    limit_arrow_batch_size(deliveries.sparkSession)
    # File input was already partitioned on read.
    partitioned = (
        deliveries if "path" in deliveries.columns else repartition_if_small(deliveries)
    )
    # Inlining a one-element array stops the optimizer from duplicating the parse in every downstream filter.
    return partitioned.select(
        "*", inline(array(read_document(col("content"), positional)))
    )


def record_offset(documents: DataFrame) -> Column:
    """Return each row's record offset within its document: 0 unless the row is a later slice."""
    return col("n_before") if "n_before" in documents.columns else lit(0)


def merge_slices(slices: DataFrame) -> DataFrame:
    """Concatenate the parsed slices' records in order, one row per `file_id`. Metadata comes from the first slice."""
    metadata_columns = [
        column
        for column in slices.columns
        if column not in ("file_id", "n_before", "n_before_header", "crimes")
    ]
    sorted_slices = sort_array(collect_list(struct("n_before", "crimes")))
    return (
        slices.groupBy("file_id")
        .agg(
            min_by(struct(*metadata_columns), "n_before").alias("first"),
            F.sum("n_before_header").cast("int").alias("n_before_header"),
            flatten(sorted_slices["crimes"]).alias("crimes"),
        )
        .select("file_id", "first.*", "n_before_header", "crimes")
    )


def flatten_documents(documents: DataFrame) -> DataFrame:
    """Explode to one row per record, with its 1-based `position`, its four labels and the document's other columns."""
    metadata_columns = [
        column for column in documents.columns if column not in ("crimes", "untagged")
    ]
    records = documents.select(
        *metadata_columns, posexplode("crimes").alias("index", "record")
    )
    position = (record_offset(documents) + col("index") + 1).cast("int")
    return records.select(*metadata_columns, position.alias("position"), "record.*")


def repartition_by_day(counts: DataFrame) -> DataFrame:
    """Repartition counts by date for the per-day sort. Call this before joining labels to shuffle far less data."""
    return counts.repartition(get_compute_partition_count(counts.sparkSession), "date")


def with_empty_days(counts: DataFrame, days: list[date]) -> DataFrame:
    """Add a placeholder row with `n` = 0 and null labels for each of `days`, so grouping by date includes them all.

    Preserves the partitioning from `repartition_by_day`.
    """
    dates = split(lit(" ".join(map(str, days))), " ").cast("array<date>")
    calendar = counts.sparkSession.range(1, numPartitions=1).select(
        explode(dates).alias("date"), lit(0).alias("n")
    )
    return counts.unionByName(repartition_by_day(calendar), allowMissingColumns=True)


def pieces_per_block(limit: int) -> int:
    return max(1, INCIDENTS_PER_BLOCK // limit)


def split_spans(runs: DataFrame, size: int, name: str) -> DataFrame:
    """Split each `start` to `end` span at multiples of `size`, adding the 0-based part index as column `name`."""
    start = col("start")
    end = col("end")
    part = col(name)
    parts = sequence(quotient(start, size), quotient(greatest(start, end - 1), size))
    return runs.withColumn(name, explode(parts)).withColumns(
        {"start": greatest(start, part * size), "end": least(end, (part + 1) * size)}
    )


def _build_runs(report: DataFrame, days: list[date]) -> DataFrame:
    """Return incident counts `n` for `days` with XML-sanitized labels, plus one placeholder row per day."""
    labels = (sanitize_xml_text(col(field)).alias(field) for field in RECORD_FIELDS)
    counts = report if is_weighted(report) else count_by(report, "date", *RECORD_FIELDS)
    return with_empty_days(
        with_parsed_date(filter_day(counts, days)).select("date", *labels, "n"), days
    )


def nest_documents(
    report: DataFrame, days: Days, limit: int = INCIDENTS_PER_PIECE, spread: bool = True
) -> DataFrame:
    """Gather each day's labelled incidents, in borough order, into numbered pieces of `limit` incidents.

    Every one of `days` gets a piece, an empty one if need be. Equal incidents travel as runs with
    their number `n`, so the sort and the shuffles stay small however large a day is. The `edition` is a
    fingerprint of the whole day and of `limit`. Returns `date, piece, n_pieces, n_incidents, runs, n_before, edition`.

    A large day's pieces are `spread` over the tasks. A caller that deals them out itself can spare that shuffle.
    """
    days = validate_days(days)
    limit = validate_positive("limit", limit)
    spark = report.sparkSession
    running_window = (
        Window.partitionBy("date")
        .orderBy(*RECORD_FIELDS, "n")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    day_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    fingerprint = F.sum(F.hash(*RECORD_FIELDS, "n")).over(day_window)
    window_columns = {
        "end": F.sum("n").over(running_window),
        "n_pieces": quotient(F.sum("n").over(day_window) - 1, limit) + 1,
        "edition": xxhash64(fingerprint, lit(limit)),
    }
    spans = (
        _build_runs(report, days)
        .withColumns(window_columns)
        .withColumn("start", col("end") - col("n"))
    )
    blocks = split_spans(spans, limit * pieces_per_block(limit), "block")
    if spread:
        # Repartition by block first so that no single task has to split an entire day into pieces.
        blocks = blocks.repartition(get_compute_partition_count(spark), "date", "block")
    n = (col("end") - col("start")).alias("n")
    return (
        split_spans(blocks, limit, "piece")
        .groupBy("date", "block", "piece", "n_pieces", "edition")
        .agg(
            F.sum(n).alias("n_incidents"),
            sort_array(collect_list(when(n > 0, struct(*RECORD_FIELDS, n)))).alias(
                "runs"
            ),
        )
        .select(
            "date",
            (col("piece") + 1).alias("piece"),
            greatest("n_pieces", lit(1)).alias("n_pieces"),
            "n_incidents",
            "runs",
            (col("piece") * limit).alias("n_before"),
            "edition",
        )
    )


def _opening_xml() -> Column:
    header = element(
        HEADER_TAG, *(element(field, col(field)) for field in HEADER_FIELDS)
    )
    return concat(lit(f"{XML_DECLARATION}\n<{ROOT_TAG}>\n  "), header)


def _record_xml(run: Column) -> Column:
    fields = (element(field, escape(run[field])) for field in RECORD_FIELDS)
    return concat(lit("\n  "), element(RECORD_TAG, *fields))


def _with_xml_content(
    pieces: DataFrame, add_opening: Column, add_closing: Column, *trailer: Column
) -> DataFrame:
    records = transform(
        "runs", lambda run: repeat(_record_xml(run), run["n"].cast("int"))
    )
    content = concat_ws(
        "",
        when(add_opening, _opening_xml()),
        records,
        when(add_closing, CLOSING),
        *trailer,
    )
    return with_date_parts(pieces).withColumn("content", content).drop(*HEADER_FIELDS)


def render_documents(pieces: DataFrame) -> DataFrame:
    """Render each piece as a standalone XML document in `content`."""
    return _with_xml_content(pieces, lit(True), lit(True)).drop("n_before", "edition")


def render_parts(pieces: DataFrame) -> DataFrame:
    """Render each piece as an XML fragment in `content`. A day's fragments concatenate in order into one document."""
    edition = when(
        col("n_pieces") > 1, concat(lit(EDITION_NOTE), F.hex("edition"))
    ).otherwise("")
    marker = format_string(f"\n{PART_MARKER}", "piece", "n_pieces", "n_before", edition)
    return _with_xml_content(
        pieces, col("piece") == 1, col("piece") == col("n_pieces"), marker
    )


def render_runs(report: DataFrame, days: Days) -> DataFrame:
    """Render each day's document, without `CLOSING`, as run-length encoded rows: `date, text, n` and the four labels.

    When sorted by label, a day's first row is the opening XML, with `n` = 0. Each later `text` is a record to repeat
    `n` times. The row count is bounded by the catalogs and boroughs, regardless of the number of incidents.
    """
    text = when(col("borough").isNull(), _opening_xml()).otherwise(
        _record_xml(struct(*RECORD_FIELDS))
    )
    return with_date_parts(_build_runs(report, validate_days(days))).select(
        "date", text.alias("text"), "n", *RECORD_FIELDS
    )
