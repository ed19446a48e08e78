"""Data retention: replace old incidents with aggregate counts that omit exact locations.

The archive keeps everything the standard reports and the export read, so their results from `scan_history` are
unchanged. It is partitioned by month like the incidents table, and each run rewrites only the affected partitions.
"""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, zeroifnull

from blotter.arguments import validate_day
from blotter.functions.numbers import as_weight
from blotter.operators.aggregates import count_by, require_same_counts
from blotter.schemas import COUNTED_COLUMNS
from blotter.sources.store import ARCHIVE_TABLE, INCIDENTS_TABLE, Store, TableWrite

# Tracks deliveries with archived incidents, since aggregated incidents can no longer be traced to a delivery.
ARCHIVED_DELIVERIES = "archived_deliveries"

_KEYS = ("month_start", *COUNTED_COLUMNS)

logger = logging.getLogger(__name__)


def _segment_month(segment: str) -> str:
    return segment.rpartition("/")[2]


def _move_to_archive(store: Store, segments: list[str], keep_from: date) -> None:
    stored = store.read(INCIDENTS_TABLE, segments)
    months = set(map(_segment_month, segments))
    expired = stored.filter(col("date") < keep_from)
    new_counts = expired.select(*_KEYS, as_weight(lit(1).cast("bigint")))
    stale_segments = [
        segment
        for segment in store.segments(ARCHIVE_TABLE)
        if _segment_month(segment) in months
    ]
    existing_counts = (
        store.read(ARCHIVE_TABLE, stale_segments).select(*_KEYS, as_weight(col("n")))
        if stale_segments
        else new_counts.limit(0)
    )

    def verify_counts_preserved(
        retained: DataFrame, archived: DataFrame, deliveries: DataFrame
    ) -> None:
        archived_counts = archived.select(*_KEYS, as_weight(col("n")))
        require_same_counts(
            [stored, existing_counts], [retained, archived_counts], *COUNTED_COLUMNS
        )

    store.commit(
        TableWrite(
            INCIDENTS_TABLE, stored.filter(col("date") >= keep_from), replaces=segments
        ),
        TableWrite(
            ARCHIVE_TABLE,
            count_by(new_counts.union(existing_counts), *_KEYS).hint(
                "rebalance", "month_start"
            ),
            replaces=stale_segments,
        ),
        TableWrite(ARCHIVED_DELIVERIES, expired.select("file_id").dropna().distinct()),
        verify=verify_counts_preserved,
    )


def archive_old_incidents(store: Store, keep_from: date | str) -> list[str]:
    """Replace stored incidents dated before `keep_from` with aggregates in the `archived_counts` table.

    The table has one `n` per date, borough and ID pair, which later runs increment. The written counts are read back
    and reconciled with the incidents before an atomic commit, so interrupted or repeated runs never lose or duplicate
    data.

    Replaced data files written by this `store` instance are then deleted, so no query may still be reading the old
    snapshot. Replaced files from other runs are invisible to readers but are not deleted: their folders are returned,
    and retention is complete once their owner removes them.
    """
    keep_from = validate_day(keep_from)
    is_expired = (col("month_start") < keep_from) & (col("date") < keep_from)
    if segments := store.segments_holding(
        INCIDENTS_TABLE, lambda df: df.filter(is_expired)
    ):
        _move_to_archive(store, segments, keep_from)
    store.discard_replaced(INCIDENTS_TABLE)
    unused_paths = (
        path
        for path in store.unused_paths()
        if path.startswith(f"{store.root}/{INCIDENTS_TABLE}/")
    )
    expired_paths = [
        path
        for path in unused_paths
        if date.fromisoformat(path.rpartition("=")[2]) < keep_from
    ]
    if expired_paths:
        logger.warning(
            "%d unused folders may still hold old incidents, such as %s",
            len(expired_paths),
            expired_paths[0],
        )
    return expired_paths


def ensure_not_archived(files: DataFrame, store: Store) -> None:
    """Raise if any `file_id` in `files` has archived incidents, which cannot be subtracted from the aggregates."""
    if store.has(ARCHIVED_DELIVERIES) and (
        archived := store.read(ARCHIVED_DELIVERIES).join(files, "file_id").first()
    ):
        raise ValueError(
            f"delivery {archived.file_id} can be neither withdrawn nor replaced: it has been archived"
        )


def retention_summary(store: Store) -> DataFrame:
    """Summarize live and archived data by `month_start` and `borough`.

    `n_live` counts live incidents, `n_groups` counts archive rows and `n_archived` counts archived incidents.
    """
    df = store.read(INCIDENTS_TABLE).select(
        "month_start", "borough", lit(None).cast("bigint").alias("n")
    )
    if store.has(ARCHIVE_TABLE):
        df = df.union(store.read(ARCHIVE_TABLE).select(df.columns))
    return df.groupBy("month_start", "borough").agg(
        count_if(col("n").isNull()).alias("n_live"),
        count("n").alias("n_groups"),
        zeroifnull(F.sum("n")).alias("n_archived"),
    )
