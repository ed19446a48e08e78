"""Roll back erroneous imports.

Every imported incident records its source delivery, so identical incidents from other sources are never affected.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, struct, zeroifnull

from blotter.audits.deliveries import duplicate_deliveries, file_date_audit
from blotter.domain import DEFAULT_YEAR
from blotter.ingest.archive import ensure_not_archived
from blotter.ingest.deliveries import WITHDRAWN
from blotter.ingest.load import load_incident_store
from blotter.ingest.xml_import import import_deliveries
from blotter.operators.aggregates import require_same_counts
from blotter.operators.skew import lookup
from blotter.runtime import run_concurrently, stage_as_parquet
from blotter.schemas import FACT_COLUMNS
from blotter.sources.store import INCIDENTS_TABLE, Store, TableWrite
from blotter.sources.tables import Source, scan_catalogs, scan_deliveries

WITHDRAWN_INCIDENTS = "withdrawn_incidents"


def _salted_join_by_file(
    incidents: DataFrame, file_ids: DataFrame, how: str
) -> DataFrame:
    """Join on `file_id`, salting to avoid skew from very large deliveries and the null ids of other sources."""
    return lookup(
        incidents,
        file_ids,
        ["file_id"],
        struct("position", "entry_id", *FACT_COLUMNS),
        how,
    )


def withdraw_deliveries(deliveries: DataFrame, store: Store) -> DataFrame:
    """Remove the incidents of `deliveries`, identified by `file_id`, and return a summary of the changes.

    Only the affected segments are rewritten. The incidents move to `withdrawn_incidents`, and each delivery is
    recorded in `withdrawn_deliveries`, with its `reason` if that column exists. All changes are applied in one
    commit, after row counts have been verified. Duplicate ids, already withdrawn deliveries and deliveries that
    added no incidents remove nothing further. If any delivery has been archived, nothing is withdrawn.
    """
    reason = F.min("reason") if "reason" in deliveries.columns else lit(None)
    withdrawals = stage_as_parquet(
        deliveries.dropna(subset="file_id")
        .groupBy("file_id")
        .agg(reason.cast("string").alias("reason"))
    )
    file_ids = withdrawals.select("file_id")
    ensure_not_archived(file_ids, store)
    has_file_id = col("file_id").isNotNull()
    segments = store.segments_holding(
        INCIDENTS_TABLE,
        lambda df: _salted_join_by_file(df.filter(has_file_id), file_ids, "left_semi"),
    )
    new_withdrawals = withdrawals.join(
        store.read_or_empty(WITHDRAWN, withdrawals), "file_id", "left_anti"
    )
    if segments or not store.has(WITHDRAWN) or not new_withdrawals.isEmpty():
        stored = store.read(INCIDENTS_TABLE, segments)

        def verify_row_counts(
            retained: DataFrame, removed: DataFrame, recorded_withdrawals: DataFrame
        ) -> None:
            require_same_counts(
                [stored], [retained, removed], "date", "borough", "file_id"
            )

        store.commit(
            TableWrite(
                INCIDENTS_TABLE,
                _salted_join_by_file(stored, file_ids, "left_anti").select(
                    stored.columns
                ),
                replaces=segments,
            ),
            TableWrite(
                WITHDRAWN_INCIDENTS,
                _salted_join_by_file(
                    stored.filter(has_file_id), file_ids, "left_semi"
                ).hint("rebalance"),
            ),
            TableWrite(WITHDRAWN, new_withdrawals),
            verify=verify_row_counts,
        )
    return withdrawal_effects(file_ids, store)


def withdrawal_effects(file_ids: DataFrame, store: Store) -> DataFrame:
    """Summarize the withdrawal of `file_ids` per affected day and borough: `date, borough, n_before, n_after, n_files`.

    `n_after` is the current incident count, and `n_before` is that count plus the withdrawn incidents.
    """
    removed = _salted_join_by_file(
        store.read(WITHDRAWN_INCIDENTS), file_ids, "left_semi"
    )
    removed_counts = stage_as_parquet(
        removed.groupBy("month_start", "date", "borough").agg(
            count("*").alias("n_removed"), count_distinct("file_id").alias("n_files")
        )
    )
    months = [
        month for (month,) in removed_counts.select("month_start").distinct().collect()
    ]
    remaining_counts = (
        store.read(INCIDENTS_TABLE)
        .filter(col("month_start").isin(months))
        .groupBy("date", "borough")
        .count()
    )
    n_after = zeroifnull("count")
    return removed_counts.join(remaining_counts, ["date", "borough"], "left").select(
        "date",
        "borough",
        (n_after + col("n_removed")).alias("n_before"),
        n_after.alias("n_after"),
        "n_files",
    )


def find_erroneous_deliveries(
    deliveries: DataFrame, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Return the `file_id`s that should not have been imported, each with the `reason` 'duplicate' or 'misdated'.

    A file is misdated if its name and its positionally parsed header agree on a date that its tags do not match.
    """
    duplicates = duplicate_deliveries(deliveries, year).select(
        "file_id", lit("duplicate").alias("reason")
    )
    misdated = file_date_audit(deliveries, year).filter(
        col("name_date") == col("position_date")
    )
    return duplicates.union(misdated.select("file_id", lit("misdated")))


def run_withdraw_deliveries(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Import all deliveries, then withdraw the duplicate and misdated ones."""
    store = Store(spark, output)
    deliveries = scan_deliveries(spark, source)

    def load_store() -> None:
        if not store.has(INCIDENTS_TABLE):
            load_incident_store(source, store)
        import_deliveries(
            deliveries, *scan_catalogs(spark, source), store, batch="deliveries"
        )

    _, erroneous_deliveries = run_concurrently(
        spark,
        [load_store, lambda: stage_as_parquet(find_erroneous_deliveries(deliveries))],
    )
    return withdraw_deliveries(erroneous_deliveries, store)
