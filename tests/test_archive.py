"""Archiving must remove old incidents from the data files without changing any report."""

from collections import Counter
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from blotter.plans.batch import REPORTS, run_all_jobs
from blotter.plans.retention import run_archive_old_incidents
from blotter.reports import sql as reports_sql
from blotter.reports.standard import run_hotspot_report
from blotter.schemas import FACT_COLUMNS
from blotter.sources.store import ARCHIVE_TABLE, INCIDENTS_TABLE, Store
from blotter.sources.tables import scan_history
from tests import by_hand
from tests.helpers import TableSet, assert_matches_sql, assert_rows, rows
from tests.samples import write_tables

KEEP_FROM = date(2012, 3, 15)


def dates_on_disk(*folders) -> list[date]:
    files = (file for folder in folders for file in Path(folder).rglob("*.parquet"))
    return [
        day
        for file in files
        for day in pq.ParquetFile(file).read(["date"])["date"].to_pylist()
    ]


def n_known(store: Store) -> int:
    return sum(n for (n,) in rows(scan_history(store.spark, store).select("n")))


def test_archiving_aggregates_old_incidents_and_preserves_reports(
    spark, tables, store, tmp_path
):
    run_archive_old_incidents(spark, tables.folder, store.root)
    facts = by_hand.stored_facts(tables) + [
        entry.fact for entry in by_hand.typed(tables)
    ]
    archived_counts = Counter(
        (*fact[:2], *fact[4:]) for fact in facts if fact[0] < KEEP_FROM
    )
    assert_rows(
        store.read(INCIDENTS_TABLE).select(*FACT_COLUMNS),
        [fact for fact in facts if fact[0] >= KEEP_FROM],
    )
    if archived_counts:
        assert_rows(
            store.read(ARCHIVE_TABLE).drop("month_start"),
            [(*key, n) for key, n in archived_counts.items()],
        )
    assert all(
        day >= KEEP_FROM for day in dates_on_disk(f"{store.root}/{INCIDENTS_TABLE}")
    )

    incidents = [
        (f"{day.month}/{day.day}/{day.year:04}", *other_fields)
        for day, *other_fields in facts
    ]
    unarchived = {
        "crime": incidents,
        "crime_description": tables.tuples("crime_description"),
    }
    reference_tables = TableSet(str(write_tables(tmp_path / "whole", unarchived)))
    for report in REPORTS:
        assert_matches_sql(
            store.read(report),
            reference_tables,
            getattr(reports_sql, f"{report.upper()}_SQL"),
        )
