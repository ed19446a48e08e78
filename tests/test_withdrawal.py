"""Withdrawn deliveries must leave the store as if they had never been imported."""

from collections import Counter
from datetime import date

import pytest
from blotter.ingest.deliveries import WITHDRAWN, import_latest_deliveries
from blotter.ingest.withdrawal import (
    WITHDRAWN_INCIDENTS,
    run_withdraw_deliveries,
    withdraw_deliveries,
)
from blotter.schemas import DELIVERIES, FACT_COLUMNS
from blotter.sources.store import INCIDENTS_TABLE
from blotter.sources.tables import scan_catalogs
from tests import by_hand
from tests.by_hand import group_by
from tests.helpers import TableSet, assert_rows, make_df, rows
from tests.samples import BURGLARY, PICKPOCKET, delivery, document, header, record

# Synthetic deliveries. The first two are duplicates, and the last is intentionally truncated.
CONTENTS = {
    1: document(header(15, 1), BURGLARY, PICKPOCKET),
    2: document(header(15, 1), BURGLARY, PICKPOCKET),
    3: document(header(1, 8), PICKPOCKET * 3000, record(*"abcd", tags=tuple("wxyz"))),
    4: "<cut",
}


def withdraw(store, *file_ids):
    return withdraw_deliveries(
        make_df(store.spark, "file_id BIGINT", [(file_id,) for file_id in file_ids]),
        store,
    )


def count_rows_per_file(store, table=INCIDENTS_TABLE) -> dict:
    return dict(rows(store.read(table).groupBy("file_id").count()))


def duplicate_or_misdated_file_ids(tables: TableSet) -> set[int]:
    sorted_files = sorted(
        by_hand.files(tables), key=lambda file: (file.received_at, file.file_id)
    )
    files_with_records = (file for file in sorted_files if file.kept)
    files_by_dedup_key = group_by(
        files_with_records,
        lambda file: (
            file.sender,
            file.date,
            *sorted(labels for _, labels in file.kept),
        ),
    )
    misdated_files = (
        file
        for file, parsed_by_position in zip(
            by_hand.files(tables), by_hand.files(tables, True)
        )
        if parsed_by_position.date
        and file.file_name == f"NYP_{parsed_by_position.date:%m_%d_%Y}.xml"
        and file.date != parsed_by_position.date
    )
    return {
        file.file_id
        for _, *duplicates in files_by_dedup_key.values()
        for file in duplicates
    } | {file.file_id for file in misdated_files}


def test_withdrawal_rolls_back_duplicate_and_misdated_files(spark, tables, store):
    withdrawn_ids = duplicate_or_misdated_file_ids(tables)
    imported_records = by_hand.imported(tables)
    withdrawn_records = [
        item for item in imported_records if item.file.file_id in withdrawn_ids
    ]
    remaining_facts = by_hand.stored_facts(tables) + [
        item.fact for item in imported_records if item.file.file_id not in withdrawn_ids
    ]
    remaining_counts = Counter(fact[:2] for fact in remaining_facts)
    expected = [
        (
            *key,
            remaining_counts[key] + len(group),
            remaining_counts[key],
            len({item.file.file_id for item in group}),
        )
        for key, group in group_by(
            withdrawn_records, lambda item: item.fact[:2]
        ).items()
    ]
    assert_rows(run_withdraw_deliveries(spark, tables.folder, store.root), expected)
    assert_rows(store.read(INCIDENTS_TABLE).select(*FACT_COLUMNS), remaining_facts)
    assert_rows(store.read(WITHDRAWN).select("file_id"), zip(withdrawn_ids))
    assert_rows(
        store.read(WITHDRAWN_INCIDENTS).select(*FACT_COLUMNS),
        [item.fact for item in withdrawn_records],
    )


def test_withdrawn_version_does_not_supersede_older_versions(spark, small_city, store):
    def import_version(*delivery_args) -> None:
        deliveries_df = make_df(spark, DELIVERIES, [delivery(*delivery_args)])
        import_latest_deliveries(
            deliveries_df, *scan_catalogs(spark, small_city), store
        )

    import_version(2, CONTENTS[2], 20)
    withdraw(store, 2)
    import_version(1, CONTENTS[1], 10)
    assert count_rows_per_file(store) == {1: 2}
