"""Tests for incremental export transfer based on the receiver's receipt."""

from pathlib import Path

import pytest

from blotter.__main__ import main
from blotter.export.daily_xml import export_daily_xml
from blotter.export.shipping import ship_export
from blotter.ingest.pending import receipt, reception_status
from blotter.sources.store import INCIDENTS_TABLE
from blotter.sources.tables import scan_catalogs
from blotter.streaming.feeds import stream_import_inbox, stream_receive_exported_days
from tests.helpers import assert_rows, make_day_counts, document_files, rows

MAY_6 = "NYP_05_06_2012.xml"
JULY_4 = "NYP_07_04_2012.xml"


def shipped_files(inbox: Path, file_name: str) -> list[Path]:
    return sorted((inbox / f"file_name={file_name}").iterdir())


class TransferHarness:
    """Export 6 May and an empty 4 July in parts of two incidents, and transfer them to a receiver."""

    def __init__(self, catalogs, store, root: Path):
        self.catalogs, self.store = catalogs, store
        self.export = str(root / "export")
        self.inbox = root / "inbox" / "north"

    def publish(self, borough_counts: dict[str, int]) -> None:
        counts_df = make_day_counts(self.store.spark, borough_counts)
        export_daily_xml(
            counts_df, *self.catalogs, ["5/6", "7/4"], self.export, part_size=2
        )

    def ship(self, sender: str = "north") -> dict[str, int]:
        sent_df = ship_export(
            self.store.spark,
            self.export,
            self.inbox.with_name(sender),
            receipt(self.store),
        )
        return dict(rows(sent_df.select("file_name", "n_sent")))

    def receive(self, job) -> dict[str, int]:
        job(self.inbox.parent, *self.catalogs, self.store).awaitTermination()
        return dict(
            rows(
                reception_status(self.store)
                .filter("status = 'imported'")
                .select("file_name", "n_stored")
            )
        )


@pytest.fixture
def route(spark, small_city, store, tmp_path):
    return TransferHarness(scan_catalogs(spark, small_city), store, tmp_path)


def test_only_corrupt_parts_are_resent_and_duplicates_trigger_no_resend(route):
    route.publish({"BRONX": 5})
    assert route.ship() == {MAY_6: 3, JULY_4: 1}
    (first_part, second_part, _), [empty_day_file] = (
        shipped_files(route.inbox, name) for name in (MAY_6, JULY_4)
    )
    # Intentionally duplicate one file and corrupt two others.
    first_part.with_name("copy.txt").write_bytes(first_part.read_bytes())
    for file in (second_part, empty_day_file):
        file.write_bytes(file.read_bytes()[:-60])
    assert route.receive(stream_import_inbox) == {}
    assert route.ship() == {MAY_6: 1, JULY_4: 1}
    assert route.receive(stream_import_inbox) == {MAY_6: 5, JULY_4: 0}
    assert route.ship() == {MAY_6: 0, JULY_4: 0}
    assert route.ship("south") == {MAY_6: 3, JULY_4: 1}


@pytest.mark.parametrize("n", [2, 3])
def test_changed_day_is_resent_at_part_size_boundary(route, store, n):
    for borough, n_empty_day_parts_sent in (("BRONX", 1), ("QUEENS", 0)):
        route.publish({borough: n})
        assert route.ship() == {MAY_6: n - 1, JULY_4: n_empty_day_parts_sent}
        assert route.receive(stream_receive_exported_days) == {MAY_6: n, JULY_4: 0}
    assert_rows(store.read(INCIDENTS_TABLE).select("borough"), [("QUEENS",)] * n)


def test_cli_ships_complete_export_and_corrupt_export_sends_nothing(
    route, store, capsys
):
    route.publish({"BRONX": 3})
    main(["ship", route.export, str(route.inbox), "--receiver", store.root])
    assert (
        MAY_6 in capsys.readouterr().out and len(shipped_files(route.inbox, MAY_6)) == 2
    )
    # Intentionally corrupt the second part.
    document_files(route.export, MAY_6)[1].write_text("")
    with pytest.raises(ValueError, match="incomplete"):
        route.ship("south")
    assert not route.inbox.with_name("south").exists()
