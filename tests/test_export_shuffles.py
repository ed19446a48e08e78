"""Tests for how many times an export shuffles its labels, using a synthetic catalog."""

from random import Random

from blotter.export import daily_xml
from blotter.schemas import CRIME, DESCRIPTIONS, JURISDICTIONS
from tests.helpers import assert_rows, read_exported_document, make_df, extract_records

N_OFFENCES, LABEL_BYTES = 200, 10_000


def total_shuffle_bytes(spark) -> int:
    """Return the total shuffle bytes written by the application so far."""
    jvm_context = spark.sparkContext._jsc.sc()
    jvm_context.listenerBus().waitUntilEmpty()
    return jvm_context.statusStore().executorList(True).head().totalShuffleWrite()


def test_incremental_export_shuffles_labels_once(spark, tmp_path):
    # Random labels resist shuffle compression and are long enough to dominate the shuffle size.
    labels = [
        Random(seed).randbytes(LABEL_BYTES // 2).hex() for seed in range(N_OFFENCES)
    ]
    offences_df = make_df(
        spark,
        DESCRIPTIONS,
        [(offence_id, "FRAUD", label) for offence_id, label in enumerate(labels)],
    )
    jurisdictions_df = make_df(spark, JURISDICTIONS, [(1, "CITY POLICE")])
    incidents_df = make_df(
        spark,
        CRIME,
        [
            ("5/6/2012", "QUEENS", 0, 0, offence_id, 1)
            for offence_id in range(N_OFFENCES)
        ],
    )
    bytes_before = total_shuffle_bytes(spark)
    summary_df = daily_xml.export_changed_days(
        incidents_df, offences_df, jurisdictions_df, ["5/6", "7/4"], str(tmp_path)
    )
    assert (
        0.5
        < (total_shuffle_bytes(spark) - bytes_before) / (N_OFFENCES * LABEL_BYTES)
        < 1.5
    )
    assert_rows(summary_df.drop("date"), [(0, N_OFFENCES, True), (0, 0, True)])
    assert [
        record[2]
        for record in extract_records(
            read_exported_document(tmp_path, "NYP_05_06_2012.xml")
        )
    ] == sorted(labels)
    assert not extract_records(read_exported_document(tmp_path, "NYP_07_04_2012.xml"))
