"""Test WARC round trips, file layout, interrupted writes and corruption detection."""

import base64
import gzip
import hashlib
import random
from itertools import pairwise
from pathlib import Path
from unittest.mock import patch

import pytest

from blotter.llm import warc
from blotter.sources.files import Files
from tests.helpers import assert_rows, make_df, rows
from tests.llm.texts import random_text, with_conflicting_columns

# Synthetic pages; every third page has the same payload.
CRAWL = [
    (
        page_id,
        f"https://example.org/{page_id * 7 % 300}",
        random_text(page_id % 3 and page_id, 80),
    )
    for page_id in range(300)
]
SMALL_FILE_OPTIONS = {"file_bytes": 5000, "shard_bytes": 30_000}


def pages(spark, data: list[tuple]):
    return with_conflicting_columns(
        make_df(spark, "page_id long, url string, html string", data)
    )


def base32_sha1(html: str | None) -> str:
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def read_archive_bytes(archive_dir: Path) -> dict[str, bytes]:
    return {
        file.name: file.read_bytes() for file in sorted(archive_dir.glob("*.warc.gz"))
    }


def test_edge_case_rows_round_trip(spark, tmp_path):
    # Synthetic pages; one attempts header injection and another record injection.
    forged_record = "é\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n"
    long_page = random_text(0, 1000) * 1000
    input_rows = [
        (5, "a", None),
        (3, None, ""),
        (None, "b", ""),
        (-1, "c\r\nX: y", forged_record),
        (7, "d", long_page),
    ]
    warc.write_warc(
        pages(spark, [*input_rows, (9, "é", "x"), (9, "é", "x"), (9, "f", "y")]),
        tmp_path / "100% odd",
    )
    records_df = warc.read_warc(spark, tmp_path / "100% odd")
    expected = [
        (5, "a", "revisit", 3, 0, None),
        (3, "about:blank", "response", None, 0, b""),
        (None, "b", "revisit", 3, 0, None),
        (
            -1,
            "c%0D%0AX:%20y",
            "response",
            None,
            len(forged_record) + 1,
            forged_record.encode(),
        ),
        (7, "d", "response", None, len(long_page.encode()), long_page.encode()),
        (9, "é", "response", None, 1, b"x"),
        (9, "é", "revisit", 9, 1, None),
        (9, "f", "response", None, 1, b"y"),
    ]
    assert_rows(records_df.drop("record_id", "payload_digest", "file"), expected)
    assert records_df.select("record_id").distinct().count() == len(expected)


def test_small_payloads_are_not_deduplicated(spark, tmp_path):
    warc.write_warc(
        pages(
            spark, [(1, "a", "xy"), (2, "b", "xy"), (4, "c", "xyz"), (3, "d", "xyz")]
        ),
        tmp_path,
        3,
    )
    records_df = warc.read_warc(spark, tmp_path)
    assert_rows(
        records_df.select("page_id", "refers_to"),
        [(1, None), (2, None), (3, None), (4, 3)],
    )


def test_files_are_sorted_rolled_and_independent_of_partitioning(spark, tmp_path):
    manifest_df = warc.write_warc(
        pages(spark, CRAWL).coalesce(1), tmp_path / "one", **SMALL_FILE_OPTIONS
    )
    warc.write_warc(
        pages(spark, CRAWL[::-1]).repartition(7), tmp_path / "two", **SMALL_FILE_OPTIONS
    )
    files = read_archive_bytes(tmp_path / "one")
    assert (
        files == read_archive_bytes(tmp_path / "two")
        and max(map(len, files.values())) <= SMALL_FILE_OPTIONS["file_bytes"]
    )
    assert 2 < len({name[:6] for name in files}) < len(files)
    expected_manifest = [
        (name, len(content), hashlib.sha256(content).hexdigest())
        for name, content in files.items()
    ]
    assert_rows(manifest_df.drop("n_records"), expected_manifest)
    lines = gzip.decompress(b"".join(files.values())).decode().split("\r\n")

    def get_header_values(field: str) -> list[str]:
        return [
            line.removeprefix(f"{field}: ")
            for line in lines
            if line.startswith(f"{field}: ")
        ]

    assert get_header_values("WARC-Target-URI") == sorted(url for _, url, _ in CRAWL)
    assert (
        get_header_values("WARC-Refers-To")
        == get_header_values("WARC-Record-ID")[:1] * 99
    )


def test_small_crawl_sizing_rolls_shard_into_multiple_full_files(spark, tmp_path):
    # Synthetic pages that fill 75% of a shard and compress to about half their size.
    rng = random.Random(0)
    page_bytes = warc.MIN_SHARD_BYTES // 400
    crawl = [
        (
            page_id,
            f"https://example.org/{page_id}",
            rng.randbytes(page_bytes // 2).hex(),
        )
        for page_id in range(300)
    ]
    sizes = warc.choose_archive_sizes(pages(spark, crawl))
    files = sorted(
        rows(
            warc.write_warc(pages(spark, crawl), tmp_path, **sizes).select(
                "file", "n_bytes"
            )
        )
    )
    rolled_file_sizes = [
        n_bytes
        for (name, n_bytes), (next_name, _) in pairwise(files)
        if name[:6] == next_name[:6]
    ]
    assert len(rolled_file_sizes) >= 2 and all(
        0 <= sizes["file_bytes"] - n_bytes < page_bytes for n_bytes in rolled_file_sizes
    )
    assert warc.read_warc(spark, tmp_path).count() == len(crawl)


def test_large_crawl_uses_large_files_and_exceeding_max_shards_raises(
    spark, tmp_path, monkeypatch
):
    assert warc.choose_archive_sizes(spark.range(10**13)) == {
        "file_bytes": 256 << 20,
        "shard_bytes": 2 << 30,
    }
    monkeypatch.setattr(warc, "MAX_SHARDS", 2)
    with pytest.raises(ValueError, match="raise shard_bytes"):
        warc.write_warc(pages(spark, CRAWL), tmp_path, **SMALL_FILE_OPTIONS)
    assert not list(tmp_path.iterdir())


def test_interrupted_write_is_not_committed_and_can_be_retried(spark, tmp_path):
    with patch.object(
        Files, "create", side_effect=RuntimeError("stopped")
    ), pytest.raises(RuntimeError):
        warc.write_warc(pages(spark, CRAWL), tmp_path, **SMALL_FILE_OPTIONS)
    with pytest.raises(FileNotFoundError):
        warc.read_warc(spark, tmp_path)
    warc.write_warc(pages(spark, CRAWL[:200]), tmp_path, **SMALL_FILE_OPTIONS)
    assert sorted(rows(warc.read_warc(spark, tmp_path).select("page_id"))) == [
        (page_id,) for page_id in range(200)
    ]
    with pytest.raises(FileExistsError):
        warc.write_warc(pages(spark, CRAWL), tmp_path)


def test_read_fails_on_corrupted_file(spark, tmp_path):
    warc.write_warc(pages(spark, [(1, "a", "original")]), tmp_path)
    [(name, content)] = read_archive_bytes(tmp_path).items()
    # Intentionally corrupt the payload.
    (tmp_path / name).write_bytes(
        gzip.compress(gzip.decompress(content).replace(b"original", b"tampered"))
    )
    with pytest.raises(Exception, match="is damaged"):
        warc.read_warc(spark, tmp_path).collect()


def test_empty_input(spark, tmp_path):
    assert (
        rows(warc.write_warc(pages(spark, []), tmp_path))
        == rows(warc.read_warc(spark, tmp_path))
        == []
    )


def test_crawl_archive_matches_input_pages(spark, table_set):
    crawl = table_set("sf0.01")
    input_rows = crawl.tuples("pages")
    expected = [
        (page_id, len(html.encode()), base32_sha1(html), "response", None)
        for page_id, _, html in input_rows
    ]
    assert_rows(warc.run_archive_pages(spark, crawl.folder), expected)
