"""Read and write web archives (WARC 1.1, ISO 28500) that are byte-identical regardless of input partitioning.

Pages are range-partitioned into shards and sorted by URL. Each shard is streamed into files with one gzip member per
record, rolling over at a compressed size limit. Each file is written under a temporary name and then renamed to
include its checksum, so task retries and speculative attempts are safe. The archive is committed by creating
`MANIFEST`, which points to the table of its files; readers ignore unlisted files.
"""

import base64
import hashlib
import io
import math
import re
import uuid
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import count, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    isnull,
    length,
    lit,
    lpad,
    pmod,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from blotter.llm.batches import text_slices
from blotter.llm.corpus import nulls_last, scan, utf8
from blotter.llm.frames import materialize
from blotter.operators.skew import salted_join
from blotter.runtime import (
    estimate_size_bytes,
    resolve_output_dir,
    get_compute_partition_count,
)
from blotter.sources.files import Files
from blotter.sources.listing import resolve_filesystem

MANIFEST = "MANIFEST"
# File size is compressed and shard size is uncompressed. At about 2x compression, one shard fills several files.
FILE_BYTES = 256 << 20
SHARD_BYTES = 2 << 30
MIN_SHARD_BYTES = 16 << 20
# Every task holds all shard boundaries in memory. At the default shard size, this limit allows 256 TiB.
MAX_SHARDS = 1 << 17
SAMPLES_PER_SHARD = 16
BATCH_BYTES = 4 << 20
COMPRESSION_LEVEL = 4
GZIP_FRAMING = 31
UNKNOWN_DATE = datetime(1970, 1, 1, tzinfo=UTC)
UNKNOWN_ADDRESS = "about:blank"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
RECORD_END = b"\r\n\r\n"

FILES = pa.schema(
    {
        "file": pa.string(),
        "n_bytes": pa.int64(),
        "n_records": pa.int64(),
        "sha256": pa.string(),
    }
)
RECORDS = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
        "file": pa.string(),
    }
)


def _format_digest(sha1: bytes) -> str:
    return "sha1:" + base64.b32encode(sha1).decode()


def _escape_url(url: str | None) -> str:
    """Percent-encode spaces and control characters, which are not allowed in a URI header."""
    return (
        re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url)
        if url
        else UNKNOWN_ADDRESS
    )


def _record_id(sort_key: bytes, duplicate_index: int = 0) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{sort_key.hex()} {duplicate_index}')}>"


def _serialize_record(
    page: dict, original: dict | None, duplicate_index: int, date: str
) -> bytes:
    """Serialize a page as a WARC record.

    `original` is the first of several pages sharing its payload; `duplicate_index` counts earlier identical rows.
    """
    is_revisit = original is not None and (
        duplicate_index > 0 or original["sort_key"] != page["sort_key"]
    )
    block = HTTP_HEADER % page["size"] + (b"" if is_revisit else page["text"])
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page["sort_key"], duplicate_index),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_url(page["url"]),
        "WARC-Payload-Digest": _format_digest(page["sha1"]),
        "WARC-Block-Digest": _format_digest(hashlib.sha1(block).digest()),
        "Page-ID": page["page_id"],
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original["sort_key"]),
            "WARC-Refers-To-Target-URI": _escape_url(original["url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return f"WARC/1.1\r\n{header}\r\n".encode() + block + RECORD_END


def _serialize_records(rows: Iterator[dict], date: str) -> Iterator[bytes]:
    """Serialize sorted rows as WARC records.

    A row with `original` set is not a page but a deduplication marker for the following pages with the same sort key.
    """
    for _, group in groupby(rows, itemgetter("sort_key")):
        original, duplicate_counter = None, count()
        for row in group:
            if row["original"]:
                original = row["original"]
            else:
                yield _serialize_record(row, original, next(duplicate_counter), date)


def _compress_records(
    records: Iterator[bytes], file_bytes: int
) -> Iterator[tuple[int, bytes]]:
    """Compress one shard's records, yielding (output file index, gzip member) pairs."""
    file_index = file_size = 0
    for record in records:
        member = zlib.compress(record, COMPRESSION_LEVEL, GZIP_FRAMING)
        if file_size and file_size + len(member) > file_bytes:
            file_index, file_size = file_index + 1, 0
        file_size += len(member)
        yield file_index, member


def _write_file(folder: str, stem: str, members: Iterator[bytes]) -> dict:
    fs, path = resolve_filesystem(folder)
    fs.create_dir(path)
    temp_path = f"{path}/_{stem}.{uuid.uuid4().hex}.draft"
    checksum = hashlib.sha256()
    n_records = 0
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=BATCH_BYTES
    ) as stream:
        for member in members:
            stream.write(member)
            checksum.update(member)
            n_records += 1
        n_bytes = stream.tell()
    name = f"{stem}-{checksum.hexdigest()[:16]}.warc.gz"
    fs.move(temp_path, f"{path}/{name}")
    return {
        "file": name,
        "n_bytes": n_bytes,
        "n_records": n_records,
        "sha256": checksum.hexdigest(),
    }


def _write_shards(
    folder: str, date: str, file_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (
        page
        for batch in text_slices(batches, BATCH_BYTES)
        for page in batch.to_pylist()
    )
    for shard, pages in groupby(rows, itemgetter("shard")):
        for file_index, members in groupby(
            _compress_records(_serialize_records(pages, date), file_bytes),
            itemgetter(0),
        ):
            entry = _write_file(
                folder, f"{shard:06}-{file_index:05}", map(itemgetter(1), members)
            )
            yield pa.RecordBatch.from_pylist([entry], FILES)


def _shard_boundaries(entries: DataFrame, shard_bytes: int) -> list[bytes]:
    """Return the sort keys that split the pages into shards of about `shard_bytes`.

    Spark's range partitioner resamples on every run, so this uses a deterministic hash sample weighted by size.
    """
    total_bytes = entries.agg(F.sum(col("size") + 1)).first()[0] or 1
    n_shards = math.ceil(total_bytes / shard_bytes)
    if n_shards > MAX_SHARDS:
        raise ValueError(
            f"{total_bytes} bytes make over {MAX_SHARDS} shards; raise shard_bytes or write several archives"
        )
    bytes_per_sample = math.ceil(total_bytes / (n_shards * SAMPLES_PER_SHARD))
    sampled = entries.where(
        pmod(xxhash64("sort_key"), lit(bytes_per_sample)) <= col("size")
    )
    sampled_keys = sorted(
        bytes(row.sort_key) for row in sampled.select("sort_key").distinct().collect()
    )
    return sampled_keys[SAMPLES_PER_SHARD::SAMPLES_PER_SHARD]


def write_warc(
    pages: DataFrame,
    folder: str,
    revisit_bytes: int = 0,
    captured_at: datetime = UNKNOWN_DATE,
    file_bytes: int = FILE_BYTES,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Write each (`page_id`, `url`, `html`) row as one WARC record in `folder`, and return the manifest.

    Payloads of at least `revisit_bytes` are deduplicated: the page with the smallest ID becomes a response record,
    and the others become revisit records with no payload. Duplicates are identified by digest and sorted in with the
    pages as marker rows, so payloads are shuffled only once, by URL. A file exceeds `file_bytes` only if a single
    record does. An interrupted write can be rerun; a committed archive raises `FileExistsError`. If `shard_bytes`
    would produce more than `MAX_SHARDS` shards, `ValueError` is raised before any file is written.

    Null HTML is treated as empty, and a null or empty URL becomes `about:blank`. Null IDs sort last, and ties are
    broken by URL. Among duplicate rows, the first is the response. Other columns are ignored, and empty input
    produces an archive with no files.
    """
    spark = pages.sparkSession
    folder = str(folder).rstrip("/")
    files = Files(spark, folder)
    if files.matching(MANIFEST):
        raise FileExistsError(f"{folder} already holds an archive")
    sha1 = F.sha1(utf8("html"))
    sort_key = concat_ws(
        " ", coalesce("url", lit("")), lpad(F.hex("page_id"), 16, "0"), sha1
    )
    keyed_pages = pages.select(
        "page_id",
        "url",
        utf8("html").alias("text"),
        length(utf8("html")).alias("size"),
        unhex(sha1).alias("sha1"),
        sort_key.cast("binary").alias("sort_key"),
    )
    entries = materialize(keyed_pages.drop("text"))
    originals = materialize(
        entries.where(col("size") >= revisit_bytes)
        .groupBy("sha1")
        .agg(
            F.min(nulls_last("page_id", "sort_key", "url")).alias("original"),
            F.count("*").alias("count"),
        )
        .where("count > 1")
    )
    duplicates = salted_join(entries, originals, ["sha1"], "sort_key", counts=originals)
    dedup_markers = materialize(duplicates.select("sort_key", "original"))
    boundaries = _shard_boundaries(entries, shard_bytes)

    @arrow_udf("int")
    def assign_shard(sort_keys: pa.Array) -> pa.Array:
        return pa.array(
            [bisect_right(boundaries, key) for key in sort_keys.to_pylist()], pa.int32()
        )

    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    manifest = (
        keyed_pages.unionByName(
            dedup_markers.withColumn("text", lit(b"")), allowMissingColumns=True
        )
        .withColumn("shard", assign_shard("sort_key"))
        .repartitionById(len(boundaries) + 1, "shard")
        .sortWithinPartitions("sort_key", isnull("original"))
        .mapInArrow(
            partial(_write_shards, files.uri, date, file_bytes),
            from_arrow_schema(FILES),
        )
    )
    manifest_dir = f"manifest-{uuid.uuid4().hex}"
    manifest.write.json(f"{folder}/{manifest_dir}")
    files.create(MANIFEST, manifest_dir)
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read a committed archive's manifest: `file, n_bytes, n_records, sha256`. File names sort in record order."""
    manifest_dir = Files(spark, str(folder)).read_last(MANIFEST)
    if manifest_dir is None:
        raise FileNotFoundError(f"{folder} holds no finished archive")
    return spark.read.json(f"{folder}/{manifest_dir}", from_arrow_schema(FILES))


def _read_fields(stream: io.BufferedIOBase) -> dict[str, str]:
    """Read header fields up to the next blank line."""
    fields = {}
    while line := stream.readline().rstrip(b"\r\n"):
        name, _, value = line.decode().partition(": ")
        fields[name] = value
    return fields


def _read_record(stream: io.BufferedIOBase) -> dict:
    """Read one record and verify its digests. The stream must be positioned just after the version line."""
    fields = _read_fields(stream)
    block = stream.read(int(fields["Content-Length"]))
    message = io.BytesIO(block)
    size = int(_read_fields(message)["Content-Length"])
    payload = message.read()
    is_response = fields["WARC-Type"] == "response"
    digest_inputs = {"WARC-Block-Digest": block} | (
        {"WARC-Payload-Digest": payload} if is_response else {}
    )
    digests_match = all(
        fields[name] == _format_digest(hashlib.sha1(content).digest())
        for name, content in digest_inputs.items()
    )
    if not digests_match or stream.read(len(RECORD_END)) != RECORD_END:
        raise ValueError(f"record {fields['WARC-Record-ID']} is damaged")
    page_id, refers_to = (
        int(fields[name]) if name in fields else None
        for name in ("Page-ID", "Refers-To-Page-ID")
    )
    return {
        "page_id": page_id,
        "url": fields["WARC-Target-URI"],
        "record_id": fields["WARC-Record-ID"],
        "record_type": fields["WARC-Type"],
        "refers_to": refers_to,
        "payload_bytes": size,
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
        "payload": payload if is_response else None,
    }


def _read_files(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, path = resolve_filesystem(folder)
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        records, n_bytes, n_records = [], 0, 0
        with io.BufferedReader(
            fs.open_input_stream(f"{path}/{entry['file']}", "gzip"), BATCH_BYTES
        ) as stream:
            while stream.readline():
                records.append(_read_record(stream) | {"file": entry["file"]})
                n_bytes += len(records[-1]["payload"] or b"") + len(
                    records[-1]["record_id"]
                )
                n_records += 1
                if n_bytes >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(records, RECORDS)
                    records, n_bytes = [], 0
        if n_records != entry["n_records"]:
            raise ValueError(
                f"{entry['file']} has {n_records} of its {entry['n_records']} records"
            )
        yield pa.RecordBatch.from_pylist(records, RECORDS)


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read an archive written by `write_warc`, streaming it file by file. Revisit records have a null `payload`.

    A missing file, a missing record or a digest mismatch fails the read.
    """
    entries = read_manifest(spark, folder).repartition(
        get_compute_partition_count(spark), "file"
    )
    return entries.mapInArrow(
        partial(_read_files, Files(spark, str(folder)).uri), from_arrow_schema(RECORDS)
    )


def choose_archive_sizes(pages: DataFrame) -> dict[str, int]:
    """Return `file_bytes` and `shard_bytes`, scaling both defaults down for small crawls to maintain parallelism."""
    shard_bytes = min(
        max(
            estimate_size_bytes(pages)
            // get_compute_partition_count(pages.sparkSession),
            MIN_SHARD_BYTES,
        ),
        SHARD_BYTES,
    )
    return {
        "file_bytes": shard_bytes * FILE_BYTES // SHARD_BYTES,
        "shard_bytes": shard_bytes,
    }


def run_archive_pages(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Archive all pages, then read the archive back and return each record's metadata."""
    pages = scan(spark, folder, "pages")
    output = resolve_output_dir(spark, output)
    write_warc(pages, output, **choose_archive_sizes(pages))
    return read_warc(spark, output).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
