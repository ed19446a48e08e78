"""A directory of Parquet tables that jobs update through atomic commits.

Spark writes each change to new subdirectories, called segments. A small manifest file is then
renamed into place; it lists the active segments and the committed batches. A job that fails before
committing leaves the tables unchanged, and a restarted job can tell which batches remain.

    _manifests/0000000002.json
    crime/write=w5f0c.../month_start=2012-01-01/part-00000.parquet
    rejected_entries/write=w91ab.../part-00000.parquet

Commits never delete files. Replaced segments are only removed from the manifest, so concurrent readers are unaffected.
"""

import json
import threading
import uuid
from collections.abc import Callable, Collection
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit
from pyspark.sql.types import StructType

from blotter.functions.dates import month_start
from blotter.operators.projections import with_parsed_date
from blotter.runtime import resolve_output_dir, run_concurrently
from blotter.schemas import FACT_COLUMNS, STORED_CRIME, Table
from blotter.sources.files import Files
from blotter.sources.layout import deal_by_date

INCIDENTS_TABLE = STORED_CRIME.name
ARCHIVE_TABLE = "archived_counts"
SEEN_ENTRIES_TABLE = "seen_entries"

# Partition column by table. Each write to these tables creates one segment per partition value.
_PARTITION_COLUMNS = {
    INCIDENTS_TABLE: "month_start",
    ARCHIVE_TABLE: "month_start",
    SEEN_ENTRIES_TABLE: "id_range",
}
_MANIFEST_GLOB = "_manifests/*.json"
_commit_lock = threading.Lock()


@dataclass(frozen=True)
class Batch:
    """Identifies a unit of work to apply exactly once. A stream uses one name with increasing batch numbers."""

    name: str
    number: int = 0


@dataclass(frozen=True)
class TableWrite:
    """Rows to append to a table, and any existing segments they replace."""

    table: str
    rows: DataFrame
    replaces: Collection[str] = ()


class Store:
    """The tables under `root`. Defaults to a new store in the cluster's shared directory."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = resolve_output_dir(spark, root)
        self._files = Files(spark, self.root)
        self._last_version = 0
        # The (table, segment) pairs that this instance has written, and those it has replaced.
        self._written: set[tuple[str, str]] = set()
        self._replaced: set[tuple[str, str]] = set()

    def exists(self) -> bool:
        return self._manifest()["version"] > 0

    def has(self, table: str) -> bool:
        return table in self._manifest()["tables"]

    def has_applied(self, batch: Batch | None) -> bool:
        return _is_applied(self._manifest(), batch)

    def segments(self, table: str) -> list[str]:
        return self._manifest()["tables"].get(table, {}).get("segments", [])

    def read(self, table: str, segments: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of the table, or of the given segments. Later commits do not affect the result."""
        return self.read_segmented(table, segments).drop("segment")

    def read_segmented(
        self, table: str, segments: Collection[str] | None = None
    ) -> DataFrame:
        """Like `read`, but include each row's segment name in a `segment` column."""
        entry = self._manifest()["tables"].get(table)
        if entry is None:
            raise LookupError(f"the store at {self.root} has no table {table}")
        segments = entry["segments"] if segments is None else segments
        return self._load(table, StructType.fromJson(entry["schema"]), segments)

    def read_or_empty(self, table: str, template_df: DataFrame) -> DataFrame:
        """Read the table, or return an empty DataFrame with the schema of `template_df` if it does not exist."""
        return self.read(table) if self.has(table) else template_df.limit(0)

    def scan(self, spark: SparkSession, table: Table) -> DataFrame:
        return self.read(table.name)

    def columns(self, spark: SparkSession, table: Table) -> list[str]:
        return self.read(table.name).columns

    def segments_holding(
        self, table: str, filter_rows: Callable[[DataFrame], DataFrame]
    ) -> list[str]:
        """Return the segments with rows matching `filter_rows`. An update only needs to rewrite these."""
        if not self.has(table):
            return []
        matching_segments = (
            filter_rows(self.read_segmented(table)).select("segment").distinct()
        )
        return sorted(row.segment for row in matching_segments.collect())

    def unused_paths(self) -> list[str]:
        """List old manifests and replaced or uncommitted segments. They are safe to delete while no job is running."""
        tables = self._manifest()["tables"]
        active = {
            f"{table}/{segment}"
            for table, entry in tables.items()
            for segment in entry["segments"]
        }
        written = [
            folder
            for folder in self._files.matching("*/write=*")
            if folder.split("/")[0] not in _PARTITION_COLUMNS
        ]
        for table, column in _PARTITION_COLUMNS.items():
            written += self._files.matching(f"{table}/write=*/{column}=*")
        unused = self._files.matching(_MANIFEST_GLOB)[:-1] + [
            folder for folder in written if folder not in active
        ]
        return [f"{self.root}/{name}" for name in unused]

    def discard_replaced(self, table: str) -> None:
        """Delete the segments of `table` that this instance both wrote and replaced. They must have no active readers."""
        for segment_key in [
            key for key in self._written & self._replaced if key[0] == table
        ]:
            self._files.remove("/".join(segment_key))
            self._written.remove(segment_key)

    def replacement(self, table: str, rows: DataFrame) -> TableWrite:
        """Build a write that overwrites the entire table with `rows`."""
        return TableWrite(table, rows, self.segments(table))

    def stream_checkpoint(self, name: str) -> str:
        """Return the checkpoint location for a stream writing to this store. Resetting the store changes the location."""
        return f"{self.root}/_streams/{self._manifest()['started_at']}/{name}"

    def commit(
        self,
        *writes: TableWrite,
        batch: Batch | None = None,
        start_over: bool = False,
        verify: Callable[..., None] | None = None,
    ) -> None:
        """Apply `writes` atomically, or do nothing if `batch` has already been applied.

        `start_over` resets the store so that it contains only these writes. `verify` receives each
        write's staged data before the commit and can abort it by raising an exception.
        """
        if self.has_applied(batch):
            return
        staged = run_concurrently(
            self.spark, [partial(self._stage, write) for write in writes]
        )
        self._written.update(
            (write.table, segment)
            for write, segments in zip(writes, staged)
            for segment in segments
        )
        if verify:
            verify(
                *(
                    self._load(write.table, write.rows.schema, segments)
                    for write, segments in zip(writes, staged)
                )
            )
        with _commit_lock:
            manifest = self._manifest()
            if _is_applied(manifest, batch):
                return
            manifest = _empty_manifest(manifest["version"]) if start_over else manifest
            for write, segments in zip(writes, staged):
                _add_write_to_manifest(manifest, write, segments)
            if batch:
                manifest["batches"][batch.name] = batch.number
            manifest["version"] += 1
            self._publish(manifest)
            self._replaced.update(
                (write.table, segment) for write in writes for segment in write.replaces
            )

    def _stage(self, write: TableWrite) -> list[str]:
        """Write rows to new segments and return their names. Readers cannot see them until they are committed."""
        name = f"write=w{uuid.uuid4().hex}"
        folder = f"{self.root}/{write.table}/{name}"
        if (column := _PARTITION_COLUMNS.get(write.table)) is None:
            write.rows.write.parquet(folder)
            return [name]
        write.rows.write.partitionBy(column).parquet(folder)
        segments = self._files.matching(f"{write.table}/{name}/{column}=*")
        return [segment.removeprefix(f"{write.table}/") for segment in segments]

    def _load(
        self, table: str, schema: StructType, segments: Collection[str]
    ) -> DataFrame:
        table_dir = f"{self.root}/{table}"
        write_dirs = sorted({segment.split("/")[0] for segment in segments})
        reader = self.spark.read.schema(
            StructType(list(schema)).add("write", "string")
        ).option("basePath", table_dir)
        partition_suffix = (
            [lit(f"/{column}="), col(column).cast("string")]
            if (column := _PARTITION_COLUMNS.get(table))
            else []
        )
        quoted_segments = ", ".join(f"'{segment}'" for segment in segments) or "NULL"
        # Listing whole write directories is faster than listing each month; the filter prunes the other partitions.
        return (
            reader.parquet(*(f"{table_dir}/{write_dir}" for write_dir in write_dirs))
            .withColumn("segment", concat(lit("write="), "write", *partition_suffix))
            .filter(f"segment IN ({quoted_segments})")
            .drop("write")
        )

    def _manifest(self) -> dict:
        """Load the latest manifest. After the initial directory listing, only probe for subsequent versions."""
        version = self._last_version
        while version and self._files.exists(_manifest_name(version + 1)):
            version += 1
        text = (
            version and self._files.read_last(_manifest_name(version))
        ) or self._files.read_last(_MANIFEST_GLOB)
        manifest = json.loads(text) if text else _empty_manifest(0)
        self._last_version = manifest["version"]
        return manifest

    def _publish(self, manifest: dict) -> None:
        self._files.create(_manifest_name(manifest["version"]), json.dumps(manifest))


def _manifest_name(version: int) -> str:
    return _MANIFEST_GLOB.replace("*", f"{version:010d}")


def _empty_manifest(version: int) -> dict:
    return {"version": version, "started_at": version, "tables": {}, "batches": {}}


def _is_applied(manifest: dict, batch: Batch | None) -> bool:
    return batch is not None and manifest["batches"].get(batch.name, -1) >= batch.number


def _add_write_to_manifest(
    manifest: dict, write: TableWrite, new_segments: list[str]
) -> None:
    active_segments = set(manifest["tables"].get(write.table, {}).get("segments", []))
    if not active_segments.issuperset(write.replaces):
        raise RuntimeError(
            f"another job rewrote the table {write.table} in the meantime; run this one again"
        )
    manifest["tables"][write.table] = {
        "schema": write.rows.schema.jsonValue(),
        "segments": sorted(
            active_segments.difference(write.replaces).union(new_segments)
        ),
    }


def build_incident_write(
    incidents: DataFrame,
    replaces: Collection[str] = (),
    deal: Callable[[DataFrame], DataFrame] = deal_by_date,
) -> TableWrite:
    """Build a write of dated incidents to the incident table. Missing lineage columns are filled with nulls."""
    incidents = with_parsed_date(incidents)
    columns = (
        (col(name) if name in FACT_COLUMNS or name in incidents.columns else lit(None))
        .cast(data_type)
        .alias(name)
        for name, data_type in STORED_CRIME.columns.items()
    )
    rows = incidents.select(*columns).withColumn("month_start", month_start("date"))
    return TableWrite(INCIDENTS_TABLE, deal(rows), replaces)


def append_fact(incidents: DataFrame, store: Store, batch: Batch | None = None) -> None:
    """Append incidents to the store without deduplicating, since identical rows are separate incidents."""
    if not store.has_applied(batch):
        store.commit(build_incident_write(incidents), batch=batch)


def upsert_rows(
    store: Store, table: str, updates: DataFrame, keys: list[str]
) -> DataFrame:
    """Return the stored table with `updates` upserted on `keys`, using null-safe equality."""
    if not store.has(table):
        return updates
    join_condition = [
        col(f"stored.{key}").eqNullSafe(col(f"changed.{key}")) for key in keys
    ]
    unchanged = (
        store.read(table)
        .alias("stored")
        .join(updates.alias("changed"), join_condition, "left_anti")
    )
    return unchanged.unionByName(updates)
