"""Tests for executor caching of a streaming micro-batch while it is written."""

from blotter.sources.store import Store
from blotter.streaming.feeds import run_stream_import_daily_xml


def test_parsed_deliveries_are_cached_on_disk_and_unpersisted_after_commit(
    spark, table_set, monkeypatch
):
    get_storage_info = spark.sparkContext._jsc.sc().getRDDStorageInfo
    original_commit = Store.commit
    cache_sizes = {}
    existing_rdd_ids = {info.id() for info in get_storage_info()}

    def commit_spy(store, *writes, **options):
        cache_sizes.update(
            {
                info.id(): (info.memSize(), info.diskSize())
                for info in get_storage_info()
            }
        )
        original_commit(store, *writes, **options)

    monkeypatch.setattr(Store, "commit", commit_spy)
    assert not run_stream_import_daily_xml(spark, table_set("awkward").folder).isEmpty()
    (batch_rdd_id,) = cache_sizes.keys() - existing_rdd_ids
    memory_bytes, disk_bytes = cache_sizes[batch_rdd_id]
    assert memory_bytes == 0 and disk_bytes > 0
    assert batch_rdd_id not in {info.id() for info in get_storage_info()}
