"""Salted joins for skewed join keys.

Adaptive query execution (AQE) splits a skewed partition only when it is enabled and no downstream operator relies
on the join's partitioning. These joins salt their hot keys explicitly instead.
"""

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from blotter.runtime import (
    get_broadcast_threshold,
    estimate_size_bytes,
    get_compute_partition_count,
)

MIN_ROWS_PER_SALT = 512


def _hot_keys(counts: DataFrame, key_hash: Column) -> pa.Table:
    """Return the hash (`hot_key`) and salt bucket count (`n_salts`) of each key with too many rows for one task.

    With t tasks, the bucket size is the mean row count of the t largest keys. No other key can exceed that size,
    so there are fewer than t hot keys and fewer than 2t buckets, regardless of the total row count.
    """
    n_tasks = get_compute_partition_count(counts.sparkSession)
    row_count = col("count")
    candidates = counts.filter(row_count > MIN_ROWS_PER_SALT).select(
        key_hash, row_count
    )
    top_counts = dict(candidates.orderBy(row_count.desc()).limit(n_tasks).collect())
    bucket_size = max(sum(top_counts.values()) / n_tasks, MIN_ROWS_PER_SALT)
    salt_counts = {
        key: math.ceil(n_rows / bucket_size)
        for key, n_rows in top_counts.items()
        if n_rows > bucket_size
    }
    return pa.table(
        {"hot_key": list(salt_counts), "n_salts": list(salt_counts.values())}
    )


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: list[str],
    salt_by: Column | str,
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Shuffle-join `rows` to a `table` with few rows per key, salting hot keys. The result matches a plain join.

    Rows with a hot key, including null, are distributed across tasks by a hash of `salt_by`, so task retries are
    deterministic. The matching `table` rows are replicated for each salt. `counts` optionally supplies a precomputed
    row `count` per key; it only affects the salting and may omit infrequent keys.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"a {how} join cannot be salted, since it would keep the table's copies"
        )
    schema = rows.schema.toNullable()
    key_hash = xxhash64(*(col(key).try_cast(schema[key].dataType) for key in keys))
    hot_keys = _hot_keys(
        rows.groupBy(*keys).count() if counts is None else counts, key_hash
    )
    if not len(hot_keys):
        return rows.join(table.hint("merge"), keys, how)

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        salt_counts = broadcast(rows.sparkSession.createDataFrame(hot_keys))
        joined = df.join(salt_counts, key_hash == col("hot_key"), "left")
        return joined.withColumn("salt", salt).drop(*hot_keys.column_names)

    n_salts = coalesce("n_salts", lit(1))
    salted_rows = add_salt(rows, pmod(xxhash64(salt_by), n_salts))
    replicated_table = add_salt(table, explode(sequence(lit(0), n_salts - 1)))
    return salted_rows.join(replicated_table.hint("merge"), [*keys, "salt"], how).drop(
        "salt"
    )


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: list[str],
    salt_by: Column | str,
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join to a stored `table`, letting Spark broadcast it if within the session's threshold and salting otherwise."""
    if estimate_size_bytes(table) <= get_broadcast_threshold(rows.sparkSession):
        return rows.join(table, keys, how)
    return salted_join(rows, table, keys, salt_by, how, counts)
