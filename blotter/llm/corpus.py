"""Corpus table access, and content-based keys that identify rows when ids are null or duplicated."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    length,
    lit,
    sha2,
    struct,
    substring,
    unhex,
    when,
)


def scan(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a corpus table: `documents`, `labels`, `benchmark`, `pages` or `embeddings`."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def utf8(column: str = "text") -> Column:
    """Return a text column as UTF-8 bytes, treating null as empty."""
    return coalesce(col(column).cast("binary"), lit(b""))


def digest(content: Column | str) -> Column:
    """Return a 128-bit hash of `content` for use as a join key."""
    return unhex(substring(sha2(content, 256), 1, 32))


def text_key() -> Column:
    """Return a hash key shared by all documents with the same text."""
    return digest(utf8()).alias("text_key")


def document_key() -> Column:
    """Return a hash key shared by all rows with the same `doc_id` and text."""
    prefix = concat_ws("", col("doc_id").cast("string"), lit(":"))
    return digest(concat(prefix.cast("binary"), utf8())).alias("document_key")


def nulls_last(column: str, *tiebreakers: Column | str) -> Column:
    """Build a struct sort key that orders by `column`, with nulls last, and then by `tiebreakers`."""
    return struct(col(column).isNull().alias("missing"), column, *tiebreakers)


def wrap_with_key(df: DataFrame, key: Column) -> DataFrame:
    """Select `key` and nest the input columns in a `row` struct, so they cannot collide with internal columns."""
    return df.select(key, struct("*").alias("row"))


def rewritten(docs: DataFrame, is_changed: Column, text: Column) -> Column:
    """Return the `row` struct with `text` replaced where `is_changed`, also updating `n_chars` if `docs` has it."""
    row = col("row").withField("text", text)
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", length(text).cast(docs.schema["n_chars"].dataType)
        )
    return when(is_changed, row).otherwise(col("row"))
