"""Measure how each source's term distribution diverges from other sources and from its language overall.

Each language has a count matrix with one row per source and one column per vocabulary term. The matrix is split into
*tiles* (a band of rows by a strip of columns), each stored as a k-squared tree. Traversing two tiles of the same
strip together computes that strip's contribution to the divergence for all pairs of their sources at once. Smoothing
assigns a probability to every zero cell, but zero cells are never stored or visited.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    inline,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from blotter.arguments import validate_positive
from blotter.functions.numbers import quotient, widen_count
from blotter.llm.batches import row_keys, run_starts, split_words, text_slices
from blotter.llm.corpus import scan, utf8
from blotter.llm.frames import top_k_rows, materialize
from blotter.llm.quadtree import Quadtree, encode, tree_height, pairwise_row_sums
from blotter.operators.skew import lookup
from blotter.runtime import repartition_if_small, get_compute_partition_count

MIN_DOCUMENTS = 3
TERMS_PER_SOURCE = 200
# Probabilities are fixed-point integers scaled by 1e9, so their squares and all divergences fit in 64 bits.
UNIT = 1_000_000_000
BAND_ROWS = 64
STRIP_CELLS = 1 << 17
TEXT_BYTES = 8 << 20

# Translation table that lowercases A-Z and maps non-letter ASCII bytes to 0.
_TERM_BYTES = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 0 for byte in range(256)
).lower()
_COUNT_SCHEMA = (
    "lang binary, term binary, rows array<int>, counts array<int>, documents array<int>"
)
_TILE_SCHEMA = "lang binary, strip long, band long, n_columns long, bits binary, values array<long>"
_SHARE_SCHEMA = "lang binary, source binary, item binary, value long"


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each language and term in a batch, yield the matrix `rows` containing it, with term and document counts."""
    for batch in text_slices(batches, TEXT_BYTES):
        terms, token_ids, offsets = split_words(batch["text"], _TERM_BYTES)
        lang = batch["lang"].dictionary_encode().indices.to_numpy()
        row = batch["row"].to_numpy()
        doc_order = np.argsort(row_keys([lang, row]))
        doc_ranks = np.argsort(doc_order).repeat(np.diff(offsets))
        postings, counts = np.unique(
            token_ids.astype(np.int64) << 32 | doc_ranks, return_counts=True
        )
        term_ids = postings >> 32
        doc_index = doc_order[postings & 0xFFFFFFFF]
        cell_starts = run_starts(term_ids, lang[doc_index], row[doc_index])
        term_ids = term_ids[cell_starts]
        doc_index = doc_index[cell_starts]
        starts = run_starts(term_ids, lang[doc_index])
        arrays = (
            row[doc_index],
            np.add.reduceat(counts, cell_starts),
            np.diff(cell_starts, append=len(postings)),
        )
        lists = (
            pa.ListArray.from_arrays(
                np.append(starts, len(cell_starts)), arr.astype(np.int32)
            )
            for arr in arrays
        )
        columns = [
            batch["lang"].take(doc_index[starts]),
            terms.take(term_ids[starts]).cast(pa.binary()),
            *lists,
        ]
        yield pa.record_batch(columns, ["lang", "term", "rows", "counts", "documents"])


def probability(count: Column, total: Column, n_terms: Column) -> Column:
    """Return a term's probability with add-one smoothing over `n_terms` terms, scaled by `UNIT` and at least 1."""
    return 1 + quotient(UNIT * (widen_count(count) + 1), widen_count(total) + n_terms)


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Return each term's contribution to the chi-squared divergence of `p` from `q`, rounded down."""
    return (p - q) ** 2 // q


def _build_tiles(band_rows: int, cells: pa.Table) -> pa.Table:
    """Build the tiles of one strip, clustering terms with the same sources so that zeros form large quadrants."""
    rows = cells["row"].to_numpy().astype(np.int64)
    values = cells["p"].to_numpy()
    term_ids = cells["term"].combine_chunks().dictionary_encode().indices.to_numpy()
    columns = np.argsort(
        np.lexsort((np.bincount(term_ids, rows), -np.bincount(term_ids)))
    )[term_ids]
    n_columns, (band, row) = int(term_ids.max()) + 1, np.divmod(rows, band_rows)
    order = np.argsort(band)
    n_bands = cells["n_bands"][0].as_py()
    indices_by_band = np.split(
        order, np.searchsorted(band[order], np.arange(1, n_bands))
    )
    height = tree_height(band_rows, n_columns)
    bits, leaves = zip(
        *(
            encode(row[idx], columns[idx], values[idx], height)
            for idx in indices_by_band
        )
    )
    key_columns = {
        name: pa.repeat(cells[name][0], n_bands) for name in ("lang", "strip")
    }
    shape_columns = {
        "band": np.arange(n_bands),
        "n_columns": np.full(n_bands, n_columns),
    }
    return pa.table(
        key_columns
        | shape_columns
        | {"bits": bits, "values": pa.array(leaves, pa.list_(pa.int64()))}
    )


def _compare_tiles(
    band_rows: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def load_tree(tile: pa.StructScalar, height: int) -> Quadtree:
        values, floors = (tile[name].values.to_numpy() for name in ("values", "floors"))
        return Quadtree(tile["bits"].as_py(), values, floors, height)

    for batch in batches:
        for lang, left, right in zip(batch["lang"], batch["one"], batch["other"]):
            height = tree_height(band_rows, n_columns := left["n_columns"].as_py())
            sums = pairwise_row_sums(
                load_tree(left, height), load_tree(right, height), n_columns, divergence
            )
            left_index, right_index = np.indices(sums.shape).reshape(2, -1)
            source_names = left["sources"].values.take(left_index), right[
                "sources"
            ].values.take(right_index)
            columns = [pa.repeat(lang, sums.size), *source_names, sums.ravel()]
            yield pa.record_batch(columns, ["lang", "source", "item", "value"]).filter(
                pc.not_equal(*source_names)
            )


class SourceAudit:
    """Term counts and divergence reports for each `lang` and `source` in `docs`.

    Terms are runs of ASCII letters and non-ASCII characters, with A-Z lowercased. A language's vocabulary contains the
    terms found in at least `min_documents` of its documents. Each vocabulary term gets a smoothed `probability` per
    source and for the language overall. `band_rows` sets the number of sources per tile and `strip_cells` the
    approximate number of nonzero cells per strip; neither affects the results. All arithmetic is exact.

    A null text, language or source is treated as an empty string. Long texts are not truncated, duplicate rows count
    as separate documents, and sources without terms are still compared. Other columns are ignored, and empty input
    produces empty output.
    """

    def __init__(
        self,
        docs: DataFrame,
        min_documents: int = MIN_DOCUMENTS,
        band_rows: int = BAND_ROWS,
        strip_cells: int = STRIP_CELLS,
    ):
        self._band_rows = validate_positive("band_rows", band_rows)
        self._strip_cells = validate_positive("strip_cells", strip_cells)
        texts = docs.select(
            *(utf8(name).alias(name) for name in ("lang", "source", "text"))
        )
        row_index = (
            row_number().over(
                Window.partitionBy("lang").orderBy(desc("count"), "source")
            )
            - 1
        )
        groups = materialize(
            texts.groupBy("lang", "source").count().withColumn("row", row_index)
        )
        indexed = lookup(
            repartition_if_small(texts),
            groups.drop("count"),
            ["lang", "source"],
            "text",
            counts=groups,
        )
        cells = materialize(
            self._kept_cells(
                indexed.drop("source"),
                validate_positive("min_documents", min_documents),
            )
        )
        self._groups = materialize(self._with_totals(groups, cells))
        n_terms = col("n_terms")
        cell_counts = self._groups.withColumnRenamed("n_cells", "count")
        self._cells = lookup(
            cells, self._groups, ["lang", "row"], "term", counts=cell_counts
        ).withColumns(
            {
                "p": probability(col("count"), col("total"), n_terms),
                "q": probability(col("lang_count"), col("lang_total"), n_terms),
            }
        )

    @staticmethod
    def _kept_cells(texts: DataFrame, min_documents: int) -> DataFrame:
        """Return the nonzero matrix cells for terms found in at least `min_documents` documents of their language.

        Counts are pre-aggregated, so even the most frequent term shuffles only one row per language and text batch.
        """
        term_window = Window.partitionBy("term", "lang")
        return (
            texts.mapInArrow(_count_terms, _COUNT_SCHEMA)
            .repartition(
                get_compute_partition_count(texts.sparkSession), "lang", "term"
            )
            .select("lang", "term", inline(arrays_zip("rows", "counts", "documents")))
            .groupBy("term", "lang", col("rows").alias("row"))
            .agg(F.sum("counts").alias("count"), F.sum("documents").alias("documents"))
            .withColumns(
                {
                    "lang_count": F.sum("count").over(term_window),
                    "documents": F.sum("documents").over(term_window),
                    "opens_column": col("row") == F.min("row").over(term_window),
                }
            )
            .filter(col("documents") >= min_documents)
            .drop("documents")
        )

    def _with_totals(self, groups: DataFrame, cells: DataFrame) -> DataFrame:
        agg_exprs = {
            "total": F.sum("count"),
            "n_cells": F.count("*"),
            "n_opened": count_if("opens_column"),
        }
        totals = cells.groupBy("lang", "row").agg(
            *(expr.alias(name) for name, expr in agg_exprs.items())
        )
        lang_window = Window.partitionBy("lang")
        return (
            groups.drop("count")
            .join(totals, ["lang", "row"], "left")
            .fillna(0, list(agg_exprs))
            .withColumns(
                {
                    "n_terms": F.sum("n_opened").over(lang_window),
                    "lang_total": F.sum("total").over(lang_window),
                    "n_bands": quotient(F.max("row").over(lang_window), self._band_rows)
                    + 1,
                    "n_strips": quotient(
                        F.sum("n_cells").over(lang_window), self._strip_cells
                    )
                    + 1,
                }
            )
        )

    def tiles(self) -> DataFrame:
        """Return one `tile` per `lang`, `strip` and `band`.

        A tile holds the encoded tree, its `sources` and their smoothed zero-count probabilities (`floors`).
        """
        band_rows = self._band_rows
        spark = self._cells.sparkSession

        def build_strip_tiles(cells: pa.Table) -> pa.Table:
            return _build_tiles(band_rows, cells)

        trees = (
            self._cells.withColumn("strip", pmod(xxhash64("term"), "n_strips"))
            .select("lang", "strip", "n_bands", "term", "row", "p")
            .repartition(get_compute_partition_count(spark), "lang", "strip")
            .groupBy("lang", "strip")
            .applyInArrow(build_strip_tiles, _TILE_SCHEMA)
        )
        floor = coalesce(
            probability(lit(0), col("total"), col("n_terms")), lit(1)
        ).alias("floor")
        members = sort_array(collect_list(struct("row", "source", floor)))
        bands = self._groups.groupBy(
            "lang", "n_terms", quotient(col("row"), band_rows).alias("band")
        )
        bands = materialize(
            bands.agg(
                members["source"].alias("sources"), members["floor"].alias("floors")
            )
        )
        empty_tree_columns = lit(0), lit(b""), array().cast("array<long>")
        empty_vocab_trees = bands.filter("n_terms = 0").select(
            "lang", lit(0), "band", *empty_tree_columns
        )
        tile = struct("n_columns", "bits", "values", "sources", "floors").alias("tile")
        tiles = lookup(
            materialize(trees.union(empty_vocab_trees)),
            bands,
            ["lang", "band"],
            "strip",
        )
        return tiles.select("lang", "strip", "band", tile)

    def pairs(self) -> DataFrame:
        """Return the divergence (`value`) of each `source` from every other source (`item`) in the same `lang`."""
        tiles = self.tiles()
        n_partitions = get_compute_partition_count(self._cells.sparkSession)
        left = tiles.withColumnRenamed("tile", "one")
        right = tiles.drop("band").withColumnRenamed("tile", "other")
        bands = materialize(
            self._groups.select(
                "lang", quotient(col("row"), self._band_rows).alias("band")
            ).distinct()
        )
        # Replicate a strip's tiles to every band so that the bands can be compared in parallel tasks.
        replicated = lookup(right, bands, ["lang"], "strip")
        join_keys = ["lang", "strip", "band"]
        return (
            left.repartition(n_partitions, *join_keys)
            .join(
                replicated.repartition(n_partitions, *join_keys).hint("merge"),
                join_keys,
            )
            .mapInArrow(partial(_compare_tiles, self._band_rows), _SHARE_SCHEMA)
            .groupBy("lang", "source", "item")
            .agg(F.sum("value").alias("value"))
        )

    def overused_terms(self) -> DataFrame:
        """Return the terms (`item`) that occur in a source with a higher probability than in its language overall.

        `value` is the term's contribution to the chi-squared divergence.
        """
        excess = col("p") - col("q")
        value = quotient(excess * excess, col("q")).alias("value")
        return self._cells.filter(excess > 0).select(
            "lang", "source", col("term").alias("item"), value
        )

    def report(self, terms_per_source: int = TERMS_PER_SOURCE) -> DataFrame:
        """Return all source pairs (part 'pair') and each source's top overrepresented terms (part 'term').

        The columns are `lang, source, part, item, value, rank`. Rows are ranked by descending value, with ties broken
        by item in UTF-8 order.
        """
        keys = ["lang", "source"]
        rank = row_number().over(
            Window.partitionBy(*keys).orderBy(desc("value"), "item")
        )
        pairs = self.pairs().withColumn("rank", rank)
        terms = top_k_rows(
            materialize(self.overused_terms()),
            terms_per_source,
            ["value"],
            "item",
            *keys,
        )
        combined = pairs.withColumn("part", lit("pair")).unionByName(
            terms.withColumn("part", lit("term"))
        )
        return combined.select(
            *(col(name).cast("string") for name in (*keys, "part", "item")),
            "value",
            "rank",
        )


def run_source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each source's divergence from the others in its language, and its 200 most overrepresented terms."""
    return SourceAudit(scan(spark, data_dir, "documents")).report()
