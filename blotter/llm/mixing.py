"""Mix sources to target weights on a low-discrepancy schedule, using only built-in Spark functions.

Each source's documents are shuffled, repeated as needed to reach its target, and split into fixed-size blocks.
Slot t maps to the t-th point of the van der Corput sequence, and the cumulative weights assign that point to a
source; a source's n-th slot gets its n-th block. Any contiguous range of slots therefore matches each source's share
to within a few blocks. The first 2^k points form a permutation, so each source's total equals its target exactly.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    ceil,
    coalesce,
    col,
    concat,
    conv,
    explode,
    expr,
    greatest,
    least,
    lit,
    lpad,
    map_from_arrays,
    monotonically_increasing_id,
    regexp_count,
    reverse,
    sequence,
    shiftright,
    split,
    try_divide,
    try_element_at,
    xxhash64,
    zeroifnull,
)

from blotter.llm.corpus import digest, document_key, wrap_with_key, rewritten, scan
from blotter.llm.frames import first_n_per_key, materialize
from blotter.operators.groups import with_running_total
from blotter.runtime import (
    BROADCAST_LIMIT_BYTES,
    estimate_size_bytes,
    repartition_if_small,
)

WORD = r"[^\x20\x09-\x0D]+"
WORD_END = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"
WEIGHTS = (3, 1, 2)
BUDGET = 1.5
MAX_REPEATS = 2.0
BLOCK_WORDS = 2048
# Each source's documents and slots are ranked in 2 ** SLICE_BITS slices, so only slice totals go to a single task.
SLICE_BITS = 12

Weights = Sequence[float] | Mapping[str | None, float]


def _source_key() -> Column:
    """Return a non-null key that sorts sources by code point, with nulls last."""
    return coalesce(concat(lit("0"), col("source")), lit("1")).alias("source_key")


def _row_key() -> Column:
    return digest(concat(document_key(), _source_key().cast("binary"))).alias("row_key")


def _weight(weights: Weights) -> Column:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0:
        raise ValueError("give at least one weight, and no negative one")
    weight_array = lit([float(value) for value in values])
    if not isinstance(weights, Mapping):
        return weight_array[(col("rank") - 1) % len(values)]
    keys = lit(["1" if source is None else f"0{source}" for source in weights])
    return coalesce(
        try_element_at(map_from_arrays(keys, weight_array), "source_key"), lit(0.0)
    )


def source_targets(
    sizes: DataFrame, weights: Weights, budget: float, max_repeats: float
) -> DataFrame:
    """Compute each `source_key`'s `source_size` and its `target` share of `budget` times the total size.

    Targets are capped at `max_repeats` times the source size, and the excess is redistributed by weight
    (water-filling). Sources reach their caps in order of size per unit weight, so the final words per unit weight
    is the maximum that any source would get if only the preceding sources were capped.
    """
    sources = sizes.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    weighted = with_running_total(sources, ["source_key"], rank=lit(1)).withColumn(
        "weight", _weight(weights)
    )
    total_size, total_weight = (
        total or 0
        for total in weighted.agg(F.sum("source_size"), F.sum("weight")).first()
    )
    weight = col("weight")
    limit = col("source_size") * float(max_repeats)
    order = [try_divide(limit, weight).asc_nulls_last(), "source_key"]
    cumulative = with_running_total(weighted, order, limits=limit, weights=weight)
    words_left = budget * total_size - (col("limits") - limit)
    rate = (
        cumulative.filter(weight > 0)
        .agg(F.max(words_left / (total_weight - col("weights") + weight)))
        .first()[0]
    )
    return cumulative.select(
        "source_key",
        "source_size",
        least(limit, weight * (rate or 0.0)).alias("target"),
    )


def _with_targets(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Join each document to its source's target, using a salted join if `targets` is too large to broadcast.

    Without the salt, later steps would reuse the partitioning by source, so AQE would not split a skewed partition.
    """
    if estimate_size_bytes(targets) <= BROADCAST_LIMIT_BYTES:
        return sizes.join(broadcast(targets), "source_key")
    salted = sizes.withColumn("salt", shiftright(xxhash64("serial"), 64 - SLICE_BITS))
    salted_targets = materialize(
        salted.select("source_key", "salt").distinct().join(targets, "source_key")
    )
    return salted.join(salted_targets, ["source_key", "salt"]).drop("salt")


def _with_prefix_sum(
    df: DataFrame, keys: list[str], order: list[str], value: Column, name: str
) -> DataFrame:
    """Add the exclusive prefix sum of `value` per `keys`. The `slice` column must be non-decreasing in `order`."""

    def prefix_sum(
        partition_cols: list[str], order_cols: list[str], summand: Column
    ) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return zeroifnull(F.sum(summand).over(window))

    grain = [*keys, "slice"]
    totals = df.groupBy(*grain).agg(F.sum(value).alias("total"))
    offsets = totals.select(
        *grain, prefix_sum(keys, ["slice"], col("total")).alias("carried")
    )
    return (
        df.join(offsets, grain)
        .withColumn(name, col("carried") + prefix_sum(grain, order, value))
        .drop("carried")
    )


def source_schedule(targets: DataFrame, block_words: int) -> DataFrame:
    """Assign a `slot` to each (`source_key`, `block`). Slots whose point is past the last block stay empty."""
    quotas = targets.select(
        "source_key", ceil(F.round("target") / block_words).alias("quota")
    ).filter("quota > 0")
    ranges = with_running_total(quotas, ["source_key"], end=col("quota"))
    ranges = ranges.select(
        "source_key", (col("end") - col("quota")).alias("start"), "end"
    )
    n_blocks = ranges.agg(F.max("end")).first()[0] or 0
    bits = max(n_blocks - 1, 1).bit_length()
    low_bits = max(bits - SLICE_BITS, 0)
    bit_reversed = conv(reverse(lpad(F.bin("slot"), bits, "0")), 2, 10).cast("long")
    # Turn the range join into an equi-join by exploding each source's range into the coarse cells it overlaps.
    cells = sequence(
        shiftright("start", low_bits), shiftright(col("end") - 1, low_bits)
    )
    assigned_slots = (
        targets.sparkSession.range(1 << bits)
        .toDF("slot")
        .withColumn("point", bit_reversed)
        .withColumn("cell", shiftright("point", low_bits))
        .join(materialize(ranges.withColumn("cell", explode(cells))), "cell")
        .filter((col("start") <= col("point")) & (col("point") < col("end")))
        .select("source_key", "slot", shiftright("slot", low_bits).alias("slice"))
    )
    return _with_prefix_sum(
        assigned_slots, ["source_key"], ["slot"], lit(1), "block"
    ).drop("slice")


def _split_into_blocks(planned: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Shuffle each source's documents, take words up to its target, and split them at block boundaries."""
    epochs = sequence(lit(0), ceil(col("target") / col("source_size")).cast("int") - 1)
    shuffled = (
        planned.filter("size > 0 AND target > 0")
        .withColumn("epoch", explode(epochs))
        .withColumn("draw", xxhash64("row_key", "epoch", lit(seed)))
        .withColumn("slice", shiftright("draw", 64 - SLICE_BITS))
    )
    start = col("start")
    end = col("end")
    block_start = col("block") * block_words
    return (
        _with_prefix_sum(
            shuffled,
            ["source_key", "epoch"],
            ["draw", "row_key", "serial"],
            col("size"),
            "start",
        )
        .withColumn("start", start + col("epoch") * col("source_size"))
        .withColumn("end", least(start + col("size"), F.round("target").cast("long")))
        .filter(start < end)
        .withColumn(
            "block",
            explode(
                expr(f"sequence(start div {block_words}, (end - 1) div {block_words})")
            ),
        )
        .withColumns(
            {
                "offset": greatest(start - block_start, lit(0)),
                "first_word": greatest(block_start - start, lit(0)),
                "n_words": least(end, block_start + block_words)
                - greatest(start, block_start),
            }
        )
    )


class SourceMix:
    """A weighted mix of `docs` (`doc_id`, `text`, `source`) containing `budget` times their total word count.

    `weights` is either a mapping from source to weight, where unlisted sources get zero, or a sequence assigned
    round-robin to the sources in code point order. Each document is used at most ceil(`max_repeats`) times. The
    result is deterministic for the same rows and `seed`, regardless of partitioning.

    Words are split on ASCII whitespace. Null or blank texts have no words and are never sampled; long texts span
    several blocks. A null source is treated as a regular source and sorts last. Duplicate rows and rows with null or
    duplicate ids count as separate documents. Other columns are ignored, and empty input produces empty output.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: Weights = WEIGHTS,
        budget: float = BUDGET,
        max_repeats: float = MAX_REPEATS,
        block_words: int = BLOCK_WORDS,
        seed: int = 0,
    ):
        if budget < 0 or max_repeats <= 0 or block_words < 1:
            raise ValueError(
                "max_repeats and block_words must be positive, and budget must not be negative"
            )
        word_count = (
            zeroifnull(regexp_count("text", lit(WORD))).cast("long").alias("size")
        )
        texts = repartition_if_small(docs.select("doc_id", "text", "source"))
        row_id = monotonically_increasing_id().alias("serial")
        sizes = materialize(
            texts.select(
                "doc_id", "source", _source_key(), _row_key(), word_count, row_id
            )
        )
        targets = materialize(source_targets(sizes, weights, budget, max_repeats))
        self._docs = docs
        self._planned = _with_targets(sizes, targets)
        blocks = _split_into_blocks(self._planned, int(block_words), seed)
        self._pieces = blocks.join(
            source_schedule(targets, block_words), ["source_key", "block"]
        )

    def pieces(self) -> DataFrame:
        """Return the mix as segments: `n_words` of `doc_id` from `first_word`, placed at `offset` in block `slot`."""
        return self._pieces.select(
            "slot", "offset", "source", "doc_id", "epoch", "first_word", "n_words"
        )

    def usage(self) -> DataFrame:
        """Return each input row's `doc_id`, `size` and words `taken`, with its source's `source_size` and `target`."""
        words_taken = self._pieces.groupBy("serial").agg(
            F.sum("n_words").alias("taken")
        )
        joined = self._planned.join(words_taken, "serial", "left")
        return joined.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            zeroifnull("taken").alias("taken"),
        )

    def documents(self) -> DataFrame:
        """Return each input row once per `epoch` that uses it, with its first `slot` and the number of words `taken`.

        Text is truncated where its source reaches the target. The three new columns overwrite any of the same name.
        """
        epoch_usage = self._pieces.groupBy("serial", "row_key", "size", "epoch").agg(
            F.min("slot").alias("slot"), F.sum("n_words").alias("taken")
        )
        deduped = first_n_per_key(
            wrap_with_key(self._docs, _row_key()),
            "row_key",
            order=xxhash64(col("row").cast("string")),
        )
        truncated_text = array_join(
            F.slice(split("row.text", WORD_END), 1, col("taken").cast("int")), ""
        )
        sampled = deduped.join(materialize(epoch_usage), "row_key")
        sampled = sampled.withColumn(
            "row", rewritten(self._docs, col("taken") < col("size"), truncated_text)
        )
        for name in ("epoch", "slot", "taken"):
            sampled = sampled.withColumn("row", col("row").withField(name, col(name)))
        return sampled.select("row.*")


def run_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled per document with round-robin source weights 3, 1, 2 and a 150% corpus budget."""
    return SourceMix(scan(spark, data_dir, "documents")).usage()
