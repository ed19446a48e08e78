"""Collocation mining: find phrases whose parts rarely occur separately, such as names, idioms and boilerplate.

A phrase is scored by its minimum Dice coefficient over all split points. All counts come from `suffix_subtrees`. The
parts of a frequent phrase are also frequent, so scoring needs only the frequent phrase table and never the text.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    call_function,
    coalesce,
    col,
    explode,
    inline,
    lit,
    sequence,
    struct,
    when,
    zeroifnull,
)

from blotter.arguments import validate_positive
from blotter.functions.numbers import quotient, widen_count
from blotter.llm.corpus import scan, utf8
from blotter.llm.frames import top_k_rows, materialize
from blotter.llm.suffix_subtrees import MEMORY_BYTES, phrase_counts
from blotter.operators.skew import lookup, salted_join
from blotter.runtime import repartition_if_small

MAX_WORDS = 4
MIN_COUNT = 30
PER_LANGUAGE = 2000
# A phrase is dropped if a longer phrase containing it has at least this percentage of its count.
SUBSUMED_PERCENT = 80
# Maximum score, reached when a phrase's two parts only occur together.
FULL_SCORE = 1_000_000
UNDETERMINED = "und"


def _split_phrase(split_point: Column, side: Column) -> Column:
    """Split `phrase` after `split_point` words and return the left ('l') or right ('r') side."""
    signed_count = when(side == "l", split_point).otherwise(
        split_point - col("n_words")
    )
    return call_function(
        "substring_index", col("phrase").cast("string"), lit(" "), signed_count
    ).cast("binary")


def _split_counts(phrases: DataFrame) -> DataFrame:
    """Return the count `n_part` of each `side` of each split point (`cut`) of every multi-word phrase."""
    parts = (
        phrases.filter("n_words > 1")
        .withColumn("cut", explode(sequence(lit(1), col("n_words") - 1)))
        .withColumn("side", explode(lit(["l", "r"])))
        .withColumn("part", _split_phrase(col("cut"), col("side")))
        .select("lang", "phrase", col("count").alias("a"), "cut", "side", "part")
    )
    counts = phrases.select(
        "lang", col("phrase").alias("part"), col("count").alias("n_part")
    )
    return salted_join(parts, counts, ["lang", "part"], "phrase").drop("part")


def _extension_counts(phrases: DataFrame) -> DataFrame:
    """Return the count `n_longer` of every frequent one-word extension, at either end, of each phrase.

    Longer extensions can be skipped: each contains a one-word extension, so it cannot be more frequent.
    """
    subphrases = array(
        _split_phrase(col("n_words") - 1, lit("l")), _split_phrase(lit(1), lit("r"))
    )
    extensions = phrases.filter("n_words > 2")
    return extensions.select(
        "lang", explode(subphrases).alias("phrase"), col("count").alias("n_longer")
    )


def score_phrases(phrases: DataFrame, max_words: int = MAX_WORDS) -> DataFrame:
    """Return each multi-word phrase with its count `a`, lowest-scoring split (`score, cut, l, r`) and `n_longer`."""
    split_points = range(1, max_words)
    side_counts = (
        F.max(
            when((col("cut") == split_point) & (col("side") == side), col("n_part"))
        ).alias(f"{side}{split_point}")
        for split_point in split_points
        for side in "lr"
    )

    def score_split(split_point: int) -> Column:
        left = col(f"l{split_point}")
        right = col(f"r{split_point}")
        score = quotient(2 * FULL_SCORE * widen_count("a"), widen_count(left) + right)
        fields = (
            score.alias("score"),
            lit(split_point).alias("cut"),
            left.alias("l"),
            right.alias("r"),
        )
        return when(left.isNotNull(), struct(*fields))

    return (
        _split_counts(phrases)
        .unionByName(_extension_counts(phrases), allowMissingColumns=True)
        .groupBy("lang", "phrase")
        .agg(
            F.max("a").alias("a"),
            zeroifnull(F.max("n_longer")).alias("n_longer"),
            *side_counts,
        )
        .select(
            "lang",
            "phrase",
            "a",
            "n_longer",
            inline(array(array_min(array(*map(score_split, split_points))))),
        )
    )


def mine_collocations(
    docs: DataFrame,
    max_words: int = MAX_WORDS,
    min_count: int = MIN_COUNT,
    per_language: int = PER_LANGUAGE,
    subsumed_percent: int = SUBSUMED_PERCENT,
    memory_bytes: int = MEMORY_BYTES,
) -> DataFrame:
    """Return the top `per_language` phrases for each `lang` in `docs`: `lang, rank, phrase, a, l, r, n, score, cut`.

    Texts are lowercased (A-Z only), split into segments at `.,;:!?` and line breaks, and tokenized on spaces and
    tabs. A candidate has 2 to `max_words` words and occurs `a` >= `min_count` times within segments. Its first
    `cut` words occur `l` times and the rest `r` times, among the language's `n` words. `score` is the minimum of
    2,000,000 a / (l + r) over all split points, using exact floor division; ties go to the earliest split. A
    candidate is dropped if a longer one containing it has at least `subsumed_percent` percent of its count.
    Phrases are ranked by score, then count, then UTF-8 order.

    Null and empty texts have no words, long texts are not truncated, and a null `lang` becomes 'und'. Rows are not
    deduplicated. Ids and other columns are ignored, and empty input gives an empty result.
    """
    if max_words < 2:
        raise ValueError("a collocation has at least two words")
    validate_positive("per_language", per_language)
    lang = coalesce(col("lang").cast("string"), lit(UNDETERMINED)).cast("binary")
    texts = repartition_if_small(docs.select("lang", "text")).select(
        lang.alias("lang"), utf8().alias("text")
    )
    counts = phrase_counts(texts, max_words, min_count, memory_bytes)
    totals = materialize(
        counts.filter("n_words = 0").groupBy("lang").agg(F.sum("count").alias("n"))
    )
    scored = score_phrases(counts.filter("n_words > 0"), max_words)
    candidates = materialize(
        scored.filter(
            100 * widen_count("n_longer") < subsumed_percent * widen_count("a")
        )
    )
    top_phrases = top_k_rows(candidates, per_language, ["score", "a"], "phrase", "lang")
    return lookup(materialize(top_phrases), totals, ["lang"], "rank").select(
        col("lang").cast("string"),
        col("rank").cast("long"),
        col("phrase").cast("string"),
        *("a", "l", "r", "n", "score"),
        col("cut").cast("long"),
    )


def run_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Return each language's top 2,000 collocations of two to four words that occur at least 30 times."""
    return mine_collocations(scan(spark, folder, "documents"))
