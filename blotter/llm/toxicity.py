"""Toxicity classifier trained with positive-unlabelled (PU) learning.

Moderators confirm some documents as toxic, but the rest of the corpus is unlabelled and cannot be assumed clean.
Given the class prior, the negative-class risk is estimated as the risk over all documents minus the positive class's
contribution. Keeping this estimate non-negative prevents overfitting to the confirmed examples (Kiryo, Niu,
du Plessis and Sugiyama, 2017).

The model is linear in the counts of *cues*: words and word stems that are overrepresented in confirmed documents.
Feature selection uses the full corpus; only the weights are fitted on a sample.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    col,
    crc32,
    isnotnull,
    length,
    lit,
    log,
    pmod,
    try_divide,
    xxhash64,
    zeroifnull,
)

from blotter.llm.batches import (
    vocabulary_indices,
    slices_by_size,
    split_words,
    text_slices,
)
from blotter.llm.corpus import scan, utf8
from blotter.llm.frames import materialize
from blotter.runtime import repartition_if_small

SAMPLE_SIZE = 50_000
# Size limit for the model, which is shipped to every task. Each cue needs its own bytes plus an offset and a weight.
MODEL_BYTES = 64 << 20
BYTES_BESIDE_CUE = 12
STEM_BYTES = 5
# Minimum likelihood-ratio statistic for a cue; 6.63 is the chi-squared critical value at the 1% level.
MIN_EVIDENCE = 6.63
# Minimum factor by which a cue must raise the odds that a document is confirmed.
MIN_LIFT = 2
N_FOLDS = 5
TOXIC_FROM = 0.5
TEXT_BYTES = 4 << 20
STEPS = 300
LEARNING_RATE = 0.15
PENALTY = 0.01
SAMPLE_SCHEMA = "draw long, confirmed boolean, cues array<int>, values array<float>"

logger = logging.getLogger(__name__)


def _encode_words_and_stems(
    texts: pa.Array,
) -> tuple[list[tuple[pa.Array, np.ndarray]], np.ndarray]:
    """Return (dictionary, indices) encodings of the words and their stems, plus the word count of each text."""
    terms, word_ids, offsets = split_words(texts)
    stems = pc.binary_replace_slice(
        terms, STEM_BYTES, 1 << 30, b"*"
    ).dictionary_encode()
    return [
        (terms, word_ids),
        (stems.dictionary, stems.indices.to_numpy()[word_ids]),
    ], np.diff(offsets)


def _count_cues(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield per-batch document frequencies for each word and stem, overall and among confirmed documents."""
    for batch in text_slices(batches, TEXT_BYTES):
        encodings, n_words = _encode_words_and_stems(batch["text"])
        rows, confirmed = np.repeat(np.arange(len(batch)), n_words), np.asarray(
            batch["confirmed"]
        )
        for cues, indices in encodings:
            row, cue, _ = _pair_counts(rows, indices)
            n_all, n_confirmed = (
                np.bincount(cue_ids, minlength=len(cues))
                for cue_ids in (cue, cue[confirmed[row]])
            )
            yield pa.record_batch(
                {
                    "cue": cues.cast(pa.binary()),
                    "n_all": n_all,
                    "n_confirmed": n_confirmed,
                }
            )


def _pair_counts(
    rows: np.ndarray, cues: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    pairs, counts = np.unique(rows << 32 | cues, return_counts=True)
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


def _select_cues(training_df: DataFrame, confirmed_rate: float) -> DataFrame:
    """Select all words and stems that are significantly overrepresented in confirmed documents.

    A cue must occur in at least two confirmed documents, so the result is bounded by their vocabulary, not the corpus's.
    """
    counts_df = training_df.mapInArrow(
        _count_cues, "cue binary, n_all long, n_confirmed long"
    )
    n_all = col("n_all")
    n_confirmed = col("n_confirmed")

    def deviance(observed: Column, share: float) -> Column:
        return zeroifnull(2 * observed * log(try_divide(observed, n_all * share)))

    min_confirmed_rate = (
        MIN_LIFT * confirmed_rate / (1 + (MIN_LIFT - 1) * confirmed_rate)
    )
    g_statistic = deviance(n_confirmed, confirmed_rate) + deviance(
        n_all - n_confirmed, 1 - confirmed_rate
    )
    cues_df = (
        counts_df.groupBy("cue")
        .agg(F.sum("n_all").alias("n_all"), F.sum("n_confirmed").alias("n_confirmed"))
        .filter(
            (n_confirmed > 1)
            & (n_confirmed > n_all * min_confirmed_rate)
            & (g_statistic >= MIN_EVIDENCE)
        )
    )
    return materialize(cues_df)


def _extract_features(
    cues: pa.Array, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a sparse (row, cue, value) count matrix, length-normalized to downweight chance matches in long texts."""
    encodings, n_words = _encode_words_and_stems(texts)
    cue_ids = np.stack(
        [
            vocabulary_indices(cues, dictionary)[indices]
            for dictionary, indices in encodings
        ]
    )
    encoding, word = np.nonzero(cue_ids >= 0)
    row, cue, count = _pair_counts(
        np.searchsorted(np.cumsum(n_words), word, "right"), cue_ids[encoding, word]
    )
    return row, cue, count / (1 + n_words[row] / 100) ** 0.25


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _logit(share: float) -> float:
    return float(np.log(max(share, 1e-9) / max(1 - share, 1e-9)))


@dataclass(frozen=True)
class ToxicityModel:
    """Linear classifier with one weight per cue and a bias term."""

    cues: pa.Array
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        row, cue, value = _extract_features(self.cues, texts)
        return _sigmoid(
            self.bias + np.bincount(row, value * self.weights[cue], len(texts))
        )

    def score(self, column: str = "text") -> Column:
        """Return a score in [0, 1]; higher means more likely toxic. Null and empty texts score as texts with no cues."""

        @arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            chunks = slices_by_size(pc.binary_length(texts).to_numpy(), TEXT_BYTES)
            return pa.array(
                np.concatenate([self.scores(texts[chunk]) for chunk in chunks])
            )

        return toxicity(utf8(column))


def risk_gradient(
    margins: np.ndarray, pos_weights: np.ndarray, unlabelled_weights: np.ndarray
) -> np.ndarray:
    """Return the gradient used to minimize the non-negative PU risk (sigmoid loss), with respect to each row's margin.

    `pos_weights` sums to the class prior over confirmed rows, and `unlabelled_weights` sums to 1 over all rows. A
    negative-class risk below zero indicates overfitting, so the update performs gradient ascent on that term instead.
    """
    scores = _sigmoid(margins)
    neg_weights = unlabelled_weights - pos_weights
    return (
        scores
        * (1 - scores)
        * (neg_weights - pos_weights if neg_weights @ scores >= 0 else -neg_weights)
    )


def _fit(
    sample: pa.Table, n_cues: int, prior: float, confirmed_rate: float
) -> tuple[np.ndarray, float]:
    """Fit the weights and bias with Adam. Weights are kept non-negative, and an L1 penalty zeroes out unneeded cues."""
    confirmed = sample["confirmed"].to_numpy()
    row = pc.list_parent_indices(sample["cues"]).to_numpy()
    cue, value = (
        pc.list_flatten(sample[name]).to_numpy() for name in ("cues", "values")
    )
    stratum_weights = 1 / np.bincount(confirmed)[confirmed.astype(int)]
    pos_weights = prior * confirmed * stratum_weights
    unlabelled_weights = (
        np.where(confirmed, confirmed_rate, 1 - confirmed_rate) * stratum_weights
    )
    penalty = PENALTY * prior / max(confirmed.sum(), 1)
    parameters = np.append(np.zeros(n_cues), _logit(prior))
    moment1 = np.zeros_like(parameters)
    moment2 = np.zeros_like(parameters)
    for step in range(1, STEPS + 1):
        margins = parameters[-1] + np.bincount(
            row, value * parameters[cue], len(sample)
        )
        margin_grads = risk_gradient(margins, pos_weights, unlabelled_weights)
        gradient = np.append(
            np.bincount(cue, value * margin_grads[row], n_cues) + penalty,
            margin_grads.sum(),
        )
        moment1 = 0.9 * moment1 + 0.1 * gradient
        moment2 = 0.999 * moment2 + 0.001 * gradient**2
        parameters -= (
            LEARNING_RATE
            * moment1
            / (1 - 0.9**step)
            / (np.sqrt(moment2 / (1 - 0.999**step)) + 1e-12)
        )
        parameters[:-1] = np.maximum(parameters[:-1], 0)
    return parameters[:-1], float(parameters[-1])


def _encode_features(
    cues: pa.Array, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, TEXT_BYTES):
        row, cue, value = _extract_features(cues, batch["text"])
        offsets = np.searchsorted(row, np.arange(len(batch) + 1))
        lists = [
            pa.ListArray.from_arrays(offsets, flat)
            for flat in (cue.astype(np.int32), value.astype(np.float32))
        ]
        yield pa.record_batch(
            [batch["draw"], batch["confirmed"], *lists],
            ["draw", "confirmed", "cues", "values"],
        )


def _training_sample(
    training_df: DataFrame,
    cues: pa.Array,
    stratum_sizes: dict[bool, int],
    sample_size: int,
) -> pa.Table:
    """Collect features for a stratified sample of confirmed and unlabelled rows, up to `sample_size` of each."""
    strata = []
    for confirmed, size in stratum_sizes.items():
        is_sampled = pmod("draw", lit(size)) < sample_size
        sampled_df = training_df.filter((col("confirmed") == confirmed) & is_sampled)
        features_df = sampled_df.mapInArrow(
            partial(_encode_features, cues), SAMPLE_SCHEMA
        )
        strata.append(features_df.orderBy("draw").limit(sample_size).toArrow())
    return pa.concat_tables(strata).combine_chunks()


def train(
    docs_df: DataFrame,
    confirmed: DataFrame,
    prior: float,
    sample_size: int = SAMPLE_SIZE,
    model_bytes: int = MODEL_BYTES,
) -> ToxicityModel:
    """Train on `docs_df`, using the `doc_id`s in `confirmed` as positives and `prior` as the toxic class prior.

    Up to `sample_size` confirmed ids are sampled by hash and broadcast to avoid shuffling the text. The weights are
    fitted on those rows and up to `sample_size` others. Every cue that passes the significance test gets a weight.
    The total size of the cues is checked before they are collected. If it exceeds `model_bytes`, training restarts
    with half as many positives to shrink the vocabulary, rather than dropping cues.

    Null texts are treated as empty, null ids are never confirmed, and duplicate rows are counted separately. Other
    columns are ignored. If there are fewer than two classes (e.g. empty input or no confirmed rows), the model
    predicts the prior for every text.
    """
    if not 0 <= prior <= 1:
        raise ValueError("prior must be a share between 0 and 1")
    matched_ids_df = (
        confirmed.select("doc_id").intersect(docs_df.select("doc_id")).dropna()
    )
    positives_df = materialize(
        matched_ids_df.orderBy(xxhash64("doc_id"))
        .limit(sample_size)
        .withColumn("confirmed", lit(True))
    )
    training_df = (
        repartition_if_small(docs_df.select("doc_id", "text"))
        .join(broadcast(positives_df), "doc_id", "left")
        .withColumns(
            {
                "text": utf8(),
                "confirmed": isnotnull("confirmed"),
                "draw": xxhash64("doc_id", "text"),
            }
        )
    )
    stratum_sizes = dict(sorted(training_df.groupBy("confirmed").count().collect()))
    if len(stratum_sizes) < 2 or prior in (0, 1):
        return ToxicityModel(pa.array([], pa.binary()), np.zeros(0), _logit(prior))
    confirmed_rate = stratum_sizes[True] / sum(stratum_sizes.values())
    cues_df = _select_cues(training_df, confirmed_rate).select("cue")
    n_bytes = cues_df.agg(F.sum(length("cue") + BYTES_BESIDE_CUE)).first()[0]
    if n_bytes and n_bytes > model_bytes:
        logger.warning(
            "the cues of %d examples take %d bytes; training on half as many",
            stratum_sizes[True],
            n_bytes,
        )
        return train(docs_df, confirmed, prior, stratum_sizes[True] // 2, model_bytes)
    cues = cues_df.toArrow()["cue"].combine_chunks().sort()
    sample = _training_sample(training_df, cues, stratum_sizes, sample_size)
    return ToxicityModel(cues, *_fit(sample, len(cues), prior, confirmed_rate))


def held_out() -> Column:
    """Return a predicate selecting a 20% holdout set by the CRC32 of `doc_id`. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % N_FOLDS).eqNullSafe(0)


def train_on_labels(docs_df: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train with the holdout set excluded. Labels supply the positives and the class prior, but no negatives."""
    train_labels_df = (
        labels.filter(~held_out())
        .groupBy("doc_id")
        .agg((F.max("toxic") > 0).alias("toxic"))
    )
    prior = train_labels_df.agg(avg(col("toxic").cast("double"))).first()[0] or 0.0
    return train(docs_df.filter(~held_out()), train_labels_df.filter("toxic"), prior)


def drop_toxic(
    docs_df: DataFrame, model: ToxicityModel, threshold: float = TOXIC_FROM
) -> DataFrame:
    """Filter `docs_df` to rows whose full text scores below `threshold`, preserving all columns."""
    return docs_df.filter(model.score() < threshold)


def run_toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity using a model trained without the 20% holdout set."""
    docs_df = scan(spark, folder, "documents")
    score = (
        train_on_labels(docs_df, scan(spark, folder, "labels")).score().alias("score")
    )
    scored_df = repartition_if_small(docs_df.select("doc_id", "text")).select(
        "doc_id", held_out().alias("held_out"), score
    )
    return scored_df.withColumn("predicted", (col("score") >= TOXIC_FROM).cast("int"))
