"""Test the positive-unlabelled (PU) classifier against a dense reference implementation and on held-out documents."""

import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from blotter.llm import toxicity
from blotter.llm.corpus import scan
from tests.helpers import assert_rows, make_df, rows
from tests.llm.texts import CONFLICTING_COLUMNS, documents, random_text

# Synthetic corpus: every fifth document contains a fake insult, and a third of those are labelled toxic.
CORPUS = [
    (doc_id, random_text(doc_id, 40) + f" grumbl{doc_id % 7} blorp" * (doc_id % 5 == 0))
    for doc_id in range(900)
]
CONFIRMED_TOXIC_IDS = [(doc_id,) for doc_id in range(0, 900, 15)]


@pytest.fixture(scope="module")
def model(spark):
    edge_case_rows = [(None, "no id"), (900, None), (901, ""), CORPUS[0], CORPUS[1]]
    confirmed_df = make_df(
        spark, "doc_id long", [*CONFIRMED_TOXIC_IDS, (0,), (None,), (-1,)]
    )
    return toxicity.train(
        documents(spark, CORPUS + edge_case_rows), confirmed_df, 0.2, sample_size=400
    )


def test_detects_unlabelled_toxic_documents(spark, model):
    expected = [(*doc, *CONFLICTING_COLUMNS) for doc in CORPUS if doc[0] % 5]
    assert_rows(toxicity.drop_toxic(documents(spark, CORPUS), model), expected)


def test_learns_rare_feature_among_thousands_of_stronger_features(spark):
    # Synthetic corpus: 20 documents share 5,000 fake insults, and 10 contain only a rarer one.
    insults = " ".join(f"grr{i}" for i in range(5000))
    toxic_texts = [
        *[insults] * 20,
        *(f"{random_text(seed, 40)} blorp blorp" for seed in range(10)),
    ]
    docs_df = documents(
        spark,
        enumerate([*toxic_texts, *(random_text(seed, 40) for seed in range(30, 300))]),
    )
    trained_model = toxicity.train(
        docs_df,
        make_df(spark, "doc_id long", [(doc_id,) for doc_id in range(0, 30, 2)]),
        0.1,
    )
    assert_rows(
        toxicity.drop_toxic(docs_df, trained_model).select("doc_id"),
        [(doc_id,) for doc_id in range(30, 300)],
    )


def test_edge_case_rows_are_scored_on_full_text(spark, model):
    filler = random_text(1, 100_000)
    docs = [
        (1, None),
        (2, ""),
        (None, filler),
        (3, filler + " GRUMBLING blorp" * 10),
        (4, "fine"),
        (4, "fine"),
    ]
    clean_df = toxicity.drop_toxic(documents(spark, docs), model).select("doc_id")
    assert_rows(clean_df, [(1,), (2,), (None,), (4,), (4,)])
    assert rows(toxicity.drop_toxic(documents(spark, []), model)) == []


@pytest.mark.parametrize("corpus", [[], CORPUS[1:15], CORPUS[:1]])
def test_score_equals_prior_for_empty_or_single_class_training_data(spark, corpus):
    trained_model = toxicity.train(
        documents(spark, corpus),
        make_df(spark, "doc_id long", CONFIRMED_TOXIC_IDS),
        0.2,
    )
    assert_rows(
        documents(spark, CORPUS[:2]).select(trained_model.score()), [(0.2,), (0.2,)]
    )


def test_drops_no_documents_with_insufficient_training_data(spark):
    docs_df = documents(spark, CORPUS[:10])
    assert (
        toxicity.drop_toxic(
            docs_df,
            toxicity.train(
                docs_df, make_df(spark, "doc_id long", CONFIRMED_TOXIC_IDS), 0.2
            ),
        ).count()
        == 10
    )


def test_gradient_reverses_when_clean_risk_is_negative():
    positive_weights = np.array([0.5, 0, 0, 0])
    unlabelled_weights = np.full(4, 0.25)
    baseline_gradient = toxicity.risk_gradient(
        np.zeros(4), positive_weights, unlabelled_weights
    )
    overfitted_gradient = toxicity.risk_gradient(
        np.array([3.0, -3, -3, -3]), positive_weights, unlabelled_weights
    )
    assert np.sign(baseline_gradient).tolist() == [-1, 1, 1, 1] and np.sign(
        overfitted_gradient
    ).tolist() == [1, -1, -1, -1]


def reference_risks(
    margins: np.ndarray, is_confirmed: np.ndarray, prior: float
) -> tuple[float, float]:
    """Return the toxic-class risk and estimated clean-class risk using the standard PU formulas."""
    clean_loss = 1 / (1 + np.exp(-margins))
    return (
        prior * (1 - clean_loss[is_confirmed]).mean(),
        clean_loss.mean() - prior * clean_loss[is_confirmed].mean(),
    )


def objective_gradient(
    features: np.ndarray, parameters: np.ndarray, is_confirmed: np.ndarray, prior: float
) -> np.ndarray:
    """Return the complex-step gradient of the total risk, or of the negated clean risk if the clean risk is negative."""
    is_overfitted = reference_risks(features @ parameters, is_confirmed, prior)[1] < 0
    perturbed_risks = (
        reference_risks(features @ parameters + 1e-20j * column, is_confirmed, prior)
        for column in features.T
    )
    return np.array(
        [
            (-clean_risk if is_overfitted else toxic_risk + clean_risk).imag / 1e-20
            for toxic_risk, clean_risk in perturbed_risks
        ]
    )


@pytest.mark.parametrize(("lead", "negative"), [(0, False), (8, True)])
def test_non_negative_risk_gradient_matches_numerical_gradient(lead, negative):
    is_confirmed, prior = np.arange(40) < 6, 0.4
    margins = np.random.default_rng(0).normal(size=40) + lead * (is_confirmed - 0.5)
    actual = toxicity.risk_gradient(
        margins, prior * is_confirmed / 6, np.full(40, 1 / 40)
    )
    assert (reference_risks(margins, is_confirmed, prior)[1] < 0) == negative
    assert np.allclose(
        actual,
        objective_gradient(np.eye(40), margins, is_confirmed, prior),
        rtol=1e-9,
        atol=0,
    )


def count_text_cues(text: str) -> tuple[Counter, int]:
    words = re.findall(rb"[0-9a-z\x80-\xff]+", text.encode().lower())
    return Counter(words + [word[:5] + b"*" for word in words]), len(words)


def is_significant_cue(n_total: int, n_confirmed: int, confirmed_rate: float) -> bool:
    classes = (
        (n_confirmed, confirmed_rate),
        (n_total - n_confirmed, 1 - confirmed_rate),
    )
    g_statistic = sum(
        2 * observed * math.log(observed / (n_total * expected_rate))
        for observed, expected_rate in classes
        if observed
    )
    return (
        n_confirmed > 1
        and n_confirmed * (1 - confirmed_rate)
        > 2 * confirmed_rate * (n_total - n_confirmed)
        and g_statistic >= 6.63
    )


def test_features_weights_and_scores_match_dense_reference(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "STEPS", 60)
    corpus = CORPUS[:300]
    prior = 0.3
    is_confirmed = np.arange(300) % 15 == 0
    term_counts, n_words = zip(*(count_text_cues(text) for _, text in corpus))
    doc_freq, confirmed_doc_freq = (
        Counter(term for counts in subset for term in counts)
        for subset in (term_counts, term_counts[::15])
    )
    vocabulary = sorted(
        term
        for term in doc_freq
        if is_significant_cue(
            doc_freq[term], confirmed_doc_freq[term], is_confirmed.mean()
        )
    )
    normalized_counts = (
        np.array([[counts[term] for term in vocabulary] for counts in term_counts])
        / (1 + np.array([n_words]).T / 100) ** 0.25
    )
    features = np.column_stack([normalized_counts.astype(np.float32), np.ones(300)])
    parameters = np.append(np.zeros(len(vocabulary)), math.log(prior / (1 - prior)))
    first_moment = 0
    second_moment = 0
    n_negative_steps = 0
    for step in range(1, 61):
        n_negative_steps += (
            reference_risks(features @ parameters, is_confirmed, prior)[1] < 0
        )
        gradient = objective_gradient(features, parameters, is_confirmed, prior)
        gradient[:-1] += toxicity.PENALTY * prior / is_confirmed.sum()
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.999 * second_moment + 0.001 * gradient**2
        parameters -= (
            toxicity.LEARNING_RATE
            * first_moment
            / (1 - 0.9**step)
            / np.sqrt(second_moment / (1 - 0.999**step))
        )
        parameters[:-1] = parameters[:-1].clip(0)

    trained_model = toxicity.train(
        documents(spark, corpus),
        make_df(spark, "doc_id long", CONFIRMED_TOXIC_IDS),
        prior,
    )
    assert trained_model.cues.to_pylist() == vocabulary and 0 < n_negative_steps < 60
    assert np.allclose(
        [*trained_model.weights, trained_model.bias], parameters, atol=1e-4
    )
    scores = dict(
        rows(documents(spark, corpus).select("doc_id", trained_model.score()))
    )
    assert np.allclose(
        [scores[doc_id] for doc_id in range(300)],
        1 / (1 + np.exp(-features @ parameters)),
        atol=1e-4,
    )


def test_exceeding_model_size_limit_halves_sample_instead_of_dropping_features(spark):
    training_dfs = documents(spark, CORPUS), make_df(
        spark, "doc_id long", CONFIRMED_TOXIC_IDS
    )
    half_sample_model = toxicity.train(*training_dfs, 0.2, sample_size=30)
    n_bytes = sum(
        len(term) + toxicity.BYTES_BESIDE_CUE
        for term in half_sample_model.cues.to_pylist()
    )
    size_limited_model = toxicity.train(*training_dfs, 0.2, model_bytes=n_bytes)
    assert size_limited_model.cues == half_sample_model.cues and np.array_equal(
        size_limited_model.weights, half_sample_model.weights
    )


def test_score_at_threshold_is_classified_as_toxic(spark, tmp_path):
    # The document labelled toxic is missing from the corpus, so every score equals the prior of 0.5.
    docs_df = documents(spark, [(1, "text")])
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    make_df(spark, "doc_id long, toxic int", [(1, 0), (2, 1)]).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert rows(toxicity.run_toxicity_scores(spark, str(tmp_path))) == [
        (1, False, 0.5, 1)
    ]
    assert toxicity.drop_toxic(
        docs_df, toxicity.train_on_labels(docs_df, scan(spark, tmp_path, "labels"))
    ).isEmpty()


def test_held_out_labels_do_not_leak_into_training(spark, table_set):
    docs_df, labels_df = (
        scan(spark, table_set("sf0.01").folder, table)
        for table in ("documents", "labels")
    )
    flipped_labels_df = labels_df.withColumn(
        "toxic", when(toxicity.held_out(), 1 - col("toxic")).otherwise(col("toxic"))
    )
    base_model = toxicity.train_on_labels(docs_df, labels_df)
    flipped_model = toxicity.train_on_labels(docs_df.repartition(3), flipped_labels_df)
    assert (
        base_model.cues == flipped_model.cues
        and np.array_equal(base_model.weights, flipped_model.weights)
        and base_model.bias == flipped_model.bias
    )


def test_held_out_accuracy(spark, table_set):
    corpus = table_set("sf0.1")
    labels = {label.doc_id: label.toxic for label in corpus.rows("labels")}
    scored_rows = rows(toxicity.run_toxicity_scores(spark, corpus.folder))
    assert len(scored_rows) == len(corpus.rows("documents"))
    for doc_id, held_out, score, predicted in scored_rows:
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= score <= 1 and predicted == (score >= 0.5)
    y_true, y_pred = np.array(
        [(labels[row[0]], row[3]) for row in scored_rows if row[1] and row[0] in labels]
    ).T
    assert y_pred[y_true == 1].mean() > 0.85 and y_pred[y_true == 0].mean() < 0.01
