"""Tests for the quality classifier, which uses only trusted documents as labels. The corrupted texts are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from starsift.llm.pu_learning import TrainingConfig, fit_positive_unlabelled
from starsift.llm.quality_classifier import (
    QualityModel,
    classify_quality,
    extract_document_features,
    score_quality,
    train_quality_model,
)
from starsift.llm.tables import store
from starsift.llm.text_features import N_FEATURES, extract_style_features
from tests.llm.corpus import make_docs_df, generate_text
from tests.support.results import collect_rows


def make_two_cluster_data(spark, prior, n_rows, n_features):
    """Generate positives around +2 and negatives around -2 in the first two features, with 20% of positives trusted."""
    rng = np.random.default_rng(0)
    is_positive = rng.random(n_rows) < prior
    features = rng.normal(size=(n_rows, n_features))
    features[:, :2] += np.where(is_positive, 2, -2)[:, None]
    is_trusted = is_positive & (rng.random(n_rows) < 0.2)
    examples_df = spark.createDataFrame(
        pa.table({"features": list(features), "is_trusted": is_trusted})
    )
    return store(examples_df.repartition(2)), features, is_trusted, is_positive


@pytest.mark.parametrize("prior", [0.3, 0.8])
def test_recovers_prior_and_classes_without_negative_labels(spark, prior):
    examples_df, features, _, is_positive = make_two_cluster_data(
        spark, prior, 20_000, 3
    )
    model = fit_positive_unlabelled(examples_df, 3)
    assert 0.9 * prior < model.prior < prior
    assert ((features @ model.weights + model.bias > 0) == is_positive).mean() > 0.98


def test_model_minimizes_non_negative_pu_risk(spark):
    examples_df, features, is_trusted, _ = make_two_cluster_data(spark, 0.6, 300, 30)
    config = TrainingConfig(prior=0.4, min_gain=1e-8)
    model = fit_positive_unlabelled(examples_df, 30, config)

    def compute_risks(weights):
        logits = features @ weights[:-1] + weights[-1]
        negative_loss = np.log1p(np.exp(logits))
        penalty = config.ridge / is_trusted.sum() * weights @ weights / 2
        positive_risk = 0.4 * np.log1p(np.exp(-logits[is_trusted])).mean() + penalty
        return (
            positive_risk,
            negative_loss.mean() - 0.4 * negative_loss[is_trusted].mean(),
        )

    fitted_weights = np.array([*model.weights, model.bias])
    positive_risk, negative_risk = compute_risks(fitted_weights)
    assert abs(negative_risk) < 1e-5 and sum(compute_risks(3 * fitted_weights)) < 0
    perturbed_risks = map(
        compute_risks,
        fitted_weights + np.random.default_rng(1).normal(0, 0.01, (300, 31)),
    )
    assert (
        min(positive + max(negative, 0) for positive, negative in perturbed_risks)
        > positive_risk - 1e-6
    )


def test_style_features_are_batch_independent_and_use_full_text(odd_rows):
    texts = [row[1] or "" for row in odd_rows]
    batch_features = extract_style_features(pa.array(texts))
    assert (
        batch_features.shape == (len(texts), N_FEATURES)
        and 0 <= batch_features.min()
        and batch_features.max() <= 1
    )
    assert (
        batch_features
        == np.vstack([extract_style_features(pa.array([text])) for text in texts])
    ).all()
    assert (
        extract_style_features(pa.array([texts[-1] + " $"])) != batch_features[-1]
    ).any()


def test_corrupted_texts_score_low_alongside_edge_case_rows(session, odd_rows):
    good_rows = [(1000 + n, generate_text(n, 60 + n % 50)) for n in range(300)]
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", "$$ "),
        lambda text: text[:9] * 40,
    ]
    bad_rows = [
        (2000 + n, corruptions[n % 3](generate_text(-n, 80))) for n in range(90)
    ]
    trusted_df = make_docs_df(
        session, [*good_rows[::2], good_rows[0], (None, ""), (777, "")]
    )
    scored_rows = collect_rows(
        classify_quality(
            make_docs_df(session, odd_rows + good_rows + bad_rows), trusted_df
        )
    )
    scores = dict(scored_rows)
    assert len(scored_rows) == len(odd_rows + good_rows + bad_rows) and all(
        0 <= score <= 1 for _, score in scored_rows
    )
    assert (
        max(scores[n] for n, _ in bad_rows)
        < 0.3
        < min(scores[n] for n, _ in good_rows[1::2])
    )
    assert len({scores[40 + n] for n in range(9)}) == 1 and scores[60] == scores[61]


def test_saved_model_classifies_unseen_same_style_texts_by_vocabulary(spark, tmp_path):
    words = [
        word
        for word in dict.fromkeys(generate_text("words", 3000).split())
        if len(word) == 6
    ]
    common_words = words[:300]
    spam_words = words[300:340]

    def make_rows(ids, n_spam_words):
        samplers = {n: random.Random(n).sample for n in ids}
        return [
            (
                n,
                " ".join(
                    sample(common_words, 60 - n_spam_words)
                    + sample(spam_words, n_spam_words)
                ),
            )
            for n, sample in samplers.items()
        ]

    good_rows = make_rows(range(900), 0)
    bad_rows = make_rows(range(1000, 1300), 8)
    features_df = store(
        extract_document_features(make_docs_df(spark, good_rows + bad_rows))
    )
    train_quality_model(
        features_df, make_docs_df(spark, good_rows[::2]), max_vouching=300
    ).save(spark, f"{tmp_path}/model")
    unseen_df = extract_document_features(
        make_docs_df(
            spark, make_rows(range(2000, 2100), 0) + make_rows(range(3000, 3100), 8)
        )
    )
    scores = collect_rows(
        score_quality(unseen_df, QualityModel.load(spark, f"{tmp_path}/model"))
    )
    assert sum((score >= 0.3) == (n < 3000) for n, score in scores) >= 196


def test_handles_none_trusted_all_trusted_and_empty_input(spark):
    docs_df = make_docs_df(spark, [(1, "some text"), (2, None)])
    empty_df = make_docs_df(spark, [])
    assert dict(collect_rows(classify_quality(docs_df, empty_df))) == {1: 0.5, 2: 0.5}
    assert all(
        score > 0.5 for _, score in collect_rows(classify_quality(docs_df, docs_df))
    )
    assert classify_quality(empty_df, docs_df).collect() == []
