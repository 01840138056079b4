"""Test the quality classifier's held-out accuracy and the effect of site priors."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from blotter.llm import queries
from blotter.llm.corpus import read_corpus_table
from blotter.llm.quality import (
    QualityClassifier,
    score_quality,
    site_levels,
    compute_text_signals,
    with_site_prior,
)
from tests.llm.samples import (
    make_edge_case_documents,
    generate_text,
    read_sample_rows,
    table,
)

LABELS_SCHEMA = "doc_id long, quality int"


def test_predicts_held_out_labels(spark, medium_data):
    train_labels = read_corpus_table(spark, medium_data, "labels").filter(
        "doc_id % 2 = 0"
    )
    result = score_quality(
        read_corpus_table(spark, medium_data, "documents"), train_labels
    ).collect()
    predictions = {row.doc_id: row.kept for row in result}
    held_out = [
        row
        for row in read_sample_rows(medium_data, "labels", "doc_id", "quality")
        if row[0] % 2
    ]
    for label, min_recall in ((1, 0.98), (0, 0.9)):
        correct = [
            predictions[doc_id] == quality
            for doc_id, quality in held_out
            if quality == label
        ]
        assert sum(correct) >= min_recall * len(correct)


def test_classifier_is_fitted_on_all_rows_of_large_training_set(spark, monkeypatch):
    fitted_models = []
    original_fit = QualityClassifier.fit

    def spy_fit(*args) -> QualityClassifier:
        fitted_models.append(original_fit(*args))
        return fitted_models[-1]

    monkeypatch.setattr(QualityClassifier, "fit", spy_fit)
    rng = np.random.default_rng(0)
    lengths = rng.integers(1, 40, (60_000, 2))
    # Synthetic texts: more exclamation marks make a low-quality label more likely.
    texts = pa.array(
        [
            f"{'a' * n_letters} {i} {'!' * n_marks}"
            for i, (n_letters, n_marks) in enumerate(lengths)
        ]
    )
    quality = (rng.random(len(texts)) > lengths[:, 1] / 40).astype(np.int32)
    df = spark.createDataFrame(
        pa.table({"doc_id": np.arange(len(texts)), "text": texts, "quality": quality})
    )
    score_quality(
        df.selectExpr("doc_id", "text", "'web' AS source"), df.drop("text"), ["source"]
    )

    (classifier,), signals = fitted_models, compute_text_signals(texts).astype(
        np.float64
    )
    assert classifier.base_rate == (quality.sum() + 1) / (len(texts) + 2)
    assert classifier.knots == pytest.approx(
        np.quantile(signals, (0, 0.05, 0.25, 0.75, 0.95), axis=0)
    )
    assert classifier.spreads == pytest.approx(np.maximum(signals.std(axis=0), 0.01))
    # At the optimum, the sum of all residuals equals the gradient of the intercept's regularization penalty.
    residuals = quality - 1 / (1 + np.exp(-classifier.log_odds(signals)))
    assert residuals.sum() == pytest.approx(classifier.weights[0], abs=1e-6)


def test_every_sample_document_gets_a_probability(spark, small_data):
    result = queries.document_quality(spark, small_data).collect()
    assert sorted(row[:1] for row in result) == sorted(
        read_sample_rows(small_data, "documents", "doc_id")
    )
    assert all(
        0 <= row.quality_score <= 1 and row.kept == (row.quality_score >= 0.5)
        for row in result
    )


def test_site_priors_dominate_uninformative_text_and_shrink_for_sparse_sites(spark):
    sites = [
        ("good.test/a", 150, 0.95),
        ("good.test/ads", 60, 0.05),
        ("spam.test/a", 150, 0.05),
    ]
    sites += [
        ("fine.test/a", 99, 1),
        ("spam.test/new", 1, 0),
        ("lone.test/a", 1, 0),
        ("pair.test/a", 2, 0),
    ]
    rng = random.Random(0)
    pages = [
        (site, i, rng.random() < positive_rate)
        for site, n_documents, positive_rate in sites
        for i in range(n_documents)
    ]
    rows = [
        (doc_id, f"text {doc_id:05}", f"http://{site}/{i}")
        for doc_id, (site, i, _) in enumerate(pages)
    ]
    labels = table(
        spark,
        [(doc_id, int(label)) for doc_id, (_, i, label) in enumerate(pages) if i],
        LABELS_SCHEMA,
    )
    df = table(spark, rows, "doc_id long, text string, url string")
    result = score_quality(df, labels, site_levels(F.col("url"))).collect()

    unlabelled = {
        pages[row.doc_id][0]: row for row in result if pages[row.doc_id][1] == 0
    }
    assert [unlabelled[site].kept for site, *_ in sites[:5]] == [
        True,
        False,
        False,
        True,
        False,
    ]
    priors = [
        unlabelled[site].site_prior
        for site in ("spam.test/a", "pair.test/a", "lone.test/a")
    ]
    assert priors == sorted(priors)
    assert priors[2] == pytest.approx(
        sum(label for *_, label in pages) / len(pages), abs=0.02
    )


def test_site_priors_are_pooled_when_differences_are_sampling_noise(spark):
    rng = random.Random(2)
    df = table(
        spark,
        [(i % 200, float(rng.random() < 0.7)) for i in range(4000)],
        "site long, good double",
    )
    priors = [
        row.site_prior
        for row in with_site_prior(df.select("site", "good"), ["site"]).collect()
    ]
    assert max(priors) - min(priors) < 0.1


def test_keeps_all_edge_case_rows_when_no_label_is_valid(spark):
    rows = [(*row, None, "en") for row in make_edge_case_documents()] + [
        (1, generate_text(1, 9), "web", None)
    ]
    df = table(spark, rows, "doc_id long, text string, source string, lang string")
    result = score_quality(
        df, table(spark, [(1, None), (None, 0), (9003, 7), (404, 1)], LABELS_SCHEMA)
    ).collect()
    assert [(row.quality_score, row.kept) for row in result] == [(0.5, True)] * len(
        rows
    )
