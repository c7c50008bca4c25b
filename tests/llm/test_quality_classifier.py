"""Test the quality classifier's held-out accuracy and its solver's convergence to the optimum."""

import zlib

import numpy as np
import pytest

from tests.llm.corpus import (
    make_documents_df,
    make_df,
    make_low_quality_text,
    prose,
    with_conflicting_columns,
)
from tillsight.llm import jobs
from tillsight.llm.quality_classifier import (
    TrainingConfig,
    dual_coordinate_descent,
    fit_quality_model,
    ngrams_of,
    score_quality,
    filter_by_quality,
)

TEXTS = [(n, prose(n) if n % 4 else make_low_quality_text(n)) for n in range(160)]
LABELS = [(n, int(n % 4 > 0)) for n in range(120)]


def fit(spark, rows, labels, **config_kwargs):
    labels = with_conflicting_columns(
        make_df(spark, labels, "doc_id long, quality int")
    )
    return fit_quality_model(
        make_documents_df(spark, rows), labels, TrainingConfig(**config_kwargs)
    )


@pytest.fixture(scope="module")
def model(spark):
    edge_case_rows = [
        (500, None),
        (501, ""),
        (None, make_low_quality_text(1)),
        (502, make_low_quality_text(2)),
        (503, make_low_quality_text(3)),
        TEXTS[1],
    ]
    edge_case_labels = [
        (500, 0),
        (501, 0),
        (None, 1),
        (502, None),
        (503, 1),
        (503, 0),
        (9999, 1),
        (1, 1),
    ]
    return fit(spark, TEXTS + edge_case_rows, LABELS + edge_case_labels)


def test_classifies_unseen_documents(spark, model):
    docs = make_documents_df(spark, TEXTS[120:])
    filtered_df = filter_by_quality(docs, model)
    assert filtered_df.dtypes == docs.dtypes
    assert sorted(row.doc_id for row in filtered_df.collect()) == [
        n for n in range(120, 160) if n % 4
    ]


def test_scores_edge_case_rows(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (None, make_low_quality_text(200)),
        (3, prose(201, 60_000)),
        (4, "x"),
        (4, "x"),
    ]
    scores = score_quality(make_documents_df(spark, rows), model).collect()
    score_by_id = {row.doc_id: row.score for row in scores}
    assert len(scores) == 6 and len(set(scores)) == 5
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in scores
    )
    assert score_by_id[1] == score_by_id[2] and score_by_id[None] < 0.5 < score_by_id[3]


def test_last_word_can_determine_prediction(spark):
    rows = [
        (n, f"{prose(n)} {'approved' if n % 2 else 'withdrawn'}") for n in range(300)
    ]
    suffix_model = fit(spark, rows, [(n, n % 2) for n in range(250)])
    assert all(
        (suffix_model.score(text.encode()) >= 0.5) == n % 2 for n, text in rows[250:]
    )


def test_ratios_use_all_examples_regardless_of_max_fit_rows(spark):
    full_model = fit(spark, TEXTS, LABELS)
    capped_model = fit(spark, TEXTS, LABELS, max_fit_rows=10)
    assert np.array_equal(full_model.ratios, capped_model.ratios)
    assert np.count_nonzero(capped_model.weights) < np.count_nonzero(full_model.weights)
    assert (full_model.ratios[ngrams_of(20, b"THE!!")] < 0).all()


def test_single_class_or_empty_training_set(spark):
    assert fit(spark, TEXTS, [(n, 0) for n in range(9)]).score(b"any text") < 0.5
    untrained = fit(spark, [], [])
    assert untrained.score(b"any text") == 0.5
    assert score_quality(make_documents_df(spark, []), untrained).isEmpty()


def test_solver_minimizes_regularized_hinge_loss():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(80, 3))
    labels = np.where(features @ [1, -2, 0] + 0.5 + rng.normal(size=80) > 0, 1, -1)
    config = TrainingConfig(cost=0.5, max_epochs=5000, tolerance=1e-8)
    weights, bias = dual_coordinate_descent(
        [np.arange(3)] * 80, list(features), labels, 3, config
    )

    def loss(params):
        hinge_losses = np.maximum(0, 1 - labels * (features @ params[:3] + params[3]))
        return params @ params / 2 + config.cost * hinge_losses.sum()

    solution = np.append(weights, bias)
    assert all(
        loss(solution) <= loss(solution + noise)
        for noise in rng.normal(0, 0.01, (500, 4))
    )


def test_held_out_accuracy_on_sample_corpus(spark, medium_dir):
    scores = jobs.quality_scores(spark, medium_dir).collect()
    labels = {
        row.doc_id: row.quality
        for row in jobs.read(spark, medium_dir, "labels").collect()
    }
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in scores
    )
    held_out_rows = [row for row in scores if row.held_out and row.doc_id in labels]
    assert (
        np.mean([row.predicted == labels[row.doc_id] for row in held_out_rows]) >= 0.97
    )
