"""Tests for exact and approximate ROC AUC against a pairwise reference implementation."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from groveworks.operators.roc import approx_roc_auc, roc_auc
from groveworks.sources.literal import create_literal_df
from tests.comparing import assert_rows_equal


@pytest.fixture(scope="module")
def runs():
    rng = random.Random(6)

    def generate_run(size, score_fn, positive_rate=0.3):
        labels = [int(rng.random() < positive_rate) for _ in range(size)]
        return [(label, score_fn(label)) for label in labels]

    return {
        "large": generate_run(12_000, lambda label: rng.gauss(label, 1)),
        "bunched": generate_run(3000, lambda label: 0.5 + rng.gauss(label, 1) * 1e-13),
        "tied": generate_run(3000, lambda label: float(round(rng.gauss(label, 1)))),
        "constant": generate_run(50, lambda label: 0.5),
        "rare": generate_run(
            3000, lambda label: rng.gauss(label, 1), positive_rate=0.002
        ),
        "one_class": generate_run(20, lambda label: rng.random(), positive_rate=1),
        **{
            f"tiny-{size}": generate_run(size, lambda label: rng.random())
            for size in range(1, 40)
        },
    }


@pytest.fixture(scope="module")
def scores(spark, runs):
    rows = [(name, *row) for name, run in runs.items() for row in run]
    return create_literal_df(
        spark, rows, "run string, label int, score double"
    ).checkpoint()


def compute_pairwise_auc(run):
    pos_scores, neg_scores = (
        [score for row_label, score in run if row_label == label] for label in (1, 0)
    )
    concordance = (np.sign(np.subtract.outer(pos_scores, neg_scores)) + 1) / 2
    return (
        len(pos_scores),
        len(neg_scores),
        float(concordance.mean()) if concordance.size else None,
    )


def test_exact_auc_matches_pairwise_reference(scores, runs):
    expected = [(name, *compute_pairwise_auc(run)) for name, run in runs.items()]
    assert_rows_equal(roc_auc(scores, ["run"]), expected)


def test_negated_scores_give_auc_complement(scores, runs):
    negated_df = scores.filter("run = 'tied'").withColumn("score", -F.col("score"))
    *counts, auc = compute_pairwise_auc(runs["tied"])
    assert_rows_equal(roc_auc(negated_df), [(*counts, 1 - auc)])


def test_approx_auc_is_within_max_error_for_every_run(scores, runs):
    estimates = approx_roc_auc(scores, ["run"], max_error=0.005).collect()
    assert len(estimates) == len(runs)
    for name, *estimate in estimates:
        assert estimate == pytest.approx(compute_pairwise_auc(runs[name]), abs=0.005)
