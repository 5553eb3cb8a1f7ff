"""Check that models fitted on labeled pairs generalize to held-out labels."""

import random
from statistics import fmean

import pytest

from textkin.operators import learning

SCHEMA = "similarity double, is_copy boolean"


def generate_noisy_labels(seed):
    """Generate scores labeled as duplicates at 0.37 and above, with 5% label noise."""
    rng = random.Random(seed)
    scores = [rng.random() for _ in range(4_000)]
    return [(score, (score >= 0.37) != (rng.random() < 0.05)) for score in scores]


def test_recovers_true_threshold_from_noisy_labels(spark):
    best = learning.find_best_threshold(
        spark.createDataFrame(generate_noisy_labels(1), SCHEMA)
    ).first()
    assert best.threshold_pct == 37
    assert best.false_copies + best.missed_copies < best.default_errors


def test_probabilities_are_accurate_on_held_out_labels(spark):
    model = learning.fit_copy_probability(
        spark.createDataFrame(generate_noisy_labels(1), SCHEMA)
    )
    held_out = spark.createDataFrame(generate_noisy_labels(2), SCHEMA)
    rows = learning.with_copy_probability(held_out, model).collect()
    brier_score = fmean((row.probability - row.is_copy) ** 2 for row in rows)
    assert brier_score == pytest.approx(0.05 * 0.95, abs=0.01)


@pytest.mark.parametrize(
    ("verdict", "expected"), [(None, None), (True, 1.0), (False, 0.0)]
)
def test_fitting_handles_zero_or_one_labeled_pair(spark, verdict, expected):
    scored = spark.createDataFrame([(0.6, verdict), (0.1, None), (None, True)], SCHEMA)
    rows = learning.with_copy_probability(
        scored, learning.fit_copy_probability(scored)
    ).collect()
    assert [row.probability for row in rows] == [expected, expected]
    assert learning.find_best_threshold(scored).count() == (verdict is not None)
