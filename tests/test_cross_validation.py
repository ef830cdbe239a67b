"""Test that forests differing only in depth share one fit and score the same as separate fits."""

import random
from statistics import fmean

import pytest

from fleetspark.models import selection
from fleetspark.models.training import Candidate, TrainingSet, cached_for_training
from fleetspark.schemas import FEATURES, INPUT_TABLES
from tests.support import time_at, create_df


def test_fits_only_deepest_forest_once_per_fold(spark, monkeypatch):
    rand, rows = random.Random(6).random, []
    for number in range(1500):
        values = [rand() for _ in FEATURES]
        failure = int(values[0] + values[1] + rand() > 1.7)
        observed_values = (value if rand() > 0.05 else None for value in values)
        rows.append((number, f"M{number % 50}", time_at(0), *observed_values, failure))
    candidates = [
        Candidate(settings={"numTrees": 6, "maxDepth": depth}) for depth in (3, 6)
    ]
    fitted_candidates = []
    original_fit = TrainingSet.fit

    def spy_fit(training_set, candidate):
        fitted_candidates.append(candidate)
        return original_fit(training_set, candidate)

    with cached_for_training(
        create_df(spark, INPUT_TABLES["failure_cases"], rows)
    ) as cases:
        splits = selection.split_by_machine(cases, 2)
        expected = [
            fmean(split.attempt(candidate).auc for split in splits)
            for candidate in candidates
        ]
        monkeypatch.setattr(TrainingSet, "fit", spy_fit)
        assert selection.cross_validate(cases, candidates, 2) == pytest.approx(
            expected, abs=1e-12
        )
    assert fitted_candidates == [candidates[1]] * 2
