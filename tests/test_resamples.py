from __future__ import annotations

from types import SimpleNamespace

import numpy as np
import pytest

from wearline.models.ensemble import Ensemble, bootstrap_counts_sql
from wearline.models.families import make_learner
from wearline.models.least_squares import resample_moments
from wearline.models.shapley import background_of
from wearline.models.validation import prepare_training_data
from wearline.sources.tables import read_fleet


@pytest.fixture(scope="module")
def prepared(spark, tiny_dir):
    return prepare_training_data(read_fleet(spark, tiny_dir, "train"))


def test_resample_moments_processes_each_window_once(spark, prepared):
    n_processed = spark.sparkContext.accumulator(0)
    resample_moments(
        prepared[0],
        bootstrap_counts_sql(range(5), 42),
        5,
        lambda features: n_processed.add(len(features)) or features[:, :3],
    )
    assert n_processed.value == prepared[0].count()


def test_members_fitted_from_shared_moments_match_explicit_resampling(prepared):
    learner = make_learner("wear_curve")
    values = background_of(prepared[0])
    from_moments, from_resamples = (
        Ensemble.fit(*prepared, base_learner, n_members=3)
        for base_learner in (learner, SimpleNamespace(fit=learner.fit))
    )
    for actual, expected in zip(
        from_moments.members, from_resamples.members, strict=True
    ):
        np.testing.assert_allclose(
            actual.predict(values), expected.predict(values), 1e-7, 1e-7
        )
    assert from_moments.relative_margin == from_resamples.relative_margin
