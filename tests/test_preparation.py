"""Tests for scalers, random splits and search space sampling."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.awkward_tables import build_tables, write_tables
from tests.comparison import assert_same_rows, read_output_table
from wearline.columns import CYCLE_KEYS, ENGINE_KEYS
from wearline.operators.scaling import SCALER_KINDS, Scaler
from wearline.plans import preparation, studies
from wearline.session import create_small_df
from wearline.sources.store import JobOutput


@pytest.fixture(scope="module")
def reordered_dir(tmp_path_factory) -> str:
    readings = build_tables()["readings"]
    return write_tables(
        tmp_path_factory.mktemp("reordered"), {"readings": readings[::-1] * 2}
    )


@pytest.mark.parametrize("kind", SCALER_KINDS)
def test_scaler_round_trips_through_save_and_inverse_transform(spark, tmp_path, kind):
    values = [(x, 0.1, None) for x in (1e-9, 2.5, None, 7e9)]
    df = create_small_df(spark, values, "wild double, constant double, dead double")
    scaler = Scaler(kind, tuple(df.columns)).fit(df)
    assert (scaler.counts, scaler.spreads[1:], scaler.centers[2]) == (
        (3, 4, 0),
        (1.0, None),
        None,
    )
    assert (
        Scaler.from_table(
            JobOutput(spark, str(tmp_path), "").save("s", scaler.to_table(spark))
        )
        == scaler
    )
    restored = scaler.inverse_transform(scaler.transform(df)).toPandas()
    np.testing.assert_allclose(restored, df.toPandas(), atol=1e-6)


def test_unknown_or_unfitted_scaler_raises(spark):
    with pytest.raises(ValueError, match="Unknown scaler"):
        Scaler("quantile")
    with pytest.raises(ValueError, match="not been fitted"):
        Scaler().to_table(spark)


def test_engine_holdout(strained, awkward_dir, reordered_dir, tmp_path):
    result_df = preparation.engine_holdout_split(strained, awkward_dir, str(tmp_path))
    assignments = (
        result_df.toPandas().set_index(["dataset_id", "engine_id"]).sort_index()
    )
    train = brute_force.current_fleet(awkward_dir).query("split == 'train'")
    assert (
        assignments.cycles.to_dict()
        == train.groupby(["dataset_id", "engine_id"]).size().to_dict()
    )
    assert (assignments.side == "holdout").sum() == math.ceil(len(assignments) / 5)
    assert_same_rows(
        preparation.engine_holdout_split(strained, reordered_dir), result_df
    )
    grouped_output = read_output_table(strained, tmp_path / "readings").groupBy(
        "dataset_id", "engine_id", "side"
    )
    assert_same_rows(
        grouped_output.agg(F.count("*").alias("cycles")).select(result_df.columns),
        result_df,
    )


def test_window_holdout(strained, awkward_dir, reordered_dir):
    result_df = preparation.window_holdout_split(strained, awkward_dir)
    assignments = result_df.toPandas().assign(split="train")
    train = brute_force.current_fleet(awkward_dir).query("split == 'train'")
    labeled = train[train.groupby(ENGINE_KEYS).cumcount() >= 25]
    assert (
        sorted(assignments[CYCLE_KEYS].values.tolist())
        == labeled[CYCLE_KEYS].values.tolist()
    )
    assert (assignments.side == "validation").sum() == pytest.approx(
        len(assignments) / 5, abs=len(assignments) ** 0.5
    )
    assert_same_rows(
        preparation.window_holdout_split(strained, reordered_dir), result_df
    )


def test_search_spaces_are_sampled_uniformly(spark, awkward_dir):
    result_df = studies.search_space_sampling(spark, awkward_dir, n_trials=500)
    assert_same_rows(
        studies.search_space_sampling(spark, awkward_dir, n_trials=500), result_df
    )
    samples = dict(
        iter(
            result_df.toPandas().sort_values(["study_id", "trial_no"]).groupby("param")
        )
    )
    assert set(samples) == {
        "learning_rate",
        "dropout_rate",
        "hidden_units",
        "batch_size",
    }
    assert {len(rows) for rows in samples.values()} == {4 * 500}

    learning_rates = (
        np.log10(samples["learning_rate"].drawn_number.to_numpy()) + 4
    ) / 2
    dropout_rates = samples["dropout_rate"].drawn_number.to_numpy() / 0.5
    for normalized in (learning_rates, dropout_rates):
        np.testing.assert_allclose(
            np.sort(normalized), np.linspace(0, 1, len(normalized)), atol=0.04
        )
    assert abs(np.corrcoef(learning_rates, dropout_rates)[0, 1]) < 0.08
    hidden_unit_freqs = (
        samples["hidden_units"].drawn_number.value_counts(normalize=True).to_dict()
    )
    assert hidden_unit_freqs == pytest.approx(
        dict.fromkeys([8, 9, 10, 11], 0.25), abs=0.04
    )
    batch_size_freqs = (
        samples["batch_size"]
        .drawn_choice.value_counts(normalize=True, dropna=False)
        .to_dict()
    )
    assert batch_size_freqs == pytest.approx({"16": 0.5, "32": 0.5}, abs=0.04)
    assert samples["batch_size"].drawn_number.isna().all()
