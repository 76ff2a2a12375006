"""Tests for applying saved models and scalers to new data, and for training on custom inputs and targets."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from tests import brute_force
from tests.awkward_tables import build_tables, write_tables
from tests.brute_force import rmse
from tests.comparison import read_output_table
from wearline.columns import CHANNEL_COLUMNS, CYCLE_KEYS, INPUT_COLUMNS
from wearline.models.families import load_model
from wearline.models.window_set import WindowShape
from wearline.operators.metrics import ALL_METRICS
from wearline.plans import experiments, preparation, reuse, scoring
from wearline.session import create_small_df
from wearline.sources import deliveries
from wearline.sources.tables import SCHEMAS, table_path

ENGINE_KEYS = ["dataset_id", "engine_id"]


@pytest.fixture(scope="module")
def reused(spark, small_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("reuse")
    return (
        output_dir,
        reuse.trained_model_reuse(spark, small_dir, str(output_dir)).toPandas(),
    )


def test_both_model_families_produce_scores_rankings_and_importances(
    spark, small_dir, reused
):
    output_dir, result = reused
    labels = brute_force.usable_windows(small_dir, "test")[0]
    train_mean = brute_force.usable_windows(small_dir, "train")[0].rul.mean()
    history = (
        read_output_table(spark, output_dir / "metrics_history")
        .toPandas()
        .set_index("model_name")
    )
    assert set(result.model_name) == {"linear", "tree_ensemble"} and history[
        list(ALL_METRICS)
    ].notna().all(axis=None)
    for name, predictions in result.sort_values([*ENGINE_KEYS, "last_cycle"]).groupby(
        "model_name"
    ):
        labeled = predictions.dropna(subset="y_true")
        assert labeled.y_true.tolist() == labels.rul.tolist() and len(
            predictions
        ) > len(labeled)
        assert history.rmse[name] == pytest.approx(
            rmse(labeled.y_true - labeled.y_pred)
        )
        assert history.rmse[name] < 0.75 * rmse(labeled.y_true - train_mean)
        latest = predictions.groupby(ENGINE_KEYS).tail(1)
        assert (
            latest.place.tolist()
            == latest.groupby("dataset_id").y_pred.rank(method="first").tolist()
        )
        assert predictions.place.count() == len(latest)
        assert read_output_table(
            spark, output_dir / name / "input_importance"
        ).count() == len(INPUT_COLUMNS)


def test_scoring_jobs_accept_saved_tree_ensemble(spark, tiny_dir, reused):
    model_path = str(reused[0] / "tree_ensemble" / "model")
    labels, windows = brute_force.usable_windows(tiny_dir, "test")
    expected = labels.assign(expected=load_model(spark, model_path).predict(windows))
    scored = expected.merge(
        scoring.batch_scoring(spark, tiny_dir, model_name=model_path).toPandas()
    )
    np.testing.assert_allclose(scored.y_pred, expected.expected)
    (evaluation,) = scoring.saved_model_evaluation(
        spark, tiny_dir, model_names=[model_path]
    ).collect()
    assert evaluation.rmse == pytest.approx(rmse(expected.rul - expected.expected))
    ranking = (
        scoring.current_rul_ranking(spark, tiny_dir, model_path)
        .toPandas()
        .sort_values("place")
    )
    assert len(ranking) >= labels.groupby(ENGINE_KEYS).ngroups
    assert ranking.groupby("dataset_id").y_pred.is_monotonic_increasing.all()


def test_custom_target_predicts_sensor_from_other_channels(spark, small_dir):
    result = experiments.custom_target_experiment(spark, small_dir).toPandas()
    messages = brute_force.load(small_dir, "telemetry").dropna(
        subset=["engine_id", "cycle_no"]
    )
    latest = (
        messages.sort_values([*ENGINE_KEYS, "cycle_no", "message_id"])
        .groupby([*ENGINE_KEYS, "cycle_no"])
        .tail(1)
    )
    latest = latest.assign(
        is_whole=latest[CHANNEL_COLUMNS].drop(columns="sensor11").notna().all(axis=1)
    )
    n_complete = latest.groupby(ENGINE_KEYS).is_whole.transform(
        lambda flags: flags.rolling(30).sum().shift()
    )
    expected = latest[n_complete == 30].dropna(subset="sensor11")[
        [*ENGINE_KEYS, "cycle_no", "sensor11"]
    ]
    assert (
        sorted(result[[*ENGINE_KEYS, "cycle_no", "y_true"]].values.tolist())
        == expected.values.tolist()
    )

    assignments = result[[*ENGINE_KEYS, "side"]].drop_duplicates()
    assert (assignments.side == "holdout").sum() == math.ceil(
        expected.groupby(ENGINE_KEYS).ngroups / 5
    )
    holdout = result[result.side == "holdout"]
    train_mean = result[result.side == "fit"].y_true.mean()
    assert (holdout.y_true - holdout.y_pred).abs().mean() < 0.85 * (
        holdout.y_true - train_mean
    ).abs().mean()


@pytest.mark.parametrize("family", ["linear", "conv_net"])
def test_trains_and_scores_with_custom_sensor_schema(spark, tmp_path, family):
    engines, cycles = np.divmod(np.arange(1000), 100)
    flow = np.sin(cycles / 9 + engines)
    pumps = {
        "dataset_id": 1,
        "engine_id": engines,
        "cycle_no": cycles,
        "flow (l/s)": flow,
        "fold": flow**2,
    }
    pd.DataFrame({**pumps, "it's.heat": 3 * np.roll(flow, 1)}).to_parquet(
        table_path(str(tmp_path), "pumps")
    )
    params = {"epochs": 5} if family == "conv_net" else {}
    result = experiments.custom_target_experiment(
        spark,
        str(tmp_path),
        str(tmp_path / "out"),
        "pumps",
        None,
        "it's.heat",
        None,
        4,
        family,
        params,
    ).toPandas()
    assert result.side.value_counts().to_dict() == {"fit": 8 * 96, "holdout": 2 * 96}
    assert rmse(result.y_true - result.y_pred) < 0.5 * result.y_true.std()
    expected_shape = WindowShape(4, ("cycle_no", "flow (l/s)", "fold"), "it's.heat")
    assert load_model(spark, str(tmp_path / "out/model")).shape == expected_shape


def test_saved_scaler_is_applied_without_refitting(
    spark, tiny_dir, awkward_dir, tmp_path
):
    scaler_stats = (
        preparation.scaler_fit(spark, awkward_dir, str(tmp_path), ["standard"])
        .toPandas()
        .set_index("feature")
    )
    scaler_path, (center, scale) = (
        str(tmp_path / "scaler_standard"),
        scaler_stats.loc["cycle_no", ["center", "spread"]],
    )
    scaled_deliveries = reuse.delivery_scaling(
        spark, tiny_dir, scaler_path=scaler_path
    ).toPandas()
    np.testing.assert_allclose(
        [row[0] for row in scaled_deliveries.scaled_inputs],
        (scaled_deliveries.cycle_no - center) / scale,
    )
    scaled_fleet = preparation.scale_standard(spark, tiny_dir, scaler_path).toPandas()
    np.testing.assert_allclose(
        scaled_fleet.cycle_scaled, (scaled_fleet.cycle_no - center) / scale
    )
    windows_df = preparation.fleet_sequence_prep(
        spark, tiny_dir, scaler_path=scaler_path
    )
    assert windows_df.selectExpr("min(window_values[0])").first()[0] == pytest.approx(
        (1 - center) / scale
    )


def test_missing_or_unfitted_scaler_raises(spark, tiny_dir, tmp_path):
    with pytest.raises(FileNotFoundError):
        reuse.delivery_scaling(spark, tiny_dir, scaler_path=str(tmp_path / "absent"))
    data_dir = write_tables(
        tmp_path,
        {"readings": [r for r in build_tables()["readings"] if r["split"] == "test"]},
    )
    preparation.scaler_fit(spark, data_dir, str(tmp_path), ["minmax"])
    with pytest.raises(ValueError, match="not been fitted"):
        reuse.delivery_scaling(
            spark, tiny_dir, scaler_path=str(tmp_path / "scaler_minmax")
        )
    assert reuse.trained_model_reuse(spark, data_dir).collect() == []


def test_explanations_use_requested_window_and_report_skipped_requests(
    spark, tiny_dir, tmp_path
):
    labels, windows = brute_force.usable_windows(tiny_dir, "test")
    (dataset_id, _, engine_id, _, label), last_cycle = labels.iloc[7], int(
        windows[7, -1, 0]
    )
    request_rows = [
        (1, dataset_id, "TEST", engine_id, last_cycle),
        (2, dataset_id, "test", engine_id, 2),
        (3, dataset_id, "test ", engine_id, None),
        (4, None, "test", engine_id, None),
    ]
    requests_df = create_small_df(
        spark, request_rows, f"{SCHEMAS['engine_requests']}, last_cycle long"
    )
    reuse.requested_explanations(spark, tiny_dir, str(tmp_path), requests=requests_df)
    (analysis,) = read_output_table(spark, tmp_path / "analyses").collect()
    (prediction,) = brute_force.saved_prediction(tiny_dir, "net", windows[7:8])
    assert (analysis.last_cycle, analysis.y_true, analysis.residual) == pytest.approx(
        (last_cycle, label, label - prediction)
    )
    skip_reasons = {
        row.request_id: row.skip_reason
        for row in read_output_table(spark, tmp_path / "skipped_entries").collect()
    }
    assert skip_reasons == {2: "no_window", 3: "unknown_engine", 4: "incomplete_entry"}


def test_default_inputs_include_integer_measurements(spark, tmp_path):
    key_exprs = (
        "id message_id",
        "1L dataset_id",
        "id div 100 engine_id",
        "id % 100 cycle_no",
    )
    rpm_expr = "int(pmod(hash(id), 1000)) rpm"
    wear_expr = "double(pmod(hash(id - 1), 1000)) wear"
    spark.range(1000).selectExpr(
        *key_exprs, rpm_expr, wear_expr, "'a' depot"
    ).write.parquet(table_path(tmp_path, "pumps"))
    options = {
        "table": "pumps",
        "label": "wear",
        "window_length": 2,
        "family": "linear",
    }
    result = experiments.custom_target_experiment(
        spark, str(tmp_path), str(tmp_path / "out"), **options
    ).toPandas()
    assert load_model(spark, str(tmp_path / "out" / "model")).shape.inputs == (
        "cycle_no",
        "rpm",
    )
    np.testing.assert_allclose(result.y_pred, result.y_true, atol=1e-6)


def test_delivery_scoring_uses_latest_line_per_cycle(spark, tiny_dir):
    lines = deliveries.select_valid_lines(
        deliveries.parse_lines(deliveries.read_lines(spark, tiny_dir, None))
    ).toPandas()
    latest = lines.sort_values([*CYCLE_KEYS, "file_path", "line_no"]).drop_duplicates(
        CYCLE_KEYS, keep="last"
    )
    padded = np.vstack(
        [
            np.full((24, len(INPUT_COLUMNS)), np.nan),
            latest[INPUT_COLUMNS].to_numpy(float),
        ]
    )
    windows = np.stack([padded[start : start + 25] for start in range(len(latest))])
    has_window = latest.groupby(CYCLE_KEYS[:3]).cumcount() >= 24
    scored = reuse.delivery_scoring(spark, tiny_dir).toPandas().sort_values(CYCLE_KEYS)
    expected = np.where(
        has_window, brute_force.saved_prediction(tiny_dir, "net", windows), np.nan
    )
    assert scored.y_pred.notna().any()
    np.testing.assert_allclose(scored.y_pred, expected)
