from __future__ import annotations

import numpy as np
import pytest

from tests import brute_force
from tests.comparison import read_output_table
from tests.conftest import configured
from tests.work import recorded_work
from wearline.columns import ENGINE_KEYS, INPUT_COLUMNS
from wearline.models.dense import DenseModel, read_saved_models
from wearline.models.permutation import permuted, compute_permutation_importance
from wearline.models.window_set import WindowSet, WindowShape
from wearline.operators.series import Series
from wearline.plans import explanation
from wearline.session import BROADCAST_BYTES
from wearline.sources.tables import read_fleet


def reference_permutation_rmse(
    data_dir: str, feature_idx: int, repeats: int = 20
) -> float:
    labels, windows = brute_force.usable_windows(data_dir, "test")
    rng = np.random.default_rng(feature_idx)
    shuffled = windows.copy()
    rmses = []
    for _ in range(repeats):
        shuffled[..., feature_idx] = rng.permuted(windows[..., feature_idx])
        rmses.append(
            brute_force.rmse(
                labels.rul - brute_force.saved_prediction(data_dir, "net", shuffled)
            )
        )
    return float(np.mean(rmses))


def seeded_permutation_rmse(
    data_dir: str, feature_idx: int, repeats: int = 10
) -> float:
    """Like `reference_permutation_rmse`, but with the same seeded permutations that the jobs use."""
    labels, windows = brute_force.usable_windows(data_dir, "test")
    sorted_values = np.sort(windows[..., feature_idx], axis=None)
    shuffled = windows.copy()
    rmses = []
    for repeat in range(repeats):
        shuffled[..., feature_idx].flat = sorted_values[
            permuted(np.arange(len(sorted_values)), len(sorted_values), [42, repeat])
        ]
        rmses.append(
            brute_force.rmse(
                labels.rul - brute_force.saved_prediction(data_dir, "net", shuffled)
            )
        )
    return float(np.mean(rmses))


@pytest.mark.parametrize("slot", [1, 6, 9])
def test_seeded_permutation_rmse_matches_random_shuffle(tiny_dir, slot):
    assert seeded_permutation_rmse(tiny_dir, slot, 1000) == pytest.approx(
        reference_permutation_rmse(tiny_dir, slot, 1000), rel=0.005
    )


@pytest.mark.parametrize("size", [1, 2, 17, 10_000])
def test_permutation_is_bijective(size):
    indices = permuted(np.arange(size), size, [1, 2])
    assert (
        sorted(indices)
        == permuted(indices, size, [1, 2], backwards=True).tolist()
        == list(range(size))
    )


@pytest.mark.parametrize(
    "broadcast_bytes", [1 << 25, 20_000, -1], ids=["held", "partly_held", "remote"]
)
def test_rank_lookup_matches_permuting_all_sorted_values(
    spark, tiny_dir, broadcast_bytes
):
    (net,) = read_saved_models(spark, tiny_dir, "net")
    with configured(spark, {BROADCAST_BYTES.key: broadcast_bytes}):
        test_windows = WindowSet.cut(read_fleet(spark, tiny_dir, "test"))
        actual = (
            compute_permutation_importance(
                test_windows, net, repeats=2, block_windows=37
            )
            .toPandas()
            .set_index("feature")
        )
    expected = [
        seeded_permutation_rmse(tiny_dir, feature_idx, repeats=2)
        for feature_idx in range(len(INPUT_COLUMNS))
    ]
    np.testing.assert_allclose(actual.permuted_rmse[INPUT_COLUMNS], expected)


def test_shuffle_bytes_stay_below_twice_input_size_with_500_blocks(
    spark, tiny_dir, tmp_path
):
    n_rows = 200 * 275
    key_exprs = (
        "1L dataset_id",
        "'test' split",
        "id div 275 engine_id",
        "id % 275 cycle_no",
    )
    channel_exprs = (
        f"round(randn({seed}), 2) {name}"
        for seed, name in enumerate([*INPUT_COLUMNS[1:], "rul"])
    )
    fleet = Series(
        spark.range(n_rows).selectExpr(*key_exprs, *channel_exprs),
        ENGINE_KEYS,
        "cycle_no",
    )
    windows, (net,) = WindowSet.cut(fleet).materialized(), read_saved_models(
        spark, tiny_dir, "net"
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}), recorded_work(
        spark, tmp_path
    ) as metrics:
        assert compute_permutation_importance(
            windows, net, block_windows=100
        ).count() == len(INPUT_COLUMNS)
    assert (
        windows.count() == 500 * 100
        and 0 < metrics.bytes_shuffled < 2 * n_rows * len(INPUT_COLUMNS) * 8
    )


def test_values_are_permuted_across_blocks(strained):
    # Each engine fills one block, and its sensor and label both equal its id.
    readings_df = strained.range(8 * 501).selectExpr(
        "1L dataset_id",
        "'test' split",
        "id div 501 engine_id",
        "id % 501 cycle_no",
        "double(id div 501) x",
        "x rul",
    )
    shape = WindowShape(1, ("x",))
    ones = np.ones(1)
    zeros = np.zeros(1)
    identity_model = DenseModel(
        "echo", "identity", zeros, ones, ones, zeros, ones, 0.0, shape
    )
    (row,) = compute_permutation_importance(
        WindowSet.cut(Series(readings_df, ENGINE_KEYS, "cycle_no"), shape),
        identity_model,
        block_windows=500,
    ).collect()
    assert row.baseline_rmse == 0 and row.permuted_rmse == pytest.approx(
        np.sqrt(2 * np.var(range(8))), rel=0.01
    )


def test_permutation_importance_matches_brute_force(spark, small_dir):
    result = (
        explanation.permutation_importance(spark, small_dir)
        .toPandas()
        .set_index("feature")
    )
    labels, windows = brute_force.usable_windows(small_dir, "test")
    baseline = brute_force.rmse(
        labels.rul - brute_force.saved_prediction(small_dir, "net", windows)
    )
    expected = [
        reference_permutation_rmse(small_dir, feature_idx)
        for feature_idx in range(len(INPUT_COLUMNS))
    ]
    np.testing.assert_allclose(result.baseline_rmse, baseline)
    np.testing.assert_allclose(result.permuted_rmse[INPUT_COLUMNS], expected, rtol=0.01)
    assert result.sort_values("place").importance.is_monotonic_decreasing


def test_shapley_values_match_permutation_sampling(spark, small_dir, tmp_path):
    result = explanation.shapley_values_sampled(
        spark, small_dir, str(tmp_path)
    ).toPandas()
    by_window = result.groupby(["dataset_id", "engine_id", "cycle_no"])
    assert by_window.size().tolist() == [len(INPUT_COLUMNS)] * 100
    np.testing.assert_allclose(
        by_window.shapley_value.sum(), by_window.y_pred.max() - result.base_value[0]
    )

    labels, windows = brute_force.usable_windows(small_dir, "test")
    key, attributions = next(iter(by_window))
    window = windows[
        (labels[["dataset_id", "engine_id", "cycle_no"]] == key).all(axis=1)
    ][0]
    rng = np.random.default_rng(0)
    background = windows.mean(axis=0)
    marginal_contributions = []
    for _ in range(3000):
        feature_ranks = rng.permutation(len(INPUT_COLUMNS))
        coalition_masks = (
            feature_ranks < np.arange(len(INPUT_COLUMNS) + 1)[:, None, None]
        )
        coalition_values = brute_force.saved_prediction(
            small_dir, "net", np.where(coalition_masks, window, background)
        )
        marginal_contributions.append(np.diff(coalition_values)[feature_ranks])
    assert (attributions.base_value.max(), attributions.y_pred.max()) == pytest.approx(
        (coalition_values[0], coalition_values[-1])
    )
    exact = attributions.set_index("feature").shapley_value[INPUT_COLUMNS]
    np.testing.assert_allclose(exact, np.mean(marginal_contributions, axis=0), atol=0.3)
    assert read_output_table(spark, tmp_path / "shapley_importance").count() == len(
        INPUT_COLUMNS
    )
