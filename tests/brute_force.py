"""Single-machine reference implementations for testing logic that cannot be expressed in SQL."""

from __future__ import annotations

import math
from functools import cache

import numpy as np
import pandas as pd

from wearline.columns import CYCLE_KEYS, ENGINE_KEYS, INPUT_COLUMNS, WINDOW_LENGTH
from wearline.sources.tables import table_path


def load(data_dir: str, name: str) -> pd.DataFrame:
    """Load a table with nullable integer dtypes, converting missing or infinite doubles to NaN."""
    df = pd.read_parquet(table_path(data_dir, name), dtype_backend="numpy_nullable")
    float_columns = df.select_dtypes("Float64").columns
    df[float_columns] = (
        df[float_columns].astype(float).replace([np.inf, -np.inf], np.nan)
    )
    return df


@cache
def current_fleet(data_dir: str) -> pd.DataFrame:
    df = (
        load(data_dir, "readings")
        .dropna(subset=CYCLE_KEYS)
        .sort_values([*CYCLE_KEYS, "reading_id"])
    )
    key_dtypes = {
        "dataset_id": "int64",
        "split": object,
        "engine_id": "int64",
        "cycle_no": "int64",
    }
    return (
        df.drop_duplicates(CYCLE_KEYS, keep="last")
        .astype(key_dtypes)
        .reset_index(drop=True)
    )


@cache
def usable_windows(data_dir: str, split: str) -> tuple[pd.DataFrame, np.ndarray]:
    """Return the label rows and input values of the complete windows in a split."""
    label_indices, windows = [], []
    fleet_df = current_fleet(data_dir)
    for _, engine_df in fleet_df[fleet_df.split == split].groupby(ENGINE_KEYS):
        inputs = engine_df[INPUT_COLUMNS].to_numpy(float)
        rul = engine_df.rul.to_numpy()
        for i in range(WINDOW_LENGTH, len(engine_df)):
            window = inputs[i - WINDOW_LENGTH : i]
            if not np.isnan(window).any() and not np.isnan(rul[i]):
                label_indices.append(engine_df.index[i])
                windows.append(window)
    return fleet_df.loc[label_indices, [*CYCLE_KEYS, "rul"]], np.array(windows)


def saved_prediction(data_dir: str, name: str, windows: np.ndarray) -> np.ndarray:
    model = _load_saved_models(data_dir).loc[name]
    scaled = ((windows - model.centers) / model.spreads).reshape(len(windows), -1)
    hidden = scaled @ model.weights.reshape(len(model.biases), -1).T + model.biases
    return (
        hidden.clip(0) if model.activation == "relu" else hidden
    ) @ model.out_weights + model.out_bias


@cache
def _load_saved_models(data_dir: str) -> pd.DataFrame:
    return load(data_dir, "saved_models").set_index("model_name")


def exact_shapley(
    predict, window: np.ndarray, background: np.ndarray, features: list[int]
) -> np.ndarray:
    """Compute Shapley values over all coalitions of `features`. Other inputs must not affect the prediction."""
    n = len(features)
    shap_values = np.zeros(window.shape[1])
    masks = np.zeros((2**n, 1, window.shape[1]), dtype=bool)
    masks[:, 0, features] = (np.arange(2**n)[:, None] >> np.arange(n)) & 1
    payoffs = np.mean(
        [predict(np.where(masks, window, baseline)) for baseline in background], axis=0
    )
    for bit, col in enumerate(features):
        for subset in (
            coalition for coalition in range(2**n) if not coalition >> bit & 1
        ):
            shap_values[col] += (
                (payoffs[subset | 1 << bit] - payoffs[subset])
                / n
                / math.comb(n - 1, subset.bit_count())
            )
    return shap_values


def rmse(errors: np.ndarray | pd.Series) -> float:
    return float(np.sqrt(np.mean(np.square(errors))))
