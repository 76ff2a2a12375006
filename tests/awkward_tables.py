"""A small synthetic fleet dataset covering the edge cases the jobs must handle."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from functools import cache
from itertools import count
from math import inf, nan
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from wearline.columns import CHANNEL_COLUMNS, INPUT_COLUMNS, WINDOW_LENGTH
from wearline.sources.deliveries import HEADERS_BY_COLUMN

Records = list[dict]

START_TIME = datetime(2025, 3, 1, 22, tzinfo=UTC)
CHANNEL_BASELINES = np.array([0, 0.3, 90, 412, 1178, 973, 300, 3120, 72, 283, 5.7, 22])

_LONG = pa.int64()
_DOUBLE = pa.float64()
_TEXT = pa.string()
_TIME = pa.timestamp("us", "UTC")
_CHANNEL_FIELDS = dict.fromkeys(CHANNEL_COLUMNS, _DOUBLE)
_ENGINE_FIELDS = {"dataset_id": _LONG, "split": _TEXT, "engine_id": _LONG}
_PARAM_FIELDS = {
    "learning_rate": _DOUBLE,
    "batch_size": pa.int32(),
    "hidden_units": pa.int32(),
    "dropout_rate": _DOUBLE,
}
TABLE_FIELDS = {
    "readings": {
        "reading_id": _LONG,
        **_ENGINE_FIELDS,
        "cycle_no": _LONG,
        **_CHANNEL_FIELDS,
        "rul": _DOUBLE,
    },
    "csv_lines": {"file_path": _TEXT, "line_no": _LONG, "line_text": _TEXT},
    "telemetry": {
        **dict.fromkeys(["message_id", "dataset_id", "engine_id", "cycle_no"], _LONG),
        **dict.fromkeys(["event_time", "arrival_time"], _TIME),
        **_CHANNEL_FIELDS,
    },
    "engine_requests": {"request_id": _LONG, **_ENGINE_FIELDS},
    "predictions": {
        "prediction_id": _LONG,
        "model_name": _TEXT,
        "fold": pa.int32(),
        **_ENGINE_FIELDS,
        "cycle_no": _LONG,
        "y_true": _DOUBLE,
        "y_pred": _DOUBLE,
        "draws": pa.list_(_DOUBLE),
        "scored_at": _TIME,
    },
    "epoch_logs": {
        "log_id": _LONG,
        "run_id": _LONG,
        "epoch_no": pa.int32(),
        "metric": _TEXT,
        "metric_value": _DOUBLE,
        "logged_at": _TIME,
    },
    "tuning_trials": {
        "run_id": _LONG,
        "study_id": _LONG,
        "trial_no": pa.int32(),
        "space_name": _TEXT,
        "trial_state": _TEXT,
        "objective": _DOUBLE,
        "params": pa.struct(_PARAM_FIELDS),
    },
    "importance_scores": {
        "score_id": _LONG,
        "run_id": _LONG,
        "method_name": _TEXT,
        "feature": _TEXT,
        "score": _DOUBLE,
    },
    "search_spaces": {
        **dict.fromkeys(["space_name", "param", "kind"], _TEXT),
        **dict.fromkeys(["low", "high"], _DOUBLE),
        "log_scale": pa.bool_(),
        "choices": pa.list_(_TEXT),
    },
    "saved_models": {
        **dict.fromkeys(["model_name", "activation"], _TEXT),
        **dict.fromkeys(["centers", "spreads", "weights", "biases"], pa.list_(_DOUBLE)),
        "out_weights": pa.list_(_DOUBLE),
        "out_bias": _DOUBLE,
    },
}


def to_arrow_table(name: str, records: Records) -> pa.Table:
    return pa.Table.from_pylist(records, pa.schema(TABLE_FIELDS[name]))


def write_tables(output_dir: Path, tables: dict[str, Records]) -> str:
    """Write every input table to `output_dir` as Parquet. Tables missing from `tables` are written empty."""
    output_dir.mkdir(exist_ok=True)
    for name in TABLE_FIELDS:
        pq.write_table(
            to_arrow_table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


@cache
def build_tables() -> dict[str, Records]:
    rng = np.random.default_rng(7)
    tables = {
        "readings": _make_readings(rng),
        "csv_lines": _make_csv_lines(),
        "telemetry": _make_telemetry(rng),
        "engine_requests": _make_engine_requests(),
        "predictions": _make_predictions(rng),
        "epoch_logs": _make_epoch_logs(rng),
        "importance_scores": _make_importance_scores(rng),
    }
    with_duplicates = {
        name: rows + rows[::9] + rows[5:6] * 60 for name, rows in tables.items()
    }
    return {
        **{name: list(rng.permutation(rows)) for name, rows in with_duplicates.items()},
        "tuning_trials": _make_tuning_trials(rng),
        "search_spaces": _make_search_spaces(),
        "saved_models": _make_saved_models(rng),
    }


def _to_records(name: str, rows: Iterable[Iterable]) -> Records:
    return [dict(zip(TABLE_FIELDS[name], row, strict=True)) for row in rows]


def _make_channel_values(
    rng: np.random.Generator, fault_rate: float = 0.002, **overrides: float | None
) -> list:
    values = dict(
        zip(
            CHANNEL_COLUMNS,
            np.round(CHANNEL_BASELINES + rng.normal(size=12), 2).tolist(),
            strict=True,
        )
    )
    for channel in CHANNEL_COLUMNS:
        if rng.random() < fault_rate:
            values[channel] = [None, nan, inf, -inf, 0.0, values[channel] + 40][
                rng.integers(6)
            ]
    return list((values | overrides).values())


def _make_readings(rng: np.random.Generator) -> Records:
    ids, rows = count(1), []

    def add_rows(
        engine: tuple, cycles: Iterable[int | None], rul=None, **options
    ) -> None:
        for i, cycle in enumerate(cycles):
            label = float(60 - i % 70) if rul is None else rul
            rows.append(
                (
                    next(ids),
                    *engine,
                    cycle,
                    *_make_channel_values(rng, **options),
                    label,
                )
            )

    main_engine = (1, "train", 50)
    add_rows(main_engine, [*range(1, 70), *range(96, 120), *range(145, 150)])
    add_rows(main_engine, range(150, 230), sensor3=None)
    add_rows(main_engine, range(230, 270), fault_rate=0)
    add_rows(main_engine, range(270, 330), sensor7=nan)
    add_rows(main_engine, [15, 16, 17, 64, 64, 200], sensor2=None)
    add_rows((1, "test", 50), range(1, 90), opset3=0.1, sensor11=71.3)
    add_rows((1, "train", 1), range(-40, 30))
    add_rows((1, "train", 2), range(10**15, 10**15 + 45 * 5000, 5000), fault_rate=0)
    add_rows((2, "train", 2**62), range(4060, 4140), fault_rate=0.03)
    add_rows((2, "train", 3), range(1, 40), sensor4=None)
    add_rows((2, "train", 4), range(1, 40), rul=nan)
    add_rows(
        (2, "train", 5),
        range(1, 30),
        **dict(zip(CHANNEL_COLUMNS, CHANNEL_BASELINES + 0.1, strict=True)),
    )
    for length in (1, 2, 3, 4, 5, 6, 25, 26):
        add_rows((3, "train", length), range(14, 14 + length), fault_rate=0)
        add_rows((3, "test", length), range(1, 1 + length), fault_rate=0)
    for engine_id in (1, 2):
        add_rows((2, "test", engine_id), range(3, 140, engine_id + 1), fault_rate=0.001)
    add_rows((4, "test", -1), range(1, 40))
    add_rows((5, "train", 1), [7])
    add_rows((1, "train", None), range(1, 4))
    add_rows((3, "test", 99), [None, None])
    return _to_records("readings", rows)


def _make_csv_lines() -> Records:
    header = ",".join(HEADERS_BY_COLUMN.values())
    channels_csv = ",".join(map(str, CHANNEL_BASELINES))
    # These lines are intentionally malformed.
    edge_case_labels = [
        "1e3",
        "-.5",
        "+5.",
        "NA",
        "NaN",
        "null",
        "",
        " 7 \r",
        "nan",
        "1e999",
        "1,5",
        "0x1p3",
    ]
    edge_case_labels += ["1d", "Infinity", "\t1", "１２", "1e", ".", "5 ", "9" * 400]
    edge_case_ids = ["007", "-1", "1.0", "", "NA", "9" * 18, "9" * 19, "٣"]
    files = {
        "landing/a/Processed_Train_001.csv": [
            header,
            *(
                f"1,{cycle},{channels_csv},{label}"
                for cycle, label in enumerate(edge_case_labels, start=1)
            ),
            *(
                f"{engine},1,{channels_csv},x{engine}"[: -len(engine) - 1]
                for engine in edge_case_ids
            ),
            *(
                "",
                " \r",
                ",,",
                header,
                f"1,1,{channels_csv},2",
                f"1,1,{channels_csv},2",
            ),
        ],
        "landing/b/Processed_Train_001.csv": [
            "RUL , Note,Cycle,ID,RUL,SensorMeasure2\r",
            "5,Prüfstand,1,1,oops,412.5\r",
            "6,,2,1,,four hundred",
        ],
        "Processed_Test_012.csv": ["Cycle,ID", "1,2", "3"],
        "landing/a/Processed_Test_002.csv": ["Cycle,RUL", "1,2"],
        "landing/a/Processed_Test_003.csv": [None, f"1,1,{channels_csv},3"],
        "landing/a/Processed_Test_001.csv.bak": [header, "stray"],
        "landing/a/Copy of Processed_Test_001.csv": [header, "stray"],
        "landing/a/processed_test_001.csv": [header, "stray"],
    }
    rows = (
        (path, line_no, text)
        for path, lines in files.items()
        for line_no, text in enumerate(lines, start=1)
    )
    return _to_records("csv_lines", (row for row in rows if row[2] is not None))


def _make_telemetry(rng: np.random.Generator) -> Records:
    rows = []
    runs = [
        ((1, 50), range(70, 150)),
        ((2, 7), range(980, 1090)),
        ((2, 8), range(-20, 30)),
    ]
    runs += [((1, 50), range(80, 90)), ((3, 1), range(1, 8)), ((4, 9), range(1, 60, 2))]
    runs += [((1, None), range(3)), ((1, 5), [None])]
    for engine, cycles in runs:
        for hour, cycle in enumerate(cycles):
            true_time = START_TIME + timedelta(hours=hour)
            delay = timedelta(
                hours=int(
                    rng.choice([0, 1, 24, 25, 60], p=[0.7, 0.15, 0.05, 0.05, 0.05])
                )
            )
            event_time = rng.choice(
                [true_time, true_time + timedelta(days=9), None], p=[0.92, 0.05, 0.03]
            )
            stuck_sensors = {"sensor7": 300.0} if engine == (2, 8) else {}
            rows.append(
                [
                    *engine,
                    cycle,
                    event_time,
                    true_time + delay,
                    *_make_channel_values(rng, **stuck_sensors),
                ]
            )
    ids = rng.permutation(len(rows)).tolist()
    return _to_records(
        "telemetry",
        ([message_id, *row] for message_id, row in zip(ids, rows, strict=True)),
    )


def _make_engine_requests() -> Records:
    rows = [
        (1, 1, "train", 50),
        (1, 1, "TRAIN", 50),
        (2, 1, "Train", 50),
        (2, 3, "test", 2),
    ]
    rows += [
        (2, 1, "train ", 1),
        (3, 9, "test", 1),
        (3, None, "test", 1),
        (3, 3, "test", 99),
    ]
    return _to_records("engine_requests", rows)


def _make_predictions(rng: np.random.Generator) -> Records:
    ids, rows = count(1), []
    draws = [
        None,
        [],
        [3.0],
        [0.1] * 10,
        [1.0, None, nan, 4.0],
        [inf],
        [1.0, 9.0, 20.0],
    ]

    def add_rows(
        model: str,
        engine: tuple,
        labels: list,
        predictions: list,
        fold: int | None = None,
    ) -> None:
        for step, pair in enumerate(zip(labels, predictions, strict=True)):
            scored_at = START_TIME + timedelta(hours=int(rng.integers(40)))
            rows.append(
                (
                    next(ids),
                    model,
                    fold,
                    *engine,
                    3 * step,
                    *pair,
                    draws[step % 7],
                    scored_at,
                )
            )

    rul = np.arange(60.0, -3, -1)
    for engine_id, fold in ((50, 1), (2, 2), (3, None)):
        add_rows(
            "conv_a",
            (1, "train", engine_id),
            rul,
            np.round(rul + rng.normal(0, 9, 63)),
            fold,
        )
    add_rows("conv_a", (1, "train", 50), [60, 59, nan, 57], [None, 10, 5, inf], 1)
    add_rows("conv_a", (1, "test", 50), rul[:9], rul[:9] * 1.5, 3)
    add_rows("Conv_A", (2, "test", 1), rul, rul + 4)
    add_rows("flat", (2, "test", 1), rul, [20.1] * 63, 1)
    add_rows("perfect", (1, "test", 1), [0.3] * 9, [0.3] * 9, 1)
    add_rows("zeros", (1, "test", 1), [0, 0, -0.0], [1, 2, 4], 1)
    add_rows("zeros", (1, "test", 2), [5, 4], [1, 2], 2)
    add_rows("guarded", (1, "test", 1), [-1e-8, 3, 1], [1, 2, 7])
    add_rows("Prüf lauf", (3, "test", 1), [8], [9], 4)
    add_rows("eleven", (3, "test", 1), rul[:11], rng.normal(50, 9, 11))
    add_rows("unusable", (3, "test", 1), [None, 1], [2, nan], 1)
    return _to_records("predictions", rows)


def _make_epoch_logs(rng: np.random.Generator) -> Records:
    ids, rows = count(1), []

    def add_rows(
        run_id: int, metric: str, values: Iterable[float | None], step: int = 1
    ) -> None:
        rows.extend(
            (next(ids), run_id, 1 + i * step, metric, v, START_TIME)
            for i, v in enumerate(values)
        )

    for run_id in range(30):
        add_rows(
            run_id, "val_loss", rng.choice([1.0, 2, 3, 4, 5, nan], rng.integers(1, 40))
        )
    add_rows(100, "val_loss", [5.0] * 21 + [1.0], step=7)
    add_rows(101, "val_loss", [None] * 20 + [1.0])
    add_rows(102, "val_loss", [None] * 19 + [1.0, 2.0])
    add_rows(103, "val_loss", [inf])
    for metric in (
        "loss",
        "mae",
        "val_mae",
        "Huber_Loss",
        "val_val_x",
        "val_",
        "Val_loss",
        "loss",
    ):
        add_rows(1, metric, [*rng.random(3), None])
    return _to_records("epoch_logs", rows)


def _make_tuning_trials(rng: np.random.Generator) -> Records:
    rows = []
    for run_id in range(34):
        state = (
            rng.choice(["COMPLETE", "COMPLETE", "PRUNED", "complete"])
            if run_id < 32
            else "FAILED"
        )
        objective = [1.0, 1.0, 2.0, 3.0, None, -inf, nan][rng.integers(7)]
        params = dict(
            zip(_PARAM_FIELDS, [[nan, 0.01][run_id % 2], 32, None, 0.2], strict=True)
        )
        study_id = 1 if run_id < 28 else run_id // 2
        outcome = state, objective, params if run_id % 5 else None
        rows.append((run_id, study_id, 99 - 3 * run_id, "basic", *outcome))
    return _to_records("tuning_trials", rows)


def _make_importance_scores(rng: np.random.Generator) -> Records:
    features = [
        "Sensor_mean",
        "OPSET1",
        "setting time",
        "cycle_std",
        "tİme",
        "rolling",
        "health",
        "",
    ]
    features += [
        "Degradation",
        "degradation ",
        "é",
        "z",
        "😀",
        "￮",
        "a",
        "B",
        "c",
        "D",
        "e",
    ]
    ids, rows = count(1), []

    def add_rows(run_id: int, method: str, scores: Iterable[float | None]) -> None:
        rows.extend(
            (next(ids), run_id, method, *pair)
            for pair in zip(features, scores, strict=False)
        )

    for method in ("shap", "gradient", "permutation", "shap"):
        add_rows(
            1, method, rng.choice([0, 0, 0.5, -1, 2, 3.25, nan], rng.integers(15, 20))
        )
    add_rows(2, "gradient", [0.1] * 19)
    add_rows(3, "shap", [0.0] * 5)
    add_rows(3, "gradient", [1.0, 2.0])
    add_rows(4, "gradient", range(12))
    add_rows(4, "permutation", range(0, 24, 2))
    add_rows(5, "shap", [None, inf])
    return _to_records("importance_scores", rows)


def _make_search_spaces() -> Records:
    rows = [
        ("learning_rate", "float", 1e-4, 1e-2, True, None),
        ("dropout_rate", "float", 0.0, 0.5, None, None),
        ("hidden_units", "int", 8, 11, True, None),
        ("batch_size", "categorical", None, None, None, ["16", None, "32"]),
        ("log_of_zero", "float", 0.0, 1.0, True, None),
        ("unbounded", "float", 0.0, inf, False, None),
        ("backwards", "int", 5, 4, None, None),
        ("fractional", "int", 0.5, 4, None, None),
        ("nothing", "categorical", None, None, None, [None]),
        ("strange", "stepped", 0, 5, None, None),
    ]
    return _to_records("search_spaces", (("basic", *row) for row in rows))


def _make_saved_models(rng: np.random.Generator) -> Records:
    def make_model(name: str, activation: str, n_units: int) -> tuple:
        weights = rng.normal(0, 0.1, n_units * WINDOW_LENGTH * len(INPUT_COLUMNS))
        scaler = [0, *CHANNEL_BASELINES], [1e15, *rng.uniform(1, 3, 12)]
        return (
            name,
            activation,
            *scaler,
            weights,
            *rng.normal(0, [[0.3], [9]], (2, n_units)),
            28.0,
        )

    return _to_records(
        "saved_models",
        [make_model("net", "relu", 4), make_model("linear", "identity", 2)],
    )
