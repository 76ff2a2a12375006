from __future__ import annotations

from wearline.columns import ENGINE_KEYS
from wearline.models.window_set import WindowSet, WindowShape
from wearline.operators.scaling import Scaler
from wearline.operators.series import Series


def test_minmax_scalers_fit_without_unpacking_rows(spark, monkeypatch):
    key_exprs = (
        "1L dataset_id",
        "'train' split",
        "id div 300 engine_id",
        "id % 300 cycle_no",
    )
    input_exprs = (
        "if(id % 7 = 0, NULL, id * sin(id)) patchy",
        "2D constant",
        "if(id % 300 < 100, NULL, cos(id)) late",
    )
    df = spark.range(905).selectExpr(*key_exprs, *input_exprs, "1D rul")
    shape = WindowShape(9, ("patchy", "constant", "late"))
    expected = Scaler("minmax", shape.inputs).fit_each(
        df, ["cycle_no < 100", "cycle_no >= 100", "false", "true"]
    )
    windows = WindowSet.cut(
        Series(df, ENGINE_KEYS, "cycle_no"), shape, fold="cycle_no div 100"
    )
    monkeypatch.delattr(WindowSet, "_rows")
    assert [
        *windows.fit_scalers("minmax", [[0], [1, 2], [5]]),
        windows.fit_scaler(),
    ] == expected
