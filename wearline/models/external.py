"""Support for externally trained models, defined by a name, a model file and a user-supplied loader.

A registered name can be used in any job that takes a `model_name`, including explanation and streaming jobs.
As with Spark's `predict_batch_udf`, each Python worker loads the model once and scores batches of bounded
size. Windows are built inside the worker to avoid sending each row once per window.
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field
from typing import BinaryIO

import numpy as np
from numpy.typing import ArrayLike
from pyspark import Broadcast
from pyspark.ml.model_cache import ModelCache
from pyspark.sql import SparkSession

from wearline.models.base import ArrayModel
from wearline.models.window_set import WindowShape
from wearline.operators.scaling import Scaler

MAX_FILE_BYTES = 512 << 20

# Takes scaled, NaN-free windows of shape (window, step, input) and returns one prediction per window.
Predictor = Callable[[np.ndarray], ArrayLike]
# Takes the model file, opened for binary reading, and returns a predictor.
Loader = Callable[[BinaryIO], Predictor]


@dataclass(frozen=True)
class ExternalModel(ArrayModel):
    name: str
    content: Broadcast[bytes]
    load: Loader
    centers: np.ndarray
    spreads: np.ndarray
    shape: WindowShape
    batch_size: int
    identity: uuid.UUID = field(default_factory=uuid.uuid4)

    def predict(self, values: np.ndarray) -> np.ndarray:
        predictions = np.full(len(values), np.nan)
        valid_indices = np.flatnonzero(~np.isnan(values).any(axis=(1, 2)))
        for start in range(0, len(valid_indices), self.batch_size):
            batch_indices = valid_indices[start : start + self.batch_size]
            predictions[batch_indices] = self._one_number_each(
                (values[batch_indices] - self.centers) / self.spreads
            )
        return predictions

    def _one_number_each(self, scaled: np.ndarray) -> np.ndarray:
        if (predictor := ModelCache.get(self.identity)) is None:
            predictor = self.load(io.BytesIO(self.content.value))
            ModelCache.add(self.identity, predictor)
        predictions = np.asarray(predictor(scaled))
        if (
            predictions.shape not in ((len(scaled),), (len(scaled), 1))
            or predictions.dtype.kind not in "fiu"
        ):
            raise ValueError(
                f"Model {self.name!r} must give one number per window, but for {len(scaled)} windows "
                f"it gave {predictions.dtype} shaped {predictions.shape}"
            )
        return predictions.ravel()


# Models registered by this application, keyed by name.
MODEL_REGISTRY: dict[str, ExternalModel] = {}


def register_model(
    spark: SparkSession,
    name: str,
    path: str,
    load: Loader,
    scaler: Scaler | None = None,
    shape: WindowShape = WindowShape(),
    batch_size: int = 1024,
    max_file_bytes: int = MAX_FILE_BYTES,
) -> ExternalModel:
    """Register the model file at `path` under `name`, replacing any existing model with that name.

    The file can be in any location Spark can read. It is broadcast and must not exceed `max_file_bytes`.
    `load` runs on the executors. If `scaler` is omitted, the model receives unscaled readings.
    """
    scaler = scaler or Scaler.given(
        shape.inputs, np.zeros(len(shape.inputs)), np.ones(len(shape.inputs))
    )
    if tuple(scaler.features) != shape.inputs or batch_size < 1 or not callable(load):
        raise ValueError(
            "A model needs a loader, a positive batch size, and a scaler of exactly its inputs"
        )
    file_df = spark.read.load(path, "binaryFile")
    n_files, n_bytes = file_df.selectExpr("count(*)", "sum(length)").first()
    if n_files != 1 or n_bytes > max_file_bytes:
        raise ValueError(f"{path} must be a single file of 1 to {max_file_bytes} bytes")
    content = spark.sparkContext.broadcast(bytes(file_df.select("content").first()[0]))
    MODEL_REGISTRY[name] = ExternalModel(
        name, content, load, *scaler.arrays(), shape, batch_size
    )
    return MODEL_REGISTRY[name]


def get_registered_model(name: str) -> ExternalModel:
    if name not in MODEL_REGISTRY:
        raise LookupError(
            f"No model is registered as {name!r}; registered: {', '.join(sorted(MODEL_REGISTRY)) or 'none'}"
        )
    return MODEL_REGISTRY[name]
