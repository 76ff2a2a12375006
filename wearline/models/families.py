"""Lookup of the model families and stored models that jobs reference by name."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import SparkSession

from wearline.models.base import ArrayModel, Learner, Model
from wearline.models.conversion import as_arrays
from wearline.models.dense import DenseModel, read_saved_models
from wearline.models.external import MODEL_REGISTRY
from wearline.models.least_squares import LinearLearner, WearCurveLearner
from wearline.models.network import Network
from wearline.models.network_training import NetworkLearner
from wearline.models.spark_ml import SparkMlModel
from wearline.models.trees import BoostedTreesLearner, ForestLearner, TreeEnsemble
from wearline.sources.store import Table

DEFAULT_FAMILY = "wear_curve"

# Add an entry here to make a custom model family available to all jobs.
FAMILIES: dict[str, Callable[..., Learner]] = {
    "linear": LinearLearner,
    "wear_curve": WearCurveLearner,
    "conv_net": NetworkLearner,
    "random_forest": ForestLearner,
    "boosted_trees": BoostedTreesLearner,
}
_MODEL_CLASSES = {
    model_cls.__name__: model_cls for model_cls in (DenseModel, Network, TreeEnsemble)
}


def make_learner(family: str, params: Mapping[str, Any] | None = None) -> Learner:
    if family not in FAMILIES:
        raise ValueError(
            f"Unknown model family {family!r}; choose from {', '.join(FAMILIES)}"
        )
    return FAMILIES[family](**(params or {}))


def load_model(spark: SparkSession, path: str) -> Model:
    """Load a saved model of any family from `path`, including its scaler and window shape."""
    record = Table(spark, path).read().first()
    if record.kind == SparkMlModel.__name__:
        return SparkMlModel.restore(spark, path, record)
    return _MODEL_CLASSES[record.kind].from_row(record)


def find_model(spark: SparkSession, data_dir: str, model: str) -> Model:
    """Resolve `model` as a registered name, a path written by a training job, or a name in `saved_models`."""
    if model in MODEL_REGISTRY:
        return MODEL_REGISTRY[model]
    return (
        load_model(spark, model)
        if "/" in model
        else read_saved_models(spark, data_dir, model)[0]
    )


def find_array_model(spark: SparkSession, data_dir: str, model: str) -> ArrayModel:
    """Resolve `model` to an `ArrayModel` for jobs that score inside their own tasks, such as stateful streaming."""
    return as_arrays(spark, find_model(spark, data_dir, model))
