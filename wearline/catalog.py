"""Job registry, keyed by name. A job is a public function in a job module that takes (spark, data_dir)."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from wearline.plans import (
    comprehensive,
    cross_validation,
    evaluation,
    experiments,
    explanation,
    features,
    fleet,
    ingest,
    preparation,
    reuse,
    scoring,
    studies,
    training,
)
from wearline.streaming import live_engines, monitors, upserts

JOB_MODULES = (
    ingest,
    fleet,
    features,
    preparation,
    training,
    cross_validation,
    experiments,
    comprehensive,
    scoring,
    reuse,
    evaluation,
    explanation,
    studies,
    upserts,
    monitors,
    live_engines,
)


def discover_jobs(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
        if list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    }


JOBS = discover_jobs(*JOB_MODULES)
