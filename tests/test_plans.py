"""Tests for the physical plan properties that determine how jobs scale."""

from __future__ import annotations

import re

import pytest

from tests.comparison import get_physical_plan
from tests.conftest import configured
from wearline.catalog import JOBS


@pytest.fixture
def plan_of(spark, tiny_dir):
    with configured(spark, {"spark.sql.maxMetadataStringLength": 2000}):
        yield lambda job: get_physical_plan(JOBS[job](spark, tiny_dir))


@pytest.mark.parametrize("job", ["prediction_explanations"])
def test_series_jobs_shuffle_readings_once(plan_of, job):
    assert plan_of(job).count("Exchange") == 1


@pytest.mark.parametrize(
    ("job", "pushed"),
    [
        ("engine_lookup", "EqualTo(engine_id,50)"),
        ("prediction_explanations", "EqualTo(split,test)"),
        ("degradation_series", "EqualTo(model_name,conv_a)"),
    ],
)
def test_filters_are_pushed_down_to_scan(plan_of, job, pushed):
    assert pushed in plan_of(job)


@pytest.mark.parametrize(
    ("job", "unread"),
    [("fleet_dataset_stats", "sensor2"), ("cv_summary", "draws")],
)
def test_unused_columns_are_pruned(plan_of, job, unread):
    schemas = re.findall(r"ReadSchema: (.*)", plan_of(job))
    assert schemas and not any(unread in schema for schema in schemas)


@pytest.mark.parametrize("job", ["top_importances", "alert_first_crossing"])
def test_partial_group_limit_runs_before_shuffle(plan_of, job):
    plan = plan_of(job)
    assert plan.count(", Partial") == plan.count(", Final") > 0
