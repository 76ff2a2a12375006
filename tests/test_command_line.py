from __future__ import annotations

from pathlib import Path

import pytest

from tests.comparison import read_output_table
from wearline.__main__ import build_job_kwargs, main
from wearline.catalog import JOBS
from wearline.plans.experiments import ExperimentSettings


def test_lists_every_job_with_description(capsys):
    main([])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(JOBS)
    assert all(line.endswith(".") for line in lines)


def test_docs_list_every_job():
    jobs_doc = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    assert [name for name in JOBS if f"`{name}`" not in jobs_doc] == []


def test_runs_job_with_options(spark, tiny_dir, tmp_path):
    main(
        [
            "top_importances",
            "--data",
            tiny_dir,
            "--result",
            str(tmp_path),
            "--options",
            '{"k": 2}',
        ]
    )
    assert {row.place for row in read_output_table(spark, tmp_path).collect()} == {1, 2}


def test_converts_dict_option_to_settings_class():
    kwargs = build_job_kwargs(
        JOBS["rul_experiment"], {"settings": {"family": "linear"}}
    )
    assert kwargs == {"settings": ExperimentSettings(family="linear")}


def test_rejects_unknown_option(capsys):
    with pytest.raises(SystemExit):
        main(["top_importances", "--data", "anywhere", "--options", '{"kk": 2}'])
    assert "no option 'kk'" in capsys.readouterr().err
