"""Run a job from the command line: `python -m wearline JOB --data FOLDER`."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import json
from collections.abc import Callable, Mapping, Sequence
from pathlib import Path
from typing import Any

from wearline.catalog import JOBS
from wearline.session import build_session
from wearline.sources.store import Table


def build_job_kwargs(job: Callable, options: dict[str, Any]) -> dict[str, Any]:
    """Validate `options` against the signature of `job` and convert them to keyword arguments.

    If a parameter defaults to a settings dataclass, its option is a JSON object of field overrides.
    """
    parameters = dict(list(inspect.signature(job).parameters.items())[2:])
    job_kwargs = {}
    for name, value in options.items():
        if name not in parameters:
            raise ValueError(
                f"{job.__name__} has no option {name!r}; it has {list(parameters)}"
            )
        default = parameters[name].default
        is_settings = dataclasses.is_dataclass(default)
        job_kwargs[name] = (
            dataclasses.replace(default, **value) if is_settings else value
        )
    return job_kwargs


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS
) -> None:
    parser = argparse.ArgumentParser(
        prog="wearline", description="Run a job on a folder of tables."
    )
    parser.add_argument(
        "job", nargs="?", choices=jobs, metavar="JOB", help="omit to list the jobs"
    )
    parser.add_argument("--data", help="the folder of the input tables")
    parser.add_argument(
        "--output", help="the folder for the tables that the job writes"
    )
    parser.add_argument(
        "--result", help="a table to store the returned rows in; some are always shown"
    )
    parser.add_argument(
        "--config", type=Path, help="a JSON file with the job's options"
    )
    parser.add_argument(
        "--options", default="{}", help="options as JSON; they override --config"
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    args = parser.parse_args(argv)

    if args.job is None:
        for name, job in jobs.items():
            print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
        return
    if args.data is None:
        parser.error("--data is required to run a job")

    job = jobs[args.job]
    options = json.loads(args.config.read_text() if args.config else "{}") | json.loads(
        args.options
    )
    if args.output is not None:
        options["output_dir"] = args.output
    try:
        job_kwargs = build_job_kwargs(job, options)
    except (TypeError, ValueError) as error:
        parser.error(str(error))

    spark = build_session(args.master)
    result_df = job(spark, args.data, **job_kwargs)
    if args.result is not None:
        table = Table(spark, args.result)
        table.replace(result_df)
        result_df = table.read()
    result_df.show()


if __name__ == "__main__":
    main()
