"""Run a corpus job from the command line: `python -m wearline.llm JOB --data FOLDER`."""

from wearline.__main__ import main
from wearline.catalog import discover_jobs
from wearline.llm import jobs

if __name__ == "__main__":
    main(jobs=discover_jobs(jobs))
