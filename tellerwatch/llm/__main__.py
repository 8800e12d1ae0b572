"""Run a corpus job from the command line."""

from tellerwatch.cli import main
from tellerwatch.llm import jobs
from tellerwatch.plans.catalog import discover_jobs

if __name__ == "__main__":
    main(jobs=discover_jobs(jobs))
