"""Run one corpus job from the command line, or list the corpus jobs."""

from tablewright.__main__ import main
from tablewright.catalog import discover_jobs
from tablewright.llm import jobs

if __name__ == "__main__":
    main(jobs=discover_jobs([jobs]))
