"""Command-line entry point for the corpus jobs: `python -m tickerloom.llm JOB DATA_DIR [options]`."""

import sys

from tickerloom.cli import main
from tickerloom.jobs import discover_jobs
from tickerloom.llm import queries

if __name__ == "__main__":
    sys.exit(main(jobs=discover_jobs(queries)))
