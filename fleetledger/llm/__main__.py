"""Command-line entry point for corpus jobs, e.g. ``python -m fleetledger.llm count_tokens /data/corpus``."""

from fleetledger.catalog import discover_jobs
from fleetledger.cli import main
from fleetledger.llm import jobs

if __name__ == "__main__":
    main(jobs=discover_jobs(jobs))
