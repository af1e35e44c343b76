"""CLI entry point that runs the corpus jobs instead of the football jobs."""

from touchline.catalog import discover_jobs
from touchline.cli import main
from touchline.llm import jobs

if __name__ == "__main__":
    main(jobs=discover_jobs(jobs))
