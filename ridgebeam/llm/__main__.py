"""Command-line entry point for the corpus jobs: ``python -m ridgebeam.llm JOB``."""

from ridgebeam import cli
from ridgebeam.llm import jobs

if __name__ == "__main__":
    cli.main(jobs=cli.discover_jobs(jobs))
