"""CLI entry point for the corpus jobs: `python -m casetally.llm <job> <data_dir> [options]`."""

from casetally.cli import main
from casetally.llm.jobs import JOBS

if __name__ == "__main__":
    main(jobs=JOBS)
