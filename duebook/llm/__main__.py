"""Entry point for `python -m duebook.llm JOB DATA_DIR [options]`."""

from duebook.cli import discover_jobs, main
from duebook.llm import jobs

if __name__ == "__main__":
    main(jobs=discover_jobs(jobs))
