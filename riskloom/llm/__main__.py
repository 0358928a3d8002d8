"""CLI entry point: ``python -m riskloom.llm JOB --data-dir FOLDER``."""

import sys

from riskloom.catalog import discover_jobs
from riskloom.cli import main
from riskloom.llm import jobs

if __name__ == "__main__":
    sys.exit(main(jobs=discover_jobs(jobs), description="Corpus preparation on Spark."))
