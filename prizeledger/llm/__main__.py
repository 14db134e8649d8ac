"""Entry point for the corpus queries: ``python -m prizeledger.llm JOB DATA_DIR [options]``."""

from prizeledger.catalog import discover_jobs
from prizeledger.cli import main
from prizeledger.llm import queries

if __name__ == "__main__":
    main(jobs=discover_jobs(queries))
