"""CLI entry point for the corpus jobs: ``python -m pricewatch.llm <job> <data_dir> [options]``."""

from pricewatch.cli import get_module_jobs, main
from pricewatch.llm import queries

if __name__ == "__main__":
    main(jobs=get_module_jobs(queries))
