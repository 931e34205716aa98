"""Entry point for ``python -m datalathe.llm``."""

from datalathe.cli import main
from datalathe.llm.jobs import JOBS

if __name__ == "__main__":
    main(jobs=JOBS)
