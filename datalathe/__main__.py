"""CLI entry point for ``python -m datalathe`` and ``spark-submit``."""

from datalathe.cli import main

if __name__ == "__main__":
    main()
