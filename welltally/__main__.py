"""Command-line entry point for ``python -m welltally`` and ``spark-submit``."""

from welltally.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
