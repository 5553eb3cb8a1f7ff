"""CLI entry point for ``python -m textkin`` and ``spark-submit``."""

from textkin.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
