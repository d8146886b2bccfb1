"""CLI entry point for ``python -m trunkwatch`` and ``spark-submit``."""

from trunkwatch.cli import main

if __name__ == "__main__":
    main()
