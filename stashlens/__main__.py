"""CLI entry point for ``python -m stashlens`` and ``spark-submit``."""

from stashlens.cli import main

if __name__ == "__main__":
    main()
