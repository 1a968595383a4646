"""CLI entry point for ``python -m stashlens.llm`` and ``spark-submit``."""

from stashlens.llm.cli import main

if __name__ == "__main__":
    main()
