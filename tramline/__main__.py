"""CLI entry point for ``python -m tramline`` and ``spark-submit``."""

from tramline.cli import main

main()
