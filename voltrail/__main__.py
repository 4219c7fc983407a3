"""CLI entry point for ``python -m voltrail`` and ``spark-submit``."""

from voltrail.cli import main

main()
