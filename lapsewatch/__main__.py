"""CLI entry point for ``python -m lapsewatch``."""

from lapsewatch.cli import main

main()
