"""Entry point for ``python -m taxonloom`` and ``spark-submit``."""

from taxonloom.cli import main

main()
