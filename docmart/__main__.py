"""Entry point for ``python -m docmart`` and for ``spark-submit``."""

from docmart.cli import main

main()
