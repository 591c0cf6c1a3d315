"""Entry point for ``python -m clientela`` and spark-submit."""

from clientela.cli import main

main()
