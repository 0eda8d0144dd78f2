"""Entry point for `python -m reelhouse` and for spark-submit."""

from reelhouse.cli import main

main()
