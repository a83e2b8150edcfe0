"""CLI entry point for `python -m tallyhall` and `spark-submit`."""

from tallyhall.cli import main

main()
