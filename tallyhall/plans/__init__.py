"""Nightly and daily pipelines: restartable sequences of loads, builds, data quality checks and reports."""
