"""Data quality checks, source freshness, alerts and reports."""
