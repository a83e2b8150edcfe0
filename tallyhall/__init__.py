"""Finance, property and data-quality jobs for a large organisation, written for Apache Spark."""

__version__ = "0.1.0"
