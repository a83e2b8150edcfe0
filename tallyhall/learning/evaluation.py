"""Storage and logging of model evaluation metrics on held-out data."""

import logging

from pyspark.sql import DataFrame

from tallyhall.sources.tables import store

log = logging.getLogger(__name__)


def report_quality(metrics: DataFrame, target: str, model_name: str) -> None:
    """Write the single row of `metrics` to the table `models/<model_name>/quality` and log it."""
    stored = store(metrics, target, f"models/{model_name}/quality")
    if log.isEnabledFor(logging.INFO):
        log.info("Quality of model %s: %s.", model_name, stored.first().asDict())
