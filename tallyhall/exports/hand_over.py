"""Delivery of exports to the planning tool."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from tallyhall.plans.steps import Run
from tallyhall.sources.csv_files import publish_csv
from tallyhall.sources.text_files import Export

# The planning tool receives the file, imports its keys into a hierarchy, then imports its values into a module.
HAND_OVER_STEPS = ("file", "hierarchy_import", "module_import")

# A deployment-specific planning tool client, called with the export name, the step and the export.
Client = Callable[[str, str, Export], None]


def journal_only(name: str, step: str, export: Export) -> None:
    """No-op client for a planning tool that pulls its work from the run journal."""


def publish_and_hand_over(
    run: Run, name: str, df: DataFrame, client: Client = journal_only
) -> Export:
    """Publish `df` as CSV under `exports/<name>`, then run the delivery steps in order.

    A failed step stops the later ones. A restart resumes from that step with the same files.
    """
    export = run.step(
        f"{name}.0_publish", lambda: publish_csv(df, f"{run.target}/exports/{name}")
    )

    def call_client(step: str) -> str:
        client(name, step, export)
        return export["location"]

    for step_number, step in enumerate(HAND_OVER_STEPS, start=1):
        run.step(f"{name}.{step_number}_{step}", partial(call_client, step))
    return export
