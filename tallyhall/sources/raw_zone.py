"""The raw zone: unmodified source data, partitioned by run ID."""

import hashlib
from collections.abc import Collection
from datetime import datetime
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tallyhall.functions.times import time_literal
from tallyhall.sources.tables import run_partitioned_table


class Delivery(NamedTuple):
    """Metadata for one run of a feed. Sorts by `landed_at`, then `run_id`, as run IDs are not chronological."""

    landed_at: datetime
    run_id: str
    n_rows: int


class RawTable:
    """A feed's raw table under `<target>/raw`, partitioned by run."""

    def __init__(self, spark: SparkSession, target: str, feed: str):
        self.table = run_partitioned_table(spark, f"{target}/raw/{feed_folder(feed)}")

    def load(self, df: DataFrame) -> list[Delivery]:
        """Write rows that already have `run_id` and `landed_at`, and return one `Delivery` per run.

        Only the partitions of the runs present in `df` are overwritten.
        """
        deliveries = []

        def record_deliveries(written_df: DataFrame) -> dict[str, Delivery]:
            run_stats = (
                written_df.groupBy("run_id")
                .agg(F.max("landed_at"), count("*"))
                .collect()
            )
            deliveries.extend(
                Delivery(landed_at, run_id, n_rows)
                for run_id, landed_at, n_rows in run_stats
            )
            return {delivery.run_id: delivery for delivery in deliveries}

        self.table.replace_partitions(df, notes=record_deliveries)
        return sorted(deliveries)

    def load_as(self, df: DataFrame, run_id: str, landed_at: datetime) -> Delivery:
        """Add `run_id` and `landed_at` to `df` and overwrite that run's partition. Empty runs are also recorded."""
        if {"run_id", "landed_at"} & {name.lower() for name in df.columns}:
            raise ValueError(
                "The stamp would overwrite the rows' own column run_id or landed_at."
            )
        run_df = df.withColumns(
            {"run_id": lit(run_id), "landed_at": time_literal(landed_at)}
        )
        metrics = Observation()
        observed_df = run_df.observe(metrics, count("*").alias("n_rows"))
        self.table.replace_partitions(
            observed_df,
            [run_id],
            lambda _: {run_id: Delivery(landed_at, run_id, **metrics.get)},
        )
        return Delivery(landed_at, run_id, **metrics.get)

    def deliveries(self) -> list[Delivery]:
        """List all stored runs, oldest first. Reads only the manifest, not the data files."""
        return sorted(
            Delivery(datetime.fromisoformat(landed_at), run_id, n_rows)
            for landed_at, run_id, n_rows in self.table.manifest().notes.values()
        )

    def read(self, run_ids: Collection[str] | None = None) -> DataFrame:
        """Read the given runs, or all runs by default."""
        return self.table.read(run_ids)

    def latest(self) -> DataFrame:
        """Read the latest run."""
        return self.read([delivery.run_id for delivery in self.deliveries()[-1:]])


def feed_folder(feed: str) -> str:
    """URL-encode a feed name as a folder name. Falls back to its MD5 hash if it would be empty, hidden or too long."""
    name = quote(feed, safe="")
    return (
        name
        if name[:1].isalnum() and len(name) <= 200
        else hashlib.md5(feed.encode()).hexdigest()
    )


def feed_rows(landed: DataFrame, feed: str, run_id: str | None = None) -> DataFrame:
    """Filter landed rows to one feed and, optionally, one run."""
    feed_df = landed.filter(col("feed") == feed)
    return feed_df if run_id is None else feed_df.filter(col("run_id") == run_id)


def latest_run(landed: DataFrame, feed: str) -> DataFrame:
    """Return the rows of a feed's latest run by `landed_at`, breaking ties by the greatest `run_id`.

    Uses a filter rather than a join, since `run_id` has very low cardinality.
    """
    feed_df = feed_rows(landed, feed)
    return feed_df.filter(
        col("run_id")
        == feed_df.selectExpr("max(struct(landed_at, run_id)).run_id").scalar()
    )
