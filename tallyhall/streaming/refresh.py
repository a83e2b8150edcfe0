"""Incremental refresh framework: a file stream whose micro-batches update stored tables exactly once.

Finance rows can be redelivered any number of times and arrive arbitrarily late, so there is no watermark
after which state could be evicted. Unbounded state belongs in partitioned tables rather than in
Spark's state store: a micro-batch then reads and rewrites only the partitions it affects.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from tallyhall.session import new_scratch_path
from tallyhall.sources.tables import CommitMetadata, Table


class Refresh:
    """A streaming query and its tables under `<target>/hot/<name>`.

    By default, it processes the files that have arrived since the last run and then stops. With a
    `trigger_interval` such as "10 minutes", it keeps running and polls for new files at that interval.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        target: str | None = None,
        trigger_interval: str | None = None,
    ):
        self.spark = spark
        self.folder = f"{target or new_scratch_path(spark, name)}/hot/{name}"
        self._trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        self._tables: list[Table] = []

    def table(self, name: str, partition_by: Column) -> Table:
        """Register and return a table managed by this refresh."""
        self._tables.append(Table(self.spark, f"{self.folder}/{name}", partition_by))
        return self._tables[-1]

    def for_each_batch(
        self, stream_df: DataFrame, update: Callable[[DataFrame], None]
    ) -> None:
        """Call `update` on each micro-batch. It must be idempotent, as a restart replays the last batch."""
        query = (
            stream_df.writeStream.foreachBatch(
                lambda batch_df, batch_id: update(batch_df)
            )
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**self._trigger)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()
        if not all(table.exists() for table in self._tables):
            # No file has arrived yet. Process an empty batch so that the tables exist for readers.
            update(self.spark.createDataFrame([], stream_df.schema))

    def for_new_rows(
        self,
        stream_df: DataFrame,
        key_columns: Sequence[str],
        seen: Table,
        result: Table,
        update: Callable[[DataFrame, CommitMetadata], None],
        keys_only: bool = False,
        with_copies: bool = False,
    ) -> DataFrame:
        """Apply each row to `result` exactly once through `update`, and return the contents of `result`.

        Rows are deduplicated on `key_columns`. Those not yet in `seen` are appended to it, which is
        idempotent. `update` then receives all rows added to `seen` since `result` last changed, and must
        commit `result` with the given metadata, which records the last applied version of `seen`.

        With `keys_only`, `seen` stores only the keys. The other columns come from the micro-batch, which
        is replayed on restart until it has been applied. Also setting `with_copies` keeps duplicates
        within a batch, for an `update` that deduplicates as part of its own shuffle.
        """

        def process_batch(batch_df: DataFrame) -> None:
            seen.append_unseen(
                (batch_df.select(*key_columns) if keys_only else batch_df).distinct(),
                key_columns,
            )
            seen_version = seen.manifest().version
            applied_version = result.manifest().notes.get("applied", 0)
            if applied_version < seen_version:
                new_rows = seen.read(after_version=applied_version)
                if keys_only:
                    incoming = batch_df if with_copies else batch_df.distinct()
                    new_rows = (
                        incoming.join(new_rows, list(key_columns), "left_semi")
                        if applied_version
                        else incoming
                    )
                update(new_rows, {"applied": seen_version})
            seen.compact()

        self.for_each_batch(stream_df, process_batch)
        return result.read()
