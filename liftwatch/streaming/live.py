"""A streaming query paired with the sink table that it updates."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from liftwatch.settings import defaults
from liftwatch.sources.batch_table import BatchTable
from liftwatch.sources.storage import releases_work_tables

# Windows accept late data indefinitely, so keep state on disk with RocksDB unless the session overrides it.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress metrics costs a lookup before every write and delete.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# A query copies the session config on startup, so other queries must not modify it concurrently.
_QUERY_START_LOCK = Lock()


@dataclass(frozen=True)
class LiveTable:
    """A streaming table: ``handle`` writes each micro-batch's changes to ``tables``, and ``read`` returns the result.

    When ``mode`` is append, ``handle`` receives each row once, after the watermark has finalized it.

    On checkpoint recovery, Spark replays an interrupted batch with the same batch ID and `BatchTable`
    overwrites that batch, so a stopped query resumes without losing or duplicating rows.
    """

    changes: DataFrame
    folder: str
    handle: Callable[[DataFrame, int], None]
    tables: Sequence[BatchTable]
    read: Callable[[], DataFrame]
    mode: str = "update"

    def start(self, interval: str = "1 minute") -> StreamingQuery:
        """Start the query with a processing-time trigger at the given interval."""
        return self._start(processingTime=interval)

    def catch_up(self) -> None:
        """Process all available input, then stop."""
        self._start(availableNow=True).awaitTermination()

    def compact(self) -> None:
        """Compact any batches not yet compacted automatically. Call this once the query has caught up."""
        for table in self.tables:
            table.compact()

    def _start(self, **trigger: str | bool) -> StreamingQuery:
        writer = self.changes.writeStream.outputMode(self.mode).foreachBatch(
            releases_work_tables(self.handle)
        )
        with _QUERY_START_LOCK, defaults(self.changes.sparkSession, STATE_SETTINGS):
            return (
                writer.option("checkpointLocation", f"{self.folder}/checkpoint")
                .trigger(**trigger)
                .start()
            )


def create_upsert_table(
    changes_df: DataFrame, folder: str, keys: Sequence[str]
) -> LiveTable:
    """Create a live table that upserts the stream's rows by ``keys``."""
    table = BatchTable(
        changes_df.sparkSession, f"{folder}/table", changes_df.schema, keys
    )
    return LiveTable(
        changes_df,
        folder,
        lambda batch_df, batch_id: table.write(batch_id, batch_df),
        [table],
        table.read,
    )
