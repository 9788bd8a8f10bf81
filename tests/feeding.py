"""Test harness for feeding micro-batches to a streaming table."""

from __future__ import annotations

import pytest
from pyspark.errors import StreamingQueryException

from liftwatch.schema import get_table_ddl
from liftwatch.sources.batch_table import BatchTable
from tests.building import table


class StreamFeeder:
    """Feeds rows to a streaming job, recreating the job on each send to simulate a restart."""

    def __init__(self, spark, folder, name, job):
        self.spark = spark
        self.folder = str(folder)
        self.name = name
        self.job = job
        (folder / "inbox").mkdir()
        self.stream = spark.readStream.schema(get_table_ddl(name)).parquet(
            f"{folder}/inbox"
        )

    def deliver(self, *rows):
        table(self.spark, self.name, rows).coalesce(1).write.mode("append").parquet(
            f"{self.folder}/inbox"
        )

    def send(self, *rows):
        if rows:
            self.deliver(*rows)
        streaming_table = self.job(self.stream, self.folder)
        streaming_table.catch_up()
        return streaming_table.read()

    def send_with_a_crash(self, *rows, after_writing="table"):
        """Crash the job after it writes the named table but before Spark commits the batch, then restart it."""
        original_write = BatchTable.write

        def write_then_fail(batch_table, batch_id, df):
            original_write(batch_table, batch_id, df)
            if batch_table.path.endswith(after_writing):
                raise ConnectionError

        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            StreamingQueryException
        ):
            patch.setattr(BatchTable, "write", write_then_fail)
            self.send(*rows)
        return self.send()
