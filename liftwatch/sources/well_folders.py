"""Executor-side writer for tables partitioned by well: stage the files, then publish them to their partitions."""

from __future__ import annotations

import re
import sys
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector
from pyspark import TaskContext, cloudpickle

from liftwatch.sources.byte_files import locate

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

WELL_FOLDER = "well_folder"
STAGED_FILES_SCHEMA = f"{WELL_FOLDER} string, file string"
# Target in-memory size of the rows in each file. A file that may contain multiline values is read by a single task.
FILE_BYTES = 64 << 20


@dataclass(frozen=True)
class FolderWriter:
    """Two-phase writer for a table with one partition folder per well.

    ``table`` and ``staging`` are URIs and ``schema`` is the output file schema. CSV rows arrive as formatted lines.
    """

    table: str
    staging: str
    file_format: str
    schema: pa.Schema

    def stage(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Write rows presorted by folder to staging. File names preserve row order and are unique across retries."""
        folders, files = [], []
        for folder, file_batches in _group_batches_into_files(batches):
            folders.append(folder)
            files.append(
                self._write(
                    f"{TaskContext.get().partitionId():09}-{len(files):09}",
                    file_batches,
                )
            )
        yield pa.record_batch(
            {
                WELL_FOLDER: pa.array(folders, pa.string()),
                "file": pa.array(files, pa.string()),
            }
        )

    def publish(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replace each well's existing part files with its staged ``files``. This operation is idempotent.

        Files from earlier runs are never deleted: stale part files are overwritten with files that have no rows.
        """
        file_system, table_path = locate(self.table)
        for batch in batches:
            for well in batch.to_pylist():
                file_system.create_dir(
                    folder := f"{table_path}/{WELL_FOLDER}={well[WELL_FOLDER]}"
                )
                parts = {
                    f"part-{index:06}.{self.file_format}": file
                    for index, file in enumerate(well["files"])
                }
                for existing in file_system.get_file_info(FileSelector(folder)):
                    if (
                        existing.base_name.startswith("part-")
                        and existing.base_name not in parts
                    ):
                        parts[existing.base_name] = self._emptied(existing.path)
                for name, file in parts.items():
                    if file_system.get_file_info(file).is_file:
                        file_system.move(file, f"{folder}/{name}")
            yield batch.select([WELL_FOLDER])

    def _emptied(self, path: str) -> str:
        if not re.search(rf"/part-\d+\.{self.file_format}\Z", path):
            raise FileExistsError(
                f"{path} comes from another writer; choose a new output folder"
            )
        return self._write("empty", [])

    def _write(self, prefix: str, batches: list[pa.RecordBatch]) -> str:
        file_system, staging_path = locate(self.staging)
        with file_system.open_output_stream(
            path := f"{staging_path}/{prefix}-{uuid.uuid4().hex}"
        ) as file:
            if self.file_format == "parquet":
                pq.write_table(
                    (
                        pa.Table.from_batches(batches)
                        if batches
                        else self.schema.empty_table()
                    ),
                    file,
                )
            else:
                lines = (
                    line
                    for batch in batches
                    for line in batch[0].to_numpy(zero_copy_only=False)
                )
                file.write(
                    "\n".join([",".join(self.schema.names), *lines, ""]).encode()
                )
        return path


def _group_batches_into_files(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, list[pa.RecordBatch]]]:
    current_folder = None
    buffer = []
    buffered_bytes = 0
    for batch in batches:
        runs = pc.run_end_encode(batch[WELL_FOLDER])
        data = batch.drop_columns(WELL_FOLDER)
        avg_row_bytes = data.nbytes / max(len(data), 1)
        for folder, (start, end) in zip(
            runs.values.to_pylist(), pairwise([0, *runs.run_ends.to_pylist()])
        ):
            if buffer and (folder != current_folder or buffered_bytes >= FILE_BYTES):
                yield current_folder, buffer
                buffer, buffered_bytes = [], 0
            buffer.append(data.slice(start, end - start))
            current_folder = folder
            buffered_bytes = buffered_bytes + (end - start) * avg_row_bytes
    if buffer:
        yield current_folder, buffer
