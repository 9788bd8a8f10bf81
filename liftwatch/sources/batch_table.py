"""A Parquet table written in numbered batches, so that replaying a batch is idempotent."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import LongType, StructType

from liftwatch.sources.storage import (
    exists,
    list_completed_folders,
    write_success_marker,
    create_empty_df,
    remove_temp_folder,
)

# Number of folders at one level that are compacted into a single folder at the next.
FAN_IN = 8
_BATCH = "batch"
# The level of a snapshot, which supersedes all earlier folders, and the folder name prefix for each level.
_SNAPSHOT_LEVEL = 64
_LEVEL_NAMES = (
    _BATCH,
    *(f"merged{level}" for level in range(1, _SNAPSHOT_LEVEL)),
    "snapshot",
)


class _BatchFolder(NamedTuple):
    """A level 0 folder holds one batch. A higher one supersedes all lower-level folders up to its batch ID."""

    batch: int
    level: int


@dataclass(frozen=True)
class BatchTable:
    """A table that writes each batch to its own folder, which becomes visible once committed.

    With ``keys``, a batch is upserted: its rows replace earlier ones with the same keys. Otherwise it is
    appended, or overwrites the table if ``replaces_all`` is set. Folders are compacted in levels as they
    accumulate, so read and write amplification grow only logarithmically with the number of batches.
    Superseded folders are deleted if this instance created them, and ignored otherwise.
    ``still_needed`` filters the rows to retain during compaction.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str] = ()
    replaces_all: bool = False
    still_needed: Callable[[DataFrame], DataFrame] | None = None
    _made: set[_BatchFolder] = field(default_factory=set, init=False)

    def batches(self) -> list[int]:
        """Return the last batch ID of each active folder."""
        return [folder.batch for folder in self._current()]

    def has_taken(self, batch_id: int) -> bool:
        """Return whether the batch has its own folder or precedes the last batch of a compacted folder."""
        return any(
            batch_id == last_id or (level and batch_id < last_id)
            for last_id, level in self._current()
        )

    def write(self, batch_id: int, df: DataFrame) -> None:
        """Write a batch. Only earlier batches are compacted, since this one may still be replayed."""
        if batch_id < max(self.batches(), default=batch_id):
            raise ValueError(
                f"Batch {batch_id} is older than the last one in {self.path}"
            )
        self._write(_BatchFolder(batch_id, 0), df)
        prior_folders = self._current(before=batch_id)
        if self.replaces_all or _get_folders_to_compact(prior_folders):
            self._remove_superseded(prior_folders)
        while to_compact := _get_folders_to_compact(prior_folders):
            self._write(
                _BatchFolder(to_compact[-1].batch, to_compact[-1].level + 1),
                self._rows(to_compact, self.still_needed),
            )
            prior_folders = self._current(before=batch_id)

    def read(
        self,
        before: float = math.inf,
        narrow: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Read the latest table state, or the state before a batch. ``narrow`` filters keys before any shuffle."""
        return self._rows(self._current(before), narrow)

    def read_last_batch(self) -> DataFrame:
        return self._rows(self._current()[-1:])

    def compact(self) -> None:
        """Compact all folders into one snapshot. Not safe with concurrent readers or writers."""
        if len(folders := self._current()) > 1:
            self._write(
                _BatchFolder(folders[-1].batch, _SNAPSHOT_LEVEL),
                self._rows(folders, self.still_needed),
            )
        self._remove_superseded(self._current())

    def _current(self, before: float = math.inf) -> list[_BatchFolder]:
        name_parts = (
            name.partition("-")
            for name in list_completed_folders(self.spark, self.path)
        )
        committed = (
            _BatchFolder(int(batch_id), _LEVEL_NAMES.index(prefix))
            for prefix, _, batch_id in name_parts
            if prefix in _LEVEL_NAMES
        )
        active = []
        for folder in sorted(folder for folder in committed if folder.batch < before):
            is_snapshot = self.replaces_all or folder.level == _SNAPSHOT_LEVEL
            active = [
                *(
                    older
                    for older in active
                    if older.level >= folder.level and not is_snapshot
                ),
                folder,
            ]
        return active

    def _remove_superseded(self, active: list[_BatchFolder]) -> None:
        for folder in [
            created
            for created in self._made
            if active and created < active[-1] and created not in active
        ]:
            remove_temp_folder(self.spark, self._path(folder))
            self._made.remove(folder)

    def _path(self, folder: _BatchFolder) -> str:
        return f"{self.path}/{_LEVEL_NAMES[folder.level]}-{folder.batch}"

    def _write(self, folder: _BatchFolder, df: DataFrame) -> None:
        if not exists(self.spark, self._path(folder)):
            self._made.add(folder)
        batch_df = df.select(
            *self.schema.names, lit(folder.batch).cast("bigint").alias(_BATCH)
        )
        batch_df.write.mode("overwrite").parquet(self._path(folder))
        write_success_marker(self.spark, self._path(folder))

    def _rows(
        self,
        folders: list[_BatchFolder],
        narrow: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        if not folders:
            return create_empty_df(self.spark, self.schema)
        schema = StructType(list(self.schema)).add(_BATCH, LongType())
        df = self.spark.read.schema(schema).parquet(*map(self._path, folders))
        df = narrow(df) if narrow else df
        if self.keys and len(folders) > 1:
            latest_batch = F.max(_BATCH).over(Window.partitionBy(*self.keys))
            df = df.withColumn("_is_current", col(_BATCH) == latest_batch).filter(
                "_is_current"
            )
        return df.select(*self.schema.names)


def _get_folders_to_compact(folders: list[_BatchFolder]) -> list[_BatchFolder]:
    """Return the lowest-level folders if there are at least ``FAN_IN`` of them, otherwise an empty list."""
    candidates = [folder for folder in folders if folder.level == folders[-1].level]
    return candidates if len(candidates) >= FAN_IN else []
