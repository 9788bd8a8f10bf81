"""A Spark data source for folders with one file per well. Unlike Spark's file sources, it accepts any file name."""

from __future__ import annotations

import json
import sys
from collections.abc import Iterable, Iterator, Mapping
from fnmatch import fnmatchcase

from pyarrow.fs import FileSelector
from pyspark import cloudpickle
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    EqualTo,
    Filter,
    In,
    InputPartition,
)
from pyspark.sql.types import StructType

from liftwatch.sources.byte_files import locate

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class WellFileSource(DataSource):
    """Returns one row per ``<well><suffix>`` file that matches ``pattern`` in ``folders``, a JSON list.

    Each folder is listed by one task. With ``pushdown``, which must also be enabled on the session, a filter
    on well names looks up those files directly instead. Spark 4.1 retains a pushed filter for all other uses
    of the same loaded DataFrame, so reload it for each use.
    """

    @classmethod
    def name(cls) -> str:
        return "well_files"

    def schema(self) -> str:
        return "well string, path string, size bigint, modified bigint"

    def reader(self, schema: StructType) -> DataSourceReader:
        return (
            PushdownFileListingReader
            if self.options.get("pushdown") == "true"
            else FileListingReader
        )(self.options)


class FileListingReader(DataSourceReader):
    def __init__(self, options: Mapping[str, str]):
        self.folders = json.loads(options["folders"])
        self.pattern = options["pattern"]
        self.suffix = options["suffix"]
        self.wells: set[str] | None = None

    def partitions(self) -> list[InputPartition]:
        return [InputPartition(folder) for folder in self.folders]

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        file_system, folder = locate(partition.value)
        well_paths = [
            f"{folder}/{well}{self.suffix}"
            for well in self.wells or ()
            if "/" not in well
        ]
        for file in file_system.get_file_info(
            FileSelector(folder) if self.wells is None else well_paths
        ):
            name = file.base_name
            if (
                file.is_file
                and name.endswith(self.suffix)
                and fnmatchcase(name, self.pattern)
            ):
                yield name.removesuffix(
                    self.suffix
                ), f"{partition.value}/{name}", file.size, file.mtime_ns


class PushdownFileListingReader(FileListingReader):
    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for predicate in filters:
            if isinstance(predicate, EqualTo | In) and predicate.attribute == ("well",):
                requested_wells = set(
                    predicate.value if isinstance(predicate, In) else [predicate.value]
                ) - {None}
                self.wells = (
                    requested_wells
                    if self.wells is None
                    else self.wells & requested_wells
                )
            else:
                yield predicate
