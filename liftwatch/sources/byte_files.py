"""File access from Python tasks, using Arrow file systems."""

from __future__ import annotations

import re
import sys

from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import cloudpickle

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maps Hadoop URI schemes to their Arrow equivalents.
_SCHEME_ALIASES = {"s3a": "s3", "s3n": "s3"}
_FILE_SYSTEM_CACHE: dict[str, tuple[FileSystem, str]] = {}


def locate(uri: str) -> tuple[FileSystem, str]:
    """Return the file system and path for a URI from `storage.resolve_uri`. The path is treated literally."""
    scheme, host, path = re.fullmatch(
        r"([\w+.-]+):(?://([^/]*))?(.*)", uri, re.DOTALL
    ).groups("")
    if scheme == "file":
        return LocalFileSystem(), path
    if (
        root := f"{_SCHEME_ALIASES.get(scheme, scheme)}://{host}/"
    ) not in _FILE_SYSTEM_CACHE:
        _FILE_SYSTEM_CACHE[root] = FileSystem.from_uri(root)
    file_system, bucket = _FILE_SYSTEM_CACHE[root]
    return file_system, bucket.rstrip("/") + path
