"""Streaming decompression within a task. The file extension determines the codec."""

from __future__ import annotations

import bz2
import gzip
import io
import lzma
import sys
import zipfile
import zlib
from typing import BinaryIO

from pyspark import cloudpickle

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BLOCK_BYTES = 1 << 20
# Exceptions that the codecs raise for data they can't decompress. Encrypted zip files raise RuntimeError.
_CORRUPTION_ERRORS = (
    EOFError,
    OSError,
    ValueError,
    zlib.error,
    lzma.LZMAError,
    zipfile.BadZipFile,
    RuntimeError,
)


def _open_single_zip_member(file: BinaryIO) -> BinaryIO:
    archive = zipfile.ZipFile(file)
    [member] = (
        entry
        for entry in archive.infolist()
        if not (entry.is_dir() or entry.filename.startswith("__MACOSX/"))
    )
    return archive.open(member)


CODECS = {
    "gz": gzip.open,
    "bz2": bz2.open,
    "xz": lzma.open,
    "zip": _open_single_zip_member,
}


def is_intact(file: BinaryIO, codec: str) -> bool:
    """Return whether the whole file can be decompressed. File system errors propagate so that the task is retried."""
    reader = _ErrorTrackingReader(file)
    try:
        with CODECS[codec](reader) as stream:
            while stream.read(_BLOCK_BYTES):
                pass
    except _CORRUPTION_ERRORS:
        if reader.failure:
            raise reader.failure from None
        return False
    return True


class _ErrorTrackingReader(io.RawIOBase):
    """Records I/O errors to distinguish them from corrupt data, for which codecs raise the same exception types."""

    def __init__(self, file: BinaryIO):
        self._file, self.failure = file, None
        self.seek = file.seek
        self.seekable = file.seekable
        self.readable = file.readable

    def readinto(self, buffer: memoryview) -> int:
        try:
            return self._file.readinto(buffer)
        except OSError as error:
            self.failure = error
            raise
