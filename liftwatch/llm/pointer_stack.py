"""A per-task stack of two-byte backpointers that keeps its top block in memory and spills the rest."""

from __future__ import annotations

import uuid
import zlib
from array import array

from liftwatch.sources.byte_files import locate


class PointerStack:
    """Spills each full block of ``block_size`` pointers to a compressed file in ``folder`` until it is needed.

    Spill files are unique to this stack, so retried or speculative task attempts never conflict.
    """

    def __init__(self, folder: str, block_size: int):
        self._folder, self._max_held = folder, block_size
        self._top, self._spilled = array("H"), []

    def __bool__(self) -> bool:
        return bool(self._top or self._spilled)

    def push(self, pointers: int) -> None:
        if len(self._top) >= self._max_held:
            file_system, path = locate(f"{self._folder}/pointers-{uuid.uuid4().hex}")
            with file_system.open_output_stream(path) as file:
                file.write(zlib.compress(self._top, 1))
            self._spilled.append((file_system, path))
            self._top = array("H")
        self._top.append(pointers)

    def pop(self) -> int:
        if not self._top:
            file_system, path = self._spilled.pop()
            with file_system.open_input_stream(path) as file:
                self._top.frombytes(zlib.decompress(file.read()))
            file_system.delete_file(path)
        return self._top.pop()

    def close(self) -> None:
        """Delete any remaining spill files, which would otherwise leak if the task exits early."""
        while self._spilled:
            file_system, path = self._spilled.pop()
            file_system.delete_file(path)
