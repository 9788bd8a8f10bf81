"""Serialization of WARC 1.1 records, and the ``.warc.zst`` Zstandard framing with an embedded dictionary."""

from __future__ import annotations

import base64
import hashlib
import io
import string
import struct
from collections.abc import Iterator, Mapping, Sequence
from typing import BinaryIO
from urllib.parse import quote

import zstandard

RESPONSE, REVISIT = "response", "revisit"
# The standard WARC profile for a revisit whose payload is identical to an earlier one.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
# The skippable dictionary frame starts with this magic number, followed by the dictionary's length.
DICTIONARY_MAGIC = 0x184D2A5D
_FRAME_HEAD, _FRAME_HEAD_BYTES = "<II", 8
_BLANK_LINE = b"\r\n\r\n"
# A dictionary only saves space if it is much smaller than its training sample.
_SAMPLE_TO_DICTIONARY_RATIO = 16


def pack_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, adding the block digest and content length and omitting fields that are None."""
    fields = {
        **fields,
        "WARC-Block-Digest": labelled_digest(block),
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return b"".join([header.encode(), _BLANK_LINE, block, _BLANK_LINE])


def unpack_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields, keyed by lowercase name, and its block. Raise ValueError if malformed."""
    while version := stream.readline():
        fields, name = {}, ""
        while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
            if line[0] in " \t":
                fields[name] = f"{fields.get(name, '')} {line.strip()}"
            else:
                raw_name, _, value = line.partition(":")
                name = raw_name.lower()
                fields[name] = value.strip()
        if (
            not version.startswith(b"WARC/")
            or not fields.get("content-length", "").isdecimal()
        ):
            raise ValueError(f"Not the head of a WARC record: {version[:40]!r}")
        block = stream.read(int(fields["content-length"]))
        if stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
            raise ValueError(f"The record {fields.get('warc-record-id')} is cut short")
        yield fields, block


def build_http_header(n_bytes: int) -> bytes:
    return (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
        % n_bytes
        + _BLANK_LINE
    )


def extract_payload(fields: Mapping[str, str], block: bytes) -> bytes:
    """Return the body if the block is an HTTP message, otherwise the whole block."""
    return (
        block.partition(_BLANK_LINE)[2]
        if fields.get("content-type", "").startswith("application/http")
        else block
    )


def labelled_digest(content: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"


def percent_encode_url(url: str | None) -> str:
    """Percent-encode spaces, control characters and non-ASCII characters so a URL can't corrupt a record header."""
    return quote(url or "about:blank", safe=string.punctuation)


def build_dictionary(
    records: Sequence[bytes], max_bytes: int
) -> zstandard.ZstdCompressionDict | None:
    """Train a compression dictionary, or return None if there are too few records."""
    size = min(max_bytes, sum(map(len, records)) // _SAMPLE_TO_DICTIONARY_RATIO)
    try:
        return zstandard.train_dictionary(
            size, list(records), k=min(size, 1024), d=8, f=18, split_point=1.0
        )
    except zstandard.ZstdError:
        return None


def pack_dictionary_frame(dictionary: zstandard.ZstdCompressionDict) -> bytes:
    compressed = zstandard.ZstdCompressor(write_checksum=True).compress(
        dictionary.as_bytes()
    )
    return struct.pack(_FRAME_HEAD, DICTIONARY_MAGIC, len(compressed)) + compressed


def read_dictionary(file: BinaryIO) -> zstandard.ZstdDecompressor:
    """Return a decompressor and leave the file at its first record. The dictionary may be raw, compressed or absent."""
    magic, size = struct.unpack(
        _FRAME_HEAD, file.read(_FRAME_HEAD_BYTES).ljust(_FRAME_HEAD_BYTES)
    )
    if magic != DICTIONARY_MAGIC:
        file.seek(0)
        return zstandard.ZstdDecompressor()
    content = file.read(size)
    if content.startswith(zstandard.FRAME_HEADER):
        content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(content))


class FrameReader(io.RawIOBase):
    """Stream an archive's decompressed frames. Unlike the zstandard reader, this detects a truncated final frame."""

    def __init__(self, file: BinaryIO):
        self._pieces = self._decompress(file)
        self._piece = memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        self._piece = self._piece or memoryview(next(filter(None, self._pieces), b""))
        size = min(len(buffer), len(self._piece))
        buffer[:size], self._piece = self._piece[:size], self._piece[size:]
        return size

    @staticmethod
    def _decompress(file: BinaryIO) -> Iterator[bytes]:
        decompressor = read_dictionary(file)
        frame = None
        compressed = b""
        while compressed := compressed or file.read(io.DEFAULT_BUFFER_SIZE):
            frame = frame or decompressor.decompressobj()
            yield frame.decompress(compressed)
            frame, compressed = (None, frame.unused_data) if frame.eof else (frame, b"")
        if frame:
            raise ValueError("The archive is cut short")
