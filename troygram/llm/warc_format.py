"""Read and write WARC 1.1 records in Zstandard files with an embedded dictionary.

A file starts with a skippable frame containing the dictionary, followed by one frame per record,
which allows random access to any record by its offset.
"""

import io
import struct
from collections.abc import Iterator, Mapping
from typing import BinaryIO

import zstandard

# The skippable frame's header layout and magic number, per the WARC Zstandard specification.
_FRAME_HEADER = "<II"
_DICTIONARY_MAGIC = 0x184D2A5D
_RECORD_END = b"\r\n\r\n"
_BUFFER_BYTES = 2**20

Record = tuple[dict[str, str], bytes]


class DamagedArchiveError(Exception):
    """Raised when an archive is truncated or its content does not match its headers."""


def serialize(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting header fields whose value is None."""
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return (
        f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + _RECORD_END
    )


def train_dictionary(samples: list[bytes], size: int) -> bytes:
    # The trainer needs a minimum number of samples, and repeating them to reach it is harmless.
    samples = samples * -(-16 // len(samples))
    return zstandard.train_dictionary(size, samples, k=512, d=8).as_bytes()


def build_dictionary_frame(dictionary: bytes) -> bytes:
    compressed = zstandard.ZstdCompressor(write_checksum=True).compress(dictionary)
    return struct.pack(_FRAME_HEADER, _DICTIONARY_MAGIC, len(compressed)) + compressed


def create_record_compressor(dictionary: bytes, level: int) -> zstandard.ZstdCompressor:
    dict_data = zstandard.ZstdCompressionDict(dictionary)
    return zstandard.ZstdCompressor(
        level=level, dict_data=dict_data, write_checksum=True
    )


def read_records(file: BinaryIO, offset: int | None = None) -> Iterator[Record]:
    """Yield each record's header fields (keyed by lowercase name) and content block.

    Reading starts at ``offset`` if given, otherwise at the first record.
    """
    decompressor = zstandard.ZstdDecompressor(dict_data=_read_dictionary(file))
    if offset is not None:
        file.seek(offset)
    frames = decompressor.stream_reader(file, read_across_frames=True, closefd=False)
    stream = io.BufferedReader(frames, _BUFFER_BYTES)
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise DamagedArchiveError("a record does not start with a WARC version")
        fields = {}
        while line := stream.readline().decode().rstrip("\r\n"):
            name, _, value = line.partition(":")
            fields[name.lower()] = value.strip(" \t")
        length = int(fields.get("content-length", 0))
        block = stream.read(length)
        if stream.read(len(_RECORD_END)) != _RECORD_END:
            raise DamagedArchiveError("a record is cut short")
        yield fields, block


def _read_dictionary(file: BinaryIO) -> zstandard.ZstdCompressionDict | None:
    header_bytes = struct.calcsize(_FRAME_HEADER)
    magic, size = struct.unpack(
        _FRAME_HEADER, file.read(header_bytes).ljust(header_bytes)
    )
    if magic != _DICTIONARY_MAGIC:
        file.seek(0)
        return None
    content = file.read(size)
    if content.startswith(zstandard.FRAME_HEADER):
        content = zstandard.decompress(content)
    return zstandard.ZstdCompressionDict(content)
