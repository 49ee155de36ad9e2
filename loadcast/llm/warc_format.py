"""Serialization of WARC 1.1 records and Zstandard archives with an embedded dictionary.

An archive starts with a skippable frame containing a dictionary trained on its own records. Each
record is compressed as a separate frame to allow random access by offset, while the dictionary
recovers most of the savings of compressing the records together.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator, Mapping, Sequence
from urllib.parse import quote

import zstandard

DICTIONARY_MAGIC = 0x184D2A5D
EXTENSION_MAGIC = 0x184D2A50
MAX_DICTIONARY_BYTES = 112_640

_SKIPPABLE_FRAME_HEADER = struct.Struct("<II")
_MIN_DICTIONARY_BYTES = 1024
_MIN_SAMPLES = 16
_CHUNK_BYTES = 2**15
_READ_STEP = 2**13
_BLANK_LINE = b"\r\n\r\n"
_UNSAFE_IN_URI = re.compile(r"[\x00-\x20\x7f]")


def sha1_base32(content: bytes) -> str:
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def header_uri(url: str) -> str:
    """Percent-encode spaces and control characters, which would break a header line."""
    return _UNSAFE_IN_URI.sub(lambda match: quote(match[0]), url)


def build_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize header ``fields`` and a content ``block`` as a record, omitting None values."""
    fields = {
        **fields,
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return (
        "\r\n".join(["WARC/1.1", *lines]).encode() + _BLANK_LINE + block + _BLANK_LINE
    )


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a record into its header fields, keyed by lowercase name, and its content block."""
    header, _, rest = record.partition(_BLANK_LINE)
    version, *lines = header.decode().split("\r\n")
    split_lines = (line.partition(":") for line in lines)
    fields = {name.lower(): value.strip(" \t") for name, _, value in split_lines}
    length = int(fields.get("content-length", -1))
    if not version.startswith("WARC/1.") or length < 0 or rest[length:] != _BLANK_LINE:
        raise ValueError("A frame does not hold exactly one WARC record.")
    return fields, rest[:length]


def http_payload(block: bytes) -> bytes:
    return block.partition(_BLANK_LINE)[2]


def skippable_frame(magic: int, content: bytes) -> bytes:
    return _SKIPPABLE_FRAME_HEADER.pack(magic, len(content)) + content


def train_dictionary(
    records: Sequence[bytes], level: int
) -> zstandard.ZstdCompressionDict:
    """Train a dictionary on the full content of all records, splitting long ones into chunks."""
    total_bytes = sum(map(len, records))
    samples = [
        record[start : start + _CHUNK_BYTES]
        for record in records
        for start in range(0, len(record), _CHUNK_BYTES)
    ]
    # Training fails with too few samples, so repeat them for very small archives.
    samples *= -(-_MIN_SAMPLES // len(samples))
    dict_size = min(MAX_DICTIONARY_BYTES, max(_MIN_DICTIONARY_BYTES, total_bytes // 50))
    return zstandard.train_dictionary(
        dict_size, samples, k=1024, d=8, split_point=1.0, level=level
    )


def compress_archive(records: Sequence[bytes], level: int) -> bytes:
    dictionary = train_dictionary(records, level)
    compressor = zstandard.ZstdCompressor(level, dictionary, write_checksum=True)
    compressed_dict = zstandard.ZstdCompressor(level, write_checksum=True).compress(
        dictionary.as_bytes()
    )
    frames = [
        skippable_frame(DICTIONARY_MAGIC, compressed_dict),
        *map(compressor.compress, records),
    ]
    return b"".join(frames)


def decompress_archive(archive: bytes) -> Iterator[tuple[int, int, bytes]]:
    """Yield each record's offset, compressed length and bytes. Raises on a corrupt archive."""
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    while offset < len(archive):
        if len(archive) - offset < _SKIPPABLE_FRAME_HEADER.size:
            raise ValueError("The archive is cut off.")
        start, (magic, size) = offset, _SKIPPABLE_FRAME_HEADER.unpack_from(
            archive, offset
        )
        if magic & ~0xF == EXTENSION_MAGIC:
            offset += _SKIPPABLE_FRAME_HEADER.size + size
            if offset > len(archive):
                raise ValueError("The archive is cut off.")
            if magic == DICTIONARY_MAGIC:
                decompressor = _create_decompressor(archive[offset - size : offset])
            continue
        frame, parts = decompressor.decompressobj(), []
        while not frame.eof:
            if not (chunk := archive[offset : offset + _READ_STEP]):
                raise ValueError("The archive is cut off.")
            parts.append(frame.decompress(chunk))
            offset += len(chunk) - len(frame.unused_data)
        yield start, offset - start, b"".join(parts)


def _create_decompressor(dictionary: bytes) -> zstandard.ZstdDecompressor:
    if dictionary.startswith(zstandard.FRAME_HEADER):
        dictionary = zstandard.ZstdDecompressor().decompressobj().decompress(dictionary)
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
