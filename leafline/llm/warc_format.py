"""Encode and decode WARC 1.1 records in Zstandard archives, per the IIPC ``.warc.zst`` proposal.

An archive may begin with a skippable frame containing an optionally compressed dictionary. Each
record is stored in its own frame, which allows random access by offset.
"""

import base64
import hashlib
import struct
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import BinaryIO, NamedTuple

import zstandard

# Magic numbers for data frames, the dictionary frame and all skippable frames.
FRAME_MAGIC = 0xFD2FB528
DICTIONARY_MAGIC = 0x184D2A5D
SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)

VERSIONS = ("WARC/1.0", "WARC/1.1")
MANDATORY_FIELDS = ("warc-record-id", "content-length", "warc-date", "warc-type")

DICTIONARY_BYTES = 32 << 10
_TRAINING_BYTES = 1 << 20
_MIN_TRAINING_RECORDS = 16
_READ_BYTES = 16 << 10
_BLANK_LINE = b"\r\n\r\n"


class CorruptArchiveError(ValueError):
    """Raised when an archive or one of its records is malformed."""


class Frame(NamedTuple):
    """A frame's byte offset, compressed length and decompressed content."""

    offset: int
    length: int
    content: bytes


def format_record(fields: dict[str, str | None], block: bytes) -> bytes:
    """Serialize a record, omitting None fields and adding the block's length and digest."""
    fields = fields | {
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Length": len(block),
    }
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return b"".join(
        ["\r\n".join([VERSIONS[-1], *lines]).encode(), _BLANK_LINE, block, _BLANK_LINE]
    )


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Parse and validate a record, returning its fields (keyed by lowercase name) and block."""
    header, separator, body = record.partition(_BLANK_LINE)
    unfolded = (
        header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    version, *lines = unfolded.split("\r\n")
    if version not in VERSIONS or not separator:
        raise CorruptArchiveError("no WARC header")
    parts = [line.partition(":") for line in lines]
    if not all(colon for _, colon, _ in parts):
        raise CorruptArchiveError("a header line without a colon")
    fields = {name.lower(): value.strip() for name, _, value in parts}

    for name in MANDATORY_FIELDS:
        if name not in fields:
            raise CorruptArchiveError(f"no {name} field")
    block = body[: -len(_BLANK_LINE)]
    terminator = body[-len(_BLANK_LINE) :]
    length = fields["content-length"]
    if not length.isdecimal() or int(length) != len(block) or terminator != _BLANK_LINE:
        raise CorruptArchiveError(f"content-length {length} does not fit the frame")
    check_digest(fields.get("warc-block-digest"), block)
    return fields, block


def check_digest(expected_digest: str | None, content: bytes) -> None:
    """Raise if ``content`` does not match the expected ``algorithm:value`` (hex or base32)."""
    algorithm, _, value = (expected_digest or "").lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, content).digest()
        if value != digest.hex() and value.rstrip("=") != _encode_base32(digest):
            raise CorruptArchiveError(f"wrong {algorithm} digest")


def write_frames(sink: BinaryIO, records: Iterable[bytes]) -> int:
    """Write a dictionary trained on the first records, then every record. Return the count."""
    records = iter(records)
    samples = []
    sample_bytes = 0
    while sample_bytes < _TRAINING_BYTES and (record := next(records, None)):
        samples.append(record)
        sample_bytes += len(record)
    dictionary = _train_dictionary(samples)
    compressed_dict = zstandard.compress(dictionary.as_bytes())
    sink.write(
        struct.pack("<II", DICTIONARY_MAGIC, len(compressed_dict)) + compressed_dict
    )

    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
    n_records = 0
    for record in chain(samples, records):
        sink.write(compressor.compress(record))
        n_records += 1
    return n_records


def read_frames(source: BinaryIO) -> Iterator[Frame]:
    """Decode an archive's data frames one at a time, using its dictionary if present."""
    decompressor = zstandard.ZstdDecompressor()
    offset, buffer = 0, b""
    while buffer := _fill_buffer(8, buffer, source):
        if len(buffer) < 8:
            raise CorruptArchiveError("cut off within a frame header")
        magic, size = struct.unpack_from("<II", buffer)
        try:
            if magic in SKIPPABLE_MAGICS:
                length = 8 + size
                if len(buffer := _fill_buffer(length, buffer, source)) < length:
                    raise CorruptArchiveError("cut off within a skippable frame")
                if magic == DICTIONARY_MAGIC and offset == 0:
                    decompressor = _create_decompressor(buffer[8:length])
                buffer = buffer[length:]
            else:
                content, length, buffer = _decode_frame(decompressor, buffer, source)
                yield Frame(offset, length, content)
        except zstandard.ZstdError as error:
            raise CorruptArchiveError(str(error)) from error
        offset += length


def _fill_buffer(min_bytes: int, buffer: bytes, source: BinaryIO) -> bytes:
    while len(buffer) < min_bytes and (
        chunk := source.read(max(_READ_BYTES, len(buffer)))
    ):
        buffer += chunk
    return buffer


def _decode_frame(
    decompressor: zstandard.ZstdDecompressor, buffer: bytes, source: BinaryIO
) -> tuple[bytes, int, bytes]:
    """Decode one frame and return its content, compressed length and any unconsumed bytes."""
    decoder = decompressor.decompressobj()
    parts = [decoder.decompress(buffer)]
    bytes_read = len(buffer)
    while not decoder.eof:
        if not (chunk := source.read(_READ_BYTES)):
            raise CorruptArchiveError("cut off within a frame")
        parts.append(decoder.decompress(chunk))
        bytes_read += len(chunk)
    return b"".join(parts), bytes_read - len(decoder.unused_data), decoder.unused_data


def _create_decompressor(dictionary: bytes) -> zstandard.ZstdDecompressor:
    if dictionary.startswith(struct.pack("<I", FRAME_MAGIC)):
        dictionary = zstandard.ZstdDecompressor().decompressobj().decompress(dictionary)
    return zstandard.ZstdDecompressor(
        dict_data=zstandard.ZstdCompressionDict(dictionary)
    )


def _train_dictionary(samples: list[bytes]) -> zstandard.ZstdCompressionDict:
    """Train a dictionary, repeating samples as needed because the trainer rejects too few."""
    prefixes = [sample[:DICTIONARY_BYTES] for sample in samples]
    training_samples = prefixes * -(-_MIN_TRAINING_RECORDS // len(samples))
    return zstandard.train_dictionary(
        DICTIONARY_BYTES, training_samples, k=200, d=8, f=16
    )


def _encode_base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode().lower().rstrip("=")
