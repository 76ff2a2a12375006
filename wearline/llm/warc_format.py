"""WARC 1.1 records in Zstandard files: a dictionary in a leading skippable frame, then one frame per record."""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

import zstandard

# Magic numbers for a Zstandard frame, the first of the sixteen skippable frame types, and the dictionary frame.
_FRAME_MAGIC = 0xFD2FB528
_SKIPPABLE_MAGIC = 0x184D2A50
_DICTIONARY_MAGIC = 0x184D2A5D
_SKIPPABLE_HEADER_BYTES = 8
FRAME_START = struct.pack("<I", _FRAME_MAGIC)
EMPTY_FRAME = struct.pack("<II", _SKIPPABLE_MAGIC, 0)
_MAX_DICTIONARY_BYTES = 16 << 20

_VERSIONS = (b"WARC/1.0", b"WARC/1.1")
_REQUIRED_HEADERS = ("warc-record-id", "warc-type", "warc-date", "content-length")
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_BLANK_LINE = b"\r\n\r\n"
_HEADER_FOLD_PATTERN = re.compile(r"\r\n[ \t]+")
_DATE_PATTERN = re.compile(r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?")

_READ_BYTES = 1 << 20
# Decompress in small chunks so that a decompression bomb cannot overshoot the size limit by much.
_FEED_BYTES = 2048


class CorruptRecordError(ValueError):
    """Raised when a frame cannot be decoded or does not contain exactly one well-formed record."""


class Record(NamedTuple):
    """The record parsed from the frame at `offset`, with lowercase header names, or the `error` if it is corrupt."""

    offset: int
    headers: dict[str, str]
    block: bytes | None
    error: str | None = None


def digest(data: bytes, algorithm: str = "sha1") -> str:
    """Return a digest in the `algorithm:base32` format used by WARC headers."""
    return f"{algorithm}:{base64.b32encode(hashlib.new(algorithm, data).digest()).decode()}"


def serialize_message(
    first_line: str, headers: Mapping[str, object], body: bytes
) -> bytes:
    lines = [first_line, *(f"{name}: {value}" for name, value in headers.items())]
    return "\r\n".join(lines).encode() + _BLANK_LINE + body


def split_message(data: bytes) -> tuple[bytes, dict[str, str], bytes]:
    """Split a WARC or HTTP message into its first line, headers and body. Repeated headers are joined by commas."""
    head, separator, body = data.partition(_BLANK_LINE)
    if not separator:
        raise CorruptRecordError("the headers do not end")
    first_line, _, fields = head.partition(b"\r\n")
    headers: dict[str, str] = {}
    for line in filter(
        None,
        _HEADER_FOLD_PATTERN.sub(" ", fields.decode(errors="replace")).split("\r\n"),
    ):
        name, colon, value = line.partition(":")
        if not colon:
            raise CorruptRecordError("a header line has no colon")
        name = name.strip().lower()
        value = value.strip(" \t")
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    return first_line, headers, body


def serialize_record(headers: Mapping[str, object], block: bytes) -> bytes:
    all_headers = {
        **headers,
        "WARC-Block-Digest": digest(block),
        "Content-Length": len(block),
    }
    return serialize_message("WARC/1.1", all_headers, block) + _BLANK_LINE


def build_dictionary_frame(dictionary: bytes) -> bytes:
    compressed = zstandard.compress(dictionary)
    return struct.pack("<II", _DICTIONARY_MAGIC, len(compressed)) + compressed


def parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a record into its headers and block, validating its version, headers, length and digest."""
    version, headers, body = split_message(data)
    if version not in _VERSIONS:
        raise CorruptRecordError("the record does not begin with a known WARC version")
    if missing := [name for name in _REQUIRED_HEADERS if not headers.get(name)]:
        raise CorruptRecordError(f"missing header: {', '.join(missing)}")
    if not _DATE_PATTERN.fullmatch(headers["warc-date"]):
        raise CorruptRecordError("WARC-Date is not a date")
    if not re.fullmatch("[0-9]{1,18}", headers["content-length"]):
        raise CorruptRecordError("Content-Length is not a number")
    length = int(headers["content-length"])
    if body[length:] != _BLANK_LINE:
        raise CorruptRecordError(
            f"Content-Length is {length}, but the record does not end there"
        )
    block = body[:length]
    algorithm, _, expected = headers.get("warc-block-digest", "").lower().partition(":")
    if algorithm in _DIGEST_ALGORITHMS:
        actual = hashlib.new(algorithm, block).digest()
        if expected.rstrip("=") not in (
            base64.b32encode(actual).decode().lower().rstrip("="),
            actual.hex(),
        ):
            raise CorruptRecordError("the block does not match WARC-Block-Digest")
    return headers, block


def read_records(stream: BinaryIO, max_record_bytes: int) -> Iterator[Record]:
    """Yield every record in an archive. Corrupt data yields an error record, and reading resumes at the next frame."""
    source = _PeekableStream(stream)
    try:
        decoder = zstandard.ZstdDecompressor(dict_data=_read_dictionary(source))
    except (CorruptRecordError, zstandard.ZstdError) as error:
        yield Record(0, {}, None, f"unusable dictionary: {error}")
        return
    while source.peek(1):
        offset = source.offset
        try:
            magic, size = _peek_skippable_header(source)
            if magic >> 4 == _SKIPPABLE_MAGIC >> 4:
                source.skip(_SKIPPABLE_HEADER_BYTES + size)
            else:
                yield Record(
                    offset,
                    *parse_record(_read_frame(source, decoder, max_record_bytes)),
                )
        except CorruptRecordError as error:
            yield Record(offset, {}, None, str(error))


class _PeekableStream:
    """A stream wrapper that supports lookahead and buffers only unconsumed bytes."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._ahead = bytearray()
        self.offset = 0

    def peek(self, size: int, skip: int = 0) -> bytes:
        while len(self._ahead) < skip + size and (
            chunk := self._stream.read(_READ_BYTES)
        ):
            self._ahead += chunk
        return bytes(self._ahead[skip : skip + size])

    def skip(self, size: int) -> None:
        while size:
            if not (n_bytes := len(self.peek(min(size, _READ_BYTES)))):
                raise CorruptRecordError("the archive ends inside a frame")
            del self._ahead[:n_bytes]
            self.offset, size = self.offset + n_bytes, size - n_bytes

    def skip_to_next_frame(self) -> None:
        self.skip(1)
        while (
            position := (buffer := self.peek(_READ_BYTES)).find(FRAME_START)
        ) < 0 and buffer:
            self.skip(max(1, len(buffer) - len(FRAME_START) + 1))
        self.skip(max(position, 0))


def _peek_skippable_header(source: _PeekableStream) -> tuple[int, int]:
    """Parse the next bytes as a skippable frame header (magic number, size) without consuming them."""
    return struct.unpack(
        "<II",
        source.peek(_SKIPPABLE_HEADER_BYTES).ljust(_SKIPPABLE_HEADER_BYTES, b"\0"),
    )


def _read_dictionary(source: _PeekableStream) -> zstandard.ZstdCompressionDict | None:
    """Read the archive's leading dictionary, if any, decompressing it if necessary."""
    magic, size = _peek_skippable_header(source)
    if magic != _DICTIONARY_MAGIC:
        return None
    if size > _MAX_DICTIONARY_BYTES:
        raise CorruptRecordError(f"its frame claims {size} bytes")
    source.skip(_SKIPPABLE_HEADER_BYTES)
    data = source.peek(size)
    if data.startswith(FRAME_START):
        data, _ = _decode(source, zstandard.ZstdDecompressor(), _MAX_DICTIONARY_BYTES)
    source.skip(size)
    return zstandard.ZstdCompressionDict(data)


def _read_frame(
    source: _PeekableStream, decoder: zstandard.ZstdDecompressor, max_bytes: int
) -> bytes:
    try:
        data, size = _decode(source, decoder, max_bytes)
    except (CorruptRecordError, zstandard.ZstdError) as error:
        source.skip_to_next_frame()
        raise CorruptRecordError(str(error)) from error
    source.skip(size)
    return data


def _decode(
    source: _PeekableStream, decoder: zstandard.ZstdDecompressor, max_bytes: int
) -> tuple[bytes, int]:
    """Decompress the next frame without consuming it, and return its content and compressed size."""
    frame_decoder = decoder.decompressobj()
    data = bytearray()
    bytes_read = 0
    while not frame_decoder.eof:
        if not (chunk := source.peek(_FEED_BYTES, bytes_read)):
            raise CorruptRecordError("the archive ends inside a frame")
        data += frame_decoder.decompress(chunk)
        bytes_read += len(chunk)
        if len(data) > max_bytes:
            raise CorruptRecordError(f"the frame holds more than {max_bytes} bytes")
    return bytes(data), bytes_read - len(frame_decoder.unused_data)
