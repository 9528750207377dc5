"""Serialize and parse WARC 1.1 (ISO 28500) with one gzip member per record."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

READ_BYTES = 1 << 14
MAX_HEADER_BYTES = 1 << 26

HEADER_TERMINATOR = b"\r\n\r\n"
GZIP_MAGIC = b"\x1f\x8b\x08"
GZIP_WBITS = 16 + zlib.MAX_WBITS

_CONTROL_CHAR_PATTERN = re.compile(r"[\x00-\x1f\x7f]")


class WarcRecord(NamedTuple):
    """A parsed archive record, with headers keyed by lowercase name.

    If ``error`` is set, the other fields hold whatever could be parsed.
    """

    offset: int
    headers: dict[str, str]
    http_status: int | None = None
    payload: bytes | None = None
    error: str | None = None


def format_sha1_digest(content: bytes) -> str:
    """Return the SHA-1 digest in the ``sha1:<base32>`` form customary in WARC headers."""
    return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"


def parse_digest(labelled_digest: str) -> tuple[str, bytes]:
    """Parse a base16 or base32 digest into its algorithm name and raw bytes."""
    label, _, value = labelled_digest.partition(":")
    hasher = hashlib.new(label.lower().replace("-", ""))
    if len(value) == 2 * hasher.digest_size and "=" not in value:
        return hasher.name, bytes.fromhex(value)
    return hasher.name, base64.b32decode(value + "=" * (-len(value) % 8), casefold=True)


def gzip_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record as one gzip member, adding length and digest and omitting null headers."""
    all_headers = {
        **headers,
        "WARC-Block-Digest": format_sha1_digest(block),
        "Content-Length": len(block),
    }
    lines = (
        f"{name}: {value}" for name, value in all_headers.items() if value is not None
    )
    # Escape control characters: a line break in a value would inject a new header.
    escaped_lines = (
        _CONTROL_CHAR_PATTERN.sub(lambda match: quote(match[0]), line) for line in lines
    )
    header_bytes = "\r\n".join(["WARC/1.1", *escaped_lines]).encode()
    return zlib.compress(
        b"".join([header_bytes, HEADER_TERMINATOR, block, HEADER_TERMINATOR]),
        wbits=GZIP_WBITS,
    )


def read_records(archive: BinaryIO) -> Iterator[WarcRecord]:
    """Yield an archive's records in order, keeping one in memory at a time.

    A corrupt member is yielded with ``error`` set, and reading resumes at the next member found.
    """
    offset, buffer = 0, b""
    while buffer := buffer or archive.read(READ_BYTES):
        member = _GzipMemberReader(archive, buffer)
        headers = {}
        try:
            if not member.is_exhausted():
                headers = _parse_headers(member.read_head())
                yield _validate_record(offset, headers, _read_block(member, headers))
            offset, buffer = offset + member.size, member.rest
        except (ValueError, zlib.error) as error:
            yield WarcRecord(offset, headers, error=str(error))
            offset, buffer = _find_next_member(archive, offset + 1)


class _GzipMemberReader:
    """Streaming reader that decompresses a single gzip member on demand."""

    def __init__(self, archive: BinaryIO, start: bytes):
        self._archive = archive
        self._waiting = start
        self._taken = len(start)
        self._inflater = zlib.decompressobj(GZIP_WBITS)
        self._ready = bytearray()

    @property
    def rest(self) -> bytes:
        """The bytes read from the archive past the end of this member."""
        return self._inflater.unused_data

    @property
    def size(self) -> int:
        """The compressed size, valid once the member is exhausted."""
        return self._taken - len(self.rest)

    def is_exhausted(self) -> bool:
        """Return whether the member is fully read. Reaching the end also verifies its CRC."""
        while not self._ready and not self._inflater.eof:
            self._inflate()
        return not self._ready

    def read_head(self) -> bytes:
        """Read the header section, up to the first blank line."""
        search_start = 0
        while (end := self._ready.find(HEADER_TERMINATOR, search_start)) < 0:
            if self._inflater.eof or len(self._ready) > MAX_HEADER_BYTES:
                raise ValueError("the header does not end")
            search_start = max(len(self._ready) - len(HEADER_TERMINATOR), 0)
            self._inflate()
        return self.read(end + len(HEADER_TERMINATOR))[:end]

    def read(self, size: int) -> bytes:
        """Read the next ``size`` bytes, or fewer if the member ends first."""
        while len(self._ready) < size and not self._inflater.eof:
            self._inflate()
        content = bytes(memoryview(self._ready)[:size])
        del self._ready[:size]
        return content

    def _inflate(self) -> None:
        decompressed = self._inflater.decompress(self._waiting, 4 * READ_BYTES)
        self._ready += decompressed
        self._waiting = self._inflater.unconsumed_tail
        if not (decompressed or self._waiting or self._inflater.eof):
            self._waiting = self._archive.read(READ_BYTES)
            self._taken += len(self._waiting)
            if not self._waiting:
                raise ValueError("the archive ends inside a record")


def _parse_headers(header_bytes: bytes) -> dict[str, str]:
    version, *lines = re.sub(
        r"\r\n[ \t]+", " ", header_bytes.decode(errors="replace")
    ).split("\r\n")
    if not version.startswith("WARC/"):
        raise ValueError("not a WARC record")
    fields = (line.partition(":") for line in lines)
    return {name.strip().lower(): value.strip() for name, _, value in fields}


def _read_block(member: _GzipMemberReader, headers: Mapping[str, str]) -> bytes:
    length = headers.get("content-length", "")
    if not length.isdecimal():
        raise ValueError("no valid Content-Length")
    block = member.read(int(length))
    if (
        member.read(len(HEADER_TERMINATOR)) != HEADER_TERMINATOR
        or not member.is_exhausted()
    ):
        raise ValueError("the member does not end where Content-Length says")
    return block


def _validate_record(offset: int, headers: dict[str, str], block: bytes) -> WarcRecord:
    status, payload = None, block
    if headers.get("content-type", "").startswith("application/http"):
        http_header, _, payload = block.partition(HEADER_TERMINATOR)
        status = (
            int(match[1])
            if (match := re.match(rb"HTTP/\S+ (\d{3})", http_header))
            else None
        )
    # A revisit's payload digest belongs to the record it refers to.
    payload = None if headers.get("warc-type") == "revisit" else payload
    for part, content in {"block": block, "payload": payload}.items():
        declared_digest = headers.get(f"warc-{part}-digest")
        if declared_digest and not _digest_matches(declared_digest, content):
            return WarcRecord(
                offset, headers, status, payload, f"the {part} digest does not match"
            )
    return WarcRecord(offset, headers, status, payload)


def _digest_matches(declared_digest: str, content: bytes | None) -> bool:
    try:
        algorithm, expected = parse_digest(declared_digest)
    except ValueError:
        return False
    return content is None or hashlib.new(algorithm, content).digest() == expected


def _find_next_member(archive: BinaryIO, offset: int) -> tuple[int, bytes]:
    """Return the offset and first bytes of the next candidate member; the bytes are empty at EOF."""
    archive.seek(offset)
    buffer = b""
    while chunk := archive.read(READ_BYTES):
        overlap = buffer[1 - len(GZIP_MAGIC) :]
        offset = offset + len(buffer) - len(overlap)
        buffer = overlap + chunk
        if (start := buffer.find(GZIP_MAGIC)) >= 0:
            return offset + start, buffer[start:]
    return offset, b""
