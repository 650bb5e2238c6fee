"""Serialise and parse WARC records, one per gzip member. Writes WARC 1.1; reads 1.0 and 1.1."""

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote

COMPRESSION_LEVEL = 3
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# WARC allows extension fields. These hold the page ID and, for a revisit, the original page's ID.
PAGE_ID = "Page-ID"
REFERS_TO_PAGE_ID = "Refers-To-Page-ID"

_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = zlib.MAX_WBITS | 16
_HEADER_FOLD = re.compile(r"\r\n[ \t]+")
_CHUNKED = re.compile(rb"\ntransfer-encoding:[ \t]*chunked", re.IGNORECASE)
_CHUNK_HEADER = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


@dataclass(frozen=True)
class Record:
    """A WARC record's header fields and content block."""

    fields: dict[str, str]
    block: bytes

    @classmethod
    def unpack(cls, member: bytes) -> "Record":
        """Parse a gzip member. Raises `ValueError` unless it contains exactly one record."""
        return cls.parse(gzip.decompress(member))

    @classmethod
    def parse(cls, content: bytes) -> "Record":
        """Parse uncompressed bytes. Raises `ValueError` unless they contain exactly one record."""
        header, _, rest = content.partition(_BLANK_LINE)
        version, *lines = _HEADER_FOLD.sub(" ", header.decode(errors="replace")).split(
            "\r\n"
        )
        field_parts = (line.partition(":") for line in lines)
        block = rest[: -len(_BLANK_LINE)]
        terminator = rest[-len(_BLANK_LINE) :]
        record = cls({name: value.strip() for name, _, value in field_parts}, block)
        is_complete = terminator == _BLANK_LINE and record.number(
            "Content-Length"
        ) == len(block)
        if not version.startswith("WARC/1.") or not is_complete:
            raise ValueError("not a complete WARC record")
        return record

    def pack(self) -> bytes:
        """Serialise the record as a gzip member."""
        fields = {**self.fields, "Content-Length": len(self.block)}
        header = "\r\n".join(
            ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
        )
        content = _BLANK_LINE.join([header.encode(), self.block, b""])
        return gzip.compress(content, COMPRESSION_LEVEL, mtime=0)

    def payload(self) -> bytes:
        """Return the dechunked HTTP body. Content encodings such as gzip are not decoded."""
        header, _, body = self.block.partition(_BLANK_LINE)
        return _decode_chunked_body(body) if _CHUNKED.search(header) else body

    def contradicts(self, expected_digest: str | None) -> bool:
        """Return whether the payload fails to match an `algorithm:value` digest.

        Returns False if the digest is missing or its algorithm is unknown. Crawlers encode the
        value in Base16 or Base32, and some hash the body before dechunking; all are accepted.
        """
        algorithm, _, value = (expected_digest or "").partition(":")
        algorithm = algorithm.lower().replace("-", "")
        if algorithm not in _DIGEST_ALGORITHMS:
            return False
        bodies = self.payload(), self.block.partition(_BLANK_LINE)[2]
        digests = (hashlib.new(algorithm, body).digest() for body in bodies)
        encoded = (
            encode(d)
            for d in digests
            for encode in (base64.b32encode, base64.b16encode)
        )
        return value.upper().rstrip("=") not in (
            d.decode().rstrip("=") for d in encoded
        )

    def field(self, name: str) -> str | None:
        """Return a field's value by case-insensitive name, or None if it is missing."""
        target = name.lower()
        return next(
            (value for key, value in self.fields.items() if key.lower() == target), None
        )

    def number(self, name: str) -> int | None:
        """Return a field's value as an integer, or None if it is missing or not an integer."""
        value = self.field(name) or ""
        return int(value) if value.removeprefix("-").isdecimal() else None


def scan(chunks: Iterator[bytes]) -> Iterator[tuple[Record, int, int]]:
    """Yield each record of a streamed file with the offset and length of its gzip member.

    Raises `ValueError` if the file is corrupt, truncated or not compressed record by record.
    """
    offset, length, parts = 0, 0, []
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    for chunk in chunks:
        while chunk:
            try:
                parts.append(decompressor.decompress(chunk))
            except zlib.error as error:
                raise ValueError(f"the record at byte {offset} is damaged") from error
            length += len(chunk) - len(decompressor.unused_data)
            chunk = decompressor.unused_data
            if decompressor.eof:
                yield Record.parse(b"".join(parts)), offset, length
                offset, length, parts = offset + length, 0, []
                decompressor = zlib.decompressobj(_GZIP_WBITS)
    if length:
        raise ValueError(f"the record at byte {offset} is cut off")


def digest(payload: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest of a payload."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def build_warcinfo_record(file_name: str, date: str) -> Record:
    """Build the `warcinfo` record that starts a WARC file."""
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(file_name),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return Record(fields, b"software: cardflow\r\nformat: WARC File Format 1.1\r\n")


def build_capture_record(
    page: dict, payload: bytes, original: dict | None, date: str
) -> Record:
    """Build a response record with the payload, or a revisit record if `original` is given.

    Both `page` and `original` have the keys `page_id` and `url`.
    """
    checksum = digest(payload)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page["page_id"], page["url"], checksum, date),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{checksum}",
        "Content-Type": "application/http; msgtype=response",
        PAGE_ID: page["page_id"],
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(
                original["page_id"], original["url"], checksum, date
            ),
            "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            REFERS_TO_PAGE_ID: original["page_id"],
        }
    header = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
    block = _BLANK_LINE.join([header % len(payload), b"" if original else payload])
    return Record(
        {name: str(value) for name, value in fields.items() if value is not None}, block
    )


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode a body that uses chunked transfer encoding.

    Some crawlers dechunk the body but keep the header; such a body is returned unchanged.
    """
    chunks, position = [], 0
    while header := _CHUNK_HEADER.match(body, position):
        size = int(header[1], 16)
        if size == 0:
            return b"".join(chunks)
        chunks.append(body[header.end() : header.end() + size])
        position = min(header.end() + size + len(b"\r\n"), len(body))
    return body


def _record_id(*key_parts: object) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts))}>"


def _target_uri(url: str | None) -> str:
    return quote(url, safe="%/:?#[]@!$&'()*+,;=") if url else "about:blank"
