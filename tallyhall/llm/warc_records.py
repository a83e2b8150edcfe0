"""Serialise and parse WARC 1.1 (ISO 28500) records, each compressed as a separate gzip member.

Three extension fields store data the standard does not cover: `Page-ID`, `Refers-To-Page-ID` and
`Payload-Length`, the size of the payload that a revisit record refers to.
"""

import gzip
import hashlib
import io
import string
import uuid
from collections.abc import Iterator, Mapping
from typing import Any, BinaryIO, NamedTuple
from urllib.parse import quote

_VERSION = b"WARC/1.1\r\n"
_BLANK_LINE = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class Capture(NamedTuple):
    """A fetched page. `digest` is the hex-encoded SHA-256 of its payload."""

    page_id: int | None
    digest: str
    url: str | None

    def record_id(self, date: str) -> str:
        """Return a deterministic record id derived from the capture and its `date`."""
        return _record_id(f"{date} {self.page_id} {self.digest} {self.url}")

    def target_uri(self) -> str:
        """Return the URL, percent-encoding any characters that could break a header line."""
        return quote(self.url or "about:blank", safe=string.punctuation)


def build_warcinfo_record(file_stem: str, date: str) -> bytes:
    """Build the warcinfo record written at the start of each file."""
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(f"{date} {file_stem}"),
        "WARC-Date": date,
        "Content-Type": "application/warc-fields",
    }
    return _encode_gzip_member(
        fields, b"software: tallyhall\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_record(
    capture: Capture, payload: bytes, original: Capture | None, date: str
) -> bytes:
    """Build a response record, or a revisit record without the payload if `original` is given."""
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": capture.record_id(date),
        "WARC-Date": date,
        "WARC-Target-URI": capture.target_uri(),
        "WARC-Payload-Digest": f"sha256:{capture.digest}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": capture.page_id,
    }
    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    if not original:
        return _encode_gzip_member(fields, http_headers + payload)
    revisit_fields = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": original.record_id(date),
        "WARC-Refers-To-Target-URI": original.target_uri(),
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": original.page_id,
        "Payload-Length": len(payload),
    }
    return _encode_gzip_member(fields | revisit_fields, http_headers)


def read_records(file: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the header fields and content block of each record. Raises `ValueError` on a corrupt record."""
    stream = io.BufferedReader(gzip.GzipFile(fileobj=file, mode="rb"))
    while version := stream.readline():
        if version != _VERSION:
            raise ValueError(f"Expected a WARC record, found {version[:40]!r}.")
        lines = (
            line.decode().removesuffix("\r\n")
            for line in iter(stream.readline, b"\r\n")
        )
        fields = dict(line.split(": ", 1) for line in lines)
        block = stream.read(int(fields["Content-Length"]))
        if stream.read(len(_BLANK_LINE)) != _BLANK_LINE or fields[
            "WARC-Block-Digest"
        ] != _digest(block):
            raise ValueError(
                f"The record {fields['WARC-Record-ID']} does not match its length or digest."
            )
        yield fields, block


def extract_http_payload(block: bytes) -> bytes:
    """Return the HTTP body from the content block of a response record."""
    return block.partition(_BLANK_LINE)[2]


def _encode_gzip_member(fields: Mapping[str, Any], block: bytes) -> bytes:
    fields = {
        **fields,
        "WARC-Block-Digest": _digest(block),
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        f"{name}: {value}" for name, value in fields.items() if value is not None
    ).encode()
    return gzip.compress(
        b"".join([_VERSION, header, _BLANK_LINE, block, _BLANK_LINE]),
        compresslevel=6,
        mtime=0,
    )


def _digest(content: bytes) -> str:
    return f"sha256:{hashlib.sha256(content).hexdigest()}"


def _record_id(name: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>"
