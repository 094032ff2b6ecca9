"""Serialize and parse WARC 1.1 records. Each is a separate gzip member, so it can be read by its byte range."""

import base64
import hashlib
import uuid
import zlib
from string import punctuation
from urllib.parse import quote

_GZIP_WBITS = 31
_END_OF_HEADERS = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _serialize_record(headers: dict[str, object], block: bytes) -> bytes:
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers.items()),
        f"Content-Length: {len(block)}",
    ]
    compressor = zlib.compressobj(level=1, wbits=_GZIP_WBITS)
    return (
        compressor.compress(
            "\r\n".join(lines).encode() + _END_OF_HEADERS + block + _END_OF_HEADERS
        )
        + compressor.flush()
    )


def _format_digest(digest: bytes) -> str:
    return "sha1:" + base64.b32encode(digest).decode()


class RecordWriter:
    """Serializes the WARC records of one crawl. Record ids are derived from the crawl id and the page id."""

    def __init__(self, crawl_id: uuid.UUID, date: str):
        self._crawl = crawl_id
        self._date = date

    def _id(self, record_key: object) -> str:
        return f"<{uuid.uuid5(self._crawl, str(record_key)).urn}>"

    def _headers(self, record_type: str, record_key: object) -> dict[str, object]:
        return {
            "WARC-Type": record_type,
            "WARC-Record-ID": self._id(record_key),
            "WARC-Date": self._date,
        }

    def opening(self, filename: str) -> bytes:
        """Serialize the ``warcinfo`` record that describes an archive file."""
        headers = self._headers("warcinfo", filename) | {
            "WARC-Filename": filename,
            "Content-Type": "application/warc-fields",
        }
        return _serialize_record(
            headers, b"software: ledgerfold\r\nformat: WARC File Format 1.1\r\n"
        )

    def page(
        self,
        page_id: int,
        url: str | None,
        payload: bytes,
        digest: bytes,
        refers_to: int | None,
    ) -> bytes:
        """Serialize a response record or, if ``refers_to`` is set, a revisit of that page with no payload."""
        headers = self._headers(
            "response" if refers_to is None else "revisit", page_id
        ) | {
            "WARC-Target-URI": quote(url, punctuation) if url else "about:blank",
            "WARC-Payload-Digest": _format_digest(digest),
            "Page-ID": page_id,
            "Content-Type": "application/http; msgtype=response",
        }
        http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
        if refers_to is None:
            return _serialize_record(headers, http_headers.encode() + payload)
        revisit_headers = {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": self._id(refers_to),
            "Refers-To-Page-ID": refers_to,
        }
        return _serialize_record(headers | revisit_headers, http_headers.encode())


def parse_record(member: bytes) -> tuple[int, str, str, int | None, bytes | None]:
    """Parse a gzip member into (page_id, url, record_type, refers_to, payload). Raise if it is corrupt."""
    raw_headers, _, body = zlib.decompress(member, _GZIP_WBITS).partition(
        _END_OF_HEADERS
    )
    headers = dict(
        line.split(": ", 1) for line in raw_headers.decode().split("\r\n")[1:]
    )
    metadata = int(headers["Page-ID"]), headers["WARC-Target-URI"], headers["WARC-Type"]
    if headers["WARC-Type"] == "revisit":
        return *metadata, int(headers["Refers-To-Page-ID"]), None
    payload = body[
        body.index(_END_OF_HEADERS)
        + len(_END_OF_HEADERS) : int(headers["Content-Length"])
    ]
    if _format_digest(hashlib.sha1(payload).digest()) != headers["WARC-Payload-Digest"]:
        raise ValueError(f"the payload of page {metadata[0]} does not have its digest")
    return *metadata, None, payload
