"""Stream WARC 1.1 records in chunks, without loading whole payloads into memory."""

import base64
import hashlib
import zlib
from collections.abc import Iterable, Iterator, Mapping
from typing import BinaryIO

_RECORD_END = b"\r\n\r\n"
_MAX_HEADER_BYTES = 16 << 20
_GZIP_WBITS = 31
_GZIP_LEVEL = 4


class ArchiveError(ValueError):
    """Raised when a record is truncated, malformed, or does not match its declared length or digest."""


def format_warc_digest(sha1_hex: str) -> str:
    """Format a hex SHA-1 as a base32 WARC digest header value."""
    return f"sha1:{base64.b32encode(bytes.fromhex(sha1_hex)).decode()}"


def write_record(
    file: BinaryIO, headers: Mapping[str, object], block: Iterable[bytes]
) -> int:
    """Write one record as a separate gzip member and return its compressed size in bytes. Null headers are omitted."""
    compressor = zlib.compressobj(_GZIP_LEVEL, wbits=_GZIP_WBITS)
    header_lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    bytes_written = file.write(
        compressor.compress(f"WARC/1.1\r\n{header_lines}\r\n".encode())
    )
    for chunk in block:
        bytes_written += file.write(compressor.compress(chunk))
    return bytes_written + file.write(
        compressor.compress(_RECORD_END) + compressor.flush()
    )


def read_records(stream: BinaryIO, chunk_bytes: int) -> Iterator[dict]:
    """Yield each record's payload from an uncompressed stream as one or more chunks.

    Each chunk has the payload's running length and SHA-1. The last chunk also has the record's
    `headers`, keyed by lowercase name, and is yielded only after the record passes validation.
    """
    while version := stream.readline(_MAX_HEADER_BYTES):
        if not version.strip():
            continue
        if not version.startswith(b"WARC/"):
            raise ArchiveError(f"A record starts with {version[:40]!r}")
        headers, _ = _read_headers(stream, _MAX_HEADER_BYTES)
        record_id = headers.get("warc-record-id", "").strip("<>")
        if not headers.get("content-length", "").isdecimal():
            raise ArchiveError(f"Record {record_id} does not give its length")
        payload_bytes = int(headers["content-length"])
        if headers.get("content-type", "").startswith("application/http"):
            payload_bytes -= _read_headers(
                stream, min(payload_bytes, _MAX_HEADER_BYTES)
            )[1]

        digest = hashlib.sha1()
        for chunk_no, offset in enumerate(range(0, max(payload_bytes, 1), chunk_bytes)):
            read_size = min(chunk_bytes, payload_bytes - offset)
            data = stream.read(read_size)
            if len(data) < read_size:
                raise ArchiveError(f"Record {record_id} is cut short")
            digest.update(data)
            is_last = offset + read_size == payload_bytes
            if is_last and not _digest_matches(headers, digest.hexdigest()):
                raise ArchiveError(f"Record {record_id} does not match its digest")
            yield {
                "record_id": record_id,
                "chunk_no": chunk_no,
                "data": data,
                "bytes_so_far": offset + read_size,
                "digest_so_far": digest.hexdigest(),
                "headers": headers if is_last else None,
            }


def _read_headers(stream: BinaryIO, max_bytes: int) -> tuple[dict[str, str], int]:
    """Parse header fields up to the next empty line and return them with the number of bytes read."""
    fields, name, bytes_read = {}, None, 0
    while line := stream.readline(max_bytes - bytes_read):
        bytes_read += len(line)
        text = line.decode(errors="replace").rstrip("\r\n")
        if not text:
            break
        if text[0] in " \t" and name:
            fields[name] += " " + text.strip()
        else:
            name, _, value = text.partition(":")
            fields[name := name.lower()] = value.strip(" \t")
    return fields, bytes_read


def _digest_matches(headers: Mapping[str, str], sha1_hex: str) -> bool:
    """Check the declared SHA-1 payload digest, if any.

    Revisit, segmented and truncated records always pass, as their digest covers content they do not contain.
    """
    declared = headers.get("warc-payload-digest", "").lower()
    is_partial = headers.get("warc-type") == "revisit" or headers.keys() & {
        "warc-truncated",
        "warc-segment-number",
    }
    if is_partial or not declared.startswith("sha1:"):
        return True
    return declared in (format_warc_digest(sha1_hex).lower(), f"sha1:{sha1_hex}")
