"""Read and write WARC 1.1 files (ISO 28500) as DataFrames with one row per record."""

import gzip
import io
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from linktally.llm.tasks import Columns, map_batches
from linktally.session import map_concurrently
from linktally.sinks.filesystem import Folder

RECORD_SCHEMA = (
    "record_id STRING, record_type STRING, date STRING, target_uri STRING, refers_to STRING, profile STRING, "
    "payload_digest STRING, content_type STRING, concurrent_to ARRAY<STRING>, http_head STRING, payload BINARY"
)
RECORDS_PER_FILE = 15_000

# WARC header names for the leading fields of `Record`, in field order.
_HEADERS = (
    "WARC-Record-ID",
    "WARC-Type",
    "WARC-Date",
    "WARC-Target-URI",
    "WARC-Refers-To",
    "WARC-Profile",
    "WARC-Payload-Digest",
    "Content-Type",
)
_CONCURRENT_TO = "WARC-Concurrent-To"
_CONTROL_CHARACTER = re.compile(r"[\x00-\x1f\x7f]")
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_GZIP_MAGIC, _GZIP_WINDOW = b"\x1f\x8b", 31
_MAX_BATCH_BYTES = 4 << 20


class Record(NamedTuple):
    """A WARC record. An HTTP message block is split into its head (excluding the blank line) and its payload."""

    record_id: str | None
    record_type: str | None
    date: str | None
    target_uri: str | None
    refers_to: str | None
    profile: str | None
    payload_digest: str | None
    content_type: str | None
    concurrent_to: list[str] | None
    http_head: str | None
    payload: bytes | None

    def encode(self) -> bytes:
        """Serialise the record to WARC format, omitting null fields and percent-encoding control characters in headers."""
        head = b"" if self.http_head is None else self.http_head.encode() + b"\r\n\r\n"
        block = head + (self.payload or b"")
        fields = [
            *zip(_HEADERS, self),
            *((_CONCURRENT_TO, linked_id) for linked_id in self.concurrent_to or ()),
        ]
        lines = "".join(
            [
                f"{name}: {_escape_control_characters(value)}\r\n"
                for name, value in fields
                if value is not None
            ]
        )
        return (
            f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode()
            + block
            + b"\r\n\r\n"
        )


def write_records(
    records: DataFrame, output_dir: str, records_per_file: int = RECORDS_PER_FILE
) -> None:
    """Write rows of `RECORD_SCHEMA` to a new directory as `.warc.gz` files, with one gzip member per record.

    Uses Spark's text writer, so any file system is supported and task retries leave no duplicate files. That writer
    always appends a line separator, so each member's trailing zero byte is stripped and then restored as the separator.
    """
    members = map_batches(
        records.select(*Record._fields), _compress_records, "member BINARY"
    )
    writer = members.select(members.member.cast("string")).write.option(
        "maxRecordsPerFile", records_per_file
    )
    writer.text(output_dir, compression="none", lineSep="\0")
    output = Folder(records.sparkSession, output_dir)
    map_concurrently(
        records.sparkSession,
        lambda name: output.rename(name, f"{name.removesuffix('.txt')}.warc.gz"),
        output.names(),
    )


def read_records(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read records from the `.warc` and `.warc.gz` files in a directory. A corrupt file raises an error with its path.

    Each task holds one raw file in memory at a time and decompresses it record by record.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(input_dir)
    )
    return map_batches(files.select("path", "content"), _parse_files, RECORD_SCHEMA)


def parse_records(stream: BinaryIO) -> Iterator[Record]:
    """Parse records from an uncompressed WARC stream of any version."""
    for line in stream:
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"expected a record, not {line[:40]!r}")
        fields = _parse_fields(stream)
        (length,) = map(int, fields["content-length"])
        if length < 0 or len(block := stream.read(length)) < length:
            raise ValueError("a record is cut off")
        *header_values, content_type = (
            values[0] if (values := fields.get(name.lower())) else None
            for name in _HEADERS
        )
        yield Record(
            *header_values,
            content_type,
            fields[_CONCURRENT_TO.lower()],
            *_split_block(block, content_type),
        )


def _parse_fields(stream: BinaryIO) -> dict[str, list[str]]:
    fields, values = defaultdict(list), [""]
    while (line := stream.readline().decode(errors="replace").rstrip("\r\n")) != "":
        if line[0] in " \t":
            values[-1] += f" {line.strip()}"
        else:
            name, _, value = line.partition(":")
            values = fields[name.lower()]
            values.append(value.strip())
    return fields


def _split_block(block: bytes, content_type: str | None) -> tuple[str | None, bytes]:
    if not (content_type or "").lower().startswith("application/http"):
        return None, block
    head, *payload = _BLANK_LINE.split(block, maxsplit=1)
    return head.decode(errors="replace"), b"".join(payload)


def _escape_control_characters(value: str) -> str:
    return (
        value
        if value.isprintable()
        else _CONTROL_CHARACTER.sub(lambda match: quote(match[0]), value)
    )


def _compress_records(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        rows = zip(*(column.to_pylist() for column in batch.columns))
        yield (
            [
                _ensure_trailing_zero_byte(
                    zlib.compress(Record(*row).encode(), 1, _GZIP_WINDOW)
                )[:-1]
                for row in rows
            ],
        )


def _ensure_trailing_zero_byte(member: bytes) -> bytes:
    """Append an empty gzip member unless the last byte (the uncompressed size's high byte) is zero, as below 16 MiB."""
    return member + zlib.compress(b"", 1, _GZIP_WINDOW) if member[-1] else member


def _parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for file in (row for batch in batches for row in batch.to_pylist()):
        stream = io.BytesIO(file["content"])
        buffer = []
        buffered_bytes = 0
        if file["content"].startswith(_GZIP_MAGIC):
            stream = io.BufferedReader(gzip.GzipFile(fileobj=stream), 1 << 16)
        try:
            for record in parse_records(stream):
                buffer.append(record)
                buffered_bytes += len(record.payload) + 1024
                if buffered_bytes >= _MAX_BATCH_BYTES:
                    yield list(zip(*buffer))
                    buffer, buffered_bytes = [], 0
        except (ValueError, EOFError, OSError, zlib.error) as error:
            raise ValueError(f"{file['path']} is damaged: {error}") from error
        if buffer:
            yield list(zip(*buffer))
