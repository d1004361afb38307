"""Read and write web archives in the WARC 1.1 format."""

import io
import re
import zlib
from collections.abc import Iterator, Mapping
from datetime import UTC, datetime
from functools import partial
from itertools import chain, count
from typing import BinaryIO

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from quakelight.functions.columns import with_columns_once, aggregate_by
from quakelight.llm.tables import checkpoint, repartition_if_small
from quakelight.llm.task_files import (
    BUFFER_BYTES,
    create_output_dir,
    create_file,
    open_file,
)

ARCHIVE_BYTES = 2**30
BATCH_BYTES = 2**23
DAMAGED = "damaged"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BASE32_DIGITS = (
    "0123456789ABCDEFGHIJKLMNOPQRSTUV",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
)
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_MAX_LINE_BYTES = 2**24
_CHUNKED_ENCODING = re.compile(rb"\ntransfer-encoding:[^\n]*chunked", re.IGNORECASE)
_CHUNK_SIZE = re.compile(rb"(?:\A|\r?\n)([0-9a-fA-F]{1,15})[ \t]*(?:;[^\n]*)?\r?\n")

# Output columns that map directly to a single WARC header field.
_HEADER_FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "target_uri": "warc-target-uri",
    "date": "warc-date",
    "refers_to": "warc-refers-to",
    "declared_digest": "warc-payload-digest",
    "content_type": "content-type",
}
_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "position": pa.int64(),
        **dict.fromkeys(_HEADER_FIELDS, pa.string()),
        "concurrent_to": pa.list_(pa.string()),
        "other_fields": pa.map_(pa.string(), pa.string()),
        "http_head": pa.string(),
        "payload": pa.binary(),
    }
)


def base32_digest(sha1_hex: Column) -> Column:
    """Convert a hex SHA-1 digest to the uppercase Base32 used in WARC files, 40 bits at a time."""
    groups = (
        F.lpad(F.conv(F.substring(sha1_hex, start, 10), 16, 32), 8, "0")
        for start in range(1, 40, 10)
    )
    return F.translate(F.concat(*groups), *_BASE32_DIGITS)


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write pages to WARC files in ``folder`` and return one row per file written.

    Each page produces a request, a response and a metadata record holding its id. The payload is ``html`` encoded as
    UTF-8, or empty if null. Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id
    (nulls last) gets the response record, and the others get revisit records with no payload. Each record is a
    separate gzip member. A null ``url`` is written as ``about:blank``, and line breaks in URLs are percent-encoded.
    Duplicate rows produce identical records, including their record ids.
    """
    folder = create_output_dir(pages.sparkSession, folder)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payloads = repartition_if_small(pages).selectExpr(
        "page_id",
        r"replace(replace(coalesce(url, 'about:blank'), '\r', '%0D'), '\n', '%0A') AS uri",
        "CAST(coalesce(html, '') AS BINARY) AS payload",
    )
    captures = with_columns_once(
        with_columns_once(payloads, sha1="sha1(payload)"),
        capture=f"md5(concat_ws(' ', '{date}', sha1, coalesce(string(page_id), ''), uri))",
    )
    records = _serialize_captures(
        captures.join(_find_revisits(captures, min_revisit_bytes), "capture", "left"),
        date,
    )
    write_partition = partial(
        _write_partition, folder=folder, archive_bytes=archive_bytes
    )
    return checkpoint(
        records.mapInArrow(
            write_partition, "archive string, n_records bigint, n_bytes bigint"
        )
    )


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files under ``path`` into one row per record. Files may be of any size.

    HTTP messages are split into ``http_head`` and ``payload``; any other block is used as the payload. Chunked
    transfer encoding is decoded, but compressed bodies are not decompressed. Header fields without a dedicated column
    go into ``other_fields`` with lowercase keys. A truncated or corrupt file yields its records up to that point,
    followed by a row of type ``damaged`` with the ``error`` in ``other_fields``.
    """
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter="*.{warc,warc.gz}"
    )
    return (
        reader.load(path)
        .select("path")
        .mapInArrow(_read_partition, from_arrow_schema(_RECORD_SCHEMA))
    )


def _find_revisits(captures: DataFrame, min_bytes: int) -> DataFrame:
    """Map each capture with a duplicate payload to its ``original``. Only digests are shuffled, never payloads."""
    digests = checkpoint(
        captures.where(F.octet_length("payload") >= min_bytes).drop("payload")
    )
    original_expr = "min(struct(page_id IS NULL AS unnamed, page_id, capture, uri))"
    originals = checkpoint(
        aggregate_by(digests, ["sha1"], original=original_expr, n="count(*)").where(
            "n > 1"
        )
    )
    revisits = digests.join(originals, "sha1").where("capture != original.capture")
    return checkpoint(revisits.select("capture", "original").distinct())


def _record_id(capture_col: str, record_index: int) -> Column:
    """Build a name-based UUID from a capture's MD5 digest. The variant digit distinguishes the capture's records."""
    groups = (
        F.substring(capture_col, start, length)
        for start, length in ((1, 8), (9, 4), (14, 3), (18, 3), (21, 12))
    )
    prefixes = ("<urn:uuid:", "-", "-3", f"-{8 + record_index:x}", "-")
    return F.concat(*chain.from_iterable(zip(map(F.lit, prefixes), groups)), F.lit(">"))


def _format_header(
    start_line: Column | str, fields: Mapping[str, Column | str]
) -> Column:
    """Format a WARC or HTTP header, omitting null fields."""
    lines = (
        F.concat(F.lit(f"{name}: "), F.lit(value).cast("string"))
        for name, value in fields.items()
    )
    return F.concat_ws("\r\n", F.lit(start_line), *lines, F.lit("\r\n")).cast("binary")


def _serialize_captures(captures: DataFrame, date: str) -> DataFrame:
    """Serialize each capture's request, response and metadata records to binary columns."""
    uri = F.col("uri")
    is_revisit = F.col("original").isNotNull()
    host, target = (
        F.regexp_extract(uri, r"://([^/?#]*)/?([^#]*)", group) for group in (1, 2)
    )
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": F.octet_length("payload"),
    }
    blocks = captures.withColumns(
        {
            "request": _format_header(
                F.concat(F.lit("GET /"), target, F.lit(" HTTP/1.1")), {"Host": host}
            ),
            "response": F.concat(
                _format_header("HTTP/1.1 200 OK", http_fields),
                F.when(is_revisit, b"").otherwise(F.col("payload")),
            ),
            "metadata": F.expr(
                r"CAST(coalesce(concat('page-id: ', page_id, '\r\n'), '') AS BINARY)"
            ),
        }
    )
    concurrent_to = {"WARC-Concurrent-To": _record_id("capture", 1)}
    fields_by_block = {
        "request": {
            "WARC-Type": "request",
            **concurrent_to,
            "Content-Type": "application/http;msgtype=request",
        },
        "response": {
            "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
            "WARC-Payload-Digest": F.concat(
                F.lit("sha1:"), base32_digest(F.col("sha1"))
            ),
            "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
            "WARC-Refers-To": _record_id("original.capture", 1),
            "WARC-Refers-To-Target-URI": F.col("original.uri"),
            "WARC-Refers-To-Date": F.when(is_revisit, date),
            "Content-Type": "application/http;msgtype=response",
        },
        "metadata": {
            "WARC-Type": "metadata",
            **concurrent_to,
            "Content-Type": "application/warc-fields",
        },
    }

    def build_record(index: int, block: str) -> Column:
        common = {
            "WARC-Record-ID": _record_id("capture", index),
            "WARC-Date": date,
            "WARC-Target-URI": uri,
        }
        header = _format_header(
            "WARC/1.1",
            {
                **common,
                **fields_by_block[block],
                "Content-Length": F.octet_length(block),
            },
        )
        return F.concat(header, F.col(block), F.lit(b"\r\n\r\n")).alias(block)

    return blocks.select(
        *(build_record(index, block) for index, block in enumerate(fields_by_block))
    )


def _write_partition(
    batches: Iterator[pa.RecordBatch], folder: str, archive_bytes: int
) -> Iterator[pa.RecordBatch]:
    captures = chain.from_iterable(
        zip(*(column.to_numpy(zero_copy_only=False) for column in batch.columns))
        for batch in batches
    )
    for file_index, first_capture in enumerate(captures):
        path = f"{folder}/part-{TaskContext.get().partitionId():07d}-{file_index:04d}.warc.gz"
        n_records = 0
        with create_file(path) as stream:
            for records in chain([first_capture], captures):
                stream.write(
                    b"".join(
                        zlib.compress(record, 1, _GZIP_WBITS) for record in records
                    )
                )
                n_records, n_bytes = n_records + len(records), stream.tell()
                if n_bytes >= archive_bytes:
                    break
        yield pa.record_batch(
            {"archive": [path], "n_records": [n_records], "n_bytes": [n_bytes]}
        )


def _read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
        for row in _read_file(path):
            rows.append(row)
            buffered_bytes += 1024 + len(row.get("payload", b""))
            if buffered_bytes >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


class _GzipMemberReader(io.RawIOBase):
    """Decompresses concatenated gzip members. Corrupt data raises only after all preceding data has been read."""

    def __init__(self, source: BinaryIO):
        self._source = source
        self._member = None
        self._input = b""

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        while True:
            compressed = self._input or self._source.read(2**14)
            if not compressed and self._member is None:
                return 0
            member = self._member or zlib.decompressobj(_GZIP_WBITS)
            decompressed = member.decompress(compressed, len(buffer))
            self._member, self._input = (
                (None, member.unused_data)
                if member.eof
                else (member, member.unconsumed_tail)
            )
            if decompressed:
                buffer[: len(decompressed)] = decompressed
                return len(decompressed)
            if not compressed and not member.eof:
                raise ValueError("the file ends inside a gzip member")


def _read_file(path: str) -> Iterator[dict]:
    """Yield a file's records. Storage errors propagate instead of counting as corruption, so Spark retries the task."""
    with open_file(path) as source:
        stream = io.BufferedReader(
            _GzipMemberReader(source) if path.endswith(".gz") else source, BUFFER_BYTES
        )
        for position in count():
            location = {"archive": path, "position": position}
            try:
                record = _read_record(stream)
            except (ValueError, zlib.error) as error:
                yield {
                    **location,
                    "record_type": DAMAGED,
                    "other_fields": {"error": str(error)},
                }
                return
            if record is None:
                return
            yield record | location


def _read_record(stream: BinaryIO) -> dict | None:
    while (line := stream.readline(_MAX_LINE_BYTES)).isspace():
        pass
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise ValueError("a record does not begin with its WARC version")
    fields, concurrent_to, name = {}, [], ""
    while (
        line := stream.readline(_MAX_LINE_BYTES).decode(errors="replace").rstrip("\r\n")
    ):
        if line[0] in " \t":
            fields[name] = f"{fields.get(name, '')} {line.strip()}".lstrip()
            continue
        name, _, value = line.partition(":")
        if (name := name.lower()) == "warc-concurrent-to":
            concurrent_to.append(value.strip())
        else:
            fields[name] = value.strip()
    length = fields.pop("content-length", "")
    if (
        not length.isdecimal()
        or int(length) >= 2**31
        or len(block := stream.read(int(length))) < int(length)
    ):
        raise ValueError("a record is cut off or has no usable length")

    record = {
        column: fields.pop(field, None) for column, field in _HEADER_FIELDS.items()
    }
    if (record["content_type"] or "").lower().startswith("application/http"):
        line_ending = (
            b"\r\n" if block[: block.find(b"\n") + 1].endswith(b"\r\n") else b"\n"
        )
        http_head, _, block = block.partition(2 * line_ending)
        record["http_head"] = http_head.decode(errors="replace")
        if _CHUNKED_ENCODING.search(http_head):
            block = _decode_chunked_body(block)
    return record | {
        "concurrent_to": concurrent_to,
        "other_fields": fields,
        "payload": block,
    }


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode HTTP chunked transfer encoding. Return the body unchanged if it can't be parsed to the final chunk."""
    chunks, offset = [], 0
    while match := _CHUNK_SIZE.match(body, offset):
        if not (size := int(match[1], 16)):
            return b"".join(chunks)
        offset = match.end() + size
        chunks.append(body[match.end() : offset])
    return body
