"""Read WARC files (ISO 28500) into a DataFrame with one row per record."""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator
from typing import BinaryIO

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hiremill.llm.arrays import map_rows

RECORD_SCHEMA = """
    record_id STRING, warc_type STRING, target_uri STRING, warc_date TIMESTAMP, profile STRING,
    payload_digest STRING, warc_etag STRING, truncated STRING, http_status INT,
    http_headers ARRAY<STRUCT<name STRING, value STRING>>, payload BINARY"""

# WARC headers that populate the leading columns of RECORD_SCHEMA, in order.
_WARC_HEADER_FIELDS = (
    *("warc-record-id", "warc-type", "warc-target-uri", "warc-date", "warc-profile"),
    *("warc-payload-digest", "warc-etag", "warc-truncated"),
)
_RECORD_BATCH_SIZE = 64


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read all ``.warc`` and ``.warc.gz`` files under ``path`` into ``RECORD_SCHEMA`` rows.

    Each task holds one raw file (up to 2 GB) in memory and decompresses it record by record.
    Missing fields are null. Truncated or invalid WARC files raise an error.
    """

    def parse_files(files: Iterator[tuple]) -> Iterator[tuple]:
        for name, content in files:
            stream = io.BytesIO(content)
            yield from _parse_records(
                name, gzip.open(stream) if content[:2] == b"\x1f\x8b" else stream
            )

    options = {"pathGlobFilter": "*.{warc,warc.gz}", "recursiveFileLookup": True}
    files = spark.read.load(path, "binaryFile", **options).select("path", "content")
    schema = RECORD_SCHEMA.replace("TIMESTAMP", "STRING")
    records = map_rows(files, parse_files, schema, _RECORD_BATCH_SIZE)
    return records.withColumn("warc_date", col("warc_date").try_cast("timestamp"))


def _parse_records(file_name: str, stream: BinaryIO) -> Iterator[tuple]:
    for line in stream:
        if line.isspace():
            continue
        fields = {name.lower(): value for name, value in _parse_headers(stream)}
        length = fields.get("content-length", "")
        if not (line.startswith(b"WARC/") and length.isdecimal()):
            raise ValueError(
                f"{file_name} has no valid record before byte {stream.tell()}"
            )
        block = stream.read(int(length))
        if len(block) < int(length):
            raise ValueError(f"{file_name} ends within a record")
        yield *map(fields.get, _WARC_HEADER_FIELDS), *_parse_http_response(block)


def _parse_http_response(
    block: bytes,
) -> tuple[int | None, list[tuple[str, str]] | None, bytes]:
    if not block.startswith(b"HTTP/"):
        return None, None, block
    message = io.BytesIO(block)
    status = message.readline().partition(b" ")[2][:3]
    return (
        int(status) if status.isdigit() else None,
        _parse_headers(message),
        message.read(),
    )


def _parse_headers(stream: BinaryIO) -> list[tuple[str, str]]:
    """Parse (name, value) pairs up to the next empty line, unfolding indented continuations."""
    headers: list[tuple[str, str]] = []
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if headers and line[0] in " \t":
            headers[-1] = headers[-1][0], f"{headers[-1][1]} {line.strip()}"
        else:
            name, _, value = line.partition(":")
            headers.append((name.strip(), value.strip()))
    return headers
