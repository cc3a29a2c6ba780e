"""Archiving of web pages as WARC files, with deduplication of large payloads."""

import base64
import hashlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    make_valid_utf8,
    sha1,
    sha2,
    struct,
    unhex,
)

from curbline.llm import shared_files, warc_records
from curbline.llm.batches import text_slices
from curbline.llm.warc_source import HEADERS, read_warc
from curbline.operators.skew import lookup
from curbline.storage import files
from curbline.storage.commits import CommitLog
from curbline.storage.scratch import materialize

# Below this payload size, a revisit record saves a negligible amount of space.
MIN_REVISIT_BYTES = 1000

# Roll over to a new archive at this size, since each file is read by a single task.
FILE_BYTES = 128 * 2**20

# The WARC profile URI for a revisit whose payload is identical to that of an earlier record.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def write_archives(
    pages: DataFrame,
    path: str,
    *,
    captured_at: datetime | None = None,
    compress: bool = True,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    file_bytes: int = FILE_BYTES,
) -> list[str]:
    """Publish one record per row of ``page_id``, ``url`` and ``html``, and return the file paths.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the largest id is
    written as a response record and the rest as revisit records that refer to it. Null ids sort
    lowest, and rows tied for the largest id are all responses. Null HTML is treated as empty, a
    null URL becomes ``about:blank``, and other columns are ignored. Only the returned files are
    committed, so files left behind by failed tasks are harmless.
    """
    spark = pages.sparkSession
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = coalesce(col("html").cast("binary"), lit(b""))
    captures = pages.select(
        col("page_id").cast("bigint"),
        make_valid_utf8(coalesce("url", lit("about:blank"))).alias("url"),
        payload.alias("payload"),
    ).withColumn("content", unhex(sha2("payload", 256)))
    originals = (
        captures.where(length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max(struct("page_id", "url")).alias("original"), count("*").alias("n"))
        .where(col("n") > 1)
    )
    captures = lookup(captures, originals.drop("n"), ["content"]).drop("content")

    with CommitLog(spark, files.qualify_path(spark, path)).snapshot() as commit:
        output_dir = commit.path("archives")

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            records = (
                _serialize_record(date, **row)
                for batch in batches
                for row_slice in text_slices(batch["payload"])
                for row in batch[row_slice].to_pylist()
            )
            for file_name in _write_files(records, output_dir, compress, file_bytes):
                yield pa.record_batch({"file": [file_name]})

        commit.write("files", captures.mapInArrow(write_partition, "file string"))
    return list_published_archives(spark, path)


def list_published_archives(spark: SparkSession, path: str) -> list[str]:
    """List the files most recently published under ``path`` by ``write_archives``."""
    commit_log = CommitLog(spark, files.qualify_path(spark, path))
    commits = commit_log.current()
    file_names = (
        commit_log.read("files", commits, "file string").toArrow()["file"].to_pylist()
    )
    return [f"{commits[-1].path('archives')}/{name}" for name in sorted(file_names)]


def build_inventory(spark: SparkSession, archives: str | list[str]) -> DataFrame:
    """List all response and revisit records, resolving each revisit to its original payload.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest`` (hex SHA-1 of the payload as read),
    ``record_type``, ``refers_to`` (the original page id, for revisits) and ``url``. If a revisit's
    response is not in these archives, its ``refers_to``, size and digest are null.
    """

    def read_by_type(record_type: str, *columns: str) -> DataFrame:
        columns = ("record_type", "page_id", "url", *columns)
        return read_warc(
            spark, archives, columns=columns, where=col("record_type") == record_type
        )

    responses = read_by_type("response", "record_id", "payload").withColumns(
        {
            "payload_bytes": length("payload").cast("bigint"),
            "payload_digest": sha1("payload"),
        }
    )
    responses = materialize(responses.drop("payload"), "responses")
    revisits = read_by_type("revisit", "refers_to_record")
    revisits = materialize(
        revisits.withColumnRenamed("refers_to_record", "record_id"), "revisits"
    )

    originals = lookup(
        responses, revisits.select("record_id").distinct(), ["record_id"], "semi"
    )
    originals = originals.dropDuplicates(["record_id"]).select(
        "record_id",
        "payload_bytes",
        "payload_digest",
        col("page_id").alias("refers_to"),
    )
    inventory = responses.unionByName(lookup(revisits, originals, ["record_id"]), True)
    return inventory.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def _serialize_record(
    date: str, page_id: int | None, url: str, payload: bytes, original: dict | None
):
    digest = "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
    is_revisit = original is not None and original["page_id"] != page_id
    header_values = {
        "record_type": "revisit" if is_revisit else "response",
        "record_id": _record_id(date, digest, page_id, url),
        "date": date,
        "url": url,
        "page_id": page_id,
        "payload_digest": digest,
        "profile": _IDENTICAL_PAYLOAD_PROFILE if is_revisit else None,
        "refers_to_record": (
            _record_id(date, digest, **original) if is_revisit else None
        ),
        "content_type": "application/http; msgtype=response",
    }
    headers = {
        HEADERS[name]: value
        for name, value in header_values.items()
        if value is not None
    }
    block = _HTTP_HEAD % len(payload) + (b"" if is_revisit else payload)
    return warc_records.serialize(headers, block)


def _record_id(date: str, digest: str, page_id: int | None, url: str) -> str:
    """Build a deterministic id so that a revisit can reference a record written by another task."""
    return f"<{uuid5(NAMESPACE_URL, f'{date} {digest} {page_id} {url}').urn}>"


def _write_files(
    records: Iterator[bytes], output_dir: str, compress: bool, file_bytes: int
) -> Iterator[str]:
    for first_record in records:
        file_name = f"{uuid4().hex}.warc{'.gz' if compress else ''}"
        with shared_files.create(f"{output_dir}/{file_name}") as file:
            for record in chain([first_record], records):
                file.write(warc_records.compressed(record) if compress else record)
                if file.tell() >= file_bytes:
                    break
        yield file_name
