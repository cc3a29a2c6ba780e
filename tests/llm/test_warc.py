"""WARC read and write tests. All pages and archives, including corrupt ones, are synthetic."""

import gzip
import hashlib
import io
import random
from pathlib import Path

import pytest
from pyspark.sql.functions import col, expr, spark_partition_id

from curbline.llm import jobs, jobs_sql, warc, warc_records
from curbline.llm.warc_records import compressed, read_records, serialize
from curbline.llm.warc_source import read_warc
from curbline.sources.local import inline_table
from tests.llm.support import with_conflicting_columns
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_matches_sql,
    collect_sorted_rows,
    settings,
)

PAGE_SCHEMA = "page_id bigint, url string, html string"

BLOCKS = [
    b"",
    b"WARC/1.1\r\nContent-Length: 0\r\n\r\n\r\n\r\n",
    random.Random(1).randbytes(50_000),
]
RECORDS = [
    serialize({"WARC-Type": "resource", "Page-ID": i}, b) for i, b in enumerate(BLOCKS)
]
ARCHIVES = {
    "plain": b"".join(RECORDS),
    "sized members": b"".join(map(compressed, RECORDS)),
    "unsized members": b"".join(map(gzip.compress, RECORDS)),
    "mixed members": compressed(RECORDS[0]) + gzip.compress(b"".join(RECORDS[1:])),
}


def test_sample_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        jobs.page_archives(spark, sample_dir), sample_dir, jobs_sql.PAGE_ARCHIVES
    )


@pytest.mark.parametrize("kind", ARCHIVES)
def test_reads_each_archive_format_and_rejects_truncated_data(kind):
    data = ARCHIVES[kind]
    assert [record.block() for record in read_records(io.BytesIO(data))] == BLOCKS
    assert [r.headers["page-id"] for r in read_records(io.BytesIO(data))] == [
        "0",
        "1",
        "2",
    ]
    with pytest.raises((ValueError, EOFError)):
        list(read_records(io.BytesIO(data[:-100])))


def test_sized_members_are_valid_gzip():
    assert gzip.decompress(ARCHIVES["sized members"]) == ARCHIVES["plain"]


def test_decodes_chunked_payload_unless_already_decoded():
    headers = b"HTTP/1.1 200 OK\r\ntransfer-encoding:\r\n Chunked\r\n\r\n"
    assert (
        warc_records.http_payload(headers + b"2;x\r\nab\r\n1\r\nc\r\n0\r\n\r\n")
        == b"abc"
    )
    assert warc_records.http_payload(headers + b"<p>\r\n") == b"<p>\r\n"


@pytest.mark.parametrize(
    ("compress", "session"), [(True, {}), (False, LARGE_DATA_SETTINGS)]
)
def test_edge_case_pages_round_trip(spark, tmp_path, compress, session):
    def make_inventory_row(page_id, html, refers_to=None):
        record_type = "response" if refers_to is None else "revisit"
        payload = html.encode()
        return (
            page_id,
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            record_type,
            refers_to,
        )

    large_html = "é" * 500
    small_html = "x" * 999
    huge_html = "\r\n\r\nWARC/1.1\0" * 300_000
    rows = [(i, "http://a/", large_html) for i in (*range(12), 11, None)]
    rows += [
        (20, None, small_html),
        (21, "a\r\nWARC-Type: x", small_html),
        (22, "", None),
        (-23, "é", huge_html),
    ]
    pages_df = with_conflicting_columns(
        inline_table(spark, rows, PAGE_SCHEMA), "payload", "content", "original"
    )
    with settings(spark, session):
        archives = warc.write_archives(
            pages_df, str(tmp_path), compress=compress, file_bytes=1
        )
        actual = collect_sorted_rows(warc.build_inventory(spark, archives).drop("url"))
    assert len(archives) == len(rows)
    assert actual == [
        make_inventory_row(-23, huge_html),
        *(make_inventory_row(i, large_html, refers_to=11) for i in range(11)),
        *[make_inventory_row(11, large_html)] * 2,
        *(make_inventory_row(i, small_html) for i in (20, 21)),
        make_inventory_row(22, ""),
        make_inventory_row(None, large_html, refers_to=11),
    ]


def test_handles_empty_input(spark, tmp_path):
    archives = warc.write_archives(inline_table(spark, [], PAGE_SCHEMA), str(tmp_path))
    assert (
        archives == []
        and collect_sorted_rows(warc.build_inventory(spark, archives)) == []
    )


def test_filtered_or_pruned_payloads_are_not_decompressed(spark, tmp_path):
    corrupt_record = bytearray(
        compressed(serialize({"WARC-Type": "request"}, BLOCKS[2]))
    )
    corrupt_record[-5000:-4000] = bytes(1000)
    Path(tmp_path, "a.warc.gz").write_bytes(corrupt_record + compressed(RECORDS[1]))

    filtered_df = read_warc(
        spark, str(tmp_path), where=col("record_type") == "resource"
    )
    assert [row.payload for row in filtered_df.collect()] == [BLOCKS[1]]
    headers_df = read_warc(spark, str(tmp_path), columns=["record_type"])
    assert collect_sorted_rows(headers_df) == [("request",), ("resource",)]
    with pytest.raises(Exception, match="decompressing"):
        read_warc(spark, str(tmp_path)).collect()


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    path = tmp_path_factory.mktemp("some archives")
    for page_id, url in [
        (1, "http://a/x"),
        (2, "http://b/y"),
        (3, None),
        ("junk", "ftp://a/y"),
    ]:
        headers = {"Page-ID": page_id} | ({"warc-target-uri": url} if url else {})
        (path / f"{page_id}.warc").write_bytes(serialize(headers, b"x" * 1000))
    (path / "notes.txt").write_text("not an archive")
    return str(path)


@pytest.mark.parametrize(
    ("condition", "page_ids"),
    [
        ("url LIKE 'http%' AND url LIKE '%y' AND url LIKE '%b%'", [2]),
        ("url != 'http://a/x'", [2, None]),
        ("NOT url <=> 'http://a/x' AND page_id BETWEEN 2 AND 3", [2, 3]),
        ("page_id IN (1, 3, NULL) AND url IS NULL", [3]),
        ("page_id NOT IN (1, NULL)", []),
        ("page_id < 2 OR length(url) = 9", [1, None]),
    ],
)
def test_predicate_pushdown_follows_sql_semantics(spark, folder, condition, page_ids):
    records_df = read_warc(
        spark, folder, columns=["page_id", "url"], where=expr(condition)
    )
    assert [page_id for page_id, _ in collect_sorted_rows(records_df)] == page_ids


def test_downstream_filters_do_not_affect_source_dataframe(spark, folder):
    records_df = read_warc(spark, folder, columns=["page_id"])
    union_df = records_df.where("page_id = 1").union(records_df.where("page_id = 2"))
    assert collect_sorted_rows(union_df) == [(1,), (2,)]
    assert records_df.count() == 4


def test_files_are_packed_into_partitions_by_size(spark, folder):
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2500"}):
        partition_sizes_df = (
            read_warc(spark, folder).groupBy(spark_partition_id()).count()
        )
        assert collect_sorted_rows(partition_sizes_df) == [(0, 2), (1, 2)]
