"""Tests for reading and writing CSV exports. All lines, including malformed ones, are synthetic."""

import csv
import io
from datetime import date
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from curbline.catalog import JOBS
from curbline.plans.exports import csv_file_audit
from curbline.schema import EXPORT_HEADER, TICKET_COLUMNS
from curbline.sources import csv_exports
from curbline.sources.csv_inference import InferredTable
from curbline.sources.local import inline_table
from curbline.storage.commits import CommitLog
from tests.support import (
    make_arrow_table,
    make_df,
    collect_sorted_rows,
    ticket,
    write_tables,
)
from tests.support import settings as session_settings

HEADER = ",".join(EXPORT_HEADER)
VALID_LINE = "1,TEST0001,ZQ,2017-06-01,21,WAGN,GADIZ,5,5,0742P"

_CHARACTERS = st.sampled_from('",\\ \r\0\uffff') | st.characters(codec="utf-8")
_TEXTS = st.none() | st.text(_CHARACTERS, min_size=1, max_size=6)
_NUMBERS = st.none() | st.integers(-(10**18) + 1, 10**18 - 1)
_STRATEGIES_BY_TYPE = {str: _TEXTS, int: _NUMBERS, date: st.none() | st.dates()}
TICKETS = st.fixed_dictionaries(
    {name: _STRATEGIES_BY_TYPE[type(value)] for name, value in ticket().items()}
)


def parse(spark, texts):
    lines = [(f"{i:04d}", text) for i, text in enumerate(texts)]
    return csv_exports.parse_lines(
        inline_table(spark, lines, "file_name string, line_text string")
    )


def test_snake_case_maps_header_to_ticket_columns():
    assert tuple(map(csv_exports.snake_case, EXPORT_HEADER)) == TICKET_COLUMNS
    assert csv_exports.snake_case(" A/P marker ") == "a_p_marker"


@settings(max_examples=25, deadline=None, database=None)
@given(
    st.lists(TICKETS, max_size=25), st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
)
def test_csv_writer_output_round_trips(spark, tickets, quoting):
    def to_csv_line(row):
        buffer = io.StringIO()
        writer = csv.writer(buffer, quoting=quoting, lineterminator="")
        writer.writerow(row[name] for name in TICKET_COLUMNS)
        return buffer.getvalue()

    loaded = csv_exports.LoadedExports(parse(spark, map(to_csv_line, tickets)))
    assert collect_sorted_rows(loaded.tickets()) == collect_sorted_rows(
        make_arrow_table("tickets", tickets)
    )


def test_parse_lines_assigns_expected_status(spark):
    cases = [
        (VALID_LINE, "good"),
        ("," * 9, "good"),
        (VALID_LINE.replace("2017-06-01", "02/29/2016"), "good"),
        (VALID_LINE.replace("GADIZ", '"' + 'a,""' * 50_000 + '"'), "good"),
        ("", "skipped"),
        (HEADER, "skipped"),
        (" ", "bad_shape"),
        (VALID_LINE + ",", "bad_shape"),
        (VALID_LINE.replace("GADIZ", '"GADIZ'), "bad_shape"),
        (VALID_LINE.replace("GADIZ", 'GA"DIZ'), "bad_shape"),
        (VALID_LINE.replace("GADIZ", '"GA"DIZ'), "bad_shape"),
        (VALID_LINE.replace("21", "+21"), "bad_value"),
        (VALID_LINE.replace("21", "1" * 19), "bad_value"),
        (VALID_LINE.replace("2017-06-01", "2017-02-29"), "bad_value"),
        (VALID_LINE.replace("2017-06-01", "2017-6-1"), "bad_value"),
    ]
    statuses = collect_sorted_rows(
        parse(spark, [text for text, _ in cases]).select("file_name", "status")
    )
    assert [status for _, status in statuses] == [status for _, status in cases]


def test_load_exports_reads_folder_and_retains_rejected_lines(spark, tmp_path):
    folder = tmp_path / "exports"
    folder.mkdir()
    unclosed_quote_line = '2,"TEST'
    (folder / "june 50%+é.csv").write_bytes(
        f"\ufeff{HEADER}\r\n{unclosed_quote_line}\r\n{VALID_LINE}\r\n".encode()
    )
    (folder / "july.csv").write_text(
        f"{HEADER}\n{VALID_LINE}\n\n{HEADER}\n{VALID_LINE}"
    )

    loaded = csv_exports.load_exports(spark, str(folder), str(tmp_path / "out"))
    assert collect_sorted_rows(loaded.tickets()) == [tuple(ticket().values())] * 3
    assert collect_sorted_rows(loaded.rejected()) == [
        ("june 50%+é.csv", unclosed_quote_line, "bad_shape")
    ]


@pytest.mark.parametrize("split_bytes", ["7", "16"])
def test_restored_lines_are_read_once_regardless_of_split_size(
    spark, tmp_path, split_bytes
):
    texts = [
        "x" * (i % 5) + suffix
        for i, suffix in enumerate(["", "\r", "\n", "é", "\n\r", "\r\n"] * 9)
    ]
    lines = [
        {"line_id": i, "file_name": "a.csv", "line_text": t}
        for i, t in enumerate(texts)
    ]
    folder = csv_exports.restore_files(
        make_df(spark, "ticket_lines", lines), str(tmp_path / "files")
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        actual = collect_sorted_rows(csv_exports.read_lines(spark, folder))
    assert actual == sorted(("a.csv", text) for text in texts)


def test_export_round_trips_special_characters(spark, tmp_path):
    texts = ["".join(chars) for chars in product('",\\ \t\r\n\0#a\ufeff', repeat=3)]
    tickets = [
        ticket(summons_number=None, plate_id=text, violation_time=text)
        for text in texts
    ]
    folder = str(tmp_path / "export")
    csv_exports.write_export(make_df(spark, "tickets", tickets), folder)
    actual_df = csv_exports.read_export(spark, folder)
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(
        make_arrow_table("tickets", tickets)
    )


def test_audit_quarantines_every_line_counted_as_bad(spark, awkward_dir, tmp_path):
    audit_rows = csv_file_audit(spark, awkward_dir, output=str(tmp_path)).collect()
    stored = csv_exports.LoadedExports(CommitLog(spark, str(tmp_path)).read("lines"))
    rejected = stored.rejected().collect()
    assert (
        len(rejected)
        == sum(row.n_bad_shape + row.n_bad_value for row in audit_rows)
        > 0
    )
    assert all(row.line_text and row.file_name for row in rejected)


def test_export_round_trips_with_inferred_schema(spark, tmp_path):
    tickets = [
        ticket(summons_number=2**40),
        ticket(vehicle_make=' 20" BED, LTD\\', plate_id=None),
    ]
    folder = str(tmp_path / "export")
    csv_exports.write_export(make_df(spark, "tickets", tickets), folder)

    inferred_df = csv_exports.read_inferred(spark, folder)
    assert tuple(inferred_df.columns) == TICKET_COLUMNS
    assert collect_sorted_rows(inferred_df) == collect_sorted_rows(
        make_arrow_table("tickets", tickets)
    )
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        csv_exports.write_export(make_df(spark, "tickets", tickets), folder)


def test_batch_and_streaming_ingest_accept_same_lines_as_audit(spark, tmp_path):
    lines = [
        ("quoted", VALID_LINE.replace("GADIZ", '"GA\r\n%0AZ"')),
        ("joined", f"{VALID_LINE}\r\n{VALID_LINE}"),
    ]
    lines += [("marked", f"\ufeff{VALID_LINE}")] * 2
    lines += [
        (name, VALID_LINE) for name in ("a._COPYING_", "n" * 250, "", "_hidden/=%")
    ]
    rows = [
        {"line_id": i, "file_name": name, "line_text": t}
        for i, (name, t) in enumerate(lines)
    ]
    folder = write_tables(tmp_path, ticket_lines=rows)

    valid_counts = collect_sorted_rows(
        csv_file_audit(spark, folder).where("n_good > 0").select("file_name", "n_good")
    )
    assert len(valid_counts) == 5
    assert (
        collect_sorted_rows(JOBS["stream_csv_ingest"](spark, folder).drop("issue_date"))
        == valid_counts
    )
    makes_df = JOBS["ticket_csv_load"](spark, folder).select("vehicle_make")
    assert collect_sorted_rows(makes_df) == [("GA\r\n%0AZ",)] + [("GADIZ",)] * 4


def test_export_can_be_rerun_and_reports_unexportable_rows(spark, tmp_path):
    makes = ["".join(chars) for chars in product('",\\ \t\0#\ufeff', repeat=2)]
    tickets = [
        ticket(summons_number=i, vehicle_make=make) for i, make in enumerate(makes)
    ]
    unexportable = [
        ticket(summons_number=100, vehicle_make="GA\nDIZ"),
        ticket(summons_number=10**18),
    ]
    folder = write_tables(tmp_path, tickets=tickets + unexportable)
    output = str(tmp_path / "output")
    for _ in range(2):
        exported_df = JOBS["ticket_csv_export"](spark, folder, output=output)
    assert collect_sorted_rows(exported_df) == [
        (*row.values(), row in tickets) for row in tickets + unexportable
    ]
    assert CommitLog(spark, output).read("set_aside").count() == 2


def test_audit_and_schema_inference_read_csv_folder(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        f"{HEADER}\n{VALID_LINE}\n{VALID_LINE.replace('21', 'x')}\nshort\nshort\n"
    )
    issue_date = date(2017, 6, 1)
    audit_df = csv_file_audit(spark, "", folder=str(tmp_path))
    assert collect_sorted_rows(audit_df) == [
        ("a.csv", 5, 1, 2, 1, 1, issue_date, issue_date)
    ]
    types_df = JOBS["csv_schema_inference"](spark, "", folder=str(tmp_path))
    assert [row[3] for row in collect_sorted_rows(types_df)[:5]] == [
        "int",
        "string",
        "string",
        "date",
        "string",
    ]


def test_files_with_different_schemas_merge_into_one_typed_table(spark, tmp_path):
    folder = tmp_path / "files"
    output = str(tmp_path / "output")
    folder.mkdir()
    file_contents = {
        "a.csv": '\ufeffn,Issue Date\n1,2017-12-31\n"n",Issue Date\nx,01/01/2018\n3\n4,"broken',
        "b.csv": 'N,"a,b",n\nup,,5000000000\n,,6',
        "repeated.csv": "n,n\n7,8",
        "unnamed.csv": "n,",
    }
    for name, text in file_contents.items():
        (folder / name).write_text(text)

    def run_exploration(min_share):
        options = {"folder": str(folder), "output": output, "min_share": min_share}
        with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "16"}):
            return collect_sorted_rows(
                JOBS["csv_folder_exploration"](spark, "", **options)
            )

    assert ("all", "n", "string", 4, 0, 0) in run_exploration(1)
    assert run_exploration(0.75) == [
        ("all", "Issue Date", "date", 4, 2, 0),
        ("all", "N", "string", 4, 3, 0),
        ("all", "a,b", "string", 4, 4, 0),
        ("all", "n", "bigint", 4, 1, 1),
        ("year", "Issue Date", "date", 1, 0, 0),
        ("year", "N", "string", 1, 1, 0),
        ("year", "a,b", "string", 1, 1, 0),
        ("year", "n", "bigint", 1, 0, 0),
    ]
    table = InferredTable(spark, output)
    (row,) = table.rows_of_year("Issue Date", 2017).collect()
    assert row.asDict() == {
        "N": None,
        "n": 1,
        "Issue Date": date(2017, 12, 31),
        "a,b": None,
    }
    assert table.rows().count() == 4 and collect_sorted_rows(table.misfits()) == [
        ("a.csv", "n", "x")
    ]
    assert collect_sorted_rows(table.rejected_files()) == [
        ("repeated.csv", "n,n"),
        ("unnamed.csv", "n,"),
    ]
    rejected = [text for _, text in collect_sorted_rows(table.rejected_lines())]
    assert rejected == ["3", '4,"broken', "7,8", "n,n", "n,"]
