"""Check jobs against hand-written results for synthetic tickets with ties, nulls and boundary values."""

from datetime import date, datetime
from decimal import Decimal
from itertools import pairwise

import pytest

from curbline.catalog import JOBS
from curbline.storage.commits import CommitLog
from tests.support import record, collect_sorted_rows, ticket, write_tables

JUNE = date(2017, 6, 1)
LAST_YEAR = date(2016, 12, 31)
FIRST_DAY = date(2017, 1, 1)
LAST_DAY = date(2017, 12, 31)

FINES = [
    {
        "violation_code": code,
        "fine_dense": Decimal(dense),
        "fine_other": other and Decimal(other),
    }
    for code, dense, other in [(1, 30, 10), (2, 10, 10), (3, 50, None)]
]
PRECINCTS = [
    {"precinct": 1, "district": "North", "high_density": True},
    {"precinct": 2, "district": None, "high_density": False},
]


@pytest.fixture
def run(spark, tmp_path):
    def run_job(name, tickets=(), options=None, **tables):
        tables = {"tickets": tickets, "fines": FINES, "precincts": PRECINCTS, **tables}
        return collect_sorted_rows(
            JOBS[name](spark, write_tables(tmp_path, **tables), **(options or {}))
        )

    return run_job


def make_tickets(columns, *rows):
    """Build one ticket per row, overriding the defaults for the space-separated `columns`."""
    names = columns.split()
    return [
        ticket(**dict(zip(names, r if len(names) > 1 else [r], strict=True)))
        for r in rows
    ]


def lines(*texts):
    return [
        {"line_id": i, "file_name": "a", "line_text": text}
        for i, text in enumerate(texts)
    ]


def test_null_audit(run):
    boundary_rows = [(None, None, FIRST_DAY), (1, "", LAST_DAY)]
    tickets = make_tickets("summons_number plate_id issue_date", *boundary_rows)
    tickets += make_tickets(
        "plate_id issue_date", (None, JUNE), (None, LAST_YEAR), (None, None)
    )
    actual = run("null_audit", tickets)
    assert len(actual) == 10 and {row[1] for row in actual} == {3}
    assert [row for row in actual if row[2]] == [
        ("plate_id", 3, 2),
        ("summons_number", 3, 1),
    ]


def test_column_cardinality_and_table_profile_for_year(run):
    states = [(state, None) for state in ("99", "", "zq", None)]
    tickets = make_tickets("registration_state violation_code", *states)
    tickets += make_tickets(
        "violation_precinct violation_code issue_date", (0, None, JUNE), (9, 9, None)
    )
    expected = [
        ("registration_state", 4),
        ("violation_code", 0),
        ("violation_precinct", 2),
    ]
    assert run("column_cardinality", tickets) == expected
    assert {row[3] for row in run("table_profile", tickets, {"year": 2017})} == {5}


def test_precinct_code_mix_and_shared_codes(run):
    pairs = [
        (1, 7),
        (1, 7),
        (1, None),
        (1, None),
        (1, 8),
        (2, 7),
        (2, 8),
        (3, 8),
        (4, 8),
    ]
    tickets = make_tickets(
        "issuer_precinct violation_code", *pairs, *[(0, 7), (None, 7)] * 9
    )
    assert run("precinct_code_mix", tickets) == [
        (1, 7, 2, 1),
        (1, 8, 1, 3),
        (1, None, 2, 2),
        (2, 7, 1, 4),
        (2, 8, 1, 5),
        (3, 8, 1, 6),
    ]
    expected_shared = [(1, 7, 2, 3), (1, 8, 2, 2), (3, 7, 2, 3), (3, 8, 3, 3)]
    assert run("shared_precinct_codes", tickets) == expected_shared


def test_peak_day_parts_and_top_code_tickets(run):
    rows = [
        (9, "junk"),
        (9, None),
        (9, "1200A"),
        (1, "0359A"),
        (1, "0400A"),
        (2, "1200P"),
    ]
    rows += [(2, "1159P"), (3, "1159P"), (3, "1159P"), *[(None, "1159P")] * 4]
    tickets = make_tickets("violation_code violation_time", *rows)
    assert run("peak_day_parts", tickets) == [
        ("1_hour", 2, 1),
        ("2_hour", 1, 2),
        ("4_hour", 1, 3),
    ]
    assert [row[4] for row in run("top_code_tickets", tickets)] == [1, 1, 2, 2, 9, 9, 9]


def test_csv_schema_inference(run):
    texts = [
        "2147483647,2147483648,9223372036854775808,2016-02-29,2017-02-29,06/01/2017, 1,,1,1"
    ]
    texts += ['"-2147483648",1,1,,,,,"",x,2017-06-01', "Summons Number,,,,,,,,,", "x,x"]
    actual = run("csv_schema_inference", ticket_lines=lines(*texts))
    assert [row[3] for row in actual] == [
        "int",
        "bigint",
        "string",
        "date",
        *["string"] * 6,
    ]
    assert [row[4] for row in actual] == [2, 2, 2, 1, 1, 1, 1, 0, 2, 2]


def test_summons_conflicts(run):
    rows = [
        (1, None, 7),
        (1, None, 7),
        (2, "a", 7),
        (2, "A", None),
        (2, "a", 7),
        (3, "a", 7),
    ]
    tickets = make_tickets(
        "summons_number plate_id violation_code", *rows, *[(None, "a", 7)] * 2
    )
    expected = [(1, 2, 1, ""), (2, 3, 2, "plate_id,violation_code")]
    assert run("summons_conflicts", tickets) == expected


def test_text_shape_profile(run):
    tickets = make_tickets(
        "plate_id", "Zb 1é", "Cx 2é", "Zb 1é", "", None, "7" * 16, "7" * 17
    )
    assert [
        row[1:] for row in run("text_shape_profile", tickets) if row[0] == "plate_id"
    ] == [
        ("", 1, 1, ""),
        ("9" * 16, 1, 1, "7" * 16),
        ("Aa 9é", 3, 2, "Cx 2é"),
        ("long", 1, 1, "7" * 17),
    ]


def test_monthly_coverage(run):
    february = [date(2017, 2, day) for day in range(1, 29)]
    tickets = make_tickets(
        "issue_date", LAST_YEAR, None, *[date(2017, 1, 10)] * 2, *february, LAST_DAY
    )
    actual = run("monthly_coverage", tickets)
    assert [*actual[:3], actual[11]] == [
        (1, 2, 1, 21),
        (2, 28, 28, 0),
        (3, 0, 0, 31),
        (12, 1, 1, 30),
    ]


def test_lookup_gaps(run):
    rows = [(1, 1, 1), (3, 0, 2), (9, 0, None), (None, None, 2)]
    tickets = make_tickets("violation_code violation_precinct issuer_precinct", *rows)
    assert run("lookup_gaps", tickets) == [
        ("violation_code", 2, "unused", 0),
        ("violation_code", 9, "unlisted", 1),
        ("violation_precinct", 0, "unlisted", 2),
        ("violation_precinct", 2, "unused", 0),
    ]


def test_vehicle_attribute_repair(run):
    rows = [
        (1, "A", "99", None),
        (2, "A", "ZZ", ""),
        (3, "A", "YY", "M"),
        (4, "A", "99", "N"),
    ]
    rows += [(5, None, None, "M"), (6, None, "ZZ", "M"), (7, "a", "99", "M")]
    tickets = make_tickets(
        "summons_number plate_id registration_state vehicle_make", *rows
    )
    assert run("vehicle_attribute_repair", tickets) == [
        (1, "A", "YY", "WAGN", "", 2),
        (4, "A", "YY", "WAGN", "N", 1),
        (5, None, None, "WAGN", "M", 0),
        (7, "a", "99", "WAGN", "M", 0),
    ]


def test_fiscal_year_code_change(run):
    rows = [
        (1, date(2016, 7, 1)),
        (2, date(2017, 6, 30)),
        (2, date(2017, 7, 1)),
        (None, JUNE),
    ]
    rows += [
        (2, date(2018, 6, 30)),
        (3, LAST_DAY),
        (4, date(2016, 6, 30)),
        (4, date(2018, 7, 1)),
    ]
    assert run(
        "fiscal_year_code_change", make_tickets("violation_code issue_date", *rows)
    ) == [
        (1, 1, 0, -1, 1, None),
        (2, 1, 2, 1, 1, 1),
        (3, 0, 1, None, None, 2),
    ]


def test_cross_precinct_flows(run):
    rows = [(1, 1), (1, 3), (1, 2), (1, 0), (1, None), (2, 2), (0, 1)]
    borders = [{"precinct": a, "neighbor": b} for a, b in [(2, 1), (2, 1), (1, 1)]]
    tickets = make_tickets("issuer_precinct violation_precinct", *rows)
    actual = run("cross_precinct_flows", tickets, precinct_borders=borders)
    assert actual == [(1, 3, 1, 1, 1, 2), (2, 1, 1, 0, 0, None)]


def test_out_of_state_share(run):
    rows = [
        (0, "BB"),
        (None, "BB"),
        (1, "CC"),
        (0, "CC"),
        (1, "bb"),
        (1, None),
        (2, "99"),
    ]
    tickets = make_tickets(
        "violation_precinct registration_state", *rows, *[(1, "99")] * 2
    )
    assert run("out_of_state_share", tickets) == [
        (1, 4, 2, 0.5, "CC"),
        (2, 1, 0, 0, None),
    ]


def test_precinct_daily_trend(run):
    rows = [*[(1, FIRST_DAY)] * 14, (1, LAST_YEAR), (9, FIRST_DAY), (None, FIRST_DAY)]
    actual = run(
        "precinct_daily_trend", make_tickets("violation_precinct issue_date", *rows)
    )
    assert len(actual) == 730 and actual[-1] == (2, LAST_DAY, 0, 0, 0)
    expected = [(14, 14, 14), (0, 7, 14), (0, 2, 14), (0, 0, 14)]
    assert [actual[day][2:] for day in (0, 1, 6, 7)] == expected


def test_weekday_hour_profile(run):
    rows = [(FIRST_DAY, "1259A"), (LAST_DAY, "0000A")]
    rows += [(JUNE, "2359P"), (JUNE, "1300A"), (JUNE, None)]
    actual = run(
        "weekday_hour_profile", make_tickets("issue_date violation_time", *rows)
    )
    assert len(actual) == 24
    assert [row for row in actual if any(row[1:])] == [
        (0, *[0] * 6, 2),
        (23, 0, 0, 0, 1, 0, 0, 0),
    ]


def test_revenue_by_code_by_fine_tier_and_cube(run):
    rows = [(1, 1), (1, 2), (1, None), *[(2, 9)] * 6, (3, 1), (None, 1)]
    tickets = make_tickets("violation_code violation_precinct", *rows)
    assert run("revenue_all_codes", tickets) == [
        (1, 3, 20, 60, 1, 0.5),
        (2, 6, 10, 60, 2, 1),
    ]
    assert run("revenue_by_fine_tier", tickets) == [
        (1, "dense", 1, 20, 30),
        (1, "other", 1, 20, 10),
        (1, "unknown", 1, 20, 20),
        (2, "unknown", 6, 60, 60),
    ]
    assert [row for row in run("revenue_cube", tickets) if row[0] in (3, 7)] == [
        (3, "North", None, None, 3, 1, 20),
        (3, None, None, None, 8, 8, 100),
        (7, None, None, None, 11, 9, 120),
    ]


def test_repeat_offenders_and_revenue_concentration(run):
    rows = [
        ("A", 2, FIRST_DAY),
        ("A", 1, JUNE),
        ("A", 3, JUNE),
        *[("A", None, LAST_DAY)] * 2,
    ]
    rows += [
        *[("B", 2, JUNE)] * 4,
        ("B", 2, LAST_YEAR),
        *[("C", 2, JUNE)] * 3,
        (None, 1, JUNE),
    ]
    tickets = make_tickets("plate_id violation_code issue_date", *rows)
    assert run("repeat_offenders", tickets) == [
        ("A", "ZQ", 5, FIRST_DAY, LAST_DAY, 3, 1, 30)
    ]
    assert run("revenue_concentration", tickets) == [
        (2, 1, 3, 30, 1),
        (4, 2, 9, 70, 0.7),
    ]


def test_vehicle_cohorts(run):
    rows = [
        ("A", FIRST_DAY),
        ("A", LAST_DAY),
        ("A", LAST_DAY),
        ("B", FIRST_DAY),
        (None, JUNE),
    ]
    tickets = make_tickets("plate_id issue_date", *rows, ("C", LAST_YEAR), ("C", JUNE))
    assert run("vehicle_cohorts", tickets) == [
        (1, 1, 2, 1),
        (1, 12, 1, 0.5),
        (6, 6, 1, 1),
    ]


def test_code_association_rules(run):
    rows = [
        ("A", 1),
        ("A", 1),
        ("A", 2),
        ("B", 1),
        ("B", 2),
        ("C", 1),
        ("C", 3),
        ("D", 4),
    ]
    tickets = make_tickets(
        "plate_id violation_code", *rows, ("E", None), (None, 3), (None, 1)
    )
    assert run("code_association_rules", tickets) == [
        (1, None, 2, 2, pytest.approx(2 / 3), pytest.approx(4 / 3)),
        (2, None, 1, 2, 1, pytest.approx(4 / 3)),
    ]


def test_corrected_columns(run):
    tickets = make_tickets(
        "summons_number plate_id", (1, None), (1, None), (1, "A"), (2, "B"), (3, "C")
    )
    records = [(1, 1, "A"), (2, 1, "Z"), (3, 2, None), (4, 9, "Z"), (5, None, "Z")]
    feed = [
        record(i, summons_number=number, plate_id=plate) for i, number, plate in records
    ]
    actual = run("corrected_columns", tickets, ticket_feed=feed)
    assert [row for row in actual if row[1:] != (3, 0, 0, 0)] == [
        ("plate_id", 3, 1, 1, 1)
    ]


def test_reporting_delays_excludes_early_records_from_quantiles(run):
    def make_feed_record(number, hour, minute, **overrides):
        published_at = datetime(2017, 6, 1, hour, minute)
        return record(
            hour * 100 + number, published_at, summons_number=number, **overrides
        )

    feed = [
        make_feed_record(1, 23, 0),
        make_feed_record(2, 20, 41),
        make_feed_record(2, 23, 0),
        make_feed_record(3, 22, 42),
    ]
    feed += [
        make_feed_record(4, 19, 41),
        make_feed_record(5, 23, 0, violation_time=None),
    ]
    feed += [make_feed_record(6, 23, 0, issuer_precinct=6, issue_date=date(2067, 1, 1))]
    actual = run("reporting_delays", [ticket()], ticket_feed=feed)
    assert actual == [(5, 2, 1, 0, 3), (6, 0, 1, None, None)]


def test_plate_typo_clusters_and_hotspot_zones_connect_long_chains(run):
    tickets = make_tickets("plate_id", *("B" * n + "A" * (40 - n) for n in range(41)))
    assert {row[4:] for row in run("plate_typo_clusters", tickets)} == {("A" * 40, 41)}
    zones = run(
        "hotspot_zones",
        make_tickets("violation_precinct", *range(1, 60), 61),
        precincts=[{"precinct": precinct} for precinct in range(1, 62)],
        precinct_borders=[
            {"precinct": a, "neighbor": b} for a, b in pairwise(range(1, 62))
        ],
    )
    assert zones == [
        *((precinct, 1, 1, 59, 59) for precinct in range(1, 60)),
        (61, 1, 61, 1, 1),
    ]


def test_master_ticket_table(run, spark, tmp_path):
    rows = [(1, "A"), (2, None), (3, "Z"), (3, "Y"), (3, "Y"), (None, "A")]
    common_fields = "ZQ,2017-06-01,21,WAGN,GADIZ,5,5,0742P"
    actual = run(
        "master_ticket_table",
        make_tickets("summons_number plate_id", *rows),
        {"output": str(tmp_path / "output")},
        ticket_lines=lines(
            f"2,C,{common_fields}",
            f"3,C,{common_fields}",
            f"3,Z,{common_fields}",
            "broken",
        ),
        ticket_feed=[record(1, plate_id="A"), *[record(2, plate_id=None)] * 2],
    )
    expected = [
        (1, None, "feed", 3, 2),
        (2, "C", "csv", 2, 2),
        (3, "Y", "export", 5, 3),
    ]
    assert [(*row[:2], *row[10:]) for row in actual] == expected
    quarantined_df = CommitLog(spark, str(tmp_path / "output")).read("set_aside")
    reasons = collect_sorted_rows(quarantined_df.select("source", "reason"))
    assert reasons == [("csv", "bad_shape"), ("export", "no_key")]


def test_annual_restatement(run):
    rows = [(1, 1, JUNE), (1, 1, JUNE), (1, 2, JUNE), (2, 1, JUNE)]
    rows += [(3, 2, LAST_YEAR), (None, 1, JUNE)]
    records = [(1, 1, JUNE), (2, 1, JUNE), (2, 1, LAST_YEAR)]
    records += [(3, 2, FIRST_DAY), (4, None, LAST_DAY)]
    columns = "summons_number violation_code issue_date"
    feed = [
        record(i, **values) for i, values in enumerate(make_tickets(columns, *records))
    ]
    assert run(
        "annual_restatement", make_tickets(columns, *rows), ticket_feed=feed
    ) == [
        (1, 4, 0, 0, 1, 1, 2, 80, 40),
        (2, 1, 0, 1, 1, 0, 1, 10, 10),
        (None, 0, 1, 0, 0, 0, 1, None, None),
    ]


def test_cleaned_ticket_table(run, spark, tmp_path):
    rows = [(1, "A", "BB", "FORD"), (2, "A", "99", None)]
    rows += [(3, "B", "AA", " ford"), (4, "C", "99", " ")]
    rows += [(5, "D", "AA", "FORT")] * 3
    tickets = make_tickets(
        "summons_number plate_id registration_state vehicle_make", *rows
    )
    output = str(tmp_path / "output")
    actual = run("cleaned_ticket_table", tickets, {"min_ratio": 2, "output": output})
    assert [(row[2], row[6], *row[10:]) for row in actual] == [
        ("BB", "FORD", 1, ""),
        ("BB", "FORD", 1, "registration_state,vehicle_make"),
        ("AA", "FORD", 1, "vehicle_make"),
        ("AA", None, 1, "registration_state,vehicle_make"),
        ("AA", "FORD", 3, "vehicle_make"),
    ]
    changes = collect_sorted_rows(CommitLog(spark, output).read("changes"))
    assert len(changes) == 6 and changes[-1][10:] == ("vehicle_make", "FORT", "FORD")


def test_sql_analyst_catalog(run):
    tickets = make_tickets("violation_code", 9, 9, 1, 3, None) + make_tickets(
        "issue_date", LAST_YEAR
    )
    assert run("sql_analyst_catalog", tickets) == [
        ("Summer", "5_hour", 1, 1, 2, 20, 20),
        ("Summer", "5_hour", 3, 1, 2, None, None),
    ]
    custom_options = {
        "year": 2016,
        "query": "SELECT season, hour FROM prepared_tickets",
    }
    assert run("sql_analyst_catalog", tickets, custom_options) == [("Winter", 19)]
