"""Check job edge cases on small synthetic datasets against hand-calculated results."""

from datetime import date, datetime, timedelta

import pytest

from curbline.catalog import JOBS
from tests.support import record, collect_sorted_rows, ticket, write_tables


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, **tables: collect_sorted_rows(
        JOBS[name](spark, write_tables(tmp_path, **tables))
    )


def test_double_ticketing_window_spans_midnight_and_is_limited_to_one_hour(run):
    first_day = date(2017, 12, 31)
    next_day = date(2018, 1, 1)
    rows = [(1, first_day, "1130P"), (2, next_day, "1230A"), (2, next_day, "1240A")]
    rows += [(3, next_day, "0141A"), (4, next_day, "junk"), (2, next_day, "0030A")]
    tickets = [
        ticket(summons_number=n, issue_date=d, violation_time=t) for n, d, t in rows
    ]
    actual = run("double_ticketing", tickets=tickets)
    assert [row[3:] for row in actual] == [(2, datetime(2018, 1, 1, 0, 30), 1, 60)]


def test_reticket_gap_uses_next_distinct_date_across_years_and_codes(run):
    tickets = [ticket(issue_date=date(2017, 12, 1))] * 2 + [
        ticket(issue_date=date(2017, 12, 31))
    ]
    tickets += [
        ticket(issue_date=date(2018, 1, 31), violation_code=None),
        ticket(plate_id="ONCE"),
    ]
    assert run("reticket_gaps", tickets=tickets) == [(21, 4, 3, 2, 30, 31)]


def test_shared_plate_is_flagged_only_for_rapid_moves_between_nonadjacent_precincts(
    run,
):
    events = [
        ("0900A", 1),
        ("0905A", 2),
        ("0915A", 7),
        ("0916A", 7),
        ("0927A", 1),
        ("0928A", 0),
    ]
    actual = run(
        "shared_plate_suspects",
        tickets=[
            ticket(violation_time=time, violation_precinct=precinct)
            for time, precinct in events
        ],
        precinct_borders=[{"precinct": 2, "neighbor": 1}],
    )
    flagged_time = datetime(2017, 6, 1, 9, 15)
    assert [row[2:] for row in actual] == [(1, flagged_time, flagged_time)]


def test_spelling_repairs_are_not_chained(run):
    makes = ["GADIZ"] * 400 + ["GADIX"] * 19 + [" gadix "] + ["GADOX"]
    actual = run(
        "make_spelling_repair", tickets=[ticket(vehicle_make=make) for make in makes]
    )
    assert actual == [
        ("GADIX", 20, "GADIZ"),
        ("GADIZ", 400, "GADIZ"),
        ("GADOX", 1, "GADIX"),
    ]


def test_outlier_and_missing_dates_are_imputed_with_block_median(run):
    days = [date(2017, 6, day) for day in (1, 2, 3, 4)] + [date(2019, 6, 3), None]
    tickets = [
        ticket(summons_number=number, issue_date=day) for number, day in enumerate(days)
    ]
    tickets.append(ticket(summons_number=5000, issue_date=None))
    median_date = date(2017, 6, 3)
    actual = run("stray_date_repair", tickets=tickets)
    assert actual == [
        (4, date(2019, 6, 3), median_date, 730, "implausible"),
        (5, None, median_date, None, "missing"),
    ]


def test_outlier_date_seen_in_other_blocks_is_classified_as_late_entry(run):
    early, late = date(2016, 7, 1), date(2018, 6, 1)
    rows = [
        *((n, early) for n in (0, 1, 2, 3, 4, 2000)),
        *((n, late) for n in range(2001, 2005)),
    ]
    tickets = [ticket(summons_number=n, issue_date=day) for n, day in rows]
    assert run("stray_date_repair", tickets=tickets) == [
        (2000, early, late, -700, "late_entry")
    ]


def test_spike_baseline_includes_days_without_tickets(run):
    mondays = [date(2017, 1, 2) + timedelta(weeks=week) for week in range(26)]
    days = mondays * 4 + [mondays[0]] * 3 + [mondays[1]] * 2
    actual = run(
        "precinct_daily_spikes", tickets=[ticket(issue_date=day) for day in days]
    )
    assert actual == [(5, mondays[0], 7, 2.0)]


def test_low_volume_precinct_separates_hotspot_zones(run):
    volumes = {1: 5, 2: 6, 3: 1, 4: 7, 5: 0}
    actual = run(
        "hotspot_zones",
        tickets=[
            ticket(violation_precinct=p) for p, n in volumes.items() for _ in range(n)
        ],
        precincts=[{"precinct": p} for p in volumes],
        precinct_borders=[{"precinct": p + 1, "neighbor": p} for p in volumes],
    )
    assert actual == [(1, 5, 1, 2, 11), (2, 6, 1, 2, 11), (4, 7, 4, 1, 7)]


def test_dependence_is_maximal_when_body_type_determines_code(run):
    tickets = [ticket(vehicle_body_type="VAN", violation_code=1)] * 3 + [ticket()] * 5
    season_row, body_type_row, precinct_row = run(
        "code_dependence_tests", tickets=tickets
    )
    assert body_type_row[1:] == pytest.approx((8, 1, 8.0, 1.0))
    assert season_row[1:] == precinct_row[1:] == (8, 0, None, None)


def test_versions_are_ordered_by_time_then_id_and_compared_with_previous_version(run):
    noon = datetime(2018, 7, 1, 12)
    feed = [record(9), record(3, noon, plate_id=None), record(4, noon, plate_id=None)]
    feed += [record(5, summons_number=2), record(6, summons_number=3), record(9)]
    tickets = [
        ticket(),
        ticket(violation_code=7),
        ticket(summons_number=2, violation_code=7),
    ]
    actual = run("feed_change_audit", tickets=tickets, ticket_feed=feed)
    assert [(row[0], row[2], row[4], row[5]) for row in actual] == [
        (3, 2, noon, "changed"),
        (4, 3, None, "unchanged"),
        (5, 1, None, "changed"),
        (6, 1, None, "new"),
        (9, 1, noon, "unchanged"),
    ]
