from datetime import date

from pyspark.sql import functions as F

from curbline.functions import clock, dates
from curbline.sources.local import inline_table
from curbline.sources.tables import filter_by_year
from tests.support import make_df, collect_sorted_rows, ticket

# Time string, then the expected hour and day part in default mode and in legacy (compat) mode.
CLOCK_CASES = [
    ("0143A", 1, "1_hour", 1, "1_hour"),
    ("0400A", 4, "2_hour", 4, "2_hour"),
    ("1159A", 11, "3_hour", 11, "3_hour"),
    ("1200P", 12, "4_hour", 24, "6_hour"),
    ("1230A", 0, "1_hour", 12, "4_hour"),
    ("0030A", 0, "1_hour", 0, "1_hour"),
    ("0030P", 12, "4_hour", 12, "4_hour"),
    ("0359P", 15, "4_hour", 15, "4_hour"),
    ("0400P", 16, "5_hour", 16, "5hour"),
    ("0800P", 20, "6_hour", 20, "6_hour"),
    ("1330P", 13, "4_hour", 25, "6_hour"),
    ("1330A", None, None, 13, "4_hour"),
    ("0915", None, None, 9, "3_hour"),
    ("0915p", None, None, 9, "3_hour"),
    ("0915P\n", None, None, 21, "6_hour"),
    ("0975A", None, None, None, "6_hour"),
    ("8715P", None, None, None, "6_hour"),
    ("0.30A", None, None, None, "6_hour"),
    ("", None, None, None, "6_hour"),
    (None, None, None, None, "6_hour"),
]


def test_hour_and_day_part_in_default_and_compat_modes(spark):
    times_df = inline_table(spark, [case[:1] for case in CLOCK_CASES], "t string")
    columns = [
        func("t", compat)
        for compat in (False, True)
        for func in (clock.hour, clock.day_part)
    ]
    assert set(collect_sorted_rows(times_df.select("t", *columns))) == set(CLOCK_CASES)


def test_minute_of_day_round_trips_every_minute(spark):
    rows = [
        (60 * hour + minute, f"{hour % 12 or 12:02d}{minute:02d}{'AP'[hour // 12]}")
        for hour in range(24)
        for minute in range(60)
    ]
    df = inline_table(spark, rows, "minute int, text string")
    assert collect_sorted_rows(df.select(clock.minute_of_day("text"), "text")) == rows


def test_season_compat_mode_differs_only_for_december_and_null_dates(spark):
    days = [(date(2017, month, 15),) for month in range(1, 13)] + [(None,)]
    df = inline_table(spark, days, "d date")
    seasons = collect_sorted_rows(
        df.select(F.month("d"), dates.season("d"), dates.season("d", compat=True))
    )
    expected = ["Winter"] * 2 + ["Spring"] * 3 + ["Summer"] * 3 + ["Autumn"] * 3
    assert seasons[:11] == [
        (month, name, name) for month, name in enumerate(expected, start=1)
    ]
    assert seasons[11:] == [(12, "Winter", "Autumn"), (None, None, "Winter")]


def test_days_per_weekday_in_common_and_leap_years():
    assert dates.calendar_year(2017).days_per_weekday() == [52, 52, 52, 52, 52, 52, 53]
    assert dates.calendar_year(2012).days_per_weekday() == [53, 52, 52, 52, 52, 52, 53]


def test_filter_by_year_has_inclusive_bounds_and_is_idempotent(spark):
    days = [
        date(2016, 12, 31),
        date(2017, 1, 1),
        date(2017, 12, 31),
        date(2018, 1, 1),
        None,
    ]
    filtered_df = filter_by_year(
        make_df(spark, "tickets", [ticket(issue_date=day) for day in days]), 2017
    )
    assert collect_sorted_rows(filtered_df.select("issue_date")) == [
        (days[1],),
        (days[2],),
    ]
    assert collect_sorted_rows(
        filter_by_year(filtered_df, 2017)
    ) == collect_sorted_rows(filtered_df)
