"""Calendar year, fiscal year and season helpers, all independent of the session time zone."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, get, lit, sequence

# Current and legacy months for each season. Legacy reports counted December as autumn.
SEASONS = {
    "Winter": (12, 1, 2),
    "Spring": (3, 4, 5),
    "Summer": (6, 7, 8),
    "Autumn": (9, 10, 11),
}
COMPAT_SEASONS = {**SEASONS, "Winter": (1, 2), "Autumn": (9, 10, 11, 12)}

WEEKDAYS = ("mon", "tue", "wed", "thu", "fri", "sat", "sun")


class Period(NamedTuple):
    """An inclusive date range."""

    first: date
    last: date

    def contains(self, column: str) -> Column:
        """Build a range filter that supports predicate pushdown, unlike one on ``year(column)``."""
        return col(column).between(day(self.first), day(self.last))

    def days(self) -> Column:
        """Return an array of all dates in the period."""
        return sequence(day(self.first), day(self.last))

    def days_per_weekday(self) -> list[int]:
        """Count the occurrences of each weekday in the period, starting with Monday."""
        weeks, extra_days = divmod((self.last - self.first).days + 1, 7)
        return [
            weeks + ((weekday - self.first.weekday()) % 7 < extra_days)
            for weekday in range(7)
        ]


def day(value: date) -> Column:
    """Return a date literal."""
    return lit(value.isoformat()).cast("date")


def calendar_year(year: int) -> Period:
    """Return the period from 1 January to 31 December of ``year``."""
    return Period(date(year, 1, 1), date(year, 12, 31))


def fiscal_year(year: int) -> Period:
    """Return the twelve-month period ending on 30 June of ``year``."""
    return Period(date(year - 1, 7, 1), date(year, 6, 30))


def season(date_col: Column | str, compat: bool = False) -> Column:
    """Return the season of a date. Compat mode maps December to autumn and null to winter."""
    seasons = COMPAT_SEASONS if compat else SEASONS
    season_by_month = {
        month: name for name, months in seasons.items() for month in months
    }
    label = get(
        lit([season_by_month[month] for month in range(1, 13)]), F.month(date_col) - 1
    )
    return coalesce(label, lit("Winter")) if compat else label


def epoch_seconds(local_time: Column) -> Column:
    """Convert a timestamp without time zone to exact wall-clock seconds since 1970-01-01."""
    return (local_time - lit("1970-01-01").cast("timestamp_ntz")).cast("decimal(24,6)")
