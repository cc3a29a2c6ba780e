"""Ticket predicates and derived columns shared across jobs."""

from pyspark.sql import Column
from pyspark.sql.functions import col, month

from curbline.functions import clock, dates
from curbline.schema import PLACEHOLDER_STATE, UNKNOWN_PRECINCT


def is_known_precinct(column: str) -> Column:
    """Check that a precinct column is neither null nor the invalid precinct 0."""
    return col(column).isNotNull() & (col(column) != UNKNOWN_PRECINCT)


def known_state() -> Column:
    """Check that the registration state is neither null nor the placeholder."""
    state = col("registration_state")
    return state.isNotNull() & (state != PLACEHOLDER_STATE)


def has_vehicle() -> Column:
    """Check that the ticket has both a plate ID and a registration state."""
    return col("plate_id").isNotNull() & col("registration_state").isNotNull()


def has_code() -> Column:
    """Check that the ticket has a violation code."""
    return col("violation_code").isNotNull()


def day_part(compat: bool = False) -> Column:
    """Return the four-hour day part of the violation time, aliased as ``day_part``."""
    return clock.day_part("violation_time", compat).alias("day_part")


def season(compat: bool = False) -> Column:
    """Return the season of the issue date, aliased as ``season``."""
    return dates.season("issue_date", compat).alias("season")


def issued_at() -> Column:
    """Return the local issue timestamp, or null if the date is missing or the time is invalid."""
    time_of_day = clock.minute_of_day("violation_time").cast("interval minute")
    return col("issue_date").try_cast("timestamp_ntz") + time_of_day


def issue_month() -> Column:
    """Return the month (1-12) of the issue date, aliased as ``issue_month``."""
    return month("issue_date").alias("issue_month")
