"""Time-of-day parsing for compact 12-hour time strings such as ``0742P``.

Legacy reports used a more lenient parser that mishandles noon and midnight. Pass ``compat=True``
to reproduce that behavior when comparing new results with old ones.
"""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, get, lit, rlike, substring, when

HOURS_PER_DAY_PART = 4

# Current and legacy labels for the four-hour day parts, starting at midnight.
DAY_PARTS = ["1_hour", "2_hour", "3_hour", "4_hour", "5_hour", "6_hour"]
COMPAT_DAY_PARTS = ["1_hour", "2_hour", "3_hour", "4_hour", "5hour", "6_hour"]

_TIME_PATTERN = r"\A(?:(?:0[0-9]|1[0-2])[0-5][0-9][AP]|(?:1[3-9]|2[0-3])[0-5][0-9]P)\z"
_COMPAT_TIME_PATTERN = r"\A(?:[01][0-9]|2[0-3])[0-5][0-9]"


def is_valid(text: Column | str) -> Column:
    """Check for ``hhmm`` followed by ``A`` or ``P``. Hours 13 to 23 are valid only with ``P``."""
    return coalesce(rlike(text, lit(_TIME_PATTERN)), lit(False))


def hour(text: Column | str, compat: bool = False) -> Column:
    """Return the hour (0-23), or null for invalid input.

    Compat mode ignores anything after the AM/PM marker, treats a missing marker as AM and adds 12
    to every ``P`` hour, so ``1200P`` returns 24 and ``1230A`` returns 12.
    """
    if compat:
        return when(
            rlike(text, lit(_COMPAT_TIME_PATTERN)),
            _parse_two_digits(text, 1) + _pm_offset(text),
        )
    return when(is_valid(text), _parse_hour(text))


def minute(text: Column | str) -> Column:
    """Return the minute (0-59), or null for invalid input."""
    return when(is_valid(text), _parse_two_digits(text, 3))


def meridiem(text: Column | str) -> Column:
    """Return the AM/PM marker (``A`` or ``P``), or null for invalid input."""
    return when(is_valid(text), substring(text, 5, 1))


def minute_of_day(text: Column | str) -> Column:
    """Return the minutes since midnight, or null for invalid input."""
    return when(is_valid(text), _parse_hour(text) * 60 + _parse_two_digits(text, 3))


def day_part(text: Column | str, compat: bool = False) -> Column:
    """Return the four-hour day part label, or null for invalid input.

    In compat mode, invalid input and hours above 23 map to the last day part.
    """
    index = (hour(text, compat) / HOURS_PER_DAY_PART).cast("int")
    if compat:
        return coalesce(get(lit(COMPAT_DAY_PARTS), index), lit(COMPAT_DAY_PARTS[-1]))
    return get(lit(DAY_PARTS), index)


def _parse_hour(text: Column | str) -> Column:
    return _parse_two_digits(text, 1) % 12 + _pm_offset(text)


def _parse_two_digits(text: Column | str, start: int) -> Column:
    return substring(text, start, 2).try_cast("int")


def _pm_offset(text: Column | str) -> Column:
    return when(substring(text, 5, 1) == "P", 12).otherwise(0)
