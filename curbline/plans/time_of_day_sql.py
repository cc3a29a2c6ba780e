"""DuckDB SQL equivalents of the ``time_of_day`` jobs."""

from curbline.plans.common_sql import (
    TIMED_YEAR,
    YEAR,
    among_top_three,
    top_codes_per_group,
    top_values,
)

_COMPAT_DAY_PARTS = (
    f"(SELECT compat_day_part AS day_part, violation_code FROM {TIMED_YEAR})"
)

PARSE_CLOCK = (
    f"SELECT summons_number, violation_time, hour, minute, meridiem FROM {TIMED_YEAR}"
)

PARSE_CLOCK_COMPAT = f"""
SELECT summons_number, violation_time, compat_hour AS hour, compat_day_part AS day_part
FROM {TIMED_YEAR}
"""

DAY_PART_BINS = f"SELECT day_part, count(*) AS n FROM {TIMED_YEAR} GROUP BY 1"

DAY_PART_BINS_COMPAT = (
    f"SELECT day_part, count(*) AS n FROM {_COMPAT_DAY_PARTS} GROUP BY 1"
)

TOP_CODES_BY_DAY_PART = top_codes_per_group(TIMED_YEAR, "day_part")

TOP_CODES_BY_DAY_PART_COMPAT = top_codes_per_group(_COMPAT_DAY_PARTS, "day_part")

PEAK_DAY_PARTS = top_values(
    TIMED_YEAR, "day_part", 3, among_top_three(YEAR, "violation_code")
)

PEAK_DAY_PARTS_COMPAT = top_values(
    _COMPAT_DAY_PARTS, "day_part", 3, among_top_three(YEAR, "violation_code")
)

PEAK_DAY_PART_PER_CODE = f"""
SELECT violation_code, day_part, count(*) AS n,
    count(*) / sum(count(*)) OVER (PARTITION BY violation_code) AS share
FROM {TIMED_YEAR} WHERE violation_code IS NOT NULL AND day_part IS NOT NULL GROUP BY 1, 2
QUALIFY count(*) = max(count(*)) OVER (PARTITION BY violation_code)
"""

CLOCK_COMPAT_SHIFT = f"""
SELECT day_part, compat_day_part, count(*) AS n FROM {TIMED_YEAR} GROUP BY 1, 2
"""

_WEEKDAY_CELLS = ", ".join(
    f"count(*) FILTER (strftime(issue_date, '%a') = '{name}') AS {name.lower()}"
    for name in ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")
)
WEEKDAY_HOUR_PROFILE = f"""
SELECT h::INT AS hour, {_WEEKDAY_CELLS}
FROM range(24) AS r(h) LEFT JOIN {TIMED_YEAR} t ON h = t.hour GROUP BY h
"""
