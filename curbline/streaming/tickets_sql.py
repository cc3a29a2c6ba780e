"""DuckDB reference queries for the final results of the streams in ``tickets``."""

from curbline.plans.common_sql import RATES, TIMED_YEAR, top_codes_per_group
from curbline.plans.exports_sql import VALID_LINES

STREAM_CSV_INGEST = (
    f"SELECT file_name, issue_date, count(*) AS n FROM {VALID_LINES} GROUP BY 1, 2"
)

STREAM_TOP_CODES_BY_DAY_PART = top_codes_per_group(TIMED_YEAR, "day_part")

STREAM_DAILY_REVENUE = f"""
SELECT issue_date, district, count(*) AS n, count(avg_fine) AS n_priced,
    coalesce(sum(avg_fine), 0)::DOUBLE AS amount
FROM tickets LEFT JOIN {RATES} USING (violation_code)
LEFT JOIN precincts ON violation_precinct = precinct
WHERE issue_date IS NOT NULL GROUP BY 1, 2
"""
