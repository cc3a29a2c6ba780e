"""DuckDB SQL equivalents of the ``rankings`` plans."""

from curbline.plans.common_sql import (
    TIMED_YEAR,
    YEAR,
    among_top_three,
    top_codes_per_group,
    top_values,
)

TOP_VIOLATION_CODES = top_values(YEAR, "violation_code", 5)

TOP_BODY_TYPES = top_values(YEAR, "vehicle_body_type", 5)

TOP_VEHICLE_MAKES = top_values(YEAR, "vehicle_make", 5)

TOP_VIOLATION_PRECINCTS = top_values(
    YEAR, "violation_precinct", 5, "violation_precinct <> 0"
)

TOP_ISSUER_PRECINCTS = top_values(YEAR, "issuer_precinct", 5, "issuer_precinct <> 0")

TOP_CODE_TICKETS = (
    f"SELECT * FROM {YEAR} WHERE {among_top_three(YEAR, 'violation_code')}"
)

FISCAL_YEAR_CODE_CHANGE = """
WITH ranked AS (
    SELECT violation_code, issue_date >= DATE '2017-07-01' AS is_after, count(*) AS n,
        dense_rank() OVER (PARTITION BY is_after ORDER BY count(*) DESC)::INT AS rnk
    FROM tickets
    WHERE violation_code IS NOT NULL AND issue_date BETWEEN '2016-07-01' AND '2018-06-30'
    GROUP BY 1, 2)
SELECT violation_code, coalesce(b.n, 0) AS n_before, coalesce(a.n, 0) AS n_after,
    (n_after - b.n) / b.n AS growth, b.rnk AS rnk_before, a.rnk AS rnk_after
FROM (FROM ranked WHERE NOT is_after) b FULL JOIN (FROM ranked WHERE is_after) a
USING (violation_code)
"""

SQL_VIEW_SESSION = top_codes_per_group(TIMED_YEAR, "issue_month")
