"""DuckDB reference query for the ``estimates`` plan that has an exact result."""

from curbline.plans.common_sql import TIMED_YEAR

APPROX_TIME_QUANTILES = f"""
SELECT violation_code, n,
    times[(n + 9) // 10] AS p10, times[(n + 1) // 2] AS p50, times[(9 * n + 9) // 10] AS p90
FROM (SELECT violation_code, count(*) AS n, list_sort(list(60 * hour + minute)) AS times
      FROM {TIMED_YEAR} WHERE violation_code IS NOT NULL AND hour IS NOT NULL GROUP BY 1)
"""
