"""DuckDB SQL equivalents of the ``revenue`` jobs."""

from curbline.plans.common_sql import RATES, TIMED_YEAR, YEAR, top_values


def build_top_three_revenue_sql(table: str) -> str:
    """Build a query that estimates revenue for the three most frequent codes in a ticket table."""
    return f"""
    SELECT violation_code, n, avg_fine::DOUBLE AS avg_fine, (n * avg_fine)::DOUBLE AS amount
    FROM ({top_values(table, "violation_code", 3)}) JOIN {RATES} USING (violation_code)"""


AVERAGE_FINE = f"SELECT violation_code, avg_fine::DOUBLE AS avg_fine FROM {RATES}"

REVENUE_BY_CODE = build_top_three_revenue_sql(YEAR)

TOP_REVENUE_CODE = f"""
SELECT * FROM ({REVENUE_BY_CODE}) WHERE amount IS NOT NULL
ORDER BY amount DESC, violation_code LIMIT 1
"""

REVENUE_INLINE_FINES = f"""
SELECT violation_code, count(*) AS n, fine::DOUBLE AS avg_fine, sum(fine)::DOUBLE AS amount,
    row_number() OVER (ORDER BY sum(fine) DESC, violation_code)::INT AS rnk
FROM {YEAR} JOIN (VALUES (21, 55), (36, 50), (38, 50)) AS v(violation_code, fine)
USING (violation_code) GROUP BY violation_code, fine
"""

REVENUE_ALL_CODES = f"""
WITH priced AS (
    SELECT violation_code, count(*) AS n, avg_fine AS fine, sum(avg_fine) AS earned
    FROM {YEAR} JOIN {RATES} USING (violation_code) WHERE avg_fine IS NOT NULL GROUP BY ALL)
SELECT violation_code, n, fine::DOUBLE AS avg_fine, earned::DOUBLE AS amount,
    (row_number() OVER by_amount)::INT AS rnk,
    (sum(earned) OVER by_amount)::DOUBLE / nullif(sum(earned) OVER (), 0) AS cumulative_share
FROM priced WINDOW by_amount AS (ORDER BY earned DESC, violation_code)
"""

REVENUE_BY_FINE_TIER = f"""
SELECT violation_code,
    CASE high_density WHEN true THEN 'dense' WHEN false THEN 'other' ELSE 'unknown' END AS tier,
    count(*) AS n, sum(avg_fine)::DOUBLE AS flat_amount,
    sum(CASE high_density WHEN true THEN fine_dense WHEN false THEN fine_other
        ELSE avg_fine END)::DOUBLE AS tier_amount
FROM {YEAR} JOIN {RATES} USING (violation_code) LEFT JOIN precincts ON violation_precinct = precinct
WHERE avg_fine IS NOT NULL GROUP BY 1, 2
"""

REVENUE_CUBE = f"""
SELECT grouping(district, season, violation_code)::INT AS rolled_up, district, season,
    violation_code, count(*) AS n, count(avg_fine) AS n_priced,
    coalesce(sum(avg_fine), 0)::DOUBLE AS amount
FROM {TIMED_YEAR} LEFT JOIN {RATES} USING (violation_code)
LEFT JOIN precincts ON violation_precinct = precinct
GROUP BY CUBE (district, season, violation_code) HAVING count(*) > 0
"""
