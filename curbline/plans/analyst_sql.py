"""DuckDB reference queries for the ``analyst`` jobs."""

from curbline.plans.common_sql import RATES, TIMED_YEAR

SQL_ANALYST_CATALOG = f"""
WITH counts AS (
    SELECT season, day_part, violation_code, count(*) AS n FROM {TIMED_YEAR}
    WHERE day_part IS NOT NULL AND violation_code IS NOT NULL GROUP BY ALL)
SELECT * FROM (
    SELECT c.*,
        (SELECT count(DISTINCT o.n)::INT FROM counts o
         WHERE (o.season, o.day_part) = (c.season, c.day_part) AND o.n >= c.n) AS rnk,
        r.avg_fine::DOUBLE AS avg_fine, (n * r.avg_fine)::DOUBLE AS amount
    FROM counts c JOIN {RATES} r USING (violation_code))
WHERE rnk <= 3
"""
