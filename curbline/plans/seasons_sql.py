"""DuckDB SQL equivalents of the ``seasons`` jobs."""

from curbline.plans.common_sql import TIMED_YEAR, top_codes_per_group

SEASON_FREQUENCY = f"SELECT season, count(*) AS n FROM {TIMED_YEAR} GROUP BY 1"

SEASON_FREQUENCY_COMPAT = f"""
SELECT compat_season AS season, count(*) AS n FROM {TIMED_YEAR} GROUP BY 1
"""

TOP_CODES_BY_SEASON = top_codes_per_group(TIMED_YEAR, "season")

TOP_CODES_BY_SEASON_COMPAT = f"""
SELECT compat_season AS season, violation_code, n, rnk, n_season
FROM ({top_codes_per_group(TIMED_YEAR, "compat_season")})
JOIN (SELECT compat_season, count(*) AS n_season FROM {TIMED_YEAR} GROUP BY 1) USING (compat_season)
"""

CODE_DEPENDENCE_TESTS = f"""
WITH observed AS (
    SELECT factor, value, violation_code AS code, count(*) AS k
    FROM (SELECT violation_code, season, vehicle_body_type,
              nullif(violation_precinct, 0)::VARCHAR AS violation_precinct
          FROM {TIMED_YEAR} WHERE violation_code IS NOT NULL)
    UNPIVOT (value FOR factor IN (season, violation_precinct, vehicle_body_type))
    GROUP BY ALL),
cells AS (
    SELECT factor, value, code, coalesce(k, 0) AS k,
        of_value * of_code / sum(k) OVER (PARTITION BY factor) AS expected
    FROM (SELECT factor, value, sum(k) AS of_value FROM observed GROUP BY ALL)
    JOIN (SELECT factor, code, sum(k) AS of_code FROM observed GROUP BY ALL) USING (factor)
    LEFT JOIN observed USING (factor, value, code)),
tests AS (
    SELECT factor, sum(k) AS k, count(DISTINCT value) - 1 AS r, count(DISTINCT code) - 1 AS c,
        sum((k - expected) ^ 2 / expected) AS statistic
    FROM cells GROUP BY factor)
SELECT factor, coalesce(k, 0)::BIGINT AS n, coalesce(r * c, 0) AS dof,
    if(dof > 0, statistic, NULL) AS chi_square, sqrt(chi_square / (k * least(r, c))) AS cramers_v
FROM (SELECT unnest(['season', 'violation_precinct', 'vehicle_body_type']) AS factor)
LEFT JOIN tests USING (factor)
"""
