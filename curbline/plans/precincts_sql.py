"""DuckDB SQL equivalents of the ``precincts`` plans."""

from curbline.plans.common_sql import YEAR, among_top_three, top_codes_per_group

_TOP_ISSUERS_FILTER = among_top_three(YEAR, "issuer_precinct", "issuer_precinct <> 0")
_KNOWN_ISSUER_TICKETS = (
    f"(FROM {YEAR} WHERE issuer_precinct <> 0 AND violation_code IS NOT NULL)"
)
_DATE_SPINE = "DATE '2017-01-01' + unnest(range(365))::INT"

PRECINCT_CODE_MIX = f"""
SELECT issuer_precinct, violation_code, count(*) AS n,
    row_number() OVER (ORDER BY count(*) DESC, issuer_precinct, violation_code)::INT AS rnk
FROM {YEAR} WHERE {_TOP_ISSUERS_FILTER} GROUP BY 1, 2
"""

SHARED_PRECINCT_CODES = f"""
SELECT depth, violation_code, count(*) AS n_groups, sum(n)::BIGINT AS n
FROM (SELECT *, unnest([1, 3]) AS depth FROM ({top_codes_per_group(YEAR, "issuer_precinct", _TOP_ISSUERS_FILTER)}))
WHERE rnk <= depth GROUP BY 1, 2 HAVING count(*) >= 2
"""

TOP_CODES_PER_PRECINCT = f"""
SELECT issuer_precinct, violation_code, n, rnk, n / whole AS share
FROM ({top_codes_per_group(_KNOWN_ISSUER_TICKETS, "issuer_precinct")})
JOIN (SELECT issuer_precinct, count(*) AS whole FROM {_KNOWN_ISSUER_TICKETS} GROUP BY 1) USING (issuer_precinct)
"""

PRECINCT_CODE_LIFT = f"""
WITH cells AS (
    SELECT issuer_precinct, violation_code, count(*) AS n,
        sum(count(*)) OVER (PARTITION BY issuer_precinct) AS of_precinct,
        sum(count(*)) OVER (PARTITION BY violation_code) AS of_code,
        sum(count(*)) OVER () AS whole
    FROM {_KNOWN_ISSUER_TICKETS} GROUP BY 1, 2)
SELECT issuer_precinct, violation_code, n, of_precinct * of_code / whole AS expected,
    n / expected AS lift
FROM cells WHERE n >= 5 AND n * whole >= 2 * of_precinct * of_code
"""

CROSS_PRECINCT_FLOWS = f"""
WITH flows AS (
    SELECT issuer_precinct AS a, violation_precinct AS b, count(*) AS n
    FROM {YEAR} WHERE issuer_precinct <> 0 AND violation_precinct <> 0 GROUP BY 1, 2),
kinds AS (
    SELECT *, CASE WHEN a = b THEN 'home' WHEN EXISTS (
        FROM precinct_borders
        WHERE (precinct = a AND neighbor = b) OR (precinct = b AND neighbor = a))
        THEN 'neighbor' ELSE 'far' END AS kind
    FROM flows)
SELECT a AS issuer_precinct, sum(n)::BIGINT AS n,
    sum(if(kind = 'home', n, 0))::BIGINT AS n_home,
    sum(if(kind = 'neighbor', n, 0))::BIGINT AS n_neighbor,
    sum(if(kind = 'far', n, 0))::BIGINT AS n_far,
    first(b ORDER BY n DESC, b) FILTER (a <> b) AS top_away_precinct
FROM kinds GROUP BY a
"""

OUT_OF_STATE_SHARE = f"""
WITH cells AS (
    SELECT violation_precinct, registration_state AS state, count(*) AS k,
        registration_state <> '99' AND registration_state <> (
            SELECT registration_state FROM {YEAR} WHERE registration_state <> '99'
            GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS visitor
    FROM {YEAR} WHERE registration_state IS NOT NULL AND violation_precinct <> 0 GROUP BY 1, 2)
SELECT violation_precinct, sum(k)::BIGINT AS n, sum(if(visitor, k, 0))::BIGINT AS n_visitors,
    n_visitors / n AS visitor_share,
    first(state ORDER BY k DESC, state) FILTER (visitor) AS top_visitor_state
FROM cells GROUP BY 1
"""

PRECINCT_DAILY_TREND = f"""
WITH days AS (
    SELECT precinct, day AS issue_date, count(t.issue_date) AS n
    FROM (SELECT precinct, {_DATE_SPINE} AS day FROM precincts)
    LEFT JOIN tickets t ON violation_precinct = precinct AND t.issue_date = day GROUP BY 1, 2)
SELECT *, avg(n) OVER (PARTITION BY precinct ORDER BY issue_date ROWS 6 PRECEDING) AS avg_7d,
    (sum(n) OVER (PARTITION BY precinct ORDER BY issue_date))::BIGINT AS n_to_date
FROM days
"""

PRECINCT_DAILY_SPIKES = f"""
WITH places AS (SELECT DISTINCT violation_precinct AS place FROM {YEAR} WHERE place <> 0),
days AS (
    SELECT place AS violation_precinct, day AS issue_date, count(t.issue_date) AS n
    FROM (SELECT place, {_DATE_SPINE} AS day FROM places)
    LEFT JOIN tickets t ON t.violation_precinct = place AND t.issue_date = day GROUP BY 1, 2)
SELECT *, median(n::DOUBLE) OVER (PARTITION BY violation_precinct, dayofweek(issue_date)) AS usual
FROM days QUALIFY n >= 5 AND n > 3 * usual
"""

HOTSPOT_ZONES = f"""
WITH RECURSIVE hot AS (
    SELECT precinct, count(violation_precinct) AS n
    FROM precincts LEFT JOIN {YEAR} ON violation_precinct = precinct
    WHERE precinct <> 0 GROUP BY 1 QUALIFY n * count(*) OVER () > sum(n) OVER ()),
links AS (SELECT precinct, neighbor FROM precinct_borders
    UNION SELECT neighbor, precinct FROM precinct_borders),
reach(origin, member) AS (
    SELECT precinct, precinct FROM hot
    UNION
    SELECT origin, neighbor FROM reach JOIN links ON member = links.precinct
    JOIN hot ON neighbor = hot.precinct)
SELECT origin AS precinct, any_value(n) FILTER (origin = member) AS n, min(member) AS zone_id,
    count(*) AS zone_size, sum(n)::BIGINT AS zone_n
FROM reach JOIN hot ON member = hot.precinct GROUP BY origin
"""
