"""DuckDB reference queries for the ``audits`` jobs."""

from curbline.plans.common_sql import TICKET_COLUMN_LIST, YEAR
from curbline.schema import TICKET_COLUMNS

TICKET_PREVIEW = f"""
SELECT row_number() OVER (ORDER BY {TICKET_COLUMN_LIST})::INT AS rnk, *
FROM tickets QUALIFY rnk <= 6
"""

TICKETS_PER_YEAR = (
    "SELECT year(issue_date)::INT AS year, count(*) AS n FROM tickets GROUP BY 1"
)

YEAR_SCOPE = f"SELECT * FROM {YEAR}"

UNIQUENESS_AUDIT = f"""
SELECT count(*) AS n_rows, count(DISTINCT summons_number) AS n_distinct_keys,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM {YEAR})) AS n_distinct_rows
FROM {YEAR}
"""

DISTINCT_TICKETS = f"SELECT *, count(*) AS n_copies FROM {YEAR} GROUP BY ALL"

_DIFFERING = ", ".join(
    f"if(count(DISTINCT [{c}]) > 1, '{c}', NULL)" for c in TICKET_COLUMNS
)
SUMMONS_CONFLICTS = f"""
SELECT summons_number, count(*) AS n_rows, count(DISTINCT tickets) AS n_versions,
    concat_ws(',', {_DIFFERING}) AS differing
FROM tickets WHERE summons_number IS NOT NULL GROUP BY 1 HAVING count(*) > 1
"""

COLUMN_CARDINALITY = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(DISTINCT {c}) AS n_distinct FROM {YEAR}"
    for c in ("registration_state", "violation_code", "violation_precinct")
)

NULL_AUDIT = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count(*) AS n_rows, count(*) FILTER ({c} IS NULL) AS n_null
    FROM {YEAR}"""
    for c in TICKET_COLUMNS
)

TEXT_SHAPE_PROFILE = """
SELECT column_name,
    if(length(value) > 16, 'long', regexp_replace(regexp_replace(regexp_replace(
        value, '[A-Z]', 'A', 'g'), '[a-z]', 'a', 'g'), '[0-9]', '9', 'g')) AS shape,
    count(*) AS n, count(DISTINCT value) AS n_distinct, min(value) AS example
FROM tickets UNPIVOT (value FOR column_name IN
    (plate_id, registration_state, vehicle_body_type, vehicle_make, violation_time))
GROUP BY 1, 2
"""

MONTHLY_COVERAGE = """
WITH days AS (
    SELECT day, count(issue_date) AS n
    FROM (SELECT DATE '2017-01-01' + i::INT AS day FROM range(365) AS r(i))
    LEFT JOIN tickets ON issue_date = day GROUP BY day),
runs AS (SELECT *, month(day) AS m, sum(n) OVER (ORDER BY day) AS run FROM days),
gaps AS (SELECT *, count(*) FILTER (n = 0) OVER (PARTITION BY m, run) AS gap FROM runs)
SELECT m::INT AS issue_month, sum(n)::BIGINT AS n, (count(*) FILTER (n > 0))::INT AS n_active_days,
    max(gap)::INT AS longest_gap
FROM gaps GROUP BY m
"""

LOOKUP_GAPS = " UNION ALL ".join(
    f"""SELECT '{column}' AS column_name, coalesce(t.{column}, l.{key}) AS lookup_key,
        if(l.{key} IS NULL, 'unlisted', 'unused') AS problem, count(t.{column}) AS n
    FROM tickets t FULL JOIN {table} l ON t.{column} = l.{key}
    WHERE (t.{column} IS NULL) <> (l.{key} IS NULL) GROUP BY 2, 3"""
    for column, table, key in (
        ("violation_code", "fines", "violation_code"),
        ("violation_precinct", "precincts", "precinct"),
        ("issuer_precinct", "precincts", "precinct"),
    )
)
