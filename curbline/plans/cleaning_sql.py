"""DuckDB reference queries for the ``cleaning`` plans."""

from curbline.plans.common_sql import (
    TICKET_COLUMN_LIST,
    YEAR,
    top_values,
    with_time_attributes,
)


def with_repaired_states(table: str) -> str:
    """Build a subquery that replaces the placeholder state with the most frequent known state."""
    return f"""(
    SELECT * REPLACE (if(registration_state = '99', coalesce((
        SELECT registration_state FROM {table} WHERE registration_state <> '99'
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1), '99'), registration_state)
        AS registration_state)
    FROM {table})"""


def _mode_per_plate(
    column: str, condition: str = "true", table: str = "tickets"
) -> str:
    return f"""(
    SELECT plate_id, {column} AS usual FROM {table} WHERE {column} IS NOT NULL AND {condition}
    GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY plate_id ORDER BY count(*) DESC, {column}) = 1)"""


STATE_FREQUENCY = f"""
SELECT registration_state, count(*) AS n, count(registration_state) AS n_filled
FROM {YEAR} GROUP BY 1
"""

STATE_REPAIR = f"""
SELECT registration_state, count(*) AS n FROM {with_repaired_states(YEAR)} GROUP BY 1
"""

VEHICLE_ATTRIBUTE_REPAIR = f"""
WITH fills AS (
    SELECT t.*,
        if(coalesce(registration_state, '99') = '99', s.usual, NULL) AS state,
        if(vehicle_body_type IS NULL, b.usual, NULL) AS body,
        if(vehicle_make IS NULL, m.usual, NULL) AS make
    FROM tickets t
    LEFT JOIN {_mode_per_plate("registration_state", "registration_state <> '99'")} s
        USING (plate_id)
    LEFT JOIN {_mode_per_plate("vehicle_body_type")} b USING (plate_id)
    LEFT JOIN {_mode_per_plate("vehicle_make")} m USING (plate_id)
    WHERE coalesce(registration_state, '99') = '99'
        OR vehicle_body_type IS NULL OR vehicle_make IS NULL)
SELECT summons_number, plate_id, coalesce(state, registration_state) AS registration_state,
    coalesce(body, vehicle_body_type) AS vehicle_body_type,
    coalesce(make, vehicle_make) AS vehicle_make, list_count([state, body, make])::INT AS n_filled
FROM fills
"""

_SPELLING = """translate(
    trim(vehicle_make, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')"""


def _spelling_repairs_sql(table: str) -> str:
    return f"""
WITH spellings AS (
    SELECT {_SPELLING} AS s, count(*) AS n
    FROM {table} WHERE trim(vehicle_make, ' ') <> '' GROUP BY 1),
pairs AS MATERIALIZED (
    SELECT a.s AS rare, b.s AS common, b.n FROM spellings a JOIN spellings b
    ON b.n >= 20 * a.n AND abs(length(a.s) - length(b.s)) <= 1),
repairs AS (
    SELECT rare, first(common ORDER BY n DESC, common) AS common FROM pairs
    WHERE list_bool_or([
        left(rare, i - 1) = left(common, i - 1) AND (
            substr(rare, i + 1) = substr(common, i + 1)
            OR substr(rare, i + 1) = substr(common, i) OR substr(rare, i) = substr(common, i + 1))
        FOR i IN generate_series(1, length(rare) + 1)])
    GROUP BY rare)
SELECT s AS spelling, n, coalesce(common, s) AS repaired_make
FROM spellings LEFT JOIN repairs ON s = rare
"""


MAKE_SPELLING_REPAIR = _spelling_repairs_sql("tickets")

TOP_REPAIRED_MAKES = top_values(
    f"(FROM {YEAR} JOIN ({MAKE_SPELLING_REPAIR}) ON spelling = {_SPELLING})",
    "repaired_make",
    5,
)

STRAY_DATE_REPAIR = """
WITH judged AS (
    SELECT summons_number, issue_date, quantile_disc(issue_date, 0.5) OVER block AS likely_date,
        (issue_date - likely_date)::INT AS days_off
    FROM tickets WHERE summons_number IS NOT NULL
    WINDOW block AS (PARTITION BY summons_number >> 10) QUALIFY count(issue_date) OVER block >= 5)
SELECT *, CASE WHEN issue_date IS NULL THEN 'missing'
    WHEN issue_date BETWEEN min(likely_date) OVER () - 31 AND max(likely_date) OVER () + 31
    THEN 'late_entry' ELSE 'implausible' END AS reason
FROM judged QUALIFY issue_date IS NULL OR abs(days_off) > 366
"""

TICKET_VALIDATION = f"""
SELECT {TICKET_COLUMN_LIST}, concat_ws(',',
    if(summons_number IS NULL, 'no_key', NULL),
    if(count(summons_number) OVER (PARTITION BY summons_number) > 1, 'repeated_key', NULL),
    if(issue_date IS NULL, 'no_date', NULL),
    if(violation_code IS NULL, 'no_code', NULL),
    if(registration_state <> '99', NULL, 'bad_state'),
    if(violation_precinct <> 0 AND issuer_precinct <> 0, NULL, 'bad_precinct'),
    if(hour IS NULL, 'bad_time', NULL)) AS faults
FROM {with_time_attributes("tickets")} QUALIFY faults <> ''
"""

PREPARED_TICKET_TABLE = f"""
SELECT {TICKET_COLUMN_LIST}, hour, minute, day_part, issue_month, season
FROM {with_time_attributes(with_repaired_states(YEAR))}
"""

CLEANED_TICKET_TABLE = f"""
WITH single AS (SELECT *, count(*) AS n_copies FROM tickets GROUP BY ALL),
spelled AS (
    SELECT single.* REPLACE (repaired_make AS vehicle_make), registration_state AS old_state,
        vehicle_body_type AS old_body, single.vehicle_make AS old_make
    FROM single LEFT JOIN ({_spelling_repairs_sql("single")}) ON spelling = {_SPELLING}),
filled AS (
    SELECT t.* REPLACE (
        coalesce(nullif(registration_state, '99'), s.usual, old_state) AS registration_state,
        coalesce(vehicle_body_type, b.usual) AS vehicle_body_type,
        coalesce(vehicle_make, m.usual) AS vehicle_make)
    FROM spelled t
    LEFT JOIN {_mode_per_plate("registration_state", "old_state <> '99'", "spelled")} s
        USING (plate_id)
    LEFT JOIN {_mode_per_plate("vehicle_body_type", table="spelled")} b USING (plate_id)
    LEFT JOIN {_mode_per_plate("vehicle_make", table="spelled")} m USING (plate_id))
SELECT {TICKET_COLUMN_LIST}, n_copies, concat_ws(',',
    if(registration_state IS DISTINCT FROM old_state, 'registration_state', NULL),
    if(vehicle_body_type IS DISTINCT FROM old_body, 'vehicle_body_type', NULL),
    if(vehicle_make IS DISTINCT FROM old_make, 'vehicle_make', NULL)) AS changed
FROM {with_repaired_states("filled")}
"""
