"""DuckDB reference queries for the ``feed`` plans."""

from curbline.plans.common_sql import TICKET_COLUMN_LIST, with_time_attributes
from curbline.schema import TICKET_COLUMNS

FEED_UPSERT = f"""
SELECT *, NULL::BIGINT AS feed_id FROM tickets ANTI JOIN ticket_feed USING (summons_number)
UNION ALL
SELECT {TICKET_COLUMN_LIST}, feed_id FROM ticket_feed WHERE summons_number IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY summons_number ORDER BY published_at DESC, feed_id DESC) = 1
"""

MONTHLY_COUNTS_REFRESH = f"""
SELECT date_trunc('month', issue_date)::DATE AS month_start, violation_code, count(*) AS n
FROM ({FEED_UPSERT}) GROUP BY 1, 2
"""

_CHANGES_PER_COLUMN = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count(*) AS n_compared,
        count(new.{c}) FILTER (old.{c} IS NULL) AS n_filled,
        count(old.{c}) FILTER (new.{c} IS NULL) AS n_blanked,
        count(*) FILTER (old.{c} <> new.{c}) AS n_replaced
    FROM old JOIN new USING (summons_number)""" for c in TICKET_COLUMNS[1:]
)
CORRECTED_COLUMNS = f"""
WITH old AS (SELECT DISTINCT * FROM tickets), new AS (FROM ({FEED_UPSERT}) WHERE feed_id NOTNULL)
{_CHANGES_PER_COLUMN}
"""

REPORTING_DELAYS = f"""
WITH firsts AS (
    SELECT issuer_precinct, issue_date + make_time(hour, minute, 0) AS issued_at,
        if(issued_at <= published_at, datesub('hour', issued_at, published_at), NULL) AS hours
    FROM {with_time_attributes("ticket_feed")} ANTI JOIN tickets USING (summons_number)
    WHERE summons_number IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY summons_number ORDER BY published_at, feed_id) = 1)
SELECT issuer_precinct, count(hours) AS n, count(*) - count(hours) AS n_early,
    list(hours ORDER BY hours)[(count(hours) + 1) // 2] AS median_hours,
    list(hours ORDER BY hours)[(9 * count(hours) + 9) // 10] AS p90_hours
FROM firsts WHERE issuer_precinct <> 0 AND issued_at IS NOT NULL GROUP BY 1
"""

FEED_CHANGE_AUDIT = f"""
WITH records AS (
    SELECT DISTINCT feed_id, summons_number, published_at,
        to_json(row({TICKET_COLUMN_LIST}))::VARCHAR AS content
    FROM ticket_feed WHERE summons_number IS NOT NULL),
history AS (
    SELECT *, (row_number() OVER versions)::INT AS version,
        lead(published_at) OVER versions AS replaced_at, lag(content) OVER versions AS before
    FROM records WINDOW versions AS (PARTITION BY summons_number ORDER BY published_at, feed_id))
SELECT feed_id, summons_number, version, published_at, replaced_at, CASE
    WHEN version > 1 THEN if(content = before, 'unchanged', 'changed')
    WHEN content IN (SELECT to_json(row({TICKET_COLUMN_LIST}))::VARCHAR FROM tickets)
        THEN 'unchanged'
    WHEN summons_number IN (SELECT summons_number FROM tickets) THEN 'changed'
    ELSE 'new' END AS outcome
FROM history
"""
