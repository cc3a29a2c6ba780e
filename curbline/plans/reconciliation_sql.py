"""DuckDB SQL equivalents of the ``reconciliation`` plans."""

from curbline.plans.common_sql import RATES, TICKET_COLUMN_LIST, YEAR
from curbline.plans.exports_sql import VALID_LINES
from curbline.plans.feed_sql import FEED_UPSERT
from curbline.schema import TICKET_COLUMNS

_N_NULLS = " + ".join(f"({column} IS NULL)::INT" for column in TICKET_COLUMNS)

MASTER_TICKET_TABLE = f"""
WITH candidates AS (
    SELECT *, 'export' AS source FROM tickets
    UNION ALL BY NAME SELECT {TICKET_COLUMN_LIST}, 'csv' AS source FROM {VALID_LINES}
    UNION ALL BY NAME SELECT DISTINCT *, 'feed' AS source FROM ticket_feed)
SELECT {TICKET_COLUMN_LIST}, source, count(*) OVER number AS n_candidates,
    count(DISTINCT to_json(row({TICKET_COLUMN_LIST}))::VARCHAR) OVER number AS n_versions
FROM candidates WHERE summons_number IS NOT NULL
WINDOW number AS (PARTITION BY summons_number)
QUALIFY row_number() OVER (PARTITION BY summons_number ORDER BY
    published_at DESC NULLS LAST, feed_id DESC, {_N_NULLS}, source DESC, {TICKET_COLUMN_LIST}) = 1
"""

ANNUAL_RESTATEMENT = f"""
WITH current AS (FROM ({FEED_UPSERT}) WHERE year(issue_date) = 2017),
old AS (
    SELECT violation_code, count(*) AS n_before,
        count(*) FILTER (replaced AND NOT stays) AS n_moved_out,
        count(*) FILTER (stays) - count(DISTINCT summons_number) FILTER (stays) AS n_merged
    FROM (
        SELECT *, EXISTS (FROM ticket_feed f WHERE f.summons_number = t.summons_number) AS replaced,
            EXISTS (FROM current w WHERE w.feed_id NOTNULL AND w.summons_number = t.summons_number
                AND w.violation_code IS NOT DISTINCT FROM t.violation_code) AS stays
        FROM {YEAR} t) GROUP BY 1),
new AS (
    SELECT violation_code, count(*) AS n_after, count(feed_id) FILTER (NOT known) AS n_late,
        count(feed_id) FILTER (known AND NOT stays) AS n_moved_in
    FROM (
        SELECT *, EXISTS (FROM tickets t WHERE t.summons_number = w.summons_number) AS known,
            EXISTS (FROM {YEAR} t WHERE t.summons_number = w.summons_number
                AND w.violation_code IS NOT DISTINCT FROM t.violation_code) AS stays
        FROM current w) GROUP BY 1),
counts AS (
    SELECT violation_code, coalesce(sum(COLUMNS('^n_.*')), 0)::BIGINT AS "\\0"
    FROM (FROM old UNION ALL BY NAME FROM new) GROUP BY 1)
SELECT violation_code, n_before, n_late, n_moved_in, n_moved_out, n_merged, n_after,
    (n_before * avg_fine)::DOUBLE AS amount_before, (n_after * avg_fine)::DOUBLE AS amount_after
FROM counts LEFT JOIN {RATES} USING (violation_code)
"""
