"""DuckDB SQL equivalents of the final results of the streaming jobs in ``feed``."""

from curbline.plans.feed_sql import FEED_UPSERT
from curbline.schema import TICKET_COLUMNS

STREAM_FEED_DEDUP = "SELECT DISTINCT * FROM ticket_feed"

STREAM_FEED_UPSERT = FEED_UPSERT

STREAM_QUALITY_MONITOR = f"""
SELECT date_trunc('hour', published_at) AS hour_start, count(*) AS n,
    count(*) FILTER ({" OR ".join(f"{c} IS NULL" for c in TICKET_COLUMNS)}) AS n_with_null,
    count(*) FILTER (registration_state = '99') AS n_bad_state,
    count(*) FILTER (violation_precinct = 0 OR issuer_precinct = 0) AS n_zero_precinct,
    count(*) FILTER (published_at::DATE - issue_date > 7) AS n_overdue
FROM ({STREAM_FEED_DEDUP}) GROUP BY 1
"""

STREAM_PRECINCT_LOAD = f"""
SELECT published_at::DATE + to_hours(hour(published_at) // 6 * 6 - back) AS window_start,
    issuer_precinct, count(*) AS n
FROM (SELECT *, unnest([0, 6, 12, 18]) AS back FROM ({STREAM_FEED_DEDUP}))
WHERE issuer_precinct <> 0 GROUP BY 1, 2
"""
