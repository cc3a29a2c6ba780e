"""DuckDB reference query for the final result of the stream in ``spells``."""

STREAM_REPEAT_OFFENDER_SPELLS = """
WITH marked AS (
    SELECT plate_id, registration_state, summons_number, published_at,
        published_at > INTERVAL 72 HOUR + lag(published_at) OVER (
            PARTITION BY plate_id, registration_state ORDER BY published_at) AS opens
    FROM ticket_feed
    WHERE plate_id IS NOT NULL AND registration_state IS NOT NULL AND summons_number IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (
        PARTITION BY plate_id, registration_state ORDER BY published_at) AS spell
    FROM marked)
SELECT plate_id, registration_state, min(published_at) AS spell_start,
    max(published_at) AS spell_end, count(DISTINCT summons_number) AS n_tickets
FROM numbered GROUP BY plate_id, registration_state, spell HAVING n_tickets >= 3
"""
