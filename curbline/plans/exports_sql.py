"""DuckDB reference queries for the ``exports`` plans."""

from curbline.plans.common_sql import TICKET_COLUMN_LIST, YEAR
from curbline.schema import TICKET_COLUMNS

_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*),'

_SPLIT_LINES = f"""(
    SELECT file_name,
        line_text = '' OR starts_with(line_text, 'Summons Number,') AS skipped,
        regexp_full_match(line_text || ',', '(?:{_FIELD_PATTERN}){{10}}') AS well_formed,
        [nullif(if(starts_with(x, '"'), replace(x[2:-2], '""', '"'), x), '')
         FOR x IN regexp_extract_all(line_text || ',', '{_FIELD_PATTERN}', 1)] AS f
    FROM ticket_lines)"""

_VALIDATED_LINES = f"""(
    SELECT file_name, try_cast(f[1] AS BIGINT) AS summons_number, f[2] AS plate_id,
        f[3] AS registration_state,
        CASE WHEN contains(f[4], '0000') THEN NULL
             WHEN f[4] SIMILAR TO '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}'
                 THEN try_strptime(f[4], '%Y-%m-%d')
             WHEN f[4] SIMILAR TO '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}'
                 THEN try_strptime(f[4], '%m/%d/%Y') END::DATE AS issue_date,
        try_cast(f[5] AS BIGINT) AS violation_code, f[6] AS vehicle_body_type, f[7] AS vehicle_make,
        try_cast(f[8] AS BIGINT) AS violation_precinct, try_cast(f[9] AS BIGINT) AS issuer_precinct,
        f[10] AS violation_time,
        CASE WHEN skipped THEN 'skipped'
             WHEN NOT well_formed THEN 'bad_shape'
             WHEN (f[4] IS NULL OR issue_date IS NOT NULL) AND list_bool_and([
                 coalesce(x, '0') SIMILAR TO '-?[0-9]{{1,18}}' FOR x IN [f[1], f[5], f[8], f[9]]])
                 THEN 'good'
             ELSE 'bad_value' END AS status
    FROM {_SPLIT_LINES})"""

VALID_LINES = f"(FROM {_VALIDATED_LINES} WHERE status = 'good')"

TICKET_CSV_LOAD = f"SELECT {TICKET_COLUMN_LIST} FROM {VALID_LINES}"

TICKET_CSV_EXPORT = f"""
WITH judged AS (
    SELECT *, NOT regexp_matches(concat(plate_id, registration_state, vehicle_body_type,
            vehicle_make, violation_time), '[\\r\\n]')
        AND list_bool_and([abs(coalesce(x, 0)::HUGEINT) < 1000000000000000000
            FOR x IN [summons_number, violation_code, violation_precinct, issuer_precinct]])
        AS exported
    FROM {YEAR})
SELECT if(exported AND COLUMNS(*)::VARCHAR = '', NULL, COLUMNS(*)) AS "\\0" FROM judged
"""

CSV_FILE_AUDIT = f"""
SELECT file_name, count(*) AS n_lines,
    count(*) FILTER (status = 'skipped') AS n_skipped,
    count(*) FILTER (status = 'bad_shape') AS n_bad_shape,
    count(*) FILTER (status = 'bad_value') AS n_bad_value,
    count(*) FILTER (status = 'good') AS n_good,
    min(issue_date) FILTER (status = 'good') AS first_date,
    max(issue_date) FILTER (status = 'good') AS last_date
FROM {_VALIDATED_LINES} GROUP BY 1
"""

CSV_SCHEMA_INFERENCE = f"""
WITH cells AS (
    SELECT file_name, generate_subscripts(f, 1)::INT AS ordinal, unnest(f) AS x
    FROM {_SPLIT_LINES} WHERE well_formed AND NOT skipped),
kinds AS (
    SELECT file_name, ordinal, count(x) AS n_values, list_sort(list_distinct(list(CASE
        WHEN x SIMILAR TO '-?[0-9]+' AND try_cast(x AS INT) IS NOT NULL THEN 'int'
        WHEN x SIMILAR TO '-?[0-9]+' AND try_cast(x AS BIGINT) IS NOT NULL THEN 'bigint'
        WHEN x SIMILAR TO '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}'
            AND try_cast(x AS DATE) >= DATE '0001-01-01' THEN 'date'
        WHEN x IS NOT NULL THEN 'string' END))) AS seen
    FROM cells GROUP BY 1, 2)
SELECT file_name, ordinal, {list(TICKET_COLUMNS)}[ordinal] AS column_name,
    if(len(seen) = 1 OR seen = ['bigint', 'int'], seen[1], 'string') AS data_type, n_values
FROM kinds
"""

CSV_FOLDER_EXPLORATION = f"""
WITH lines AS (
    SELECT file_name, line_id, regexp_full_match(line_text || ',', '(?:{_FIELD_PATTERN})+') AS unbroken,
        [if(starts_with(x, '"'), replace(x[2:-2], '""', '"'), x)
         FOR x IN regexp_extract_all(line_text || ',', '{_FIELD_PATTERN}', 1)] AS f
    FROM ticket_lines),
headers AS (
    SELECT file_name, f AS names FROM lines
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY line_id) = 1
        AND unbroken AND NOT list_contains(f, '') AND len(list_distinct(f)) = len(f)),
records AS (
    FROM lines JOIN headers USING (file_name)
    WHERE unbroken AND len(f) = len(names) AND f <> names),
cells AS (
    SELECT line_id, column_name,
        x SIMILAR TO '-?[0-9]+' AND try_cast(x AS INT) IS NOT NULL AS is_int,
        x SIMILAR TO '-?[0-9]+' AND try_cast(x AS BIGINT) IS NOT NULL AS is_bigint,
        if(x SIMILAR TO '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}|[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}'
            AND NOT contains(x, '0000'), try_strptime(x, ['%Y-%m-%d', '%m/%d/%Y']), NULL) AS day
    FROM (SELECT line_id, unnest(names) AS column_name, unnest(f) AS x FROM records) WHERE x <> ''),
types AS (
    SELECT column_name, CASE WHEN count(line_id) = 0 THEN 'string'
        WHEN 100 * count_if(is_int) >= 99 * count(*) THEN 'int'
        WHEN 100 * count_if(is_bigint) >= 99 * count(*) THEN 'bigint'
        WHEN 100 * count(day) >= 99 * count(*) THEN 'date' ELSE 'string' END AS data_type
    FROM (SELECT DISTINCT unnest(names) AS column_name FROM headers)
    LEFT JOIN cells USING (column_name) GROUP BY 1),
typed AS (
    SELECT *, CASE data_type WHEN 'int' THEN is_int WHEN 'bigint' THEN is_bigint
        WHEN 'date' THEN day IS NOT NULL ELSE true END AS fits
    FROM cells JOIN types USING (column_name)),
scoped AS (
    SELECT 'all' AS scope, line_id FROM records UNION ALL SELECT 'year', line_id FROM typed
    WHERE column_name = 'Issue Date' AND data_type = 'date' AND year(day) = 2017)
SELECT scope, column_name, data_type, count(line_id) AS n_rows,
    count(line_id) - count(*) FILTER (fits) AS n_null, count(*) FILTER (NOT fits) AS n_misfit
FROM (SELECT *, unnest(['all', 'year']) AS scope FROM types)
LEFT JOIN scoped USING (scope) LEFT JOIN typed USING (line_id, column_name, data_type) GROUP BY ALL
"""
