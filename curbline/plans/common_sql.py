"""SQL fragments shared by the DuckDB reference queries."""

TICKET_COLUMN_LIST = """summons_number, plate_id, registration_state, issue_date, violation_code,
    vehicle_body_type, vehicle_make, violation_precinct, issuer_precinct, violation_time"""

YEAR = "(SELECT * FROM tickets WHERE year(issue_date) = 2017)"

RATES = "(SELECT *, (fine_dense + fine_other) * 0.5 AS avg_fine FROM fines)"


def with_time_attributes(table: str) -> str:
    """Build a subquery that adds time, day part and season columns, with ``compat_`` variants."""
    return f"""(
    SELECT *,
        (hour // 4 + 1) || '_hour' AS day_part,
        CASE WHEN compat_hour < 16 THEN (compat_hour // 4 + 1) || '_hour'
             WHEN compat_hour < 20 THEN '5hour' ELSE '6_hour' END AS compat_day_part,
        CASE WHEN hour IS NOT NULL THEN mm END AS minute,
        CASE WHEN hour IS NOT NULL THEN marker END AS meridiem,
        ['Winter', 'Spring', 'Summer', 'Autumn'][issue_month % 12 // 3 + 1] AS season,
        CASE WHEN issue_month = 12 THEN 'Autumn' ELSE season END AS compat_season
    FROM (
        SELECT *,
            CASE WHEN mm > 59 THEN NULL
                 WHEN marker = 'A' AND hh = 12 THEN 0
                 WHEN marker = 'A' AND hh < 12 THEN hh
                 WHEN marker = 'P' AND hh < 12 THEN hh + 12
                 WHEN marker = 'P' AND hh < 24 THEN hh END AS hour,
            CASE WHEN hh < 24 AND mm < 60 THEN hh + if(marker[1] = 'P', 12, 0) END AS compat_hour
        FROM (
            SELECT *,
                try_cast(regexp_extract(violation_time, '^([0-9][0-9])[0-9][0-9]', 1) AS INT) AS hh,
                try_cast(regexp_extract(violation_time, '^[0-9][0-9]([0-9][0-9])', 1) AS INT) AS mm,
                substr(violation_time, 5) AS marker,
                month(issue_date)::INT AS issue_month
            FROM {table})))"""


def top_values(table: str, column: str, k: int, condition: str = "true") -> str:
    """Build a query for the ``k`` most frequent non-null values, with ``n`` and ``rnk``."""
    return f"""
    SELECT {column}, count(*) AS n, row_number() OVER (ORDER BY count(*) DESC, {column})::INT AS rnk
    FROM {table} WHERE {column} IS NOT NULL AND {condition} GROUP BY 1 QUALIFY rnk <= {k}"""


def top_codes_per_group(table: str, group_col: str, condition: str = "true") -> str:
    """Build a query for the codes with the top three counts per group, with ``n`` and ``rnk``."""
    return f"""
    SELECT {group_col}, violation_code, count(*) AS n,
        dense_rank() OVER (PARTITION BY {group_col} ORDER BY count(*) DESC)::INT AS rnk
    FROM {table} WHERE {group_col} IS NOT NULL AND violation_code IS NOT NULL AND {condition}
    GROUP BY 1, 2 QUALIFY rnk <= 3"""


def among_top_three(table: str, column: str, condition: str = "true") -> str:
    """Build a predicate that matches the column's three most frequent values."""
    return f"{column} IN (SELECT {column} FROM ({top_values(table, column, 3, condition)}))"


TIMED_YEAR = with_time_attributes(YEAR)
