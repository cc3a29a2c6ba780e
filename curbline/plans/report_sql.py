"""DuckDB SQL equivalent of the annual report summary."""

from curbline.plans.cleaning_sql import with_repaired_states
from curbline.plans.common_sql import (
    among_top_three,
    top_codes_per_group,
    top_values,
    with_time_attributes,
)
from curbline.plans.exports_sql import TICKET_CSV_LOAD
from curbline.plans.revenue_sql import build_top_three_revenue_sql

_RANKINGS = " UNION ALL ".join(
    f"SELECT '{column}', NULL, {column}::VARCHAR, n, NULL FROM ({top_values('t', column, 5, predicate)})"
    for column, predicate in (
        ("registration_state", "true"),
        ("violation_code", "true"),
        ("vehicle_body_type", "true"),
        ("vehicle_make", "true"),
        ("violation_precinct", "violation_precinct <> 0"),
        ("issuer_precinct", "issuer_precinct <> 0"),
    )
)

_DRILL_DOWNS = " UNION ALL ".join(
    f"""SELECT '{section}', {group_col}::VARCHAR, violation_code::VARCHAR, n, NULL
    FROM ({top_codes_per_group("t", group_col, predicate)})"""
    for section, group_col, predicate in (
        (
            "precinct",
            "issuer_precinct",
            among_top_three("t", "issuer_precinct", "issuer_precinct <> 0"),
        ),
        ("day_part", "day_part", "true"),
        ("season", "season", "true"),
    )
)

ANNUAL_TICKET_REPORT = f"""
WITH loaded AS MATERIALIZED (FROM ({TICKET_CSV_LOAD}) WHERE year(issue_date) = 2017),
t AS MATERIALIZED {with_time_attributes(with_repaired_states("loaded"))}
SELECT 'revenue' AS section, NULL::VARCHAR AS grp, violation_code::VARCHAR AS item, n, amount
FROM ({build_top_three_revenue_sql("t")})
UNION ALL {_RANKINGS}
UNION ALL {_DRILL_DOWNS}
"""
