"""DuckDB SQL equivalents of the ``vehicles`` jobs."""

from curbline.plans.common_sql import RATES, TIMED_YEAR, YEAR, with_time_attributes

_HAS_VEHICLE = "plate_id IS NOT NULL AND registration_state IS NOT NULL"

REPEAT_OFFENDERS = f"""
SELECT plate_id, registration_state, count(*) AS n, min(issue_date) AS first_date,
    max(issue_date) AS last_date, count(DISTINCT violation_code) AS n_codes,
    first(violation_code ORDER BY of_code DESC, violation_code) AS top_code,
    coalesce(sum(avg_fine), 0)::DOUBLE AS amount
FROM (SELECT *, count(violation_code) OVER (
          PARTITION BY plate_id, registration_state, violation_code) AS of_code
      FROM {YEAR} WHERE {_HAS_VEHICLE})
LEFT JOIN {RATES} USING (violation_code) GROUP BY 1, 2 HAVING count(*) >= 5
"""

REVENUE_CONCENTRATION = f"""
WITH vehicles AS (
    SELECT count(*) AS k, coalesce(sum(avg_fine), 0) AS owed
    FROM {YEAR} LEFT JOIN {RATES} USING (violation_code) WHERE {_HAS_VEHICLE}
    GROUP BY plate_id, registration_state)
SELECT min_tickets, count(*) AS n_vehicles, sum(k)::BIGINT AS n, sum(owed)::DOUBLE AS amount,
    sum(amount) OVER (ORDER BY min_tickets DESC) / nullif(sum(amount) OVER (), 0) AS share_from_here
FROM vehicles JOIN (SELECT 1::BIGINT << i AS min_tickets FROM range(62) AS r(i))
ON k >= min_tickets AND k < 2 * min_tickets GROUP BY 1
"""

VEHICLE_COHORTS = f"""
WITH visits AS (
    SELECT DISTINCT plate_id, registration_state, month(issue_date)::INT AS issue_month,
        min(issue_month) OVER (PARTITION BY plate_id, registration_state) AS first_month
    FROM {YEAR} WHERE {_HAS_VEHICLE})
SELECT first_month, issue_month, count(*) AS n_vehicles, count(*) / size AS share
FROM visits
JOIN (SELECT first_month, count(*) AS size FROM visits WHERE issue_month = first_month GROUP BY 1)
USING (first_month) GROUP BY first_month, issue_month, size
"""

DOUBLE_TICKETING = f"""
WITH entries AS (
    SELECT DISTINCT plate_id, registration_state, violation_code, summons_number,
        issue_date + make_time(hour, minute, 0) AS issued_at
    FROM {with_time_attributes("tickets")}),
compared AS (
    SELECT *, lag(summons_number) OVER offence AS previous_summons,
        datediff('minute', lag(issued_at) OVER offence, issued_at) AS gap
    FROM entries WHERE COLUMNS(*) IS NOT NULL
    WINDOW offence AS (PARTITION BY plate_id, registration_state, violation_code
        ORDER BY issued_at, summons_number))
SELECT * EXCLUDE (gap), gap::INT AS gap_minutes
FROM compared WHERE previous_summons <> summons_number AND gap <= 60
"""

SHARED_PLATE_SUSPECTS = f"""
WITH moves AS (
    SELECT *, lag(place) OVER trail AS origin, lag(seen) OVER trail AS left_at
    FROM (SELECT plate_id, registration_state, violation_precinct AS place,
              issue_date + make_time(hour, minute, 0) AS seen
          FROM {TIMED_YEAR} WHERE {_HAS_VEHICLE} AND place <> 0 AND hour IS NOT NULL)
    WINDOW trail AS (PARTITION BY plate_id, registration_state ORDER BY seen, place))
SELECT plate_id, registration_state, count(*) AS n_jumps, min(seen) AS first_jump,
    max(seen) AS last_jump
FROM moves
WHERE place <> origin AND seen <= left_at + INTERVAL 10 MINUTE AND list_sort([origin, place]) NOT IN
    (SELECT list_sort([precinct, neighbor]) FROM precinct_borders)
GROUP BY 1, 2
"""

RETICKET_GAPS = f"""
WITH gaps AS (
    SELECT t.violation_code, (later.issue_date - t.issue_date)::INT AS gap
    FROM (FROM {YEAR} WHERE {_HAS_VEHICLE} AND violation_code IS NOT NULL) t
    ASOF LEFT JOIN tickets later ON t.plate_id = later.plate_id
        AND t.registration_state = later.registration_state AND t.issue_date < later.issue_date)
SELECT violation_code, count(*) AS n, count(gap) AS n_followed,
    count(*) FILTER (gap <= 30) AS n_within_30,
    list(gap ORDER BY gap)[(count(gap) + 1) // 2] AS median_gap,
    list(gap ORDER BY gap)[(9 * count(gap) + 9) // 10] AS p90_gap
FROM gaps GROUP BY 1
"""

CODE_ASSOCIATION_RULES = f"""
WITH held AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY plate_id, registration_state) AS vehicle,
        violation_code AS code
    FROM {YEAR} WHERE {_HAS_VEHICLE} AND violation_code IS NOT NULL),
fleet AS (SELECT count(DISTINCT vehicle) AS size FROM held),
givens AS (
    SELECT *, count(*) OVER (PARTITION BY given_a, given_b) AS n_given FROM (
        SELECT vehicle, code AS given_a, NULL AS given_b FROM held
        UNION ALL
        SELECT vehicle, a.code, b.code FROM held a JOIN held b USING (vehicle)
        WHERE a.code < b.code)),
outcomes AS (SELECT *, count(*) OVER (PARTITION BY code) AS n_then FROM held)
SELECT given_a, given_b, code AS then_code, count(*) AS n_vehicles,
    count(*) / n_given AS confidence, count(*) / n_given / (n_then / (FROM fleet)) AS lift
FROM givens JOIN outcomes USING (vehicle)
WHERE code <> given_a AND code IS DISTINCT FROM given_b
GROUP BY given_a, given_b, code, n_given, n_then
HAVING count(*) >= 2 AND 200 * count(*) >= (FROM fleet)
"""

PLATE_TYPO_CLUSTERS = f"""
WITH RECURSIVE entries AS MATERIALIZED (
    SELECT row_number() OVER () AS id, plate_id, registration_state, vehicle_make, count(*) AS n
    FROM tickets WHERE {_HAS_VEHICLE} AND vehicle_make IS NOT NULL GROUP BY 2, 3, 4),
cut AS (
    SELECT id, registration_state, vehicle_make,
        left(plate_id, i) AS head, substr(plate_id, i + 2) AS tail
    FROM (SELECT *, unnest(range(length(plate_id))) AS i FROM entries)),
links AS MATERIALIZED (
    SELECT a.id AS a, b.id AS b
    FROM cut a JOIN cut b USING (registration_state, vehicle_make, head, tail) WHERE a.id <> b.id),
reach(origin, member) AS (
    SELECT a, a FROM links UNION SELECT origin, b FROM reach JOIN links ON member = a),
clusters AS (
    SELECT origin AS id, first(plate_id ORDER BY n DESC, plate_id) AS cluster_plate,
        count(*) AS cluster_size
    FROM reach JOIN entries ON member = entries.id GROUP BY origin)
SELECT * EXCLUDE (id) FROM entries JOIN clusters USING (id)
"""
