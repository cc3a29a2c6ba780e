"""Temporary views for ad hoc SQL, with the time-of-day, season and pricing rules built in."""

from pyspark.sql import DataFrame, SparkSession

from curbline.plans.cleaning import build_prepared_tickets
from curbline.plans.revenue import with_average_fine
from curbline.schema import REPORT_YEAR
from curbline.sources.tables import read_table

PRICED_LEADERS = """
WITH counts AS (
    SELECT season, day_part, violation_code, count(*) AS n
    FROM prepared_tickets
    WHERE day_part IS NOT NULL AND violation_code IS NOT NULL
    GROUP BY ALL),
ranked AS (
    SELECT *, dense_rank() OVER (PARTITION BY season, day_part ORDER BY n DESC) AS rnk FROM counts)
SELECT ranked.*, double(avg_fine) AS avg_fine, double(n * avg_fine) AS amount
FROM ranked JOIN fine_rates ON ranked.violation_code = fine_rates.violation_code
WHERE rnk <= 3
"""


def register_views(tickets: DataFrame, fines: DataFrame, year: int) -> None:
    """Create or replace the temporary views ``prepared_tickets`` and ``fine_rates``."""
    build_prepared_tickets(tickets, year).createOrReplaceTempView("prepared_tickets")
    with_average_fine(fines).createOrReplaceTempView("fine_rates")


def sql_analyst_catalog(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = REPORT_YEAR,
    query: str = PRICED_LEADERS
) -> DataFrame:
    """Run a SQL query against views of the year's prepared tickets and the fine rates.

    ``prepared_tickets`` has imputed states and ``hour``, ``minute``, ``day_part``, ``issue_month``
    and ``season``. ``fine_rates`` has both fine tiers and ``avg_fine``. The views are lazy, so a
    query reads only the columns it references. The default query estimates fine amounts for the
    top violation codes by season and time of day.
    """
    register_views(
        read_table(spark, data_dir, "tickets"),
        read_table(spark, data_dir, "fines"),
        year,
    )
    return spark.sql(query)
