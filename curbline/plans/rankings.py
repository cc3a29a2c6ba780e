"""Rankings of violation codes, vehicles and precincts, and code trends over time."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count_if, dense_rank, desc, try_divide, when

from curbline.functions.dates import calendar_year, fiscal_year
from curbline.functions.tickets import has_code
from curbline.operators.counting import count_by
from curbline.operators.ranking import filter_to_top_values, top_values
from curbline.schema import REPORT_YEAR, UNKNOWN_PRECINCT
from curbline.sources.tables import read_table, read_year
from curbline.sources.views import run_statements, with_export_names

# Values to exclude from each column's ranking.
NEVER_RANKED = {
    "violation_precinct": [UNKNOWN_PRECINCT],
    "issuer_precinct": [UNKNOWN_PRECINCT],
}

MONTHLY_LEADER_STATEMENTS = (
    (
        "tickets_of_year",
        "SELECT * FROM ticket_export WHERE `Issue Date` BETWEEN :first_day AND :last_day",
    ),
    (
        "monthly_codes",
        """SELECT month(`Issue Date`) AS issue_month, `Violation Code` AS violation_code,
                  count(*) AS n
           FROM tickets_of_year
           WHERE `Violation Code` IS NOT NULL
           GROUP BY issue_month, violation_code""",
    ),
    (
        "monthly_codes",
        """SELECT *, dense_rank() OVER (PARTITION BY issue_month ORDER BY n DESC) AS rnk
           FROM monthly_codes""",
    ),
    ("monthly_leaders", "SELECT * FROM monthly_codes WHERE rnk <= 3"),
)


def rank_column(counts: DataFrame, column: str, k: int) -> DataFrame:
    """Return the ``k`` most frequent valid values of a ticket column from precomputed counts."""
    return top_values(counts, column, k, NEVER_RANKED.get(column, ()))


def get_most_frequent_values(tickets: DataFrame, column: str, k: int) -> DataFrame:
    """Return the ``k`` most frequent valid values of a ticket column."""
    return rank_column(count_by(tickets, column), column, k)


def top_violation_codes(
    spark: SparkSession, data_dir: str, *, year: int = REPORT_YEAR, k: int = 5
) -> DataFrame:
    """Return the year's most frequent violation codes."""
    return get_most_frequent_values(
        read_year(spark, data_dir, year), "violation_code", k
    )


def top_body_types(
    spark: SparkSession, data_dir: str, *, year: int = REPORT_YEAR, k: int = 5
) -> DataFrame:
    """Return the most ticketed vehicle body types, without normalizing their spelling."""
    return get_most_frequent_values(
        read_year(spark, data_dir, year), "vehicle_body_type", k
    )


def top_vehicle_makes(
    spark: SparkSession, data_dir: str, *, year: int = REPORT_YEAR, k: int = 5
) -> DataFrame:
    """Return the most ticketed vehicle makes, without normalizing their spelling."""
    return get_most_frequent_values(read_year(spark, data_dir, year), "vehicle_make", k)


def top_violation_precincts(
    spark: SparkSession, data_dir: str, *, year: int = REPORT_YEAR, k: int = 5
) -> DataFrame:
    """Return the precincts with the most violations, excluding the invalid precinct 0."""
    return get_most_frequent_values(
        read_year(spark, data_dir, year), "violation_precinct", k
    )


def top_issuer_precincts(
    spark: SparkSession, data_dir: str, *, year: int = REPORT_YEAR, k: int = 5
) -> DataFrame:
    """Return the precincts that issue the most tickets, excluding the invalid precinct 0."""
    return get_most_frequent_values(
        read_year(spark, data_dir, year), "issuer_precinct", k
    )


def top_code_tickets(
    spark: SparkSession, data_dir: str, *, year: int = REPORT_YEAR, k: int = 3
) -> DataFrame:
    """Return the tickets for the year's most frequent codes, as used in the revenue estimate."""
    return filter_to_top_values(read_year(spark, data_dir, year), "violation_code", k)


def fiscal_year_code_change(
    spark: SparkSession,
    data_dir: str,
    *,
    before: int = REPORT_YEAR,
    after: int = REPORT_YEAR + 1,
) -> DataFrame:
    """Compare each code's volume and dense rank between two fiscal years, which end on 30 June.

    Rank is null for a year in which the code has no tickets, and growth is null for new codes.
    """
    in_before = fiscal_year(before).contains("issue_date")
    in_after = fiscal_year(after).contains("issue_date")

    def rank_by_count(count_col: str) -> Column:
        # This unpartitioned window runs after aggregation, on only one row per code.
        return when(
            col(count_col) > 0, dense_rank().over(Window.orderBy(desc(count_col)))
        )

    return (
        read_table(spark, data_dir, "tickets")
        .where(has_code() & (in_before | in_after))
        .groupBy("violation_code")
        .agg(count_if(in_before).alias("n_before"), count_if(in_after).alias("n_after"))
        .withColumns(
            {
                "growth": try_divide(col("n_after") - col("n_before"), "n_before"),
                "rnk_before": rank_by_count("n_before"),
                "rnk_after": rank_by_count("n_after"),
            }
        )
    )


def sql_view_session(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = REPORT_YEAR,
    statements: Sequence[tuple[str, str]] = MONTHLY_LEADER_STATEMENTS,
) -> DataFrame:
    """Run named SQL statements in order, allowing each to query earlier results.

    Tickets are registered as the temp view ``ticket_export`` with the CSV header's column names.
    The year's date range is bound to ``:first_day`` and ``:last_day``. The default statements
    return the top three codes per month.
    """
    tickets = read_table(spark, data_dir, "tickets")
    with_export_names(tickets).createOrReplaceTempView("ticket_export")
    first_day, last_day = calendar_year(year)
    return run_statements(
        spark, statements, {"first_day": first_day, "last_day": last_day}
    )
