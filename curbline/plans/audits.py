"""Initial data quality audits for an export: coverage, missing values and duplicates."""

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    dayofmonth,
    isnull,
    lag,
    last_day,
    lit,
    make_date,
    when,
)
from pyspark.sql.types import IntegerType, StructField, StructType

from curbline.functions.tickets import issue_month
from curbline.operators import profiling
from curbline.operators.counting import frequencies, count_by, total
from curbline.operators.ranking import top_k_rows
from curbline.operators.reshape import union_by_name
from curbline.schema import REPORT_YEAR, TICKET_COLUMNS, TICKET_SCHEMA
from curbline.sources.local import collect_small, inline_table
from curbline.sources.tables import filter_by_year, read_table, read_year, table_path

CATEGORY_COLUMNS = ("registration_state", "violation_code", "violation_precinct")

# Maps each foreign key column in tickets to its lookup table and that table's key.
_LOOKUPS = {
    "violation_code": ("fines", "violation_code"),
    "violation_precinct": ("precincts", "precinct"),
    "issuer_precinct": ("precincts", "precinct"),
}


def table_profile(
    spark: SparkSession, data_dir: str, *, year: int | None = None
) -> DataFrame:
    """Profile the raw tickets, optionally for one year: row count, schema and example values."""
    tickets = spark.read.parquet(table_path(data_dir, "tickets"))
    return profiling.profile(tickets if year is None else filter_by_year(tickets, year))


def preview_rows(tickets: DataFrame, k: int = 6) -> list[Row]:
    """Collect the first ``k`` tickets, ordered by all columns, with their row numbers."""
    # Finding the lowest summons numbers reads one column and lets the full scan skip most data.
    summons_numbers = tickets.select("summons_number").dropna()
    lowest_rows = collect_small(summons_numbers.orderBy("summons_number").limit(k))
    if lowest_rows and len(lowest_rows) == k:
        tickets = tickets.where(col("summons_number") <= lowest_rows[-1].summons_number)
    preview_df = top_k_rows(
        tickets, [asc_nulls_last(name) for name in TICKET_COLUMNS], k
    )
    return collect_small(preview_df.select("rnk", *TICKET_COLUMNS))


def ticket_preview(spark: SparkSession, data_dir: str, *, k: int = 6) -> DataFrame:
    """Return a deterministic ticket preview as a local DataFrame, reusable without a rescan."""
    rows = preview_rows(read_table(spark, data_dir, "tickets"), k)
    return inline_table(
        spark, rows, StructType([StructField("rnk", IntegerType()), *TICKET_SCHEMA])
    )


def count_by_year(tickets: DataFrame) -> DataFrame:
    """Count tickets per calendar year. Tickets without an issue date have a null year."""
    return count_by(tickets, F.year("issue_date").alias("year"))


def tickets_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tickets per calendar year, including implausible years, to check export coverage."""
    return count_by_year(read_table(spark, data_dir, "tickets"))


def year_scope(
    spark: SparkSession, data_dir: str, *, year: int = REPORT_YEAR
) -> DataFrame:
    """Filter the export, which follows fiscal years, to the calendar year under analysis."""
    return read_year(spark, data_dir, year)


def uniqueness_audit(
    spark: SparkSession, data_dir: str, *, year: int = REPORT_YEAR
) -> DataFrame:
    """Count the year's rows, distinct summons numbers and distinct rows to detect duplicates."""
    return profiling.uniqueness(read_year(spark, data_dir, year), "summons_number")


def distinct_tickets(
    spark: SparkSession, data_dir: str, *, year: int = REPORT_YEAR
) -> DataFrame:
    """Deduplicate the year's tickets on all columns, adding each row's occurrence count."""
    return profiling.count_row_copies(
        read_year(spark, data_dir, year), "summons_number"
    )


def summons_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate summons numbers and the columns in which their rows conflict."""
    return profiling.find_key_conflicts(
        read_table(spark, data_dir, "tickets"), "summons_number"
    )


def column_cardinality(
    spark: SparkSession, data_dir: str, *, year: int = REPORT_YEAR
) -> DataFrame:
    """Count the year's distinct states, codes and violation precincts, before any cleaning."""
    return profiling.cardinality(read_year(spark, data_dir, year), CATEGORY_COLUMNS)


def null_audit(
    spark: SparkSession, data_dir: str, *, year: int = REPORT_YEAR
) -> DataFrame:
    """Count the nulls in each column of the year's tickets. Placeholders do not count as nulls."""
    return profiling.count_nulls(read_year(spark, data_dir, year))


def text_shape_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each text column by format pattern, such as ``9999A``, to reveal malformed values."""
    tickets = read_table(spark, data_dir, "tickets")
    text_columns = [name for name, data_type in tickets.dtypes if data_type == "string"]
    return profiling.profile_text_formats(tickets, text_columns)


def monthly_coverage(
    spark: SparkSession, data_dir: str, *, year: int = REPORT_YEAR
) -> DataFrame:
    """Report date coverage per month, so that missing data is not mistaken for seasonality.

    ``longest_gap`` is the longest run of consecutive days without a ticket within the month.
    """
    daily_counts = count_by(read_year(spark, data_dir, year), "issue_date")
    active_days = daily_counts.select(
        issue_month(), dayofmonth("issue_date").alias("day"), "n"
    )
    # A sentinel row after each month's last day captures the trailing gap and keeps empty months.
    months = spark.range(1, 13, numPartitions=1).select(
        make_date(lit(year), "id", lit(1)).alias("issue_date")
    )
    sentinels = months.select(
        issue_month(), (dayofmonth(last_day("issue_date")) + 1).alias("day")
    )

    previous_day = lag("day", default=0).over(
        Window.partitionBy("issue_month").orderBy("day")
    )
    return (
        active_days.unionByName(sentinels, allowMissingColumns=True)
        .withColumn("gap", col("day") - previous_day - 1)
        .groupBy("issue_month")
        .agg(
            total().alias("n"),
            count("n").cast("int").alias("n_active_days"),
            F.max("gap").alias("longest_gap"),
        )
    )


def lookup_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find codes and precincts missing from the lookup tables, and lookup keys no ticket uses."""
    counts = frequencies(
        read_table(spark, data_dir, "tickets"), [(name,) for name in _LOOKUPS]
    )

    def flag_unmatched_keys(column: str, table: str, key: str) -> DataFrame:
        used_keys = counts[(column,)].toDF("lookup_key", "n").dropna()
        lookup_keys = read_table(spark, data_dir, table).select(
            col(key).alias("lookup_key")
        )
        listed_keys = lookup_keys.withColumn("listed", lit(True))
        problem = when(isnull("listed"), "unlisted").when(isnull("n"), "unused")
        return used_keys.join(listed_keys, "lookup_key", "full").select(
            lit(column).alias("column_name"),
            "lookup_key",
            problem.alias("problem"),
            "n",
        )

    flagged_df = union_by_name(
        flag_unmatched_keys(column, *lookup) for column, lookup in _LOOKUPS.items()
    )
    return flagged_df.dropna(subset="problem").fillna({"n": 0})
