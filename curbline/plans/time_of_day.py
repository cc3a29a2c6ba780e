"""Time-of-day ticket analysis, aggregated across all days.

The ``*_compat`` jobs use the time parsing rules of legacy reports; see ``curbline.functions.clock``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, weekday

from curbline.functions import clock
from curbline.functions.dates import WEEKDAYS
from curbline.functions.tickets import day_part
from curbline.operators.counting import (
    count_by_derived,
    roll_up_counts,
    total,
    total_over,
)
from curbline.operators.ranking import (
    top_items_per_group,
    top_values,
    filter_to_top_groups,
)
from curbline.operators.reshape import with_columns_computed_once
from curbline.schema import REPORT_YEAR
from curbline.sources.tables import read_year

DAY_PART_AND_CODE = ("day_part", "violation_code")


def with_day_part(tickets: DataFrame, compat: bool = False) -> DataFrame:
    """Add each ticket's ``day_part``, which is null if its time is invalid."""
    return with_columns_computed_once(tickets, day_part=day_part(compat))


def count_by_day_part(
    tickets: DataFrame, *keys: str, compat: bool = False
) -> DataFrame:
    """Count tickets by day part and any additional grouping keys."""
    return count_by_derived(tickets, "violation_time", *keys, day_part=day_part(compat))


def count_by_day_part_and_code(tickets: DataFrame, compat: bool = False) -> DataFrame:
    """Count tickets by day part and violation code."""
    return count_by_day_part(tickets, "violation_code", compat=compat)


def get_top_day_parts(counts: DataFrame, n_codes: int, k: int) -> DataFrame:
    """Return the top ``k`` day parts for the top ``n_codes`` codes, given counts by both keys."""
    top_code_counts = filter_to_top_groups(counts, "violation_code", n_codes)
    return top_values(roll_up_counts(top_code_counts, "day_part"), "day_part", k)


def parse_clock(
    spark: SparkSession, data_dir: str, *, year: int = REPORT_YEAR
) -> DataFrame:
    """Parse each ticket's 12-hour time string into a 24-hour time; invalid strings yield nulls."""
    return read_year(spark, data_dir, year).select(
        "summons_number",
        "violation_time",
        clock.hour("violation_time").alias("hour"),
        clock.minute("violation_time").alias("minute"),
        clock.meridiem("violation_time").alias("meridiem"),
    )


def parse_clock_compat(
    spark: SparkSession, data_dir: str, *, year: int = REPORT_YEAR
) -> DataFrame:
    """Derive each ticket's hour and day part using the legacy parsing rules."""
    return read_year(spark, data_dir, year).select(
        "summons_number",
        "violation_time",
        clock.hour("violation_time", compat=True).alias("hour"),
        day_part(compat=True),
    )


def day_part_bins(
    spark: SparkSession, data_dir: str, *, year: int = REPORT_YEAR
) -> DataFrame:
    """Count tickets in six four-hour bins; invalid times have a null ``day_part``."""
    return count_by_day_part(read_year(spark, data_dir, year))


def day_part_bins_compat(
    spark: SparkSession, data_dir: str, *, year: int = REPORT_YEAR
) -> DataFrame:
    """Count tickets per legacy day part, for comparison with legacy reports."""
    return count_by_day_part(read_year(spark, data_dir, year), compat=True)


def top_codes_by_day_part(
    spark: SparkSession, data_dir: str, *, year: int = REPORT_YEAR, depth: int = 3
) -> DataFrame:
    """Find the most frequent violation codes in each day part, including ties."""
    counts = count_by_day_part_and_code(read_year(spark, data_dir, year))
    return top_items_per_group(counts, *DAY_PART_AND_CODE, depth)


def top_codes_by_day_part_compat(
    spark: SparkSession, data_dir: str, *, year: int = REPORT_YEAR, depth: int = 3
) -> DataFrame:
    """Find the top codes in each legacy day part, for comparison with legacy reports."""
    counts = count_by_day_part_and_code(read_year(spark, data_dir, year), compat=True)
    return top_items_per_group(counts, *DAY_PART_AND_CODE, depth)


def peak_day_parts(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = REPORT_YEAR,
    n_codes: int = 3,
    k: int = 3
) -> DataFrame:
    """Find the peak day parts for the year's most frequent codes combined."""
    return get_top_day_parts(
        count_by_day_part_and_code(read_year(spark, data_dir, year)), n_codes, k
    )


def peak_day_parts_compat(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = REPORT_YEAR,
    n_codes: int = 3,
    k: int = 3
) -> DataFrame:
    """Find the peak legacy day parts for the top codes, for comparison with legacy reports."""
    counts = count_by_day_part_and_code(read_year(spark, data_dir, year), compat=True)
    return get_top_day_parts(counts, n_codes, k)


def peak_day_part_per_code(
    spark: SparkSession, data_dir: str, *, year: int = REPORT_YEAR
) -> DataFrame:
    """Find each code's peak day part and its share of that code's tickets with a valid time."""
    counts = count_by_day_part_and_code(read_year(spark, data_dir, year)).dropna(
        subset="day_part"
    )
    shares = counts.withColumn("share", col("n") / total_over("violation_code"))
    peaks = top_items_per_group(shares, "violation_code", "day_part", depth=1)
    return peaks.select("violation_code", "day_part", "n", "share")


def clock_compat_shift(
    spark: SparkSession, data_dir: str, *, year: int = REPORT_YEAR
) -> DataFrame:
    """Count tickets by current and legacy day part to show how many are reclassified."""
    return count_by_derived(
        read_year(spark, data_dir, year),
        "violation_time",
        day_part=day_part(),
        compat_day_part=day_part(compat=True),
    )


def weekday_hour_profile(
    spark: SparkSession, data_dir: str, *, year: int = REPORT_YEAR
) -> DataFrame:
    """Pivot ticket counts by hour and day of week for shift planning. Includes all 24 hours."""
    tickets = read_year(spark, data_dir, year).withColumn(
        "weekday", weekday("issue_date")
    )
    time_col = "violation_time"
    pivoted_counts = (
        count_by_derived(tickets, time_col, "weekday", hour=clock.hour(time_col))
        .groupBy("hour")
        .agg(
            *(total(col("weekday") == i).alias(name) for i, name in enumerate(WEEKDAYS))
        )
    )
    hours = spark.range(0, 24, numPartitions=1).select(
        col("id").cast("int").alias("hour")
    )
    return hours.join(pivoted_counts, "hour", "left").fillna(0)
