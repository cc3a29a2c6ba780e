"""Seasonal ticket analysis. Counts are raw: check ``monthly_coverage`` before comparing them.

The ``*_compat`` jobs assign December to autumn to match legacy reports.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from curbline.functions.tickets import has_code, is_known_precinct, season
from curbline.operators.association import independence_tests
from curbline.operators.counting import frequencies, count_by, total_over
from curbline.operators.ranking import sort_by_count_desc, top_items_per_group
from curbline.operators.reshape import union_by_name
from curbline.schema import REPORT_YEAR
from curbline.sources.local import inline_table
from curbline.sources.tables import read_year

SEASON_AND_CODE = ("season", "violation_code")

_FACTORS = ("season", "violation_precinct", "vehicle_body_type")


def season_frequency(
    spark: SparkSession, data_dir: str, *, year: int = REPORT_YEAR
) -> DataFrame:
    """Count the year's tickets per season, largest first. Winter includes both ends of the year."""
    return sort_by_count_desc(
        count_by(read_year(spark, data_dir, year), season()), "season"
    )


def season_frequency_compat(
    spark: SparkSession, data_dir: str, *, year: int = REPORT_YEAR
) -> DataFrame:
    """Count tickets per legacy season, for comparison with legacy reports."""
    counts = count_by(read_year(spark, data_dir, year), season(compat=True))
    return sort_by_count_desc(counts, "season")


def top_codes_by_season(
    spark: SparkSession, data_dir: str, *, year: int = REPORT_YEAR, depth: int = 3
) -> DataFrame:
    """Find the most frequent violation codes in each season, including ties."""
    counts = count_by(read_year(spark, data_dir, year), season(), "violation_code")
    return top_items_per_group(counts, *SEASON_AND_CODE, depth)


def top_codes_by_season_compat(
    spark: SparkSession, data_dir: str, *, year: int = REPORT_YEAR, depth: int = 3
) -> DataFrame:
    """Return the top codes and total per legacy season, for comparison with legacy reports."""
    counts = count_by(
        read_year(spark, data_dir, year), season(compat=True), "violation_code"
    )
    ranked = top_items_per_group(
        counts.withColumn("n_season", total_over("season")), *SEASON_AND_CODE, depth
    )
    return ranked.select(*SEASON_AND_CODE, "n", "rnk", "n_season")


def code_dependence_tests(
    spark: SparkSession, data_dir: str, *, year: int = REPORT_YEAR
) -> DataFrame:
    """Run chi-square independence tests of violation code against season, precinct and body type.

    Cramér's V ranges from 0 (no association) to 1. Test statistics are null for a constant factor.
    """
    tickets = read_year(spark, data_dir, year).where(has_code())
    known_precinct = when(
        is_known_precinct("violation_precinct"), col("violation_precinct")
    )
    counts = frequencies(
        tickets.withColumns({"season": season(), "violation_precinct": known_precinct}),
        [(factor, "violation_code") for factor in _FACTORS],
    )
    observed_counts = union_by_name(
        factor_counts.dropna(subset=factor).select(
            lit(factor).alias("factor"),
            col(factor).cast("string").alias("value"),
            code_col,
            "n",
        )
        for (factor, code_col), factor_counts in counts.items()
    )
    test_results = independence_tests(
        observed_counts, "factor", "value", "violation_code"
    )
    factors = inline_table(spark, [(factor,) for factor in _FACTORS], "factor string")
    return factors.join(test_results, "factor", "left").fillna({"n": 0, "dof": 0})
