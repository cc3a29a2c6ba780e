"""Fine revenue estimates. Tickets are aggregated to counts before joining to the fines table."""

from collections import Counter
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    grouping_id,
    isnotnull,
    lit,
    row_number,
    when,
)

from curbline.functions.tickets import season
from curbline.operators.counting import count_by, roll_up_counts, total
from curbline.operators.pricing import (
    cumulative_share,
    mean_of_tiers,
    money_as_double,
    apply_rates,
    require_unique,
)
from curbline.operators.ranking import top_values
from curbline.schema import REPORT_YEAR
from curbline.sources.local import collect_small, inline_table
from curbline.sources.tables import read_table, read_year

# (violation code, average fine) pairs used in earlier reports.
DEFAULT_FINES = ((21, 55), (36, 50), (38, 50))


def with_average_fine(fines: DataFrame) -> DataFrame:
    """Add ``avg_fine``, the unweighted mean of a code's two tiers; null if either is missing."""
    return fines.withColumn("avg_fine", mean_of_tiers("fine_dense", "fine_other"))


def get_average_fines(fines: DataFrame) -> DataFrame:
    """Return the ``avg_fine`` for each ``violation_code``."""
    return with_average_fine(fines).select("violation_code", "avg_fine")


def with_district_and_fine(
    df: DataFrame, fines: DataFrame, precincts: DataFrame
) -> DataFrame:
    """Add the violation's ``district`` and the code's ``avg_fine``, null where unmatched."""
    districts = precincts.select(
        col("precinct").alias("violation_precinct"), "district"
    )
    with_district = df.join(districts, "violation_precinct", "left")
    return with_district.join(get_average_fines(fines), "violation_code", "left")


def estimate_top_code_revenue(
    code_counts: DataFrame, fines: DataFrame, k: int
) -> DataFrame:
    """Estimate revenue for the top ``k`` codes. Codes without a fine are dropped, not replaced."""
    rates = get_average_fines(require_unique(fines, "violation_code"))
    top_codes = top_values(code_counts, "violation_code", k).drop("rnk")
    return apply_rates(top_codes, rates, "violation_code", "avg_fine")


def get_top_revenue_row(revenue: DataFrame) -> DataFrame:
    """Return the row with the highest non-null amount, breaking ties by lowest code."""
    return (
        revenue.dropna(subset="amount")
        .orderBy(desc("amount"), "violation_code")
        .limit(1)
    )


def average_fine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each code's two fine tiers to get the rate used in revenue estimates."""
    return money_as_double(get_average_fines(read_table(spark, data_dir, "fines")))


def revenue_by_code(
    spark: SparkSession, data_dir: str, *, year: int = REPORT_YEAR, k: int = 3
) -> DataFrame:
    """Estimate revenue for the most frequent codes as ticket count times average fine."""
    counts = count_by(read_year(spark, data_dir, year), "violation_code")
    return money_as_double(
        estimate_top_code_revenue(counts, read_table(spark, data_dir, "fines"), k)
    )


def top_revenue_code(
    spark: SparkSession, data_dir: str, *, year: int = REPORT_YEAR, k: int = 3
) -> DataFrame:
    """Return the highest-revenue code among the ``k`` most frequent violation codes."""
    counts = count_by(read_year(spark, data_dir, year), "violation_code")
    revenue = estimate_top_code_revenue(counts, read_table(spark, data_dir, "fines"), k)
    return money_as_double(get_top_revenue_row(revenue))


def revenue_inline_fines(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = REPORT_YEAR,
    fines: Sequence[tuple[int, float]] = DEFAULT_FINES,
) -> DataFrame:
    """Estimate revenue for caller-supplied ``(code, average fine)`` pairs."""
    duplicate_codes = [
        code for code, count in Counter(code for code, _ in fines).items() if count > 1
    ]
    if duplicate_codes:
        raise ValueError(f"violation_code {duplicate_codes[0]} has more than one rate")
    rates = {code: Fraction(str(fine)) for code, fine in fines}
    matching_tickets = read_year(spark, data_dir, year).where(
        col("violation_code").isin(*rates)
    )

    # No decimal type fits every possible fine * count, so multiply the few counts on the driver.
    counts = dict(
        collect_small(count_by(matching_tickets, "violation_code"), len(rates))
    )
    ranked_codes = sorted(counts, key=lambda code: (-counts[code] * rates[code], code))
    rows = [
        (
            code,
            counts[code],
            float(rates[code]),
            float(counts[code] * rates[code]),
            rank,
        )
        for rank, code in enumerate(ranked_codes, start=1)
    ]
    return inline_table(
        spark,
        rows,
        "violation_code bigint, n bigint, avg_fine double, amount double, rnk int",
    )


def revenue_all_codes(
    spark: SparkSession, data_dir: str, *, year: int = REPORT_YEAR
) -> DataFrame:
    """Estimate revenue for every code that has a fine, with its rank and cumulative share."""
    counts = count_by(read_year(spark, data_dir, year), "violation_code")
    rates = get_average_fines(read_table(spark, data_dir, "fines")).dropna(
        subset="avg_fine"
    )
    # The input to these unpartitioned windows is bounded by the row count of the fines table.
    amount_window = Window.orderBy(desc("amount"), "violation_code")
    revenue = apply_rates(counts, rates, "violation_code", "avg_fine").withColumns(
        {
            "rnk": row_number().over(amount_window),
            "cumulative_share": cumulative_share("amount", amount_window),
        }
    )
    return money_as_double(revenue)


def revenue_by_fine_tier(
    spark: SparkSession, data_dir: str, *, year: int = REPORT_YEAR
) -> DataFrame:
    """Compare revenue at each location's fine tier with the flat-average estimate.

    Falls back to the average fine when the precinct's density is unknown.
    """
    counts = count_by(
        read_year(spark, data_dir, year), "violation_code", "violation_precinct"
    )
    precincts = read_table(spark, data_dir, "precincts")
    with_density = counts.join(
        precincts, col("violation_precinct") == col("precinct"), "left"
    )
    fines = with_average_fine(read_table(spark, data_dir, "fines")).dropna(
        subset="avg_fine"
    )

    is_dense = col("high_density")
    tier = when(is_dense, "dense").when(~is_dense, "other").otherwise("unknown")
    tier_fine = when(is_dense, col("fine_dense")).when(~is_dense, col("fine_other"))
    return money_as_double(
        roll_up_counts(with_density, "violation_code", "high_density")
        .join(fines, "violation_code")
        .select(
            "violation_code",
            tier.alias("tier"),
            "n",
            (col("n") * col("avg_fine")).alias("flat_amount"),
            (col("n") * coalesce(tier_fine, "avg_fine")).alias("tier_amount"),
        )
    )


def revenue_cube(
    spark: SparkSession, data_dir: str, *, year: int = REPORT_YEAR
) -> DataFrame:
    """Aggregate ticket counts and revenue by district, season and code, with all subtotals.

    ``rolled_up`` is the grouping ID bitmask that distinguishes subtotals from null values: 4 for
    district, 2 for season and 1 for code. ``n_priced`` counts the tickets whose code has a fine.
    """
    tickets = read_year(spark, data_dir, year)
    counts = with_district_and_fine(
        count_by(tickets, "violation_precinct", season(), "violation_code"),
        read_table(spark, data_dir, "fines"),
        read_table(spark, data_dir, "precincts"),
    )
    dimensions = ["district", "season", "violation_code"]
    cube = counts.cube(*dimensions).agg(
        grouping_id().cast("int").alias("rolled_up"),
        total().alias("n"),
        total(isnotnull("avg_fine")).alias("n_priced"),
        coalesce(F.sum(col("n") * col("avg_fine")), lit(0)).alias("amount"),
    )
    return money_as_double(
        cube.select("rolled_up", *dimensions, "n", "n_priced", "amount")
    )
