"""Price counts using a rate table. Amounts stay decimal, so sums and ties are exact."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide
from pyspark.sql.types import DecimalType

from curbline.operators.profiling import find_duplicate_keys

# Three decimal places, because the mean of two amounts can end in half a cent.
RATE = DecimalType(12, 3)


def mean_of_tiers(first_col: str, second_col: str) -> Column:
    """Return the unweighted mean of two rates, or null if either is null."""
    return ((col(first_col) + col(second_col)) / 2).cast(RATE)


def require_unique(rates: DataFrame, key: str) -> DataFrame:
    """Return ``rates``, raising ``ValueError`` on duplicate keys, which would be priced twice."""
    duplicate = find_duplicate_keys(rates, key).first()
    if duplicate:
        raise ValueError(f"{key} {duplicate[key]} has more than one rate")
    return rates


def apply_rates(
    counts: DataFrame, rates: DataFrame, join_key: str, rate_col: str
) -> DataFrame:
    """Inner join ``counts`` to ``rates`` and add ``amount`` as count times rate."""
    return counts.join(rates, join_key).withColumn("amount", col("n") * col(rate_col))


def cumulative_share(amount_col: str, window: WindowSpec) -> Column:
    """Return the cumulative share of the total over an ordered window; null if the total is 0."""
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_total, total = (
        F.sum(amount_col).over(w).cast("double") for w in (window, full_window)
    )
    return try_divide(running_total, total)


def money_as_double(result: DataFrame) -> DataFrame:
    """Cast a final result's decimal columns to double for charts and spreadsheets."""
    decimal_cols = [
        field.name for field in result.schema if isinstance(field.dataType, DecimalType)
    ]
    return result.withColumns({name: col(name).cast("double") for name in decimal_cols})
