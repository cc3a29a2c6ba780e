"""Count tables: one row per key combination, with its row count in column ``n``.

Counts use map-side partial aggregation, so skewed keys cost no more than any others. Jobs therefore
count first, then rank, join or window the counts instead of the raw rows.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from curbline.operators.reshape import with_columns_computed_once
from curbline.storage.scratch import materialize


def count_by(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Count rows per key combination, including null keys."""
    return df.groupBy(*keys).agg(count("*").alias("n"))


def roll_up_counts(counts: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate a count table to a coarser grain."""
    return counts.groupBy(*keys).agg(F.sum("n").alias("n"))


def count_by_derived(
    df: DataFrame, source_col: str, *keys: str, **derived: Column
) -> DataFrame:
    """Count rows by expensive expressions derived from ``source_col``, plus any additional keys.

    Pre-aggregates by the source column so expressions are evaluated once per group, not per row.
    """
    value_counts = with_columns_computed_once(
        count_by(df, source_col, *keys), **derived
    )
    return roll_up_counts(value_counts, *derived, *keys)


def frequencies(
    df: DataFrame, grouping_sets: Sequence[tuple[str, ...]]
) -> dict[tuple[str, ...], DataFrame]:
    """Compute and materialize a count table for each grouping set in a single pass."""
    columns = list(dict.fromkeys(key for keys in grouping_sets for key in keys))
    grouped = df.groupingSets([list(keys) for keys in grouping_sets], *columns)
    counts = materialize(
        grouped.agg(count("*").alias("n"), F.grouping_id().alias("left_out")),
        "frequencies",
    )

    def get_counts(keys: tuple[str, ...]) -> DataFrame:
        grouping_id = sum(
            2**bit for bit, name in enumerate(reversed(columns)) if name not in keys
        )
        return counts.where(col("left_out") == grouping_id).select(*keys, "n")

    return {keys: get_counts(keys) for keys in grouping_sets}


def total(condition: Column | None = None) -> Column:
    """Sum ``n`` over rows matching the optional condition, returning 0 if there are none."""
    return coalesce(
        F.sum("n" if condition is None else when(condition, col("n"))), lit(0)
    )


def total_over(*keys: str) -> Column:
    """Sum ``n`` over a window partitioned by ``keys``."""
    return F.sum("n").over(Window.partitionBy(*keys))


def commonest(value_col: str, condition: Column | None = None) -> Column:
    """Aggregate to the mode: the non-null value with the largest ``n`` (smallest value on ties)."""
    is_eligible = col(value_col).isNotNull()
    if condition is not None:
        is_eligible &= condition
    return F.min(when(is_eligible, struct(-col("n"), value_col)))[value_col]


def quantiles(
    counts: DataFrame,
    key: str,
    value_col: str,
    levels: Mapping[str, float],
    *extra_aggs: Column
) -> DataFrame:
    """Compute exact quantiles per key from a histogram, along with any ``extra_aggs``.

    ``levels`` maps output column names to probabilities. Each column holds the smallest value
    whose cumulative share of the non-null values is at least that probability.
    """
    weight = when(col(value_col).isNotNull(), col("n"))
    window = Window.partitionBy(key)
    cumulative_counts = counts.withColumns(
        {
            "reached": F.sum(weight).over(window.orderBy(value_col)),
            "whole": F.sum(weight).over(window),
        }
    )

    def quantile(level: float) -> Column:
        share = Fraction(str(level))
        meets_threshold = (
            col("reached") * share.denominator >= col("whole") * share.numerator
        )
        return F.min(when(meets_threshold, col(value_col)))

    return cumulative_counts.groupBy(key).agg(
        *extra_aggs, *(quantile(level).alias(name) for name, level in levels.items())
    )
