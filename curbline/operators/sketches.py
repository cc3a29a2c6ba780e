"""Approximate aggregations using mergeable sketches whose size is independent of the row count."""

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from curbline.operators.reshape import explode_records

# HyperLogLog with 2^14 registers: at most 16 KB, and a standard error of 0.8%.
_REGISTER_BITS = 14

# Pre-merge sketches in this many groups so that no task merges one from every input split.
_MERGE_GROUPS = 256

# A frequent-items sketch that tracks m items has an error below 3 / m of the row count.
_ERROR_FACTOR = 3


def distinct_summary(*columns: str) -> Column:
    """Aggregate the columns' value combinations into an HLL sketch, skipping any with a null."""
    all_non_null = lit(True)
    for name in columns:
        all_non_null &= col(name).isNotNull()
    # Hash first to support any data type and to count empty strings, which the sketch ignores.
    return hll_sketch_agg(when(all_non_null, xxhash64(*columns)), _REGISTER_BITS)


def approx_cardinality(df: DataFrame) -> DataFrame:
    """Return the exact non-null count and approximate distinct count for each column."""
    partial_df = df.groupBy(_merge_group()).agg(
        array(*map(count, df.columns)).alias("filled"),
        array(*map(distinct_summary, df.columns)).alias("summaries"),
    )
    indexes = range(len(df.columns))
    merged_df = partial_df.agg(
        array(*(F.sum(col("filled")[i]) for i in indexes)).alias("filled"),
        array(*(hll_union_agg(col("summaries")[i]) for i in indexes)).alias(
            "summaries"
        ),
    )
    return merged_df.select(
        explode_records(
            {
                "column_name": name,
                "n_filled": coalesce(col("filled")[i], lit(0)),
                "n_estimate": hll_sketch_estimate(col("summaries")[i]),
            }
            for i, name in enumerate(df.columns)
        )
    )


def heavy_hitters(df: DataFrame, column: str, one_in: int) -> DataFrame:
    """Return the values that occur in at least ``1 / one_in`` of the non-null rows.

    There are no false negatives, and no value below half the frequency threshold is reported.
    ``n_estimate`` is the estimated row count, with an error of less than half the threshold.
    """
    # The sketch's error is below a third of the threshold, and it never underestimates.
    max_tracked = lit(ceil(3 * _ERROR_FACTOR * one_in))
    partial_df = (
        df.where(col(column).isNotNull())
        .groupBy(_merge_group())
        .agg(
            count("*").alias("n"),
            call_function("approx_top_k_accumulate", col(column), max_tracked).alias(
                "summary"
            ),
        )
    )
    # Group by a constant so that empty input yields no rows; combining zero sketches would fail.
    merged_df = partial_df.groupBy(lit(True)).agg(
        F.sum("n").alias("n"),
        call_function("approx_top_k_combine", col("summary"), max_tracked).alias(
            "summary"
        ),
    )
    top_items = call_function("approx_top_k_estimate", col("summary"), lit(2 * one_in))
    return (
        merged_df.select("n", inline(top_items))
        .where(col("count") * one_in >= col("n"))
        .select(col("item").alias(column), col("count").alias("n_estimate"))
    )


def _merge_group() -> Column:
    return (spark_partition_id() % _MERGE_GROUPS).alias("merge_group")
