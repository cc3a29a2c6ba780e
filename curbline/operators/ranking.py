"""Top-k rankings of count tables. Nulls are never ranked, and ties are handled deterministically."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    count,
    dense_rank,
    desc,
    explode,
    lit,
    row_number,
)

from curbline.operators.counting import count_by, total_over


def top_k_rows(df: DataFrame, order_by: Sequence[Column | str], k: int) -> DataFrame:
    """Return the first ``k`` rows, numbered in ``rnk``. Each task keeps only its local top k."""
    top_df = df.orderBy(*order_by).limit(k)
    return top_df.withColumn("rnk", row_number().over(Window.orderBy(*order_by)))


def sort_by_count_desc(counts: DataFrame, key: str) -> DataFrame:
    """Sort a count table for display: by count descending, then by key."""
    return counts.orderBy(desc("n"), asc_nulls_last(key))


def top_values(
    counts: DataFrame, column: str, k: int, exclude: Sequence = ()
) -> DataFrame:
    """Return the ``k`` most frequent values with their rank, breaking ties by ascending value."""
    return top_k_rows(_filter_eligible(counts, column, exclude), [desc("n"), column], k)


def filter_to_top_values(
    df: DataFrame, column: str, k: int, exclude: Sequence = ()
) -> DataFrame:
    """Keep rows with one of the column's ``k`` most frequent values, without shuffling the rows."""
    top_df = top_values(count_by(df, column), column, k, exclude).select(column)
    return df.join(broadcast(top_df), column, "semi").select(df.columns)


def filter_to_top_groups(
    counts: DataFrame, group_col: str, k: int, exclude: Sequence = ()
) -> DataFrame:
    """Filter a count table to its ``k`` largest groups.

    Group sizes come from the same counts, so drilling down needs no second scan. Spark pushes
    the rank limit below the shuffle, so each task emits only its ``k`` largest groups.
    """
    sized_df = _filter_eligible(counts, group_col, exclude).withColumn(
        "group_size", total_over(group_col)
    )
    rank = dense_rank().over(Window.orderBy(desc("group_size"), group_col))
    return (
        sized_df.withColumn("place", rank)
        .where(col("place") <= k)
        .select(counts.columns)
    )


def top_items_per_group(
    counts: DataFrame, group_col: str, item_col: str, depth: int
) -> DataFrame:
    """Dense-rank the items in each group by descending count, keeping ranks up to ``depth``."""
    rank = dense_rank().over(Window.partitionBy(group_col).orderBy(desc("n")))
    ranked_df = _filter_eligible(
        _filter_eligible(counts, group_col), item_col
    ).withColumn("rnk", rank)
    return ranked_df.where(col("rnk") <= depth)


def shared_top_items(
    counts: DataFrame,
    group_col: str,
    item_col: str,
    depths: Sequence[int],
    min_groups: int = 2,
) -> DataFrame:
    """For each depth, return the items ranked within it in at least ``min_groups`` groups.

    ``n`` is the item's total count across those groups.
    """
    return (
        top_items_per_group(counts, group_col, item_col, max(depths))
        .withColumn("depth", explode(lit(sorted(set(depths)))))
        .where(col("rnk") <= col("depth"))
        .groupBy("depth", item_col)
        .agg(count("*").alias("n_groups"), F.sum("n").alias("n"))
        .where(col("n_groups") >= min_groups)
    )


def _filter_eligible(
    counts: DataFrame, column: str, exclude: Sequence = ()
) -> DataFrame:
    non_null_df = counts.where(col(column).isNotNull())
    return non_null_df.where(~col(column).isin(*exclude)) if exclude else non_null_df
