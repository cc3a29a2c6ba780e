"""Joins and aggregations that keep tasks small regardless of table size or key skew."""

from collections.abc import Callable, Iterable, Sequence
from math import ceil
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, desc

from curbline.operators.counting import count_by, total
from curbline.storage.scratch import materialize

# Target row count for tasks that must hold all of their rows to group or sort them.
ROWS_PER_TASK = 500_000
ROWS_PER_TASK_SETTING = "spark.curbline.rowsPerTask"

# A key is hot if it has at least this many rows and would fill a task or half a shuffle partition.
# The session config can set a fixed row threshold instead. Both affect only plans, never results.
MIN_HOT_KEY_ROWS = 100_000
HOT_KEY_ROWS_SETTING = "spark.curbline.hotKeyRows"

# Caps the broadcast size. Any key beyond this limit accounts for under 1/10,000 of the rows.
MAX_HOT_KEYS = 10_000

_SAMPLED_ROWS_PER_HOT_KEY = 100


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Detect the hottest keys from a sample of the key columns. Return None if no key is hot."""
    spark = df.sparkSession
    configured_threshold = spark.conf.get(HOT_KEY_ROWS_SETTING, None)
    min_rows = int(configured_threshold or MIN_HOT_KEY_ROWS)
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / min_rows)
    sample_counts = count_by(df.select(*keys).sample(fraction, seed=0), *keys)

    is_hot = col("n") >= min_rows * fraction
    if configured_threshold is None:
        has_large_share = (
            col("n") * 2 * shuffle_partitions(spark)
            >= sample_counts.agg(total()).scalar()
        )
        is_hot &= has_large_share | (col("n") >= _rows_per_task(spark) * fraction)
    hot_keys = (
        sample_counts.where(is_hot).orderBy(desc("n")).limit(MAX_HOT_KEYS).toArrow()
    )
    if hot_keys.num_rows == 0:
        return None
    return spark.createDataFrame(hot_keys.select(keys), df.select(*keys).schema)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(df: DataFrame) -> int:
    """Return the number of tasks needed for the rows: either one, or at least one per core."""
    spark = df.sparkSession
    min_tasks = ceil(df.count() / _rows_per_task(spark))
    return (
        1 if min_tasks <= 1 else max(min_tasks, spark.sparkContext.defaultParallelism)
    )


def split_by_hot_keys(
    df: DataFrame, hot_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into regular-key rows and hot-key rows without a shuffle."""
    broadcast_keys = broadcast(
        hot_keys.toDF(*(f"hot_{key}" for key in hot_keys.columns))
    )
    conditions = [col(key).eqNullSafe(col(f"hot_{key}")) for key in hot_keys.columns]
    return df.join(broadcast_keys, conditions, "anti"), df.join(
        broadcast_keys, conditions, "semi"
    )


def aggregate_by_key(
    df: DataFrame, key: str, aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Compute ``aggregate(df)``, where every grouping includes a nearly unique ``key``.

    Map-side aggregation does not reduce such data and holds a whole input split in memory.
    Instead, rows are repartitioned by key first, once for all groupings, with a task count that
    scales with the row count. Only hot-key rows are aggregated map-side.
    """
    n_tasks = estimate_task_count(df)
    if n_tasks == 1:
        return aggregate(df)
    hot_keys = find_hot_keys(df, [key])
    if hot_keys is None:
        return aggregate(df.repartition(n_tasks, key))
    regular_df, hot_df = split_by_hot_keys(df, hot_keys)
    return aggregate(regular_df.repartition(n_tasks, key)).unionByName(
        aggregate(hot_df)
    )


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: Literal["inner", "left", "semi", "anti"] = "left",
) -> DataFrame:
    """Join a skewed ``df`` to a lookup table of any size that has at most one row per key.

    A table within ``spark.sql.autoBroadcastJoinThreshold`` is broadcast. A larger one uses a
    shuffle join, except for hot keys, whose few lookup rows are broadcast to avoid the shuffle.
    """
    join_keys = list(join_keys)
    if not _fits_broadcast(lookup_df):
        lookup_df = materialize(lookup_df, "lookup")
    if _fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), join_keys, how)
    hot_keys = find_hot_keys(df, join_keys)
    if hot_keys is None:
        return df.join(lookup_df, join_keys, how)
    regular_df, hot_df = split_by_hot_keys(df, hot_keys)
    _, hot_lookup_df = split_by_hot_keys(lookup_df, hot_keys)
    return regular_df.join(lookup_df, join_keys, how).unionByName(
        hot_df.join(broadcast(hot_lookup_df), join_keys, how)
    )


def lookup_each(
    df: DataFrame, lookups: Iterable[tuple[DataFrame, Sequence[str]]]
) -> DataFrame:
    """Apply ``lookup`` for each (table, join keys) pair, computing ``df`` only once.

    A shuffled lookup reads its input up to three times, so the input is materialized before each.
    """
    for lookup_df, join_keys in sorted(
        lookups, key=lambda entry: not _fits_broadcast(entry[0])
    ):
        df = lookup(
            df if _fits_broadcast(lookup_df) else materialize(df, "rows"),
            lookup_df,
            join_keys,
        )
    return df


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a stored table if its file size is within the session's threshold."""
    return broadcast(df) if _fits_broadcast(df) else df


def broadcast_if_few_rows(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Count a narrow table's rows and add a broadcast hint if there are at most ``max_rows``."""
    return broadcast(df) if df.count() <= max_rows else df


def _rows_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, None) or ROWS_PER_TASK)


def _fits_broadcast(df: DataFrame) -> bool:
    """Apply Spark's broadcast check: file size for stored tables, else a conservative estimate."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold
