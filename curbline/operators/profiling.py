"""Data profiling: table size, null counts, cardinality, duplicates and text formats."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    lit,
    when,
)

from curbline.functions.text import shape
from curbline.operators.counting import count_by, total
from curbline.operators.reshape import explode_records
from curbline.operators.skew import aggregate_by_key, lookup


def profile(df: DataFrame) -> DataFrame:
    """Return one row per column with its data type, an example value and the table dimensions.

    Each example scan stops at the first non-null value, and counting Parquet rows decodes no
    columns, so this reads very little data even for a large table.
    """

    def get_example_value(name: str) -> Column:
        values = df.where(df[name].isNotNull()).select(df[name].cast("string"))
        return values.limit(1).scalar()

    return df.agg(count("*").alias("n")).select(
        explode_records(
            {
                "ordinal": ordinal,
                "column_name": name,
                "data_type": data_type,
                "n_rows": col("n"),
                "n_columns": len(df.columns),
                "example": get_example_value(name),
            }
            for ordinal, (name, data_type) in enumerate(df.dtypes, start=1)
        )
    )


def count_nulls(df: DataFrame) -> DataFrame:
    """Count the nulls in each column in a single pass."""
    non_null_counts = array(*(count(df[name]) for name in df.columns))
    return df.agg(count("*").alias("n"), non_null_counts.alias("filled")).select(
        explode_records(
            {
                "column_name": name,
                "n_rows": col("n"),
                "n_null": col("n") - col("filled")[i],
            }
            for i, name in enumerate(df.columns)
        )
    )


def cardinality(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the exact count of distinct non-null values in each column, in a single pass."""
    distinct_counts = df.agg(*(count_distinct(name).alias(name) for name in columns))
    return distinct_counts.unpivot([], list(columns), "column_name", "n_distinct")


def count_row_copies(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate rows and add ``n_copies``. The nearly unique ``key`` is only for partitioning."""
    counts = aggregate_by_key(
        df, key, lambda subset_df: count_by(subset_df, *df.columns)
    )
    return counts.withColumnRenamed("n", "n_copies")


def uniqueness(df: DataFrame, key: str) -> DataFrame:
    """Return one row with the counts of all rows, distinct non-null keys and distinct rows."""

    def count_per_key(subset_df: DataFrame) -> DataFrame:
        versions = count_by(subset_df, *df.columns).groupBy(key)
        return versions.agg(F.sum("n").alias("n"), count("*").alias("versions"))

    return aggregate_by_key(df, key, count_per_key).agg(
        total().alias("n_rows"),
        count(key).alias("n_distinct_keys"),
        coalesce(F.sum("versions"), lit(0)).alias("n_distinct_rows"),
    )


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the non-null keys that occur more than once. Only the key column is read."""
    keys_df = df.select(key).where(col(key).isNotNull())
    counts = aggregate_by_key(keys_df, key, lambda subset_df: count_by(subset_df, key))
    return counts.where(col("n") > 1).select(key)


def find_key_conflicts(df: DataFrame, key: str) -> DataFrame:
    """Return the row count, distinct row count and conflicting columns for each duplicate key."""

    def name_if_conflicting(name: str) -> Column:
        is_partly_null = count(name).between(1, count("*") - 1)
        return when(is_partly_null | (F.min(name) != F.max(name)), name)

    versions = count_by(
        lookup(df, find_duplicate_keys(df, key), [key], "semi"), *df.columns
    )
    return versions.groupBy(key).agg(
        F.sum("n").alias("n_rows"),
        count("*").alias("n_versions"),
        concat_ws(",", *(name_if_conflicting(name) for name in df.columns)).alias(
            "differing"
        ),
    )


def profile_text_formats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the row count, distinct count and minimum value for each text column and format."""
    values = df.unpivot([], list(columns), "column_name", "value")
    counts = count_by(values.where(col("value").isNotNull()), "column_name", "value")
    return counts.groupBy("column_name", shape("value").alias("shape")).agg(
        F.sum("n").alias("n"),
        count("*").alias("n_distinct"),
        F.min("value").alias("example"),
    )
