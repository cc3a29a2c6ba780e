"""Row-level reshaping operations that do not require a shuffle."""

from collections.abc import Iterable, Mapping
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, lit, struct


def explode_records(records: Iterable[Mapping[str, Any]]) -> Column:
    """Build a generator that explodes each input row into one row per record.

    Record values may be columns or literals.
    """
    structs = [
        struct(*(lit(value).alias(name) for name, value in record.items()))
        for record in records
    ]
    return inline(array(*structs))


def with_columns_computed_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive new columns like ``withColumns``, but evaluate them only once per row.

    Spark inlines a projected expression into every downstream filter that references it. It does
    not inline through a generator, so producing the columns with one avoids recomputation.
    """
    return df.select("*", explode_records([columns]))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
