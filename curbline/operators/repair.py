"""Mode imputation for placeholder values and nulls."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnull, when

from curbline.operators.counting import commonest, count_by, roll_up_counts
from curbline.operators.reshape import explode_records
from curbline.operators.skew import lookup
from curbline.storage.scratch import materialize


def replace_with_mode(
    df: DataFrame, column: str, placeholders: Sequence, counts: DataFrame | None = None
) -> DataFrame:
    """Replace placeholders with the mode of the column's other values, using the smallest on a tie.

    Nulls are left unchanged, as are placeholders if the column has no other value. Pass the
    column's precomputed count table as ``counts`` to avoid an extra scan.
    """
    counts = count_by(df, column) if counts is None else counts
    is_placeholder = col(column).isin(*placeholders)
    mode = counts.agg(commonest(column, ~is_placeholder).alias("mode")).scalar()
    return df.withColumn(column, coalesce(when(is_placeholder, mode), column))


def has_missing_value(placeholders: Mapping[str, Sequence]) -> Column:
    """Return a predicate that is true if any listed column is null or one of its placeholders."""
    conditions = (
        isnull(name) | col(name).isin(*values) for name, values in placeholders.items()
    )
    return reduce(or_, conditions)


def impute_with_group_mode(
    df: DataFrame, key: str, placeholders: Mapping[str, Sequence]
) -> DataFrame:
    """Return only the rows with missing values, imputed with the mode for the same key.

    ``placeholders`` maps each text column to impute to the values treated as missing in addition
    to null. Values with no available mode are left unchanged; ``n_filled`` counts those imputed.
    """

    def is_missing(name: str) -> Column:
        return has_missing_value({name: placeholders[name]})

    incomplete_df = materialize(df.where(has_missing_value(placeholders)), "gaps")
    same_key_df = lookup(df, incomplete_df.select(key).distinct(), [key], "semi")
    # Rows with the same key usually share their values, so pre-aggregating shuffles far less data.
    combination_counts = count_by(same_key_df, key, *placeholders)
    value_counts = combination_counts.select(
        key,
        "n",
        explode_records(
            {"attribute": i, "value": when(~is_missing(name), col(name))}
            for i, name in enumerate(placeholders)
        ),
    )
    modes_df = (
        roll_up_counts(value_counts, key, "attribute", "value")
        .groupBy(key)
        .agg(
            *(
                commonest("value", col("attribute") == i).alias(f"usual_{name}")
                for i, name in enumerate(placeholders)
            )
        )
    )

    fill_values = {
        name: when(is_missing(name), col(f"usual_{name}")) for name in placeholders
    }
    imputed_cols = {name: coalesce(value, name) for name, value in fill_values.items()}
    n_filled = sum(value.isNotNull().cast("int") for value in fill_values.values())
    return (
        lookup(incomplete_df, modes_df, [key])
        .withColumns({**imputed_cols, "n_filled": n_filled})
        .select(*df.columns, "n_filled")
    )
