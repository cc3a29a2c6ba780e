"""Association between categorical variables: lift, independence tests and association rules."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    col,
    count_distinct,
    get,
    least,
    posexplode,
    size,
    sqrt,
    try_divide,
    when,
)

from curbline.operators.counting import count_by, roll_up_counts, total, total_over
from curbline.operators.reshape import explode_records
from curbline.operators.skew import lookup
from curbline.storage.scratch import materialize


def find_overrepresented_cells(
    counts: DataFrame, row_key: str, column_key: str, min_lift: float
) -> DataFrame:
    """Return the contingency table cells with at least ``min_lift`` times their expected count.

    Adds ``expected``, the count under independence, and ``lift``. The threshold is checked with
    integer arithmetic, so a cell that meets it exactly is kept.
    """
    margins = counts.withColumns(
        {
            "margins": _product(total_over(row_key), total_over(column_key)),
            "whole": counts.agg(total()).scalar(),
        }
    )
    observed = _product(col("n"), col("whole"))
    ratio = Fraction(str(min_lift))
    expected = col("margins").cast("double") / col("whole")
    return margins.where(
        observed * ratio.denominator >= col("margins") * ratio.numerator
    ).select(
        *counts.columns, expected.alias("expected"), (col("n") / expected).alias("lift")
    )


def with_margins(
    counts: DataFrame, table_key: str, row_key: str, column_key: str
) -> DataFrame:
    """Add marginal totals and the ``expected`` count to the cells of several contingency tables.

    ``table_key`` identifies the table. Each cell gets its ``row_total`` and ``column_total``, plus
    its table's ``whole`` (grand total), ``n_rows`` and ``n_columns``. Totals are joined rather than
    computed over a window because free-text keys have unbounded cardinality.
    """
    cells = counts = materialize(counts, "cells")
    for key, total_col in ((row_key, "row_total"), (column_key, "column_total")):
        totals = roll_up_counts(counts, table_key, key).withColumnRenamed(
            "n", total_col
        )
        cells = lookup(cells, totals, [table_key, key], "inner")
    table_stats = counts.groupBy(table_key).agg(
        total().alias("whole"),
        count_distinct(row_key).alias("n_rows"),
        count_distinct(column_key).alias("n_columns"),
    )
    expected = col("row_total") / col("whole") * col("column_total")
    return lookup(cells, table_stats, [table_key], "inner").withColumn(
        "expected", expected
    )


def independence_tests(
    counts: DataFrame, table_key: str, row_key: str, column_key: str
) -> DataFrame:
    """Compute Pearson's chi-square and Cramér's V for each of several contingency tables.

    Empty cells are never materialized: each contributes its expected count to the statistic, so
    together they add the grand total minus the expected counts of the non-empty cells.
    """
    grand_total = col("whole")
    expected = col("expected")
    non_empty_term = F.sum(F.pow(col("n") - expected, 2) / expected)
    non_empty_margins = F.sum(_product(col("row_total"), col("column_total")))
    empty_term = (_product(grand_total, grand_total) - non_empty_margins).cast(
        "double"
    ) / grand_total
    dof = (col("n_rows") - 1) * (col("n_columns") - 1)
    cramers_v = sqrt(
        try_divide("chi_square", grand_total * (least("n_rows", "n_columns") - 1))
    )
    return (
        with_margins(counts, table_key, row_key, column_key)
        .groupBy(table_key, "whole", "n_rows", "n_columns")
        .agg(
            dof.alias("dof"),
            when(dof > 0, non_empty_term + empty_term).alias("chi_square"),
        )
        .select(
            table_key,
            grand_total.alias("n"),
            "dof",
            "chi_square",
            cramers_v.alias("cramers_v"),
        )
    )


def association_rules(
    baskets: DataFrame, support_divisor: int, min_baskets: int
) -> DataFrame:
    """Mine association rules with one or two antecedent items from the array column ``items``.

    A rule's items must co-occur in at least ``1 / support_divisor`` of the baskets and in at least
    ``min_baskets``. Returns ``given_a``, ``given_b``, ``then``, ``n``, ``confidence`` and ``lift``.

    Uses Apriori (Agrawal and Srikant, 1994), extending only frequent itemsets at each level.
    FP-growth has no itemset size limit and would list every subset shared by a few large baskets.
    """
    baskets = materialize(
        count_by(baskets, array_sort("items").alias("later")), "baskets"
    )
    n_baskets = baskets.agg(total()).first()[0]
    min_support = max(min_baskets, -(-n_baskets // support_divisor))

    frequent_itemsets = []
    prefixes = baskets
    for item_cols in (["x"], ["x", "y"], ["x", "y", "z"]):
        candidates = _extend_itemsets(prefixes, item_cols[-1])
        counts = roll_up_counts(candidates, *item_cols).where(col("n") >= min_support)
        frequent_itemsets.append(materialize(counts, "itemsets"))
        prefixes = lookup(
            candidates, frequent_itemsets[-1].select(*item_cols), item_cols, "semi"
        )
    singles, pairs, triples = frequent_itemsets

    def generate_rules(itemsets: DataFrame, *orderings: tuple[str, ...]) -> DataFrame:
        splits = [{"given": array(*lhs), "then": col(rhs)} for *lhs, rhs in orderings]
        return itemsets.select("n", explode_records(splits))

    rules = generate_rules(pairs, ("x", "y"), ("y", "x")).unionByName(
        generate_rules(triples, ("x", "y", "z"), ("x", "z", "y"), ("y", "z", "x"))
    )
    antecedents = singles.select(array("x"), "n").union(
        pairs.select(array("x", "y"), "n")
    )
    rules = lookup(rules, antecedents.toDF("given", "n_given"), ["given"], "inner")
    rules = lookup(rules, singles.toDF("then", "n_then"), ["then"], "inner")
    confidence = col("n") / col("n_given")
    return rules.select(
        get("given", 0).alias("given_a"),
        get("given", 1).alias("given_b"),
        "then",
        "n",
        confidence.alias("confidence"),
        (confidence * n_baskets / col("n_then")).alias("lift"),
    )


def _extend_itemsets(prefixes: DataFrame, item_col: str) -> DataFrame:
    """Extend each itemset with each of its basket's remaining items, held in ``later``."""
    extended = prefixes.select("*", posexplode("later").alias("at", item_col))
    remaining_items = F.slice("later", col("at") + 2, size("later"))
    return extended.withColumn("later", remaining_items).drop("at")


def _product(left: Column, right: Column) -> Column:
    """Multiply two counts exactly as decimals; a bigint overflows at about three billion rows."""
    return left.cast("decimal(18,0)") * right.cast("decimal(18,0)")
