from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from curbline.operators import profiling, ranking
from curbline.operators.association import find_overrepresented_cells
from curbline.operators.counting import frequencies, count_by, quantiles
from curbline.operators.repair import replace_with_mode
from curbline.plans.cleaning import state_frequency
from curbline.sources.local import inline_table
from tests.support import collect_sorted_rows

STATES = st.lists(st.sampled_from([None, "", "99", "NJ", "NY", "ny"]), max_size=20)


def make_single_column_df(spark, values, data_type="string"):
    return inline_table(spark, zip(values), f"v {data_type}")


def test_top_values_filters_nulls_and_exclusions_before_limit_and_breaks_ties_by_value(
    spark,
):
    values = [0] * 5 + [None] * 4 + [19] * 3 + [14] * 2 + [2] * 2 + [1]
    top_df = ranking.top_values(
        count_by(make_single_column_df(spark, values, "int"), "v"), "v", 2, exclude=[0]
    )
    assert top_df.collect() == [(19, 3, 1), (2, 2, 2)]


def test_top_items_per_group_keeps_ties_with_dense_rank(spark):
    rows = [("g", item, n) for item, n in enumerate([5, 5, 4, 3, 3, 1])]
    rows += [("g", None, 9), (None, 1, 9)]
    counts_df = inline_table(spark, rows, "g string, i int, n bigint")
    assert [
        row[-1]
        for row in collect_sorted_rows(
            ranking.top_items_per_group(counts_df, "g", "i", 3)
        )
    ] == [1, 1, 2, 3, 3]


def test_state_frequency_is_sorted_by_count_descending(spark, awkward_dir):
    counts = [row.n for row in state_frequency(spark, awkward_dir).collect()]
    assert counts == sorted(counts, reverse=True)


def test_frequencies_distinguishes_null_keys_from_subtotals(spark):
    df = inline_table(
        spark, [(1, None), (1, "x"), (None, None), (None, "x")], "a int, b string"
    )
    for keys, counts_df in frequencies(df, [("a",), ("b",), ("b", "a")]).items():
        assert collect_sorted_rows(counts_df) == collect_sorted_rows(
            count_by(df, *keys)
        )


def test_quantile_on_exact_boundary_returns_lower_value(spark):
    rows = [(1, 10, 5), (1, 20, 4), (1, 30, 1), (1, None, 7), (2, None, 3)]
    counts_df = inline_table(spark, rows, "k int, v int, n bigint")
    quantiles_df = quantiles(counts_df, "k", "v", {"p50": 0.5, "p90": 0.9, "p91": 0.91})
    assert collect_sorted_rows(quantiles_df) == [(1, 10, 20, 30), (2, None, None, None)]


def test_lift_is_exact_at_threshold_for_trillions_of_rows(spark):
    n = 3 * 10**12 + 1
    counts_df = inline_table(spark, [(1, 1, n), (2, 2, n)], "a int, b int, n bigint")
    assert find_overrepresented_cells(counts_df, "a", "b", 2).count() == 2
    assert find_overrepresented_cells(counts_df, "a", "b", 2.001).count() == 0


def test_uniqueness_counts_rows_with_nulls(spark):
    rows = [(1, "a"), (1, "a"), (1, "b"), (2, None), (None, None), (None, None)]
    df = inline_table(spark, rows, "k int, v string")
    assert collect_sorted_rows(profiling.uniqueness(df, "k")) == [(6, 2, 4)]


def test_profile_finds_single_non_null_value_in_sparse_column(spark):
    rows = [(None, None)] * 30 + [(7, None)]
    df = inline_table(spark, rows, "a bigint, b date").repartition(4)
    assert collect_sorted_rows(profiling.profile(df)) == [
        (1, "a", "bigint", 31, 2, "7"),
        (2, "b", "date", 31, 2, None),
    ]
    assert [row[3] for row in collect_sorted_rows(profiling.profile(df.limit(0)))] == [
        0,
        0,
    ]


@pytest.mark.parametrize(
    ("before", "after"),
    [
        (["99", "99", "99", "NY", "NY", "NJ", None], ["NY"] * 5 + ["NJ", None]),
        (["99", "NY", "NJ"], ["NJ", "NJ", "NY"]),
        (["99", None], ["99", None]),
    ],
)
def test_placeholders_are_replaced_with_mode_of_valid_values(spark, before, after):
    repaired_df = replace_with_mode(make_single_column_df(spark, before), "v", ["99"])
    assert Counter(collect_sorted_rows(repaired_df)) == Counter(zip(after))


@settings(max_examples=10, deadline=None, database=None)
@given(STATES)
def test_replace_with_mode_preserves_row_count_and_is_idempotent(spark, values):
    repaired_df = replace_with_mode(make_single_column_df(spark, values), "v", ["99"])
    assert len(collect_sorted_rows(repaired_df)) == len(values)
    assert collect_sorted_rows(
        replace_with_mode(repaired_df, "v", ["99"])
    ) == collect_sorted_rows(repaired_df)
