from decimal import Decimal

import pytest

from curbline.plans import revenue
from curbline.sources.local import inline_table
from tests.support import make_df, collect_sorted_rows, ticket, write_tables


def fines(spark, *rows):
    records = [
        {
            "violation_code": code,
            "fine_dense": Decimal(dense),
            "fine_other": Decimal(other),
        }
        for code, dense, other in rows
    ]
    return make_df(spark, "fines", records)


def counts(spark, counts_by_code):
    return inline_table(
        spark, counts_by_code.items(), "violation_code bigint, n bigint"
    )


def test_revenue_matches_published_figures(spark):
    # The five most frequent codes of 2017, with ticket counts taken from earlier reports.
    counts_df = counts(
        spark, {21: 768087, 36: 662765, 38: 542079, 14: 476664, 20: 319646}
    )
    fines_df = fines(spark, (21, 65, 45), (36, 50, 50), (38, 65, 35), (14, 115, 115))
    revenue_df = revenue.estimate_top_code_revenue(counts_df, fines_df, 3)
    amounts = collect_sorted_rows(revenue_df.select("violation_code", "amount"))
    assert amounts == [(21, 42244785), (36, 33138250), (38, 27103950)]
    assert revenue.get_top_revenue_row(revenue_df).first().violation_code == 21


def test_top_code_without_fine_is_not_replaced_and_half_cents_are_preserved(spark):
    fines_df = fines(spark, (2, "0.01", 0), (3, 9, 9))
    revenue_df = revenue.estimate_top_code_revenue(
        counts(spark, {1: 9, 2: 3, 3: 1}), fines_df, 2
    )
    assert collect_sorted_rows(revenue_df) == [
        (2, 3, Decimal("0.005"), Decimal("0.015"))
    ]


def test_rejects_fines_table_with_duplicate_codes(spark):
    with pytest.raises(ValueError, match="violation_code 8 has more than one rate"):
        revenue.estimate_top_code_revenue(
            counts(spark, {1: 1}), fines(spark, (8, 1, 1), (8, 1, 1)), 3
        )


def test_inline_fines_rank_by_exact_amount_and_reject_duplicates(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, tickets=[ticket(violation_code=code) for code in (1, 2, 2, 2)]
    )
    revenue_df = revenue.revenue_inline_fines(
        spark, data_dir, fines=[(2, 0.1), (1, 0.3), (3, 9)]
    )
    assert collect_sorted_rows(revenue_df) == [(1, 1, 0.3, 0.3, 1), (2, 3, 0.1, 0.3, 2)]
    assert (
        collect_sorted_rows(revenue.revenue_inline_fines(spark, data_dir, fines=[]))
        == []
    )
    with pytest.raises(ValueError, match="more than one rate"):
        revenue.revenue_inline_fines(spark, data_dir, fines=[(1, 5), (1, 5)])
