import pytest

from curbline.plans.audits import preview_rows
from curbline.plans.rankings import sql_view_session, top_violation_codes
from curbline.sources.local import collect_small
from tests.support import make_df, collect_sorted_rows, ticket


def test_sql_with_spaces_in_column_names_matches_dataframe_ranking(spark, awkward_dir):
    statements = [
        (
            "work",
            "SELECT `Violation Code` code FROM ticket_export WHERE year(`Issue Date`) = 2017",
        ),
        ("work", "SELECT code, count(code) AS n FROM work GROUP BY code"),
        ("top", "SELECT * FROM work ORDER BY n DESC, code LIMIT 5"),
    ]
    expected = collect_sorted_rows(top_violation_codes(spark, awkward_dir).drop("rnk"))
    for _ in range(2):
        assert (
            collect_sorted_rows(
                sql_view_session(spark, awkward_dir, statements=statements)
            )
            == expected
        )
    assert spark.table("work").columns == ["code", "n"]


def test_preview_collects_rows_with_nulls_last(spark):
    tickets = make_df(
        spark, "tickets", [ticket(summons_number=number) for number in (None, 4, 2, 2)]
    )
    actual = [
        (row.rnk, row.summons_number) for row in preview_rows(tickets.repartition(3))
    ]
    assert actual == [(1, 2), (2, 2), (3, 4), (4, None)]


def test_collect_small_raises_instead_of_truncating(spark):
    assert len(collect_small(spark.range(5), max_rows=5)) == 5
    with pytest.raises(ValueError, match="more than 5 rows"):
        collect_small(spark.range(6), max_rows=5)
