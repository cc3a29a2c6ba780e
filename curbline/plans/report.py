"""End-to-end annual report pipeline, from raw CSV exports to small aggregate tables.

The exports are parsed once, and one more pass computes all counts needed for the rankings. Each
ranking is then derived from those few thousand materialized counts.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from curbline.functions.tickets import season
from curbline.operators import profiling
from curbline.operators.counting import frequencies, roll_up_counts
from curbline.operators.pricing import money_as_double
from curbline.operators.ranking import (
    sort_by_count_desc,
    top_items_per_group,
    shared_top_items,
)
from curbline.operators.reshape import union_by_name
from curbline.plans.audits import CATEGORY_COLUMNS, count_by_year
from curbline.plans.cleaning import repair_states
from curbline.plans.exports import restore_archive
from curbline.plans.precincts import (
    ISSUER_AND_CODE,
    filter_top_issuers,
    rank_pooled_codes,
)
from curbline.plans.rankings import rank_column
from curbline.plans.revenue import estimate_top_code_revenue, get_top_revenue_row
from curbline.plans.seasons import SEASON_AND_CODE
from curbline.plans.time_of_day import (
    DAY_PART_AND_CODE,
    get_top_day_parts,
    with_day_part,
)
from curbline.schema import REPORT_YEAR
from curbline.session import run_concurrently
from curbline.sources.csv_exports import load_exports
from curbline.sources.tables import filter_by_year, read_table
from curbline.storage.commits import CommitLog
from curbline.storage.scratch import scratch_path

RANKED_COLUMNS = (
    "registration_state",
    "violation_code",
    "vehicle_body_type",
    "vehicle_make",
    "violation_precinct",
    "issuer_precinct",
)
RANKING_LENGTH = 5
DRILL_DOWN = 3

_STATE = "registration_state"


class AnnualReport:
    """Annual report for a ticket table. ``compat`` enables legacy time-of-day and season rules."""

    def __init__(
        self, tickets: DataFrame, fines: DataFrame, year: int, compat: bool = False
    ):
        self._all_tickets = tickets
        self._tickets = filter_by_year(tickets, year)
        self._counts = frequencies(
            with_day_part(self._tickets, compat).select("*", season(compat)),
            [*zip(RANKED_COLUMNS), ISSUER_AND_CODE, DAY_PART_AND_CODE, SEASON_AND_CODE],
        )
        state_counts = self._counts[(_STATE,)]
        self._repaired_states = roll_up_counts(
            repair_states(state_counts, state_counts=state_counts), _STATE
        )
        self._busiest_issuers = filter_top_issuers(
            self._counts[ISSUER_AND_CODE], DRILL_DOWN
        )
        self._revenue = estimate_top_code_revenue(
            self._counts[("violation_code",)], fines, DRILL_DOWN
        )

    @classmethod
    def from_exports(
        cls, folder: str, fines: DataFrame, year: int, compat: bool = False
    ) -> "AnnualReport":
        """Build a report from a directory of CSV exports with header rows."""
        spark = fines.sparkSession
        load_result = load_exports(spark, folder, scratch_path(spark, "load"))
        return cls(load_result.tickets(), fines, year, compat)

    def sections(self) -> dict[str, DataFrame]:
        """Return each report section as a small, lazily evaluated DataFrame, keyed by name."""
        day_part_counts = self._counts[DAY_PART_AND_CODE]
        season_counts = self._counts[SEASON_AND_CODE]
        return {
            "shape": profiling.profile(self._all_tickets),
            "tickets_per_year": count_by_year(self._all_tickets),
            "uniqueness": profiling.uniqueness(self._tickets, "summons_number"),
            "cardinality": profiling.cardinality(self._tickets, CATEGORY_COLUMNS),
            "nulls": profiling.count_nulls(self._tickets),
            "states_before_repair": sort_by_count_desc(self._counts[(_STATE,)], _STATE),
            "states_after_repair": sort_by_count_desc(self._repaired_states, _STATE),
            **{
                f"top_{column}": ranking for column, ranking in self._rankings().items()
            },
            "precinct_code_mix": rank_pooled_codes(self._busiest_issuers),
            "shared_precinct_codes": shared_top_items(
                self._busiest_issuers, *ISSUER_AND_CODE, depths=(1, DRILL_DOWN)
            ),
            **{
                f"top_codes_by_{name}": top_codes
                for name, (top_codes, _) in self._leading_codes().items()
            },
            "day_part_totals": sort_by_count_desc(
                roll_up_counts(day_part_counts, "day_part"), "day_part"
            ),
            "peak_day_parts": get_top_day_parts(
                day_part_counts, DRILL_DOWN, DRILL_DOWN
            ),
            "season_totals": sort_by_count_desc(
                roll_up_counts(season_counts, "season"), "season"
            ),
            "revenue": money_as_double(self._revenue),
            "top_revenue_code": money_as_double(get_top_revenue_row(self._revenue)),
        }

    def summary(self) -> DataFrame:
        """Union the rankings and revenue into one table of ``section, grp, item, n, amount``."""
        section_dfs = [
            _to_report_rows(ranking, column, column)
            for column, ranking in self._rankings().items()
        ]
        for name, (top_codes, group_col) in self._leading_codes().items():
            section_dfs.append(
                _to_report_rows(top_codes, name, "violation_code", group=group_col)
            )
        return union_by_name(
            [
                *section_dfs,
                _to_report_rows(
                    self._revenue, "revenue", "violation_code", amount="amount"
                ),
            ]
        )

    def publish(self, output: str) -> dict[str, DataFrame]:
        """Write the summary and all sections in one commit and return the stored tables."""
        tables = {"summary": self.summary(), **self.sections()}
        spark = self._tickets.sparkSession
        with CommitLog(spark, output).snapshot() as commit:
            stored_tables = run_concurrently(
                spark, lambda name: commit.write(name, tables[name]), tables
            )
        return dict(zip(tables, stored_tables, strict=True))

    def _rankings(self) -> dict[str, DataFrame]:
        counts = {**self._counts, (_STATE,): self._repaired_states}
        return {
            name: rank_column(counts[(name,)], name, RANKING_LENGTH)
            for name in RANKED_COLUMNS
        }

    def _leading_codes(self) -> dict[str, tuple[DataFrame, str]]:
        """Return the top codes and the grouping column for each drill-down."""
        drill_downs = {
            "precinct": (self._busiest_issuers, "issuer_precinct"),
            "day_part": (self._counts[DAY_PART_AND_CODE], "day_part"),
            "season": (self._counts[SEASON_AND_CODE], "season"),
        }
        return {
            name: (
                top_items_per_group(counts, group_col, "violation_code", DRILL_DOWN),
                group_col,
            )
            for name, (counts, group_col) in drill_downs.items()
        }


def annual_ticket_report(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = REPORT_YEAR,
    compat: bool = False,
    folder: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Build the annual report from raw CSV exports and return its summary.

    Reads the exports in ``folder``, defaulting to the archived exports. The summary and each
    report section are published as separate tables under ``output``.
    """
    folder = folder or restore_archive(spark, data_dir)
    report = AnnualReport.from_exports(
        folder, read_table(spark, data_dir, "fines"), year, compat
    )
    return report.publish(output or scratch_path(spark, "report"))["summary"]


def _to_report_rows(
    table: DataFrame,
    section: str,
    item: str,
    group: str | None = None,
    amount: str | None = None,
) -> DataFrame:
    return table.select(
        lit(section).alias("section"),
        (col(group) if group else lit(None)).cast("string").alias("grp"),
        col(item).cast("string").alias("item"),
        "n",
        (col(amount) if amount else lit(None)).cast("double").alias("amount"),
    )
