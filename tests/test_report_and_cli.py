import json
from datetime import date

import pytest

from curbline import cli
from curbline.catalog import JOBS
from curbline.plans import report
from curbline.plans.report import AnnualReport
from curbline.plans.report_sql import ANNUAL_TICKET_REPORT
from curbline.sources.tables import read_table
from curbline.storage.commits import CommitLog
from tests.support import assert_matches_sql, get_reference_sql

# Report sections mapped to their equivalent standalone jobs.
SECTIONS = {
    "tickets_per_year": "tickets_per_year",
    "uniqueness": "uniqueness_audit",
    "cardinality": "column_cardinality",
    "nulls": "null_audit",
    "states_after_repair": "state_repair",
    "top_violation_code": "top_violation_codes",
    "top_issuer_precinct": "top_issuer_precincts",
    "precinct_code_mix": "precinct_code_mix",
    "shared_precinct_codes": "shared_precinct_codes",
    "day_part_totals": "day_part_bins",
    "top_codes_by_day_part": "top_codes_by_day_part",
    "peak_day_parts": "peak_day_parts",
    "season_totals": "season_frequency",
    "top_codes_by_season": "top_codes_by_season",
    "revenue": "revenue_by_code",
    "top_revenue_code": "top_revenue_code",
}
COMPAT_SECTIONS = {
    "day_part_totals": "day_part_bins_compat",
    "top_codes_by_day_part": "top_codes_by_day_part_compat",
    "peak_day_parts": "peak_day_parts_compat",
    "season_totals": "season_frequency_compat",
}


@pytest.mark.parametrize(
    ("compat", "jobs"), [(False, SECTIONS), (True, COMPAT_SECTIONS)]
)
def test_report_sections_match_standalone_jobs(spark, awkward_dir, compat, jobs):
    tickets, fines = (
        read_table(spark, awkward_dir, name) for name in ("tickets", "fines")
    )
    sections = AnnualReport(tickets, fines, 2017, compat).sections()
    for section, job in jobs.items():
        assert_matches_sql(sections[section], awkward_dir, get_reference_sql(job))


def test_cli_publishes_full_report(spark, awkward_dir, tmp_path, capsys):
    cli.main(
        ["annual_ticket_report", awkward_dir, "--output", str(tmp_path), "--show", "3"]
    )
    assert "|section" in capsys.readouterr().out
    log = CommitLog(spark, str(tmp_path))
    assert_matches_sql(log.read("summary"), awkward_dir, ANNUAL_TICKET_REPORT)
    assert log.read("shape").count() == 10
    assert (
        log.read("states_before_repair").where("registration_state = '99'").count() == 1
    )


def test_cli_forwards_options_and_saves_result(spark, awkward_dir, tmp_path):
    output_dir = tmp_path / "result"
    options = [
        "--year",
        "2016",
        "--k",
        "2",
        "--save",
        str(output_dir),
        "--format",
        "json",
    ]
    cli.main(["top_violation_codes", awkward_dir, *options])
    (part_file,) = output_dir.glob("*.json")
    rows = [json.loads(line) for line in part_file.read_text().splitlines()]
    expected = JOBS["top_violation_codes"](spark, awkward_dir, year=2016, k=2).collect()
    assert rows == [row.asDict() for row in expected]


def test_cli_parses_options_by_type():
    parse = cli.build_parser().parse_args
    assert parse(["daily_volume_forecast", "d", "--start", "2020-02-03"]).start == date(
        2020, 2, 3
    )
    assert parse(["revenue_inline_fines", "d", "--fines", "[[7, 1.5]]"]).fines == [
        [7, 1.5]
    ]
    assert parse(["annual_ticket_report", "d", "--compat"]).compat is True


def test_help_lists_every_job():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in JOBS)


def test_report_publishes_every_section_by_default(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(report, "scratch_path", lambda _, label: str(tmp_path / label))
    report.annual_ticket_report(spark, awkward_dir)
    tables = [path.name for path in tmp_path.glob("report/[0-9]*/*")]
    assert len(tables) == 24 and set(SECTIONS) < set(tables)
    log = CommitLog(spark, str(tmp_path / "report"))
    assert all(log.read(table).collect() for table in tables)
