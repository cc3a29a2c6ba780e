"""Check the physical plan properties that keep jobs efficient on very large tables."""

import re

import pytest

from curbline.catalog import JOBS
from curbline.models.anomalies import with_anomaly_scores
from curbline.sources.tables import read_table
from tests.support import LARGE_DATA_SETTINGS, settings

# Jobs that scan the tickets table once, mapped to the only columns they read besides issue_date.
SINGLE_PASS_JOBS = {
    "top_violation_codes": {"violation_code"},
    "precinct_code_mix": {"violation_code", "issuer_precinct"},
    "shared_precinct_codes": {"violation_code", "issuer_precinct"},
    "top_codes_by_day_part": {"violation_code", "violation_time"},
    "peak_day_parts": {"violation_code", "violation_time"},
    "top_codes_by_season_compat": {"violation_code"},
    "weekday_hour_profile": {"violation_time"},
    "revenue_by_code": {"violation_code"},
    "revenue_cube": {"violation_code", "violation_precinct"},
    "sql_view_session": {"violation_code"},
    "precinct_daily_spikes": {"violation_precinct"},
    "reticket_gaps": {"violation_code", "plate_id", "registration_state"},
    "repeat_offenders": {"violation_code", "plate_id", "registration_state"},
}


@pytest.fixture
def plan_of(spark, awkward_dir, capsys):
    def explain(name):
        with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
            JOBS[name](spark, awkward_dir).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", SINGLE_PASS_JOBS)
def test_single_scan_prunes_columns_and_pushes_down_year_filter(plan_of, name):
    plan = plan_of(name)
    (scan,) = re.findall(r"FileScan .*/tickets\.parquet.*", plan)
    scanned_columns = set(re.findall(r"(\w+):", scan.split("ReadSchema: struct")[1]))
    assert scanned_columns == SINGLE_PASS_JOBS[name] | {"issue_date"}
    assert "GreaterThanOrEqual(issue_date,2017-01-01)" in scan
    assert not re.search("Cartesian|NestedLoop|Python|Arrow|Pandas", plan)


@pytest.mark.parametrize(
    "name", ["top_violation_codes", "top_vehicle_makes", "top_revenue_code"]
)
def test_top_k_avoids_global_sort(plan_of, name):
    plan = plan_of(name)
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


@pytest.mark.parametrize("name", ["year_scope", "parse_clock"])
def test_row_level_jobs_do_not_shuffle(plan_of, name):
    assert "Exchange" not in plan_of(name)


@pytest.mark.parametrize("name", ["top_codes_by_day_part", "approx_time_quantiles"])
def test_time_validation_regex_appears_once_in_plan(plan_of, name):
    assert plan_of(name).upper().count("RLIKE") == 1


def test_anomaly_lookups_broadcast_small_tables_and_otherwise_split_hot_keys(
    spark, sample_dir, capsys
):
    tickets = read_table(spark, sample_dir, "tickets")
    with_anomaly_scores(tickets).explain()
    plan = capsys.readouterr().out
    assert plan.count("BroadcastHashJoin") == 5 and "hashpartitioning" not in plan
    with settings(spark, LARGE_DATA_SETTINGS):
        with_anomaly_scores(tickets).explain()
    plan = capsys.readouterr().out
    assert plan.count("SortMergeJoin") == 1 and "LeftAnti" in plan


@pytest.mark.parametrize("name", ["ticket_anomaly_scores", "precinct_imputation_model"])
def test_model_output_does_not_rescan_tickets(spark, plan_of, name):
    with settings(spark, LARGE_DATA_SETTINGS):
        assert "/tickets.parquet" not in plan_of(name)
