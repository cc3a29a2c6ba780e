"""Check shuffle volume, task size and memory use when a table is too large for a single task."""

import pytest
from pyspark.sql.functions import col, when

from curbline.catalog import JOBS
from curbline.operators import skew
from curbline.operators.counting import count_by
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_matches_sql,
    collect_sorted_rows,
    settings,
    collect_stage_metrics,
    get_reference_sql,
    ticket,
    write_tables,
)

N_TICKETS, TASK_ROWS = 20_000, 2_000
SMALL_TASK_SETTINGS = {"spark.curbline.rowsPerTask": str(TASK_ROWS)}

SIZED_JOBS = [
    "master_ticket_table",
    "ticket_validation",
    "summons_conflicts",
    "double_ticketing",
    "feed_change_audit",
    "cleaned_ticket_table",
    "distinct_tickets",
    "uniqueness_audit",
]


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """Provide a job's stage metrics on synthetic tickets with unique summons numbers."""
    tickets = [
        ticket(summons_number=i, plate_id=f"TEST{i % 200}") for i in range(N_TICKETS)
    ]
    data_dir = write_tables(
        tmp_path_factory.mktemp("numbered"),
        tickets=tickets,
        ticket_lines=[],
        ticket_feed=[],
    )

    def profile_job(name):
        with settings(spark, SMALL_TASK_SETTINGS):
            return collect_stage_metrics(
                spark, lambda: JOBS[name](spark, data_dir).toArrow()
            )

    return profile_job


def get_max_rows_per_task(stages):
    return max(
        stage.shuffleReadRecords() / max(stage.numTasks(), 1) for stage in stages
    )


@pytest.mark.parametrize("name", SIZED_JOBS)
def test_results_are_unaffected_by_small_tasks_and_hot_keys(spark, awkward_dir, name):
    low_thresholds = {
        "spark.curbline.rowsPerTask": "100",
        "spark.curbline.hotKeyRows": "3",
    }
    with settings(spark, {**LARGE_DATA_SETTINGS, **low_thresholds}):
        assert_matches_sql(
            JOBS[name](spark, awkward_dir), awkward_dir, get_reference_sql(name)
        )


def test_master_table_shuffles_candidates_and_summons_numbers_once_each(stages):
    n_shuffled = sum(
        stage.shuffleWriteRecords() for stage in stages("master_ticket_table")
    )
    assert n_shuffled < 2.1 * N_TICKETS


@pytest.mark.parametrize("hot_key", [-1, None])
def test_hot_key_is_preaggregated_before_shuffle(spark, hot_key):
    key = when(col("id") % 2 == 0, hot_key).otherwise(col("id"))
    df = spark.range(N_TICKETS).select(key.alias("k"))
    with settings(spark, {**SMALL_TASK_SETTINGS, skew.HOT_KEY_ROWS_SETTING: "1000"}):
        counts_df = skew.aggregate_by_key(
            df, "k", lambda subset_df: count_by(subset_df, "k")
        )
    n_shuffled = sum(
        stage.shuffleWriteRecords()
        for stage in collect_stage_metrics(spark, counts_df.toArrow)
    )
    assert n_shuffled < 0.51 * N_TICKETS
    assert collect_sorted_rows(counts_df) == collect_sorted_rows(count_by(df, "k"))


def test_key_exceeding_task_size_is_hot_regardless_of_row_share(spark):
    df = spark.range(20_000_000).select((col("id") % 20).alias("k"))
    assert skew.find_hot_keys(df, ["k"]).count() == 20


def test_validation_writes_tickets_without_buffering(spark, stages):
    (write_stage,) = (
        s for s in stages("ticket_validation") if s.outputRecords() == N_TICKETS
    )
    assert write_stage.peakExecutionMemory() < 100 * N_TICKETS
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", None) is None


def test_validation_counts_summons_numbers_with_bounded_task_size(stages):
    assert get_max_rows_per_task(stages("ticket_validation")) <= TASK_ROWS


def test_double_ticketing_sorts_tickets_with_bounded_task_size(stages):
    assert get_max_rows_per_task(stages("double_ticketing")) <= TASK_ROWS


@pytest.mark.parametrize(
    "name", ["cleaned_ticket_table", "distinct_tickets", "uniqueness_audit"]
)
def test_duplicates_are_counted_after_shuffle_with_bounded_task_size(stages, name):
    job_stages = stages(name)
    assert get_max_rows_per_task(job_stages) <= TASK_ROWS
    (scan_stage,) = (
        stage for stage in job_stages if stage.shuffleWriteRecords() == N_TICKETS
    )
    assert scan_stage.peakExecutionMemory() == 0


def test_sample_deduplicates_after_shuffle_with_bounded_task_size(stages):
    job_stages = stages("stratified_ticket_sample")
    assert get_max_rows_per_task(job_stages) <= TASK_ROWS
    (scan_stage,) = (
        stage for stage in job_stages if stage.shuffleWriteRecords() == N_TICKETS
    )
    assert scan_stage.peakExecutionMemory() == 0


def test_sample_is_unaffected_by_small_tasks_and_heavily_duplicated_rows(
    spark, awkward_dir
):
    sample_job = JOBS["stratified_ticket_sample"]
    expected = collect_sorted_rows(sample_job(spark, awkward_dir))
    low_thresholds = {
        "spark.curbline.rowsPerTask": "100",
        "spark.curbline.hotKeyRows": "2",
    }
    with settings(spark, {**LARGE_DATA_SETTINGS, **low_thresholds}):
        assert collect_sorted_rows(sample_job(spark, awkward_dir)) == expected
