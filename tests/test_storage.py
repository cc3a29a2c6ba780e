from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import raise_error

from curbline.plans import cleaning
from curbline.sources.tables import read_table
from curbline.storage import commits, files
from curbline.storage.commits import CommitLog
from curbline.storage.scratch import materialize, scratch_path, short_lived_scratch
from tests.support import make_df, collect_sorted_rows, settings, ticket


def test_scratch_tables_use_session_checkpoint_dir(spark, tmp_path):
    checkpoint_conf = {
        "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
        "spark.checkpoint.dir": str(tmp_path),
    }
    with settings(spark, checkpoint_conf):
        materialized_df = materialize(spark.range(3), "numbers")
    assert collect_sorted_rows(materialized_df) == [(0,), (1,), (2,)]
    assert all(str(tmp_path) in path for path in materialized_df.inputFiles())


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(conf={}, sparkContext=context), "anything")


def test_incomplete_commit_is_not_visible(spark, tmp_path):
    log = CommitLog(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        log.read("numbers")
    with log.snapshot() as commit:
        commit.write("numbers", spark.range(1))
    with pytest.raises(KeyboardInterrupt), log.snapshot() as commit:
        commit.write("numbers", spark.range(5))
        raise KeyboardInterrupt
    assert [commit.number for commit in log.current()] == [0]
    assert collect_sorted_rows(log.read("numbers")) == [(0,)]


def test_additions_append_and_snapshots_overwrite(spark, tmp_path):
    log = CommitLog(spark, str(tmp_path))
    for number, begin_commit in enumerate([log.addition, log.snapshot, log.addition]):
        with begin_commit() as commit:
            commit.write("numbers", spark.range(number, number + 1))
    assert collect_sorted_rows(log.read("numbers")) == [(1,), (2,)]


def test_write_prepared_year_atomically_overwrites_only_that_year(spark, tmp_path):
    def make_tickets(number):
        rows = [
            ticket(summons_number=number, issue_date=date(year, 5, 1))
            for year in (2016, 2017)
        ]
        return make_df(spark, "tickets", rows)

    def read_stored_rows():
        prepared_df = cleaning.read_prepared(spark, output)
        return collect_sorted_rows(
            prepared_df.select(F.year("issue_date"), "summons_number")
        )

    output = str(tmp_path)
    cleaning.write_prepared_year(make_tickets(1), 2016, output)
    cleaning.write_prepared_year(make_tickets(1), 2017, output)

    failing_df = (
        make_tickets(2)
        .repartition(2)
        .withColumn("plate_id", raise_error("stop").cast("string"))
    )
    with pytest.raises(Exception, match="stop"):
        cleaning.write_prepared_year(failing_df, 2017, output)
    assert read_stored_rows() == [(2016, 1), (2017, 1)]

    cleaning.write_prepared_year(make_tickets(3), 2017, output)
    assert read_stored_rows() == [(2016, 1), (2017, 3)]
    cleaning.write_prepared_year(make_tickets(4).limit(0), 2017, output)
    assert read_stored_rows() == [(2016, 1)]


def test_union_of_clean_and_quarantined_rows_equals_input(spark, awkward_dir, tmp_path):
    tickets = read_table(spark, awkward_dir, "tickets")
    clean_df, quarantine_df = cleaning.validate_tickets(tickets, str(tmp_path))
    assert clean_df.count() > 0
    assert collect_sorted_rows(
        clean_df.union(quarantine_df.drop("faults"))
    ) == collect_sorted_rows(tickets)


def test_validation_does_not_commit_on_row_count_mismatch(spark, tmp_path, monkeypatch):
    with_faults = cleaning.with_faults
    monkeypatch.setattr(
        cleaning, "with_faults", lambda tickets: with_faults(tickets).limit(1)
    )
    with pytest.raises(RuntimeError, match="read 2 tickets but stored 1"):
        cleaning.validate_tickets(
            make_df(spark, "tickets", [ticket(), ticket()]), str(tmp_path)
        )
    assert CommitLog(spark, str(tmp_path)).current() == []


def test_short_lived_scratch_deletes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(1), "kept")
    with short_lived_scratch(spark):
        inner_file, *_ = materialize(outer_df, "freed").inputFiles()
        assert files.list_matching_names(spark, inner_file)
    assert not files.list_matching_names(spark, inner_file) and collect_sorted_rows(
        outer_df
    ) == [(0,)]


def test_commit_log_spans_marker_directories_and_lists_superseded_commits(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(commits, "_MARKERS_PER_FOLDER", 2)
    log, names = CommitLog(spark, str(tmp_path)), []
    for begin_commit in (
        log.addition,
        log.snapshot,
        log.addition,
        log.addition,
        log.addition,
    ):
        with begin_commit() as commit:
            names.append(commit.name)
    assert [commit.name for commit in log.current()] == names[1:]
    assert [path.rpartition("/")[2] for path in log.superseded()] == names[:1] * 2
