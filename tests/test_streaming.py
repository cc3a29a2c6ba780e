import random
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from curbline.catalog import JOBS
from curbline.schema import EXPORT_HEADER
from curbline.sources.tables import stream_table
from curbline.storage.commits import CommitLog
from curbline.streaming import sinks
from curbline.streaming.spells import read_spell_alerts, start_spell_alerts
from curbline.streaming.tickets import (
    read_ingested,
    start_top_codes_by_day_part,
    stream_csv_ingest,
)
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    fail_once_at_commit,
    read_rows,
    record,
    collect_sorted_rows,
    count_input_rows,
    get_reference_sql,
    ticket,
    write_tables,
)

SOURCES = {
    "stream_top_codes_by_day_part": "tickets",
    "stream_daily_revenue": "tickets",
    "stream_feed_dedup": "ticket_feed",
    "stream_feed_upsert": "ticket_feed",
    "stream_quality_monitor": "ticket_feed",
    "stream_precinct_load": "ticket_feed",
    "stream_repeat_offender_spells": "ticket_feed",
}


def write_input_batch(data_dir, table, rows):
    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    staging_file = table_dir / ".arriving"
    pq.write_table(make_arrow_table(table, rows), staging_file)
    staging_file.rename(table_dir / f"{len(list(table_dir.iterdir()))}.parquet")


def remove_last_checkpoint_commit(output):
    """Simulate a crash after a batch is written but before it is committed to the checkpoint."""
    latest = max(
        (output / "progress" / "commits").glob("[0-9]*"),
        key=lambda path: int(path.name),
    )
    latest.unlink()
    latest.with_name(f".{latest.name}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("name", SOURCES)
def test_results_are_unaffected_by_input_order_restarts_and_replays(
    spark, awkward_dir, tmp_path, name
):
    data_dir = tmp_path / "data"
    output = tmp_path / "output"
    static_tables = {"tickets", "fines", "precincts"} - {SOURCES[name]}
    write_tables(
        data_dir, **{table: read_rows(awkward_dir, table) for table in static_tables}
    )
    rows = read_rows(awkward_dir, SOURCES[name])
    random.Random(4).shuffle(rows)

    write_input_batch(data_dir, SOURCES[name], rows[::2])
    JOBS[name](spark, str(data_dir), output=str(output))
    remove_last_checkpoint_commit(output)
    write_input_batch(data_dir, SOURCES[name], rows[1::2])
    result_df = JOBS[name](spark, str(data_dir), output=str(output))

    assert_matches_sql(result_df, awkward_dir, get_reference_sql(name))
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_each_batch_publishes_ranking_and_failed_batch_is_retried(
    spark, tmp_path, monkeypatch
):
    def run_stream():
        tickets = stream_table(spark, str(tmp_path), "tickets", bytes_per_batch=1)
        start_top_codes_by_day_part(tickets, 2017, 1, output).awaitTermination()

    output = str(tmp_path / "output")
    write_input_batch(tmp_path, "tickets", [ticket(violation_code=1)] * 2)
    write_input_batch(tmp_path, "tickets", [ticket(violation_code=2)] * 3)
    fail_once_at_commit(monkeypatch, number=2)
    with pytest.raises(StreamingQueryException):
        run_stream()
    run_stream()
    assert [commit.number for commit in CommitLog(spark, output).current()] == [2]
    assert collect_sorted_rows(sinks.read_totals(spark, output)) == [
        ("5_hour", 2, 3, 1)
    ]


def test_running_stream_picks_up_new_files(spark, tmp_path):
    output = str(tmp_path / "output")
    write_input_batch(tmp_path, "tickets", [ticket(violation_code=1)])
    tickets = stream_table(spark, str(tmp_path), "tickets")
    query = start_top_codes_by_day_part(
        tickets, 2017, 1, output, every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        assert collect_sorted_rows(sinks.read_totals(spark, output)) == [
            ("5_hour", 1, 1, 1)
        ]
        write_input_batch(tmp_path, "tickets", [ticket(violation_code=2)] * 2)
        # The first call may return after a directory listing that started before the file arrived.
        query.processAllAvailable()
        query.processAllAvailable()
        assert collect_sorted_rows(sinks.read_totals(spark, output)) == [
            ("5_hour", 2, 2, 1)
        ]
    finally:
        query.stop()


@pytest.mark.parametrize("compact_after", [0, 50])
def test_late_record_merges_two_sessions_and_preserves_other_alerts(
    spark, tmp_path, compact_after
):
    output = str(tmp_path / "output")

    def at_hour(hours):
        return datetime(2018, 7, 1) + timedelta(hours=hours)

    def process_events(*events):
        rows = [
            record(hours, at_hour(hours), plate_id=p, summons_number=s)
            for p, hours, s in events
        ]
        write_input_batch(tmp_path, "ticket_feed", rows)
        feed = stream_table(spark, str(tmp_path), "ticket_feed")
        start_spell_alerts(feed, output, compact_after=compact_after).awaitTermination()
        return collect_sorted_rows(
            read_spell_alerts(spark, output).drop("registration_state")
        )

    first_session = [("A", 0, 1), ("A", 1, 2), ("A", 2, 3)]
    second_session = [("A", 146, 3), ("A", 147, 4), ("A", 148, 5)]
    other_events = [
        ("B", 10, 6),
        ("B", 11, 7),
        ("B", 12, 8),
        ("C", 20, 9),
        ("C", 21, 9),
        ("C", 22, 10),
    ]
    unchanged_alert = ("B", at_hour(10), at_hour(12), 3)
    initial_alerts = [
        ("A", at_hour(0), at_hour(2), 3),
        ("A", at_hour(146), at_hour(148), 3),
        unchanged_alert,
    ]
    assert (
        process_events(*first_session, *second_session, *other_events) == initial_alerts
    )
    assert process_events(("A", 74, 1)) == [
        ("A", at_hour(0), at_hour(148), 5),
        unchanged_alert,
    ]


def test_new_csv_exports_are_ingested_exactly_once(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    output = tmp_path / "output"
    landing_dir.mkdir()
    # Synthetic CSV lines; the last one is intentionally malformed.
    lines = [
        ",".join(EXPORT_HEADER),
        "1,TEST0001,ZQ,06/01/2017,21,WAGN,GADIZ,5,5,0742P",
        "2,TEST",
    ]

    (landing_dir / "b.csv").write_text("\n".join(lines))
    stream_csv_ingest(spark, "", folder=str(landing_dir), output=str(output))
    remove_last_checkpoint_commit(output)
    (landing_dir / "a.csv").write_text("\n".join(lines[:2] * 2))
    counts_df = stream_csv_ingest(
        spark, "", folder=str(landing_dir), output=str(output)
    )

    ingested = read_ingested(spark, str(output))
    assert collect_sorted_rows(counts_df.drop("issue_date")) == [
        ("a.csv", 2),
        ("b.csv", 1),
    ]
    assert collect_sorted_rows(ingested.tickets()) == [tuple(ticket().values())] * 3
    assert collect_sorted_rows(ingested.rejected()) == [
        ("b.csv", "2,TEST", "bad_shape")
    ]


def test_archive_is_ingested_exactly_once_across_restart(spark, awkward_dir, tmp_path):
    stream_csv_ingest(spark, awkward_dir, output=str(tmp_path))
    remove_last_checkpoint_commit(tmp_path)
    resumed_df = stream_csv_ingest(spark, awkward_dir, output=str(tmp_path))
    assert_matches_sql(resumed_df, awkward_dir, get_reference_sql("stream_csv_ingest"))


@pytest.mark.parametrize("name", SOURCES)
def test_empty_source_directory_produces_no_rows(spark, empty_dir, tmp_path, name):
    static_tables = {"tickets", "fines", "precincts"} - {SOURCES[name]}
    write_tables(
        tmp_path, **{table: read_rows(empty_dir, table) for table in static_tables}
    )
    (tmp_path / f"{SOURCES[name]}.parquet").mkdir()
    assert_matches_sql(
        JOBS[name](spark, str(tmp_path)), empty_dir, get_reference_sql(name)
    )


def test_single_record_batch_scans_small_fraction_of_event_history(
    spark, large_sample_dir, tmp_path
):
    def run_stream():
        feed = stream_table(spark, str(tmp_path), "ticket_feed")
        start_spell_alerts(feed, str(tmp_path / "output")).awaitTermination()

    records = read_rows(large_sample_dir, "ticket_feed")
    write_input_batch(tmp_path, "ticket_feed", records)
    run_stream()
    write_input_batch(
        tmp_path, "ticket_feed", [next(r for r in records if None not in r.values())]
    )
    assert 0 < count_input_rows(spark, run_stream) < len(records) / 10


def test_stream_settings_do_not_leak_into_caller_session(spark, awkward_dir):
    caller_session = spark.newSession()
    caller_session.conf.set("spark.sql.shuffle.partitions", "500")
    caller_session.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    stream_session = sinks.with_small_state(
        stream_table(caller_session, awkward_dir, "tickets")
    ).sparkSession
    assert [
        s.conf.get("spark.sql.shuffle.partitions")
        for s in (caller_session, stream_session)
    ] == ["500", "8"]
    assert stream_session.conf.get("spark.sql.session.timeZone") == "Asia/Tokyo"
