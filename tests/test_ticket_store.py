import random
import shutil
from pathlib import Path

import pytest

from curbline.plans import feed_sql
from curbline.plans.feed import feed_upsert, split_into_batches, monthly_counts_refresh
from curbline.plans.ticket_store import MonthlyCounts, TicketStore
from curbline.sources.tables import read_table
from tests.support import (
    assert_matches_sql,
    fail_once_at_commit,
    make_df,
    read_rows,
    record,
    collect_sorted_rows,
    count_input_rows,
    get_reference_sql,
)


@pytest.fixture
def scrambled_batches(spark, awkward_dir):
    """Return the feed as three random batches, followed by a replay of the first."""
    records = read_rows(awkward_dir, "ticket_feed")
    random.Random(2).shuffle(records)
    return [make_df(spark, "ticket_feed", records[i::3]) for i in (0, 1, 2, 0)]


def test_merge_is_unaffected_by_order_replays_and_compaction(
    spark, awkward_dir, tmp_path, scrambled_batches
):
    store = TicketStore(spark, str(tmp_path), compact_after=3)
    store.create(read_table(spark, awkward_dir, "tickets"))
    for batch in scrambled_batches:
        store.merge(batch)
    assert_matches_sql(store.read(), awkward_dir, feed_sql.FEED_UPSERT)
    store.compact()
    assert_matches_sql(store.read(), awkward_dir, feed_sql.FEED_UPSERT)
    null_key_sql = "SELECT DISTINCT * FROM ticket_feed WHERE summons_number IS NULL"
    assert_matches_sql(store.set_aside(), awkward_dir, null_key_sql)


def test_monthly_counts_are_unaffected_by_order_and_replays(
    spark, awkward_dir, tmp_path, scrambled_batches
):
    counts = MonthlyCounts(spark, str(tmp_path), compact_after=2)
    counts.create(read_table(spark, awkward_dir, "tickets"))
    for batch in scrambled_batches:
        counts.refresh(batch)
    assert_matches_sql(counts.read(), awkward_dir, feed_sql.MONTHLY_COUNTS_REFRESH)


@pytest.mark.parametrize("job", [feed_upsert, monthly_counts_refresh])
def test_job_can_be_rerun_after_partial_failure(
    spark, awkward_dir, tmp_path, monkeypatch, job
):
    fail_once_at_commit(monkeypatch, number=2)
    with pytest.raises(ConnectionError):
        job(spark, awkward_dir, n_batches=2, output=str(tmp_path))
    resumed_df = job(spark, awkward_dir, n_batches=2, output=str(tmp_path))
    assert_matches_sql(resumed_df, awkward_dir, get_reference_sql(job.__name__))


@pytest.mark.parametrize("ids", [[5], [1, 2], [-(2**63), 0, 7, 2**63 - 1]])
def test_batches_contain_each_record_exactly_once(spark, ids):
    batches = split_into_batches(make_df(spark, "ticket_feed", map(record, ids)), 3)
    assert [row[0] for batch in batches for row in collect_sorted_rows(batch)] == ids


def test_merge_requires_existing_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        TicketStore(spark, str(tmp_path)).merge(
            make_df(spark, "ticket_feed", [record(1)])
        )


def test_single_record_refresh_scans_small_fraction_of_stored_tickets(
    spark, large_sample_dir, tmp_path
):
    tickets = read_table(spark, large_sample_dir, "tickets")
    counts = MonthlyCounts(spark, str(tmp_path))
    counts.create(tickets)
    existing_key = tickets.dropna().first().summons_number
    batch = make_df(
        spark,
        "ticket_feed",
        [record(1, summons_number=existing_key, violation_code=1000)],
    )
    assert (
        0
        < count_input_rows(spark, lambda: counts.refresh(batch))
        < tickets.count() / 50
    )
    assert collect_sorted_rows(
        counts.read().where("violation_code = 1000").select("n")
    ) == [(1,)]


def test_compaction_rewrites_only_heavily_updated_key_ranges(spark, tmp_path):
    def merge(feed_id, summons_numbers):
        records = [record(feed_id, summons_number=number) for number in summons_numbers]
        store.merge(make_df(spark, "ticket_feed", records))

    store = TicketStore(spark, str(tmp_path))
    store.create(
        make_df(spark, "tickets", [record(0, summons_number=n) for n in range(4096)])
    )
    merge(5, [*range(100), 2000])
    store.compact()
    (compacted_dir,) = tmp_path.glob("0000000002-*/settled_tickets")
    assert collect_sorted_rows(
        spark.read.parquet(str(compacted_dir)).select("summons_number")
    ) == [(n,) for n in range(1024)]

    merge(4, [1, 2000, 3000])
    merge(6, [2])
    for path in map(Path, superseded := store.superseded()):
        shutil.rmtree(path) if path.is_dir() else path.unlink()
    expected = (
        dict.fromkeys(range(4096))
        | dict.fromkeys([*range(100), 2000], 5)
        | {2: 6, 3000: 4}
    )
    assert len(superseded) == 2
    assert collect_sorted_rows(
        store.read().select("summons_number", "feed_id")
    ) == list(expected.items())
