"""Process the change feed of new, late-arriving and corrected tickets."""

from datetime import timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from curbline.functions.tickets import issued_at, is_known_precinct
from curbline.operators.counting import count_by, quantiles, total
from curbline.operators.reshape import explode_records
from curbline.operators.sequence import with_sequence_columns
from curbline.operators.skew import lookup, lookup_each
from curbline.plans.ticket_store import (
    KEY,
    VERSION_COLUMNS,
    MonthlyCounts,
    TicketStore,
    get_latest_versions,
)
from curbline.schema import TICKET_COLUMNS
from curbline.sources.tables import read_table
from curbline.storage.scratch import materialize, scratch_path


def split_into_batches(feed: DataFrame, n_batches: int) -> list[DataFrame]:
    """Split the feed into equal-width ``feed_id`` ranges so that scans can use data skipping."""
    if n_batches < 1:
        raise ValueError("n_batches must be at least 1")
    min_id, max_id = feed.agg(F.min("feed_id"), F.max("feed_id")).first()
    if min_id is None:
        return [feed]
    bounds = sorted(
        {min_id + (max_id + 1 - min_id) * i // n_batches for i in range(n_batches + 1)}
    )
    return [
        feed.where(col("feed_id").between(start, end - 1))
        for start, end in pairwise(bounds)
    ]


def feed_upsert(
    spark: SparkSession, data_dir: str, *, n_batches: int = 3, output: str | None = None
) -> DataFrame:
    """Upsert the feed into a stored ticket table in batches, and return the current table.

    Rerun with the same ``output`` to resume an interrupted run or ingest new feed records.
    """
    store = TicketStore(spark, output or scratch_path(spark, "ticket_store"))
    store.create(read_table(spark, data_dir, "tickets"))
    for batch in split_into_batches(
        read_table(spark, data_dir, "ticket_feed"), n_batches
    ):
        store.merge(batch)
    return store.read()


def monthly_counts_refresh(
    spark: SparkSession, data_dir: str, *, n_batches: int = 3, output: str | None = None
) -> DataFrame:
    """Incrementally refresh the stored monthly counts per violation code from the feed.

    Rerun with the same ``output`` to resume an interrupted run or ingest new feed records.
    """
    counts = MonthlyCounts(spark, output or scratch_path(spark, "monthly_counts"))
    counts.create(read_table(spark, data_dir, "tickets"))
    for batch in split_into_batches(
        read_table(spark, data_dir, "ticket_feed"), n_batches
    ):
        counts.refresh(batch)
    return counts.read()


def build_version_history(tickets: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the version, validity interval and change type of each feed record that has a key."""
    records = feed.where(isnotnull(KEY)).select(
        KEY, *VERSION_COLUMNS, _payload_struct()
    )
    history = with_sequence_columns(
        records,
        [KEY],
        VERSION_COLUMNS,
        previous=["content"],
        following=["published_at"],
    )
    is_first = col("position") == 1
    is_unchanged = col("same")
    history = materialize(
        history.select(
            KEY,
            *VERSION_COLUMNS,
            "position",
            "next_published_at",
            (col("content") == col("previous_content")).alias("same"),
            when(is_first, col("content")).alias("content"),
        ),
        "history",
    )
    first_versions = _compare_with_export(history.where(is_first).drop("same"), tickets)
    return first_versions.unionByName(history.where(~is_first)).select(
        "feed_id",
        KEY,
        col("position").cast("int").alias("version"),
        "published_at",
        col("next_published_at").alias("replaced_at"),
        when(is_unchanged, "unchanged")
        .when(~is_unchanged, "changed")
        .otherwise("new")
        .alias("outcome"),
    )


def feed_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each ticket's version history, classifying records as new, changed or unchanged.

    A ticket's first record is compared with the export, and each later one with its predecessor.
    """
    tickets = read_table(spark, data_dir, "tickets")
    return build_version_history(tickets, read_table(spark, data_dir, "ticket_feed"))


def corrected_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feed corrections per column to identify the least reliable columns in the export.

    Each distinct exported row is compared with the latest feed record for its key, if any. Changes
    are counted as filled (null to value), blanked (value to null) or replaced (different value).
    """
    feed = read_table(spark, data_dir, "ticket_feed")
    exported = _get_exported_payloads(
        read_table(spark, data_dir, "tickets"), feed.select(KEY).distinct()
    )
    payload_columns = exported.schema["content"].dataType.names

    def count_changes(name: str) -> dict[str, Column | str]:
        old, new = col("content")[name], col(name)
        return {
            "column_name": name,
            "n_compared": count("*"),
            "n_filled": count_if(old.isNull() & new.isNotNull()),
            "n_blanked": count_if(old.isNotNull() & new.isNull()),
            "n_replaced": count_if(old != new),
        }

    joined = lookup_each(exported, [(get_latest_versions(feed), [KEY])])
    return joined.select(explode_records(map(count_changes, payload_columns)))


def reporting_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the publication delay of new tickets per issuing precinct, in whole hours.

    A ticket is new if its summons number is not in the export, and only its first record is used.
    Records without a known precinct, a date or a valid time are excluded. ``n_early`` counts
    records published before their issue time, which indicates a data error. ``n`` and the exact
    quantiles cover the remaining records.
    """
    feed = read_table(spark, data_dir, "ticket_feed").where(isnotnull(KEY))
    delay = (col("published_at") - issued_at()).alias("delay")
    first_version = F.min(struct(*VERSION_COLUMNS, "issuer_precinct", delay)).alias(
        "first"
    )
    ticket_keys = read_table(spark, data_dir, "tickets").select(KEY)
    existing_keys = lookup(
        ticket_keys, feed.select(KEY).distinct(), [KEY], "semi"
    ).distinct()
    new_tickets = (
        feed.groupBy(KEY)
        .agg(first_version)
        .join(existing_keys, KEY, "anti")
        .select("first.*")
    )

    valid_tickets = new_tickets.where(
        is_known_precinct("issuer_precinct") & isnotnull("delay")
    )
    whole_hours = col("delay").cast("interval hour").cast("bigint")
    delay_hours = when(col("delay") >= timedelta(0), whole_hours).alias("hours")
    return quantiles(
        count_by(valid_tickets, "issuer_precinct", delay_hours),
        "issuer_precinct",
        "hours",
        {"median_hours": 0.5, "p90_hours": 0.9},
        total(isnotnull("hours")).alias("n"),
        total(isnull("hours")).alias("n_early"),
    )


def _payload_struct() -> Column:
    """Pack the non-key ticket columns into a struct for null-safe comparison."""
    return struct(*(name for name in TICKET_COLUMNS if name != KEY)).alias("content")


def _get_exported_payloads(tickets: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the distinct exported payloads for the given summons numbers."""
    return (
        lookup(tickets, keys, [KEY], "semi").select(KEY, _payload_struct()).distinct()
    )


def _compare_with_export(first_versions: DataFrame, tickets: DataFrame) -> DataFrame:
    """Add ``same``: whether any exported row equals the record, or null if none shares its key."""
    exported = _get_exported_payloads(tickets, first_versions.select(KEY))
    feed_payloads = first_versions.select(KEY, "content", lit(True).alias("repeated"))
    matches_by_key = (
        exported.join(feed_payloads, [KEY, "content"], "left")
        .groupBy(KEY)
        .agg((count("repeated") > 0).alias("same"))
    )
    return first_versions.join(matches_by_key, KEY, "left")
