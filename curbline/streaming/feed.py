"""Streaming jobs for the ticket feed, which delivers at least once and up to weeks out of order."""

from collections.abc import Iterator
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, datediff, isnull, lit, window
from pyspark.sql.streaming import StreamingQuery

from curbline.functions.tickets import is_known_precinct
from curbline.operators.counting import count_by
from curbline.plans.ticket_store import TicketStore
from curbline.schema import (
    PLACEHOLDER_STATE,
    TABLE_SCHEMAS,
    TICKET_COLUMNS,
    UNKNOWN_PRECINCT,
)
from curbline.sources.tables import read_table, stream_table
from curbline.storage.scratch import scratch_path
from curbline.streaming import sinks

# A ticket is overdue if it is published more than this many days after it was issued.
REPORTING_DAYS = 7


def deduplicate_feed(records: DataFrame) -> DataFrame:
    """Deduplicate a stream by ``feed_id``, no matter how late a duplicate arrives.

    Every ID is kept in state, so run the stream with ``sinks.with_state_on_disk``. Spark's
    streaming deduplication has no map-side step, so each task deduplicates locally first. This
    keeps a repeatedly redelivered record from overloading the single task that handles its ID.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(batch["feed_id"].to_numpy(), return_index=True)
            yield batch.take(first_indices)

    return records.mapInArrow(deduplicate_batches, records.schema).dropDuplicates(
        ["feed_id"]
    )


def start_feed_log(
    feed: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Append every record of a feed stream to a stored log exactly once."""
    return sinks.append_rows(
        sinks.with_state_on_disk(deduplicate_feed(feed)), output, every
    )


def read_feed_log(spark: SparkSession, output: str) -> DataFrame:
    """Read the records that ``start_feed_log`` has written so far."""
    return spark.read.schema(TABLE_SCHEMAS["ticket_feed"]).parquet(
        sinks.appended_path(output)
    )


def stream_feed_dedup(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Deduplicate the at-least-once feed into a stored log with every record exactly once."""
    output = output or scratch_path(spark, "feed_log")
    start_feed_log(
        stream_table(spark, data_dir, "ticket_feed"), output
    ).awaitTermination()
    return read_feed_log(spark, output)


def start_feed_upsert(
    feed: DataFrame, tickets: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Upsert each micro-batch of the feed into a ``TicketStore`` initialized from ``tickets``."""

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        TicketStore(batch_df.sparkSession, output).merge(batch_df)

    TicketStore(tickets.sparkSession, output).create(tickets)
    return sinks.for_each_batch(feed, upsert_batch, output, every)


def stream_feed_upsert(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Incrementally update the stored ticket table, reading only new feed files."""
    output = output or scratch_path(spark, "ticket_store")
    feed = stream_table(spark, data_dir, "ticket_feed")
    start_feed_upsert(
        feed, read_table(spark, data_dir, "tickets"), output
    ).awaitTermination()
    return TicketStore(spark, output).read()


def start_quality_monitor(
    feed: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Publish data quality failure counts per publication hour after each micro-batch."""
    delay_days = datediff(col("published_at").cast("date"), "issue_date")
    precincts = [col("violation_precinct"), col("issuer_precinct")]
    quality_flags = {
        "n_with_null": reduce(or_, map(isnull, TICKET_COLUMNS)),
        "n_bad_state": col("registration_state") == PLACEHOLDER_STATE,
        "n_zero_precinct": lit(UNKNOWN_PRECINCT).isin(precincts),
        "n_overdue": delay_days > REPORTING_DAYS,
    }
    hourly_counts = (
        deduplicate_feed(
            feed.withColumns(quality_flags).select(
                "feed_id", "published_at", *quality_flags
            )
        )
        .groupBy(window("published_at", "1 hour").start.alias("hour_start"))
        .agg(
            count("*").alias("n"),
            *(count_if(name).alias(name) for name in quality_flags)
        )
    )
    return sinks.publish_totals(sinks.with_state_on_disk(hourly_counts), output, every)


def stream_quality_monitor(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Count the feed records with missing values, placeholders or late reporting, per hour."""
    output = output or scratch_path(spark, "quality_monitor")
    start_quality_monitor(
        stream_table(spark, data_dir, "ticket_feed"), output
    ).awaitTermination()
    return sinks.read_totals(spark, output)


def start_precinct_load(
    feed: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Publish record counts per issuing precinct over 24-hour windows sliding every six hours."""
    known_precinct_feed = feed.where(is_known_precinct("issuer_precinct"))
    records = deduplicate_feed(
        known_precinct_feed.select("feed_id", "published_at", "issuer_precinct")
    )
    window_start = window("published_at", "24 hours", "6 hours").start.alias(
        "window_start"
    )
    precinct_counts = count_by(records, window_start, "issuer_precinct")
    return sinks.publish_totals(
        sinks.with_state_on_disk(precinct_counts), output, every
    )


def stream_precinct_load(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Track how many records each issuing precinct reported over sliding 24-hour windows."""
    output = output or scratch_path(spark, "precinct_load")
    start_precinct_load(
        stream_table(spark, data_dir, "ticket_feed"), output
    ).awaitTermination()
    return sinks.read_totals(spark, output)
