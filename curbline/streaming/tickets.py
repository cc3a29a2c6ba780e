"""Streaming ticket jobs: CSV export ingestion, running rankings and running revenue totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, isnotnull, lit
from pyspark.sql.streaming import StreamingQuery

from curbline.operators.counting import count_by
from curbline.operators.pricing import money_as_double
from curbline.operators.ranking import top_items_per_group
from curbline.operators.skew import broadcast_if_few_rows
from curbline.plans.revenue import with_district_and_fine
from curbline.plans.time_of_day import DAY_PART_AND_CODE, with_day_part
from curbline.schema import REPORT_YEAR
from curbline.sources import csv_exports
from curbline.sources.tables import filter_by_year, read_table, stream_table
from curbline.storage.commits import CommitLog
from curbline.storage.scratch import scratch_path
from curbline.streaming import sinks


def start_export_ingest(
    lines: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Ingest a stream of export lines, storing valid ones as typed tickets and quarantining the rest.

    Both outputs are partitions of one table, so each micro-batch commits to them atomically.
    """
    return sinks.append_rows(csv_exports.parse_lines(lines), output, every, "status")


def read_ingested(spark: SparkSession, output: str) -> csv_exports.LoadedExports:
    """Read the tickets and quarantined lines that ``start_export_ingest`` has written so far."""
    lines = spark.read.schema(csv_exports.PARSED_LINES_SCHEMA).parquet(
        sinks.appended_path(output)
    )
    return csv_exports.LoadedExports(lines)


def stream_csv_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Load the CSV exports that have landed since the last run, and count tickets per file and day.

    Reads the files in ``folder``, defaulting to the archived exports. Archived exports are restored
    once, under ``output``, so that a resumed stream monitors the same files.
    """
    output = output or scratch_path(spark, "ingest")
    folder = folder or _ensure_exports_restored(spark, data_dir, output)
    start_export_ingest(
        csv_exports.stream_lines(spark, folder), output
    ).awaitTermination()
    return count_by(
        read_ingested(spark, output).tickets("file_name"), "file_name", "issue_date"
    )


def start_top_codes_by_day_part(
    tickets: DataFrame, year: int, depth: int, output: str, every: str | None = None
) -> StreamingQuery:
    """Publish the top violation codes per day part after each micro-batch of a ticket stream."""
    counts = count_by(with_day_part(filter_by_year(tickets, year)), *DAY_PART_AND_CODE)
    return sinks.publish_totals(
        sinks.with_small_state(counts),
        output,
        every,
        lambda batch_df: top_items_per_group(batch_df, *DAY_PART_AND_CODE, depth),
    )


def stream_top_codes_by_day_part(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = REPORT_YEAR,
    depth: int = 3,
    output: str | None = None,
) -> DataFrame:
    """Update the top violation codes per day part as tickets arrive."""
    output = output or scratch_path(spark, "day_part_leaders")
    tickets = stream_table(spark, data_dir, "tickets")
    start_top_codes_by_day_part(tickets, year, depth, output).awaitTermination()
    return sinks.read_totals(spark, output)


def start_daily_revenue(
    tickets: DataFrame,
    fines: DataFrame,
    precincts: DataFrame,
    output: str,
    every: str | None = None,
) -> StreamingQuery:
    """Publish ticket counts and estimated revenue per day and district after each micro-batch."""
    # Broadcast to avoid a shuffle: streaming queries get no AQE skew handling for hot precincts.
    fines = broadcast_if_few_rows(fines)
    precincts = broadcast_if_few_rows(precincts)
    totals = (
        with_district_and_fine(tickets.where(isnotnull("issue_date")), fines, precincts)
        .groupBy("issue_date", "district")
        .agg(
            count("*").alias("n"),
            count("avg_fine").alias("n_priced"),
            coalesce(F.sum("avg_fine"), lit(0)).alias("amount"),
        )
    )
    return sinks.publish_totals(
        sinks.with_small_state(totals), output, every, money_as_double
    )


def stream_daily_revenue(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Keep a running estimate of fine revenue per day and district as tickets arrive."""
    output = output or scratch_path(spark, "daily_revenue")
    start_daily_revenue(
        stream_table(spark, data_dir, "tickets"),
        read_table(spark, data_dir, "fines"),
        read_table(spark, data_dir, "precincts"),
        output,
    ).awaitTermination()
    return sinks.read_totals(spark, output)


def _ensure_exports_restored(spark: SparkSession, data_dir: str, output: str) -> str:
    commit_log = CommitLog(spark, output)
    if not commit_log.current():
        with commit_log.snapshot() as commit:
            lines = read_table(spark, data_dir, "ticket_lines")
            csv_exports.restore_files(lines, commit.path("exports"))
    return commit_log.current()[0].path("exports")
