"""Streaming alerts on spells: sessions of tickets issued to one vehicle in quick succession.

A record may arrive weeks late and merge two spells, and a fleet's spell may never end, so a
vehicle's history is too large for a state store row. It is stored in two narrow tables instead:
every feed event (``sightings``) and a per-vehicle summary (``activity``). Each micro-batch reads
only the buckets for its own summons numbers and vehicles, appends the delta and recomputes those
vehicles' spells. Duplicate records do not affect the result, so replaying a batch is idempotent.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from curbline.operators.sessions import Sessionizer
from curbline.operators.skew import lookup
from curbline.schema import TABLE_SCHEMAS, VEHICLE_KEY
from curbline.sources.local import inline_table
from curbline.sources.tables import stream_table
from curbline.storage.bucketed import (
    BucketedTables,
    TableLayout,
    hashed_bucket,
    serial_bucket,
)
from curbline.storage.commits import SNAPSHOT_EVERY
from curbline.storage.scratch import materialize, scratch_path
from curbline.streaming import sinks

MAX_GAP = timedelta(hours=72)
MIN_TICKETS = 3

_SIGHTING = (*VEHICLE_KEY, "summons_number", "published_at")
_SPELLS = Sessionizer(VEHICLE_KEY, "published_at", "summons_number", MAX_GAP)


def start_spell_alerts(
    feed: DataFrame,
    output: str,
    every: str | None = None,
    compact_after: int = SNAPSHOT_EVERY,
) -> StreamingQuery:
    """Start a query that publishes spell alerts for the vehicles in each micro-batch."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        _add_sightings(
            open_spell_tables(batch_df.sparkSession, output, compact_after),
            batch_df,
            batch_id,
        )

    return sinks.for_each_batch(
        feed.select(*_SIGHTING).dropna(), process_batch, output, every
    )


def open_spell_tables(
    spark: SparkSession, output: str, compact_after: int = SNAPSHOT_EVERY
) -> BucketedTables:
    """Open the state tables. Sightings are bucketed by summons number to avoid skew from fleets."""
    sightings = inline_table(spark, [], TABLE_SCHEMAS["ticket_feed"]).select(*_SIGHTING)
    activity = _SPELLS.activity(sightings)
    summons_bucket = serial_bucket("summons_number")
    vehicle_bucket = hashed_bucket(*VEHICLE_KEY)
    layouts = {
        "sightings": TableLayout(
            sightings.schema, summons_bucket, lambda df: df.distinct()
        ),
        "activity": TableLayout(activity.schema, vehicle_bucket, _SPELLS.combined),
        "alerts": TableLayout(
            _build_spell_alerts(activity, 0).schema, vehicle_bucket, _get_latest_alerts
        ),
    }
    return BucketedTables(spark, output, layouts, compact_after)


def read_spell_alerts(spark: SparkSession, output: str) -> DataFrame:
    """Read each vehicle's latest alerts. Spells only grow, so alerts are never retracted."""
    return _get_latest_alerts(open_spell_tables(spark, output).read("alerts")).drop(
        "as_of"
    )


def stream_repeat_offender_spells(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Alert on vehicles with three or more tickets, each within 72 hours of the previous one."""
    output = output or scratch_path(spark, "spells")
    start_spell_alerts(
        stream_table(spark, data_dir, "ticket_feed"), output
    ).awaitTermination()
    return read_spell_alerts(spark, output)


def _add_sightings(tables: BucketedTables, batch_df: DataFrame, batch_id: int) -> None:
    has_history = tables.exist()
    with tables.batch() as append:
        sightings = append("sightings", batch_df)

        def read_matching_rows(table_name: str, *join_keys: str) -> DataFrame:
            candidates = tables.read(
                table_name, tables.buckets_of(table_name, sightings)
            )
            return lookup(
                candidates, sightings.select(*join_keys).distinct(), join_keys, "semi"
            )

        if has_history:
            existing_sightings = materialize(
                read_matching_rows("sightings", *VEHICLE_KEY, "summons_number"),
                "recalled",
            )
            activity_delta = append(
                "activity", _SPELLS.added_activity(sightings, existing_sightings)
            )
            activity = _SPELLS.combined(
                activity_delta.unionByName(read_matching_rows("activity", *VEHICLE_KEY))
            )
        else:
            activity = append("activity", _SPELLS.activity(sightings))
        append("alerts", _build_spell_alerts(activity, batch_id))


def _get_latest_alerts(alerts: DataFrame) -> DataFrame:
    """Return each vehicle's latest alerts, deduplicating any republished by a replayed batch."""
    with_latest_batch = alerts.withColumn(
        "latest", F.max("as_of").over(Window.partitionBy(*VEHICLE_KEY))
    )
    return (
        with_latest_batch.where(col("as_of") == col("latest")).drop("latest").distinct()
    )


def _build_spell_alerts(activity: DataFrame, batch_id: int) -> DataFrame:
    spells = _SPELLS.sessions(activity).withColumn(
        "as_of", lit(batch_id).cast("bigint")
    )
    column_mapping = {
        "start": "spell_start",
        "end": "spell_end",
        "n_items": "n_tickets",
    }
    return spells.where(col("n_items") >= MIN_TICKETS).withColumnsRenamed(
        column_mapping
    )
