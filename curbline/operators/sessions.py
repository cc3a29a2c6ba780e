"""Sessionization with exact distinct counts, for keys with too many events for one task.

Events are bucketed by time using the session timeout as the bucket width, so a bucket never spans
two sessions. They are first pre-aggregated into *activity*: the time range and item count per key
and bucket, split by the bucket in which those items were last seen. Sessions are derived from the
activity alone, whose size per key is bounded by the time range rather than the event count.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, isnull, lag, lit, when

from curbline.functions.dates import epoch_seconds
from curbline.operators.counting import total


@dataclass(frozen=True)
class Sessionizer:
    """Groups each key's events into sessions, with at most ``max_gap`` between consecutive events.

    ``time`` is a timestamp column without time zone. ``item`` is the column whose distinct values
    are counted per session.
    """

    keys: Sequence[str]
    time: str
    item: str
    max_gap: timedelta

    def activity(self, events: DataFrame) -> DataFrame:
        """Aggregate events into activity. Duplicate events do not affect the result."""
        return self.combined(self._visits(events))

    def added_activity(self, events: DataFrame, prior_events: DataFrame) -> DataFrame:
        """Compute the activity delta for new events, given ``prior_events`` for the same items."""
        retractions = self._visits(prior_events).withColumn("n", -col("n"))
        return self.combined(
            self._visits(events.unionByName(prior_events)).unionByName(retractions)
        )

    def combined(self, activity: DataFrame) -> DataFrame:
        """Merge partial activity aggregates."""
        return activity.groupBy(*self.keys, "bucket", "last_seen").agg(
            *_session_bounds(), total().alias("n")
        )

    def sessions(self, activity: DataFrame) -> DataFrame:
        """Return each session's keys, ``start``, ``end`` and distinct item count ``n_items``."""
        window = Window.partitionBy(*self.keys).orderBy("start", "last_seen")
        previous_end = F.max("end").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        gap = epoch_seconds(col("start")) - epoch_seconds(previous_end)
        start_marker = when(gap.isNull() | (gap > self._gap_seconds), col("bucket"))
        first_bucket = F.max("opens").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )
        # Count each item only at its first occurrence in the session.
        is_first = isnull("last_seen") | (col("last_seen") < col("first_bucket"))
        return (
            activity.withColumn("opens", start_marker)
            .withColumn("first_bucket", first_bucket)
            .groupBy(*self.keys, "first_bucket")
            .agg(*_session_bounds(), total(is_first).alias("n_items"))
            .drop("first_bucket")
        )

    @property
    def _gap_seconds(self) -> int:
        return int(self.max_gap.total_seconds())

    def _visits(self, events: DataFrame) -> DataFrame:
        """Aggregate events to one row per key, item and time bucket."""
        bucket = floor(epoch_seconds(col(self.time)) / self._gap_seconds).cast("bigint")
        item_window = Window.partitionBy(*self.keys, self.item).orderBy("bucket")
        return (
            events.groupBy(*self.keys, self.item, bucket.alias("bucket"))
            .agg(F.min(self.time).alias("start"), F.max(self.time).alias("end"))
            .withColumns({"last_seen": lag("bucket").over(item_window), "n": lit(1)})
        )


def _session_bounds() -> list[Column]:
    return [F.min("start").alias("start"), F.max("end").alias("end")]
