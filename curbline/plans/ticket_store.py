"""Persistent tables updated incrementally from the ticket feed.

Each feed record is a full version of one ticket. The latest version replaces all rows with its
summons number. Conflicts are resolved by version rather than arrival order, so updates are
idempotent and order-independent: after an interruption, replay any batch that may not have committed.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct, trunc, when
from pyspark.sql.types import StructType

from curbline.operators.counting import roll_up_counts
from curbline.operators.reshape import union_by_name
from curbline.operators.skew import lookup
from curbline.schema import TABLE_SCHEMAS, TICKET_COLUMNS
from curbline.storage.bucketed import (
    NUM_BUCKETS,
    REWRITE_SHARE,
    BucketedTables,
    TableLayout,
    serial_bucket,
)
from curbline.storage.commits import SNAPSHOT_EVERY

KEY = "summons_number"
VERSION_COLUMNS = ("published_at", "feed_id")

_FEED_SCHEMA = TABLE_SCHEMAS["ticket_feed"]


def get_latest_versions(records: DataFrame) -> DataFrame:
    """Return the latest record for each summons number, dropping records with a null key."""
    value_cols = [
        name for name in records.columns if name != KEY and name not in VERSION_COLUMNS
    ]
    latest = F.max(struct(*VERSION_COLUMNS, *value_cols)).alias("latest")
    return records.dropna(subset=KEY).groupBy(KEY).agg(latest).select(KEY, "latest.*")


class TicketStore:
    """A merge-on-read ticket table, stored as base rows plus pending changes.

    A merge writes only its own batch, regardless of table size, and changes are applied at read
    time. Every ``compact_after`` merges, compaction rewrites only the buckets (ranges of summons
    numbers) that have changed substantially.
    """

    def __init__(
        self, spark: SparkSession, path: str, compact_after: int = SNAPSHOT_EVERY
    ):
        layouts = {
            "tickets": TableLayout(_FEED_SCHEMA, serial_bucket(KEY), _get_current_rows),
            "set_aside": TableLayout(
                _FEED_SCHEMA, serial_bucket("feed_id"), lambda rows: rows.distinct()
            ),
        }
        self._path = path
        self._tables = BucketedTables(spark, path, layouts, compact_after)

    def create(self, tickets: DataFrame) -> None:
        """Create the table from ``tickets`` if it does not already exist."""
        self._tables.create(tickets=_with_null_version(tickets))

    def merge(self, batch: DataFrame) -> None:
        """Upsert a batch of feed records, quarantining those with a null summons number."""
        self._require_table()
        with self._tables.batch() as append:
            append("tickets", get_latest_versions(batch))
            append("set_aside", batch.where(isnull(KEY)))

    def compact(self, rewrite_share: float = REWRITE_SHARE) -> None:
        """Rewrite buckets whose fraction of changed rows reaches ``rewrite_share`` (0: any change)."""
        self._require_table()
        self._tables.compact(rewrite_share)

    def read(self) -> DataFrame:
        """Return the current tickets with their source ``feed_id`` (null if never updated).

        Buckets without pending changes are only scanned, and only changed keys are aggregated.
        """
        self._require_table()
        changes = self._tables.pending("tickets")
        changed_buckets = self._tables.buckets_of("tickets", changes)
        changed_keys = _numbers(changes)
        base_rows = self._tables.settled("tickets", changed_buckets)
        existing_versions = lookup(
            base_rows.where(isnotnull("feed_id")), changed_keys, [KEY], "semi"
        )
        parts = [
            self._tables.settled("tickets", set(range(NUM_BUCKETS)) - changed_buckets),
            lookup(base_rows, changed_keys, [KEY], "anti"),
            get_latest_versions(changes.unionByName(existing_versions)),
        ]
        return union_by_name(parts).select(*TICKET_COLUMNS, "feed_id")

    def set_aside(self) -> DataFrame:
        """Return the distinct feed records quarantined for having a null summons number."""
        return self._tables.read("set_aside").distinct()

    def superseded(self) -> list[str]:
        """Return obsolete paths that new readers do not need and that can be deleted."""
        return self._tables.superseded()

    def _require_table(self) -> None:
        if not self._tables.exist():
            raise FileNotFoundError(
                f"No ticket table has been created under {self._path}"
            )


class MonthlyCounts:
    """Materialized ticket counts per month and code, maintained incrementally.

    A narrow ledger records each summons number's contribution to the counts. A newer version of a
    ticket appends reversals of its old entries and one new entry, and only those deltas are
    applied to the counts. A batch reads only the ledger buckets that contain its keys.
    """

    _CELL = ("month_start", "violation_code")

    def __init__(
        self, spark: SparkSession, path: str, compact_after: int = SNAPSHOT_EVERY
    ):
        counts_ddl = "month_start date, violation_code bigint, n bigint"
        ledger_ddl = (
            f"{KEY} bigint, published_at timestamp_ntz, feed_id bigint, {counts_ddl}"
        )
        layouts = {
            "ledger": TableLayout(
                StructType.fromDDL(ledger_ddl), serial_bucket(KEY), _sum_deltas
            ),
            "counts": TableLayout(StructType.fromDDL(counts_ddl), lit(0), _sum_deltas),
        }
        self._tables = BucketedTables(spark, path, layouts, compact_after)

    def create(self, tickets: DataFrame) -> None:
        """Initialize the ledger and counts from ``tickets`` if they do not already exist."""
        ledger = self._entries(_with_null_version(tickets))
        self._tables.create(
            ledger=ledger.dropna(subset=KEY), counts=roll_up_counts(ledger, *self._CELL)
        )

    def refresh(self, batch: DataFrame) -> None:
        """Update the ledger and counts from a batch of feed records."""
        with self._tables.batch() as append:
            append(
                "counts",
                roll_up_counts(append("ledger", self._differences(batch)), *self._CELL),
            )

    def read(self) -> DataFrame:
        """Return the current counts."""
        return _sum_deltas(self._tables.read("counts"))

    def superseded(self) -> list[str]:
        """Return obsolete paths that new readers do not need and that can be deleted."""
        return self._tables.superseded()

    def _differences(self, batch: DataFrame) -> DataFrame:
        """Compute ledger deltas for tickets in the batch that are new or have a newer version."""
        incoming = get_latest_versions(self._entries(batch))
        ledger = self._tables.read("ledger", self._tables.buckets_of("ledger", batch))
        existing_entries = _sum_deltas(lookup(ledger, _numbers(batch), [KEY], "semi"))
        reversals = existing_entries.withColumn("n", -col("n"))

        # A null version sorts first, so any feed record is newer than the original export.
        version = struct(*VERSION_COLUMNS)
        key_window = Window.partitionBy(KEY)
        incoming_version = F.max(when(col("n") > 0, version)).over(key_window)
        existing_version = F.max(when(col("n") < 0, version)).over(key_window)
        return (
            incoming.unionByName(reversals)
            .withColumn(
                "is_newer",
                existing_version.isNull() | (incoming_version > existing_version),
            )
            .where("is_newer")
            .drop("is_newer")
        )

    @staticmethod
    def _entries(records: DataFrame) -> DataFrame:
        month_start = trunc("issue_date", "month").alias("month_start")
        increment = lit(1).cast("bigint").alias("n")
        return records.select(
            KEY, month_start, "violation_code", *VERSION_COLUMNS, increment
        )


def _numbers(rows: DataFrame) -> DataFrame:
    return rows.select(KEY).distinct()


def _get_current_rows(rows: DataFrame) -> DataFrame:
    """Return the latest feed record per key, plus exported rows with no matching feed record."""
    feed_records = rows.where(isnotnull("feed_id"))
    unchanged_rows = lookup(
        rows.where(isnull("feed_id")), _numbers(feed_records), [KEY], "anti"
    )
    return unchanged_rows.unionByName(get_latest_versions(feed_records))


def _sum_deltas(entries: DataFrame) -> DataFrame:
    keys = [name for name in entries.columns if name != "n"]
    return roll_up_counts(entries, *keys).where(col("n") != 0)


def _with_null_version(tickets: DataFrame) -> DataFrame:
    return tickets.withColumns(
        {
            "published_at": lit(None).cast("timestamp_ntz"),
            "feed_id": lit(None).cast("bigint"),
        }
    )
