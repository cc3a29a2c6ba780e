"""Bucketed tables whose incremental write cost scales with batch size rather than table size.

Rows are sorted by key bucket, so a scan for a batch's buckets can skip all other data. A batch only
appends *pending* (delta) rows. Compaction merges them into the *settled* (base) rows of buckets
that reach the rewrite threshold, and leaves the base files of all other buckets untouched.
"""

from collections import defaultdict
from collections.abc import Callable, Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, shiftright, xxhash64, zeroifnull
from pyspark.sql.types import StructType

from curbline.operators.counting import count_by
from curbline.operators.reshape import union_by_name
from curbline.sources.local import collect_small, inline_table
from curbline.storage.commits import SNAPSHOT_EVERY, Commit, CommitLog

NUM_BUCKETS = 4096

# A bucket is rewritten once its ratio of delta rows to base rows reaches this threshold.
REWRITE_SHARE = 0.02

# Sequential IDs are bucketed in ranges of 2^10, so that new IDs touch few buckets.
_RUN_BITS = 10

# Data skipping works on whole row groups and pages, so both are kept small.
_PARQUET_OPTIONS = {
    "parquet.block.size": 16 * 2**20,
    "parquet.page.row.count.limit": 2048,
}

_BUCKET_MANIFEST_SCHEMA = "table string, bucket int, commit string, n bigint"


def serial_bucket(column: str) -> Column:
    """Return the bucket for a sequential ID."""
    return pmod(shiftright(zeroifnull(column), _RUN_BITS), lit(NUM_BUCKETS)).cast("int")


def hashed_bucket(*columns: str) -> Column:
    """Return the hash bucket for an arbitrary key."""
    return pmod(xxhash64(*columns), lit(NUM_BUCKETS)).cast("int")


@dataclass(frozen=True)
class TableLayout:
    """A table's schema, bucket expression and ``fold``, which merges rows during compaction."""

    schema: StructType
    bucket: Column
    fold: Callable[[DataFrame], DataFrame]


class BucketedTables:
    """A group of bucketed tables under one path that are updated atomically."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layouts: Mapping[str, TableLayout],
        compact_after: int = SNAPSHOT_EVERY,
    ):
        self._log = CommitLog(spark, path)
        self._layouts = layouts
        self._compact_after = compact_after
        self._homes_of: tuple[Commit | None, dict] = (None, {})

    def exist(self) -> bool:
        """Return whether any commit has been published."""
        return bool(self._log.current())

    def create(self, **tables: DataFrame) -> None:
        """Publish the initial base rows, unless the tables already exist."""
        if not self.exist():
            with self._log.snapshot() as commit:
                manifest = {
                    name: self._settle(commit, name, df) for name, df in tables.items()
                }
                self._write_homes(commit, manifest)

    @contextmanager
    def batch(self) -> Iterator[Callable[[str, DataFrame], DataFrame]]:
        """Yield a function to call once per table, which appends rows and returns them as stored."""
        with self._log.addition() as commit:
            yield lambda name, df: self._write(commit, "pending", name, df).drop(
                "key_bucket"
            )
        if (
            sum(not commit.is_snapshot for commit in self._log.current())
            >= self._compact_after
        ):
            self.compact()

    def buckets_of(self, table: str, df: DataFrame) -> set[int]:
        """Return the buckets of ``table`` that the keys in ``df`` map to."""
        return {
            bucket
            for (bucket,) in collect_small(df.select(self._bucket(table)).distinct())
        }

    def read(self, table: str, buckets: Collection[int] | None = None) -> DataFrame:
        """Read the base and delta rows of the given buckets, or of all buckets by default."""
        return self.settled(table, buckets).unionByName(self.pending(table, buckets))

    def settled(self, table: str, buckets: Collection[int] | None = None) -> DataFrame:
        """Read each bucket's base rows from the commit that last wrote them."""
        buckets_by_path = defaultdict(list)
        for bucket, (commit, _) in self._homes().get(table, {}).items():
            if buckets is None or bucket in buckets:
                buckets_by_path[f"{self._log.path}/{commit}/settled_{table}"].append(
                    bucket
                )
        scans = [
            self._scan(table, [path], bucket_ids)
            for path, bucket_ids in buckets_by_path.items()
        ]
        return union_by_name(scans or [self._scan(table, [], None)])

    def pending(self, table: str, buckets: Collection[int] | None = None) -> DataFrame:
        """Read the delta rows appended since their bucket was last rewritten."""
        # The initial snapshot published by ``create`` is the only commit without delta tables.
        delta_commits = [
            c for c in self._log.current() if c.number > 0 or not c.is_snapshot
        ]
        return self._scan(
            table,
            [commit.path(f"pending_{table}") for commit in delta_commits],
            buckets,
        )

    def compact(self, rewrite_share: float = REWRITE_SHARE) -> None:
        """Merge all batches, rewriting buckets whose delta-to-base ratio reaches the threshold."""
        manifest = {
            table: dict(self._homes().get(table, {})) for table in self._layouts
        }
        with self._log.snapshot() as commit:
            for table, layout in self._layouts.items():
                delta_counts = dict(
                    collect_small(count_by(self.pending(table), self._bucket(table)))
                )
                base_counts = {bucket: n for bucket, (_, n) in manifest[table].items()}
                to_rewrite = {
                    b
                    for b, n in delta_counts.items()
                    if n >= rewrite_share * base_counts.get(b, 0)
                }
                unchanged = {
                    b: entry
                    for b, entry in manifest[table].items()
                    if b not in to_rewrite
                }
                rewritten = self._settle(
                    commit, table, layout.fold(self.read(table, to_rewrite))
                )
                manifest[table] = unchanged | rewritten
                remaining_deltas = layout.fold(
                    self.pending(table, delta_counts.keys() - to_rewrite)
                )
                self._write(commit, "pending", table, remaining_deltas)
            self._write_homes(commit, manifest)

    def superseded(self) -> list[str]:
        """Return the obsolete paths that no new reader needs and that may be removed."""
        referenced = {
            commit
            for entries in self._homes().values()
            for commit, _ in entries.values()
        }
        return self._log.superseded(keep=referenced)

    def _bucket(self, table: str) -> Column:
        return self._layouts[table].bucket.alias("key_bucket")

    def _homes(self) -> dict[str, dict[int, tuple[str, int]]]:
        """Return the manifest, mapping each table and bucket to its base commit and row count."""
        snapshot = next(
            (commit for commit in self._log.current() if commit.is_snapshot), None
        )
        if snapshot != self._homes_of[0]:
            manifest = defaultdict(dict)
            for table, bucket, *entry in collect_small(
                self._log.read("homes", [snapshot], _BUCKET_MANIFEST_SCHEMA)
            ):
                manifest[table][bucket] = tuple(entry)
            self._homes_of = (snapshot, manifest)
        return self._homes_of[1]

    def _write_homes(
        self, commit: Commit, manifest: Mapping[str, Mapping[int, tuple]]
    ) -> None:
        rows = [
            (table, b, *entry)
            for table, entries in manifest.items()
            for b, entry in entries.items()
        ]
        commit.write(
            "homes",
            inline_table(self._log.spark, rows, _BUCKET_MANIFEST_SCHEMA).coalesce(1),
        )

    def _settle(
        self, commit: Commit, table: str, df: DataFrame
    ) -> dict[int, tuple[str, int]]:
        base_counts = count_by(self._write(commit, "settled", table, df), "key_bucket")
        return {bucket: (commit.name, n) for bucket, n in collect_small(base_counts)}

    def _write(
        self, commit: Commit, state: str, table: str, df: DataFrame
    ) -> DataFrame:
        # Rebalancing coalesces small buckets into one file and splits those skewed by a hot key.
        df = df.select(*self._layouts[table].schema.names, self._bucket(table))
        sorted_df = df.hint("rebalance", "key_bucket").sortWithinPartitions(
            "key_bucket"
        )
        return commit.write(f"{state}_{table}", sorted_df, **_PARQUET_OPTIONS)

    def _scan(
        self, table: str, paths: list[str], buckets: Collection[int] | None
    ) -> DataFrame:
        schema = self._layouts[table].schema
        if not paths or (buckets is not None and not buckets):
            return inline_table(self._log.spark, [], schema)
        file_schema = StructType(list(schema)).add("key_bucket", "integer")
        df = self._log.spark.read.load(paths, "parquet", file_schema)
        if buckets is not None:
            df = df.where(f"key_bucket IN ({', '.join(map(str, sorted(buckets)))})")
        return df.drop("key_bucket")
