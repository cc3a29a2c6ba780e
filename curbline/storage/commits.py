"""Atomic commits for Parquet tables.

Each attempt writes to its own folder, then commits it by creating an empty marker file.
Nothing is renamed, overwritten or deleted, so this is safe on object stores, readers never see
partial results, and an interrupted job can simply be rerun. Use one writer per path at a time.
"""

from collections.abc import Collection, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager, nullcontext
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from curbline.storage import files

# Markers are sharded into subfolders, so finding the latest does not require listing them all.
_MARKERS = "_committed"
_MARKERS_PER_FOLDER = 1000

# Number of commits that may accumulate before the writer compacts them into a snapshot.
SNAPSHOT_EVERY = 50

# Unless a task can keep a file open for each partition, it sorts all its rows before writing.
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_OPEN_FILES = 8


@dataclass(frozen=True)
class Commit:
    """A set of tables published atomically. A snapshot supersedes all earlier commits."""

    number: int
    is_snapshot: bool
    folder: str

    @property
    def name(self) -> str:
        """The name shared by the commit's folder and marker file."""
        return self.folder.rpartition("/")[2]

    def path(self, table: str) -> str:
        """Return the path of a table in this commit."""
        return f"{self.folder}/{table}"

    def write(
        self, table: str, df: DataFrame, *partition_by: str, **options
    ) -> DataFrame:
        """Write a table to an open commit and return a DataFrame over the written files."""
        with (
            _allow_concurrent_writers(df.sparkSession)
            if partition_by
            else nullcontext()
        ):
            df.write.options(**options).partitionBy(*partition_by).parquet(
                self.path(table)
            )
        return df.sparkSession.read.schema(df.schema).parquet(self.path(table))


class CommitLog:
    """The ordered log of commits under one path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def current(self) -> list[Commit]:
        """Return the completed commits that are not superseded, oldest first."""
        commits = []
        for commit in self._newest_first():
            commits.insert(0, commit)
            if commit.is_snapshot:
                break
        return commits

    def superseded(self, keep: Collection[str] = ()) -> list[str]:
        """Return the folders and markers of superseded commits, except those named in ``keep``.

        New readers do not need them. Remove them to reclaim space once in-flight reads finish.
        """
        oldest_active = min((commit.number for commit in self.current()), default=0)
        obsolete = [
            c
            for c in self._newest_first()
            if c.number < oldest_active and c.name not in keep
        ]
        return [
            path
            for commit in obsolete
            for path in (self._marker(commit), commit.folder)
        ]

    def snapshot(self) -> AbstractContextManager[Commit]:
        """Open a commit that replaces the earlier ones if the block exits without error."""
        return self._commit("snapshot")

    def addition(self) -> AbstractContextManager[Commit]:
        """Open a commit that appends to the earlier ones if the block exits without error."""
        return self._commit("addition")

    def read(
        self,
        table: str,
        commits: Sequence[Commit] | None = None,
        schema: StructType | None = None,
    ) -> DataFrame:
        """Read a table from the given commits, or from all current commits by default.

        Passing ``schema`` avoids a schema inference job.
        """
        commits = self.current() if commits is None else commits
        if not commits:
            raise FileNotFoundError(
                f"No table '{table}' has been published under {self.path}"
            )
        return self.spark.read.load(
            [commit.path(table) for commit in commits], "parquet", schema
        )

    @contextmanager
    def _commit(self, kind: str) -> Iterator[Commit]:
        number = max((commit.number + 1 for commit in self.current()), default=0)
        name = f"{number:010d}-{kind}-{uuid4().hex}"
        commit = Commit(number, kind == "snapshot", f"{self.path}/{name}")
        yield commit
        files.create_empty_file(self.spark, self._marker(commit))

    def _marker(self, commit: Commit) -> str:
        return f"{self.path}/{_MARKERS}/{commit.number // _MARKERS_PER_FOLDER:07d}/{commit.name}"

    def _newest_first(self) -> Iterator[Commit]:
        marker_root = f"{self.path}/{_MARKERS}"
        for folder in reversed(
            files.list_matching_names(self.spark, f"{marker_root}/[0-9]*")
        ):
            for name in reversed(
                files.list_matching_names(self.spark, f"{marker_root}/{folder}/[0-9]*")
            ):
                number, kind, _ = name.split("-")
                yield Commit(int(number), kind == "snapshot", f"{self.path}/{name}")


@contextmanager
def _allow_concurrent_writers(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent file writers to avoid a sort, unless already configured."""
    if spark.conf.get(_OPEN_FILES_SETTING, None) is not None:
        yield
        return
    spark.conf.set(_OPEN_FILES_SETTING, _OPEN_FILES)
    try:
        yield
    finally:
        spark.conf.unset(_OPEN_FILES_SETTING)
