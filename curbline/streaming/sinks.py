"""Fault-tolerant streaming sinks with exactly-once results across restarts.

Each query stores its checkpoint and results under one ``output`` directory, and resumes when it is
restarted with that directory. With a ``trigger_interval``, such as ``"1 minute"``, it runs until it
is stopped; without one, it processes all available data and terminates.
"""

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from curbline.operators.skew import shuffle_partitions
from curbline.sources.local import inline_table
from curbline.storage.commits import CommitLog
from curbline.storage.scratch import short_lived_scratch

_SMALL_STATE_PARTITIONS = 8
_ROCKSDB_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start(
    writer: DataStreamWriter, output: str, trigger_interval: str | None
) -> StreamingQuery:
    """Start or resume a streaming query checkpointed under ``output``."""
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        writer.option("checkpointLocation", f"{output}/progress")
        .trigger(**trigger)
        .start()
    )


def for_each_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output: str,
    trigger_interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``process_batch`` with each micro-batch and its ID, then clean up its scratch tables."""

    def process_and_clean_up(batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_scratch(batch_df.sparkSession):
            process_batch(batch_df, batch_id)

    return start(
        stream.writeStream.outputMode(output_mode).foreachBatch(process_and_clean_up),
        output,
        trigger_interval,
    )


def append_rows(
    stream: DataFrame, output: str, trigger_interval: str | None, *partition_by: str
) -> StreamingQuery:
    """Append a stream to a Parquet table with exactly-once semantics."""
    writer = stream.writeStream.format("parquet").option("path", appended_path(output))
    return start(writer.partitionBy(*partition_by), output, trigger_interval)


def appended_path(output: str) -> str:
    """Return the path of the table written by ``append_rows``."""
    return f"{output}/rows"


def publish_totals(
    totals: DataFrame,
    output: str,
    trigger_interval: str | None,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> StreamingQuery:
    """Apply ``transform`` to a streaming aggregate and publish a snapshot after each micro-batch.

    There is no watermark, so late rows are never dropped. This suits aggregates by period and
    category, whose state grows with time rather than ticket volume. Replaying a batch is
    idempotent. The published table is empty until the first batch completes.
    """

    def publish(batch_df: DataFrame, _batch_id: int) -> None:
        with CommitLog(batch_df.sparkSession, output).snapshot() as commit:
            commit.write("totals", transform(batch_df))

    if not CommitLog(totals.sparkSession, output).current():
        publish(inline_table(totals.sparkSession, [], totals.schema), -1)
    return for_each_batch(totals, publish, output, trigger_interval, "complete")


def read_totals(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest snapshot from ``publish_totals``. Safe to call while the stream runs."""
    return CommitLog(spark, output).read("totals")


def with_small_state(stream: DataFrame) -> DataFrame:
    """Cap the shuffle partitions of a stream with a small aggregation state.

    Each state partition writes a file per batch, and a cluster session has thousands of partitions.
    """
    num_partitions = min(
        _SMALL_STATE_PARTITIONS, shuffle_partitions(stream.sparkSession)
    )
    return _with_isolated_session(
        stream, {"spark.sql.shuffle.partitions": str(num_partitions)}
    )


def with_state_on_disk(stream: DataFrame) -> DataFrame:
    """Configure the stream to use the RocksDB state store, unless its session overrides that."""
    get_conf = stream.sparkSession.conf.get
    return _with_isolated_session(
        stream,
        {name: get_conf(name, default) for name, default in _ROCKSDB_SETTINGS.items()},
    )


def _with_isolated_session(stream: DataFrame, settings: dict[str, str]) -> DataFrame:
    """Move a stream to a copy of its session, so that ``settings`` do not affect other jobs."""
    parent_session = stream.sparkSession
    isolated_session = stream.sparkSession.newSession()
    for name, value in (
        parent_session.conf.getAll | settings
    ).items() - isolated_session.conf.getAll.items():
        if isolated_session.conf.isModifiable(name) or name.startswith(
            ("spark.sql.", "spark.curbline.")
        ):
            isolated_session.conf.set(name, value)
    view_name = f"stream_{uuid4().hex}"
    stream.createGlobalTempView(view_name)
    try:
        return isolated_session.table(
            f"{isolated_session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        parent_session.catalog.dropGlobalTempView(view_name)
