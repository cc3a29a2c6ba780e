"""``row_number``, ``lag`` and ``lead`` for groups that may be too large for one task."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lag,
    lead,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from curbline.operators.skew import (
    find_hot_keys,
    shuffle_partitions,
    split_by_hot_keys,
    estimate_task_count,
)
from curbline.storage.scratch import materialize

_SLICES_PER_PARTITION = 2


def with_sequence_columns(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    previous: Sequence[str] = (),
    following: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate rows and add row number, lag and lead columns per key.

    Adds a 1-based ``position``, ``previous_<column>`` for each column in ``previous`` and
    ``next_<column>`` for each column in ``following``. ``order_by`` must uniquely identify the
    distinct rows within a key.
    """
    sequencer = _RowSequencer(
        keys, order_by, previous, following, estimate_task_count(df)
    )
    hot_keys = find_hot_keys(df, keys)
    if hot_keys is None:
        return sequencer.whole(df)
    regular_df, hot_df = split_by_hot_keys(df, hot_keys)
    return sequencer.whole(regular_df).unionByName(sequencer.in_slices(hot_df))


@dataclass(frozen=True)
class _RowSequencer:
    keys: Sequence[str]
    order: Sequence[str]
    previous: Sequence[str]
    following: Sequence[str]
    n_tasks: int

    def whole(self, df: DataFrame) -> DataFrame:
        """Deduplicate and window in one shuffle, as regular keys are small even with duplicates."""
        # By default, Spark sizes tasks by compressed bytes, a fraction of their in-memory size.
        repartition_args = (
            self.keys if self.n_tasks == 1 else (self.n_tasks, *self.keys)
        )
        return self._windowed(df.repartition(*repartition_args).distinct(), self.keys)

    def in_slices(self, df: DataFrame) -> DataFrame:
        """Range-partition rows into even slices, window each, and correct for slice boundaries."""
        n_slices = _SLICES_PER_PARTITION * max(
            shuffle_partitions(df.sparkSession), self.n_tasks
        )
        partitioned_df = df.distinct().repartitionByRange(
            n_slices, *self.keys, *self.order
        )
        # Range boundaries are sampled, so materialize to give both consumers the same slices.
        sliced_df = materialize(
            partitioned_df.withColumn("slice", spark_partition_id()), "slices"
        )

        position = col("position")
        adjusted_cols = {"position": position + col("cut_offset")}
        for direction, names, is_boundary in (
            ("previous", self.previous, position == 1),
            ("next", self.following, position == col("cut_size")),
        ):
            for name in names:
                cross_slice = col(f"cut_{direction}")[name]
                in_slice = col(f"{direction}_{name}")
                adjusted_cols[f"{direction}_{name}"] = when(
                    is_boundary, cross_slice
                ).otherwise(in_slice)

        boundaries = self._cuts(sliced_df)
        return (
            self._windowed(
                sliced_df.repartition(n_slices, "slice"), [*self.keys, "slice"]
            )
            .join(
                broadcast(boundaries), struct(*self.keys, "slice") == col("cut_slice")
            )
            .withColumns(adjusted_cols)
            .drop("slice", *boundaries.columns)
        )

    def _cuts(self, sliced_df: DataFrame) -> DataFrame:
        """Return the size, row offset and adjacent rows of each slice within a key.

        The result has at most one row per slice plus one per hot key, regardless of input size.
        """
        row = struct(*dict.fromkeys([*self.order, *self.previous, *self.following]))
        slice_window = Window.partitionBy(*self.keys).orderBy("slice")
        return (
            sliced_df.groupBy(*self.keys, "slice")
            .agg(
                count("*").alias("size"),
                F.min(row).alias("head"),
                F.max(row).alias("tail"),
            )
            .select(
                struct(*self.keys, "slice").alias("cut_slice"),
                col("size").alias("cut_size"),
                (F.sum("size").over(slice_window) - col("size")).alias("cut_offset"),
                lag("tail").over(slice_window).alias("cut_previous"),
                lead("head").over(slice_window).alias("cut_next"),
            )
        )

    def _windowed(self, df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(*self.order)
        return df.select(
            "*",
            row_number().over(window).cast("bigint").alias("position"),
            *(
                lag(name).over(window).alias(f"previous_{name}")
                for name in self.previous
            ),
            *(lead(name).over(window).alias(f"next_{name}") for name in self.following),
        )
