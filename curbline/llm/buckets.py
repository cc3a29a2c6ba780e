"""Skew-aware self-join on hash buckets that verifies candidate pairs without materializing them.

Near duplicates hash to the same buckets, so a plain self-join would give one task a quadratic
number of rows. Instead, large buckets are split into slices and each pair of slices is compared in
its own tile. A tile emits one row per matched member, regardless of how many edges it finds.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    signum,
    sqrt,
    xxhash64,
)

from curbline.llm.batches import changes, parent_indices, concat_ranges, slices
from curbline.operators.components import connected_components
from curbline.operators.skew import lookup
from curbline.storage.scratch import materialize

# Upper bound on the average number of members per slice. Affects task size, not results.
SLICE_MEMBERS = 20_000

# Each additional slice replicates the whole bucket, so below that bound the slice count grows
# only with the square root of the bucket size divided by this value.
_MAX_UNSPLIT_MEMBERS = 64

_PAIR_BATCH_SIZE = 2**20

# Takes the left and right row indices of candidate pairs and returns a mask of matching pairs.
PairPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]


def assign_tiles(members_df: DataFrame, slice_size: int = SLICE_MEMBERS) -> DataFrame:
    """Replicate each ``node`` of each ``bucket`` to every tile in which it must be compared.

    Two members of a bucket are compared only if at least one of them has ``at_home`` set.
    """
    n_slices = greatest(sqrt(col("n") / _MAX_UNSPLIT_MEMBERS), col("n") / slice_size)
    slice_counts_df = (
        members_df.groupBy("bucket")
        .agg(count("*").alias("n"), bool_or("at_home").alias("inhabited"))
        .where((col("n") > 1) & col("inhabited"))
        .select("bucket", ceil(n_slices).alias("slices"))
    )
    own_slice = col("slice")
    other_slice = col("other")
    return (
        lookup(members_df, slice_counts_df, ["bucket"], "inner")
        .withColumn("slice", pmod(xxhash64("node"), col("slices")))
        .withColumn("other", explode(sequence(lit(0), col("slices") - 1)))
        .select(
            *members_df.columns,
            (
                least(own_slice, other_slice) * col("slices")
                + greatest(own_slice, other_slice)
            ).alias("tile"),
            signum(own_slice - other_slice).cast("tinyint").alias("side"),
        )
    )


def filter_candidates(
    tiles_df: DataFrame, make_predicate: Callable[[pa.RecordBatch], PairPredicate]
) -> DataFrame:
    """Keep only the members that belong to at least one matching pair in their tile."""

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for members in _rebatch_by_tile(batches):
            has_match = np.zeros(members.num_rows, bool)
            for left, right in _iter_matching_pairs(members, make_predicate(members)):
                has_match[left] = has_match[right] = True
            yield members.filter(has_match)

    return _partition_by_tile(tiles_df).mapInArrow(filter_batches, tiles_df.schema)


def build_verified_edges(
    tiles_df: DataFrame, make_predicate: Callable[[pa.RecordBatch], PairPredicate]
) -> DataFrame:
    """Verify each tile's candidate pairs and materialize an edge summary per matched ``node``.

    ``root`` is a node in the same connected component, and ``n_links`` is the sum of ``copies``
    over the node's neighbors. A node has one row for each batch of pairs in which it matched.
    """

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for members in _rebatch_by_tile(batches):
            for left, right in _iter_matching_pairs(members, make_predicate(members)):
                yield _summarize_edges(members, left, right)

    edges_df = _partition_by_tile(tiles_df).mapInArrow(
        verify_batches, "node long, root long, n_links long"
    )
    return materialize(edges_df, "links")


def with_component_ids(df: DataFrame, edges_df: DataFrame, id_column: str) -> DataFrame:
    """Add ``component_id``, the smallest row ID in the connected component of each row's ``node``.

    A row with a null node forms its own component.
    """
    components_df = connected_components(edges_df.select("node", "root").toDF("a", "b"))
    labeled_df = lookup(df, components_df, ["node"])
    labeled_df = materialize(
        labeled_df.withColumn("component", coalesce("component", "node")), "labelled"
    )
    component_ids_df = (
        labeled_df.groupBy("component")
        .agg(F.min(id_column).alias("component_id"), count("*").alias("n"))
        .where((col("n") > 1) & col("component").isNotNull())
        .drop("n")
    )
    joined_df = lookup(labeled_df, component_ids_df, ["component"])
    return joined_df.withColumn("component_id", coalesce("component_id", id_column))


def _partition_by_tile(tiles_df: DataFrame) -> DataFrame:
    return tiles_df.repartition("bucket", "tile").sortWithinPartitions("bucket", "tile")


def _tile_starts(members: pa.RecordBatch) -> np.ndarray:
    return np.flatnonzero(
        changes(members["bucket"].to_numpy(), members["tile"].to_numpy())
    )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pending = []
    for batch in batches:
        members = pa.concat_batches([*pending, batch])
        last_tile_start = _tile_starts(members)[-1]
        pending = [members[last_tile_start:]]
        yield members[:last_tile_start]
    yield from pending


def _iter_matching_pairs(
    members: pa.RecordBatch, predicate: PairPredicate
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices of each tile's matching pairs in bounded batches. Left rows are ``at_home``."""
    starts = _tile_starts(members)
    sizes = np.diff(starts, append=members.num_rows)
    side = members["side"].to_numpy()
    home_rows = np.flatnonzero(members["at_home"].to_numpy(zero_copy_only=False))
    tile_indices = parent_indices(sizes)[home_rows]
    for chunk in slices(sizes[tile_indices], _PAIR_BATCH_SIZE):
        left = np.repeat(home_rows[chunk], sizes[tile_indices[chunk]])
        right = concat_ranges(starts[tile_indices[chunk]], sizes[tile_indices[chunk]])
        # Two different slices have sides -1 and 1. A slice compared with itself has side 0.
        is_candidate = (side[left] == -side[right]) & (left != right)
        left = left[is_candidate]
        right = right[is_candidate]
        is_match = predicate(left, right)
        yield left[is_match], right[is_match]


def _summarize_edges(
    members: pa.RecordBatch, left: np.ndarray, right: np.ndarray
) -> pa.RecordBatch:
    rows, row_inverse = np.unique(np.concatenate([left, right]), return_inverse=True)
    nodes, node_inverse = np.unique(
        members["node"].to_numpy()[rows], return_inverse=True
    )
    endpoints = node_inverse[row_inverse]
    neighbor_copies = members["copies"].to_numpy()[np.concatenate([right, left])]
    return pa.record_batch(
        {
            "node": nodes,
            "root": nodes[_find_roots(len(nodes), *np.split(endpoints, 2))],
            "n_links": np.bincount(endpoints, neighbor_copies).astype(np.int64),
        }
    )


def _find_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's connected component, given edges ``(src, dst)``."""
    root = np.arange(n_nodes)
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root != root[root]).any():
            root = root[root]
    return root
