"""Near-duplicate detection with SimHash (Charikar, 2002; Manku, Jain and Das Sarma, 2007).

Each fingerprint is split into blocks. Two fingerprints that differ in at most ``d`` bits differ in
at most ``d`` blocks and match on the rest. Joining on every such combination of blocks therefore
yields all near-duplicate pairs as candidates, which are then verified by Hamming distance.
"""

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    isnull,
    lit,
    lower,
    lpad,
    struct,
    xxhash64,
    zeroifnull,
)

from curbline.llm import buckets
from curbline.llm.batches import (
    sizes_to_offsets,
    map_text_batches,
    parent_indices,
    concat_ranges,
)
from curbline.llm.words import Words, as_bytes
from curbline.storage.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

# At a Hamming distance of 3 this gives 20 join keys of about 32 bits each, so chance collisions
# stay rare even with billions of fingerprints.
SHARED_BLOCKS = 3

_SEED = 42


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a bigint SimHash: the bits set in more than half of the shingles' XXH64 hashes.

    ASCII letters are lowercased and words are joined with a single space. A text with fewer than
    ``shingle_words`` words forms one shingle. Null texts and texts without words return zero.
    """
    return map_text_batches(
        text,
        "bigint",
        lambda: lambda texts: _compute_fingerprints(texts, shingle_words),
    )


def find_near_duplicate_groups(
    documents: DataFrame, *, shingle_words: int = SHINGLE_WORDS, **grouping_options: int
) -> DataFrame:
    """Return only ``doc_id``, the hex ``fingerprint`` and ``component_id`` for each row.

    ``component_id`` is the smallest id in the connected component; see ``group_fingerprints``.
    Texts without words have fingerprint zero and are matched like any other. Duplicate rows are
    preserved. Rows with null ids are matched too, but ``component_id`` is null only if every id in
    the component is null.
    """
    hashed_df = documents.select(
        "doc_id", fingerprint("text", shingle_words).alias("node")
    )
    return group_fingerprints(hashed_df, **grouping_options).select(
        "doc_id",
        lower(lpad(F.hex("node"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def drop_near_duplicates(
    documents: DataFrame, *, shingle_words: int = SHINGLE_WORDS, **grouping_options: int
) -> DataFrame:
    """Keep one row, with all its columns, per group from ``find_near_duplicate_groups``.

    The row with the smallest ``doc_id`` is kept, with nulls last. Ties are broken by a hash of the
    text, and arbitrarily among rows with the same id and text.
    """
    key_exprs = {
        "unnamed": isnull("doc_id"),
        "id": zeroifnull("doc_id"),
        "digest": xxhash64("text"),
    }
    keys = [expr.alias(name) for name, expr in key_exprs.items()]
    hashed_df = documents.select(
        "doc_id", *keys, fingerprint("text", shingle_words).alias("node")
    )
    groups = group_fingerprints(hashed_df, **grouping_options).groupBy("component")
    canonical_keys_df = groups.agg(F.min(struct(*key_exprs)).alias("first")).select(
        "first.*"
    )
    # Deduplication and the join use the same keys, so they share one shuffle.
    deduped_df = documents.select(*keys, struct("*").alias("row")).dropDuplicates(
        list(key_exprs)
    )
    return deduped_df.join(canonical_keys_df, list(key_exprs)).select("row.*")


def group_fingerprints(
    hashed_df: DataFrame,
    *,
    max_distance: int = MAX_DISTANCE,
    shared_blocks: int = SHARED_BLOCKS,
    slice_members: int = buckets.SLICE_MEMBERS,
) -> DataFrame:
    """Assign rows of ``doc_id`` and ``node`` (the fingerprint) to connected components.

    Two fingerprints share an edge if their Hamming distance is at most ``max_distance``. The other
    options do not affect the result. Adds ``component_id`` and ``component``, the component's
    representative fingerprint.
    """
    hashed_df = materialize(hashed_df, "fingerprints")
    distinct_df = materialize(
        hashed_df.select("node").distinct(), "distinct-fingerprints"
    )
    bucket_keys = [
        xxhash64(lit(mask), col("node").bitwiseAND(mask))
        for mask in block_masks(max_distance, shared_blocks)
    ]
    members_df = distinct_df.select(
        "node", explode(array(*bucket_keys)).alias("bucket")
    )
    tiles_df = buckets.assign_tiles(
        members_df.withColumn("at_home", lit(True)), slice_members
    )

    def make_distance_predicate(batch: pa.RecordBatch) -> buckets.PairPredicate:
        bits = batch["node"].to_numpy().view(np.uint64)
        return lambda a, b: (a < b) & (
            np.bitwise_count(bits[a] ^ bits[b]) <= max_distance
        )

    edges_df = buckets.build_verified_edges(
        tiles_df.withColumn("copies", lit(1)), make_distance_predicate
    )
    return buckets.with_component_ids(hashed_df, edges_df, "doc_id")


def block_masks(max_distance: int, shared_blocks: int) -> list[int]:
    """Return signed bit masks such that any pair within ``max_distance`` matches on one or more."""
    n_blocks = max_distance + shared_blocks
    if max_distance < 0 or shared_blocks < 1 or n_blocks > 64:
        raise ValueError(
            "The distance and at least one shared block must fit into 64 bits"
        )
    blocks = [
        sum(1 << bit for bit in range(block, 64, n_blocks)) for block in range(n_blocks)
    ]
    masks = np.array(
        [sum(subset) for subset in combinations(blocks, shared_blocks)], np.uint64
    )
    return masks.view(np.int64).tolist()


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = Words.split(pc.ascii_lower(texts))
    counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    starts = concat_ranges(words.offsets[:-1], counts)
    ends = words.offsets[1:][parent_indices(counts)]
    word_bytes = words.vocabulary.cast(pa.large_binary()).take(words.codes)
    parts = [
        word_bytes.take(pa.array(starts + i, mask=starts + i >= ends))
        for i in range(shingle_words)
    ]
    separator = pa.scalar(b" ", pa.large_binary())
    shingles = as_bytes(
        pc.binary_join_element_wise(*parts, separator, null_handling="skip")
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64
    )

    nonempty = np.flatnonzero(counts)
    shingle_offsets = sizes_to_offsets(counts)[nonempty]
    fingerprints = np.zeros(len(texts), np.uint64)
    for bit in range(64):
        bit_counts = np.add.reduceat((hashes >> bit) & 1, shingle_offsets)
        fingerprints[nonempty] |= (bit_counts * 2 > counts[nonempty]).astype(
            np.uint64
        ) << bit
    return pa.array(fingerprints.view(np.int64))
