"""Near-duplicate vector detection with multiprobe cross-polytope LSH (Andoni et al., 2015).

Each vector is rotated by rounds of random sign flips and fast Hadamard transforms, then hashed to
the nearest signed axis. Several such hashes form its primary bucket in a table. It also probes the
next most likely buckets. Two vectors are a candidate pair if either probes the other's primary
bucket in any table, and candidates are verified by exact cosine similarity.

Most candidates are random collisions, so they are prefiltered on sketches (the signs of 128 rotated
components). A full vector is shuffled only to buckets that contain a sketch close to its own.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    exists,
    forall,
    lit,
    monotonically_increasing_id,
    posexplode,
    when,
    xxhash64,
    zeroifnull,
)

from curbline.llm import buckets
from curbline.llm.batches import sizes_to_offsets, split_bytes, concat_bytes, slices
from curbline.llm.words import mix64
from curbline.operators.counting import count_by
from curbline.operators.skew import lookup, shuffle_partitions
from curbline.storage.scratch import materialize

MIN_COSINE = 0.95

# Target recall for pairs exactly at the threshold. Recall is higher for more similar pairs.
RECALL = 0.999

# With fewer rounds or axes, sparse vectors tie between axes and their near-duplicates are missed.
_ROTATION_ROUNDS, _MIN_AXES = 4, 64

# Sketch size in 64-bit words, and its false-negative rate for a pair at the threshold.
_SKETCH_WORDS, _SKETCH_MISS = 2, 1e-7

_COMPONENTS_PER_BATCH = 2**17
_BUCKETS_PER_VECTOR = 16
_TRIAL_PAIRS = 2_000


@dataclass(frozen=True)
class CrossPolytopeLSH:
    """LSH family of ``tables`` hash tables, each keyed by a combination of ``hashes`` hashes."""

    tables: int
    hashes: int
    probes: int = 4
    seed: int = 0

    @classmethod
    def sized(cls, n_vectors: int, dim: int, min_cosine: float, recall: float):
        """Create a family with enough buckets to limit collisions and enough tables for ``recall``.

        Single-table recall is estimated from random pairs at the threshold.
        """
        n_axes = 2 * _padded_length(dim)
        family = cls(
            1, math.ceil(math.log(_BUCKETS_PER_VECTOR * max(n_vectors, 1), n_axes))
        )
        a, orthogonal = np.random.default_rng(0).normal(
            size=(2, _TRIAL_PAIRS, max(dim, 2))
        )
        a = _l2_normalize(a)
        orthogonal = _l2_normalize(
            orthogonal - a * (a * orthogonal).sum(axis=1, keepdims=True)
        )
        b = min_cosine * a + math.sqrt(1 - min_cosine**2) * orthogonal
        keys_a = family.keys(a)[:, 0]
        keys_b = family.keys(b)[:, 0]
        hit_rate = np.mean(
            _probes_primary_bucket(keys_a, keys_b)
            | _probes_primary_bucket(keys_b, keys_a)
        )
        miss_rate = np.clip(1 - hit_rate, 1 / _TRIAL_PAIRS, 1 - 1 / _TRIAL_PAIRS)
        return replace(family, tables=math.ceil(math.log(1 - recall, miss_rate)))

    def keys(self, vectors: np.ndarray, tables: slice = slice(None)) -> np.ndarray:
        """Return bucket keys by vector, table and probe. The first probe is the primary bucket."""
        padded = _to_padded_columns(vectors)
        signs = _random_signs(self.seed, (self.tables, self.hashes), len(padded))
        salts = mix64(
            np.arange(self.tables, dtype=np.uint64) + (vectors.shape[1] << 32)
        )
        selected_tables = zip(signs[tables], salts[tables], strict=True)
        return np.stack(
            [self._probed(padded, *table) for table in selected_tables], axis=1
        ).view(np.int64)

    def sketches(self, vectors: np.ndarray) -> np.ndarray:
        """Return packed sign bits; each differs between two vectors with probability angle / pi."""
        padded = _to_padded_columns(vectors)
        signs = _random_signs(self.seed + 1, (_SKETCH_WORDS,), len(padded))
        bits = np.hstack([_rotate(padded, rounds)[:, :64] > 0 for rounds in signs])
        return np.packbits(bits, axis=1).view(np.uint64)

    def _probed(
        self, padded: np.ndarray, signs: np.ndarray, salt: np.uint64
    ) -> np.ndarray:
        """Return the buckets to probe in one table, ranked by squared gaps to the closest axes."""
        n = padded.shape[1]
        keys = np.full((n, 1), salt)
        costs = np.zeros((n, 1), np.float32)
        for rounds in signs:
            axes, gaps = _closest_axes(_rotate(padded, rounds), self.probes)
            keys = mix64(keys[:, :, None] + axes[:, None, :]).reshape(n, -1)
            costs = (costs[:, :, None] + gaps[:, None, :] ** 2).reshape(n, -1)
            best = np.argsort(costs, axis=1, kind="stable")[:, : self.probes]
            keys = np.take_along_axis(keys, best, 1)
            costs = np.take_along_axis(costs, best, 1)
        return keys


def find_near_duplicate_vectors(
    vectors: DataFrame,
    *,
    min_cosine: float = MIN_COSINE,
    recall: float = RECALL,
    slice_members: int = buckets.SLICE_MEMBERS,
) -> DataFrame:
    """Link rows whose ``embedding`` cosine similarity (in float64) is at least ``min_cosine``.

    Returns each row's ``vec_id``, ``n_links`` to other rows, ``component_id`` (the smallest id in
    its connected component) and ``kept`` (whether that id is its own). Other columns are ignored.
    There are no false positives, and a pair at the threshold is found with probability ``recall``.

    Vectors that are null, empty, all zero or contain a null or non-finite value are never linked,
    nor are vectors of different dimensions. Duplicate rows are linked to each other. A row with a
    null id is linked as usual, but never kept.
    """
    if not (0 < min_cosine <= 1 and 0 < recall < 1):
        raise ValueError("The cosine and the recall must lie between 0 and 1")
    validated = vectors.select(
        "vec_id", when(_is_valid_embedding(), col("embedding")).alias("embedding")
    )
    digest_cols = {
        f"digest_{salt}": xxhash64(lit(salt), "embedding") for salt in range(2)
    }

    # Deduplicate identical vectors into one node, so they are hashed and compared only once.
    distinct_vectors = count_by(validated.dropna(subset="embedding"), "embedding").toDF(
        "embedding", "copies"
    )
    nodes = materialize(
        distinct_vectors.withColumns(
            {"node": monotonically_increasing_id(), **digest_cols}
        ),
        "vectors",
    )
    n_vectors, max_dim = nodes.agg(F.count("*"), F.max(F.size("embedding"))).first()
    family = CrossPolytopeLSH.sized(n_vectors, max_dim or 1, min_cosine, recall)
    edges = _build_similarity_edges(
        nodes.drop(*digest_cols), family, min_cosine, slice_members
    )

    link_counts = edges.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    node_stats = nodes.join(link_counts, "node", "left").select(
        *digest_cols,
        "node",
        (zeroifnull("n_links") + col("copies") - 1).alias("n_links"),
    )
    members = lookup(
        validated.withColumns(digest_cols).drop("embedding"),
        node_stats,
        list(digest_cols),
    )
    members = materialize(members.drop(*digest_cols), "members")
    return buckets.with_component_ids(members, edges, "vec_id").select(
        "vec_id",
        zeroifnull("n_links").alias("n_links"),
        col("component_id").cast("bigint"),
        (col("vec_id") == col("component_id")).eqNullSafe(True).alias("kept"),
    )


def hadamard(columns: np.ndarray) -> np.ndarray:
    """Apply the unnormalized Walsh-Hadamard transform to columns of power-of-two length."""
    size, n = columns.shape
    for level in range(size.bit_length() - 1):
        halves = columns.reshape(2**level, 2, -1)
        columns = np.stack(
            [halves[:, 0] + halves[:, 1], halves[:, 0] - halves[:, 1]], axis=1
        )
    return columns.reshape(size, n)


def sketch_radius(min_cosine: float) -> int:
    """Return the maximum Hamming distance allowed between sketches at this cosine threshold."""
    n_bits = 64 * _SKETCH_WORDS
    p_flip = math.acos(min_cosine) / math.pi
    pmf = [
        math.comb(n_bits, n) * p_flip**n * (1 - p_flip) ** (n_bits - n)
        for n in range(n_bits)
    ]
    return int(np.searchsorted(np.cumsum(pmf), 1 - _SKETCH_MISS))


def _is_valid_embedding() -> Column:
    is_finite = forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return is_finite & exists("embedding", lambda x: x != 0)


def _build_similarity_edges(
    nodes: DataFrame, family: CrossPolytopeLSH, min_cosine: float, slice_members: int
) -> DataFrame:
    def hash_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for embeddings in batches:
            for chunk in slices(
                embeddings.value_lengths().to_numpy(), _COMPONENTS_PER_BATCH
            ):
                yield _hash_vectors(embeddings[chunk], family)

    def build_sketch_filter(batch: pa.RecordBatch) -> buckets.PairPredicate:
        words = (
            concat_bytes(batch["sketch"]).view(np.uint64).reshape(-1, _SKETCH_WORDS).T
        )
        return (
            lambda a, b: sum(np.bitwise_count(word[a] ^ word[b]) for word in words)
            <= radius
        )

    radius = sketch_radius(min_cosine)
    repartitioned = nodes.repartition(shuffle_partitions(nodes.sparkSession), "node")
    hashes = arrow_udf(hash_batches, "keys array<bigint>, sketch binary")("embedding")
    hashed = materialize(
        repartitioned.withColumn("hashes", hashes).select("node", "hashes.*"), "hashes"
    )
    probes = hashed.select("node", posexplode("keys").alias("at", "bucket")).select(
        "node",
        "bucket",
        (col("at") / family.probes).cast("int").alias("table"),
        (col("at") % family.probes == 0).alias("at_home"),
    )
    tiled_sketches = buckets.assign_tiles(probes, slice_members).join(
        hashed.drop("keys"), "node"
    )
    candidates = (
        buckets.filter_candidates(tiled_sketches, build_sketch_filter)
        .drop("sketch")
        .join(nodes, "node")
    )
    return buckets.build_verified_edges(
        candidates, lambda batch: _PairVerifier(batch, family, min_cosine)
    )


def _hash_vectors(embeddings: pa.Array, family: CrossPolytopeLSH) -> pa.Array:
    keys = np.empty((len(embeddings), family.tables, family.probes), np.int64)
    sketches = np.empty((len(embeddings), _SKETCH_WORDS), np.uint64)
    for rows, vectors in _batch_by_length(embeddings):
        keys[rows], sketches[rows] = family.keys(vectors), family.sketches(vectors)
    offsets = np.arange(len(embeddings) + 1)
    columns = [
        pa.ListArray.from_arrays(offsets * keys[0].size, keys.ravel()),
        split_bytes(sketches.ravel(), offsets * sketches[0].nbytes),
    ]
    return pa.StructArray.from_arrays(columns, ["keys", "sketch"])


class _PairVerifier:
    """Accepts a pair that meets the threshold at only one of its collisions, so it is counted once.

    The first table with a collision is used, preferring the smaller node's primary bucket if they
    collide in both. Similar pairs collide within a few tables, so keys are recomputed on demand.
    Shuffling all of a vector's keys with each probe would be quadratic in the number of tables.
    """

    def __init__(
        self, batch: pa.RecordBatch, family: CrossPolytopeLSH, min_cosine: float
    ):
        self._family = family
        self._min_cosine = min_cosine
        self._lists = batch["embedding"]
        self._table = batch["table"].to_numpy()
        self._node = batch["node"].to_numpy()
        self._keys = np.empty((family.tables, len(batch), family.probes), np.int64)
        self._is_hashed = np.zeros((family.tables, len(batch)), bool)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        is_linked = self._is_first_meeting(left, right)
        is_linked[is_linked] = (
            _cosine_similarities(self._lists, left[is_linked], right[is_linked])
            >= self._min_cosine
        )
        return is_linked

    def _is_first_meeting(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        is_first = np.zeros(len(left), bool)
        pending = np.arange(len(left))
        for table in range(self._family.tables):
            a, b = left[pending], right[pending]
            keys_a, keys_b = self._keys_in(table, a, b)
            b_probes_a = _probes_primary_bucket(keys_b, keys_a)
            a_probes_b = _probes_primary_bucket(keys_a, keys_b)
            is_canonical = b_probes_a & ((self._node[a] < self._node[b]) | ~a_probes_b)
            is_first[pending] = is_canonical & (self._table[a] == table)
            pending = pending[~(b_probes_a | a_probes_b)]
        return is_first

    def _keys_in(
        self, table: int, a: np.ndarray, b: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = self._keys[table]
        is_requested = np.zeros(len(self._lists), bool)
        is_requested[a] = is_requested[b] = True
        uncached = np.flatnonzero(is_requested & ~self._is_hashed[table])
        for rows, vectors in _batch_by_length(self._lists.take(uncached)):
            keys[uncached[rows]] = self._family.keys(vectors, slice(table, table + 1))[
                :, 0
            ]
        self._is_hashed[table, uncached] = True
        return keys.take(a, axis=0), keys.take(b, axis=0)


def _probes_primary_bucket(
    probe_keys: np.ndarray, target_keys: np.ndarray
) -> np.ndarray:
    return (probe_keys == target_keys[:, :1]).any(axis=1)


def _cosine_similarities(
    embeddings: pa.Array, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the cosine similarity of each pair of rows, or NaN if their dimensions differ."""
    dims = embeddings.value_lengths().to_numpy()
    cosines = np.full(len(left), np.nan)
    for dim in np.unique(dims[left]).tolist():
        pairs = np.flatnonzero((dims[left] == dim) & (dims[right] == dim))
        rows, inverse = np.unique(
            np.stack([left[pairs], right[pairs]]), return_inverse=True
        )
        vectors = _to_scaled_matrix(embeddings.take(rows), dim)
        norms = np.linalg.norm(vectors, axis=1)
        for chunk in slices(np.full(len(pairs), dim), _COMPONENTS_PER_BATCH):
            a, b = inverse.reshape(2, -1)[:, chunk]
            dots = np.einsum(
                "ij,ij->i", vectors.take(a, axis=0), vectors.take(b, axis=0)
            )
            cosines[pairs[chunk]] = dots / (norms[a] * norms[b])
    return cosines


def _batch_by_length(embeddings: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and matrix of each bounded batch of vectors with the same dimension."""
    dims = embeddings.value_lengths().to_numpy()
    for dim in np.unique(dims).tolist():
        rows = np.flatnonzero(dims == dim)
        for chunk in slices(dims[rows], _COMPONENTS_PER_BATCH):
            yield rows[chunk], _to_scaled_matrix(embeddings.take(rows[chunk]), dim)


def _to_scaled_matrix(embeddings: pa.Array, dim: int) -> np.ndarray:
    """Convert vectors to float64 rows, each scaled by a power of two so squares cannot overflow."""
    vectors = embeddings.flatten().to_numpy().astype(float).reshape(-1, dim)
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return np.ldexp(vectors, -exponents)


def _to_padded_columns(vectors: np.ndarray) -> np.ndarray:
    n, dim = vectors.shape
    padded = np.zeros((_padded_length(dim), n), np.float32)
    padded[:dim] = _l2_normalize(vectors).T
    return padded


def _random_signs(seed: int, rotations: tuple[int, ...], size: int) -> np.ndarray:
    shape = (*rotations, _ROTATION_ROUNDS, size, 1)
    return np.random.default_rng(seed).choice(np.float32([-1, 1]), shape)


def _rotate(padded: np.ndarray, rounds: np.ndarray) -> np.ndarray:
    for signs in rounds:
        padded = hadamard(padded * signs)
    return np.ascontiguousarray(padded.T)


def _closest_axes(rotated: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's ``count`` closest signed axes and their magnitude gaps to the closest."""
    magnitudes = np.abs(rotated)
    rows = np.arange(len(rotated))
    axes = np.empty((len(rotated), count), np.int64)
    for rank in range(count):
        axes[:, rank] = magnitudes.argmax(axis=1)
        magnitudes[rows, axes[:, rank]] = -1
    values = np.take_along_axis(rotated, axes, 1)
    return (2 * axes + (values < 0)).astype(np.uint64), np.abs(values[:, :1]) - np.abs(
        values
    )


def _padded_length(dim: int) -> int:
    return max(_MIN_AXES, 1 << (dim - 1).bit_length())


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
