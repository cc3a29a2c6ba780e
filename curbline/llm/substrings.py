"""Exact substring deduplication with Aho-Corasick, keeping each passage's first occurrence.

Documents are hash-partitioned into small shards once, then processed in three passes:

1. Each sliding window of words is anchored at its minimizer, the short n-gram with the smallest
   hash. Consecutive windows usually share an anchor and form a run. Only one row per run is
   shuffled to find which anchors repeat, and whether their context is always the same.
2. Runs with a uniform context are merged into passages. Any other window with a repeated anchor is
   its own passage. A window therefore belongs to the same passage wherever it occurs, and passage
   digests confirm which passages are duplicates and where each first occurs.
3. Each shard compiles its confirmed passages into an automaton and scans all its documents to
   locate their occurrences.

Each shard pre-aggregates to one small row per anchor or passage. Hot keys found by sampling are
salted to avoid skew, since the sample already proves that they repeat.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    desc,
    lit,
    octet_length,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from curbline.llm.batches import (
    changes,
    sizes_to_offsets,
    concat_ranges,
    sanitize_utf8,
    slices,
)
from curbline.llm.words import Words, is_space, mix64, window_hashes
from curbline.operators.skew import MAX_HOT_KEYS, find_hot_keys, split_by_hot_keys
from curbline.storage.scratch import materialize

WINDOW_WORDS = 20

# Average text size per shard. A task needs roughly 40 times this much memory.
SHARD_BYTES = 2 * 2**20

# Fraction of documents sampled to detect hot phrases. Affects task balance, not results.
SAMPLE_SHARE = 0.001

# Sentinel context for an anchor that has several different contexts within one shard.
_VARYING = 0

# Limits on automaton depth and size. A shard with more passage words uses multiple automata.
_RUNS_PER_PASSAGE = 64
_WORDS_PER_AUTOMATON = 200_000

# The automaton scans a state's edges linearly, so words are encoded in a small alphabet.
_BITS_PER_SYMBOL = 5

_SPAN = pa.struct([("start", pa.int64()), ("end", pa.int64())])
_PASSAGES = (
    "shard bigint, digest binary, doc_id bigint, place bigint, size bigint, n bigint"
)
_RESULT = "n_words bigint, n_removed bigint, removed array<struct<start: bigint, end: bigint>>"


def remove_duplicate_substrings(
    documents: DataFrame,
    *,
    window: int = WINDOW_WORDS,
    carry: Sequence[str] = (),
    shard_bytes: int = SHARD_BYTES,
    sample_share: float = SAMPLE_SHARE,
) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that also starts earlier.

    Occurrences in the input are ordered by ``doc_id``, then by position within the document. Words
    are split on ASCII whitespace and compared exactly. Returns ``doc_id``, the remaining ``text``
    with its original spacing, the passthrough columns in ``carry``, ``n_words``, ``n_removed`` and
    ``removed`` (half-open ranges of word indices). Other columns are ignored, as are ``carry``
    columns whose names collide with an output column.

    A null text stays null and has no words. Null ids sort last. Rows with the same id and text are
    deduplicated. Different texts with the same id are treated as separate documents, in arbitrary
    order.
    """
    if window < 1:
        raise ValueError("A window needs at least one word")
    stats_schema = StructType.fromDDL(_RESULT)
    carry = [
        name for name in carry if name not in ("doc_id", "text", *stats_schema.names)
    ]
    sharded_df = _shard_documents(
        documents.select("doc_id", "text", *carry), shard_bytes
    )
    shards = sharded_df.groupBy("shard")

    sample = materialize(
        documents.select("doc_id", "text").sample(sample_share, seed=0), "sample"
    )
    hot_anchors_df, hot_passages_df = _find_hot_anchors_and_windows(
        _shard_documents(sample, shard_bytes), window
    )

    repeated_anchors_df = _find_repeated_anchors(
        _extract_anchors(sharded_df, window), hot_anchors_df
    )
    passages_df = shards.cogroup(repeated_anchors_df.groupBy("shard")).applyInArrow(
        lambda key, rows, anchors: _Shard(rows, window).passages(key[0], anchors),
        _PASSAGES,
    )
    return shards.cogroup(
        _confirm_duplicate_passages(passages_df, hot_passages_df).groupBy("shard")
    ).applyInArrow(
        lambda rows, duplicates: _Shard(rows, window).without_repeats(duplicates),
        StructType([*sharded_df.schema["row"].dataType, *stats_schema]).toNullable(),
    )


def _shard_documents(df: DataFrame, shard_bytes: int) -> DataFrame:
    """Hash-partition documents into shards. Spark reuses this shuffle for all three passes."""
    (n_bytes,) = df.agg(F.sum(octet_length(sanitize_utf8("text")) + 1)).first()
    if (hot_keys := find_hot_keys(df, ["doc_id"])) is not None:
        non_hot_df, hot_df = split_by_hot_keys(df, hot_keys)
        df = non_hot_df.unionByName(hot_df.distinct())
    shard = pmod(
        xxhash64("doc_id", "text"), lit(math.ceil((n_bytes or 1) / shard_bytes))
    )
    return df.select(shard.alias("shard"), struct("*").alias("row")).repartition(
        "shard"
    )


def _extract_anchors(sharded_df: DataFrame, window: int) -> DataFrame:
    return sharded_df.groupBy("shard").applyInArrow(
        lambda key, rows: _Shard(rows, window).anchors(key[0]),
        "shard bigint, anchor bigint, context bigint, n bigint",
    )


def _find_hot_anchors_and_windows(
    sample: DataFrame, window: int
) -> tuple[DataFrame, DataFrame]:
    """Return the sample's most frequent anchors and their most frequent windows.

    ``seen_in`` is the smallest sampled ``doc_id`` containing the window. Both results are capped
    so they can be broadcast. Anything left out is counted like any rare phrase.
    """

    def collect_most_frequent(counts_df: DataFrame, limit: int) -> pa.Table:
        return (
            counts_df.where(col("n") > 2)
            .orderBy(desc("n"))
            .limit(limit)
            .drop("n")
            .toArrow()
        )

    total = F.sum("n").alias("n")
    anchors = collect_most_frequent(
        _extract_anchors(sample, window).groupBy("anchor").agg(total), MAX_HOT_KEYS
    )
    varying_anchors = anchors.append_column("uniform", pa.repeat(False, len(anchors)))
    windows_df = sample.groupBy("shard").applyInArrow(
        lambda key, rows: _Shard(rows, window).passages(key[0], varying_anchors),
        _PASSAGES,
    )
    windows_df = windows_df.groupBy("digest").agg(
        total, F.min("doc_id").alias("seen_in")
    )
    create_df = sample.sparkSession.createDataFrame
    return create_df(anchors), create_df(
        collect_most_frequent(windows_df, 10 * MAX_HOT_KEYS)
    )


def _find_repeated_anchors(anchors_df: DataFrame, hot_df: DataFrame) -> DataFrame:
    """Return each shard's repeated anchors and whether their context is ``uniform``.

    Hot anchors are salted by shard and treated as non-uniform, which is always safe.
    """
    joined_df = anchors_df.join(
        broadcast(hot_df.withColumn("common", lit(True))), "anchor", "left"
    )
    salted_df = joined_df.withColumn("salt", when(col("common"), col("shard")))
    window_spec = Window.partitionBy("anchor", "salt")
    is_hot = col("salt").isNotNull()
    min_context = F.min("context").over(window_spec)
    max_context = F.max("context").over(window_spec)
    flagged_df = salted_df.withColumns(
        {
            "recurs": is_hot | (F.sum("n").over(window_spec) > 1),
            "uniform": ~is_hot
            & (min_context == max_context)
            & (min_context != _VARYING),
        }
    )
    return flagged_df.where("recurs").select("shard", "anchor", "uniform")


def _confirm_duplicate_passages(passages_df: DataFrame, hot_df: DataFrame) -> DataFrame:
    """Return each shard's duplicate passages; ``is_first`` marks the globally first occurrence.

    Rows of a hot passage that sort after its ``seen_in`` document are salted by shard. Only the few
    rows up to that document share a window partition to determine the first occurrence.
    """
    joined_df = passages_df.join(broadcast(hot_df), "digest", "left")
    seen_before = coalesce(col("seen_in") < col("doc_id"), col("seen_in").isNotNull())
    salted_df = joined_df.withColumn("salt", when(seen_before, col("shard")))
    window_spec = Window.partitionBy("digest", "salt")
    is_later = col("salt").isNotNull()
    row_num = row_number().over(window_spec.orderBy(asc_nulls_last("doc_id"), "shard"))
    flagged_df = salted_df.withColumns(
        {
            "recurs": is_later | (F.sum("n").over(window_spec) > 1),
            "is_first": ~is_later & (row_num == 1),
        }
    )
    return flagged_df.where("recurs").select("shard", "place", "size", "n", "is_first")


@dataclass(frozen=True)
class _AnchorRuns:
    """Runs of ``size`` consecutive windows that begin at ``start`` and share an ``anchor``.

    ``context`` is a hash of the run's words plus the preceding and following word.
    """

    start: np.ndarray
    size: np.ndarray
    anchor: np.ndarray
    context: np.ndarray


class _Shard:
    """A shard's sorted documents. Positions (``place``) are word offsets across the whole shard."""

    def __init__(self, rows: pa.Table, window: int):
        self.window = window
        self.rows = _deduplicate_and_sort(pa.Table.from_struct_array(rows["row"]))
        self.texts = self.rows["text"].fill_null("").combine_chunks()
        self.words = Words.split(self.texts)

    def anchors(self, shard: pa.Scalar) -> pa.Table:
        """Return each anchor's run count and context, using ``_VARYING`` if its contexts differ."""
        runs = self._runs()
        order = np.argsort(runs.anchor)
        anchor = runs.anchor[order]
        context = runs.context[order]
        group_starts = np.flatnonzero(changes(anchor))
        is_uniform = np.minimum.reduceat(context, group_starts) == np.maximum.reduceat(
            context, group_starts
        )
        columns = {
            "anchor": anchor[group_starts],
            "context": np.where(is_uniform, context[group_starts], _VARYING),
            "n": np.diff(group_starts, append=len(anchor)),
        }
        return _with_shard_column(shard, pa.table(columns))

    def passages(self, shard: pa.Scalar, repeated_anchors: pa.Table) -> pa.Table:
        """Return passages around repeated anchors, with their in-shard count and first position."""
        positions, sizes = self._cut_passages(repeated_anchors)
        hashes = memoryview(self.words.hashes())
        bounds = zip(positions.tolist(), (positions + sizes).tolist(), strict=True)
        digests = pa.array(
            [xxhash.xxh3_128_digest(hashes[a:b]) for a, b in bounds], pa.binary()
        )
        _, first_idx, counts = np.unique(
            digests.dictionary_encode().indices, return_index=True, return_counts=True
        )
        doc_ids = (
            self.rows["doc_id"]
            .take(self.words.text_at(positions[first_idx]))
            .cast(pa.int64())
        )
        columns = {
            "doc_id": doc_ids,
            "place": positions[first_idx],
            "size": sizes[first_idx],
            "n": counts,
        }
        return _with_shard_column(
            shard, pa.table({"digest": digests.take(first_idx), **columns})
        )

    def without_repeats(self, duplicates: pa.Table) -> pa.Table:
        """Remove all but the globally first occurrence of each confirmed duplicate passage."""
        positions, sizes, is_first = self._joined(duplicates.sort_by("place"))
        coverage_deltas = np.zeros(len(self.words.codes) + 1, np.int64)
        for starts, passage_idx in self._occurrences(positions, sizes):
            is_duplicate = ~is_first[passage_idx] | (starts != positions[passage_idx])
            np.add.at(coverage_deltas, starts[is_duplicate], 1)
            np.add.at(coverage_deltas, (starts + sizes[passage_idx])[is_duplicate], -1)
        return self._without(np.flatnonzero(coverage_deltas.cumsum()))

    def _runs(self) -> _AnchorRuns:
        hashes = self.words.hashes()
        window_starts = self.words.window_starts(self.window)
        anchor_words = max(1, 2 * self.window // 5)
        ngram_hashes = mix64(window_hashes(hashes, anchor_words))
        anchor_positions = _sliding_argmin(
            ngram_hashes, self.window - anchor_words + 1
        )[window_starts]
        run_offsets = np.flatnonzero(changes(anchor_positions))
        start = window_starts[run_offsets]
        size = np.diff(run_offsets, append=len(window_starts))

        doc_idx = self.words.text_at(start)
        end = start + size - 1 + self.window
        prev_hash = np.where(start > self.words.offsets[doc_idx], hashes[start - 1], 0)
        next_hash = np.where(
            end < self.words.offsets[doc_idx + 1], hashes.take(end, mode="clip"), 0
        )
        run_hash = np.add.reduceat(
            mix64(window_hashes(hashes, self.window))[window_starts], run_offsets
        )
        context = mix64(run_hash + prev_hash) + next_hash
        return _AnchorRuns(
            start,
            size,
            ngram_hashes[anchor_positions[run_offsets]].view(np.int64),
            context.view(np.int64),
        )

    def _cut_passages(
        self, repeated_anchors: pa.Table
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the position and size of each candidate duplicate passage, sorted by position."""
        runs = self._runs()
        uniform_flags = repeated_anchors["uniform"].take(
            pc.index_in(runs.anchor, repeated_anchors["anchor"])
        )
        is_uniform = np.asarray(uniform_flags.fill_null(False))
        is_varying = ~np.asarray(uniform_flags.fill_null(True))
        singleton_starts = concat_ranges(runs.start[is_varying], runs.size[is_varying])

        start = runs.start[is_uniform]
        size = runs.size[is_uniform]
        chain_starts = np.flatnonzero(
            changes(start - sizes_to_offsets(size)[:-1], self.words.text_at(start))
        )
        idx_in_chain = concat_ranges(
            np.zeros_like(chain_starts), np.diff(chain_starts, append=len(start))
        )
        group_starts = np.flatnonzero(idx_in_chain % _RUNS_PER_PASSAGE == 0)

        positions = np.concatenate([singleton_starts, start[group_starts]])
        n_windows = np.concatenate(
            [np.ones_like(singleton_starts), np.add.reduceat(size, group_starts)]
        )
        order = np.argsort(positions)
        return positions[order], n_windows[order] + self.window - 1

    def _joined(self, duplicates: pa.Table) -> tuple[np.ndarray, ...]:
        """Merge consecutive passages that occur once in this shard to save automaton states."""
        positions, sizes, counts, is_first = map(
            np.asarray, duplicates.drop_columns("shard").columns
        )
        ends = positions + sizes
        is_group_start = changes(is_first, counts, self.words.text_at(positions)) | (
            counts > 1
        )
        is_group_start[1:] |= positions[1:] != ends[:-1] - self.window + 1
        group_starts = np.flatnonzero(is_group_start)
        return (
            positions[group_starts],
            np.maximum.reduceat(ends, group_starts) - positions[group_starts],
            is_first[group_starts],
        )

    def _occurrences(self, positions: np.ndarray, sizes: np.ndarray) -> Iterator[tuple]:
        """Yield batches of match start positions and the index of the passage matched at each."""
        encoded, width = _encode_fixed_width(self.words)
        for chunk in slices(sizes, _WORDS_PER_AUTOMATON):
            automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
            bounds = (
                np.stack([positions[chunk], positions[chunk] + sizes[chunk]], axis=1)
                * width
            )
            for passage_idx, (start, end) in enumerate(bounds.tolist(), chunk.start):
                automaton.add_word(encoded[start:end], passage_idx)
            automaton.make_automaton()

            matches = np.fromiter(
                chain.from_iterable(automaton.iter(encoded)), np.int64
            )
            last_positions = matches[::2] // width
            passage_idx = matches[1::2]
            starts = last_positions - sizes[passage_idx] + 1
            in_same_doc = self.words.text_at(starts) == self.words.text_at(
                last_positions
            )
            yield starts[in_same_doc], passage_idx[in_same_doc]

    def _without(self, removed: np.ndarray) -> pa.Table:
        doc_idx = self.words.text_at(removed)
        group_starts = np.flatnonzero(
            changes(removed - np.arange(len(removed)), doc_idx)
        )
        starts = removed[group_starts] - self.words.offsets[doc_idx[group_starts]]
        ends = starts + np.diff(group_starts, append=len(removed))
        offsets = sizes_to_offsets(
            np.bincount(doc_idx[group_starts], minlength=len(self.texts))
        )

        texts = self.rows["text"].cast(pa.binary()).to_pylist()
        for i in np.unique(doc_idx[group_starts]).tolist():
            span_slice = slice(offsets[i], offsets[i + 1])
            texts[i] = _remove_word_ranges(
                texts[i], starts[span_slice], ends[span_slice]
            )
        spans = pa.StructArray.from_arrays([starts, ends], fields=list(_SPAN))
        return pa.table(
            {
                **{name: self.rows[name] for name in self.rows.column_names},
                "text": pa.array(texts, pa.binary()).view(pa.string()),
                "n_words": self.words.counts,
                "n_removed": np.bincount(doc_idx, minlength=len(texts)),
                "removed": pa.ListArray.from_arrays(offsets, spans),
            }
        )


def _with_shard_column(shard: pa.Scalar, table: pa.Table) -> pa.Table:
    return table.add_column(0, "shard", pa.repeat(shard, table.num_rows))


def _deduplicate_and_sort(table: pa.Table) -> pa.Table:
    """Sort and deduplicate rows so every pass sees the same order, regardless of shuffle order."""
    table = table.sort_by(
        [(f.name, "ascending") for f in table.schema if f.type.num_fields == 0]
    )
    ranks = (
        np.asarray(pc.rank(table[name], tiebreaker="dense"))
        for name in ("doc_id", "text")
    )
    return table.filter(changes(*ranks))


def _sliding_argmin(values: np.ndarray, size: int) -> np.ndarray:
    """Return the index of the leftmost minimum in each sliding window of ``size`` values."""
    indices = np.arange(len(values), dtype=np.int32)
    span = 1
    while span < size:
        step = min(span, size - span)
        indices = np.where(
            values[step:] < values[:-step], indices[step:], indices[:-step]
        )
        values = np.minimum(values[step:], values[:-step])
        span += step
    return indices


def _encode_fixed_width(words: Words) -> tuple[str, int]:
    """Encode all words as one string of fixed-width codes, and return it with the code width."""
    width = max(1, math.ceil(len(words.vocabulary).bit_length() / _BITS_PER_SYMBOL))
    shifts = np.arange(width) * _BITS_PER_SYMBOL
    symbols = (
        1 + (np.arange(len(words.vocabulary))[:, None] >> shifts) % 2**_BITS_PER_SYMBOL
    )
    # Use a separate range for each word's first symbol so that no match can start mid-word.
    symbols[:, 0] += 2**_BITS_PER_SYMBOL
    return (
        symbols.astype(np.uint8).take(words.codes, axis=0).tobytes().decode("ascii"),
        width,
    )


def _remove_word_ranges(text: bytes, starts: np.ndarray, ends: np.ndarray) -> bytes:
    """Remove the given word ranges, and the whitespace after each, from the text."""
    space_mask = is_space(np.frombuffer(b" " + text, np.uint8))
    word_offsets = np.append(
        np.flatnonzero(space_mask[:-1] & ~space_mask[1:]), len(text)
    )
    retained_ranges = zip(
        [0, *word_offsets[ends]], [*word_offsets[starts], len(text)], strict=True
    )
    remaining = b"".join(text[start:end] for start, end in retained_ranges)
    return remaining.rstrip() if word_offsets[ends[-1]] == len(text) else remaining
