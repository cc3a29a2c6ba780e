"""Finding benchmark items inside documents, by the weighted Jaccard similarity of word shingles.

1. Each item is indexed under so many of its rarest shingles that the rest cannot reach the
   threshold (prefix filtering; Chaudhuri, Ganti and Kaushik, 2006). The shingle at every word of a
   document is looked up, so no stretch that is similar enough goes unseen.
2. The region around each hit is searched for the stretch, of any length, that is most similar to
   the item. So words may be inserted, deleted or cut off, and the text around a leak never counts.
3. A match is also given the Hamming distance of its SimHash from the item's. That decides nothing,
   because a few edits can move a fingerprint beyond any useful radius.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    inline,
    lit,
    log,
    pmod,
    struct,
    xxhash64,
)

from curbline.llm.batches import (
    sizes_to_offsets,
    map_text_batches,
    concat_ranges,
    sanitize_utf8,
    slices,
    text_slices,
)
from curbline.llm.words import Words, window_hashes
from curbline.operators.counting import count_by
from curbline.operators.reshape import union_by_name
from curbline.operators.skew import lookup
from curbline.storage.scratch import materialize

# About how many words of items are indexed and broadcast at once, at up to 300 bytes of index
# each. A larger benchmark takes one pass over the documents per block.
BLOCK_WORDS = 500_000

_ALPHABET = r"\pL\pM\pN"
_BLOCKS, _BLOCK_BITS = 4, 16
_CANDIDATE_BATCH_SIZE = 2**20

# Bounds on a similarity are loosened by this much, so that rounding never costs a match.
_ROUNDING_TOLERANCE = 1e-9

_MATCH_SCHEMA = (
    "item_id bigint, start_word bigint, n_words bigint, distance int, similarity double"
)
_MATCH_TYPE = pa.struct(
    {
        "item_id": pa.int64(),
        "start_word": pa.int64(),
        "n_words": pa.int64(),
        "distance": pa.int32(),
        "similarity": pa.float64(),
    }
)


@dataclass(frozen=True)
class MatchConfig:
    """When a stretch of a document counts as an item.

    Words are runs of letters and digits in lower case, so case, spacing and punctuation hide
    nothing. A shingle that ``n`` different items hold weighs ``1 / (1 + ln n)``, and any other 1,
    so that the wording of a shared template proves less than an item's own.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    block_words: int = BLOCK_WORDS


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """One row for each document and each item of the benchmark that its whole ``text`` holds.

    Returns ``doc_id``, ``item_id``, and of the most similar stretch, the first on a tie:
    ``start_word`` from 0, ``n_words``, the least Hamming ``distance`` between the SimHash of one of
    its windows and one of the item's, and its ``similarity``. Every item that reaches
    ``min_similarity`` is found, verbatim or edited. Null texts match nothing, and neither does an
    item shorter than a shingle. Null ids are returned as they are. A repeated document is
    reported each time and a repeated item once. Other columns are ignored.
    """
    passes = (
        documents.select("doc_id", leaks)
        for leaks in _leaks_by_block(benchmark, matching)
    )
    return union_by_name(passes).select("doc_id", inline("leaks"))


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Keep the rows in which ``find_leaks`` finds nothing, unchanged and without a shuffle."""
    *earlier, last = _leaks_by_block(benchmark, matching)
    for leaks in earlier:
        documents = materialize(documents.where(F.size(leaks) == 0), "decontaminated")
    return documents.where(F.size(last) == 0)


def window_shape(n_words: int) -> tuple[int, int]:
    """The size of the windows that fingerprint so many words, and how many fit at least.

    The size is odd, so that no bit of a fingerprint is ever tied.
    """
    shortest = 1
    while (longer := max(shortest + 1, shortest * 5 // 4)) <= n_words:
        shortest = longer
    size = (shortest - shortest // 5 - 1) | 1
    return size, shortest - size + 1


class WindowFingerprints:
    """The SimHash of any window over a sequence of hashes, from running counts of their bits."""

    def __init__(self, hashes: np.ndarray, longest: int):
        self._lane = np.min_scalar_type(longest)
        bits = (
            np.unpackbits(hashes.view(np.uint8))
            .astype(self._lane, copy=False)
            .view(np.uint64)
        )
        # Several counts share an integer. They overflow into each other, but that cancels in the
        # difference of two sums, where no count exceeds the window.
        self._sums = np.zeros((len(hashes) + 1, 8 * self._lane.itemsize), np.uint64)
        np.cumsum(bits.reshape(self._sums[1:].shape), axis=0, out=self._sums[1:])

    def at(self, starts: np.ndarray, size: int) -> np.ndarray:
        """The fingerprints of the windows of one size that begin at these places."""
        counts = self._sums.take(starts + size, axis=0) - self._sums.take(
            starts, axis=0
        )
        return np.packbits(counts.view(self._lane) > size // 2).view(np.uint64)


class HammingIndex:
    """Finds every stored fingerprint within ``radius`` bits of a query.

    Two such fingerprints differ by at most a quarter of the radius in one of their four blocks, so
    each is listed under every value that close to each of its blocks.
    """

    def __init__(self, prints: np.ndarray, radius: int):
        self._prints = prints
        self._radius = radius
        self._tables = []
        bits = [1 << bit for bit in range(_BLOCK_BITS)]
        flips = [
            sum(some)
            for n in range(radius // _BLOCKS + 1)
            for some in combinations(bits, n)
        ]
        for block in self._blocks(prints):
            keys = (block[:, None] ^ np.array(flips, np.uint16)).ravel()
            counts = np.bincount(keys, minlength=2**_BLOCK_BITS).astype(np.int32)
            listed = (np.argsort(keys, kind="stable") // len(flips)).astype(np.int32)
            self._tables.append(
                (counts, sizes_to_offsets(counts).astype(np.int32), listed)
            )

    def search(self, queries: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """``(query, stored, distance)`` of each close pair, once for each block that finds it."""
        for block, table in zip(self._blocks(queries), self._tables, strict=True):
            counts, firsts, listed = table
            asking = np.flatnonzero(counts.take(block) > 0)
            keys = block[asking]
            sizes = counts.take(keys)
            for some in slices(sizes, _CANDIDATE_BATCH_SIZE):
                query = np.repeat(asking[some], sizes[some])
                stored = listed[concat_ranges(firsts.take(keys[some]), sizes[some])]
                distance = np.bitwise_count(queries[query] ^ self._prints.take(stored))
                close = np.flatnonzero(distance <= self._radius)
                yield from zip(
                    *(c[close].tolist() for c in (query, stored, distance)), strict=True
                )

    @staticmethod
    def _blocks(prints: np.ndarray) -> np.ndarray:
        return prints.view(np.uint16).reshape(-1, _BLOCKS).T


def _leaks_by_block(benchmark: DataFrame, matching: MatchConfig) -> Iterator[Column]:
    """For each block of the benchmark, the column ``leaks`` of a text's matches with it."""
    items = _build_weighted_items(benchmark, matching.shingle_words)
    (n_words,) = items.agg(F.sum(F.size("words"))).first()
    n_blocks = math.ceil((n_words or 1) / matching.block_words)

    def in_block(number: int) -> Column:
        block = items.where(pmod(xxhash64("item_id", "words"), lit(n_blocks)) == number)
        shared = benchmark.sparkSession.sparkContext.broadcast(block.toArrow())
        return map_text_batches(
            "text",
            f"array<struct<{_MATCH_SCHEMA}>>",
            lambda: _BenchmarkSearcher(shared.value, matching).leaks,
        ).alias("leaks")

    return map(in_block, range(n_blocks))


def _build_weighted_items(benchmark: DataFrame, shingle_words: int) -> DataFrame:
    """Each distinct item as hashed ``words`` and ``shingles``, with weights of ``common`` ones."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch["text"]):
                words = Words.folded(batch["text"][rows], _ALPHABET)
                hashes = words.hashes()
                starts = words.window_starts(shingle_words)
                shingles = window_hashes(hashes, shingle_words)[starts].view(np.int64)
                yield pa.record_batch(
                    {
                        "item_id": batch["item_id"][rows],
                        "words": pa.ListArray.from_arrays(
                            words.offsets, hashes.view(np.int64)
                        ),
                        "shingles": pa.ListArray.from_arrays(
                            np.searchsorted(starts, words.offsets), shingles
                        ),
                    }
                )

    items = benchmark.select(
        col("item_id").cast("bigint"), sanitize_utf8("text").alias("text")
    )
    items = items.mapInArrow(
        hashed, "item_id long, words array<long>, shingles array<long>"
    )
    items = items.where(F.size("shingles") > 0).distinct()
    items = materialize(items.withColumn("wording", xxhash64("words")), "items")

    held = items.select("wording", explode("shingles").alias("shingle")).distinct()
    counted = lookup(
        held, count_by(held, "shingle").where(col("n") > 1), ["shingle"], "inner"
    )
    weighted = struct("shingle", (1 / (1 + log("n"))).alias("weight"))
    common = counted.groupBy("wording").agg(collect_list(weighted).alias("common"))
    return lookup(items, common, ["wording"]).drop("wording")


class _BenchmarkSearcher:
    """One block of the benchmark, indexed inside a task."""

    def __init__(self, items: pa.Table, matching: MatchConfig):
        self._matching = matching
        self._ids = items["item_id"].to_pylist()
        self._words = [
            words.values.to_numpy().view(np.uint64) for words in items["words"]
        ]
        self._shingles = [
            Counter(shingles) for shingles in items["shingles"].to_pylist()
        ]
        common = items["common"].combine_chunks().flatten().to_pylist()
        self._weights = {entry["shingle"]: entry["weight"] for entry in common}
        self._totals = [self._weight(shingles) for shingles in self._shingles]
        self._floor = max(
            matching.min_similarity - _ROUNDING_TOLERANCE, _ROUNDING_TOLERANCE
        )

        # The most shingles that a match can have: the item's, and as many others as it can afford.
        spare = (1 / self._floor - 1) / min(self._weights.values(), default=1)
        self._longest = [
            shingles.total() + int(spare * total)
            for shingles, total in zip(self._shingles, self._totals, strict=True)
        ]
        self._holders = defaultdict(list)
        for item in range(len(self._ids)):
            for shingle in self._rarest(item):
                self._holders[shingle].append(item)
        self._keys = pa.array(list(self._holders), pa.int64())

    def leaks(self, texts: pa.Array) -> pa.Array:
        """For each text, the best stretch for each item that it holds."""
        words = Words.folded(texts, _ALPHABET)
        hashes = words.hashes()
        size = self._matching.shingle_words
        shingles = window_hashes(hashes, size).view(np.int64)
        best = [{} for _ in range(len(texts))]
        for text, item, first, last in self._regions(words, shingles):
            region = shingles[first : last + 1].tolist()
            wanted = self._shingles[item]
            if (
                self._weight(wanted & Counter(region))
                < self._floor * self._totals[item]
            ):
                continue
            start, end = self._best_stretch(region, item)
            similarity = self._similarity(region[start:end], wanted)
            to_beat = best[text][item][-1] if item in best[text] else 0
            if similarity >= self._matching.min_similarity and similarity > to_beat:
                stretch = hashes[first + start : first + end + size - 1]
                start_word = first + start - words.offsets[text]
                distance = _min_hamming_distance(stretch, self._words[item])
                best[text][item] = (
                    self._ids[item],
                    start_word,
                    len(stretch),
                    distance,
                    similarity,
                )
        return pa.array([list(found.values()) for found in best], pa.list_(_MATCH_TYPE))

    def _rarest(self, item: int) -> Iterator[int]:
        """Shingles of which every match holds one, as the item's others weigh too little."""
        wanted = self._shingles[item]
        left = self._totals[item]
        for shingle in sorted(
            wanted, key=lambda shingle: -self._weights.get(shingle, 1)
        ):
            if left < self._floor * self._totals[item]:
                return
            yield shingle
            left -= wanted[shingle] * self._weights.get(shingle, 1)

    def _regions(self, words: Words, shingles: np.ndarray) -> list[tuple]:
        """Each ``(text, item, first, last)`` run of shingles within which a match could lie."""
        places = np.flatnonzero(pc.is_in(pa.array(shingles), self._keys))
        texts = words.text_at(places)
        lasts = words.offsets[texts + 1] - self._matching.shingle_words
        hits = np.stack(
            [places, shingles[places], texts, words.offsets[texts], lasts], axis=1
        )
        regions = defaultdict(list)
        for place, shingle, text, first, last in hits[places <= lasts].tolist():
            for item in self._holders[shingle]:
                runs, reach = regions[text, item], self._longest[item] - 1
                if not runs or place - reach > runs[-1][1]:
                    runs.append([max(first, place - reach), place])
                runs[-1][1] = min(last, place + reach)
        return sorted((*pair, *run) for pair, runs in regions.items() for run in runs)

    def _best_stretch(self, region: list[int], item: int) -> tuple[int, int]:
        """The start and end of the run of shingles most similar to the item, the first on a tie.

        It begins and ends with shingles of the item, as any other there would count against it.
        """
        wanted = self._shingles[item]
        total = self._totals[item]
        weights = np.array([self._weights.get(shingle, 1.0) for shingle in region])
        places, surplus_up_to = _find_shared_shingle_positions(region, wanted)
        spanned = np.cumsum(weights)[places]
        weights = weights[places]
        stops = np.searchsorted(places, places + self._longest[item])
        held = np.cumsum(weights)
        at_most = (held[stops - 1] - held + weights) / total
        best, stretch = 0, (0, 0)
        for first in np.flatnonzero(at_most >= self._floor):
            if min(at_most[first], 1) <= best + _ROUNDING_TOLERANCE:
                continue
            ends = slice(first, stops[first])
            shared = np.cumsum(weights[ends] * (surplus_up_to[ends] < places[first]))
            similarity = shared / (
                total + spanned[ends] - spanned[first] + weights[first] - shared
            )
            if (top := similarity.max()) > best + _ROUNDING_TOLERANCE:
                last = first + np.argmax(similarity >= top - _ROUNDING_TOLERANCE)
                best = top
                stretch = (int(places[first]), int(places[last]) + 1)
        return stretch

    def _similarity(self, stretch: list[int], wanted: Counter) -> float:
        if wanted.keys().isdisjoint(stretch):
            return 0
        found = Counter(stretch)
        return self._weight(found & wanted) / self._weight(found | wanted)

    def _weight(self, shingles: Counter) -> float:
        return math.fsum(
            n * self._weights.get(shingle, 1) for shingle, n in shingles.items()
        )


def _find_shared_shingle_positions(
    region: list[int], wanted: Counter
) -> tuple[np.ndarray, np.ndarray]:
    """Where an item's shingles stand, each with the last start from which it is a surplus repeat.

    A stretch shares a shingle only as often as the item holds it. Without such a start it is -1.
    """
    places = []
    surplus_up_to = []
    seen = defaultdict(list)
    for place, shingle in enumerate(region):
        if n := wanted.get(shingle):
            places.append(place)
            surplus_up_to.append(seen[shingle][-n] if len(seen[shingle]) >= n else -1)
            seen[shingle].append(place)
    return np.array(places), np.array(surplus_up_to)


def _min_hamming_distance(stretch: np.ndarray, item: np.ndarray) -> int:
    """The Hamming distance of the closest two windows, with one at every word of both."""
    size, _ = window_shape(min(len(stretch), len(item)))
    found, wanted = (
        WindowFingerprints(hashes, size).at(np.arange(len(hashes) - size + 1), size)
        for hashes in (stretch, item)
    )
    return int(min(np.bitwise_count(wanted ^ window).min() for window in found))
