"""Token ids stored as raw binary shards, with a minimal perfect hash index on ``doc_id``.

A published store contains:

``ids/``     Shards of raw little-endian token ids, two bytes each or four for a large vocabulary.
``index/``   One file per index partition: the hash pilots, followed by one slot per key.
``shards``   Table of each shard's ``file``, global ``start`` offset, ``n_tokens`` and ``id_bytes``.
``parts``    Table of each index partition's ``file`` and ``n_keys``, plus the total ``n_parts``.
``keys``     Table of every ``doc_id``.

Each task attempt writes to a unique file name, and only files listed in the tables are read, so
failed, retried and speculative tasks are safe.
"""

import math
from collections.abc import Iterator
from itertools import chain
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit
from tokenizers import Tokenizer

from curbline.llm import perfect_hash, shared_files
from curbline.llm.batches import (
    changes,
    sizes_to_offsets,
    split_bytes,
    sanitize_utf8,
    slices,
    text_slices,
)
from curbline.llm.bpe import Encoder, make_encoder_factory
from curbline.llm.words import mix64
from curbline.operators.skew import find_hot_keys, lookup, split_by_hot_keys
from curbline.storage import files
from curbline.storage.commits import Commit, CommitLog
from curbline.storage.scratch import materialize

KEYS_PER_PART = 200_000

# The fingerprint is a bijective hash of the key, so lookups never return false positives.
SLOT = np.dtype(
    [("fingerprint", "<u8"), ("offset", "<i8"), ("shard", "<i4"), ("n_tokens", "<u4")]
)

# Byte ranges at most _GAP_BYTES apart are coalesced into reads of up to about _READ_BYTES.
_GAP_BYTES, _READ_BYTES = 2**12, 2**22

_LOCATION_SCHEMA = "doc_id bigint, shard int, offset bigint, n_tokens bigint"


def write_token_store(
    documents: DataFrame,
    tokenizer: Tokenizer,
    path: str,
    *,
    end_id: int,
    keys_per_part: int = KEYS_PER_PART,
) -> "TokenStore":
    """Tokenize each full ``text``, append ``end_id`` and publish the ids in ``doc_id`` order.

    Null texts are treated as empty, and special-token strings are encoded as ordinary text. Rows
    are deduplicated by id, keeping the lexicographically smallest text, and rows with null ids are
    dropped. Other columns are ignored. An existing store at ``path`` is replaced only once the
    write completes.
    """
    spark = documents.sparkSession
    id_bytes = 2 if max(end_id, *tokenizer.get_vocab().values()) < 2**16 else 4
    encoder_factory = make_encoder_factory(spark, tokenizer)

    with CommitLog(spark, files.qualify_path(spark, path)).snapshot() as commit:
        folder = commit.path("ids")

        def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return _write_shard(batches, encoder_factory(), folder, end_id, id_bytes)

        locations_df = _sort_by_doc_id(documents).mapInArrow(
            write_shard, f"{_LOCATION_SCHEMA}, file string"
        )
        locations_df = materialize(locations_df, "token-places")
        _write_shard_table(commit, locations_df, id_bytes)
        _write_index(commit, locations_df.drop("file"), keys_per_part)
        commit.write("keys", locations_df.select("doc_id"))
    return TokenStore(spark, path)


class TokenStore:
    """The latest published snapshot of the token store at a path."""

    def __init__(self, spark: SparkSession, path: str):
        log = CommitLog(spark, files.qualify_path(spark, path))
        commits = log.current()
        self.keys, self.shards, self._parts = (
            log.read(table, commits) for table in ("keys", "shards", "parts")
        )
        self._folder = commits[-1].folder

    def reader(self) -> "TokenReader":
        """Return a picklable reader that works without Spark, e.g. in data loader workers."""
        return TokenReader(self._folder, self.shards.toArrow(), self._parts.toArrow())

    def fetch(self, keys: DataFrame, *, packed: bool = False) -> DataFrame:
        """Read documents through the index, returning one row per distinct ``doc_id``.

        Returns ``doc_id``, ``start`` (the global token offset), ``n_tokens`` and ``token_ids``.
        ``token_ids`` is an array or, if ``packed``, binary little-endian 32-bit integers. Null and
        unknown keys produce no row.
        """
        folder = self._folder
        (n_partitions,) = self._parts.agg(F.max("n_parts")).first()

        def lookup_locations(rows: pa.Table) -> pa.Table:
            return _lookup_locations(
                folder, rows[:1].to_pylist()[0], rows["doc_id"].to_numpy()
            )

        def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from _read_documents(folder, batch, packed)

        requested_df = keys.select(col("doc_id").cast("bigint")).dropna().distinct()
        requested_df = lookup(
            _with_index_partition(requested_df, n_partitions or 1),
            self._parts,
            ["part"],
            "inner",
        )
        locations_df = requested_df.groupBy("part").applyInArrow(
            lookup_locations, _LOCATION_SCHEMA
        )
        locations_df = lookup(
            locations_df, self.shards.drop("n_tokens"), ["shard"], "inner"
        )
        # Location rows are tiny but trigger large reads, so Spark must not coalesce the partitions.
        partitioned_df = locations_df.repartitionById(
            max(self.shards.count(), 1), "shard"
        )
        return partitioned_df.sortWithinPartitions("shard", "offset").mapInArrow(
            read_batches,
            "doc_id bigint, start bigint, n_tokens bigint, "
            f"token_ids {'binary' if packed else 'array<int>'}",
        )


class TokenReader:
    """Looks up any document with three small reads: its pilot, its slot and its token ids."""

    def __init__(self, folder: str, shards: pa.Table, partitions: pa.Table):
        self._folder = folder
        self._shards = {row["shard"]: row for row in shards.to_pylist()}
        self._parts = {row["part"]: row for row in partitions.to_pylist()}
        self._n_parts = max(partitions["n_parts"].to_pylist(), default=1)

    def get(self, doc_id: int) -> np.ndarray | None:
        """Return the document's token ids, including the end id, or None if it is not found."""
        key = np.array([doc_id], np.int64)
        partition = self._parts.get(int(_partition_ids(key, self._n_parts)[0]))
        if (
            partition is None
            or (location := _lookup_locations(self._folder, partition, key)).num_rows
            == 0
        ):
            return None
        return _read_ids(
            self._folder, self._shards[location["shard"][0].as_py()], location
        )


def _sort_by_doc_id(documents: DataFrame) -> DataFrame:
    df = documents.select(
        col("doc_id").cast("bigint"), sanitize_utf8("text").alias("text")
    )
    df = df.where(col("doc_id").isNotNull())
    if (hot_keys := find_hot_keys(df, ["doc_id"])) is not None:
        non_hot_df, hot_df = split_by_hot_keys(df, hot_keys)
        df = non_hot_df.union(hot_df.groupBy("doc_id").agg(F.min("text")))
    return df.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")


def _write_shard(
    batches: Iterator[pa.RecordBatch],
    encoder: Encoder,
    folder: str,
    end_id: int,
    id_bytes: int,
) -> Iterator[pa.RecordBatch]:
    """Write one sorted partition to a shard file and yield each document's location in it."""
    if (first_batch := next(batches, None)) is None:
        return
    shard = TaskContext.get().partitionId()
    file_name = f"{shard:06d}-{uuid4().hex}.bin"
    tokens_written = 0
    with shared_files.create(f"{folder}/{file_name}") as file:
        for batch in _deduplicate_sorted_batches(chain([first_batch], batches)):
            ids = encoder.encode(batch["text"])
            offsets = ids.offsets.to_numpy()
            file.write(
                np.insert(ids.values, offsets[1:], end_id).astype(f"<u{id_bytes}")
            )
            offsets = tokens_written + offsets + np.arange(len(offsets))
            tokens_written = offsets[-1]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "shard": np.full(len(batch), shard, np.int32),
                    "offset": offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "file": pa.repeat(file_name, len(batch)),
                }
            )


def _deduplicate_sorted_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    previous_key = None
    for batch in batches:
        keys = batch["doc_id"].to_numpy()
        is_first = changes(keys)
        is_first[0], previous_key = int(keys[0]) != previous_key, int(keys[-1])
        batch = batch.filter(is_first)
        yield from (batch[chunk] for chunk in text_slices(batch["text"]))


def _write_shard_table(commit: Commit, locations_df: DataFrame, id_bytes: int) -> None:
    """Write the shard metadata table.

    There is only one row per shuffle partition, so start offsets are computed on the driver.
    """
    sizes_df = locations_df.groupBy("shard", "file").agg(
        F.sum("n_tokens").alias("n_tokens")
    )
    shards = sizes_df.toArrow().sort_by("shard")
    shards = shards.append_column(
        "start", pa.array(sizes_to_offsets(shards["n_tokens"].to_numpy())[:-1])
    )
    shards_df = locations_df.sparkSession.createDataFrame(shards)
    commit.write("shards", shards_df.withColumn("id_bytes", lit(id_bytes)).coalesce(1))


def _write_index(commit: Commit, locations_df: DataFrame, keys_per_part: int) -> None:
    folder = commit.path("index")
    n_partitions = max(1, math.ceil(locations_df.count() / keys_per_part))

    def write_partition(rows: pa.Table) -> pa.Table:
        keys = _compute_fingerprints(rows["doc_id"].to_numpy())
        pilots = perfect_hash.build(keys)
        slot_idx = perfect_hash.slot_indices(
            keys, pilots[perfect_hash.bucket_indices(keys, len(keys))], len(keys)
        )
        slots = np.zeros(len(keys), SLOT)
        slots["fingerprint"][slot_idx] = keys
        for field in SLOT.names[1:]:
            slots[field][slot_idx] = rows[field].to_numpy()
        partition_id = rows["part"][0].as_py()
        file_name = f"{partition_id:06d}-{uuid4().hex}.idx"
        with shared_files.create(f"{folder}/{file_name}") as file:
            file.write(pilots.tobytes() + slots.tobytes())
        return pa.table(
            {"part": [partition_id], "file": [file_name], "n_keys": [len(keys)]}
        )

    partitions = _with_index_partition(locations_df, n_partitions).groupBy("part")
    partitions = partitions.applyInArrow(
        write_partition, "part bigint, file string, n_keys bigint"
    )
    commit.write("parts", partitions.withColumn("n_parts", lit(n_partitions)))


def _compute_fingerprints(keys: np.ndarray) -> np.ndarray:
    return mix64(keys.view(np.uint64))


def _partition_ids(keys: np.ndarray, n_partitions: int) -> np.ndarray:
    return (_compute_fingerprints(keys) % n_partitions).astype(np.int64)


def _with_index_partition(df: DataFrame, n_partitions: int) -> DataFrame:
    def assign_partitions(keys: pa.Array) -> pa.Array:
        return pa.array(_partition_ids(keys.to_numpy(), n_partitions))

    return df.withColumn(
        "part", arrow_udf(assign_partitions, "bigint").asNondeterministic()("doc_id")
    )


def _lookup_locations(folder: str, partition: dict, keys: np.ndarray) -> pa.Table:
    """Look up keys in one index partition and return the locations of those found."""
    fingerprints = _compute_fingerprints(keys)
    n_keys = partition["n_keys"]
    slots_offset = perfect_hash.n_buckets(n_keys) * perfect_hash.PILOT.itemsize
    with shared_files.open_file(f"{folder}/index/{partition['file']}") as file:
        pilots = _read_items(
            file,
            0,
            perfect_hash.PILOT,
            perfect_hash.bucket_indices(fingerprints, n_keys),
        )
        slots = _read_items(
            file,
            slots_offset,
            SLOT,
            perfect_hash.slot_indices(fingerprints, pilots, n_keys),
        )
    location_columns = {name: slots[name].copy() for name in ("shard", "offset")}
    candidates = pa.table(
        {
            "doc_id": keys,
            **location_columns,
            "n_tokens": slots["n_tokens"].astype(np.int64),
        }
    )
    return candidates.filter(slots["fingerprint"] == fingerprints)


def _read_documents(
    folder: str, locations: pa.RecordBatch, packed: bool
) -> Iterator[pa.RecordBatch]:
    group_starts = np.flatnonzero(changes(locations["shard"].to_numpy()))
    for start, end in zip(
        group_starts, [*group_starts[1:], len(locations)], strict=True
    ):
        shard_rows = locations[start:end]
        (shard,) = shard_rows[:1].to_pylist()
        for chunk in slices(
            shard_rows["n_tokens"].to_numpy() * shard["id_bytes"], _READ_BYTES
        ):
            rows = shard_rows[chunk]
            ids = _read_ids(folder, shard, rows).astype("<i4")
            offsets = sizes_to_offsets(rows["n_tokens"].to_numpy())
            token_ids = (
                split_bytes(ids, offsets * 4)
                if packed
                else pa.ListArray.from_arrays(offsets, ids)
            )
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"],
                    "start": shard["start"] + rows["offset"].to_numpy(),
                    "n_tokens": rows["n_tokens"],
                    "token_ids": token_ids,
                }
            )


def _read_ids(
    folder: str, shard: dict, locations: pa.Table | pa.RecordBatch
) -> np.ndarray:
    starts, sizes = (
        locations[name].to_numpy() * shard["id_bytes"]
        for name in ("offset", "n_tokens")
    )
    with shared_files.open_file(f"{folder}/ids/{shard['file']}") as file:
        return np.frombuffer(
            _read_ranges(file, starts, sizes), f"<u{shard['id_bytes']}"
        )


def _read_items(
    file: pa.NativeFile, offset: int, dtype: np.dtype, indices: np.ndarray
) -> np.ndarray:
    """Read the items at ``indices`` from an array stored at byte ``offset`` in the file."""
    unique_indices, inverse = np.unique(indices, return_inverse=True)
    sizes = np.full(len(unique_indices), dtype.itemsize)
    return np.frombuffer(
        _read_ranges(file, offset + unique_indices * dtype.itemsize, sizes), dtype
    )[inverse]


def _read_ranges(file: pa.NativeFile, starts: np.ndarray, sizes: np.ndarray) -> bytes:
    """Read sorted, non-overlapping byte ranges, coalescing nearby ranges into a single read."""
    ends = starts + sizes
    is_group_start = changes(starts // _READ_BYTES)
    is_group_start[1:] |= starts[1:] - ends[:-1] > _GAP_BYTES
    buffers = []
    for range_group in np.split(
        np.stack([starts, ends], axis=1), np.flatnonzero(is_group_start)[1:]
    ):
        start, end = range_group[0, 0], range_group[-1, 1]
        data = memoryview(file.read_at(end - start, start))
        if len(data) < end - start:
            raise EOFError("A file of the token store is cut short")
        buffers += [data[a:b] for a, b in (range_group - start).tolist()]
    return b"".join(buffers)
