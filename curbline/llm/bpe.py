"""Byte-level BPE encoding and decoding over Arrow batches, using the tokenizers library.

The library represents each byte as one printable character. Ranks in tiktoken format are converted
to a vocabulary and merges in that representation, and decoding inverts the same byte mapping.
"""

import base64
import os
import string
from collections.abc import Callable, Iterator, Mapping
from functools import cache
from itertools import compress, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8
from tokenizers import Tokenizer, decoders, models, pre_tokenizers

from curbline.llm.batches import (
    SLICE_BYTES,
    byte_lengths,
    sizes_to_offsets,
    split_bytes,
    concat_bytes,
    map_text_batches,
    slices,
)
from curbline.llm.words import as_bytes, is_space

# Capacity and post-eviction size of each worker's token ID cache (about 150 bytes per short piece).
# Eviction keeps the oldest entries, since frequent pieces appear early. Only affects performance.
_REMEMBERED_PIECES = 600_000
_KEPT_PIECES = 450_000
_SHORT_PIECE_BYTES = 48
_PIECES_PER_CALL = 512

# UTF-8 lead bytes of all non-ASCII whitespace characters.
_WIDE_SPACE_LEADS = (0xC2, 0xE1, 0xE2, 0xE3)

_BYTES = np.arange(256)
_STARTS_NO_SPACE = (_BYTES > 0x20) & ~np.isin(_BYTES, _WIDE_SPACE_LEADS)
_ALPHANUMERIC = np.isin(_BYTES, list((string.ascii_letters + string.digits).encode()))


def byte_characters() -> list[str]:
    """Return the byte-to-character mapping: printable Latin-1 is kept, the rest maps to U+0100 up."""
    substitutes = map(chr, range(256, 512))
    return [
        c if c.isprintable() and c != " " else next(substitutes)
        for c in map(chr, range(256))
    ]


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@cache
def load_tokenizer(path: str) -> Tokenizer:
    """Load a byte-level BPE tokenizer from ``.tiktoken`` ranks or a tokenizers JSON file.

    Both formats pre-tokenize with the GPT-2 split pattern. Executors do not need access to the file.
    """
    if path.endswith(".tiktoken"):
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        return _build_tokenizer_from_ranks(
            {base64.b64decode(token): int(rank) for token, rank in lines}
        )
    tokenizer = Tokenizer.from_file(path)
    pre_tokenizer = tokenizer.pre_tokenizer
    if (
        not isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        or pre_tokenizer.add_prefix_space
        or not pre_tokenizer.use_regex
        or tokenizer.normalizer is not None
        or not all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE")
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def encode(
    docs: DataFrame,
    tokenizer: Tokenizer,
    *,
    offsets: bool = True,
    decoded: bool = False,
) -> DataFrame:
    """Tokenize each row's full ``text``, adding or replacing ``token_ids``. Duplicates are kept.

    ``offsets`` adds ``token_starts`` and ``token_ends`` as half-open character spans; a character
    split across tokens is included in each token's span. ``decoded`` adds the same
    ``decoded_bytes`` as ``decode`` without needing a second Python worker. Null is encoded as an
    empty string, and special token strings are encoded as ordinary text.
    """
    encoder_factory = make_encoder_factory(docs.sparkSession, tokenizer)
    array_fields = (
        ["token_ids", "token_starts", "token_ends"] if offsets else ["token_ids"]
    )
    field_types = dict.fromkeys(array_fields, "array<int>") | (
        {"decoded_bytes": "binary"} if decoded else {}
    )

    def make_transform():
        encoder = encoder_factory()

        def encode_batch(texts: pa.Array) -> pa.Array:
            ids = encoder.encode(texts)
            spans = encoder.character_spans(texts, ids) if offsets else []
            decoded_arrays = [_decode(ids, encoder.tokens)] if decoded else []
            return pa.StructArray.from_arrays(
                [ids, *spans, *decoded_arrays], list(field_types)
            )

        return encode_batch

    encoded = map_text_batches(
        "text", ", ".join(map(" ".join, field_types.items())), make_transform
    )
    return docs.withColumn("token_ids", encoded).withColumns(
        {name: col("token_ids")[name] for name in field_types}
    )


def decode(df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode ``token_ids``, adding or replacing ``decoded_bytes`` and ``decoded_text``.

    Bytes are concatenated before UTF-8 decoding, which restores characters split across tokens.
    Incomplete characters become U+FFFD in the text but are preserved in the bytes. Both columns
    are null if the array is null or contains a null or out-of-vocabulary ID.
    """
    broadcast_tokens = df.sparkSession.sparkContext.broadcast(token_bytes(tokenizer))

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            for row_slice in slices(
                id_lists.value_lengths().fill_null(0).to_numpy() + 1, SLICE_BYTES
            ):
                yield _decode(id_lists[row_slice], broadcast_tokens.value)

    decoded_text = make_valid_utf8(col("decoded_bytes").cast("string"))
    decoded_df = df.withColumn(
        "decoded_bytes", arrow_udf(decode_batches, "binary")("token_ids")
    )
    return decoded_df.withColumn("decoded_text", decoded_text)


def token_bytes(tokenizer: Tokenizer) -> pa.Array:
    """Return the raw bytes of each token ID by inverting the byte mapping. Unused IDs are null."""
    codepoint_to_byte = {
        ord(character): byte for byte, character in enumerate(byte_characters())
    }
    vocabulary = tokenizer.get_vocab()
    special_tokens = tokenizer.get_added_tokens_decoder()
    tokens = [None] * (max(vocabulary.values()) + 1)
    for token, token_id in vocabulary.items():
        tokens[token_id] = (
            token.encode()
            if token_id in special_tokens
            else token.translate(codepoint_to_byte).encode("latin-1")
        )
    return pa.array(tokens, pa.binary())


def make_encoder_factory(
    spark: SparkSession, tokenizer: Tokenizer
) -> Callable[[], "Encoder"]:
    """Return a factory for per-task encoders. Successive tasks on the same worker share a cache."""
    broadcast_state = spark.sparkContext.broadcast(
        (tokenizer, token_bytes(tokenizer), {})
    )
    return lambda: Encoder(*broadcast_state.value)


class Encoder:
    """Encodes texts within a task, passing each distinct piece to the tokenizer only once."""

    def __init__(
        self, tokenizer: Tokenizer, tokens: pa.Array, piece_cache: dict[bytes, bytes]
    ):
        tokenizer.encode_special_tokens = True
        self.tokens = tokens
        self._tokenizer = tokenizer
        self._token_sizes = byte_lengths(tokens.fill_null(b""))
        self._remembered = piece_cache

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token IDs of each text. The input must not contain nulls."""
        data = concat_bytes(texts)
        text_offsets = sizes_to_offsets(byte_lengths(texts))
        split_points = _find_safe_split_points(data, text_offsets)
        pieces = split_bytes(data, split_points).dictionary_encode()
        packed_ids = self._packed_ids(pieces.dictionary).take(pieces.indices)
        offsets = (
            sizes_to_offsets(byte_lengths(packed_ids))[
                np.searchsorted(split_points, text_offsets)
            ]
            // 4
        )
        return pa.ListArray.from_arrays(
            offsets, concat_bytes(packed_ids).view(np.int32)
        )

    def character_spans(self, texts: pa.Array, ids: pa.ListArray) -> list[pa.ListArray]:
        """Return the start and end character offsets of the tokens produced by ``encode``."""
        char_counts = sizes_to_offsets((concat_bytes(texts) & 0xC0) != 0x80)
        byte_offsets = sizes_to_offsets(self._token_sizes[ids.values.to_numpy()])
        offsets = ids.offsets.to_numpy()
        text_starts = np.repeat(
            char_counts[byte_offsets[offsets[:-1]]], np.diff(offsets)
        )
        spans = (
            char_counts[byte_offsets[:-1] + 1] - 1 - text_starts,
            char_counts[byte_offsets[1:]] - text_starts,
        )
        return [
            pa.ListArray.from_arrays(offsets, positions.astype(np.int32))
            for positions in spans
        ]

    def _packed_ids(self, distinct_pieces: pa.Array) -> pa.Array:
        """Return the token IDs of each piece as packed int32 bytes."""
        if len(self._remembered) > _REMEMBERED_PIECES:
            for _ in range(len(self._remembered) - _KEPT_PIECES):
                self._remembered.popitem()
        pieces = as_bytes(distinct_pieces)
        cached_ids = pa.array(list(map(self._remembered.get, pieces)), pa.binary())
        is_cache_miss = cached_ids.is_null()
        uncached = distinct_pieces.filter(is_cache_miss)
        if len(uncached) == 0:
            return cached_ids

        words = uncached.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        batches = [
            words[i : i + _PIECES_PER_CALL]
            for i in range(0, len(words), _PIECES_PER_CALL)
        ]
        ids = np.concatenate([self._library_ids(batch) for batch in batches])
        id_offsets = np.searchsorted(
            sizes_to_offsets(self._token_sizes[ids]),
            sizes_to_offsets(byte_lengths(uncached)),
        )
        new_ids = split_bytes(ids, id_offsets * 4)
        entries = zip(pieces[np.asarray(is_cache_miss)], as_bytes(new_ids), strict=True)
        self._remembered.update(
            compress(entries, byte_lengths(uncached) <= _SHORT_PIECE_BYTES)
        )
        return pc.replace_with_mask(cached_ids, is_cache_miss, new_ids)

    def _library_ids(self, pieces: list[str]) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [pieces], is_pretokenized=True, add_special_tokens=False
        )
        return np.array(encoding.ids, np.int32)


def _find_safe_split_points(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the text boundaries plus byte offsets where the split pattern always starts a match.

    A match starts at the last whitespace before other text, and at a comma or period after a word.
    """
    is_split_point = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(is_space(data[:-1]))
    is_split_point[spaces] = _STARTS_NO_SPACE[data[spaces + 1]]
    before_punctuation = np.flatnonzero((data[1:] == ord(",")) | (data[1:] == ord(".")))
    is_split_point[before_punctuation + 1] = _ALPHANUMERIC[data[before_punctuation]]
    is_split_point[text_offsets] = True
    return np.flatnonzero(is_split_point)


def _decode(id_lists: pa.Array, tokens: pa.Array) -> pa.Array:
    ids = id_lists.flatten()
    in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(tokens)))
    token_lists = pa.ListArray.from_arrays(
        sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy()),
        tokens.take(pc.if_else(in_range, ids, None)),
        mask=id_lists.is_null(),
    )
    return pc.binary_join(token_lists, b"")


def _build_tokenizer_from_ranks(ranks: Mapping[bytes, int]) -> Tokenizer:
    byte_to_char = byte_characters()

    def token_to_string(token: bytes) -> str:
        return token.decode("latin-1").translate(byte_to_char)

    merge_candidates = (
        _find_final_merge_pair(token, ranks) for token in sorted(ranks, key=ranks.get)
    )
    merges = [
        tuple(map(token_to_string, parts))
        for parts in merge_candidates
        if len(parts) == 2
    ]
    vocabulary = {token_to_string(token): rank for token, rank in ranks.items()}
    # As in tiktoken, skip merges when a pattern match is already in the vocabulary.
    tokenizer = Tokenizer(models.BPE(vocabulary, merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    tokenizer.decoder = decoders.ByteLevel()
    return tokenizer


def _find_final_merge_pair(token: bytes, ranks: Mapping[bytes, int]) -> list[bytes]:
    """Merge a token's bytes in rank order to find the unique pair that produces it."""
    parts = [token[i : i + 1] for i in range(len(token))]
    while len(parts) > 2:
        pairs = enumerate(left + right for left, right in pairwise(parts))
        mergeable = [(ranks[pair], i, pair) for i, pair in pairs if pair in ranks]
        if not mergeable:
            break
        _, i, pair = min(mergeable)
        parts[i : i + 2] = [pair]
    return parts
