"""Dictionary-encoded tokens for a batch of texts, so each distinct word is processed once."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from curbline.llm.batches import (
    byte_lengths,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
)


@dataclass(frozen=True)
class Words:
    """Tokenized texts, where text ``t`` is ``vocabulary[codes[offsets[t] : offsets[t + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> "Words":
        """Tokenize on ASCII whitespace without normalizing."""
        return cls._of_lists(pc.ascii_split_whitespace(texts))

    @classmethod
    def folded(cls, texts: pa.Array, char_class: str) -> "Words":
        """Lowercase and tokenize into runs of characters in the regex class ``char_class``."""
        return cls.split(texts).refined(
            lambda words: pc.replace_substring_regex(
                pc.utf8_lower(words), f"[^{char_class}]+", " "
            )
        )

    def refined(self, transform: Callable[[pa.Array], pa.Array]) -> "Words":
        """Apply ``transform`` to each word and re-tokenize it into zero or more words."""
        subtokens = Words.split(transform(self.vocabulary))
        sizes = subtokens.counts[self.codes]
        codes = subtokens.codes[concat_ranges(subtokens.offsets[self.codes], sizes)]
        return Words(subtokens.vocabulary, codes, sizes_to_offsets(sizes)[self.offsets])

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.offsets)

    def texts(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return parent_indices(self.counts)

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the text index for each of the given positions in ``codes``."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def hashes(self) -> np.ndarray:
        """Return a hash of each word that is stable across tasks."""
        return hash_strings(self.vocabulary)[self.codes]

    def window_starts(self, size: int) -> np.ndarray:
        """Return the start position in ``codes`` of each ``size``-word window within a text."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.counts - size + 1, 0))

    @classmethod
    def _of_lists(cls, token_lists: pa.Array) -> "Words":
        encoded = token_lists.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        non_empty = (byte_lengths(encoded.dictionary) > 0)[codes]
        offsets = sizes_to_offsets(non_empty)[
            sizes_to_offsets(token_lists.value_lengths().to_numpy())
        ]
        return cls(encoded.dictionary, codes[non_empty], offsets)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def as_bytes(strings: pa.Array) -> np.ndarray:
    """Convert Arrow strings to an array of Python ``bytes``."""
    return strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each string."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, as_bytes(strings)), np.uint64, len(strings)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a pseudorandom bijection on 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash each sliding window of ``size`` hashes by repeatedly doubling the span covered."""
    span = 1
    while span < size:
        step = min(span, size - span)
        hashes = mix64(hashes[:-step] + span) + hashes[step:]
        span += step
    return hashes
