"""Language identification by word-first backoff (HeLI; Jauhiainen et al., 2016).

A word seen in any language's training text is scored by its log frequency in each language. An
out-of-vocabulary word backs off to the mean score of its longest known character n-grams.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from curbline.llm.batches import (
    sizes_to_offsets,
    map_text_batches,
    parent_indices,
    concat_ranges,
    sanitize_utf8,
    text_slices,
)
from curbline.llm.training import bounded_sample
from curbline.llm.words import Words, hash_strings, mix64, window_hashes

UNDETERMINED = "und"

# Caps the size of the training sample, and therefore the size of the broadcast model.
MAX_TRAINING_BYTES = 16 * 2**20

# Order 0 denotes whole-word features; order n > 0 denotes character n-grams.
_WORD = 0
_LETTERS = r"\pL\pM"

# Pseudocount for a feature unseen in a language, relative to the largest training text.
_UNSEEN_COUNT = 0.1


@dataclass(frozen=True)
class LanguageModel:
    """Trained model. ``features`` has one row per observed ``key`` and ``language``, sorted by key.

    ``gain`` is the feature's log frequency in that language minus that of an unseen feature.
    """

    languages: tuple[str, ...]
    longest_ngram: int
    features: pa.Table


def train_language_model(
    documents: DataFrame,
    *,
    longest_ngram: int = 5,
    max_training_bytes: int = MAX_TRAINING_BYTES,
) -> LanguageModel:
    """Train on word and n-gram counts per ``lang``, from a sample balanced across languages.

    Rows with a null ``lang`` or ``text`` are ignored, and duplicate rows are each counted.
    ``doc_id`` is only used for sampling.
    """

    def count_batch_features(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                for rows in text_slices(texts):
                    yield from _count_features(texts[rows], language, longest_ngram)

    labelled = documents.where(
        col("lang").isNotNull() & col("text").isNotNull()
    ).select("doc_id", col("lang").cast("string"), sanitize_utf8("text").alias("text"))
    counts = (
        bounded_sample(labelled, max_training_bytes, col("lang"))
        .mapInArrow(
            count_batch_features, "lang string, order bigint, key bigint, n double"
        )
        .groupBy("lang", "order", "key")
        .agg(F.sum("n").alias("n"))
        .toArrow()
        .sort_by([("key", "ascending"), ("lang", "ascending")])
    )
    languages = counts["lang"].unique().sort()
    language_idx = pc.index_in(counts["lang"], languages).to_numpy()
    order = counts["order"].to_numpy()
    n = counts["n"].to_numpy()
    totals = np.zeros((longest_ngram + 1, len(languages)))
    np.add.at(totals, (order, language_idx), n)
    unseen_freq = _UNSEEN_COUNT / totals.max(axis=1, initial=1)
    gain = np.log(n / totals[order, language_idx] / unseen_freq[order]).astype(
        np.float32
    )
    features = pa.table({"key": counts["key"], "language": language_idx, "gain": gain})
    return LanguageModel(
        tuple(languages.to_pylist()), longest_ngram, features.combine_chunks()
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace ``lang_pred`` and ``score``, based only on each row's full ``text``.

    ``score`` is the predicted language's normalized likelihood. Ties are broken alphabetically.
    Texts that are null or have no letters get ``und`` and 0, as do all texts if the model is empty.
    """
    broadcast_features = documents.sparkSession.sparkContext.broadcast(model.features)
    languages = model.languages
    longest_ngram = model.longest_ngram

    def build_predictor():
        local_model = LanguageModel(languages, longest_ngram, broadcast_features.value)
        return lambda texts: _identify(texts, local_model)

    prediction = map_text_batches(
        "text", "lang_pred string, score double", build_predictor
    )
    return documents.withColumn("lang_pred", prediction).withColumns(
        {name: col("lang_pred")[name] for name in ("lang_pred", "score")}
    )


def _features(words: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the source word index and hash key of each feature of the given order."""
    if order == _WORD:
        return np.arange(len(words)), hash_strings(words).view(np.int64)
    lengths = pc.utf8_length(words).to_numpy() + 2
    padded = f" {'  '.join(words.to_numpy(zero_copy_only=False))} "
    code_points = np.frombuffer(padded.encode("utf-32-le"), np.uint32).astype(np.uint64)
    counts = np.maximum(lengths - order + 1, 0)
    keys = window_hashes(mix64(code_points), order)[
        concat_ranges(sizes_to_offsets(lengths)[:-1], counts)
    ]
    return parent_indices(counts), keys.view(np.int64)


def _count_features(
    texts: pa.Array, language: pa.Scalar, longest_ngram: int
) -> Iterator[pa.RecordBatch]:
    words = Words.folded(texts, _LETTERS)
    word_codes, word_counts = np.unique(words.codes, return_counts=True)
    for order in range(longest_ngram + 1):
        word_idx, keys = _features(words.vocabulary.take(word_codes), order)
        keys, key_idx = np.unique(keys, return_inverse=True)
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(keys)),
                "order": np.full(len(keys), order),
                "key": keys,
                "n": np.bincount(key_idx, word_counts[word_idx]).astype(float),
            }
        )


def _word_gains(words: pa.Array, model: LanguageModel) -> np.ndarray:
    """Return a language-by-word gain matrix, using each word's first backoff order with a match."""
    model_keys, language_idx, gain = (
        column.to_numpy() for column in model.features.columns
    )
    gains = np.zeros((len(model.languages), len(words)), np.float32)
    unscored = np.arange(len(words))
    for order in (_WORD, *range(model.longest_ngram, 0, -1)):
        word_idx, keys = _features(words.take(unscored), order)
        keys, key_idx = np.unique(keys, return_inverse=True)
        start, end = (
            np.searchsorted(model_keys, keys, side)[key_idx]
            for side in ("left", "right")
        )
        n_known = np.bincount(word_idx[end > start], minlength=len(unscored))
        rows = concat_ranges(start, end - start)
        word_idx = np.repeat(word_idx, end - start)
        np.add.at(
            gains,
            (language_idx[rows], unscored[word_idx]),
            gain[rows] / n_known[word_idx],
        )
        unscored = unscored[n_known == 0]
    return gains


def _identify(texts: pa.Array, model: LanguageModel) -> pa.Array:
    predicted_idx = np.full(len(texts), len(model.languages))
    score = np.zeros(len(texts))
    if model.languages:
        words = Words.folded(texts, _LETTERS)
        text_idx = words.texts()

        def sum_per_text(word_values: np.ndarray) -> np.ndarray:
            return np.bincount(text_idx, word_values[words.codes], len(texts))

        has_letter = pc.match_substring_regex(words.vocabulary, r"\pL")
        is_scorable = sum_per_text(has_letter.to_numpy(zero_copy_only=False)) > 0
        total_gains = np.stack(
            [sum_per_text(row) for row in _word_gains(words.vocabulary, model)]
        )[:, is_scorable]
        # Words in a text are far from independent, so divide by sqrt(word count) to temper scores.
        odds = np.exp(
            (total_gains - total_gains.max(axis=0)) / np.sqrt(words.counts[is_scorable])
        )
        predicted_idx[is_scorable], score[is_scorable] = total_gains.argmax(
            axis=0
        ), 1 / odds.sum(axis=0)
    labels = pa.array([*model.languages, UNDETERMINED])
    return pa.StructArray.from_arrays(
        [labels.take(predicted_idx), score], ["lang_pred", "score"]
    )
