"""Toxicity scores from a learned lexicon, its misspellings and the words around each mention.

A mention of a term is abuse with some chance: the term's weight, lowered if it is misspelled,
quoted or reported, and raised if somebody is addressed. A document's evidence is how unlikely it is
that none of its mentions is abuse, and a logistic curve turns that into the score.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, sqrt

from curbline.llm.batches import (
    sizes_to_offsets,
    map_text_batches,
    parent_indices,
    sanitize_utf8,
    text_slices,
)
from curbline.llm.lexicon import FuzzyLexicon
from curbline.llm.training import bounded_sample
from curbline.llm.words import Words
from curbline.storage.scratch import materialize

THRESHOLD = 0.3

# The bound on the labelled text that is learned from, and so on the lexicon that is broadcast.
MAX_TRAINING_BYTES = 128 * 2**20

# Words that report what somebody said, and words that address the reader, in English, French,
# German and Spanish.
REPORTING_WORDS = (
    "said says wrote writes called calls calling quoted word term insult "
    "dit écrit traité mot terme insulte "
    "sagte schrieb nannte wort begriff beleidigung "
    "dijo escribió llamó palabra término insulto"
).split()
ADDRESSING_WORDS = (
    "you your yourself tu toi vous dich dir bist euch eres usted tú".split()
)

_OPENING, _CLOSING = "“", "”"
_QUOTES = "\"'“”„‘’«»"

# Each edit leaves this share of a term's weight.
_EDIT_PENALTY = 0.9

# Another first letter often makes another word, as with "crash" and "trash", so it leaves only this
# share of what an edit elsewhere would.
_START_MISMATCH_PENALTY = 0.5

_ATTRIBUTION_ROUNDS = 8
_NEWTON_STEPS, _RIDGE = 50, 0.1


@dataclass(frozen=True)
class ContextConfig:
    """How the ``window`` of words on each side of a mention multiplies its odds of being abuse.

    A mention is quoted if quotation marks open and close around it within the window. It is
    reported if a reporting word comes ``near`` before it, and addressed if a word for the reader is
    that near on either side and neither of the others holds.
    """

    window: int = 12
    near: int = 4
    quoted: float = 0.005
    reported: float = 0.05
    addressed: float = 4.0


@dataclass(frozen=True)
class TermSelectionCriteria:
    """When a word of the labelled sample enters the lexicon.

    It must stand in more than one toxic document, raise the odds of toxicity by ``odds_ratio`` with
    a z-score over ``z``, and keep a ``weight`` once the other terms have had their share.
    """

    odds_ratio: float = 6.0
    z: float = 3.5
    weight: float = 0.02


@dataclass(frozen=True)
class ToxicityModel:
    """``weights`` gives each lower-case term the chance that a plain mention of it is abuse.

    ``harmless`` words only look like misspelled terms. The more such ``lookalikes`` a term has,
    the less a new misspelling of it counts. Those with another first letter are its ``rhymes``,
    which count only against misspellings that change the first letter too.
    """

    weights: Mapping[str, float]
    harmless: frozenset[str] = frozenset()
    lookalikes: Mapping[str, int] = field(default_factory=dict)
    context: ContextConfig = ContextConfig()
    intercept: float = -3.0
    slope: float = 4.0
    rhymes: Mapping[str, int] = field(default_factory=dict)


def train_toxicity_model(
    labelled: DataFrame,
    *,
    context: ContextConfig = ContextConfig(),
    test: TermSelectionCriteria = TermSelectionCriteria(),
    max_training_bytes: int = MAX_TRAINING_BYTES,
) -> ToxicityModel:
    """Learn terms, their weights and the curve from a sample of ``text`` with ``toxic`` 0 or 1.

    Rows with a null or any other label teach nothing, and copies of a text count once.
    ``doc_id`` only serves to draw the sample. Unless both labels occur, the lexicon is empty.
    """
    labelled = labelled.where(col("toxic").isin(0, 1)).select(
        "doc_id",
        sanitize_utf8("text").alias("text"),
        (col("toxic") == 1).alias("toxic"),
    )
    sample = bounded_sample(labelled, max_training_bytes, lit(0))
    sample = materialize(sample.select("text", "toxic").distinct(), "sample")

    # Most suspects only stand beside abuse. They are weeded out before misspellings are sought.
    suspects = ToxicityModel(
        dict.fromkeys(_select_candidate_terms(sample, test), 1.0), context=context
    )
    credit = _MentionAttribution(
        *_collect_training_examples(sample, suspects, misspelled=False)
    )
    draft = replace(suspects, weights=credit.weights(test.weight))
    return _calibrate_model(
        draft, *_collect_training_examples(sample, draft, misspelled=True)
    )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, *, threshold: float = THRESHOLD
) -> DataFrame:
    """Add or replace ``score`` from 0 to 1 and ``predicted``, from each whole ``text`` alone.

    Also counts its ``n_mentions`` of terms, and of them ``n_misspelled`` and ``n_quoted``, which
    includes the reported ones. A null or empty text scores as any other without a mention.
    """
    shared = documents.sparkSession.sparkContext.broadcast(
        {
            name: getattr(model, name)
            for name in ("weights", "harmless", "lookalikes", "rhymes")
        }
    )
    curve = replace(model, weights={}, harmless=frozenset(), lookalikes={}, rhymes={})
    kinds = {
        "score": "double",
        "n_mentions": "long",
        "n_misspelled": "long",
        "n_quoted": "long",
    }
    found = map_text_batches(
        "text",
        ", ".join(map(" ".join, kinds.items())),
        lambda: _TermMatcher(replace(curve, **shared.value)).scores,
    )
    scored = documents.withColumn("score", found)
    scored = scored.withColumns({name: col("score")[name] for name in kinds})
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


@dataclass(frozen=True)
class _Mentions:
    """In ``text``, ``word`` is ``term`` but for ``edits``, in a context with these ``odds``.

    ``other_start`` tells whether that takes an edit of the first letter other than masking it.
    """

    text: np.ndarray
    word: np.ndarray
    term: np.ndarray
    edits: np.ndarray
    other_start: np.ndarray
    odds: np.ndarray

    def by_text(self, n_texts: int) -> pa.Array:
        """The mentions of each text as a list."""
        names = {
            "word": "string",
            "term": "string",
            "edits": "int64",
            "other_start": "bool",
            "odds": "double",
        }
        columns = [pa.array(getattr(self, name), kind) for name, kind in names.items()]
        offsets = sizes_to_offsets(np.bincount(self.text, minlength=n_texts))
        return pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(columns, list(names))
        )

    def where(self, chosen: np.ndarray) -> "_Mentions":
        """Some of the mentions."""
        return _Mentions(*(column[chosen] for column in vars(self).values()))

    def evidence(
        self, weights: np.ndarray, model: ToxicityModel, n_texts: int
    ) -> np.ndarray:
        """Each text's place on the curve, given the weight of each mention's term."""
        crowding = 1 + np.array([model.lookalikes.get(term, 0) for term in self.term])
        rhymes = np.array([model.rhymes.get(term, 0) for term in self.term])
        crowding = np.where(
            self.other_start, (crowding + rhymes) / _START_MISMATCH_PENALTY, crowding
        )
        plain = weights * np.where(
            self.edits > 0, _EDIT_PENALTY**self.edits / crowding, 1
        )
        odds = self.odds * plain / np.maximum(1 - plain, 0.05)
        return np.log1p(np.bincount(self.text, np.log1p(odds), n_texts))


class _TermMatcher:
    """Finds a model's terms inside a task."""

    def __init__(self, model: ToxicityModel, misspelled: bool = True):
        exact = {term: (0, term) for term in model.weights}
        self._model = model
        self._closest = (
            FuzzyLexicon(exact, any_start=True).closest if misspelled else exact.get
        )
        self._same_start = FuzzyLexicon(exact).closest if misspelled else exact.get

    def mentions(self, texts: pa.Array) -> _Mentions:
        """Every word that is a term or a misspelling of one, with the same start if possible."""
        words = _words(texts)
        spellings = words.vocabulary.to_numpy(zero_copy_only=False)
        matches = np.fromiter(map(self._closest, spellings), object, len(spellings))
        is_term = matches.astype(bool)
        is_term[is_term] = [
            word not in self._model.harmless for word in spellings[is_term]
        ]
        other_start = is_term.copy()
        for code in np.flatnonzero(is_term):
            if match := self._same_start(spellings[code]):
                matches[code], other_start[code] = match, False
        places = np.flatnonzero(is_term[words.codes])
        codes = words.codes[places]
        edits = np.array([match[0] for match in matches[codes]], np.int64)
        terms = np.array([match[1] for match in matches[codes]], object)
        odds = _context_odds(words, places, self._model.context)
        text = words.text_at(places)
        return _Mentions(text, spellings[codes], terms, edits, other_start[codes], odds)

    def scores(self, texts: pa.Array) -> pa.Array:
        """The score and the counts of each text."""
        model, found = self._model, self.mentions(texts)
        weights = np.array([model.weights[term] for term in found.term])
        evidence = found.evidence(weights, model, len(texts))
        counted = (found.text, found.text[found.edits > 0], found.text[found.odds < 1])
        return pa.StructArray.from_arrays(
            [
                _sigmoid(model.intercept + model.slope * evidence),
                *(np.bincount(text, minlength=len(texts)) for text in counted),
            ],
            ["score", "n_mentions", "n_misspelled", "n_quoted"],
        )


def _words(texts: pa.Array) -> Words:
    """Lower-case words, which may hold digits and masking signs, and quotation marks as words."""
    letters = r"\pL\pM\pN"
    rewrites = (
        (f"[{_QUOTES}]", '"'),
        (f'^[^{letters}]*"[^{letters}]*([{letters}])', rf"{_OPENING} \1"),
        (f'([{letters}])[^{letters}]*"[^{letters}]*$', rf"\1 {_CLOSING}"),
        (f"[^{letters}{_OPENING}{_CLOSING}*@$!]+", " "),
        ("(^| )[*!]+|[*@$!]+( |$)", " "),
    )

    def rewrite(tokens: pa.Array) -> pa.Array:
        tokens = pc.utf8_rtrim(pc.utf8_lower(tokens), ".,")
        is_mixed = pc.invert(pc.utf8_is_alnum(tokens))
        mixed = tokens.filter(is_mixed)
        detached = pc.index_in(mixed, pa.array(["«", "»"]))
        for pattern, replacement in rewrites:
            mixed = pc.replace_substring_regex(mixed, pattern, replacement)
        mixed = pc.coalesce(
            pa.array([_OPENING, _CLOSING], mixed.type).take(detached), mixed
        )
        return pc.replace_with_mask(tokens, is_mixed, mixed)

    return Words.split(texts).refined(rewrite)


def _context_odds(
    words: Words, places: np.ndarray, context: ContextConfig
) -> np.ndarray:
    text = words.text_at(places)[:, None]
    first = words.offsets[text]
    end = words.offsets[text + 1]

    def steps_to(cues: list[str], direction: int) -> np.ndarray:
        """How far the nearest cue lies in that direction, or infinity if beyond the window."""
        is_cue = np.asarray(pc.is_in(words.vocabulary, pa.array(cues)))
        steps = np.arange(1, context.window + 1)
        around = places[:, None] + direction * steps
        found = (
            is_cue[words.codes.take(around, mode="clip")]
            & (around >= first)
            & (around < end)
        )
        return np.where(found, steps, np.inf).min(axis=1)

    opened = steps_to([_OPENING], -1) < steps_to([_CLOSING], -1)
    closed = steps_to([_CLOSING], 1) < steps_to([_OPENING], 1)
    reported = steps_to(REPORTING_WORDS, -1) <= context.near
    to_reader = np.minimum(
        steps_to(ADDRESSING_WORDS, -1), steps_to(ADDRESSING_WORDS, 1)
    )
    return np.select(
        [opened & closed, reported, to_reader <= context.near],
        [context.quoted, context.reported, context.addressed],
        1.0,
    )


def _select_candidate_terms(
    sample: DataFrame, test: TermSelectionCriteria
) -> list[str]:
    """The words that stand in clearly more of the toxic documents than chance would have it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch["text"]):
                words, labels = _words(batch["text"][rows]), np.asarray(
                    batch["toxic"][rows]
                )
                size = len(words.vocabulary)
                uses = pc.unique(words.texts() * size + words.codes).to_numpy()
                text, code = np.divmod(uses, size)
                n, toxic = (
                    np.bincount(c, minlength=size) for c in (code, code[labels[text]])
                )
                yield pa.record_batch(
                    {"word": words.vocabulary, "n": n, "toxic": toxic}
                )

    n_rows, n_toxic = sample.agg(F.count("*"), count_if("toxic")).first()
    if not 0 < n_toxic < n_rows:
        return []
    rate = n_toxic / n_rows
    n = F.sum("n")
    toxic = F.sum("toxic")
    stands_out = (toxic > 1) & (toxic - n * rate > test.z * sqrt(n * rate * (1 - rate)))
    matters = toxic * (1 - rate) >= test.odds_ratio * (n - toxic) * rate
    words = sample.mapInArrow(count, "word string, n long, toxic long").groupBy("word")
    suspects = words.agg((stands_out & matters).alias("suspect")).where("suspect")
    cues = [_OPENING, _CLOSING, *REPORTING_WORDS, *ADDRESSING_WORDS]
    return sorted(set(suspects.toArrow()["word"].to_pylist()).difference(cues))


def _collect_training_examples(
    sample: DataFrame, model: ToxicityModel, misspelled: bool
) -> tuple:
    """The sample's distinct cases: their mentions, their labels and their counts of rows."""

    def start():
        finder = _TermMatcher(model, misspelled)
        return lambda texts: finder.mentions(texts).by_text(len(texts))

    fields = (
        "word: string, term: string, edits: bigint, other_start: boolean, odds: double"
    )
    kind = f"array<struct<{fields}>>"
    rows = sample.select(
        "toxic", map_text_batches("text", kind, start).alias("mentions")
    )
    cases = rows.groupBy("toxic", "mentions").count().toArrow()
    lists = cases["mentions"].combine_chunks()
    columns = (column.to_pandas().to_numpy() for column in lists.flatten().flatten())
    found = _Mentions(parent_indices(lists.value_lengths().to_numpy()), *columns)
    return found, np.asarray(cases["toxic"], bool), cases["count"].to_numpy()


class _MentionAttribution:
    """How much each mention speaks for its term being abuse, and how much against.

    A toxic document shares one unit among its mentions by their terms' weights, which is repeated
    until words that merely stand beside abuse have lost their share. A plain mention in a clean
    document counts one unit against.
    """

    def __init__(self, found: _Mentions, toxic: np.ndarray, count: np.ndarray):
        self._terms, self._term = np.unique(found.term, return_inverse=True)
        self._text = found.text
        self._count = count[found.text]
        plain = (found.edits == 0) * np.minimum(found.odds, 1)
        self._blame, weight = plain * ~toxic[found.text], np.ones(len(self._terms))
        for _ in range(_ATTRIBUTION_ROUNDS):
            claim = plain * toxic[found.text] * weight[self._term]
            self._credit = claim / np.maximum(
                np.bincount(found.text, claim)[found.text], 1e-12
            )
            weight = self._weight(*self._totals())

    def weights(self, at_least: float) -> dict[str, float]:
        """The terms that reach a weight."""
        weighed = zip(self._terms, self._weight(*self._totals()).tolist(), strict=True)
        return {term: weight for term, weight in weighed if weight >= at_least}

    def weights_from_others(self) -> np.ndarray:
        """For each mention, the weight that all other documents give its term."""
        _, own = np.unique(
            self._text * len(self._terms) + self._term, return_inverse=True
        )
        others = self._totals()[:, self._term] - self._sums(own, 1)[:, own]
        return self._weight(*np.maximum(others, 0))

    def _totals(self) -> np.ndarray:
        return self._sums(self._term, self._count)

    def _sums(self, group: np.ndarray, times: np.ndarray | int) -> np.ndarray:
        return np.stack(
            [np.bincount(group, each * times) for each in (self._credit, self._blame)]
        )

    @staticmethod
    def _weight(credit: np.ndarray, blame: np.ndarray) -> np.ndarray:
        return credit / (credit + blame + 1)


def _calibrate_model(
    draft: ToxicityModel, found: _Mentions, toxic: np.ndarray, count: np.ndarray
) -> ToxicityModel:
    """Add the harmless words and the curve to a lexicon."""
    misspelled = found.where((found.edits > 0) & (found.odds >= 1))
    uses = Counter(misspelled.word)
    abuses = Counter(misspelled.word[toxic[misspelled.text]])
    near = dict(zip(misspelled.word, misspelled.term, strict=True))
    harmless = frozenset(word for word in uses if 2 * abuses[word] <= uses[word])
    rhyming = harmless.intersection(misspelled.word[misspelled.other_start])
    lookalikes = dict(Counter(near[word] for word in harmless - rhyming))
    rhymes = dict(Counter(near[word] for word in rhyming))
    model = replace(draft, harmless=harmless, lookalikes=lookalikes, rhymes=rhymes)

    # The curve is for unseen documents, so each case is weighed as if it had not been learned from.
    heeded = np.array([word not in harmless for word in found.word], bool)
    weights = _MentionAttribution(found, toxic, count).weights_from_others()
    evidence = found.where(heeded).evidence(weights[heeded], model, len(toxic))
    intercept, slope = _fit_logistic_regression(
        evidence, toxic, count, (draft.intercept, draft.slope)
    )
    return replace(model, intercept=intercept, slope=slope)


def _fit_logistic_regression(
    x: np.ndarray, y: np.ndarray, count: np.ndarray, prior: tuple
) -> list[float]:
    """Intercept and slope by damped Newton steps, drawn towards the prior where data is scarce."""
    design = np.stack([np.ones(len(x)), x], axis=1)
    fit = np.array(prior)
    for _ in range(_NEWTON_STEPS):
        chance = _sigmoid(design @ fit)
        gradient = design.T @ (count * (chance - y)) + _RIDGE * (fit - prior)
        curvature = (
            design.T * (count * chance * (1 - chance))
        ) @ design + _RIDGE * np.eye(2)
        step = np.linalg.solve(curvature, gradient)
        fit = fit - step / max(1, np.abs(step).max())
    return fit.tolist()


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
