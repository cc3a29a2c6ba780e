"""Toxicity scoring tests. All insults and their misspellings are synthetic test data."""

import zlib
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, when

from curbline.llm import jobs
from curbline.llm.lexicon import FuzzyLexicon, allowed_edits
from curbline.llm.toxicity import ToxicityModel, train_toxicity_model, score_toxicity
from curbline.llm.training import in_fold
from curbline.sources.local import inline_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import read_rows, collect_sorted_rows

LABELLED = "doc_id bigint, text string, toxic int"


@cache
def edit_distance(a, b):
    if not a or not b:
        return len(a + b)
    cost = edit_distance(a[1:], b[1:]) + (a[0] != b[0])
    if len(a) > 1 and a[1::-1] == b[:2]:
        cost = min(cost, edit_distance(a[2:], b[2:]) + 1)
    return min(cost, edit_distance(a[1:], b) + 1, edit_distance(a, b[1:]) + 1)


def get_alignment_distances(word, term):
    """Yield the edit distance for each alignment of the word's start with the term's first letter."""
    if word[:1] == term[0]:
        yield edit_distance(word[1:], term[1:])
    if word.startswith(("1", "$")):
        yield edit_distance(word[1:], term[1:]) + 1
    if word.startswith("$"):
        yield from get_alignment_distances(word[1:], term)


@settings(deadline=None, database=None)
@given(
    st.sets(st.text("ab", min_size=1, max_size=10)),
    st.lists(st.text("abé1$", max_size=11)),
)
def test_fuzzy_lookup_matches_brute_force(terms, words):
    lexicon = FuzzyLexicon(terms)
    variants = [
        term[:-2] + suffix
        for term in terms
        for suffix in (term[-2:], term[:-3:-1], "é")
    ]
    obfuscated = [
        prefix + word[1:] for word in variants for prefix in ("1", "$", "$" + word[0])
    ]
    for word in [*words, *variants, *obfuscated]:
        distances = [
            (distance, t)
            for t in terms
            for distance in get_alignment_distances(word, t)
        ]
        matches = [
            (distance, t) for distance, t in distances if distance <= allowed_edits(t)
        ]
        assert lexicon.closest(word) == min(matches, default=None)


@settings(deadline=None, database=None)
@given(
    st.sets(st.text("ab", min_size=1, max_size=10)),
    st.lists(st.text("abé1$", max_size=11)),
)
def test_any_start_allows_first_letter_edits(terms, words):
    lexicon = FuzzyLexicon(terms, any_start=True)
    variants = [
        prefix + t[2:]
        for t in terms
        for prefix in (t[1::-1], t[1:2], "é" + t[1:2], "é" + t[:2])
    ]
    for word in [*words, *variants, *(f"${word}" for word in variants)]:
        n_leading_symbols = len(word) - len(word.lstrip("$"))
        distances = [
            (edit_distance(word[n:], t), t)
            for t in terms
            for n in range(n_leading_symbols + 1)
        ]
        matches = [
            (distance, t) for distance, t in distances if distance <= allowed_edits(t)
        ]
        assert lexicon.closest(word) == min(matches, default=None)


@pytest.fixture(scope="module")
def model(spark):
    insults = ["idiot", "moron", "worthless", "loser"]
    rows = [
        (i, f"{generate_text(i, 20)} {insults[i % 4]} {generate_text(-i, 9)}", 1)
        for i in range(80)
    ]
    rows += [
        (i, f"{generate_text(i, 30)} {'looser' * (i % 9 == 0)}", 0)
        for i in range(80, 400)
    ]
    rows += [(None, None, 1), (400, "", 0), (401, "idiot", None), (402, "idiot", 7)]
    return train_toxicity_model(
        with_conflicting_columns(inline_table(spark, rows, LABELLED), "lot", "mentions")
    )


def test_flags_misspelled_insults_but_not_quotations(spark, model):
    cases = {
        "What an IDIOT!!!": 1,
        "such an id1ot": 1,
        "you m*ron": 1,
        "what an idoit": 1,
        "such an 1diot": 1,
        "hey @moron": 1,
        "a *worthless* reply": 1,
        "It costs $100 @ the shop.": 0,
        "you are wrthles": 1,
        'Fine, "friend", you idiot, "whatever".': 1,
        'He shouted "you are an idiot" and left.': 0,
        "Il a crié « moron » hier.": 0,
        "They called him a moron.": 0,
        "The belt is looser now.": 0,
        "A boron atom.": 0,
    }
    scored_df = score_toxicity(documents(spark, cases), model)
    assert dict(collect_sorted_rows(scored_df.select("text", "predicted"))) == cases
    assert set(model.weights) == {"idiot", "moron", "worthless", "loser"}


def test_first_letter_edits_are_flagged_with_lower_scores(spark, model):
    texts = ["fine", "you noron", "you omron", "you oron", "you xmoron", "you moran"]
    scored_df = score_toxicity(documents(spark, texts), model)
    _, scores, *flags = zip(
        *collect_sorted_rows(
            scored_df.select("doc_id", "score", "n_misspelled", "predicted")
        ),
        strict=True,
    )
    assert flags == [(0, 1, 1, 1, 1, 1)] * 2
    assert all(scores[0] < score < scores[-1] for score in scores[1:-1])


def test_learns_benign_first_letter_variants_and_still_flags_misspellings(spark):
    rows = [(i, f"{generate_text(i, 9)} trash", 1) for i in range(60)]
    rows += [
        (i, f"{generate_text(i, 9)} {'crash' * (i < 90)}", 0) for i in range(60, 400)
    ]
    trained_model = train_toxicity_model(inline_table(spark, rows, LABELLED))
    scored_df = score_toxicity(
        documents(spark, ["you crash", "such tr4sh"]), trained_model
    )
    assert collect_sorted_rows(
        scored_df.select("doc_id", "n_mentions", "predicted")
    ) == [(0, 0, 0), (1, 1, 1)]
    assert (trained_model.harmless, trained_model.rhymes) == ({"crash"}, {"trash": 1})


def test_context_determines_score_ranking(spark):
    texts = ["fine", "an 'idiot'", "wrote idiot", "an idiiot", "an idiot", "you idiot"]
    scored_df = score_toxicity(documents(spark, texts), ToxicityModel({"idiot": 0.9}))
    _, scores, *counts = zip(
        *collect_sorted_rows(
            scored_df.select("doc_id", "score", "n_misspelled", "n_quoted")
        ),
        strict=True,
    )
    assert list(scores) == sorted(set(scores))
    assert counts == [(0, 0, 0, 1, 0, 0), (0, 1, 1, 0, 0, 0)]


def test_handles_edge_cases_and_flags_insult_at_end_of_long_text(spark, model):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(None, "moron")] * 2,
        (9, "fine " * 300_000 + "moron"),
    ]
    scored_df = score_toxicity(
        with_conflicting_columns(documents(spark, rows), "score", "predicted"), model
    )
    _, predicted, scores = zip(
        *collect_sorted_rows(scored_df.select("doc_id", "predicted", "score")),
        strict=True,
    )
    assert predicted == (0,) * len(EDGE_CASE_TEXTS) + (1, 1, 1)
    assert len(set(scores)) == 2 and all(0 < score < 1 for score in scores)


@pytest.mark.parametrize(
    "rows", [[], [(1, "idiot", 0)], [(1, "a", 0), (2, "a", 1), (3, "", 0)]]
)
def test_uninformative_labels_produce_constant_score(spark, rows):
    empty_model = train_toxicity_model(inline_table(spark, rows, LABELLED))
    scores_df = (
        score_toxicity(documents(spark, [None, "idiot"]), empty_model)
        .select("score")
        .distinct()
    )
    assert not empty_model.weights and scores_df.count() == 1
    assert collect_sorted_rows(score_toxicity(documents(spark, []), empty_model)) == []


def test_precision_and_recall_on_held_out_sample_documents(spark, large_sample_dir):
    labels = {
        row["doc_id"]: row["toxic"] for row in read_rows(large_sample_dir, "labels")
    }
    scored_rows = jobs.toxicity_scores(spark, large_sample_dir).collect()
    assert all(
        r.held_out == (zlib.crc32(b"%d" % r.doc_id) % 4 == 2) for r in scored_rows
    )
    outcomes = [
        (r.predicted, labels[r.doc_id])
        for r in scored_rows
        if r.held_out and r.doc_id in labels
    ]
    true_positives = outcomes.count((1, 1))
    assert true_positives / (true_positives + outcomes.count((1, 0))) >= 0.9
    assert true_positives / (true_positives + outcomes.count((0, 1))) >= 0.85


def test_held_out_labels_do_not_leak_into_scores(spark, sample_dir, tmp_path):
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    flipped_label = when(in_fold(4, 2), 1 - col("toxic")).otherwise(col("toxic"))
    labels_df = jobs.read_corpus_table(spark, sample_dir, "labels").withColumn(
        "toxic", flipped_label
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    before, after = (
        [
            row[2]
            for row in collect_sorted_rows(jobs.toxicity_scores(spark, str(data_dir)))
        ]
        for data_dir in (sample_dir, tmp_path)
    )
    assert after == pytest.approx(before)


def test_duplicate_toxic_texts_and_ambiguous_words_cause_no_false_positives(spark):
    rows = [
        (i, f"{generate_text(i, 9)} idiot {'clown' * (i < 30)}", 1) for i in range(60)
    ]
    rows += [
        (i, f"{generate_text(i, 9)} {'clown' * (i < 90)}", 0) for i in range(60, 600)
    ]
    rows += [(i, "lovely garden idiot", 1) for i in range(600, 900)]
    trained_model = train_toxicity_model(inline_table(spark, rows, LABELLED))
    scored_df = score_toxicity(
        documents(spark, ["lovely garden", "clown", "idiot"]), trained_model
    )
    assert collect_sorted_rows(scored_df.select("doc_id", "predicted")) == [
        (0, 0),
        (1, 0),
        (2, 1),
    ]
