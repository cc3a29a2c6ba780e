import zlib

import pytest

from curbline.llm import jobs
from curbline.llm.language import identify_languages, train_language_model
from curbline.sources.local import inline_table
from tests.llm.support import documents, with_conflicting_columns
from tests.support import read_rows, collect_sorted_rows

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    """Train on two synthetic languages. The word "kalama" resembles "ka" but belongs to "zo"."""
    rows = [
        (1, "kala lama makala lakala kalala lamama", "ka"),
        (None, "zor rozo zorro ozor rozzo kalama", "zo"),
        (3, "zor zor zor", None),
        (4, None, "nil"),
    ]
    return train_language_model(
        with_conflicting_columns(
            inline_table(spark, rows, LABELLED_SCHEMA), "stratum", "key"
        )
    )


def predict_languages(spark, model, texts):
    df = with_conflicting_columns(documents(spark, texts), "lang", "lang_pred", "score")
    predictions_df = identify_languages(df, model).select(
        "doc_id", "lang_pred", "score"
    )
    return [row[1:] for row in collect_sorted_rows(predictions_df)]


def test_known_words_take_precedence_and_unseen_words_use_backoff(spark, model):
    texts = ["KALAMA!", "lakalala", "zorrozo", "qzq", "kala " * 1000 + "zor " * 300_000]
    predictions = predict_languages(spark, model, texts)
    assert [language for language, _ in predictions] == ["zo", "ka", "zo", "zo", "zo"]
    assert all(0.5 < score <= 1 for _, score in predictions)


def test_texts_without_letters_are_undetermined(spark, model):
    texts = [None, "", " \n", "12 34 ?! 🚗", "\u0301", (None, "7"), (None, "7")]
    assert predict_languages(spark, model, texts) == [("und", 0)] * len(texts)
    assert (
        predict_languages(spark, model, ["日本語"])[0][0]
        in model.languages
        == ("ka", "zo")
    )


def test_ties_are_broken_alphabetically(spark):
    tied_model = train_language_model(
        inline_table(spark, [(1, "same", "b"), (2, "same", "a")], LABELLED_SCHEMA)
    )
    assert predict_languages(spark, tied_model, ["same"]) == [("a", 0.5)]


def test_handles_empty_input(spark, model):
    empty_model = train_language_model(inline_table(spark, [], LABELLED_SCHEMA))
    assert predict_languages(spark, empty_model, ["kala"]) == [("und", 0)]
    assert predict_languages(spark, model, []) == []


def test_accuracy_on_held_out_sample_documents(spark, sample_dir):
    labels = {row["doc_id"]: row["lang"] for row in read_rows(sample_dir, "documents")}
    rows = jobs.document_languages(spark, sample_dir).collect()
    assert len(rows) == len(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    is_correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert sum(is_correct) / len(is_correct) >= 0.98
