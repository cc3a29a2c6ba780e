import pytest

import corpus_pipeline
from curbline.llm import jobs
from curbline.sources.local import inline_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
ITEM = generate_text("item", 30)
PASSAGE = generate_text("passage", 60)


def corpus(spark, rows):
    document_rows = [
        (i, text, lang, None, text and len(text) or None) for i, text, lang in rows
    ]
    return inline_table(spark, document_rows, DOCUMENT_SCHEMA).coalesce(2)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    texts = {
        1: f"{generate_text(1, 200)}\n{PASSAGE}",
        2: "12345 !!!",
        3: f"{generate_text(1, 200)}\n{PASSAGE}".upper(),
        4: f"{PASSAGE} {generate_text(4, 200)}",
        5: f"{generate_text(5, 200)} {ITEM}",
        6: generate_text(6, 200),
        7: PASSAGE,
    }
    rows = [
        (doc_id, text, None if doc_id == 6 else "en") for doc_id, text in texts.items()
    ]
    corpus(spark, rows).write.parquet(f"{corpus_dir}/documents.parquet")
    documents(spark, [ITEM]).toDF("item_id", "text").write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


def test_pipeline_applies_every_stage(spark, data_dir):
    result_df = corpus_pipeline.run(spark, data_dir)
    expected_rows = [
        (1, f"{generate_text(1, 200)}\n{PASSAGE}", "en"),
        *((i, generate_text(i, 200), "en") for i in (4, 6)),
    ]
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        corpus_pipeline.encode_tokens(spark, corpus(spark, expected_rows), "")
    )
    assert all(row.round_trip and row.n_tokens > 200 for row in result_df.collect())


@pytest.mark.parametrize(
    ("name", "ids"),
    [
        ("language_id", [3, 4, 6, 7, 9, 9, 10, None]),
        ("simhash_near_dedup", [0, 3, 4, 5, 6, 7, 9, 10, None]),
        ("substring_dedup", [*range(8), 9, 10, None]),
        ("benchmark_decontamination", [*range(8), 9, 9, 10]),
        ("byte_level_bpe", [*range(8), 9, 9, 10, None]),
    ],
)
def test_stage_handles_edge_cases_and_empty_input(spark, data_dir, name, ids):
    stage = dict(corpus_pipeline.STAGES)[name]
    rows = [(i, text, None) for i, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(9, PASSAGE, "en")] * 2 + [
        (10, generate_text(1, 200_000, 10**6), "en"),
        (None, ITEM, "en"),
    ]
    docs_df = with_conflicting_columns(
        corpus(spark, rows), "score", "n_removed", "token_ids"
    )
    result_df = stage(spark, docs_df, data_dir)
    assert [
        doc_id for (doc_id,) in collect_sorted_rows(result_df.select("doc_id"))
    ] == ids
    assert name == "byte_level_bpe" or result_df.dtypes == corpus(spark, []).dtypes
    assert collect_sorted_rows(stage(spark, corpus(spark, []), data_dir)) == []


def test_language_stage_keeps_all_sample_documents(spark, sample_dir):
    docs_df = jobs.read_corpus_table(spark, sample_dir, "documents")
    assert collect_sorted_rows(
        corpus_pipeline.keep_known_languages(spark, docs_df, sample_dir)
    ) == collect_sorted_rows(docs_df)
