import random
import re

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from curbline.llm import jobs, jobs_sql, substrings
from curbline.llm.substrings import remove_duplicate_substrings
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_matches_sql,
    collect_sorted_rows,
    settings,
)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def brute_force_deduplicate(texts, window):
    seen, results = set(), []
    for doc_id, words in enumerate(map(words_of, texts)):
        removed_positions = set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            if ngram in seen:
                removed_positions.update(range(start, start + window))
            seen.add(ngram)
        remaining_words = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
        results.append(
            (
                doc_id,
                remaining_words,
                len(words),
                len(removed_positions),
                sorted(removed_positions),
            )
        )
    return results


def assert_matches_brute_force(spark, texts, window, **options):
    df = with_conflicting_columns(documents(spark, texts), "shard", "row", "n_removed")
    result_df = remove_duplicate_substrings(df, window=window, **options)
    actual = [
        (
            doc_id,
            words_of(text),
            n_words,
            n_removed,
            [i for span in spans for i in range(*span.values())],
        )
        for doc_id, text, n_words, n_removed, spans in collect_sorted_rows(result_df)
    ]
    assert actual == brute_force_deduplicate(texts, window)


def test_sample_matches_reference_sql(spark, sample_dir):
    result_df = jobs.repeated_passages(spark, sample_dir)
    assert_matches_sql(result_df, sample_dir, jobs_sql.REPEATED_PASSAGES)


@pytest.mark.parametrize(
    ("window", "vocabulary"), [(1, 900), (3, 14), (7, 3), (13, 2), (20, 1)]
)
def test_handles_overlapping_duplicates_from_small_vocabularies(
    spark, window, vocabulary
):
    texts = [generate_text(seed, seed % 70, vocabulary) for seed in range(150)]
    assert_matches_brute_force(
        spark, [*texts, *EDGE_CASE_TEXTS], window, shard_bytes=600
    )


@pytest.mark.parametrize("share", [0.0, 0.3, 1.0])
def test_handles_concatenated_and_repeated_excerpts(spark, share):
    rng = random.Random(1)
    sources = [generate_text(seed, 1500).split() for seed in range(3)]

    def sample_excerpt():
        start = rng.randrange(1400)
        return rng.choice(sources)[start : start + rng.choice([1, 19, 20, 21, 45, 900])]

    texts = [
        " ".join(
            sample_excerpt() + sample_excerpt() * rng.choice([1, 3]) + sample_excerpt()
        )
        for _ in range(80)
    ]
    assert_matches_brute_force(
        spark, texts + texts[:10], 20, shard_bytes=20_000, sample_share=share
    )


def make_texts_with_shared_passage(n_texts):
    return [
        f"{generate_text(seed, 15)} {generate_text('all', 40)} {generate_text(~seed, 15)}"
        for seed in range(n_texts)
    ]


def test_anchors_are_unique_per_shard_regardless_of_context(spark):
    sharded_df = substrings._shard_documents(
        documents(spark, make_texts_with_shared_passage(300)), 50_000
    )
    rows = collect_sorted_rows(
        substrings._extract_anchors(sharded_df, 20).select("shard", "anchor")
    )
    assert len(rows) == len(set(rows))


def test_keeps_first_occurrence_of_shared_passage_even_if_not_sampled(spark):
    assert_matches_brute_force(
        spark,
        make_texts_with_shared_passage(300),
        20,
        shard_bytes=3000,
        sample_share=0.05,
    )


def test_hot_key_rows_are_spread_across_partitions(spark):
    shards_df = spark.range(4000).selectExpr(
        "id AS shard", "id AS doc_id", "1L AS n", "0L AS place"
    )
    hot_keys_df = spark.range(1).selectExpr(
        "id AS anchor", "id AS digest", "id + 9 AS seen_in"
    )
    skewed_df = shards_df.withColumns(
        dict.fromkeys(("anchor", "digest", "context", "size"), lit(0))
    )
    with settings(spark, LARGE_DATA_SETTINGS):
        repeated_df = substrings._find_repeated_anchors(
            skewed_df, hot_keys_df.select("anchor")
        )
        confirmed_df = substrings._confirm_duplicate_passages(
            skewed_df, hot_keys_df.drop("anchor")
        )
        for result_df in (repeated_df, confirmed_df):
            partition_sizes = [
                n for _, n in result_df.groupBy(spark_partition_id()).count().collect()
            ]
            assert sum(partition_sizes) == 4000 and max(partition_sizes) < 1000
        assert collect_sorted_rows(confirmed_df.where("is_first").select("shard")) == [
            (0,)
        ]


def test_detects_long_duplicate_across_multiple_automata(spark, monkeypatch):
    monkeypatch.setattr(substrings, "_WORDS_PER_AUTOMATON", 60_000)
    text = f"{generate_text(1, 200_000)} {'x' * 500_000} {generate_text(2, 30)}"
    assert_matches_brute_force(spark, [text, f"new {text} end", None], 20)


def test_windows_do_not_cross_document_boundaries(spark):
    assert_matches_brute_force(spark, ["a b c d", "a b", "c d", "a b c d"], 4)


def test_preserves_whitespace_and_passthrough_columns(spark):
    df = documents(spark, ["a  b\nc ", "x\ty a b c\n\nz", "w\na\nb\nc", None, ""])
    passthrough_columns = ["shard", "n_words"]
    result_df = remove_duplicate_substrings(
        with_conflicting_columns(df, *passthrough_columns),
        window=3,
        carry=passthrough_columns,
    )
    expected_texts = ["a  b\nc ", "x\ty z", "w", None, ""]
    assert [row[1:3] for row in collect_sorted_rows(result_df)] == [
        (text, "theirs") for text in expected_texts
    ]


def test_keeps_one_occurrence_of_shared_passage_with_null_ids(spark):
    rows = [(None, f"a b c {n}") for n in "123"] + [(None, f"x y z {n}") for n in "456"]
    df = documents(spark, [*rows, (7, "x y z")])
    actual = collect_sorted_rows(
        remove_duplicate_substrings(df, window=3, shard_bytes=8, sample_share=1.0)
    )
    assert actual[0][:2] == (7, "x y z") and sorted(row[3] for row in actual) == [
        0,
        0,
        3,
        3,
        3,
        3,
        3,
    ]


@pytest.mark.parametrize("session", [{}, LARGE_DATA_SETTINGS])
def test_deduplicates_rows_and_orders_null_ids_last(spark, session):
    rows = [
        (None, "a b c d"),
        *[(4, "a b c")] * 20,
        (4, "p q r"),
        (None, "x y z"),
        (None, None),
    ]
    with settings(spark, session):
        actual = collect_sorted_rows(
            remove_duplicate_substrings(documents(spark, rows), window=3).select(
                "doc_id", "text"
            )
        )
    assert actual == [
        (4, "a b c"),
        (4, "p q r"),
        (None, "d"),
        (None, "x y z"),
        (None, None),
    ]


@pytest.mark.parametrize("texts", [[], [None], ["", " "]])
def test_handles_input_without_words(spark, texts):
    assert_matches_brute_force(spark, texts, 20)


def test_texts_are_shuffled_only_once(spark, sample_dir, capsys):
    result_df = jobs.repeated_passages(spark, sample_dir)
    result_df.collect()
    result_df.explain()
    final_plan = capsys.readouterr().out.split("== Initial Plan ==")[0]
    assert final_plan.count("FileScan") == 1 and final_plan.count("ReusedExchange") == 2
