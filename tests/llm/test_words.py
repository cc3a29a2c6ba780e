import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from curbline.llm.batches import concat_bytes, slices
from curbline.llm.training import bounded_sample, join_sampled_labels
from curbline.llm.words import Words, window_hashes
from tests.llm.support import documents
from tests.support import collect_sorted_rows


def spelled(words):
    tokens = words.vocabulary.take(words.codes).to_pylist()
    return [
        tokens[start:end]
        for start, end in zip(words.offsets, words.offsets[1:], strict=False)
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.text(" \t\n\v\f\r\x1c\x85\xa0aB,é", max_size=12), min_size=1, max_size=6
    )
)
def test_tokenization_matches_reference_regex(texts):
    sliced = pa.array(["before", *texts])[1:]
    assert spelled(Words.split(sliced)) == [
        re.findall(r"[^\x20\x09-\x0D]+", t) for t in texts
    ]
    assert spelled(Words.folded(sliced, r"\pL")) == [
        re.findall("[abé]+", t.lower()) for t in texts
    ]
    assert concat_bytes(sliced).tobytes() == "".join(texts).encode()


def test_window_hashes_match_iff_windows_are_equal():
    values = np.random.default_rng(0).integers(1, 3, 3000).astype(np.uint64)
    for size in (1, 2, 5, 8, 11):
        windows = [tuple(values[i : i + size]) for i in range(len(values) - size + 1)]
        hashes = window_hashes(values, size)
        assert (
            len(set(windows))
            == len(set(hashes))
            == len(set(zip(windows, hashes, strict=True)))
        )
    assert len(window_hashes(values[:3], 20)) == 0


def test_slices_cover_all_items_and_isolate_oversized_items():
    assert list(slices(np.array([2, 2, 9, 1]), 4)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 4),
    ]


def test_bounded_sample_respects_limit_and_keeps_entire_small_stratum(spark):
    docs_df = documents(spark, ["x" * 9] * 2000)
    is_rare = col("doc_id") < 20
    sample = collect_sorted_rows(
        bounded_sample(docs_df, 4000, is_rare).select("doc_id")
    )
    assert sample[:20] == [(i,) for i in range(20)]
    assert 180 <= len(sample) - 20 <= 200
    assert (
        collect_sorted_rows(
            bounded_sample(docs_df.repartition(5), 4000, is_rare).select("doc_id")
        )
        == sample
    )


def test_labels_are_sampled_and_deduplicated_by_id(spark):
    docs_df = documents(spark, ["x"] * 2000)
    labels_df = spark.range(4000).select((col("id") % 2000).alias("doc_id"), "id")
    joined_rows = collect_sorted_rows(join_sampled_labels(docs_df, labels_df, "id"))
    assert joined_rows == [(i, "x", i + 2000) for i in range(2000)]
    assert (
        150
        <= join_sampled_labels(docs_df, labels_df.where("id < 2000"), "id", 200).count()
        <= 250
    )
