import base64
import hashlib
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from curbline.llm import bpe, jobs
from curbline.sources.local import inline_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import read_rows, collect_sorted_rows

# The pre-tokenization regex that corresponds to the BPE rank files.
PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_EDGE_CASE_FRAGMENTS = st.sampled_from(
    [*" \n\t\r\x1c\x85\xa0\u1680\u2003\u3000.,'sa1é—🚗", "'ll", "aaa"]
)
TEXTS = st.lists(
    st.lists(_EDGE_CASE_FRAGMENTS | st.characters(codec="utf-8")).map("".join),
    min_size=1,
)


@pytest.fixture(scope="module")
def tokenizer():
    return bpe.load_tokenizer(bpe.tokenizer_file(jobs.MULTILINGUAL_VOCABULARY))


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return bpe.Encoder(tokenizer, bpe.token_bytes(tokenizer), {})


@pytest.fixture(scope="module")
def by_tiktoken():
    lines = (
        Path(bpe.tokenizer_file(jobs.MULTILINGUAL_VOCABULARY)).read_bytes().splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    encoding = tiktoken.Encoding(
        "own", pat_str=PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@settings(max_examples=300, deadline=None, database=None)
@given(TEXTS)
def test_ids_match_tiktoken_and_offsets_match_tokenizer(
    tokenizer, encoder, by_tiktoken, texts
):
    ids = encoder.encode(pa.array(texts))
    assert ids.to_pylist() == [by_tiktoken(text) for text in texts]
    starts, ends = (
        offsets.to_pylist() for offsets in encoder.character_spans(pa.array(texts), ids)
    )
    for text, *span in zip(texts, starts, ends, strict=True):
        assert list(zip(*span, strict=True)) == tokenizer.encode(text).offsets


def test_sample_matches_tiktoken_and_round_trips(spark, sample_dir, by_tiktoken):
    def build_expected_row(doc_id, text, **_):
        ids = by_tiktoken(text)
        digests = (
            hashlib.sha256(t.encode()).hexdigest()
            for t in (",".join(map(str, ids)), text)
        )
        return (doc_id, len(ids), *digests, len(text))

    expected = sorted(
        build_expected_row(**row) for row in read_rows(sample_dir, "documents")
    )
    assert collect_sorted_rows(jobs.bpe_round_trip(spark, sample_dir)) == expected


def test_edge_case_rows_round_trip(spark, tokenizer, by_tiktoken):
    texts = [
        *EDGE_CASE_TEXTS,
        "<|endoftext|>",
        "ab" * 3000,
        generate_text(1, 250_000),
        (None, "x"),
        (None, "x"),
    ]
    df = with_conflicting_columns(
        documents(spark, texts), "token_ids", "token_ends", "decoded_text"
    )
    rows = bpe.decode(bpe.encode(df, tokenizer), tokenizer).toArrow().to_pylist()
    assert len(rows) == len(texts)
    for row in rows:
        assert row["token_ids"] == by_tiktoken(row["text"] or "")
        assert row["decoded_text"] == (row["text"] or "")


def test_decode_handles_truncated_utf8_and_unknown_ids(spark, tokenizer, by_tiktoken):
    ids = by_tiktoken("a🦀")
    rows = enumerate([ids, ids[:-1], [], None, [None], [-1], [10**6]])
    decoded = bpe.decode(
        inline_table(spark, rows, "id int, token_ids array<int>"), tokenizer
    )
    _, raw_bytes, texts = zip(
        *collect_sorted_rows(decoded.drop("token_ids")), strict=True
    )
    assert texts == ("a🦀", "a\ufffd", "", None, None, None, None)
    assert "a🦀".encode().startswith(raw_bytes[1]) and len(raw_bytes[1]) > 1


def test_empty_input_returns_no_rows(spark, tokenizer):
    assert (
        collect_sorted_rows(
            bpe.decode(bpe.encode(documents(spark, []), tokenizer), tokenizer)
        )
        == []
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="not a plain byte-level BPE"):
        bpe.load_tokenizer(bpe.tokenizer_file("word_bpe_49k.json"))


def test_worker_cache_size_is_bounded(tokenizer, by_tiktoken, monkeypatch):
    monkeypatch.setattr(bpe, "_REMEMBERED_PIECES", 100)
    monkeypatch.setattr(bpe, "_KEPT_PIECES", 50)
    cache = {}
    encoder = bpe.Encoder(tokenizer, bpe.token_bytes(tokenizer), cache)
    for text in (f"{generate_text(seed, 40)} {'日本語' * 100}" for seed in range(30)):
        assert encoder.encode(pa.array([text])).to_pylist() == [by_tiktoken(text)]
    assert len(cache) <= 140 and max(map(len, cache)) < 10
