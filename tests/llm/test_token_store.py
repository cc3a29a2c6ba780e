import pickle
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from curbline.llm import bpe, jobs, perfect_hash
from curbline.llm.token_store import TokenStore, write_token_store
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import (
    LARGE_DATA_SETTINGS,
    fail_once_at_commit,
    read_rows,
    collect_sorted_rows,
    settings,
)


@pytest.fixture(scope="module")
def tokenizer():
    return bpe.load_tokenizer(bpe.tokenizer_file(jobs.ENGLISH_VOCABULARY))


def concatenate_tokens(texts, end_id=0):
    reference_tokenizer = Tokenizer.from_file(
        bpe.tokenizer_file(jobs.ENGLISH_VOCABULARY)
    )
    reference_tokenizer.encode_special_tokens = True
    rows, start = [], 0
    for doc_id in sorted(texts):
        token_ids = [
            *reference_tokenizer.encode(
                texts[doc_id] or "", add_special_tokens=False
            ).ids,
            end_id,
        ]
        rows.append((doc_id, start, len(token_ids), token_ids))
        start += len(token_ids)
    return rows


@pytest.mark.parametrize("n_keys", [1, 2, 3, 7, 100, 50_000])
def test_perfect_hash_fills_every_slot_exactly_once(n_keys):
    keys = np.arange(n_keys, dtype=np.uint64) * 1024
    pilots = perfect_hash.build(keys)[perfect_hash.bucket_indices(keys, n_keys)]
    assert sorted(perfect_hash.slot_indices(keys, pilots, n_keys)) == list(
        range(n_keys)
    )


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        perfect_hash.build(np.array([1, 1], np.uint64))


def test_sample_tokens_match_reference_tokenizer(spark, sample_dir):
    texts = {row["doc_id"]: row["text"] for row in read_rows(sample_dir, "documents")}
    expected = [
        (*row, zlib.crc32(np.array(token_ids, "<u4")))
        for *row, token_ids in concatenate_tokens(texts)
    ]
    assert collect_sorted_rows(jobs.token_shards(spark, sample_dir)) == expected


@pytest.mark.parametrize("end_id", [0, 70_000])
def test_edge_cases_round_trip_across_shards_and_index_partitions(
    spark, tokenizer, tmp_path, end_id
):
    texts = dict(
        enumerate([*EDGE_CASE_TEXTS, "<|endoftext|>", generate_text(1, 200_000)])
    )
    texts |= {
        key: generate_text(key, 5) for key in (-(2**63), 2**63 - 1, *range(100, 400, 3))
    }
    rows = [*texts.items(), (None, "no key"), *[(3, "one")] * 30, (3, "other")]
    df = with_conflicting_columns(documents(spark, rows), "shard", "offset", "start")
    with settings(spark, LARGE_DATA_SETTINGS):
        store = write_token_store(
            df, tokenizer, str(tmp_path), end_id=end_id, keys_per_part=30
        )
        actual = collect_sorted_rows(
            store.fetch(documents(spark, [*rows, (50, ""), (-7, "")]))
        )
    expected = concatenate_tokens(texts, end_id)
    assert actual == expected

    shards = sorted(tmp_path.glob("*/ids/*.bin"))
    stored_tokens = np.concatenate(
        [np.fromfile(shard, "<u4" if end_id else "<u2") for shard in shards]
    )
    assert len(shards) > 1 and stored_tokens.tolist() == [
        i for *_, token_ids in expected for i in token_ids
    ]

    reader = pickle.loads(pickle.dumps(store.reader()))
    assert all(
        reader.get(doc_id).tolist() == token_ids for doc_id, *_, token_ids in expected
    )
    assert all(reader.get(unknown_id) is None for unknown_id in range(1000, 1200))


def test_store_overwrite_is_atomic(spark, tokenizer, tmp_path, monkeypatch):
    path = str(tmp_path / "with space")
    empty_store = write_token_store(documents(spark, []), tokenizer, path, end_id=0)
    assert (
        collect_sorted_rows(empty_store.fetch(documents(spark, ["a"]))) == []
        and empty_store.reader().get(0) is None
    )
    fail_once_at_commit(monkeypatch, number=1)
    with pytest.raises(ConnectionError):
        write_token_store(documents(spark, ["lost"]), tokenizer, path, end_id=0)
    assert TokenStore(spark, path).reader().get(0) is None
    store = write_token_store(documents(spark, [""]), tokenizer, path, end_id=9)
    assert store.reader().get(0).tolist() == [9]
