import random
import re
from itertools import combinations

import pytest
import xxhash

from curbline.llm import buckets, jobs, simhash
from curbline.sources.local import inline_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import LARGE_DATA_SETTINGS, read_rows, collect_sorted_rows, settings


def plain_fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def brute_force_clusters(fingerprints, max_distance=3):
    clusters = {doc_id: {doc_id} for doc_id in fingerprints}
    for a, b in combinations(fingerprints, 2):
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance and clusters[
            a
        ] is not clusters[b]:
            merged = clusters[a] | clusters[b]
            clusters.update(dict.fromkeys(merged, merged))
    return sorted(
        (doc_id, f"{fingerprints[doc_id]:016x}", min(clusters[doc_id]))
        for doc_id in fingerprints
    )


def test_sample_clusters_match_brute_force(spark, sample_dir):
    rows = read_rows(sample_dir, "documents")
    expected = brute_force_clusters(
        {r["doc_id"]: plain_fingerprint(r["text"]) for r in rows}
    )
    assert (
        collect_sorted_rows(jobs.near_duplicate_documents(spark, sample_dir))
        == expected
    )


def test_handles_edge_cases_long_texts_and_conflicting_columns(spark):
    texts = [*EDGE_CASE_TEXTS, "TWO WORDS", "a b c d", generate_text(1, 200_000)]
    texts += [
        f"{generate_text(2, 1000)} {generate_text(seed, 4)}" for seed in range(20)
    ]
    df = with_conflicting_columns(
        documents(spark, texts), "node", "fingerprint", "component_id"
    )
    expected = brute_force_clusters(dict(enumerate(map(plain_fingerprint, texts))))
    assert collect_sorted_rows(simhash.find_near_duplicate_groups(df)) == expected
    assert len({row[2] for row in expected}) < len({row[1] for row in expected})


def test_skewed_buckets_and_long_chains_match_brute_force(spark):
    rng, centre = random.Random(3), 0x0123456789ABCDEF
    bit_flips = (rng.sample(range(24), rng.randrange(9)) for _ in range(200))
    neighbours = [centre ^ sum(1 << bit for bit in bits) for bits in bit_flips]
    chain = [(1 << 3 * length) - 1 for length in range(20)]
    fingerprints = dict(enumerate([*neighbours, *chain, *[centre] * 100, 0xF << 58]))
    fingerprints_df = inline_table(
        spark, fingerprints.items(), "doc_id bigint, node bigint"
    )
    with settings(spark, LARGE_DATA_SETTINGS):
        clusters_df = simhash.group_fingerprints(fingerprints_df, slice_members=8)
        actual = collect_sorted_rows(clusters_df.select("doc_id", "component_id"))
    assert actual == [
        (doc_id, component_id)
        for doc_id, _, component_id in brute_force_clusters(fingerprints)
    ]


def test_tile_size_is_bounded_for_large_buckets(spark):
    members_df = spark.range(3000).selectExpr(
        "id AS node", "7L AS bucket", "true AS at_home"
    )
    tile_sizes_df = buckets.assign_tiles(members_df, 100).groupBy("tile").count()
    assert max(n for _, n in collect_sorted_rows(tile_sizes_df)) < 300


@pytest.mark.parametrize(("distance", "shared"), [(0, 1), (2, 2), (3, 1), (3, 3)])
def test_at_least_one_block_mask_excludes_all_flipped_bits(distance, shared):
    masks = simhash.block_masks(distance, shared)
    for bits in combinations([1 << bit for bit in range(64)], distance):
        assert any(mask & sum(bits) == 0 for mask in masks)


def test_keeps_one_row_per_cluster_with_null_or_duplicate_ids(spark):
    a, b, c, d = (generate_text(seed, 60) for seed in range(4))
    rows = [(5, a), (5, a), (9, a), (None, a), (None, b), (None, b)]
    rows += [(7, c), (7, d), (1, ""), (2, None)]
    df = with_conflicting_columns(
        documents(spark, rows), "identity", "row", "component"
    )
    deduplicated_df = simhash.drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    expected = [(1, ""), (5, a), *sorted([(7, c), (7, d)]), (None, b)]
    assert collect_sorted_rows(deduplicated_df.select("doc_id", "text")) == expected


def test_handles_empty_input(spark):
    assert (
        collect_sorted_rows(simhash.find_near_duplicate_groups(documents(spark, [])))
        == []
    )


def test_deduplication_shuffles_texts_only_once(spark, sample_dir, capsys):
    df = jobs.read_corpus_table(spark, sample_dir, "documents")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        simhash.drop_near_duplicates(df).explain()
    plan_above_scan = capsys.readouterr().out.split("FileScan")[0]
    assert "SortMergeJoin" in plan_above_scan and plan_above_scan.count("Exchange") == 1
