import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from curbline.llm import jobs
from curbline.llm.decontamination import (
    HammingIndex,
    MatchConfig,
    WindowFingerprints,
    drop_contaminated,
    find_leaks,
    window_shape,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import read_rows, collect_sorted_rows


def benchmark(spark, texts):
    return documents(spark, texts).withColumnRenamed("doc_id", "item_id")


def test_sample_leaks_match_substring_search(spark, sample_dir):
    def read_normalized_texts(table_name, id_column):
        rows = read_rows(sample_dir, table_name)
        return {
            r[id_column]: f" {' '.join(re.findall(r'[^\W_]+', r['text'].lower()))} "
            for r in rows
        }

    texts = read_normalized_texts("documents", "doc_id")
    items = read_normalized_texts("benchmark", "item_id")
    expected = sorted((d, i) for d in texts for i in items if items[i] in texts[d])
    leaks = jobs.benchmark_leaks(spark, sample_dir).select("doc_id", "item_id")
    assert expected and collect_sorted_rows(leaks) == expected


@pytest.mark.parametrize("block_words", [1500, 10**6])
def test_finds_verbatim_item_of_any_length_at_any_offset(spark, block_words):
    items = [generate_text(n, n) for n in (*range(5, 70), 300, 400)]
    cases = [(item_id, offset) for item_id in range(len(items)) for offset in range(13)]
    texts = [
        f"{generate_text('a', offset)} {items[i].upper()}, {generate_text('b', offset % 3)}"
        for i, offset in cases
    ]
    config = MatchConfig(block_words=block_words)
    args = (documents(spark, [*texts, "clean"]), benchmark(spark, items), config)
    leaks = find_leaks(*args)
    assert collect_sorted_rows(leaks) == [
        (doc_id, item_id, offset, len(items[item_id].split()), 0, 1.0)
        for doc_id, (item_id, offset) in enumerate(cases)
    ]
    assert collect_sorted_rows(drop_contaminated(*args)) == [(len(texts), "clean")]


def test_edited_items_match_only_at_or_above_threshold(spark):
    items = [generate_text(seed, 80).split() for seed in range(100)]
    edited_once = [" ".join([*words[:40], "changed", *words[41:]]) for words in items]
    edited_twice = [
        " ".join([*words[:20], "x", *words[21:60], "y", *words[61:]]) for words in items
    ]
    reordered = [" ".join(reversed(words)) for words in items]
    texts = [
        f"{generate_text('a', 31)} {text} {generate_text('b', 9)}"
        for text in edited_once + edited_twice + reordered
    ]
    leaks = find_leaks(
        documents(spark, texts), benchmark(spark, map(" ".join, items))
    ).collect()
    assert len(leaks) == 100
    assert all(
        leak.doc_id == leak.item_id and leak.similarity == 71 / 81 for leak in leaks
    )


def test_finds_all_items_with_replaced_words_just_above_threshold(spark):
    # The items and their corrupted copies are synthetic.
    cases = [(59, 2), (80, 4), (100, 6), (100, 4)] * 25
    items, texts, expected = [], [], []
    for i, (n, n_replaced) in enumerate(cases):
        items.append(generate_text(i, n))
        words = items[i].split()
        words[n // 2 : n // 2 + n_replaced] = [
            f"other{i}x{k}" for k in range(n_replaced)
        ]
        texts.append(
            f"{generate_text('a', i)} {' '.join(words)} {generate_text('b', 30)}"
        )
        expected.append((i, i, i, n, (n - 8 - n_replaced) / (n + n_replaced)))
    args = (documents(spark, texts), benchmark(spark, items))
    assert collect_sorted_rows(find_leaks(*args).drop("distance")) == expected
    assert collect_sorted_rows(drop_contaminated(*args)) == []


def test_finds_embedded_leaks_despite_insertions_deletions_and_truncation(spark):
    # The items and their corrupted copies are synthetic.
    a, b, c, d = items = [
        generate_text(seed, n).split() for seed, n in enumerate((55, 55, 40, 40))
    ]
    edited = [[*a[:27], "x", "y", *a[27:]], b[:27] + b[29:], c[:35], d[5:], c[:32]]
    texts = [
        f"{generate_text('a', 31)} {' '.join(words)} {generate_text('b', 30)}"
        for words in edited
    ]
    args = (documents(spark, texts), benchmark(spark, map(" ".join, items)))
    assert collect_sorted_rows(find_leaks(*args).drop("distance")) == [
        (0, 0, 31, 57, 47 / 57),
        (1, 1, 31, 53, 45 / 55),
        (2, 2, 31, 35, 31 / 36),
        (3, 3, 31, 35, 31 / 36),
    ]
    assert collect_sorted_rows(drop_contaminated(*args)) == [(4, texts[4])]


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_leaks_match_brute_force_span_search(spark, threshold):
    # Synthetic data: items that are repetitive or share a template, with random edits.
    rng = random.Random(1)
    items = [
        generate_text(seed, 30, vocab_size).split()
        for seed, vocab_size in enumerate((1, 2, 2, 3, 5000))
    ]
    items += [
        f"{generate_text('template', 20)} {generate_text(seed, 12)}".split()
        for seed in range(5, 8)
    ]
    texts = []
    for seed in range(120):
        words = list(items[seed % len(items)])
        for _ in range(rng.randrange(3)):
            pos, source_item = rng.randrange(len(words)), rng.choice(items)
            words[pos : pos + rng.randrange(4)] = source_item[: rng.randrange(9)]
        texts.append(
            [
                *generate_text(seed, seed % 9, 2).split(),
                *words,
                *generate_text(-seed, seed % 7).split(),
            ]
        )

    def get_shingles(words):
        return [tuple(words[pos : pos + 5]) for pos in range(len(words) - 4)]

    item_frequency = Counter(
        shingle for item in items for shingle in set(get_shingles(item))
    )
    weights = {shingle: 1 / (1 + math.log(n)) for shingle, n in item_frequency.items()}

    def score_spans(text_shingles, item_shingles):
        for start in range(len(text_shingles)):
            unmatched = Counter(item_shingles)
            intersection = 0
            union = sum(map(weights.get, item_shingles))
            for n_words, shingle in enumerate(text_shingles[start:], 5):
                unmatched[shingle] -= 1
                if unmatched[shingle] >= 0:
                    intersection += weights[shingle]
                else:
                    union += weights.get(shingle, 1)
                yield start, n_words, round(intersection / union, 9)

    best_matches = [
        (
            d,
            i,
            *max(
                score_spans(get_shingles(text), get_shingles(item)),
                key=lambda span: span[-1],
            ),
        )
        for d, text in enumerate(texts)
        for i, item in enumerate(items)
    ]
    expected = [leak for leak in best_matches if leak[-1] >= threshold]
    tables = documents(spark, map(" ".join, texts)), benchmark(
        spark, map(" ".join, items)
    )
    actual = collect_sorted_rows(
        find_leaks(*tables, MatchConfig(min_similarity=threshold)).drop("distance")
    )
    assert [(*leak[:-1], round(leak[-1], 9)) for leak in actual] == expected
    assert any(leak[-1] < threshold + 0.05 for leak in expected)


def test_shared_template_is_downweighted(spark):
    template = generate_text("template", 100)
    suffixes = [f"own{i} right{i} answer{i}" for i in range(40)]
    items = benchmark(spark, [f"{template} {suffix}" for suffix in suffixes])
    template_only_df = documents(
        spark, [f"{generate_text(1, 30)} {template} {generate_text(2, 30)}"]
    )
    template_weight = 96 / (1 + math.log(40))
    for df in (template_only_df, documents(spark, [template])):
        similarities = [leak.similarity for leak in find_leaks(df, items).collect()]
        assert similarities == pytest.approx(
            [template_weight / (template_weight + 3)] * 40
        )

    # With uniform weights the template alone would still match these items, at similarity 96 / 102.
    items = benchmark(spark, [f"{template} {suffix} {suffix}" for suffix in suffixes])
    assert collect_sorted_rows(find_leaks(template_only_df, items)) == []
    leak = find_leaks(template_only_df, items, MatchConfig(min_similarity=0.5)).first()
    assert leak.similarity == pytest.approx(template_weight / (template_weight + 6))


def test_handles_edge_case_documents_and_benchmark_items(spark):
    item = generate_text(1, 30)
    items = benchmark(
        spark, [(None, item), (None, item), (2, None), (3, ""), (4, "one")]
    )
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, item), (20, item), (20, item)]
    rows.append((21, f"{generate_text(2, 2**18 - 15)} {item} {item}"))
    df = with_conflicting_columns(
        documents(spark, rows), "leaks", "item_id", "similarity"
    )
    actual = collect_sorted_rows(
        find_leaks(df, with_conflicting_columns(items, "words", "wording"))
    )
    expected = [(20, None, 0), (20, None, 0), (21, None, 2**18 - 15), (None, None, 0)]
    assert [leak[:3] for leak in actual] == expected
    clean_df = drop_contaminated(df, items)
    assert collect_sorted_rows(clean_df) == collect_sorted_rows(df.where("doc_id < 20"))


def test_handles_empty_corpus_or_benchmark(spark):
    non_empty, empty = [generate_text(1, 30)], []
    assert (
        collect_sorted_rows(
            find_leaks(documents(spark, empty), benchmark(spark, non_empty))
        )
        == []
    )
    assert (
        drop_contaminated(documents(spark, non_empty), benchmark(spark, empty)).count()
        == 1
    )


def test_every_item_contains_a_full_window_at_any_stride_alignment():
    for n_words in range(1, 3000):
        size, stride = window_shape(n_words)
        assert n_words / 2 <= size <= n_words - stride + 1 and size % 2 == 1


@pytest.mark.parametrize("size", [1, 9, 255, 301])
def test_window_fingerprints_match_bitwise_majority(size):
    hashes = np.random.default_rng(size).integers(0, 2**64, 1500, np.uint64) | 0xFF
    starts = np.arange(0, len(hashes) - size + 1, 97)
    expected = [
        sum(
            1 << b
            for b in range(64)
            if 2 * (hashes[start : start + size] >> b & 1).sum() > size
        )
        for start in starts
    ]
    assert WindowFingerprints(hashes, size).at(starts, size).tolist() == expected


@pytest.mark.parametrize("radius", [0, 3, 4, 7, 10])
def test_hamming_index_returns_all_fingerprints_within_radius(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(0, 2**64, 200, np.uint64)
    bit_flips = np.packbits(rng.random((4000, 64)) < rng.random((4000, 1)) / 5).view(
        np.uint64
    )
    queries = np.tile(fingerprints, 20) ^ bit_flips
    distances = np.bitwise_count(queries[:, None] ^ fingerprints)
    expected = {(i, j, distances[i, j]) for i, j in np.argwhere(distances <= radius)}
    assert set(HammingIndex(fingerprints, radius).search(queries)) == expected
