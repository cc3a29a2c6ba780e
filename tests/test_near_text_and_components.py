import random
from itertools import combinations, pairwise

from curbline.operators.components import connected_components
from curbline.operators.near_text import (
    with_most_frequent_neighbor,
    find_substitution_edges,
)
from curbline.sources.local import inline_table
from tests.support import LARGE_DATA_SETTINGS, collect_sorted_rows, settings


def brute_force_components(edges):
    groups = set()
    for edge in edges:
        overlapping = {group for group in groups if group & set(edge)}
        groups = groups - overlapping | {frozenset(edge).union(*overlapping)}
    return {group for group in groups if len(group) > 1}


def group_by_label(labels_df):
    rows = collect_sorted_rows(labels_df)
    groups = {
        root: frozenset(node for node, label in rows if label == root)
        for _, root in rows
    }
    assert all(root in group for root, group in groups.items())
    assert len(rows) == len({node for node, _ in rows})
    return set(groups.values())


def edit_distance(left, right):
    prev_row = list(range(len(right) + 1))
    for i, a in enumerate(left, start=1):
        row = [i]
        for j, b in enumerate(right, start=1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
        prev_row = row
    return prev_row[-1]


def random_texts(rng, count):
    """Generate random strings over a small alphabet, some long enough to be keyed by hash."""
    texts = {"".join(rng.choices("ab🚗", k=rng.randrange(5))) for _ in range(count)}
    return sorted(texts | {"x" * 61 + text for text in sorted(texts)[:20]})


def test_components_handle_long_chains_hubs_reversed_edges_and_self_loops(spark):
    nodes = random.Random(5).sample(range(-(2**61), 2**61), 260)
    edges = [*pairwise(nodes[:150]), *((nodes[150], leaf) for leaf in nodes[151:250])]
    edges += [
        (nodes[250], nodes[251]),
        (nodes[251], nodes[250]),
        (nodes[252], nodes[252]),
    ]
    labels_df = connected_components(inline_table(spark, edges, "a bigint, b bigint"))
    assert group_by_label(labels_df) == brute_force_components(edges)


def test_components_when_hub_is_hot_key(spark):
    edges = [(0, leaf) for leaf in range(1, 30)] + [(29, 30), (40, 41)]
    with settings(spark, LARGE_DATA_SETTINGS):
        labels_df = connected_components(
            inline_table(spark, edges, "a bigint, b bigint")
        )
        assert group_by_label(labels_df) == brute_force_components(edges)


def test_substitution_edges_give_same_components_as_brute_force(spark):
    rng = random.Random(7)
    rows = [
        (i, text, rng.choice("pqr")) for i, text in enumerate(random_texts(rng, 150))
    ]
    expected_edges = [
        (i, j)
        for (i, left, left_group), (j, right, right_group) in combinations(rows, 2)
        if left_group == right_group
        and len(left) == len(right)
        and edit_distance(left, right) == 1
    ]
    df = inline_table(spark, rows, "id bigint, t string, g string")
    edges = collect_sorted_rows(find_substitution_edges(df, "t", ["g"]))
    assert brute_force_components(edges) == brute_force_components(expected_edges)


def test_most_frequent_neighbor_matches_brute_force(spark):
    rng = random.Random(11)
    counts = {
        text: rng.choice([1, 1, 2, 19, 20, 40, 400]) for text in random_texts(rng, 120)
    }

    def find_best_neighbor(text):
        more_frequent = [t for t, n in counts.items() if n >= 20 * counts[text]]
        neighbors = [t for t in more_frequent if edit_distance(t, text) == 1]
        return min(neighbors, key=lambda t: (-counts[t], t), default=None)

    result_df = with_most_frequent_neighbor(
        inline_table(spark, counts.items(), "t string, n bigint"), "t", 20
    )
    assert collect_sorted_rows(result_df) == [
        (text, n, find_best_neighbor(text)) for text, n in counts.items()
    ]
