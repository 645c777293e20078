"""Test connected components, fuzzy matching and nearest neighbours against brute-force results."""

import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from patronlake.operators import boxes, components, neighbours
from patronlake.operators.frames import create_literal_df
from patronlake.operators.typos import match_within_one_edit
from tests.compare import assert_same_rows


def test_connected_components_handles_chain_star_and_degenerate_edges(spark):
    chain, star = range(40), range(100, 4000)
    degenerate_edges = [(5000, 5001), (5001, 5000), (5002, 5002), (5003, None)]
    edges = [
        *pairwise(chain),
        *((star[-1], leaf) for leaf in star[:-1]),
        *degenerate_edges,
    ]
    nodes_by_label = {}
    for node, label in components.connected_components(
        create_literal_df(spark, edges, "a int, b int")
    ).collect():
        nodes_by_label.setdefault(label, []).append(node)
    assert sorted(map(sorted, nodes_by_label.values())) == [
        list(chain),
        list(star),
        [5000, 5001],
    ]
    assert all(label in members for label, members in nodes_by_label.items())


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b, 1):
            row.append(
                min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (char_a != char_b))
            )
    return row[-1]


def test_matches_within_one_edit_are_all_found_and_counted_once(spread_spark):
    rng = random.Random(1)
    alphabet = "ab\N{SLIGHTLY SMILING FACE}"
    short_texts = [
        "".join(rng.choices(alphabet, k=rng.randrange(6))) for _ in range(150)
    ]
    base = "".join(rng.choices(alphabet, k=300))
    long_texts = ["a" * size for size in range(62, 68)] + [
        base,
        base[:150] + base[151:],
        base[:-1] + "z",
        "z" + base,
    ]
    rows = [
        (f"id{i:03d}", rng.choice("xxy"), text) for i, text in enumerate(short_texts)
    ]
    rows += [
        (f"long{i}", "x", text)
        for i, text in enumerate([*long_texts, base[::-1], "q" * 300, "q" * 300])
    ]

    expected = []
    for row_id, block, text in rows:
        candidates = [
            row
            for row in rows
            if row[1] == block and row[0] != row_id and abs(len(row[2]) - len(text)) < 2
        ]
        matches = [
            (distance, row[0])
            for row in candidates
            if (distance := edit_distance(text, row[2])) <= 1
        ]
        if matches:
            expected.append((row_id, len(matches), *reversed(min(matches))))
    rows_with_nulls = [
        ("no block", None, "a"),
        ("no text", "x", None),
        (None, "x", "a"),
    ]
    df = create_literal_df(
        spread_spark, rows + rows_with_nulls, "key string, region string, name string"
    )
    assert_same_rows(match_within_one_edit(df, "key", "region", "name"), expected)


def test_long_strings_are_compared_without_truncation(spark):
    base = "".join(random.Random(2).choices("abcé", k=100_000))
    texts = [base, base[:70_000] + base[70_001:], "z" + base[1:-1] + "z"]
    df = create_literal_df(
        spark,
        [(i, "x", text) for i, text in enumerate(texts)],
        "id int, block string, text string",
    )
    assert_same_rows(
        match_within_one_edit(df, "id", "block", "text"), [(0, 1, 1, 1), (1, 1, 0, 1)]
    )


def test_kd_tree_is_balanced_and_radius_search_prunes_most_leaves(monkeypatch):
    monkeypatch.setattr(boxes, "_STEP", 1000)
    points = np.random.default_rng(1).normal(size=(4096, 3))
    tree = boxes.build_kd_tree(points, 16)

    def search_radius(radius: float) -> np.ndarray:
        return np.hstack(
            list(
                boxes.find_leaves_within_radius(
                    tree, points, np.full(len(points), radius)
                )
            )
        )

    point_indices, leaf_ids = search_radius(0)
    assert sorted(point_indices) == list(range(len(points)))
    assert Counter(Counter(leaf_ids).values()) == {16: 256}
    assert len(points) < search_radius(0.2).shape[1] < 0.05 * 256 * len(points)


@pytest.mark.parametrize("candidate_count", [3, 1500])
def test_nearest_neighbours_are_exact(spark, monkeypatch, candidate_count):
    monkeypatch.setattr(neighbours, "_TILE", 40)
    rng = np.random.default_rng(2)
    queries, candidates = (
        np.log1p(rng.poisson(mean, (size, 4)))
        for mean, size in ((6, 200), (3, candidate_count))
    )
    queries[::3], candidates[::3] = 1.0, 1.0

    def to_df(points):
        rows = [(str(i), *point) for i, point in enumerate(points.tolist())]
        return create_literal_df(
            spark, rows, "id string, a double, b double, c double, d double"
        )

    matches = neighbours.nearest_neighbours(
        to_df(queries), to_df(candidates), k=5, box_size=64
    ).collect()
    distances = np.linalg.norm(queries[:, None] - candidates, axis=2)
    sorted_distances = np.sort(distances, axis=1)
    assert (
        len({row[:2] for row in matches})
        == len({row[::2] for row in matches})
        == 200 * min(5, candidate_count)
    )
    for query_id, rank, candidate_id, distance in matches:
        assert distance == pytest.approx(
            distances[int(query_id), int(candidate_id)], abs=1e-12
        )
        assert distance == pytest.approx(
            sorted_distances[int(query_id), rank - 1], abs=1e-9
        )
