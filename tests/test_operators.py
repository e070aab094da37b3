"""Tests for the generic operators against brute-force reference implementations."""

import heapq
import random
from collections import Counter, defaultdict
from itertools import pairwise

import pytest

from carbontally.operators.graph import connected_components, shortest_paths
from carbontally.operators.joins import (
    semi_join_batch,
    bloom_prefilter,
    unseen,
    anti_join,
)
from carbontally.operators.ranking import first_per_key, get_top_emitters, with_rank
from carbontally.operators.skew import build_hot_key_predicate
from carbontally.operators.spelling import suggest_city_spellings
from tests.builders import make_df
from tests.comparison import assert_same_rows


def test_set_operations_are_null_safe(spark):
    batch_df = make_df(
        spark,
        "a string, b int",
        [("x", None), ("x", None), ("", 0), (None, 0), (None, 0)],
    )
    existing_df = make_df(spark, "a string, b int", [("x", None), ("y", 1)])

    assert_same_rows(unseen(batch_df, existing_df), [("", 0), (None, 0)])
    assert_same_rows(
        anti_join(batch_df, existing_df, ["a", "b"]), [("", 0), (None, 0), (None, 0)]
    )
    assert_same_rows(semi_join_batch(existing_df, batch_df, ["a", "b"]), [("x", None)])


def test_first_per_key_orders_by_code_point_with_nulls_last(spark):
    rows = [(1, None), (1, "\U0001f600"), (1, "\uff21"), (2, None), (3, "a"), (3, "B")]
    result_df = first_per_key(
        make_df(spark, "key int, name string", rows), ["key"], ["name"]
    )
    assert_same_rows(result_df, [(1, "\uff21"), (2, None), (3, "B")])


def test_floating_point_error_does_not_break_ties(spark):
    df = make_df(
        spark,
        "name string, ges double",
        [("b", 0.1), ("b", 0.2), ("a", 0.3), (None, 0.3), ("c", 0.2)],
    )
    assert_same_rows(
        get_top_emitters(df, ["name"], 3),
        [(1, "a", 0.3), (2, "b", 0.3), (3, None, 0.3)],
    )


def test_ranks_are_consecutive_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(2)
    rows = [
        (rng.choice(["large"] * 8 + ["small", None]), value)
        for value in rng.sample(range(10_000), 600)
    ]
    groups = defaultdict(list)
    for group, value in rows:
        groups[group].append(value)

    expected = [
        (group, value, sorted(groups[group]).index(value) + 1, len(groups[group]))
        for group, value in rows
    ]
    assert_same_rows(
        with_rank(make_df(spark, "name string, value int", rows), ["name"], ["value"]),
        expected,
    )


def test_hot_key_predicate_matches_all_hot_keys_with_few_false_positives(spark):
    keys = ["hot"] * 1000 + ["warm"] * 300 + [f"rare {i}" for i in range(1700)]
    df = make_df(spark, "key string", [(key,) for key in keys])

    matched_counts = Counter(
        row.key
        for row in df.filter(build_hot_key_predicate(df, ["key"], 0.1)).collect()
    )
    assert (matched_counts["hot"], matched_counts["warm"]) == (1000, 300) and len(
        matched_counts
    ) < 30
    assert df.filter(build_hot_key_predicate(df, ["key"], 0.5)).isEmpty()


def test_bloom_filter_keeps_all_matches_with_few_false_positives(spark, monkeypatch):
    monkeypatch.setattr("carbontally.operators.joins.BLOOM_WORDS", 256)
    existing_df = spark.range(20_000)
    batch_df = spark.range(0, 20_000, 20)
    candidate_ids = {
        row.id for row in bloom_prefilter(existing_df, batch_df, ["id"]).collect()
    }
    assert candidate_ids >= set(range(0, 20_000, 20)) and len(candidate_ids) < 1400


def generate_random_edges(seed):
    """Return a long chain of nodes in name order, plus a sparse random graph with duplicate and zero-weight edges."""
    rng = random.Random(seed)
    chain_edges = [
        (src, dst, 1.0) for src, dst in pairwise(f"chain {i:02d}" for i in range(14))
    ]
    random_edges = [
        (*map(str, rng.sample(range(70), 2)), float(rng.randrange(4)))
        for _ in range(70)
    ]
    return chain_edges + random_edges + random_edges[:5]


def dijkstra(edges, origin):
    distances, queue = {}, [(0.0, origin)]
    while queue:
        distance, node = heapq.heappop(queue)
        if node not in distances:
            distances[node] = distance
            for src, dst, weight in edges:
                if node in (src, dst):
                    heapq.heappush(
                        queue, (distance + weight, dst if node == src else src)
                    )
    return distances


EDGES_SCHEMA = "node string, neighbour string, length double"


def test_connected_components_match_reachable_node_sets(spark):
    edges = generate_random_edges(3)
    components = defaultdict(list)
    for node, component in connected_components(
        make_df(spark, EDGES_SCHEMA, edges)
    ).collect():
        components[component].append(node)

    expected = {frozenset(dijkstra(edges, node)) for node, _, _ in edges}
    assert sorted(map(sorted, components.values())) == sorted(map(sorted, expected))


def test_shortest_paths_match_dijkstra(spark):
    edges = generate_random_edges(4)
    origins = ["chain 00", edges[-1][0], "unlinked"]
    expected = [
        (start, end, km)
        for start in origins
        for end, km in dijkstra(edges, start).items()
        if start != end
    ]
    assert_same_rows(
        shortest_paths(make_df(spark, EDGES_SCHEMA, edges), origins), expected
    )


def test_empty_graph_returns_no_rows(spark):
    assert connected_components(make_df(spark, EDGES_SCHEMA, [])).isEmpty()
    assert shortest_paths(make_df(spark, EDGES_SCHEMA, []), ["Paris"]).isEmpty()


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target, 1):
            row.append(
                min(
                    prev_row[j] + 1,
                    row[-1] + 1,
                    prev_row[j - 1] + (source_char != target_char),
                )
            )
    return row[-1]


@pytest.mark.parametrize("max_edits", [1, 2])
def test_spelling_suggestions_match_brute_force_edit_distance(spark, max_edits):
    rng = random.Random(max_edits)

    def generate_names(count):
        return [
            "".join(rng.choices("abAé\U0001f600 ", k=rng.randrange(9)))
            for _ in range(count)
        ]

    known_names = generate_names(120)
    input_names = sorted(set(generate_names(400)))
    expected = []
    for name in input_names:
        normalized = name.strip(" ").lower()
        edits, best_index = min(
            (edit_distance(normalized, city.strip(" ").lower()), i)
            for i, city in enumerate(known_names)
        )
        expected.append(
            (name, known_names[best_index], edits)
            if edits <= max_edits
            else (name, None, None)
        )

    cities_df = make_df(spark, "city string", [(name,) for name in input_names])
    gazetteer_df = make_df(spark, "row_no bigint, city string", enumerate(known_names))
    assert_same_rows(
        suggest_city_spellings(cities_df, gazetteer_df, max_edits), expected
    )
