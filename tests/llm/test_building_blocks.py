import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import plain
from tests.llm.corpora import collect_row_counts
from troygram.llm.arrays import rolling_hashes
from troygram.llm.components import EDGE_SCHEMA, UnionFind, connected_components
from troygram.llm.shared_keys import make_records, find_shared_keys
from troygram.llm.steps import salted_cogroup, materialize_with_cleanup


@pytest.mark.parametrize("width", [1, 3, 8, 16, 21, 100])
def test_rolling_hashes_match_iff_windows_match(width):
    values = np.tile(np.random.default_rng(0).integers(0, 2, 5000).astype(np.uint8), 2)
    windows = [
        values[start : start + width].tobytes()
        for start in range(len(values) - width + 1)
    ]
    hashes = rolling_hashes(values, width).tolist()
    assert (
        len(set(windows))
        == len(set(hashes))
        == len(set(zip(windows, hashes, strict=True)))
    )


@pytest.mark.parametrize("links_per_task", [150, 10_000])
def test_connected_components_on_chain_star_and_random_graphs(spark, links_per_task):
    rng = random.Random(1)
    edges = [(node, node + 1) for node in range(-200, 200)]
    edges += [(2**62, node) for node in range(1000, 1300)] + [(7, 7), (5000, 5000)]
    edges += [
        (rng.randrange(2000, 2500), rng.randrange(2000, 2500)) for _ in range(300)
    ]
    nodes_by_component = defaultdict(set)
    rows = connected_components(
        spark.createDataFrame(edges, EDGE_SCHEMA), links_per_task
    ).collect()
    for node, component in rows:
        nodes_by_component[component].add(node)
    expected = plain.components({node for edge in edges for node in edge}, edges)
    assert len(rows) == len(expected)
    assert set(map(frozenset, nodes_by_component.values())) == set(expected.values())


def union_nearby_points(
    points, keys, members, probes, max_distance
) -> tuple[UnionFind, int]:
    """Union nearby points that share a key; return the union-find and number of pairs compared."""
    union_find, n_pairs = UnionFind(len(points)), 0
    for a, b in union_find.unlinked_matches(
        keys[members], members, keys[probes], probes, 5000
    ):
        is_close = abs(points[a] - points[b]) <= max_distance
        union_find.unite(a[is_close], b[is_close])
        n_pairs += len(a)
    return union_find, n_pairs


@pytest.mark.parametrize("reach", [0, 0.002, 0.01, 0.03, 1])
@pytest.mark.parametrize("step", [1, 2])
def test_skipping_connected_pairs_preserves_components(reach, step):
    points = np.random.default_rng(step).random(1200)
    keys = np.repeat([-3, 0, 5, 9], [1, 700, 9, 490])
    members = np.arange(0, 1200, step)
    probes = np.arange(step - 1, 1200, step)
    union_find, _ = union_nearby_points(points, keys, members, probes, reach)

    adjacency = (abs(points[:, None] - points) <= reach) & (keys[:, None] == keys)
    left, right = np.nonzero(adjacency[np.ix_(probes, members)])
    expected = plain.components(
        range(1200), zip(probes[left], members[right], strict=True)
    )
    assert union_find.roots.tolist() == [min(expected[node]) for node in range(1200)]


def test_large_component_needs_few_comparisons_per_node():
    points = np.random.default_rng(0).random(50_000)
    all_nodes = np.arange(50_000)
    union_find, n_pairs = union_nearby_points(
        points, np.zeros(50_000, int), all_nodes, all_nodes, 0.05
    )
    assert not union_find.roots.any() and n_pairs < 500 * len(points)


@pytest.mark.parametrize("fan_out", [4, 1000])
def test_shared_keys_get_one_leader_within_and_across_tasks(
    spark, either_join, fan_out
):
    def compute_keys(owners):
        return np.where(owners % 3 == 1, -1, owners % 2500)

    def emit_records(batches):
        for batch in batches:
            owners = batch["id"].to_numpy()
            yield make_records(compute_keys(owners), owners)
            yield make_records(compute_keys(owners), owners)

    owners_by_key = defaultdict(list)
    for owner, key in enumerate(compute_keys(np.arange(3000))):
        owners_by_key[key].append(owner)
    expected = {
        (owner, group[0])
        for group in owners_by_key.values()
        if group[1:]
        for owner in group
    }
    result = find_shared_keys(
        spark.range(0, 3000, 1, 5), emit_records, 3000, fan_out=fan_out
    )
    assert set(collect_row_counts(result)) == expected


def test_materialize_preserves_session_config(spark):
    original_conf = spark.conf.getAll
    assert (
        materialize_with_cleanup(spark.range(5).repartition(2), "numbers").count() == 5
    )
    changed_conf = spark.conf.getAll.items() - original_conf.items()
    assert all(value == "false" for _, value in changed_conf)


def test_salted_cogroup_bounds_group_sizes_and_covers_each_pair_once(spark):
    left = spark.range(300).selectExpr("id", "if(id < 290, 0L, id) as cell")
    right = spark.range(400).selectExpr("id", "if(id < 295, 0L, id) as cell")

    def count_group_rows(key, left_group, right_group):
        return pa.table(
            {
                "cell": [key[0].as_py()],
                "left": [len(left_group)],
                "right": [len(right_group)],
            }
        )

    group_sizes = salted_cogroup(left, right, 50).applyInArrow(
        count_group_rows, "cell long, left long, right long"
    )
    pair_counts = Counter()
    for cell, n_left, n_right in group_sizes.collect():
        assert max(n_left, n_right) <= 75
        pair_counts[cell] += n_left * n_right
    assert +pair_counts == {0: 290 * 295, **dict.fromkeys(range(295, 300), 1)}
