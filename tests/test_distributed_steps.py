"""Tests comparing operators that split large keys with single-machine reference implementations."""

import random
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from meterloom.operators.graphs import aggregate_subtrees, connected_components
from meterloom.operators.medians import exact_medians
from meterloom.operators.ordering import number_rows, with_previous
from meterloom.operators.reshape import pivot_wide
from meterloom.series.clipping import clip_outliers
from tests.builders import SAMPLES_SCHEMA, build_quarter_hourly_rows, table
from tests.comparison import assert_rows


def test_with_previous_finds_previous_row_across_empty_buckets(spark, small_tasks):
    rng = random.Random(0)
    expected = []
    for key, size in (("dense", 500), ("sparse", 9), ("lone", 1)):
        rows = [
            (position, rng.choice([None, position * 2]))
            for position in sorted(rng.sample(range(-500, 500), size))
        ]
        expected += [
            (key, *row, *previous) for row, previous in zip(rows, [(None, None), *rows])
        ]
    rows = table(spark, "key string, at int, value int", [row[:3] for row in expected])
    assert_rows(with_previous(rows, ["key"], "at", F.floor(rows.at / 10)), expected)


def test_row_numbers_are_consecutive_across_range_partitions(spark, small_tasks):
    values = random.Random(0).sample(range(10**6), 2000)
    numbered_df = number_rows(
        table(spark, "value int", zip(values)), ["value"], "number"
    )
    assert_rows(
        numbered_df, [(value, number) for number, value in enumerate(sorted(values), 1)]
    )


@pytest.mark.parametrize("accuracy", [20, 10_000])
def test_medians_are_exact_regardless_of_sketch_accuracy(spark, accuracy):
    rng = random.Random(0)
    groups = {
        size: [rng.choice([0.0, rng.random(), rng.gauss(0, 9)]) for _ in range(size)]
        for size in (*range(1, 60), 4000, 4001)
    }
    input_df = table(
        spark,
        "size_class int, x double",
        [(size, x) for size in groups for x in groups[size]],
    )
    medians_df = exact_medians(input_df.repartition(8), ["size_class"], "x", accuracy)
    assert_rows(
        medians_df,
        [(size, statistics.median(values)) for size, values in groups.items()],
    )


def test_connected_components_handles_chains_stars_and_random_edges(spark, small_tasks):
    rng = random.Random(0)
    shuffled_nodes = rng.sample(range(200), 200)
    edges = [
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *[(node, node + 1) for node in range(200, 260)],
        *[(399, node) for node in range(300, 399)],
        *[rng.sample(range(400, 700), 2) for _ in range(170)],
    ]
    component_by_node = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node |= dict.fromkeys(merged, merged)
    components_df = connected_components(
        table(
            spark,
            "node bigint, peer bigint",
            [(max(edge), min(edge)) for edge in edges],
        )
    )
    assert_rows(
        components_df,
        [
            (node, min(members))
            for node, members in component_by_node.items()
            if node != min(members)
        ],
    )


def test_aggregate_subtrees_handles_deep_trees_and_excludes_cycles(spark):
    rng = random.Random(0)
    parents = {0: None} | {
        node: max(0, node - rng.choice([1, 1, 1, 5])) for node in range(1, 150)
    }
    cyclic_parents = {200: 200, 201: 202, 202: 203, 203: 201, 204: 203}

    def get_path_to_root(node: int | None) -> list[int]:
        return [] if node is None else [node, *get_path_to_root(parents[node])]

    totals = defaultdict(int)
    for node in parents:
        for ancestor in get_path_to_root(node) if node % 3 else []:
            totals[ancestor] += node
    rows = [
        (node, parent, node if node % 3 else None)
        for node, parent in (parents | cyclic_parents).items()
    ]
    subtrees_df = aggregate_subtrees(
        table(spark, "node bigint, parent bigint, amount bigint", rows), ["amount"]
    )
    assert_rows(
        subtrees_df,
        [
            (node, 0, len(get_path_to_root(node)) - 1, totals.get(node))
            for node in parents
        ],
    )


@pytest.mark.parametrize("task_samples", [50, 1000], ids=["in passes", "in tasks"])
def test_clip_outliers_iterates_until_convergence(spark, task_samples):
    rng = random.Random(0)
    series = {
        "lone": [5.0],
        "constant": [1e7 + 0.1] * 80,
        "skewed": [rng.lognormvariate(0, 0.6) for _ in range(300)],
        "layered": [rng.gauss(0, 1) for _ in range(100)]
        + [(-10.0) ** exponent for exponent in range(2, 7)],
    }
    expected = []
    for name, values in series.items():
        inliers, iterations = values, 0
        while True:
            mean, threshold = (
                statistics.fmean(inliers),
                3 * statistics.pstdev(inliers) + 1e-6,
            )
            if all(abs(value - mean) <= threshold for value in inliers):
                break
            inliers, iterations = [
                value for value in inliers if abs(value - mean) <= threshold
            ], iterations + 1
        expected.append(
            (
                "B",
                name,
                "kW",
                len(inliers),
                len(values) - len(inliers),
                iterations,
                mean,
                min(inliers),
                max(inliers),
            )
        )
    rows = [
        row
        for name, values in series.items()
        for row in build_quarter_hourly_rows(name, "kW", values)
    ]
    assert_rows(
        clip_outliers(table(spark, SAMPLES_SCHEMA, rows), task_samples=task_samples),
        expected,
    )


def test_pivot_rejects_columns_that_differ_only_in_case(spark):
    with pytest.raises(ValueError, match="case"):
        pivot_wide(
            table(spark, SAMPLES_SCHEMA, []), ["device"], {"kW": "kW", "KW": "KW"}
        )
