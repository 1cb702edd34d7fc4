"""Tests for audits with no SQL reference, using brute force or their documented error bounds."""

import bisect
import itertools
import random
from collections import Counter, defaultdict
from datetime import date, datetime
from functools import cache

from meterloom.audits import coverage, files, names, queries
from meterloom.functions.units import STANDARD_UNITS
from meterloom.operators.samples import filter_usable_feed_rows
from meterloom.sources.tables import read_table
from tests.builders import SAMPLES_SCHEMA, table
from tests.comparison import assert_rows, collect_rows

READINGS_SCHEMA = "building string, device string, point_name string"
EDGE_CASE_NAMES = [
    "",
    " ",
    "KW",
    " kw ",
    "kW\t",
    "ｋＷ",
    "🔋W",
    "🔌W",
    "É",
    "é",
    "Volts_XY",
    "x" * 90,
    "x" * 89 + "y",
]


def fold(name: str) -> str:
    return "".join(char.lower() if char.isascii() else char for char in name.strip(" "))


@cache
def distance(left: str, right: str) -> int:
    if not left or not right:
        return len(left + right)
    substitution_cost = distance(left[1:], right[1:]) + (left[0] != right[0])
    return min(
        substitution_cost, distance(left[1:], right) + 1, distance(left, right[1:]) + 1
    )


def generate_unknown_names(rng: random.Random) -> list[str]:
    random_names = [
        "".join(rng.choices("aAb_é", k=rng.randint(4, 6))) for _ in range(90)
    ]
    misspelled_names = [
        name[:start] + name[start + length :]
        for name in STANDARD_UNITS
        for start, length in ((1, 1), (2, 3))
    ]
    return sorted(
        set(random_names + misspelled_names + EDGE_CASE_NAMES) - set(STANDARD_UNITS)
    )


def test_suggests_nearest_standard_name(spark):
    unknown_names = generate_unknown_names(random.Random(0))
    rows = [
        (*device, name)
        for name in (*unknown_names, "kW", None)
        for device in (("B", "m"), ("B", "m"), ("B", None))
    ]
    expected = []
    for name in unknown_names:
        edit_distance, nearest = min(
            (distance(fold(name), fold(known)), known) for known in STANDARD_UNITS
        )
        expected.append(
            (
                name,
                3,
                1,
                *((nearest, edit_distance) if edit_distance <= 2 else (None, None)),
            )
        )
    assert_rows(names.suggest_names(table(spark, READINGS_SCHEMA, rows)), expected)


def test_clusters_are_connected_components_at_edit_distance_one(spark):
    rng = random.Random(1)
    counts = {name: rng.randint(1, 3) for name in generate_unknown_names(rng)}
    clusters = {name: {name} for name in counts}
    for left, right in itertools.combinations(counts, 2):
        if distance(fold(left), fold(right)) <= 1:
            merged = clusters[left] | clusters[right]
            clusters |= dict.fromkeys(merged, merged)
    rows = [("B", "m", name) for name in (*Counter(counts).elements(), "kW", None)]
    assert_rows(
        names.cluster_names(table(spark, READINGS_SCHEMA, rows)),
        [
            (
                name,
                min(cluster, key=lambda member: (-counts[member], member)),
                len(cluster),
            )
            for name, cluster in clusters.items()
        ],
    )


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    readings = defaultdict(list)
    usable_df = filter_usable_feed_rows(read_table(spark, data_dir, "meter_feed"))
    for point, reading in sorted(
        collect_rows(usable_df.select("point_name", "reading"))
    ):
        readings[point].append(reading)
    for point, count, *estimates in collect_rows(
        queries.approx_value_quantiles(spark, data_dir)
    ):
        values = readings.pop(point)
        tolerance = 0.002 * count + 1
        assert count == len(values)
        for quantile, estimate in zip((0.01, 0.5, 0.99), estimates):
            min_rank = bisect.bisect_left(values, estimate) + 1
            max_rank = bisect.bisect_right(values, estimate)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )
    assert not readings


def test_approx_export_sizes_are_within_five_percent(spark, data_dir):
    cells = defaultdict(list)
    usable_df = filter_usable_feed_rows(read_table(spark, data_dir, "meter_feed"))
    for building, device, *cell in collect_rows(
        usable_df.drop("reading_id", "reading", "received_at")
    ):
        cells[building, device].append(tuple(cell))
    sizes = queries.approx_export_sizes(spark, data_dir)
    for building, device, count, *estimates in collect_rows(sizes):
        device_cells = cells.pop((building, device))
        assert count == len(device_cells)
        for estimate, exact in zip(
            estimates, (len({time for time, _ in device_cells}), len(set(device_cells)))
        ):
            assert abs(estimate - exact) <= 0.05 * exact + 2
    assert not cells


def test_sampling_is_uniform_and_independent_of_row_order(spark, sample_dir):
    staged_df = read_table(spark, sample_dir, "staged_rows")
    rows_by_file = defaultdict(list)
    for row in sorted(collect_rows(staged_df)):
        rows_by_file[row[0]].append(row)

    sampled_rows = collect_rows(queries.sample_rows_for_review(spark, sample_dir))

    assert_rows(
        files.sample_rows_per_file(staged_df.repartition(5, "value_text")), sampled_rows
    )
    assert Counter((row[0], row[-1]) for row in set(sampled_rows)) == {
        (file_id, len(file_rows)): min(20, len(file_rows))
        for file_id, file_rows in rows_by_file.items()
    }
    in_first_half = [
        rows_by_file[row[0]].index(row[:-1]) < row[-1] / 2
        for row in sampled_rows
        if row[-1] > 100
    ]
    assert (
        abs(sum(in_first_half) / len(in_first_half) - 0.5)
        <= 0.01 + 2.5 / len(in_first_half) ** 0.5
    )


def test_long_names_are_clustered_without_truncation(spark):
    stem = "".join(random.Random(0).choices("abc", k=60_000))
    variants = [f"{stem}x{stem}", f"{stem}{stem}", f"{stem}yz{stem}"]
    clusters = names.cluster_names(
        table(spark, READINGS_SCHEMA, [("B", "m", name) for name in variants])
    )
    assert_rows(clusters.select("point_name", "family_size"), zip(variants, [2, 2, 1]))


def test_only_days_without_readings_are_reported_missing(spark):
    # A reading from any point covers that day. 05:00 UTC falls on the previous local date.
    times = {"kW": [(1, 12), (2, 12), (7, 5), (9, 12)], "PF": [(3, 12)]}
    rows = [
        ("B", "m", p, 1.0, datetime(2024, 6, *time)) for p in times for time in times[p]
    ]
    assert_rows(
        coverage.find_missing_days(table(spark, SAMPLES_SCHEMA, rows)).drop(
            "building", "device"
        ),
        [
            (date(2024, 6, 4), date(2024, 6, 5), 2),
            (date(2024, 6, 7), date(2024, 6, 8), 2),
        ],
    )
