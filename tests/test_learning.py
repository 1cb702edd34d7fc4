"""Tests for the ML jobs: holdout accuracy on realistic data and synthetic known-answer cases."""

import math
import random
import statistics
from collections import defaultdict
from datetime import UTC, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterloom.learning import (
    baselines,
    changes,
    faulty_days,
    identities,
    load_shapes,
    queries,
)
from meterloom.model import UploadBatch
from meterloom.operators.samples import feed_samples, filter_usable_feed_rows
from meterloom.plans import consolidation
from meterloom.sources.exports import ExportTree
from meterloom.sources.tables import SCHEMAS, read_table
from tests.builders import MONDAY, SAMPLES_SCHEMA, build_quarter_hourly_rows, table
from tests.comparison import assert_rows, collect_rows
from tests.plain_export import PACIFIC

SAMPLES_PER_DAY = 96


def generate_daily_load(days: int, seed: int = 0, size: float = 100) -> list[float]:
    rng = random.Random(seed)
    return [
        round(
            size
            * (1 + 0.4 * math.sin(2 * math.pi * step / SAMPLES_PER_DAY))
            * rng.gauss(1, 0.02),
            3,
        )
        for step in range(days * SAMPLES_PER_DAY)
    ]


def at(step: int):
    return MONDAY + timedelta(minutes=15 * step)


def test_unit_predictions_meet_accuracy_threshold(spark, sample_dir):
    rows = collect_rows(queries.learn_point_units(spark, sample_dir))
    is_correct = [actual == predicted for *_, actual, predicted, _ in rows if actual]
    assert len(is_correct) >= 200 and statistics.mean(is_correct) >= 0.7
    assert all(predicted and 0 <= confidence <= 1 for *_, predicted, confidence in rows)


def test_faulty_day_scores_meet_auc_threshold(spark, sample_dir):
    rows = collect_rows(queries.learn_faulty_days(spark, sample_dir))
    normal_scores, faulty_scores = (
        np.array([row[4] for row in rows if row[3] == label]) for label in (0, 1)
    )
    assert (np.sign(faulty_scores[:, None] - normal_scores).mean() + 1) / 2 >= 0.85
    assert all(0 <= row[4] <= 1 for row in rows)


def test_day_label_does_not_leak_into_its_own_score(spark, sample_dir):
    power_df = filter_usable_feed_rows(
        read_table(spark, sample_dir, "meter_feed"), ["kW"]
    )
    labels_df = read_table(spark, sample_dir, "day_reviews")
    *day_key, _, score = min(
        collect_rows(faulty_days.score_days(power_df, labels_df).filter("faulty = 0"))
    )
    relabeled_df = labels_df.union(
        table(spark, SCHEMAS["day_reviews"], [(10**9, *day_key, 1)])
    )
    assert (*day_key, 1, pytest.approx(score)) in collect_rows(
        faulty_days.score_days(power_df, relabeled_df)
    )


def test_day_scores_default_to_one_half_without_labels(spark, awkward_dir):
    scores_df = (
        queries.learn_faulty_days(spark, awkward_dir)
        .select("faulty", "score")
        .distinct()
    )
    assert_rows(scores_df, [(None, 0.5)])


def test_load_shape_clusters_match_reference_profiles_and_explain_variance(
    spark, data_dir
):
    hourly_loads = defaultdict(lambda: defaultdict(list))
    for building, device, _, load, time in collect_rows(
        feed_samples(read_table(spark, data_dir, "meter_feed"), ["kW"])
    ):
        hourly_loads[building, device][
            time.replace(tzinfo=UTC).astimezone(PACIFIC).hour
        ].append(load)
    medians = {
        key: np.array([np.median(device_loads[hour]) for hour in range(24)])
        for key, device_loads in hourly_loads.items()
        if len(device_loads) == 24
    }
    profiles = {
        key: values / values.mean()
        for key, values in medians.items()
        if values.mean() > 0
    }

    result_df = queries.learn_load_shapes(spark, data_dir)

    clusters = {
        (building, device): cluster
        for building, device, _, cluster, _ in collect_rows(result_df)
    }
    assert set(clusters.values()) <= {0, 1, 2, 3}
    distances = {
        key: np.linalg.norm(
            profile
            - np.mean(
                [
                    profiles[peer]
                    for peer in clusters
                    if clusters[peer] == clusters[key]
                ],
                0,
            )
        )
        for key, profile in profiles.items()
    }
    assert_rows(
        result_df,
        [
            (*key, profile.max(), clusters[key], distances[key])
            for key, profile in profiles.items()
        ],
    )
    total_sum_squares = np.var(list(profiles.values()), 0).sum() * len(profiles)
    assert sum(distance**2 for distance in distances.values()) <= total_sum_squares / 2


@pytest.mark.parametrize("seeds", [[], [0, 0, 1]])
def test_centroid_distances_are_zero_with_fewer_profiles_than_clusters(spark, seeds):
    loads = [
        build_quarter_hourly_rows(str(i), "kW", generate_daily_load(1, seed))
        for i, seed in enumerate(seeds)
    ]
    profiles_df = load_shapes.build_daily_profiles(
        table(spark, SAMPLES_SCHEMA, sum(loads, []))
    )
    assert_rows(
        load_shapes.cluster_profiles(profiles_df).select("distance"),
        [(0.0,)] * len(seeds),
    )


def test_temperature_slope_matches_full_least_squares_fit(spark):
    rng = np.random.default_rng(0)
    hourly_temperatures = rng.normal(60, 8, 72)
    load = (
        1.5 * hourly_temperatures
        + np.tile(rng.normal(0, 30, 24), 3)
        + rng.normal(0, 2, 72)
    )
    coefficients, (residual_sum_squares,), *_ = np.linalg.lstsq(
        np.column_stack([hourly_temperatures, np.tile(np.eye(24), (3, 1))]), load
    )
    power_df = table(
        spark, SAMPLES_SCHEMA, build_quarter_hourly_rows("m", "kW", np.repeat(load, 4))
    )

    def fit_response(temperatures):
        weather_df = table(
            spark,
            SAMPLES_SCHEMA,
            build_quarter_hourly_rows("w", "Temperature", np.repeat(temperatures, 4)),
        )
        return baselines.fit_temperature_response(power_df, weather_df)

    assert_rows(
        fit_response(hourly_temperatures),
        [("B", "m", 72, coefficients[0], math.sqrt(residual_sum_squares / 72))],
    )
    assert_rows(
        fit_response(np.tile(hourly_temperatures[:24], 3)), [("B", "m", 72, None, None)]
    )


def test_outage_estimates_outperform_median_baseline(spark, sample_dir):
    holdout_df = queries.learn_outage_estimates(spark, sample_dir).filter(
        "kind = 'test' AND actual_kw != 0"
    )
    power_df = feed_samples(read_table(spark, sample_dir, "meter_feed"), ["kW"])
    baseline_df = power_df.groupBy("building", "device").agg(
        F.median("reading").alias("guess")
    )
    count, model_error, baseline_error = (
        holdout_df.join(baseline_df, ["building", "device"])
        .agg(
            F.count("*"),
            *[
                F.median(F.abs(F.col(name) / F.col("actual_kw") - 1))
                for name in ("estimated_kw", "guess")
            ],
        )
        .first()
    )
    assert count >= 1000 and model_error <= baseline_error / 4


def test_outages_are_imputed_without_leaking_holdout_day(spark):
    values = [
        1e6 if step // SAMPLES_PER_DAY == 2 else step % SAMPLES_PER_DAY
        for step in range(5 * SAMPLES_PER_DAY)
    ]
    for day in (0, 1, 3, 4):
        values[day * SAMPLES_PER_DAY + 10] = None
    values[2 * SAMPLES_PER_DAY + 20] = None
    rows = build_quarter_hourly_rows("m", "kW", values) + build_quarter_hourly_rows(
        "four days", "kW", values[: 4 * SAMPLES_PER_DAY]
    )
    expected_profile = [
        48.0 if slot == 10 else float(slot) for slot in range(SAMPLES_PER_DAY)
    ]
    assert_rows(
        baselines.estimate_outages(table(spark, SAMPLES_SCHEMA, rows)),
        [
            (
                "B",
                "m",
                at(step),
                "test" if value else "outage",
                value,
                expected_profile[step % SAMPLES_PER_DAY],
            )
            for step, value in enumerate(values)
            if value in (None, 1e6)
        ],
    )


def test_outage_from_outlier_date_is_distributed_across_tasks_without_row_loss(spark):
    outlier_date = datetime(2014, 1, 1)
    rows = build_quarter_hourly_rows(
        "m", "kW", generate_daily_load(6)
    ) + build_quarter_hourly_rows("m", "kW", [1], outlier_date)
    outage_df = baselines.estimate_outages(table(spark, SAMPLES_SCHEMA, rows)).filter(
        "kind = 'outage'"
    )
    rows_per_task = [
        count
        for _, count in collect_rows(outage_df.groupBy("_metadata.file_name").count())
    ]
    assert sum(rows_per_task) == (MONDAY - outlier_date) // timedelta(minutes=15) - 1
    assert max(rows_per_task) < 0.2 * sum(rows_per_task)


def test_detects_persistent_changes_and_ignores_transient_faults(spark):
    load = generate_daily_load(12)
    change_step = 5 * SAMPLES_PER_DAY + 41
    steady = [480 + value / 100 for value in load]
    counter = list(np.cumsum(load) + 500_000)
    weekly = [
        value * (0.7 if step // SAMPLES_PER_DAY in (5, 6) else 1)
        for step, value in enumerate(load)
    ]

    def inject_change(values, transform, length=10**6):
        return [
            transform(value) if change_step <= step < change_step + length else value
            for step, value in enumerate(values)
        ]

    series = {
        "watts": inject_change(load, lambda value: value * 1000),
        "halved": inject_change(load, lambda value: value / 2),
        "offset": inject_change(steady, lambda value: value - 200),
        "swapped": inject_change(
            counter, lambda value: value - counter[change_step - 1]
        ),
        "half again": inject_change(load, lambda value: value * 1.5),
        "reversed": inject_change(load, lambda value: -value),
        "rewired": inject_change(steady, lambda value: value - 80),
        "celsius": inject_change(
            [30 + value / 10 for value in load], lambda value: (value - 32) / 1.8
        ),
        "gone": inject_change(load, lambda value: 0),
        "lately": inject_change(load, lambda value: value * 2)[: change_step + 40],
        "at the weekend": inject_change(weekly, lambda value: value * 2)[
            : 7 * SAMPLES_PER_DAY
        ],
        "normal": load,
        "weekends": weekly,
        "until Sunday": weekly[: 7 * SAMPLES_PER_DAY],
        "young counter": list(np.cumsum(load)),
        "spike": inject_change(load, lambda value: value * 1000, 1),
        "dead": inject_change(load, lambda value: 0, SAMPLES_PER_DAY),
        "passing": inject_change(load, lambda value: value * 10, SAMPLES_PER_DAY + 40),
        "drifting": [value * 1.001**step for step, value in enumerate(load)],
    }
    rows = [
        row
        for name, values in series.items()
        for row in build_quarter_hourly_rows(name, "p", values)
    ]

    changes_df = changes.detect_change_points(table(spark, SAMPLES_SCHEMA, rows))

    expected_kinds = {
        "watts": "scale",
        "halved": "scale",
        "offset": "level",
        "swapped": "counter_reset",
    }
    expected_kinds |= {
        "half again": "scale",
        "reversed": "sign",
        "rewired": "level",
        "celsius": "level",
    }
    expected_kinds |= {"gone": "dead", "lately": "scale", "at the weekend": "scale"}
    assert_rows(
        changes_df.select("device", "kind", "change_time"),
        [
            (*device_and_kind, at(change_step))
            for device_and_kind in expected_kinds.items()
        ],
    )
    factors = dict(
        collect_rows(changes_df.filter("kind = 'scale'").select("device", "factor"))
    )
    expected_factors = {"watts": 1000, "halved": 0.5, "half again": 1.5, "lately": 2}
    assert {name: factors[name] for name in expected_factors} == pytest.approx(
        expected_factors, rel=0.05
    )
    assert_rows(changes_df.filter("provisional").select("device"), [("lately",)])


def part(device: str, values: list[float], start_day: int, end_day: int) -> list[tuple]:
    return build_quarter_hourly_rows(
        device,
        "kW",
        values[start_day * SAMPLES_PER_DAY : end_day * SAMPLES_PER_DAY],
        at(start_day * SAMPLES_PER_DAY),
    )


def test_renamed_device_exports_under_earliest_name_whichever_is_registered(
    spark, tmp_path
):
    first_load, second_load, third_load = (
        generate_daily_load(4, seed, size=30**seed) for seed in (1, 2, 3)
    )
    feed_rows = [
        *part("OLD", first_load, 0, 2),
        *part("NEW", first_load, 2, 4),
        *part("main", second_load, 0, 2),
        *part("MAIN", second_load, 2, 4),
        *part("A", third_load, 0, 2),
        *part("RIVAL", third_load, 2, 4),
    ]
    feed_rows = [
        (i, building, device, time, point, kw, time)
        for i, (building, device, point, kw, time) in enumerate(feed_rows)
    ]
    staged_rows = [
        (1, 1, "B", "RIVAL", at(0).isoformat(), "PF", "1"),
        (1, 2, "B", " new", at(0).isoformat(), "PF", "1"),
        (2, 1, "B", "NEW", "2024-12-01", "kW", "1"),
        (2, 2, "B", "NEW", "2024-12-01", "kW", "damaged on purpose"),
    ]
    registered_devices = enumerate(["NEW", "MAIN", "A", "RIVAL"])

    run = consolidation.export_by_identity(
        table(spark, SCHEMAS["meter_feed"], feed_rows),
        UploadBatch(table(spark, SCHEMAS["staged_rows"], staged_rows)),
        table(
            spark,
            SCHEMAS["devices"],
            [(device_id, "B", name) for device_id, name in registered_devices],
        ),
        tmp_path,
    )

    exports_df = consolidation.read_device_folders(run).join(
        ExportTree(spark, tmp_path).sizes(), "folder"
    )
    assert_rows(
        exports_df.select(
            "device", "source_rows", "export_device", "data_rows", "filled"
        ),
        [
            (
                "OLD",
                2 * SAMPLES_PER_DAY,
                "OLD",
                4 * SAMPLES_PER_DAY,
                4 * SAMPLES_PER_DAY + 1,
            ),
            (
                "NEW",
                2 * SAMPLES_PER_DAY,
                "OLD",
                4 * SAMPLES_PER_DAY,
                4 * SAMPLES_PER_DAY + 1,
            ),
            (" new", 1, "OLD", 4 * SAMPLES_PER_DAY, 4 * SAMPLES_PER_DAY + 1),
            (
                "main",
                2 * SAMPLES_PER_DAY,
                "main",
                4 * SAMPLES_PER_DAY,
                4 * SAMPLES_PER_DAY,
            ),
            (
                "MAIN",
                2 * SAMPLES_PER_DAY,
                "main",
                4 * SAMPLES_PER_DAY,
                4 * SAMPLES_PER_DAY,
            ),
            ("A", 2 * SAMPLES_PER_DAY, "A", 2 * SAMPLES_PER_DAY, 2 * SAMPLES_PER_DAY),
            (
                "RIVAL",
                2 * SAMPLES_PER_DAY + 1,
                "RIVAL",
                2 * SAMPLES_PER_DAY + 1,
                2 * SAMPLES_PER_DAY + 1,
            ),
        ],
    )
    links_df = run.records.read(consolidation.LINKS).select("device", "linked_device")
    assert_rows(links_df, [("NEW", "OLD"), (" new", "NEW"), ("MAIN", "main")])


def test_renames_resolve_to_original_identity(spark):
    load = generate_daily_load(6, 1)
    other_load = generate_daily_load(6, 2, size=900)

    def build_readings_df(rows):
        return table(spark, SAMPLES_SCHEMA, rows).withColumnRenamed(
            "utc_time", "wall_time"
        )

    feed_df = build_readings_df(
        part("PNL_1", load, 0, 2)
        + part("M7", load, 2, 4)
        + part("X9", load, 4, 6)
        + part("PNL_2", other_load, 0, 2)
        + part("M8", other_load, 2, 6)
        + part("newcomer", generate_daily_load(6, 3, size=5), 2, 6)
        + part("PNL_3", generate_daily_load(6, 4), 0, 6)
    )
    uploads_df = build_readings_df(
        part("004", other_load, 0, 1)
        + part("pnl-1 ", [1.0], 0, 1)
        + part("stranger", generate_daily_load(1, 5), 0, 1)
    )
    registry_df = table(
        spark,
        SCHEMAS["devices"],
        [(1, "B", "PNL_1"), (2, "B", "PNL_2"), (4, "B", "retired")],
    )

    matches_df = identities.match_identities(feed_df, uploads_df, registry_df)

    assert_rows(
        matches_df.select("device", "earlier_device", "device_id", "evidence"),
        [
            ("M7", "PNL_1", 1, "succession"),
            ("X9", "PNL_1", 1, "succession"),
            ("M8", "PNL_2", 2, "succession"),
            ("004", "PNL_2", 2, "same_readings"),
            ("pnl-1 ", "PNL_1", 1, "spelling"),
        ],
    )
    device_counts_df = (
        identities.apply_identities(feed_df, matches_df).groupBy("device").count()
    )
    assert_rows(
        device_counts_df,
        [
            ("PNL_1", 6 * SAMPLES_PER_DAY),
            ("PNL_2", 6 * SAMPLES_PER_DAY),
            ("PNL_3", 6 * SAMPLES_PER_DAY),
            ("newcomer", 4 * SAMPLES_PER_DAY),
        ],
    )
