"""Tests for the physical plan properties that determine job performance at scale."""

import re

from pyspark.sql import functions as F

from meterloom.audits.queries import sample_rows_for_review
from meterloom.operators import rendering
from meterloom.operators.queries import clean_readings, wide_readings
from meterloom.operators.skew import prepare_for_skew_join, with_group_aggregates
from meterloom.options import Options
from meterloom.plans.export import TableColumns, export_table
from meterloom.series.queries import daily_consumption
from meterloom.series.resampling import resample_to_grid
from tests.builders import SAMPLES_SCHEMA, build_quarter_hourly_rows, table
from tests.comparison import get_query_plan


def get_final_plan(df) -> str:
    df.collect()
    return get_query_plan(df).partition("== Initial Plan ==")[0]


def get_largest_task_share(df) -> float:
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_pivot_pushes_down_filter_prunes_columns_and_shuffles_once(spark, sample_dir):
    plan = get_query_plan(wide_readings(spark, sample_dir))
    assert "In(point_name" in re.search("PushedFilters: .*", plan)[0]
    assert "received_at" not in re.search("ReadSchema: .*>", plan)[0]
    assert plan.count("Exchange") == 1


def test_export_shuffles_readings_once_without_auto_broadcast(
    spark, small_tasks, tmp_path, monkeypatch
):
    plans = []
    rows = build_quarter_hourly_rows(
        "large", "kW", range(99)
    ) + build_quarter_hourly_rows("small", "kW", [1])
    original_render = rendering.render_fields

    def render_and_capture_plan(*args):
        fields_df = original_render(*args)
        plans.append(fields_df._jdf.queryExecution().executedPlan().initialPlan())
        return fields_df

    def list_operators_from_scan(node) -> list[str]:
        if node.nodeName() == "LocalTableScan":
            return [node.nodeName()]
        children = (node.children().apply(i) for i in range(node.children().size()))
        upstream_ops = max(map(list_operators_from_scan, children), default=[])
        return upstream_ops and [*upstream_ops, node.nodeName()]

    monkeypatch.setattr(rendering, "render_fields", render_and_capture_plan)
    columns = TableColumns(time="utc_time")
    options = Options(large_export_bytes=1000)
    export_table(table(spark, SAMPLES_SCHEMA, rows), columns, tmp_path, options=options)

    large_export_ops, small_export_ops = map(list_operators_from_scan, plans)
    assert (
        small_export_ops.count("Exchange") == 1 and small_export_ops.count("Sort") == 1
    )
    assert (
        large_export_ops.index("HashAggregate") < large_export_ops.index("Exchange")
        and "SortMergeJoin" not in large_export_ops
    )


def test_cleaning_uses_no_shuffles_or_python_udfs(spark, sample_dir):
    assert not re.findall(
        "Exchange|Python|Arrow", get_query_plan(clean_readings(spark, sample_dir))
    )


def test_both_lag_branches_share_one_scan(spark, sample_dir):
    assert get_final_plan(daily_consumption(spark, sample_dir)).count("FileScan") == 1


def test_sampling_applies_window_group_limit_before_shuffle(spark, sample_dir):
    assert re.search(
        "WindowGroupLimit .* Partial",
        get_query_plan(sample_rows_for_review(spark, sample_dir)),
    )


def test_resampling_distributes_single_series_across_partitions(spark, small_tasks):
    samples_df = table(
        spark, SAMPLES_SCHEMA, build_quarter_hourly_rows("m", "kW", range(200 * 96))
    )
    assert get_largest_task_share(resample_to_grid(samples_df)) < 0.2


def test_group_aggregation_distributes_single_group_across_partitions(
    spark, small_tasks
):
    input_df = table(spark, "key int, id int", [(1, i) for i in range(5000)])
    totals_df = with_group_aggregates(
        input_df, ["key"], spread_by="id", total=(F.sum, "id")
    )
    assert (
        get_largest_task_share(totals_df.filter(F.col("total") == sum(range(5000))))
        < 0.2
    )


def test_skew_join_splits_hot_key_when_joining_aggregate(spark, small_tasks):
    skewed_df = spark.range(200_000).withColumn("key", F.expr("if(id % 9 > 0, 0, id)"))
    key_counts_df = skewed_df.groupBy("key").count()
    assert "skew=true" in get_final_plan(
        skewed_df.join(prepare_for_skew_join(key_counts_df), "key").filter(
            "id < count / 1e4"
        )
    )
