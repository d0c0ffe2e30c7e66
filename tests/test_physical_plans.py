"""Test the physical plan properties that let jobs scale to large and skewed data."""

from __future__ import annotations

import re
import tempfile

import pytest

from sheetmill.errors import SheetmillError
from sheetmill.filesystem import Folder
from sheetmill.operators.joins import join_on
from sheetmill.plans import get_named_queries
from sheetmill.scratch import materialize, get_shared_folder, short_lived_scratch
from tests.support.compare import assert_rows_equal
from tests.support.odd_tables import write_tables
from tests.support.plans import executed_plans, extract_write_plans
from tests.support.rows import line, rate

QUERIES = get_named_queries()

NO_BROADCAST = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.maxMetadataStringLength": "10000",
}


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(spark, settings):
    low_thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    settings({**NO_BROADCAST, **low_thresholds, "spark.sql.shuffle.partitions": "40"})
    df = spark.range(0, 90_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "hash(id) AS value"
    )
    totals_df = (
        join_on(df, df.groupBy("key").count(), "key", "left")
        .groupBy("key")
        .sum("value", "count")
    )
    assert totals_df.toArrow().num_rows == 60_001
    assert "skew=true" in get_executed_plan(totals_df)


def test_distinct_count_does_not_shuffle_by_week(spark, tmp_path):
    weeks = {str(week): "1" for week in range(130)}
    lines = [line(1, 1, "dev", weeks), line(1, 2, "unknown", weeks)]
    rate_card = [rate(1, 0, "dev", "2")]
    summary = QUERIES["table_append"](
        spark, write_tables(tmp_path, plan_lines=lines, rate_lines=rate_card)
    )
    assert not re.search(
        "Exchange hashpartitioning.*week_pos", get_executed_plan(summary)
    )
    assert_rows_equal(summary, [(1, 520, 260, 520.0, 520.0)])


def test_replayed_table_is_split_into_batches_without_sort(spark, empty_folder):
    with executed_plans(spark) as plans:
        QUERIES["stream_client_totals"](spark, empty_folder)
    assert "Sort" not in extract_write_plans(plans)[0]


def test_unmatched_rows_compacts_lines_before_shuffle(spark, odd_folder, large_input):
    plan = get_executed_plan(QUERIES["unmatched_rows"](spark, odd_folder))
    assert plan.index("Generate") < plan.index("Exchange") < plan.index("array_join")


@pytest.mark.parametrize("most_lines", [2, 30])
def test_bookings_are_aggregated_in_bounded_partitions(
    spark, tmp_path, monkeypatch, most_lines
):
    monkeypatch.setattr("sheetmill.operators.plan_audits.LINES_PER_TASK", 10)
    names = ["Busy"] * most_lines + [f"person {i}" for i in range(400 - most_lines)]
    lines = [
        line(1, row, "dev", {"1": "30", "2": "1"}, staff=name)
        for row, name in enumerate(names)
    ]
    overbooked_df = QUERIES["staff_overbooking"](
        spark, write_tables(tmp_path, plan_lines=lines)
    )
    plan = get_executed_plan(overbooked_df)
    assert (
        int(
            re.search(r"hashpartitioning\(workbook_id#\w+, person#\w+, (\d+)\)", plan)[
                1
            ]
        )
        >= 40
    )
    assert ("RoundRobin" in plan) == (most_lines > 10)
    assert_rows_equal(overbooked_df, [(1, "busy", "1", 30.0 * most_lines, most_lines)])


def test_totals_avoid_join_and_prune_week_labels(spark, odd_folder, settings):
    settings(NO_BROADCAST)
    plan = get_executed_plan(QUERIES["totals"](spark, odd_folder))
    assert "Join" not in plan and "Generate" not in plan
    assert "weeks:array<struct<cell:string>>" in plan


@pytest.mark.parametrize(
    "name", ["unmatched_keys", "key_samples", "top_clients_by_market"]
)
def test_top_n_limit_is_applied_before_shuffle(spark, odd_folder, name):
    assert re.search(
        "WindowGroupLimit.*Partial", get_executed_plan(QUERIES[name](spark, odd_folder))
    )


def test_unmatched_keys_uses_two_shuffles_and_no_join(spark, odd_folder, large_input):
    plan = get_executed_plan(QUERIES["unmatched_keys"](spark, odd_folder))
    assert "Join" not in plan and plan.count("Exchange") == 2


def test_lookups_do_not_read_file_contents(spark, odd_folder, settings):
    settings(NO_BROADCAST)
    assert "content" not in get_executed_plan(
        QUERIES["document_lookup"](spark, odd_folder)
    )


def test_row_limits_are_pushed_down_to_scan(spark, odd_folder, settings):
    settings(NO_BROADCAST)
    assert "LessThanOrEqual(row_idx,35)" in get_executed_plan(
        QUERIES["raw_preview"](spark, odd_folder)
    )


def test_intermediate_results_are_written_to_shared_folder(spark):
    folder = get_shared_folder(spark).removeprefix("file:")
    assert all(
        folder in path for path in materialize(spark.range(3), "numbers").inputFiles()
    )


def test_short_lived_scratch_is_deleted_on_context_exit(spark):
    retained_df = materialize(spark.range(3), "numbers")
    with short_lived_scratch(spark):
        temp_file = materialize(retained_df, "copy").inputFiles()[0]
    assert not Folder(spark, temp_file).exists() and retained_df.count() == 3


def test_local_session_falls_back_to_temp_dir_without_setting_checkpoint_dir(
    spark, monkeypatch
):
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "setCheckpointDir", pytest.fail)
    monkeypatch.setattr(spark.conf, "get", lambda key, default: default)
    assert get_shared_folder(spark) == tempfile.gettempdir()


def test_cluster_session_requires_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.conf, "get", lambda key, default: default)
    with pytest.raises(SheetmillError, match="spark.checkpoint.dir"):
        get_shared_folder(spark)
