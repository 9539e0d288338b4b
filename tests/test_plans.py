"""Physical plans: filters reach the scan, no Python in the hot path, dimension joins broadcast."""

from __future__ import annotations

import pytest

from hackney.operators.facts import build_fact
from hackney.operators.file_loads import rows_by_file
from hackney.operators.month_tables import MONTH
from hackney.operators.staging import stage_yellow
from hackney.sources.tables import read_table
from hackney.plans import dimensions, facts, quality, reports
from hackney.plans.warehouse import warehouse
from hackney.session import fit_shuffles
from hackney.streaming.loads import latest_file_rows
from tests.conftest import data_dir


def formatted(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def plan_of(df) -> str:
    df.collect()
    return formatted(df)


def test_fact_build_pushes_timestamp_and_amount_filters_into_the_scan(spark):
    raw = read_table(spark, data_dir("sf0.01"), "yellow_trip_records")
    plan = formatted(build_fact(stage_yellow(raw), "yellow", "2026-07-01 00:00:00"))
    assert "PushedFilters: [IsNotNull(tpep_pickup_datetime)" in plan
    assert "GreaterThanOrEqual(tpep_pickup_datetime,2021-01-01T00:00)" in plan
    assert "LessThan(tpep_dropoff_datetime,2026-07-01T00:00)" in plan
    assert "PythonUDF" not in plan and "EvalPython" not in plan


@pytest.mark.parametrize("service", ["yellow", "green"])
def test_fact_build_shuffles_trips_once_and_sorts_nothing_before(spark, service):
    staged = warehouse(spark, data_dir("sf0.01")).staged(service)
    steps = [build_fact(staged, service), rows_by_file(staged, service),
             latest_file_rows(build_fact(staged, service, scope=["source_file"], keep=["source_file"]), f"{service}_id")]
    for rows in steps:
        tree = formatted(rows).split("\n\n")[0]
        assert tree.count("Exchange") == 1
        assert "Sort" not in tree.split("Exchange")[1] and "Aggregate" not in tree.split("Exchange")[1]


@pytest.mark.parametrize("service", ["yellow", "green"])
def test_fact_build_shuffles_no_derived_columns_and_sorts_once_for_count_and_write(spark, service):
    staged, key = warehouse(spark, data_dir("sf0.01")).staged(service), f"{service}_id"
    by_file = build_fact(staged, service, scope=["source_file"], keep=["source_file", MONTH])
    for rows in (build_fact(staged, service, keep=[MONTH]), rows_by_file(staged, service), latest_file_rows(by_file, key)):
        tree, *steps = formatted(rows.sortWithinPartitions(MONTH)).split("\n\n")
        shuffled = next(step for step in steps if ") Exchange" in step)
        assert "pickup_datetime" in shuffled and not any(c in shuffled for c in (key, "mph", "fare_per_mile", "trip_minutes"))
        assert tree.count("- Sort (") == 1


def test_shuffles_get_more_parts_for_more_landed_bytes_and_never_fewer(spark):
    session = spark.newSession()
    parts = lambda: session.conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum", None)
    session.conf.set("spark.sql.shuffle.partitions", "8")
    fit_shuffles(session, 1_000_000)
    assert parts() is None
    for landed, expected in ((100_000_000, "25"), (6_000_000_000, "1500"), (100_000_000, "1500")):
        fit_shuffles(session, landed)
        assert parts() == expected


def test_joined_parts_of_a_shuffle_stay_small_enough_to_sort_in_memory(spark):
    session, size = spark.newSession(), "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    fit_shuffles(session, 1_000_000)
    assert session.conf.get(size) == str(16 * 1024 * 1024)
    session.conf.set(size, "64k")
    fit_shuffles(session, 6_000_000_000)
    assert session.conf.get(size) == "64k"


def test_tasks_read_no_more_landed_rows_than_they_can_hold(spark):
    session, size = spark.newSession(), "spark.sql.files.maxPartitionBytes"
    session.conf.set(size, "128m")
    fit_shuffles(session, 6_000_000_000)
    assert session.conf.get(size) == str(32 * 1024 * 1024)
    session.conf.set(size, "64k")
    fit_shuffles(session, 6_000_000_000)
    assert session.conf.get(size) == "64k"


@pytest.mark.parametrize("job", [reports.kpi_summary, reports.top_zones, reports.borough_flows,
                                 reports.vendor_payment_matrix, reports.fare_compliance,
                                 dimensions.trip_star_build, quality.quality_check_suite,
                                 facts.rejection_funnel])
def test_jobs_run_without_python_workers(spark, job):
    plan = plan_of(job(spark, data_dir("sf0.01")))
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "MapInPandas" not in plan


def test_star_join_never_shuffles_trips_for_a_dimension(spark):
    plan = plan_of(dimensions.trip_star_build(spark, data_dir("sf0.01")))
    assert "SortMergeJoin" not in plan
    assert "BroadcastHashJoin" in plan and "ShuffledHashJoin" not in plan


def test_reports_join_dimensions_after_aggregating(spark):
    plan = plan_of(reports.top_zones(spark, data_dir("sf0.01")))
    assert "SortMergeJoin" not in plan
    assert "BroadcastHashJoin" in plan


def test_stored_fact_months_are_pruned_by_partition_filter(spark):
    from pyspark.sql import functions as F
    wh = warehouse(spark, data_dir("sf0.01"))
    stored = wh.fact_table("yellow").read(wh.fact_version("yellow")).where(F.col("pickup_month") == F.lit("2024-03-01").cast("date"))
    plan = formatted(stored)
    line = next(x for x in plan.splitlines() if x.startswith("PartitionFilters:"))
    assert "pickup_month" in line and "2024-03-01" in line
