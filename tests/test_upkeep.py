"""Keeping facts, totals and check results current: each refreshed table equals one made afresh."""

from __future__ import annotations

import os
import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from hackney.operators.checks import record_run
from hackney.operators.file_loads import BROUGHT_BY, load_files, rows_by_file, withdraw_file
from hackney.operators.month_tables import MONTH, MonthTable
from hackney.operators.zone_totals import read_totals, refresh_totals, zone_day_totals
from hackney.plans import facts, quality, streams, upkeep
from hackney.plans.warehouse import warehouse
from tests.conftest import data_dir

AS_OF = "2026-07-01 00:00:00"
FILES = [f"yellow_tripdata_2024-0{m}.parquet" for m in (1, 2, 3)]


def staged_trips(spark, rows):
    """Staged yellow trips of 2 miles and 10 minutes for 8.00; rows are (file, pickup, zone, extra charge)."""
    df = spark.createDataFrame(rows, "source_file string, pickup string, PULocationID int, extra double")
    amounts = {c: F.lit(0.0) for c in ("mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge",
                                       "congestion_surcharge", "cbd_congestion_fee", "Airport_fee")}
    codes = {c: F.lit(1) for c in ("VendorID", "RatecodeID", "DOLocationID", "passenger_count", "payment_type_id")}
    return df.withColumns({**amounts, **codes, "trip_distance": F.lit(2.0), "fare_amount": F.lit(8.0),
                           "total_amount": F.lit(8.0) + F.col("extra"), "store_and_fwd_flag": F.lit("N"),
                           "pickup_datetime": F.col("pickup").cast("timestamp_ntz"),
                           "dropoff_datetime": F.col("pickup").cast("timestamp_ntz") + F.expr("interval 10 minutes")}).drop("pickup")


@pytest.fixture
def table(spark, scratch):
    return MonthTable(spark, os.path.join(scratch, f"fact-{uuid.uuid4().hex}"))


def extras(table, version):
    return Counter((r.PULocationID, r.extra, tuple(r[BROUGHT_BY])) for r in table.read(version).collect())


# Zone 1 is in all files, zone 2 twice within the second, zone 3 in the second and third, zone 4 in the third alone.
TRIPS = [(FILES[0], "2024-01-05 10:00:00", 1, 0.0), (FILES[0], "2024-01-07 10:00:00", 5, 0.0),
         (FILES[1], "2024-01-05 10:00:00", 1, 1.0), (FILES[1], "2024-02-05 10:00:00", 2, 0.0),
         (FILES[1], "2024-02-05 10:00:00", 2, 0.0), (FILES[1], "2024-02-06 10:00:00", 3, 1.0),
         (FILES[2], "2024-01-05 10:00:00", 1, 2.0), (FILES[2], "2024-02-06 10:00:00", 3, 2.0),
         (FILES[2], "2024-03-06 10:00:00", 4, 2.0)]


def test_files_loaded_in_one_pass_are_logged_as_if_one_after_another(spark, table):
    staged = staged_trips(spark, TRIPS)
    stored = table.build(rows_by_file(staged.where(F.col("source_file") == FILES[0]), "yellow", AS_OF), {FILES[0]: {}})
    files = {f: {"size_bytes": 5, "reason": "new"} for f in [*FILES[1:], "yellow_tripdata_2024-04.parquet"]}
    done = load_files(table, stored, staged, staged, "yellow", files, AS_OF)
    log = [tuple(done.sources[f][c] for c in ("records", "kept", "replaced", "fact_rows")) for f in files]
    assert log == [(4, 2, 1, 3), (3, 3, 2, 4), (0, 0, 0, 4)] and done.total_rows == 4
    assert extras(table, done) == Counter([(1, 2.0, tuple(FILES)), (5, 0.0, (FILES[0],)), (3, 2.0, tuple(FILES[1:])),
                                           (4, 2.0, (FILES[2],))])
    assert load_files(table, done, staged, staged, "yellow", {}, AS_OF) is done
    without = withdraw_file(table, done, staged, "yellow", FILES[2], AS_OF)
    assert extras(table, without) == Counter([(1, 1.0, tuple(FILES[:2])), (5, 0.0, (FILES[0],)), (3, 1.0, (FILES[1],))])


@pytest.mark.parametrize("gone", FILES)
def test_a_withdrawn_file_gives_back_what_it_replaced(spark, table, gone):
    staged = staged_trips(spark, TRIPS)
    build = lambda rows: rows_by_file(rows, "yellow", AS_OF)
    stored = table.build(build(staged), {f: {} for f in FILES})
    left = withdraw_file(table, stored, staged, "yellow", gone, AS_OF)
    assert extras(table, left) == extras(table, table.build(build(staged.where(F.col("source_file") != gone))))
    assert withdraw_file(table, left, staged, "yellow", gone, AS_OF) is left


def test_refresh_and_withdrawal_of_the_landed_feed(spark):
    d = data_dir("sf0.01")
    wh = warehouse(spark, d)
    log = upkeep.warehouse_refresh(spark, d).collect()
    assert {r.service for r in log} == {"yellow", "green"} and all(r.kept <= r.records for r in log)
    for service, stream in (("yellow", streams.yellow_stream_load), ("green", streams.green_stream_load)):
        refreshed = wh.fact_table(service, "refreshed").version()
        assert wh.rows_of(service, refreshed).exceptAll(stream(spark, d)).isEmpty()
        assert refreshed.total_rows == stream(spark, d).count() == max(
            (r.file_name, r.fact_rows) for r in log if r.service == service)[1]
        assert upkeep.refresh_fact(wh, service, refreshed) is refreshed, "a second run has nothing to load"


def test_totals_follow_late_and_replaced_trips(spark, table, scratch):
    totals = MonthTable(spark, os.path.join(scratch, f"totals-{uuid.uuid4().hex}"), time_column="day")
    staged = staged_trips(spark, TRIPS)
    old = table.build(rows_by_file(staged.where(F.col("source_file") < FILES[2]), "yellow", AS_OF))
    new = table.merge(old, rows_by_file(staged.where(F.col("source_file") == FILES[2]), "yellow", AS_OF), "yellow_id")[0]
    first = refresh_totals(totals, None, {"yellow": (table, old)})
    second = refresh_totals(totals, first, {"yellow": (table, new)})
    fresh = refresh_totals(totals, None, {"yellow": (table, new)})
    rows = {(str(r.day), r.PULocationID): (r.trips, float(r.revenue), r.distance_total, r.minutes_total)
            for r in read_totals(totals, second).collect()}
    assert rows == {("2024-01-05", 1): (1, 10.0, 2.0, 10.0), ("2024-01-07", 5): (1, 8.0, 2.0, 10.0),
                    ("2024-02-06", 3): (1, 10.0, 2.0, 10.0), ("2024-03-06", 4): (1, 10.0, 2.0, 10.0)}
    assert Counter(totals.read(second).collect()) == Counter(totals.read(fresh).collect())
    assert refresh_totals(totals, second, {"yellow": (table, new)}) == second


def test_refreshed_totals_of_the_landed_feeds_equal_fresh_ones(spark):
    d = data_dir("sf0.01")
    found = upkeep.zone_day_totals_refresh(spark, d)
    fresh = zone_day_totals(facts.late_trip_backfill(spark, d), "yellow").unionByName(
        zone_day_totals(facts.green_fact_incremental(spark, d), "green"))
    columns = ["service", "day", "PULocationID", "trips", "revenue", "fare_total", "tip_total"]
    assert Counter(found.select(columns).collect()) == Counter(fresh.select(columns).collect())


def test_repaired_months_equal_the_full_build(spark):
    d = data_dir("sf0.01")
    wh = warehouse(spark, d)
    rows = upkeep.fact_month_repair(spark, d).collect()
    assert any(r.repaired for r in rows) and not all(r.repaired for r in rows)
    assert all(r.rows_after == r.stored + r.missing - r.surplus for r in rows)
    for service in ("yellow", "green"):
        repaired, full = wh.fact_table(service, "repaired").version(), wh.fact_version(service)
        assert repaired.rows == full.rows
        again = upkeep.month_differences(wh.fact_table(service), repaired, full, f"{service}_id")
        assert again.agg(F.sum("missing") + F.sum("surplus")).first()[0] == 0


def test_check_history_keeps_earlier_runs(spark, scratch):
    path = os.path.join(scratch, f"history-{uuid.uuid4().hex}")
    schema = "model string, column_name string, check_type string, failures long, passed boolean"
    for n, failures in enumerate((3, 5, 0), 1):
        results = spark.createDataFrame([("yellow", "extra", "not_null", failures, failures == 0)], schema)
        stored = set(os.listdir(path)) if n > 1 else set()
        assert record_run(results, path) == n and stored < set(os.listdir(path))
    rows = spark.read.parquet(path).orderBy("run").collect()
    assert [(r.failures, r.previous_failures, r.change) for r in rows] == [(3, None, None), (5, 3, 2), (0, 5, -5)]
    assert rows[0].run_at < rows[1].run_at < rows[2].run_at


def test_both_suite_runs_hold_every_check(spark):
    rows = upkeep.check_results_history(spark, data_dir("sf0.001")).collect()
    assert Counter(r.run for r in rows) == {1: 76, 2: 76}
    assert all((r.change is None) == (r.run == 1) for r in rows)


def test_check_history_parses_green_records_once(spark, monkeypatch):
    plans = []

    def noted(wh, models):
        explain = spark._jvm.PythonSQLUtils.explainString
        plans.append(explain(models["green_source"]._jdf.queryExecution(), "simple"))
        return quality.check_suite(wh, models)

    monkeypatch.setattr(upkeep, "check_suite", noted)
    upkeep.check_results_history(spark, data_dir("sf0.001"))
    assert len(plans) == 2 and all("InMemoryTableScan" in plan for plan in plans)
    assert not warehouse(spark, data_dir("sf0.001")).staged("green").storageLevel.useDisk
