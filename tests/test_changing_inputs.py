"""What happens when files, records or runs are not as they were: drifting schemas, broken JSON, a crash in a merge."""

from __future__ import annotations

import datetime
import os

import pytest
from pyspark.sql import functions as F

from hackney.functions.columns import file_month, moment, parse_whole_json
from hackney.operators import loading, reports
from hackney.operators.checks import primary_key
from hackney.sources.tables import read_landed


def test_late_columns_and_changed_types_keep_every_value(spark, scratch):
    path = os.path.join(scratch, "drift")
    spark.sql("select 1L id, 2.0D passengers, 'a' f").coalesce(1).write.mode("append").parquet(path)
    spark.sql("select 2L id, 3L passengers, 'b' f, 0.75D fee").coalesce(1).write.mode("append").parquet(path)
    rows = {r.id: r.asDict() for r in read_landed(spark, path).collect()}
    assert rows[1] == {"id": 1, "passengers": 2.0, "f": "a", "fee": None}
    assert rows[2] == {"id": 2, "passengers": 3.0, "f": "b", "fee": 0.75}


@pytest.mark.parametrize(("text", "whole"), [
    # Deliberately broken records, made up for the test.
    ('{"a": 1}', True), (' {"a": 1, "a": 2} ', True), ('{"a": 1} trailing', False), ('{"a": 1}}', False),
    ('{"a": 1}{"b": 2}', False), ('{"a": 1}, "b": 2', False), ('{"a": 1', False), ("", False),
    ('{"V": 1},"end":1', False), ('{"V": 1},"record":{"V": 2}', False), ('{"V": 1},"x"]', False), ('{"V": 1}],["x"', False)])
def test_only_whole_json_counts(spark, text, whole):
    row = spark.createDataFrame([(text,)], "t string").select(parse_whole_json(F.col("t")).isNotNull().alias("ok")).first()
    assert row.ok == whole


def test_a_merge_that_died_while_swapping_loses_nothing(spark, scratch, monkeypatch):
    target, columns = os.path.join(scratch, "fact"), "k long, v string, month string"
    merge = lambda rows: loading.merge_by_key(spark, spark.createDataFrame(rows, columns), target, ["k"], "month", scratch)
    merge([(1, "old", "m1"), (2, "old", "m1"), (3, "old", "m2")])
    write = loading.write_partitioned

    def dies(df, path, *args, **kwargs):
        if path == target:  # the old month is gone and nothing has replaced it
            loading.remove_own_path(spark, f"{target}/month=m1")
            raise RuntimeError("executor lost")
        write(df, path, *args, **kwargs)

    monkeypatch.setattr(loading, "write_partitioned", dies)
    with pytest.raises(RuntimeError):
        merge([(1, "new", "m1")])
    monkeypatch.undo()
    merge([(1, "new", "m1")])
    assert {(r.k, r.v) for r in spark.read.parquet(target).collect()} == {(1, "new"), (2, "old"), (3, "old")}


def test_the_present_is_the_default_limit_for_trips(spark):
    now = spark.range(1).select(moment(None).alias("t")).first().t
    assert abs(now - datetime.datetime.now(datetime.UTC).replace(tzinfo=None)) < datetime.timedelta(minutes=5)


def test_primary_key_counts(spark):
    df = spark.createDataFrame([(1,), (1,), (1,), (2,), (None,)], "k int")
    assert tuple(primary_key(df, "k").first()) == (5, 1, 1, False)
    assert tuple(primary_key(df.limit(0), "k").first()) == (0, 0, 0, True)


def test_balance_and_travel_times_by_hand(spark):
    rows = [(1, 2, "2024-01-01 08:10:00", "2024-01-01 08:20:00", 10.0), (1, 2, "2024-01-01 08:30:00", "2024-01-01 09:00:00", 30.0),
            (2, 1, "2024-01-07 23:50:00", "2024-01-08 00:05:00", 15.0), (1, 2, "2024-01-01 12:00:00", "2024-01-01 12:40:00", 40.0)]
    trips = (spark.createDataFrame(rows, "PULocationID int, DOLocationID int, p string, d string, trip_minutes double")
             .withColumns({"pickup_datetime": F.col("p").cast("timestamp_ntz"), "dropoff_datetime": F.col("d").cast("timestamp_ntz")}))
    zones = spark.createDataFrame([(1, "Pier")], "location_id int, zone string")
    balance = {tuple(r)[:3]: tuple(r)[3:] for r in reports.zone_cab_balance(trips, zones).collect()}
    assert balance[(1, 1, 8)] == ("Pier", 2, 0, -2) and balance[(1, 1, 0)] == ("Pier", 0, 1, 1)
    assert balance[(2, 7, 23)] == (None, 1, 0, -1) and sum(b[3] for b in balance.values()) == 0
    times = {tuple(r)[:3]: tuple(r)[3:] for r in reports.route_travel_times(trips).collect()}
    assert times[(1, 2, 8)] == (2, 10.0, 30.0, 30.0, 10 / 30) and times[(1, 2, 12)] == (1, 40.0, 40.0, 30.0, 40 / 30)


def test_only_names_that_end_in_a_month_have_one(spark):
    names = {"yellow_tripdata_2024-02.parquet": datetime.date(2024, 2, 1), "2024-02.parquet": datetime.date(2024, 2, 1),
             "a_2024-13.parquet": None, "12024-2.parquet": None, "a_2024-2.parquet": None, "a_2024-02.csv": None, "": None, None: None}
    rows = spark.createDataFrame([(n,) for n in names], "name string").select("name", file_month("name").alias("month")).collect()
    assert {r.name: r.month for r in rows} == names
