"""Tables stored by month: versions, merges and what a later session finds."""

from __future__ import annotations

import os
import shutil
import uuid

import pytest
from pyspark.sql import functions as F

from hackney.operators.month_tables import MonthTable
from hackney.plans import facts
from hackney.plans.warehouse import TripWarehouse
from tests.conftest import data_dir


def trips(spark, rows):
    return spark.createDataFrame(rows, "k int, day string, v string").select(
        "k", F.col("day").cast("timestamp_ntz").alias("pickup_datetime"), "v")


def values(table, version):
    return sorted((r.k, r.v) for r in table.read(version).collect())


@pytest.fixture
def table(spark, scratch):
    return MonthTable(spark, os.path.join(scratch, f"months-{uuid.uuid4().hex}"))


def test_merges_replace_equal_keys_and_leave_other_months_alone(spark, table):
    assert table.version() is None
    old = table.publish(table.build(trips(spark, [(1, "2024-01-05", "a"), (2, "2024-01-06", "b"), (3, "2024-02-01", "c")])))
    new, replaced = table.merge(old, trips(spark, [(1, "2024-01-05", "A"), (4, "2024-03-01", "d"), (5, "2024-02-03", "e")]),
                                "k", {"file": 1})
    assert replaced == 1 and new.total_rows == 5 and new.sources == {"file": 1}
    assert values(table, new) == [(1, "A"), (2, "b"), (3, "c"), (4, "d"), (5, "e")]
    assert values(table, old) == [(1, "a"), (2, "b"), (3, "c")], "a reader keeps the version it began with"
    assert new.folders["2024-02-01"][0] == old.folders["2024-02-01"][0], "no replaced row: the month only gains files"
    assert table.version() == old, "a load counts only once it is published"
    assert table.publish(new).number == 2 and table.version().rows == new.rows
    again, replaced = table.merge(new, trips(spark, [(1, "2024-01-05", "A")]), "k")
    assert replaced == 1 and values(table, again) == values(table, new)


def test_whole_months_can_be_replaced_or_emptied(spark, table):
    old = table.build(trips(spark, [(1, "2024-01-05", "a"), (3, "2024-02-01", "c"), (4, "2024-03-01", "d")]))
    new = table.replace_months(old, trips(spark, [(9, "2024-01-07", "z")]), ["2024-01-01", "2024-02-01"])
    assert values(table, new) == [(4, "d"), (9, "z")] and new.rows == {"2024-01-01": 1, "2024-03-01": 1}
    with pytest.raises(ValueError):
        table.replace_months(old, trips(spark, [(9, "2024-05-07", "z")]), ["2024-01-01"])
    nothing = table.build(trips(spark, []))
    assert nothing.total_rows == 0 and values(table, nothing) == []
    assert values(table, table.merge(nothing, trips(spark, [(1, "2024-01-05", "a")]), "k")[0]) == [(1, "a")]


def landed(spark, scratch) -> str:
    """A folder with the yellow feed as two landed files, and another name for a third."""
    folder = os.path.join(scratch, f"landed-{uuid.uuid4().hex}")
    feed = spark.read.parquet(f"{data_dir('sf0.001')}/yellow_trip_records.parquet")
    for part, rows in enumerate(feed.randomSplit([1.0, 1.0, 1.0], 7)):
        name = "yellow_trip_records.parquet" if part < 2 else "later"
        rows.coalesce(1).write.mode("append").parquet(f"{folder}/{name}")
    return folder


def test_a_second_session_reads_the_fact_and_new_files_reach_the_next_build(spark, scratch):
    folder = landed(spark, scratch)
    root = os.path.join(scratch, f"warehouse-{uuid.uuid4().hex}")
    first = TripWarehouse(spark, folder, "2026-07-01 00:00:00", root)
    built = first.fact_version("yellow")
    second = TripWarehouse(spark, folder, "2026-07-01 00:00:00", root)
    second.staged = lambda service: pytest.fail("a stored fact was built again")
    assert second.fact_version("yellow") == built and second.fact("yellow").count() == built.total_rows
    other_moment = TripWarehouse(spark, folder, "2022-01-01 00:00:00", root)
    assert other_moment.fact_version("yellow").total_rows < built.total_rows
    for name in os.listdir(f"{folder}/later"):
        if name.startswith("part-"):
            shutil.copy(f"{folder}/later/{name}", f"{folder}/yellow_trip_records.parquet/{name}")
    assert first.fact("yellow").count() > built.total_rows


def test_a_build_always_builds(spark):
    wh = facts.warehouse(spark, data_dir("sf0.001"))
    before = wh.fact_version("yellow")
    facts.yellow_fact_build(spark, data_dir("sf0.001"))
    after = wh.fact_version("yellow")
    assert after.number == before.number + 1 and after.rows == before.rows and after.folders != before.folders
