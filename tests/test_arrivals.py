"""Streams over files that differ in schema or arrive late, with restarts in between."""

from __future__ import annotations

import datetime
import os
import random

from hackney.sources.files import data_files
from hackney.streaming import feed_gaps
from hackney.streaming.landing import land_files, read_landing, schema_history, start_landing


def test_files_of_changing_schemas_land_once_each(spark, scratch):
    root = os.path.join(scratch, "landing")
    expected = spark.sql("select 1L id, 1.0D passengers, 1.0D fee").schema

    def arrive(month: str, query: str) -> None:
        spark.sql(query).coalesce(1).write.parquet(f"{root}/in/trips_{month}.parquet")

    def land() -> None:
        start_landing(spark, f"{root}/in", f"{root}/raw", expected, f"{root}/checkpoint").awaitTermination()

    arrive("2024-01", "select 1L id, 2.0D passengers")
    arrive("2024-03", "select 3L id, 4L passengers, 0.75D fee, 'x' note")
    land()
    arrive("2024-02", "select 2L id, 3L passengers")  # arrives late
    land()
    land()
    assert sorted(map(tuple, read_landing(spark, f"{root}/raw", expected).collect())) == [
        (1, 2.0, None), (2, 3.0, None), (3, 4.0, 0.75)]
    assert [tuple(r) for r in schema_history(spark, f"{root}/raw").orderBy("source_file").collect()] == [
        ("trips_2024-01.parquet", 1, [], [], []), ("trips_2024-02.parquet", 2, [], [], ["passengers"]),
        ("trips_2024-03.parquet", 3, ["fee", "note"], [], [])]
    # The last batch is delivered again, as after a failure before its commit.
    land_files(spark, list(data_files(spark, f"{root}/in/trips_2024-02.parquet")), f"{root}/raw", expected, 1)
    assert read_landing(spark, f"{root}/raw", expected).count() == 3


def test_gaps_follow_late_records_and_restarts(spark, scratch):
    root, draw = os.path.join(scratch, "gaps"), random.Random(5)
    start = datetime.datetime(2024, 1, 1)
    rows = [("yellow", draw.choice([1, 2]), start + datetime.timedelta(seconds=draw.randrange(40 * 86400))) for _ in range(400)]
    rows += [("green", 9, start), ("green", 9, start + datetime.timedelta(hours=6)),
             ("green", 9, start + datetime.timedelta(hours=12, microseconds=1)), ("green", 8, start)]
    schema = "service string, VendorID int, pickup_datetime timestamp_ntz"
    draw.shuffle(rows)

    def expected(seen: list[tuple]) -> set[tuple]:
        found = set()
        for vendor in {r[:2] for r in seen}:
            times = sorted(r[2] for r in seen if r[:2] == vendor)
            found |= {(*vendor, a, b) for a, b in zip(times, times[1:], strict=False) if b - a > datetime.timedelta(hours=6)}
        return found

    for upto in (100, 300, len(rows), len(rows)):
        part = rows[:upto]  # earlier records come again
        spark.createDataFrame(part, schema).write.mode("append").parquet(f"{root}/in")
        stream = spark.readStream.schema(schema).parquet(f"{root}/in")
        feed_gaps.start_gap_stream(stream, f"{root}/out", f"{root}/checkpoint").awaitTermination()
        got = [(r.service, r.VendorID, r.gap_start, r.gap_end) for r in feed_gaps.read_gaps(spark, f"{root}/out").collect()]
        assert len(got) == len(set(got))
        assert set(got) == expected(rows[:upto])
