"""Cube, tariffs, value mixes, code labels and zone places against plain versions in Python."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from hackney.operators.dimensions import nearest_places
from hackney.operators.reports import CUBE
from hackney.operators.tariffs import fit_tariffs
from hackney.operators.value_shifts import file_value_shift
from hackney.plans import dimensions, places, reports
from hackney.plans.warehouse import warehouse
from hackney.sources import codes
from tests.conftest import data_dir


def test_cube_holds_every_level(spark):
    d = data_dir("sf0.001")
    wh = warehouse(spark, d)
    borough = {r.location_id: r.borough_id for r in wh.zone_best_match().collect()}
    groups = defaultdict(list)
    for t in wh.trips().collect():
        whole = (t.service, t.DateID.replace(day=1), borough.get(t.PULocationID), t.payment_type_id)
        for inside in itertools.product((True, False), repeat=4):
            level = ",".join(c for c, i in zip(CUBE, inside) if i)
            groups[(level, *(v if i else None for v, i in zip(whole, inside)))].append(t)
    expected = {k: (len(v), sum(t.total_amount for t in v), len({(t.PULocationID, t.DOLocationID) for t in v})) for k, v in groups.items()}
    rows = reports.dashboard_cube(spark, d).collect()
    assert {tuple(r)[:5]: (r.trips, r.revenue, r.routes) for r in rows} == expected and len(rows) == len(expected)
    total = next(r for r in rows if r.level == "")
    assert total.mean_minutes == pytest.approx(np.mean([t.trip_minutes for t in groups[("", None, None, None, None)]]))


def test_tariffs_equal_a_least_squares_fit(spark):
    d = data_dir("sf0.01")
    months = defaultdict(list)
    for t in warehouse(spark, d).trips().where("RatecodeID = 1").collect():
        months[(t.service, t.DateID.replace(day=1))].append((1.0, t.trip_distance, t.trip_minutes, t.fare))
    rows = {(r.service, r.month): r for r in reports.meter_tariff_fit(spark, d).collect()}
    assert rows.keys() == months.keys() and any(len(m) < 30 for m in months.values())
    for key, trips in months.items():
        row, a = rows[key], np.array(trips)
        assert row.trips == len(a)
        if len(a) < 30:
            assert tuple(row)[3:] == (None,) * 5
            continue
        fit = np.linalg.lstsq(a[:, :3], a[:, 3], rcond=None)[0]
        misfit = a[:, 3] - a[:, :3] @ fit
        spread = math.sqrt((misfit ** 2).sum() / (len(a) - 3))
        assert (row.base, row.per_mile, row.per_minute, row.spread) == pytest.approx((*fit, spread), rel=1e-6)
        assert row.unusual == (abs(misfit) > 3 * spread).sum()


def test_no_tariff_where_distance_and_time_move_together(spark):
    trips = spark.range(50).selectExpr("'yellow' service", "timestamp_ntz'2024-01-01' pickup_datetime", "id % 7 * 1.0D trip_distance",
                                       "id % 7 * 3.0D trip_minutes", "id * 1.0D fare")
    assert tuple(fit_tariffs(trips).first())[2:] == (50, None, None, None, None)


def test_value_shift_by_hand(spark):
    rows = [("f1", 1.0), ("f1", 1.0), ("f1", None), ("f1", 0.0), ("f2", -0.0), ("f2", math.nan), ("f4", math.nan), ("f4", math.nan)]
    df = spark.createDataFrame(rows, "source_file string, extra double").withColumn("code", F.lit(1))
    found = {(r.column_name, r.source_file): tuple(r)[2:] for r in file_value_shift(df, ["extra", "code"]).collect()}
    assert found == {("extra", "f2"): (0.75, 1, 2), ("extra", "f4"): (0.5, 0, 1), ("code", "f2"): (0.0, 0, 0), ("code", "f4"): (0.0, 0, 0)}


def test_value_shift_reads_every_file_but_the_first(spark):
    d = data_dir("sf0.001")
    found = Counter(r.service for r in reports.file_value_shift(spark, d).collect())
    files = {s: warehouse(spark, d).staged(s).select("source_file").distinct().count() for s in ("yellow", "green")}
    assert found == {s: 10 * (n - 1) for s, n in files.items()}


def test_labels_keep_their_periods(spark):
    day = dt.date
    lists = [(day(2021, 1, 1), [(1, "a"), (2, "b"), (3, "c")]), (day(2024, 1, 1), [(1, "a"), (2, "B"), (4, "d")]),
             (day(2025, 1, 1), [(1, "a"), (2, "B"), (3, "c")])]
    history = None
    for start, listed in lists + lists[-1:]:
        history = codes.apply_code_list(history, spark.createDataFrame([("vendor", *x) for x in listed],
                                                                       "dimension string, code int, label string"), start).checkpoint()
    periods = {(r.code, r.valid_from): (r.valid_to, r.label) for r in history.collect()}
    assert history.count() == 6 and periods == {
        (1, day(2021, 1, 1)): (None, "a"), (2, day(2021, 1, 1)): (day(2023, 12, 31), "b"), (2, day(2024, 1, 1)): (None, "B"),
        (3, day(2021, 1, 1)): (day(2023, 12, 31), "c"), (3, day(2025, 1, 1)): (None, "c"), (4, day(2024, 1, 1)): (day(2024, 12, 31), "d")}
    trips = spark.createDataFrame([(1, day(2021, 1, 1)), (2, day(2023, 12, 31)), (2, day(2024, 1, 1)), (3, day(2024, 5, 1)), (9, day(2024, 5, 1)),
                                   (None, day(2024, 5, 1))], "VendorID int, DateID date")
    used = {(r.code, r.valid_from.year): r.trips for r in codes.uses_by_period(history, [trips, trips]).collect()}
    assert used == {(1, 2021): 2, (2, 2021): 2, (2, 2024): 2, (3, 2021): 0, (3, 2025): 0, (4, 2024): 0}


def test_code_uses_are_counted_over_both_feeds(spark):
    d = data_dir("odd")
    rows = dimensions.dimension_code_tables(spark, d).collect()
    staged = {s: warehouse(spark, d).staged(s).select(*(c for c in codes.USED_BY.values() if s == "green" or c != "trip_type_id")).collect()
              for s in ("yellow", "green")}
    uses = Counter((name, int(t[c])) for trips in staged.values() for t in trips for name, c in codes.USED_BY.items()
                   if c in t and t[c] is not None)
    assert len(rows) == 20 and all(r.records == uses[(r.dimension, r.code)] for r in rows)


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_zone_places_equal_a_comparison_of_all_names(spark, folder):
    d = data_dir(folder)
    tidy = lambda name: re.sub(r"\s+", " ", name).strip().lower()
    by_borough = defaultdict(list)
    for p in places.place_coordinates(spark, d).collect():
        by_borough[p.borough_label].append(p)
    related = defaultdict(set)
    from hackney.operators.dimensions import borough_matches
    labels = spark.createDataFrame([(b, b) for b in by_borough], "borough_id string, borough string")
    for r in borough_matches(warehouse(spark, d).table("taxi_zones"), labels).collect():
        related[r.zone_borough].add(r.borough_id)
    found = {r.location_id: r for r in dimensions.zone_coordinates(spark, d).collect()}
    zones = pq.read_table(f"{d}/taxi_zones.parquet").to_pylist()
    assert len(found) == len(zones) and any(r.distance for r in found.values()) and any(r.place is None for r in found.values())
    for z in zones:
        near = []
        for name in filter(None, map(tidy, z["zone"].split("/"))):
            for p in (p for b in related[z["borough"]] for p in by_borough[b]):
                n = edits(name, tidy(p.zone_label))
                if tidy(p.zone_label) and n * 5 <= max(len(name), len(tidy(p.zone_label))):
                    near.append((n, p.zone, p.lat, p.long, p.zone_label))
        r = found[z["location_id"]]
        assert (r.distance, r.place, r.lat, r.long, r.place_label) == (min(near) if near else (None,) * 5)


def test_zone_names_of_one_letter_and_none(spark):
    zones = spark.createDataFrame([(1, "Queens", "A"), (2, "Queens", " / "), (3, "Queens", "x/ old   PIER "), (4, "Nowhere", "A")],
                                  "location_id int, borough string, zone string")
    listed = spark.createDataFrame([("Queens", "a", 1.0, 2.0, "b", "p1"), ("Queens", "Old Peer", 3.0, 4.0, "b", "p2")],
                                   "borough_label string, zone_label string, lat double, long double, borough string, zone string")
    assert {r.location_id: (r.place, r.distance) for r in nearest_places(zones, listed).collect()} == {
        1: ("p1", 0), 2: (None, None), 3: ("p2", 1), 4: (None, None)}
