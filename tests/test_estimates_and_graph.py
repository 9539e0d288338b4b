"""Jobs without reference SQL, checked against exact or brute-force answers."""

from __future__ import annotations

import math
from collections import defaultdict, deque

import pyarrow.parquet as pq
import pytest

from hackney.plans import places, reports
from tests.conftest import data_dir, duck_for

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_estimates_within_five_percent(spark, folder):
    d = data_dir(folder)
    exact = duck_for(d).execute(f"""
        SELECT service, CAST(date_trunc('month', pickup_datetime) AS DATE) AS month, count(*) AS trips,
               count(DISTINCT CASE WHEN PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
                                   THEN (PULocationID, DOLocationID) END) AS routes,
               count(DISTINCT PULocationID) AS zones
        FROM ({reports.TRIPS_SQL}) GROUP BY ALL""").fetchall()
    want = {(s, m): (t, r, z) for s, m, t, r, z in exact}
    got = reports.distinct_routes_estimate(spark, d).collect()
    assert len(got) == len(want)
    for row in got:
        trips, routes, zones = want[(row.service, row.month)]
        assert row.trips == trips
        assert abs(row.routes - routes) <= 0.05 * routes
        assert abs(row.pickup_zones - zones) <= 0.05 * zones


@pytest.mark.parametrize("folder", FOLDERS)
def test_fare_quantiles_are_values_near_the_exact_rank(spark, folder):
    d = data_dir(folder)
    rows = duck_for(d).execute(f"""
        SELECT service, CAST(date_trunc('month', pickup_datetime) AS DATE) AS month,
               list(fare ORDER BY fare) AS fares
        FROM ({reports.TRIPS_SQL}) GROUP BY ALL""").fetchall()
    groups = {(s, m): f for s, m, f in rows}
    got = reports.fare_quantiles(spark, d).collect()
    assert len(got) == len(groups)
    for row in got:
        fares = groups[(row.service, row.month)]
        n = len(fares)
        assert row.trips == n
        for q, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = math.ceil(q * n)
            assert value in fares
            first = fares.index(value) + 1
            last = n - fares[::-1].index(value)
            nearest = min(max(target, first), last)
            assert abs(nearest - target) <= 0.01 * n


def _triples(folder):
    t = pq.read_table(f"{data_dir(folder)}/place_triples.parquet").to_pylist()
    return {(r["subject"], r["predicate"], r["object"], r["lang"]) for r in t}


def _closure(triples, root):
    parents = defaultdict(set)
    for s, p, o, _ in triples:
        if p == "subclass_of":
            parents[o].add(s)
    depth = {root: 0}
    queue = deque([root])
    while queue:
        c = queue.popleft()
        for child in parents[c]:
            if child not in depth:
                depth[child] = depth[c] + 1
                queue.append(child)
    return depth


def _label(triples, entity):
    labels = [o for s, p, o, lang in triples if s == entity and p == "label" and lang == "en"]
    return min(labels) if labels else entity


@pytest.mark.parametrize("folder", FOLDERS)
def test_borough_class_closure_matches_breadth_first_search(spark, folder):
    triples = _triples(folder)
    depth = _closure(triples, places.BOROUGH_ROOT)
    instances = defaultdict(set)
    for s, p, o, _ in triples:
        if p == "instance_of":
            instances[o].add(s)
    got = {r["class"]: (r.depth, r.instances) for r in places.borough_class_closure(spark, data_dir(folder)).collect()}
    assert got == {c: (d, len(instances[c])) for c, d in depth.items()}


@pytest.mark.parametrize("folder", FOLDERS)
def test_place_coordinates_match_brute_force(spark, folder):
    triples = _triples(folder)
    classes = set(_closure(triples, places.BOROUGH_ROOT))
    boroughs = {s for s, p, o, _ in triples if p == "instance_of" and o in classes}
    located = {(s, o) for s, p, o, _ in triples if p == "located_in" and o in boroughs}
    coords = defaultdict(set)
    for s, p, o, _ in triples:
        if p == "coordinates":
            coords[s].add(o)
    expected = []
    for zone, borough in located:
        for c in coords[zone]:
            lon, lat = c[len("Point("):-1].split()
            expected.append((_label(triples, borough), _label(triples, zone), float(lat), float(lon),
                             borough, zone))
    got = [tuple(r) for r in places.place_coordinates(spark, data_dir(folder)).collect()]
    assert sorted(got) == sorted(expected)
    assert [g[:2] for g in got] == sorted(g[:2] for g in got)


@pytest.mark.parametrize("folder", FOLDERS)
def test_entity_coordinates_match_brute_force(spark, folder):
    triples = _triples(folder)
    expected = []
    for entity in places.LOOKUP_IDS:
        cs = {o for s, p, o, _ in triples if s == entity and p == "coordinates"}
        label = _label(triples, entity)
        if not cs:
            expected.append((entity, label, None, None))
        for c in cs:
            lon, lat = c[len("Point("):-1].split()
            expected.append((entity, label, float(lat), float(lon)))
    got = [tuple(r) for r in places.entity_coordinates(spark, data_dir(folder)).collect()]
    key = lambda r: tuple("" if v is None else str(v) for v in r)
    assert sorted(got, key=key) == sorted(expected, key=key)


@pytest.mark.parametrize("folder", FOLDERS)
def test_daily_forecast_matches_weekday_means(spark, folder):
    d = data_dir(folder)
    daily = duck_for(d).execute(f"""
        SELECT service, DateID AS day, count(*) FROM ({reports.TRIPS_SQL}) GROUP BY ALL""").fetchall()
    import datetime
    counts = defaultdict(dict)
    for s, day, n in daily:
        counts[s][day] = n
    got = reports.daily_volume_forecast(spark, d).collect()
    assert {r.service for r in got} == set(counts)
    for service, by_day in counts.items():
        last = max(by_day)
        history = [last - datetime.timedelta(days=i) for i in range(56)]
        history = [x for x in history if x >= min(by_day)]
        recent = [x for x in history if x > last - datetime.timedelta(days=28)]
        mean = lambda xs: sum(by_day.get(x, 0) for x in xs) / len(xs)
        level = mean(recent) / mean(history) if mean(history) else 1.0
        rows = sorted((r for r in got if r.service == service), key=lambda r: r.day)
        assert [r.day for r in rows] == [last + datetime.timedelta(days=i) for i in range(1, 29)]
        for r in rows:
            same = [x for x in history if x.weekday() == r.day.weekday()]
            assert r.forecast_trips == pytest.approx(mean(same) * level, rel=1e-9)
