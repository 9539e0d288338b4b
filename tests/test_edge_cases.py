"""Hand-built rows at every rule boundary, plus load and restart properties.

All trips, zones and graph triples below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from hackney.operators import dimensions, graph, staging
from hackney.operators.facts import build_fact
from hackney.operators.month_tables import MonthTable
from hackney.operators.rules import YELLOW, label_outcomes
from hackney.plans import facts as plan_facts
from hackney.sources import landing
from hackney.streaming.loads import run_fact_stream
from tests.conftest import data_dir

YELLOW_RAW = ("VendorID long, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
              "passenger_count double, trip_distance double, RatecodeID double, store_and_fwd_flag string, "
              "PULocationID long, DOLocationID long, payment_type long, fare_amount double, extra double, "
              "mta_tax double, tip_amount double, tolls_amount double, improvement_surcharge double, "
              "total_amount double, congestion_surcharge double, Airport_fee double, "
              "cbd_congestion_fee double, source_file string")
FIELDS = [f.split(" ")[0] for f in YELLOW_RAW.split(", ")]
T0 = dt.datetime(2023, 5, 1, 12, 0, 0)


def yellow_row(**over):
    """A valid made-up yellow trip: 10 minutes, 2 miles, fare 10, total 12."""
    base = dict(VendorID=1, tpep_pickup_datetime=T0, tpep_dropoff_datetime=T0 + dt.timedelta(minutes=10),
                passenger_count=1.0, trip_distance=2.0, RatecodeID=1.0, store_and_fwd_flag="N",
                PULocationID=10, DOLocationID=20, payment_type=1, fare_amount=10.0, extra=0.0,
                mta_tax=0.5, tip_amount=1.0, tolls_amount=0.0, improvement_surcharge=0.5,
                total_amount=12.0, congestion_surcharge=0.0, Airport_fee=0.0, cbd_congestion_fee=None,
                source_file="yellow_tripdata_2023-05.parquet")
    base.update(over)
    return tuple(base[f] for f in FIELDS)


AS_OF = "2026-07-01 00:00:00"

CASES = [
    ("kept", {}),
    ("required_missing", {"PULocationID": None}),
    ("before_2021", {"tpep_pickup_datetime": dt.datetime(2020, 12, 31, 23, 59, 59),
                     "tpep_dropoff_datetime": dt.datetime(2021, 1, 1, 0, 9, 59)}),
    ("kept", {"tpep_pickup_datetime": dt.datetime(2021, 1, 1), "tpep_dropoff_datetime": dt.datetime(2021, 1, 1, 0, 10)}),
    ("negative", {"trip_distance": -0.01}),
    ("negative", {"total_amount": None}),
    ("passengers", {"passenger_count": 0.0}),
    ("passengers", {"passenger_count": None}),
    ("kept", {"passenger_count": 8.0, "PULocationID": 11}),
    ("passengers", {"passenger_count": 8.5}),
    ("time_order", {"tpep_dropoff_datetime": T0}),
    ("future", {"tpep_pickup_datetime": dt.datetime(2026, 6, 30, 23, 55),
                "tpep_dropoff_datetime": dt.datetime(2026, 7, 1, 0, 5)}),
    ("kept", {"trip_distance": 100.0, "fare_amount": 100.0, "total_amount": 102.0,
              "tpep_dropoff_datetime": T0 + dt.timedelta(hours=2)}),
    ("distance", {"trip_distance": 100.01, "fare_amount": 100.0, "total_amount": 102.0,
                  "tpep_dropoff_datetime": T0 + dt.timedelta(hours=2)}),
    ("duration", {"tpep_dropoff_datetime": T0 + dt.timedelta(seconds=59), "trip_distance": 0.0}),
    ("kept", {"tpep_pickup_datetime": T0 + dt.timedelta(microseconds=900_000),
              "tpep_dropoff_datetime": T0 + dt.timedelta(seconds=60, microseconds=100_000),
              "trip_distance": 0.0, "PULocationID": 12}),
    ("duration", {"tpep_dropoff_datetime": T0 + dt.timedelta(seconds=28801), "trip_distance": 0.0}),
    ("speed", {"trip_distance": 14.0, "fare_amount": 40.0, "total_amount": 42.0}),
    ("fare_per_mile", {"fare_amount": 0.98, "total_amount": 2.98}),
    ("total_mismatch", {"total_amount": 12.02}),
    ("kept", {"fare_amount": 8.01, "total_amount": 10.01, "PULocationID": 13}),
    ("total_mismatch", {"fare_amount": 18.0, "total_amount": 20.01}),
    ("kept", {"trip_distance": 0.0, "PULocationID": 14}),
]


@pytest.fixture(scope="module")
def yellow_cases(spark):
    rows = [yellow_row(**over) for _, over in CASES]
    return spark.createDataFrame(rows, YELLOW_RAW)


def test_each_rule_boundary_gives_the_expected_outcome(spark, yellow_cases):
    staged = staging.stage_yellow(yellow_cases).withColumn("_n", F.monotonically_increasing_id())
    labelled = label_outcomes(staged, YELLOW, AS_OF).orderBy("_n").select("_rule").collect()
    got = [r["_rule"] or "kept" for r in labelled]
    assert got == [expected for expected, _ in CASES]


def test_fact_keeps_exactly_the_rows_that_pass(spark, yellow_cases):
    fact = build_fact(staging.stage_yellow(yellow_cases), "yellow", AS_OF).collect()
    assert len(fact) == sum(1 for expected, _ in CASES if expected == "kept")
    assert all(len(r.yellow_id) == 32 for r in fact)
    zero = [r for r in fact if r.trip_distance == 0.0]
    assert zero and all(r.mph is None and r.fare_per_mile is None for r in zero)


def test_every_copy_of_a_repeated_key_is_dropped(spark):
    rows = [yellow_row(), yellow_row(), yellow_row(total_amount=12.005),
            yellow_row(payment_type=None, PULocationID=30), yellow_row(payment_type=5, PULocationID=30),
            yellow_row(PULocationID=None, DOLocationID=40), yellow_row(PULocationID=41)]
    fact = build_fact(staging.stage_yellow(spark.createDataFrame(rows, YELLOW_RAW)), "yellow").collect()
    # Three copies of the base trip and the NULL-vs-5 payment pair all go; one trip remains.
    assert [r.PULocationID for r in fact] == [41]


def test_repeated_keys_can_be_judged_per_file(spark):
    rows = [yellow_row(), yellow_row(source_file="yellow_tripdata_2023-06.parquet")]
    df = staging.stage_yellow(spark.createDataFrame(rows, YELLOW_RAW))
    assert build_fact(df, "yellow").count() == 0
    assert build_fact(df, "yellow", scope=["source_file"]).count() == 2


def test_green_json_staging_and_exact_money(spark):
    # Made-up green records: quoted numbers, a misspelled key, a truncated record.
    base = ('"VendorID": 2, "lpep_pickup_datetime": 1683028800000000, '
            '"lpep_dropoff_datetime": 1683029400000000, "store_and_fwd_flag": "N", '
            '"PULocationID": 10, "DOLocationID": 20, "passenger_count": 1.0, '
            '"fare_amount": 10.0, "extra": 0.0, "mta_tax": 0.5, "tip_amount": null, '
            '"tolls_amount": 0.0, "improvement_surcharge": 0.5, "payment_type": 1.0, '
            '"trip_type": 1.0, "congestion_surcharge": 0.0')
    records = [
        "{" + base + ', "RatecodeID": 1.0, "trip_distance": 2.0, "total_amount": 11.0}',
        "{" + base.replace('"PULocationID": 10', '"PULocationID": 11')
        + ', "RateCodeID": 1.0, "trip_distance": "2.0", "total_amount": "11.0"}',
        "{" + base.replace('"PULocationID": 10', '"PULocationID": 12')
        + ', "RatecodeID": 1.0, "trip_distance": 2.0, "total_amount": 11.01}',
        '{"VendorID": 2, "lpep_pickup',
        "[1, 2, 3]",
    ]
    raw = spark.createDataFrame([("green_tripdata_2023-05.parquet", r) for r in records],
                                "source_file string, record string")
    staged = staging.stage_green(raw).orderBy("PULocationID").collect()
    assert [r.PULocationID for r in staged] == [10, 11, 12]
    assert staged[1].RatecodeID is None and staged[1].trip_distance == 2.0
    assert staged[0].pickup_datetime == dt.datetime(2023, 5, 2, 12, 0)
    assert staging.green_quarantine(raw).count() == 2
    fact = build_fact(staging.stage_green(raw), "green").orderBy("PULocationID").collect()
    assert [r.PULocationID for r in fact] == [10, 11]
    assert fact[1].RatecodeID == 99 and str(fact[0].tip_amount) == "0.00"


def _brute_matches(zone_names, borough_rows):
    def u(x):
        return x.strip(" ").upper()
    out = {}
    for z in zone_names:
        m = set()
        for bid, b in borough_rows:
            if (u(z) == u(b)
                    or (u(z) in ("MANHATTAN", "BROOKLYN", "QUEENS") and u(z) in u(b))
                    or any(t in u(z) and t in u(b) for t in ("BRONX", "STATEN", "NEWARK"))
                    or (len(z) > 3 and len(b) > 3 and (u(z) in u(b) or u(b) in u(z)))):
                m.add(bid)
        out[z] = m
    return out


def test_fuzzy_zone_matching_follows_each_rule(spark):
    zones = [(1, "Queens", "Zone A", "Boro Zone"), (2, "  brooklyn ", "Zone B", "Boro Zone"),
             (3, "EWR", "Zone C", "EWR"), (4, "Bronx", "Zone D", "Boro Zone"),
             (5, "N/A", "Zone E", "N/A"), (6, "    ", "Zone F", "N/A"), (7, "Staten Island", "Zone G", "Boro Zone"),
             (8, "Man_attan", "Zone H", "Yellow Zone")]
    boroughs = [(1, "Queens"), (2, "Queens County"), (3, "Brooklyn (Kings)"), (4, "The Bronx"),
                (5, "Newark"), (6, "Staten Is."), (7, "Manhattan")]
    z = spark.createDataFrame(zones, "location_id int, borough string, zone string, service_zone string")
    b = spark.createDataFrame([(i, n, 40.0, -73.0) for i, n in boroughs],
                              "borough_id int, borough string, lat double, lon double")
    expected = _brute_matches([r[1] for r in zones], boroughs)
    dim = dimensions.zone_dimension(z, b).collect()
    got = {}
    for r in dim:
        got.setdefault(r.location_id, set())
        if r.borough_id is not None:
            got[r.location_id].add(r.borough_id)
    assert got == {lid: expected[name] for lid, name, _, _ in zones}
    best = {r.location_id: (r.borough_id, r.match_kind, r.candidates)
            for r in dimensions.zone_best_match(z, b).collect()}
    assert best[1] == (1, "exact", 2)
    assert best[2] == (3, "fuzzy", 1)
    assert best[3] == (None, "none", 0)
    assert best[6][2] == len(boroughs) and best[6][1] == "fuzzy"
    assert best[8] == (None, "none", 0)


def test_closure_stops_on_cycles_and_keeps_shortest_depth(spark):
    triples = [("c1", "subclass_of", "root"), ("c2", "subclass_of", "c1"), ("c1", "subclass_of", "c2"),
               ("c3", "subclass_of", "c2"), ("c3", "subclass_of", "root"), ("c3", "subclass_of", "root"),
               ("x", "subclass_of", "y")]
    df = spark.createDataFrame([(s, p, o, None) for s, p, o in triples],
                               "subject string, predicate string, object string, lang string")
    got = {r["class"]: r.depth for r in graph.class_closure(df, "root").collect()}
    assert got == {"root": 0, "c1": 1, "c3": 1, "c2": 2}


def test_monthly_file_names_are_parsed_strictly(spark):
    paths = ["landing/yellow_tripdata/yellow_tripdata_2024-01.parquet",
             "landing/yellow_tripdata/yellow_tripdata_2024-13.parquet",
             "landing/yellow_tripdata/_SUCCESS", "landing/green_tripdata/notes.txt",
             "landing/green_tripdata/yellow_tripdata_2024-02.parquet"]
    listing = spark.createDataFrame([(p, 5000, dt.datetime(2025, 1, 1)) for p in paths],
                                    "path string, size_bytes long, modified_at timestamp_ntz")
    got = [(r.feed, r.month) for r in landing.monthly_files(listing).collect()]
    assert got == [("yellow_tripdata", dt.date(2024, 1, 1))]
    loaded = spark.createDataFrame([("yellow_tripdata_2024-01.parquet", 0, dt.datetime(2025, 1, 1))],
                                   "file_name string, size_bytes long, loaded_at timestamp_ntz")
    assert [r.reason for r in landing.files_to_load(listing, loaded).collect()] == ["empty_local"]


def test_incremental_run_twice_changes_nothing(spark, scratch):
    d = data_dir("sf0.001")
    from hackney.plans.warehouse import warehouse
    wh = warehouse(spark, d)
    table, before = wh.fact_table("yellow"), wh.version_before("yellow", plan_facts.INCREMENTAL_SPLIT)
    staged = wh.staged("yellow")
    once = plan_facts.load_increment(table, before, staged, "yellow")
    first = sorted(r.yellow_id for r in table.read(once).collect())
    twice = plan_facts.load_increment(table, once, staged, "yellow")
    second = sorted(r.yellow_id for r in table.read(twice).collect())
    assert first == second and len(first) == len(set(first)) == once.total_rows > before.total_rows


def test_stream_restart_loads_each_file_once(spark, scratch):
    table = pq.read_table(f"{data_dir('sf0.001')}/yellow_trip_records.parquet")
    files = sorted(set(table.column("source_file").to_pylist()))
    run = uuid.uuid4().hex
    landing_dir = os.path.join(scratch, f"landing-{run}")
    os.makedirs(landing_dir)

    def land(names):
        for name in names:
            part = table.filter(pq_filter(table, name))
            pq.write_table(part, os.path.join(landing_dir, name))

    def pq_filter(t, name):
        import pyarrow.compute as pc
        return pc.equal(t.column("source_file"), name)

    schema = spark.read.parquet(f"{data_dir('sf0.001')}/yellow_trip_records.parquet").schema
    half = len(files) // 2
    land(files[:half])
    fact = MonthTable(spark, os.path.join(scratch, f"stream-{run}"))
    ckpt = os.path.join(scratch, f"ckpt-{run}")
    run_fact_stream(fact, landing_dir, schema, "yellow", ckpt)
    land(files[half:])
    run_fact_stream(fact, landing_dir, schema, "yellow", ckpt, max_files_per_trigger=9)
    run_fact_stream(fact, landing_dir, schema, "yellow", ckpt)
    restarted = Counter(tuple(r) for r in fact.read(fact.version()).collect())

    whole = MonthTable(spark, os.path.join(scratch, f"stream2-{run}"))
    run_fact_stream(whole, landing_dir, schema, "yellow", os.path.join(scratch, f"ckpt2-{run}"))
    straight = Counter(tuple(r) for r in whole.read(whole.version()).collect())
    assert restarted == straight
    assert len(straight) > 0


def test_hourly_stream_restart_neither_drops_nor_double_counts(spark, scratch):
    import pyarrow.compute as pc

    from hackney.plans.streams import STREAM_HOURLY_VOLUME_SQL
    from hackney.streaming import hourly
    from tests.conftest import duck_for

    src = data_dir("sf0.001")
    run = uuid.uuid4().hex
    dirs = {}
    tables = {}
    for service in ("yellow", "green"):
        tables[service] = pq.read_table(f"{src}/{service}_trip_records.parquet")
        dirs[service] = os.path.join(scratch, f"hourly-{service}-{run}")
        os.makedirs(dirs[service])

    def land(part):
        for service, t in tables.items():
            files = sorted(set(t.column("source_file").to_pylist()))
            chosen = files[: len(files) // 2] if part == 0 else files[len(files) // 2:]
            for name in chosen:
                pq.write_table(t.filter(pc.equal(t.column("source_file"), name)),
                               os.path.join(dirs[service], name))

    schemas = {s: spark.read.parquet(f"{src}/{s}_trip_records.parquet").schema for s in tables}
    out = os.path.join(scratch, f"hourly-out-{run}")
    ckpt = os.path.join(scratch, f"hourly-ckpt-{run}")

    def run_once():
        q = hourly.start_hourly_stream(spark, dirs["yellow"], schemas["yellow"], dirs["green"],
                                       schemas["green"], out, ckpt, os.path.join(scratch, "staging"))
        q.awaitTermination()

    land(0)
    run_once()
    land(1)
    run_once()
    run_once()
    got = sorted((r.service, r.hour_start, r.records, round(r.total_amount_sum, 6))
                 for r in hourly.read_hourly(spark, out).collect())
    want = sorted((s, h, n, round(v, 6)) for s, h, n, v in duck_for(src).execute(STREAM_HOURLY_VOLUME_SQL).fetchall())
    assert got == want
