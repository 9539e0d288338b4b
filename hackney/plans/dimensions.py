"""Dimension jobs: the fuzzy-matched zone dimension, boroughs and the trip star.

Every function takes ``(spark, data_dir)`` and returns its result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hackney.operators import dimensions as D
from hackney.operators import graph
from hackney.plans.places import BOROUGH_ROOT
from hackney.plans.reports import TRIPS_SQL
from hackney.plans.warehouse import warehouse
from hackney.sources import codes

STAR_VIEW = "trip_star"
STAR_COLUMNS = ["service", "VendorID", "payment_type_id", "pickup_datetime", "dropoff_datetime",
                "passenger_count", "tip_amount", "PULocationID", "DOLocationID", "fare_per_mile",
                "total_amount", "vendor_name", "payment_type_desc", "rate_code_desc",
                "trip_type_desc", "pickup_zone", "pickup_borough_id", "dropoff_zone",
                "dropoff_borough_id"]


def zone_dimension_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone dimension keeping every fuzzy borough match; stored, replacing the old table."""
    wh = warehouse(spark, data_dir)
    dim = D.zone_dimension(wh.table("taxi_zones"), wh.table("boroughs"))
    dim.coalesce(1).write.mode("overwrite").parquet(wh.path("zone_dimension"))
    return spark.read.parquet(wh.path("zone_dimension"))


def zone_borough_best_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone dimension with exactly one borough per zone."""
    return warehouse(spark, data_dir).zone_best_match()


def ambiguous_zone_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed zones matching no borough or several, for review."""
    wh = warehouse(spark, data_dir)
    return D.ambiguous_zone_matches(wh.table("taxi_zones"), wh.table("boroughs"))


def borough_dimension_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Borough dimension with coordinates and zone counts; stored, replacing the old table."""
    wh = warehouse(spark, data_dir)
    dim = D.borough_dimension(wh.table("boroughs"), wh.zone_best_match())
    dim.coalesce(1).write.mode("overwrite").parquet(wh.path("borough_dimension"))
    return spark.read.parquet(wh.path("borough_dimension"))


def dimension_code_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every code of the four code dimensions with its label and how many landed trips use it."""
    wh = warehouse(spark, data_dir)
    staged = {service: wh.staged(service) for service in ("yellow", "green")}
    return codes.with_use_counts(spark, list(staged.values()))


def zone_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """A point on the map for every taxi zone: the place of the same borough whose name is most like the zone's."""
    wh = warehouse(spark, data_dir)
    places = graph.place_coordinates(wh.table("place_triples"), BOROUGH_ROOT)
    return D.nearest_places(wh.table("taxi_zones"), places)


def trip_star_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both facts joined to every dimension, published as the ``trip_star`` view."""
    wh = warehouse(spark, data_dir)
    star = D.star_join(wh.trips(), wh.zone_best_match()).select(*STAR_COLUMNS)
    star.createOrReplaceTempView(STAR_VIEW)
    return spark.table(STAR_VIEW)


# Reference SQL (DuckDB dialect, tables registered as views under their names).

# The boroughs that each spelling of the zone seed means, worked out by hand.
BOROUGH_MATCHES_SQL = """
SELECT DISTINCT z.borough AS zone_borough, b.borough_id, m.exact
FROM (VALUES ('manhattan', 'Manhattan', true), ('queens', 'Queens', true), ('queens', 'Queens County', false),
             ('brooklyn', 'Brooklyn (Kings)', false), ('bronx', 'The Bronx', false),
             ('staten island', 'Staten Is.', false)) AS m(spelling, name, exact)
JOIN taxi_zones z ON lower(trim(z.borough)) = m.spelling
JOIN boroughs b ON b.borough = m.name
"""

ZONE_DIMENSION_SQL = f"""
SELECT t.location_id, t.zone, t.service_zone, m.borough_id
FROM taxi_zones t LEFT JOIN ({BOROUGH_MATCHES_SQL}) m ON m.zone_borough = t.borough
"""

ZONE_BEST_MATCH_SQL = f"""
WITH m AS ({BOROUGH_MATCHES_SQL}),
p AS (SELECT zone_borough, min(borough_id) FILTER (WHERE exact) AS exact_id,
             min(borough_id) AS any_id, count(*) AS candidates FROM m GROUP BY ALL)
SELECT t.location_id, t.zone, t.service_zone, coalesce(exact_id, any_id) AS borough_id,
       CASE WHEN exact_id IS NOT NULL THEN 'exact' WHEN any_id IS NOT NULL THEN 'fuzzy' ELSE 'none' END
           AS match_kind,
       CAST(coalesce(candidates, 0) AS INTEGER) AS candidates
FROM taxi_zones t LEFT JOIN p ON p.zone_borough = t.borough
"""

AMBIGUOUS_ZONE_MATCHES_SQL = f"""
WITH m AS (SELECT zone_borough, count(*) AS matches, list_sort(list(b.borough)) AS matched_names
           FROM ({BOROUGH_MATCHES_SQL}) JOIN boroughs b USING (borough_id) GROUP BY zone_borough)
SELECT t.location_id, t.borough, CAST(coalesce(matches, 0) AS INTEGER) AS matches,
       coalesce(matched_names, CAST([] AS VARCHAR[])) AS matched_names
FROM taxi_zones t LEFT JOIN m ON m.zone_borough = t.borough
WHERE coalesce(matches, 0) <> 1
"""

BOROUGH_DIMENSION_SQL = f"""
WITH z AS (SELECT borough_id, count(*) AS zones FROM ({ZONE_BEST_MATCH_SQL})
           WHERE borough_id IS NOT NULL GROUP BY ALL)
SELECT b.borough_id, b.borough, b.lat, b.lon, CAST(coalesce(zones, 0) AS INTEGER) AS zones
FROM boroughs b LEFT JOIN z USING (borough_id)
"""


def _codes_sql(rows, alias: str, key: str, label: str) -> str:
    values = ", ".join(f"({k}, '{v}')" for k, v in rows)
    return f"(VALUES {values}) AS {alias}({key}, {label})"


TRIP_STAR_SQL = f"""
SELECT t.service, t.VendorID, t.payment_type_id, t.pickup_datetime, t.dropoff_datetime,
       t.passenger_count, t.tip_amount, t.PULocationID, t.DOLocationID, t.fare_per_mile,
       t.total_amount, v.vendor_name, p.payment_type_desc, r.rate_code_desc, tt.trip_type_desc,
       pz.zone AS pickup_zone, pz.borough_id AS pickup_borough_id,
       dz.zone AS dropoff_zone, dz.borough_id AS dropoff_borough_id
FROM ({TRIPS_SQL}) t
LEFT JOIN {_codes_sql(codes.VENDORS, 'v', 'vendor_id', 'vendor_name')} ON v.vendor_id = t.VendorID
LEFT JOIN {_codes_sql(codes.PAYMENT_TYPES, 'p', 'payment_type_id', 'payment_type_desc')}
       ON p.payment_type_id = t.payment_type_id
LEFT JOIN {_codes_sql(codes.RATE_CODES, 'r', 'rate_code_id', 'rate_code_desc')} ON r.rate_code_id = t.RatecodeID
LEFT JOIN {_codes_sql(codes.TRIP_TYPES, 'tt', 'trip_type_id', 'trip_type_desc')}
       ON tt.trip_type_id = t.trip_type_id
LEFT JOIN ({ZONE_BEST_MATCH_SQL}) pz ON pz.location_id = t.PULocationID
LEFT JOIN ({ZONE_BEST_MATCH_SQL}) dz ON dz.location_id = t.DOLocationID
"""
