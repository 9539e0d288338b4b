"""Report jobs: each reads the stored facts and dimensions of a dataset folder.

Every function takes ``(spark, data_dir)``, where ``data_dir`` holds the
landed tables, and returns the report as a DataFrame.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hackney.operators import reports as R
from hackney.operators import tariffs, value_shifts
from hackney.plans.facts import GREEN_FACT_SQL, YELLOW_FACT_SQL
from hackney.plans.warehouse import trip_rows, warehouse
from hackney.sources import codes


def _trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse(spark, data_dir).trips()


def _zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse(spark, data_dir).table("taxi_zones")


def monthly_revenue_by_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly yellow trips and revenue by payment type."""
    wh = warehouse(spark, data_dir)
    return R.monthly_revenue_by_payment(trip_rows(wh.fact("yellow"), "yellow"))


def zone_cab_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cabs arriving against cabs leaving per zone, weekday and hour."""
    return R.zone_cab_balance(_trips(spark, data_dir), _zones(spark, data_dir))


def route_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typical and slow travel times per route and hour."""
    return R.route_travel_times(_trips(spark, data_dir))


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.kpi_summary(_trips(spark, data_dir))


def daily_trip_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.daily_trip_volume(_trips(spark, data_dir))


def monthly_trip_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.monthly_trip_volume(_trips(spark, data_dir))


def yoy_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.yoy_change(_trips(spark, data_dir))


def seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.seasonality(_trips(spark, data_dir))


def volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.volume_anomalies(_trips(spark, data_dir))


def daily_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.daily_volume_forecast(_trips(spark, data_dir))


def top_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.top_zones(_trips(spark, data_dir), _zones(spark, data_dir))


def zone_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.zone_concentration(_trips(spark, data_dir))


def popular_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.popular_routes(_trips(spark, data_dir), _zones(spark, data_dir))


def top_toll_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.top_toll_zones(_trips(spark, data_dir), _zones(spark, data_dir))


def borough_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = warehouse(spark, data_dir)
    return R.borough_activity(wh.trips(), wh.zone_best_match(), wh.table("boroughs"))


def borough_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = warehouse(spark, data_dir)
    return R.borough_flows(wh.trips(), wh.zone_best_match())


def airport_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.airport_patterns(_trips(spark, data_dir), _zones(spark, data_dir))


def zone_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = warehouse(spark, data_dir)
    return R.zone_compliance(wh.trips(("green",)), wh.table("taxi_zones"))


def efficiency_by_pickup_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.efficiency_by_pickup_zone(_trips(spark, data_dir), _zones(spark, data_dir))


def fare_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.fare_components(_trips(spark, data_dir))


def fare_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.fare_by_distance(_trips(spark, data_dir))


def fare_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.fare_distribution(_trips(spark, data_dir))


def distance_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.distance_distribution(_trips(spark, data_dir))


def passenger_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.passenger_patterns(_trips(spark, data_dir))


def congestion_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.congestion_trend(_trips(spark, data_dir))


def vendor_payment_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.vendor_payment_matrix(_trips(spark, data_dir))


def payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.payment_mix(_trips(spark, data_dir))


def tip_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.tip_patterns(_trips(spark, data_dir))


def fare_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = warehouse(spark, data_dir)
    return R.fare_compliance(wh.trips(), wh.table("fee_schedule"))


def efficiency_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.efficiency_by_hour(_trips(spark, data_dir))


def peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.peak_hours(_trips(spark, data_dir))


def service_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.service_comparison(_trips(spark, data_dir))


def hail_vs_dispatch(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.hail_vs_dispatch(warehouse(spark, data_dir).trips(("green",)))


def fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.fare_quantiles(_trips(spark, data_dir))


def distinct_routes_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.distinct_routes_estimate(_trips(spark, data_dir))


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every total and subtotal that the dashboard's filters can ask for, stored as one small table."""
    wh = warehouse(spark, data_dir)
    path = wh.path(f"dashboard-{uuid.uuid4().hex}")
    R.dashboard_cube(wh.trips(), wh.zone_best_match()).coalesce(1).write.parquet(path)
    return spark.read.parquet(path)


def meter_tariff_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tariff that meters charged each month on standard-rate trips; trips that depart from it are stored."""
    wh = warehouse(spark, data_dir)
    trips = wh.trips().where("RatecodeID = 1")
    fits = tariffs.fit_tariffs(trips)
    path = wh.path(f"unusual_fares-{uuid.uuid4().hex}")
    tariffs.unusual_fares(trips, fits).write.parquet(path)
    return tariffs.with_unusual_counts(fits, spark.read.parquet(path))


def file_value_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the mix of values in each code and fee column moved from one monthly file to the next."""
    wh = warehouse(spark, data_dir)
    shifts = [value_shifts.file_value_shift(wh.staged(s), value_shifts.COLUMNS + more).select(F.lit(s).alias("service"), "*")
              for s, more in (("yellow", ["Airport_fee"]), ("green", ["trip_type_id"]))]
    return shifts[0].unionByName(shifts[1])


# Reference SQL (DuckDB dialect, tables registered as views under their names).
# TRIPS_SQL is both facts in the shared trip layout; each report then states
# its own aggregation over it. The tests compare these with the jobs above.

def _yellow_money(c: str) -> str:
    return f"CAST(round({c}, 2) AS DECIMAL(10,2)) AS {c}"


_MONEY = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge",
          "total_amount", "congestion_surcharge", "cbd_congestion_fee"]

TRIPS_SQL = f"""
SELECT 'yellow' AS service, DateID, pickup_datetime, dropoff_datetime, VendorID, payment_type_id,
       RatecodeID, CAST(NULL AS INTEGER) AS trip_type_id, PULocationID, DOLocationID,
       passenger_count, CAST(trip_distance AS DOUBLE) AS trip_distance,
       {', '.join(_yellow_money(c) for c in _MONEY)}, {_yellow_money('Airport_fee')},
       trip_minutes, trip_hours, mph, fare_per_mile, CAST(fare_amount AS DOUBLE) AS fare
FROM ({YELLOW_FACT_SQL})
UNION ALL
SELECT 'green', DateID, pickup_datetime, dropoff_datetime, VendorID, payment_type_id,
       RatecodeID, trip_type_id, PULocationID, DOLocationID, passenger_count,
       CAST(trip_distance AS DOUBLE), {', '.join(_MONEY)}, CAST(NULL AS DECIMAL(10,2)),
       trip_minutes, trip_hours, mph, fare_per_mile, CAST(fare_amount AS DOUBLE)
FROM ({GREEN_FACT_SQL})
"""

_PAYMENT_TYPES = "(VALUES " + ", ".join(f"({k}, '{v}')" for k, v in codes.PAYMENT_TYPES) + \
    ") AS pt(payment_type_id, payment_type_desc)"
_VENDORS = "(VALUES " + ", ".join(f"({k}, '{v}')" for k, v in codes.VENDORS) + \
    ") AS vd(VendorID, vendor_name)"
_TRIP_TYPES = "(VALUES " + ", ".join(f"({k}, '{v}')" for k, v in codes.TRIP_TYPES) + \
    ") AS tt(trip_type_id, trip_type_desc)"


def _money_sum(c: str) -> str:
    return f"CAST(coalesce(sum(coalesce({c}, 0)), 0) AS DECIMAL(18,2))"


_MONTH = "CAST(date_trunc('month', pickup_datetime) AS DATE)"

MONTHLY_REVENUE_BY_PAYMENT_SQL = f"""
WITH t AS ({TRIPS_SQL}),
m AS (SELECT {_MONTH} AS month, payment_type_id, count(*) AS trips,
             {_money_sum('total_amount')} AS revenue
      FROM t WHERE service = 'yellow' GROUP BY ALL)
SELECT month, m.payment_type_id, payment_type_desc, trips, revenue
FROM m LEFT JOIN {_PAYMENT_TYPES} USING (payment_type_id)
"""

KPI_SUMMARY_SQL = f"""
SELECT count(*) AS trips, {_money_sum('total_amount')} AS revenue,
       avg(fare) AS mean_fare, avg(trip_distance) AS mean_distance,
       avg(trip_minutes) AS mean_minutes
FROM ({TRIPS_SQL})
"""

DAILY_TRIP_VOLUME_SQL = f"""
SELECT service, DateID AS day, count(*) AS trips, {_money_sum('total_amount')} AS revenue
FROM ({TRIPS_SQL}) GROUP BY ALL
"""

MONTHLY_TRIP_VOLUME_SQL = f"""
SELECT service, {_MONTH} AS month, count(*) AS trips, {_money_sum('total_amount')} AS revenue,
       avg(fare) AS mean_fare
FROM ({TRIPS_SQL}) GROUP BY ALL
"""

YOY_CHANGE_SQL = f"""
WITH m AS (SELECT service, {_MONTH} AS month, count(*) AS trips,
                  {_money_sum('total_amount')} AS revenue FROM ({TRIPS_SQL}) GROUP BY ALL)
SELECT c.service, c.month, c.trips, c.revenue, p.trips AS prior_trips, p.revenue AS prior_revenue,
       CASE WHEN p.trips <> 0 THEN 100.0 * (c.trips - p.trips) / p.trips END AS trips_change_pct,
       CASE WHEN p.revenue <> 0
            THEN 100.0 * CAST(c.revenue - p.revenue AS DOUBLE) / CAST(p.revenue AS DOUBLE)
       END AS revenue_change_pct
FROM m c LEFT JOIN m p
  ON p.service = c.service AND p.month = CAST(c.month - INTERVAL 12 MONTH AS DATE)
"""

SEASONALITY_SQL = f"""
WITH m AS (SELECT service, year(pickup_datetime) AS year, month(pickup_datetime) AS month,
                  count(*) AS trips, {_money_sum('total_amount')} AS revenue
           FROM ({TRIPS_SQL}) GROUP BY ALL)
SELECT service, year, month, trips,
       trips / sum(trips) OVER (PARTITION BY service, year) AS trip_share,
       CASE WHEN sum(revenue) OVER (PARTITION BY service, year) <> 0
            THEN CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER (PARTITION BY service, year) AS DOUBLE)
       END AS revenue_share
FROM m
"""

_ZONES = "(SELECT location_id, zone FROM taxi_zones)"

TOP_ZONES_SQL = f"""
WITH t AS ({TRIPS_SQL}),
g AS (SELECT 'pickup' AS role, PULocationID AS location_id, count(*) AS trips,
             {_money_sum('total_amount')} AS revenue
      FROM t WHERE PULocationID IS NOT NULL GROUP BY ALL
      UNION ALL
      SELECT 'dropoff', DOLocationID, count(*), {_money_sum('total_amount')}
      FROM t WHERE DOLocationID IS NOT NULL GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY role ORDER BY trips DESC, location_id) AS INTEGER) AS rank
      FROM g)
SELECT role, rank, r.location_id, z.zone, trips, revenue
FROM r LEFT JOIN {_ZONES} z USING (location_id) WHERE rank <= 10
"""

ZONE_CONCENTRATION_SQL = f"""
WITH t AS ({TRIPS_SQL}),
z AS (SELECT PULocationID AS zone_id, count(*) AS trips, {_money_sum('total_amount')} AS revenue
      FROM t GROUP BY ALL),
r AS (SELECT *, CASE WHEN zone_id IS NOT NULL THEN row_number() OVER (
                    ORDER BY zone_id IS NULL, trips DESC, zone_id) END AS rk FROM z)
SELECT count(zone_id) AS zones,
       sum(CASE WHEN rk <= 10 THEN trips END) / sum(trips) AS top_trip_share,
       CAST(sum(CASE WHEN rk <= 10 THEN revenue END) AS DOUBLE) / CAST(sum(revenue) AS DOUBLE)
           AS top_revenue_share,
       CAST(max(CASE WHEN rk = 1 THEN zone_id END) AS INTEGER) AS hot_zone,
       max(CASE WHEN rk = 1 THEN trips END) / sum(trips) AS hot_share
FROM r
"""

POPULAR_ROUTES_SQL = f"""
WITH g AS (SELECT PULocationID, DOLocationID, count(*) AS trips, avg(trip_minutes) AS mean_minutes
           FROM ({TRIPS_SQL}) WHERE PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
           GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY trips DESC, PULocationID, DOLocationID) AS INTEGER) AS rank
      FROM g)
SELECT rank, PULocationID, DOLocationID, p.zone AS pickup_zone, d.zone AS dropoff_zone, trips,
       mean_minutes
FROM r LEFT JOIN {_ZONES} p ON p.location_id = r.PULocationID
       LEFT JOIN {_ZONES} d ON d.location_id = r.DOLocationID
WHERE rank <= 20
"""

TOP_TOLL_ZONES_SQL = f"""
WITH g AS (SELECT PULocationID AS location_id, {_money_sum('tolls_amount')} AS tolls_total,
                  count(*) FILTER (WHERE tolls_amount > 0) AS toll_trips
           FROM ({TRIPS_SQL}) WHERE PULocationID IS NOT NULL GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY tolls_total DESC, location_id) AS INTEGER) AS rank FROM g)
SELECT rank, r.location_id, z.zone, tolls_total, toll_trips
FROM r LEFT JOIN {_ZONES} z USING (location_id) WHERE rank <= 10
"""

FARE_COMPONENTS_SQL = f"""
WITH s AS (SELECT service, {', '.join(f"{_money_sum(c)} AS {c}" for c in R.FARE_COMPONENTS)}
           FROM ({TRIPS_SQL}) GROUP BY service),
l AS (UNPIVOT s ON {', '.join(R.FARE_COMPONENTS)} INTO NAME component VALUE amount)
SELECT service, component, amount,
       CAST(amount AS DOUBLE) / CAST(sum(amount) OVER (PARTITION BY service) AS DOUBLE) AS share
FROM l WHERE NOT (service <> 'yellow' AND component = 'Airport_fee')
"""

FARE_BY_DISTANCE_SQL = f"""
SELECT CAST(floor(trip_distance / 1.0) * 1.0 AS DOUBLE) AS band_start, count(*) AS trips,
       avg(fare) AS mean_fare,
       CASE WHEN sum(trip_distance) <> 0
            THEN CAST(sum(fare_amount) AS DOUBLE) / sum(trip_distance) END AS fare_per_mile,
       avg(fare_per_mile) AS mean_fare_per_mile
FROM ({TRIPS_SQL}) GROUP BY ALL
"""

FARE_DISTRIBUTION_SQL = f"""
SELECT service, CAST(5 * floor(CAST(fare_amount AS DOUBLE) / 5) AS DOUBLE) AS bucket_start,
       count(*) AS trips
FROM ({TRIPS_SQL}) GROUP BY ALL
"""

DISTANCE_DISTRIBUTION_SQL = f"""
SELECT service, CAST(1 * floor(trip_distance / 1) AS DOUBLE) AS bucket_start, count(*) AS trips
FROM ({TRIPS_SQL}) GROUP BY ALL
"""

PASSENGER_PATTERNS_SQL = f"""
SELECT service, passenger_count, count(*) AS trips, avg(fare) AS mean_fare,
       avg(trip_distance) AS mean_distance
FROM ({TRIPS_SQL}) GROUP BY ALL
"""

CONGESTION_TREND_SQL = f"""
WITH m AS (SELECT {_MONTH} AS month, count(*) AS trips,
                  {_money_sum('congestion_surcharge')} AS congestion_total,
                  {_money_sum('cbd_congestion_fee')} AS cbd_total,
                  count(*) FILTER (WHERE cbd_congestion_fee > 0) AS cbd_trips
           FROM ({TRIPS_SQL}) GROUP BY ALL)
SELECT c.month, c.trips, c.congestion_total, c.cbd_total, c.cbd_trips,
       CAST(c.congestion_total - p.congestion_total AS DECIMAL(18,2)) AS congestion_change,
       CAST(c.cbd_total - p.cbd_total AS DECIMAL(18,2)) AS cbd_change
FROM m c LEFT JOIN m p ON p.month = CAST(c.month - INTERVAL 1 MONTH AS DATE)
"""

VENDOR_PAYMENT_MATRIX_SQL = f"""
WITH g AS (SELECT service, VendorID, payment_type_id, count(*) AS trips
           FROM ({TRIPS_SQL}) GROUP BY ALL)
SELECT service, g.VendorID, g.payment_type_id, vendor_name, payment_type_desc, trips,
       trips / sum(trips) OVER (PARTITION BY service, g.VendorID) AS vendor_share
FROM g LEFT JOIN {_VENDORS} USING (VendorID) LEFT JOIN {_PAYMENT_TYPES} USING (payment_type_id)
"""

PAYMENT_MIX_SQL = f"""
WITH g AS (SELECT {_MONTH} AS month, payment_type_id, count(*) AS trips
           FROM ({TRIPS_SQL}) GROUP BY ALL)
SELECT month, g.payment_type_id, payment_type_desc, trips,
       trips / sum(trips) OVER (PARTITION BY month) AS share
FROM g LEFT JOIN {_PAYMENT_TYPES} USING (payment_type_id)
"""

TIP_PATTERNS_SQL = f"""
WITH g AS (SELECT service, payment_type_id, count(*) AS trips,
                  {_money_sum('tip_amount')} AS tip_total, {_money_sum('fare_amount')} AS fare_total,
                  count(*) FILTER (WHERE tip_amount > 0) AS tipped_trips
           FROM ({TRIPS_SQL}) GROUP BY ALL)
SELECT service, payment_type_id, trips, tip_total, fare_total,
       CASE WHEN fare_total <> 0 THEN CAST(tip_total AS DOUBLE) / CAST(fare_total AS DOUBLE) END AS tip_rate,
       tipped_trips
FROM g
"""

EFFICIENCY_BY_HOUR_SQL = f"""
SELECT service, hour(pickup_datetime) AS hour, count(*) AS trips, avg(trip_minutes) AS mean_minutes,
       avg(mph) AS mean_mph, avg(fare_per_mile) AS mean_fare_per_mile
FROM ({TRIPS_SQL}) GROUP BY ALL
"""

PEAK_HOURS_SQL = f"""
WITH g AS (SELECT isodow(pickup_datetime) AS weekday, hour(pickup_datetime) AS hour, count(*) AS trips
           FROM ({TRIPS_SQL}) GROUP BY ALL)
SELECT weekday, hour, trips, trips / sum(trips) OVER () AS share FROM g
"""

AIRPORT_PATTERNS_SQL = f"""
WITH t AS ({TRIPS_SQL}),
a AS (SELECT location_id FROM taxi_zones WHERE service_zone = 'Airports'),
d AS (SELECT service, PULocationID AS location_id, 'from' AS direction, fare, Airport_fee,
             tolls_amount FROM t WHERE PULocationID IN (SELECT location_id FROM a)
      UNION ALL
      SELECT service, DOLocationID, 'to', fare, Airport_fee, tolls_amount
      FROM t WHERE DOLocationID IN (SELECT location_id FROM a))
SELECT service, location_id, direction, count(*) AS trips, avg(fare) AS mean_fare,
       CASE WHEN service = 'green' THEN NULL ELSE {_money_sum('Airport_fee')} END AS airport_fee_total,
       {_money_sum('tolls_amount')} AS tolls_total
FROM d GROUP BY service, location_id, direction
"""

SERVICE_COMPARISON_SQL = f"""
WITH g AS (SELECT service, count(*) AS trips, {_money_sum('total_amount')} AS revenue,
                  avg(fare) AS mean_fare, avg(trip_distance) AS mean_distance,
                  avg(trip_minutes) AS mean_minutes
           FROM ({TRIPS_SQL}) GROUP BY ALL)
SELECT service, trips, revenue,
       CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER () AS DOUBLE) AS revenue_share,
       mean_fare, mean_distance, mean_minutes
FROM g
"""

HAIL_VS_DISPATCH_SQL = f"""
WITH g AS (SELECT trip_type_id, count(*) AS trips, {_money_sum('total_amount')} AS revenue,
                  avg(fare) AS mean_fare
           FROM ({TRIPS_SQL}) WHERE service = 'green' GROUP BY ALL)
SELECT g.trip_type_id, trip_type_desc, trips, trips / sum(trips) OVER () AS share, revenue, mean_fare
FROM g LEFT JOIN {_TRIP_TYPES} USING (trip_type_id)
"""

ZONE_COMPLIANCE_SQL = f"""
WITH g AS (SELECT PULocationID AS location_id, count(*) AS green_pickups,
                  count(*) FILTER (WHERE trip_type_id = 1) AS street_hails
           FROM ({TRIPS_SQL}) WHERE service = 'green' GROUP BY ALL)
SELECT z.location_id, z.zone, z.service_zone, green_pickups, street_hails,
       street_hails / green_pickups AS street_hail_share
FROM g JOIN taxi_zones z USING (location_id)
WHERE z.service_zone IN ('Yellow Zone', 'Airports')
"""

EFFICIENCY_BY_PICKUP_ZONE_SQL = f"""
WITH g AS (SELECT service, PULocationID, count(*) AS trips, avg(trip_minutes) AS mean_minutes,
                  avg(mph) AS mean_mph, avg(fare_per_mile) AS mean_fare_per_mile
           FROM ({TRIPS_SQL}) WHERE PULocationID IS NOT NULL GROUP BY ALL)
SELECT service, PULocationID, z.zone, trips, mean_minutes, mean_mph, mean_fare_per_mile
FROM g LEFT JOIN {_ZONES} z ON z.location_id = g.PULocationID
"""

FARE_COMPLIANCE_SQL = f"""
WITH t AS ({TRIPS_SQL}),
f AS (UNPIVOT (SELECT service, DateID, mta_tax, improvement_surcharge, congestion_surcharge,
                      cbd_congestion_fee, Airport_fee AS airport_fee FROM t)
      ON mta_tax, improvement_surcharge, congestion_surcharge, cbd_congestion_fee, airport_fee
      INTO NAME fee VALUE value),
c AS (SELECT service, fee, DateID, abs(value) AS value FROM f WHERE value IS NOT NULL AND value <> 0),
j AS (SELECT c.service, c.fee, c.DateID, bool_or(coalesce(CAST(s.amount AS DECIMAL(10,2)) = c.value, false)) AS ok,
             c.rowid AS rid
      FROM (SELECT *, row_number() OVER () AS rowid FROM c) c
      LEFT JOIN fee_schedule s ON s.service = c.service AND s.fee = c.fee
           AND c.DateID >= s.effective_from AND (s.effective_to IS NULL OR c.DateID <= s.effective_to)
      GROUP BY c.service, c.fee, c.DateID, c.rowid)
SELECT service, fee, CAST(date_trunc('month', DateID) AS DATE) AS month, count(*) AS charged,
       count(*) FILTER (WHERE NOT ok) AS mismatched
FROM j GROUP BY ALL
"""

VOLUME_ANOMALIES_SQL = f"""
WITH d AS (SELECT service, DateID AS day, count(*) AS trips FROM ({TRIPS_SQL}) GROUP BY ALL),
s AS (SELECT service, min(day) AS first, max(day) AS last FROM d GROUP BY ALL),
a AS (SELECT service, CAST(unnest(generate_series(first, last, INTERVAL 1 DAY)) AS DATE) AS day FROM s),
f AS (SELECT a.service, a.day, coalesce(d.trips, 0) AS trips FROM a LEFT JOIN d USING (service, day)),
w AS (SELECT *, count(trips) OVER x AS n, avg(trips) OVER x AS trailing_mean,
             stddev_samp(trips) OVER x AS trailing_stddev
      FROM f WINDOW x AS (PARTITION BY service ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)),
z AS (SELECT *, CASE WHEN trailing_stddev <> 0 THEN (trips - trailing_mean) / trailing_stddev END AS z
      FROM w WHERE n = 28)
SELECT service, day, trips, trailing_mean, trailing_stddev, z FROM z WHERE abs(z) > 3
"""
