"""Reports over a few trips whose results were worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hackney.operators import reports
from hackney.plans.warehouse import trip_rows


@pytest.fixture(scope="module")
def trips(spark):
    """Yellow trips whose fares have half a cent too many to be rounded before averaging."""
    rows = [(1, "2024-01-05 08:00:00", 10.005, 12.0, 2.0, 10.0, 1), (2, "2024-01-06 08:00:00", 10.005, 12.0, 4.0, 20.0, 1),
            (3, "2024-02-06 09:00:00", 20.0, 30.0, 3.0, 30.0, 2)]
    df = spark.createDataFrame(rows, "yellow_id string, pickup string, fare_amount double, total_amount double, "
                                     "trip_distance double, trip_minutes double, passenger_count int")
    zero = {c: F.lit(0.0) for c in ("extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge",
                                    "congestion_surcharge", "cbd_congestion_fee", "Airport_fee", "trip_hours", "mph")}
    one = {c: F.lit(1) for c in ("VendorID", "payment_type_id", "RatecodeID", "PULocationID", "DOLocationID")}
    times = {"pickup_datetime": F.col("pickup").cast("timestamp_ntz"), "dropoff_datetime": F.col("pickup").cast("timestamp_ntz"),
             "DateID": F.to_date("pickup"), "store_and_fwd_flag": F.lit("N"), "fare_per_mile": F.col("fare_amount") / F.col("trip_distance")}
    return trip_rows(df.withColumns({**zero, **one, **times}), "yellow")


def test_means_use_fares_as_charged_and_sums_use_cents(trips):
    kpi = reports.kpi_summary(trips).first()
    assert (kpi.trips, float(kpi.revenue), kpi.mean_distance, kpi.mean_minutes) == (3, 54.0, 3.0, 20.0)
    assert kpi.mean_fare == pytest.approx(40.01 / 3, abs=1e-12)
    months = {r.month: (r.trips, float(r.revenue), r.mean_fare) for r in reports.monthly_trip_volume(trips).collect()}
    assert months == {dt.date(2024, 1, 1): (2, 24.0, pytest.approx(10.005, abs=1e-12)), dt.date(2024, 2, 1): (1, 30.0, 20.0)}
    passengers = {r.passenger_count: (r.trips, r.mean_fare, r.mean_distance) for r in reports.passenger_patterns(trips).collect()}
    assert passengers == {1: (2, pytest.approx(10.005, abs=1e-12), 3.0), 2: (1, 20.0, 3.0)}
