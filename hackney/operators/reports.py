"""Reports over cleansed trips.

Each report takes ``trips`` in the shared layout of both facts (``service``
column, money as two-decimal values) and returns a small DataFrame. Reports
aggregate first, with map-side partial aggregation, and only then join to
dimensions, so joins see one row per group rather than one per trip and a
hot zone costs nothing extra. Top-k lists use ``orderBy().limit()``, which
keeps k rows per task before the final merge.

Revenue is the sum of ``total_amount``; a ratio is a ratio of sums unless it
says "mean"; money sums treat NULL as 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hackney.functions.columns import month_start
from hackney.operators.dimensions import borough_coordinates
from hackney.sources import codes

SUM_TYPE = "decimal(18,2)"

FARE_COMPONENTS = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
                   "improvement_surcharge", "congestion_surcharge", "cbd_congestion_fee",
                   "Airport_fee"]

# Fixed fees and the trip column that carries each.
FIXED_FEES = {"mta_tax": "mta_tax", "improvement_surcharge": "improvement_surcharge",
              "congestion_surcharge": "congestion_surcharge",
              "cbd_congestion_fee": "cbd_congestion_fee", "airport_fee": "Airport_fee"}


def money_sum(c: str) -> Column:
    return F.coalesce(F.sum(F.coalesce(F.col(c), F.lit(0))), F.lit(0)).cast(SUM_TYPE)


def mean(c: str) -> Column:
    return F.avg(F.col(c).cast("double"))


def trips_count() -> Column:
    return F.count(F.lit(1)).alias("trips")


def ratio(num: Column, den: Column) -> Column:
    """num / den as double, NULL when the denominator is 0 or NULL."""
    return F.try_divide(num.cast("double"), F.when(den != 0, den.cast("double")))


def _labels(df: DataFrame, name: str, on: str) -> DataFrame:
    rows, key, label = codes.CODE_TABLES[name]
    dim = codes.code_table(df.sparkSession, rows, key, label).withColumnRenamed(key, on)
    return df.join(dim, on, "left")


def _ranked_top(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first k rows by ``order`` with a 1-based ``rank``."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def _zone_names(df: DataFrame, zones: DataFrame, on: str, name: str) -> DataFrame:
    z = zones.select(F.col("location_id").alias(on), F.col("zone").alias(name))
    return df.join(z, on, "left")


# Volume ---------------------------------------------------------------------------------

def kpi_summary(trips: DataFrame) -> DataFrame:
    return trips.agg(trips_count(), money_sum("total_amount").alias("revenue"),
                     mean("fare").alias("mean_fare"),
                     mean("trip_distance").alias("mean_distance"),
                     mean("trip_minutes").alias("mean_minutes"))


def daily_trip_volume(trips: DataFrame) -> DataFrame:
    return (trips.groupBy("service", F.col("DateID").alias("day"))
            .agg(trips_count(), money_sum("total_amount").alias("revenue")))


def _monthly(trips: DataFrame, *extra: Column) -> DataFrame:
    return (trips.groupBy("service", month_start("pickup_datetime").alias("month"))
            .agg(trips_count(), money_sum("total_amount").alias("revenue"), *extra))


def monthly_trip_volume(trips: DataFrame) -> DataFrame:
    return _monthly(trips, mean("fare").alias("mean_fare"))


def monthly_revenue_by_payment(trips: DataFrame) -> DataFrame:
    """Monthly trips and revenue per payment type, with the payment type's name."""
    m = (trips.groupBy(month_start("pickup_datetime").alias("month"), "payment_type_id")
         .agg(trips_count(), money_sum("total_amount").alias("revenue")))
    return _labels(m, "payment_type", "payment_type_id").select(
        "month", "payment_type_id", "payment_type_desc", "trips", "revenue")


def yoy_change(trips: DataFrame) -> DataFrame:
    """Monthly trips and revenue against the same month a year earlier (not the 12th row back)."""
    m = _monthly(trips)
    prior = m.select("service", F.col("month").alias("prior_month"),
                     F.col("trips").alias("prior_trips"), F.col("revenue").alias("prior_revenue"))
    cur = m.withColumn("prior_month", F.add_months("month", -12))
    out = cur.join(prior, ["service", "prior_month"], "left")
    pct = lambda now, before: F.when(before != 0, F.lit(100.0) * (now - before).cast("double")
                                     / before.cast("double"))
    return out.select("service", "month", "trips", "revenue", "prior_trips", "prior_revenue",
                      pct(F.col("trips"), F.col("prior_trips")).alias("trips_change_pct"),
                      pct(F.col("revenue"), F.col("prior_revenue")).alias("revenue_change_pct"))


def seasonality(trips: DataFrame) -> DataFrame:
    m = (trips.groupBy("service", F.year("pickup_datetime").alias("year"),
                       F.month("pickup_datetime").alias("month"))
         .agg(trips_count(), money_sum("total_amount").alias("revenue")))
    w = Window.partitionBy("service", "year")
    return m.select("service", "year", "month", "trips",
                    ratio(F.col("trips"), F.sum("trips").over(w)).alias("trip_share"),
                    ratio(F.col("revenue"), F.sum("revenue").over(w)).alias("revenue_share"))


def daily_counts_filled(trips: DataFrame) -> DataFrame:
    """Trips per (service, day) for every day between a service's first and last day."""
    daily = trips.groupBy("service", F.col("DateID").alias("day")).agg(trips_count())
    span = daily.groupBy("service").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    days = span.select("service", F.explode(F.sequence("first", "last")).alias("day"))
    return (days.join(daily, ["service", "day"], "left")
            .select("service", "day", F.coalesce("trips", F.lit(0)).cast("long").alias("trips")))


def volume_anomalies(trips: DataFrame, window_days: int = 28, threshold: float = 3.0) -> DataFrame:
    """Days whose count is more than ``threshold`` standard deviations from the trailing mean."""
    filled = daily_counts_filled(trips)
    w = Window.partitionBy("service").orderBy("day").rowsBetween(-window_days, -1)
    stats = filled.select(
        "service", "day", "trips",
        F.count("trips").over(w).alias("_n"),
        F.avg(F.col("trips").cast("double")).over(w).alias("trailing_mean"),
        F.stddev_samp(F.col("trips").cast("double")).over(w).alias("trailing_stddev"))
    stats = stats.where(F.col("_n") == window_days)
    z = F.when(F.col("trailing_stddev") != 0,
               (F.col("trips") - F.col("trailing_mean")) / F.col("trailing_stddev"))
    return (stats.withColumn("z", z).where(F.abs("z") > threshold)
            .select("service", "day", "trips", "trailing_mean", "trailing_stddev", "z"))


def daily_volume_forecast(trips: DataFrame, horizon_days: int = 28, history_weeks: int = 8) -> DataFrame:
    """Forecast daily trips per service for the days after the last loaded day.

    Seasonal-naive by weekday: each future day gets the mean count of the same
    weekday over the last ``history_weeks`` weeks, scaled by the ratio of the
    last four weeks to the whole history window to follow the level.
    """
    filled = daily_counts_filled(trips)
    last = filled.groupBy("service").agg(F.max("day").alias("last_day"))
    hist = (filled.join(last, "service")
            .where(F.col("day") > F.date_sub("last_day", 7 * history_weeks))
            .withColumn("weekday", F.weekday("day"))
            .withColumn("recent", F.col("day") > F.date_sub("last_day", 28)))
    by_weekday = hist.groupBy("service", "weekday").agg(
        F.avg(F.col("trips").cast("double")).alias("weekday_mean"),
        F.count(F.lit(1)).alias("basis_days"))
    level = hist.groupBy("service").agg(
        ratio(F.avg(F.when(F.col("recent"), F.col("trips"))),
              F.avg(F.col("trips"))).alias("level"))
    future = last.select("service", F.explode(F.sequence(
        F.date_add("last_day", 1), F.date_add("last_day", horizon_days))).alias("day"))
    out = (future.withColumn("weekday", F.weekday("day"))
           .join(by_weekday, ["service", "weekday"], "left").join(level, "service", "left"))
    forecast = F.col("weekday_mean") * F.coalesce(F.col("level"), F.lit(1.0))
    return out.select("service", "day", forecast.alias("forecast_trips"),
                      F.col("weekday_mean"), F.col("basis_days").cast("int"))


# Zones and routes --------------------------------------------------------------------

def top_zones(trips: DataFrame, zones: DataFrame, k: int = 10) -> DataFrame:
    out = None
    for role, col in (("pickup", "PULocationID"), ("dropoff", "DOLocationID")):
        g = (trips.where(F.col(col).isNotNull())
             .groupBy(F.col(col).alias("location_id"))
             .agg(trips_count(), money_sum("total_amount").alias("revenue")))
        top = _ranked_top(g, [F.desc("trips"), F.asc("location_id")], k)
        top = _zone_names(top, zones, "location_id", "zone").withColumn("role", F.lit(role))
        out = top if out is None else out.unionByName(top)
    return out.select("role", "rank", "location_id", "zone", "trips", "revenue")


def zone_concentration(trips: DataFrame, k: int = 10) -> DataFrame:
    """Share of trips and revenue in the k busiest pickup zones.

    Trips are first reduced to one row per pickup zone; the ranking window
    then runs over that zone-sized table only.
    """
    per_zone = (trips.groupBy(F.col("PULocationID").alias("zone_id"))
                .agg(trips_count(), money_sum("total_amount").alias("revenue")))
    ranked = per_zone.withColumn("_rank", F.when(
        F.col("zone_id").isNotNull(),
        F.row_number().over(Window.orderBy(F.col("zone_id").isNull(), F.desc("trips"),
                                           F.asc("zone_id")))))
    top = F.col("_rank") <= k
    return ranked.agg(
        F.count("zone_id").alias("zones"),
        ratio(F.sum(F.when(top, F.col("trips"))), F.sum("trips")).alias("top_trip_share"),
        ratio(F.sum(F.when(top, F.col("revenue"))), F.sum("revenue")).alias("top_revenue_share"),
        F.max(F.when(F.col("_rank") == 1, F.col("zone_id"))).cast("int").alias("hot_zone"),
        ratio(F.max(F.when(F.col("_rank") == 1, F.col("trips"))), F.sum("trips")).alias("hot_share"))


def popular_routes(trips: DataFrame, zones: DataFrame, k: int = 20) -> DataFrame:
    g = (trips.where(F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull())
         .groupBy("PULocationID", "DOLocationID")
         .agg(trips_count(), mean("trip_minutes").alias("mean_minutes")))
    top = _ranked_top(g, [F.desc("trips"), F.asc("PULocationID"), F.asc("DOLocationID")], k)
    top = _zone_names(top, zones, "PULocationID", "pickup_zone")
    top = _zone_names(top, zones, "DOLocationID", "dropoff_zone")
    return top.select("rank", "PULocationID", "DOLocationID", "pickup_zone", "dropoff_zone",
                      "trips", "mean_minutes")


def top_toll_zones(trips: DataFrame, zones: DataFrame, k: int = 10) -> DataFrame:
    g = (trips.where(F.col("PULocationID").isNotNull())
         .groupBy(F.col("PULocationID").alias("location_id"))
         .agg(money_sum("tolls_amount").alias("tolls_total"),
              F.count(F.when(F.col("tolls_amount") > 0, 1)).alias("toll_trips")))
    top = _ranked_top(g, [F.desc("tolls_total"), F.asc("location_id")], k)
    return _zone_names(top, zones, "location_id", "zone").select(
        "rank", "location_id", "zone", "tolls_total", "toll_trips")


def _with_borough(df: DataFrame, best_match: DataFrame, on: str, name: str) -> DataFrame:
    b = best_match.select(F.col("location_id").alias(on), F.col("borough_id").alias(name))
    return df.join(b, on, "left")


def borough_activity(trips: DataFrame, best_match: DataFrame, boroughs: DataFrame) -> DataFrame:
    per_zone = trips.groupBy("PULocationID").agg(
        trips_count(), F.sum(F.coalesce("total_amount", F.lit(0))).alias("_rev"))
    per_borough = (_with_borough(per_zone, best_match, "PULocationID", "borough_id")
                   .groupBy("borough_id")
                   .agg(F.sum("trips").alias("trips"),
                        F.coalesce(F.sum("_rev"), F.lit(0)).cast(SUM_TYPE).alias("revenue")))
    return (borough_coordinates(per_borough, boroughs.select("borough_id", "borough", "lat", "lon"))
            .select("borough_id", "borough", "lat", "lon", "trips", "revenue"))


def borough_flows(trips: DataFrame, best_match: DataFrame) -> DataFrame:
    per_pair = trips.groupBy("PULocationID", "DOLocationID").agg(
        trips_count(), F.sum(F.coalesce("total_amount", F.lit(0))).alias("_rev"),
        F.sum(F.col("trip_minutes").cast("double")).alias("_minutes"),
        F.count("trip_minutes").alias("_n_minutes"))
    flagged = _with_borough(per_pair, best_match, "PULocationID", "pickup_borough_id")
    flagged = _with_borough(flagged, best_match, "DOLocationID", "dropoff_borough_id")
    return (flagged.groupBy("pickup_borough_id", "dropoff_borough_id")
            .agg(F.sum("trips").alias("trips"),
                 F.coalesce(F.sum("_rev"), F.lit(0)).cast(SUM_TYPE).alias("revenue"),
                 (F.sum("_minutes") / F.sum("_n_minutes")).alias("mean_minutes")))


def airport_patterns(trips: DataFrame, zones: DataFrame) -> DataFrame:
    airports = zones.where(F.col("service_zone") == "Airports").select("location_id")
    out = None
    for direction, col in (("from", "PULocationID"), ("to", "DOLocationID")):
        g = (trips.join(airports.withColumnRenamed("location_id", col), col, "left_semi")
             .groupBy("service", F.col(col).alias("location_id"))
             .agg(trips_count(), mean("fare").alias("mean_fare"),
                  F.when(F.col("service") == "green", F.lit(None))
                  .otherwise(money_sum("Airport_fee")).cast(SUM_TYPE).alias("airport_fee_total"),
                  money_sum("tolls_amount").alias("tolls_total"))
             .withColumn("direction", F.lit(direction)))
        out = g if out is None else out.unionByName(g)
    return out.select("service", "location_id", "direction", "trips", "mean_fare",
                      "airport_fee_total", "tolls_total")


def zone_compliance(trips: DataFrame, zones: DataFrame) -> DataFrame:
    restricted = zones.where(F.col("service_zone").isin("Yellow Zone", "Airports")).select(
        "location_id", "zone", "service_zone")
    g = (trips.where(F.col("service") == "green")
         .groupBy(F.col("PULocationID").alias("location_id"))
         .agg(F.count(F.lit(1)).alias("green_pickups"),
              F.count(F.when(F.col("trip_type_id") == 1, 1)).alias("street_hails")))
    return (g.join(restricted, "location_id")
            .select("location_id", "zone", "service_zone", "green_pickups", "street_hails",
                    ratio(F.col("street_hails"), F.col("green_pickups")).alias("street_hail_share")))


def efficiency_by_pickup_zone(trips: DataFrame, zones: DataFrame) -> DataFrame:
    g = (trips.where(F.col("PULocationID").isNotNull())
         .groupBy("service", "PULocationID")
         .agg(trips_count(), mean("trip_minutes").alias("mean_minutes"),
              mean("mph").alias("mean_mph"), mean("fare_per_mile").alias("mean_fare_per_mile")))
    return _zone_names(g, zones, "PULocationID", "zone").select(
        "service", "PULocationID", "zone", "trips", "mean_minutes", "mean_mph", "mean_fare_per_mile")


# Money --------------------------------------------------------------------------------

def fare_components(trips: DataFrame) -> DataFrame:
    sums = trips.groupBy("service").agg(*[money_sum(c).alias(c) for c in FARE_COMPONENTS])
    stack = ", ".join(f"'{c}', `{c}`" for c in FARE_COMPONENTS)
    long = sums.selectExpr("service", f"stack({len(FARE_COMPONENTS)}, {stack}) as (component, amount)")
    long = long.where(~((F.col("service") != "yellow") & (F.col("component") == "Airport_fee")))
    w = Window.partitionBy("service")
    return long.select("service", "component", "amount",
                       ratio(F.col("amount"), F.sum("amount").over(w)).alias("share"))


def fare_by_distance(trips: DataFrame, width: float = 1.0) -> DataFrame:
    band = F.floor(F.col("trip_distance") / F.lit(float(width)))
    g = trips.groupBy(band.alias("_band")).agg(
        trips_count(), mean("fare").alias("mean_fare"),
        F.sum(F.col("fare_amount")).alias("_fare"), F.sum("trip_distance").alias("_dist"),
        mean("fare_per_mile").alias("mean_fare_per_mile"))
    return g.select((F.col("_band") * F.lit(float(width))).cast("double").alias("band_start"),
                    "trips", "mean_fare", ratio(F.col("_fare"), F.col("_dist")).alias("fare_per_mile"),
                    "mean_fare_per_mile")


def _histogram(trips: DataFrame, col: str, width: float) -> DataFrame:
    bucket = (F.lit(float(width)) * F.floor(F.col(col).cast("double") / F.lit(float(width))))
    return trips.groupBy("service", bucket.cast("double").alias("bucket_start")).agg(trips_count())


def fare_distribution(trips: DataFrame, width: float = 5.0) -> DataFrame:
    return _histogram(trips, "fare_amount", width)


def distance_distribution(trips: DataFrame, width: float = 1.0) -> DataFrame:
    return _histogram(trips, "trip_distance", width)


def passenger_patterns(trips: DataFrame) -> DataFrame:
    return trips.groupBy("service", "passenger_count").agg(
        trips_count(), mean("fare").alias("mean_fare"),
        mean("trip_distance").alias("mean_distance"))


def congestion_trend(trips: DataFrame) -> DataFrame:
    m = (trips.groupBy(month_start("pickup_datetime").alias("month"))
         .agg(trips_count(), money_sum("congestion_surcharge").alias("congestion_total"),
              money_sum("cbd_congestion_fee").alias("cbd_total"),
              F.count(F.when(F.col("cbd_congestion_fee") > 0, 1)).alias("cbd_trips")))
    prev = m.select(F.col("month").alias("_prev_month"),
                    F.col("congestion_total").alias("_prev_congestion"),
                    F.col("cbd_total").alias("_prev_cbd"))
    out = m.withColumn("_prev_month", F.add_months("month", -1)).join(prev, "_prev_month", "left")
    return out.select("month", "trips", "congestion_total", "cbd_total", "cbd_trips",
                      (F.col("congestion_total") - F.col("_prev_congestion")).cast(SUM_TYPE)
                      .alias("congestion_change"),
                      (F.col("cbd_total") - F.col("_prev_cbd")).cast(SUM_TYPE).alias("cbd_change"))


def vendor_payment_matrix(trips: DataFrame) -> DataFrame:
    g = trips.groupBy("service", "VendorID", "payment_type_id").agg(trips_count())
    g = _labels(_labels(g, "vendor", "VendorID"), "payment_type", "payment_type_id")
    w = Window.partitionBy("service", "VendorID")
    return g.select("service", "VendorID", "payment_type_id", "vendor_name", "payment_type_desc",
                    "trips", ratio(F.col("trips"), F.sum("trips").over(w)).alias("vendor_share"))


def payment_mix(trips: DataFrame) -> DataFrame:
    g = trips.groupBy(month_start("pickup_datetime").alias("month"), "payment_type_id").agg(trips_count())
    g = _labels(g, "payment_type", "payment_type_id")
    w = Window.partitionBy("month")
    return g.select("month", "payment_type_id", "payment_type_desc", "trips",
                    ratio(F.col("trips"), F.sum("trips").over(w)).alias("share"))


def tip_patterns(trips: DataFrame) -> DataFrame:
    g = trips.groupBy("service", "payment_type_id").agg(
        trips_count(), money_sum("tip_amount").alias("tip_total"),
        money_sum("fare_amount").alias("fare_total"),
        F.count(F.when(F.col("tip_amount") > 0, 1)).alias("tipped_trips"))
    return g.select("service", "payment_type_id", "trips", "tip_total", "fare_total",
                    ratio(F.col("tip_total"), F.col("fare_total")).alias("tip_rate"), "tipped_trips")


def fare_compliance(trips: DataFrame, schedule: DataFrame) -> DataFrame:
    """Charged fixed fees against the fee schedule in force on the pickup date.

    Trips are first reduced to (service, fee, day, charged value) counts,
    which are bounded by calendar days and distinct fee values rather than by
    trips; only those rows meet the schedule's validity ranges.
    """
    stack = ", ".join(f"'{fee}', cast(`{col}` as decimal(10,2))" for fee, col in FIXED_FEES.items())
    fees = (trips.selectExpr("service", "DateID", f"stack({len(FIXED_FEES)}, {stack}) as (fee, value)")
            .where(F.col("value").isNotNull() & (F.col("value") != 0)))
    daily = fees.groupBy("service", "fee", "DateID", F.abs("value").alias("value")).agg(
        F.count(F.lit(1)).alias("_n"))
    sched = schedule.select("service", "fee", "effective_from", "effective_to",
                            F.col("amount").cast("decimal(10,2)").alias("amount"))
    cond = [daily.service == sched.service, daily.fee == sched.fee,
            daily.DateID >= sched.effective_from,
            sched.effective_to.isNull() | (daily.DateID <= sched.effective_to)]
    matched = (daily.join(sched, cond, "left")
               .groupBy(daily.service, daily.fee, daily.DateID, daily.value, daily._n)
               .agg(F.max(F.coalesce(F.col("amount") == F.col("value"), F.lit(False))).alias("_ok")))
    return (matched.groupBy("service", "fee", F.trunc("DateID", "month").alias("month"))
            .agg(F.sum("_n").alias("charged"),
                 F.coalesce(F.sum(F.when(~F.col("_ok"), F.col("_n"))), F.lit(0)).alias("mismatched")))


# Operations -------------------------------------------------------------------------

def efficiency_by_hour(trips: DataFrame) -> DataFrame:
    return trips.groupBy("service", F.hour("pickup_datetime").alias("hour")).agg(
        trips_count(), mean("trip_minutes").alias("mean_minutes"),
        mean("mph").alias("mean_mph"), mean("fare_per_mile").alias("mean_fare_per_mile"))


def peak_hours(trips: DataFrame) -> DataFrame:
    g = trips.groupBy((F.weekday("pickup_datetime") + 1).alias("weekday"),
                      F.hour("pickup_datetime").alias("hour")).agg(trips_count())
    return g.select("weekday", "hour", "trips",
                    ratio(F.col("trips"), F.sum("trips").over(Window.partitionBy())).alias("share"))


def service_comparison(trips: DataFrame) -> DataFrame:
    g = trips.groupBy("service").agg(
        trips_count(), money_sum("total_amount").alias("revenue"),
        mean("fare").alias("mean_fare"), mean("trip_distance").alias("mean_distance"),
        mean("trip_minutes").alias("mean_minutes"))
    return g.select("service", "trips", "revenue",
                    ratio(F.col("revenue"), F.sum("revenue").over(Window.partitionBy())).alias("revenue_share"),
                    "mean_fare", "mean_distance", "mean_minutes")


def hail_vs_dispatch(trips: DataFrame) -> DataFrame:
    g = (trips.where(F.col("service") == "green").groupBy("trip_type_id")
         .agg(trips_count(), money_sum("total_amount").alias("revenue"),
              mean("fare").alias("mean_fare")))
    g = _labels(g, "trip_type", "trip_type_id")
    return g.select("trip_type_id", "trip_type_desc", "trips",
                    ratio(F.col("trips"), F.sum("trips").over(Window.partitionBy())).alias("share"),
                    "revenue", "mean_fare")


def fare_quantiles(trips: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile fares; rank error about 1/accuracy."""
    q = F.percentile_approx("fare", [0.5, 0.9, 0.99], accuracy)
    g = trips.groupBy("service", month_start("pickup_datetime").alias("month")).agg(
        trips_count(), q.alias("_q"))
    return g.select("service", "month", "trips", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def distinct_routes_estimate(trips: DataFrame, lg_k: int = 14) -> DataFrame:
    """HyperLogLog estimates of distinct routes and pickup zones per service and month.

    DataSketches HLL sketches with 2^lg_k buckets (relative standard error
    about 1.04 / sqrt(2^lg_k), 0.8% at the default). Sketches are small,
    merge across partitions without a shuffle of the values, and stay exact
    in their sparse form while a group has few distinct values.
    """
    # Both ids are ints, so (pickup << 32) + dropoff identifies a route in one long.
    route = F.when(F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull(),
                   F.shiftleft(F.col("PULocationID").cast("long"), 32)
                   + F.col("DOLocationID").cast("long").bitwiseAND(F.lit(0xFFFFFFFF)))
    return trips.groupBy("service", month_start("pickup_datetime").alias("month")).agg(
        trips_count(),
        F.hll_sketch_estimate(F.hll_sketch_agg(route, lg_k)).alias("routes"),
        F.hll_sketch_estimate(F.hll_sketch_agg("PULocationID", lg_k)).alias("pickup_zones"))


def zone_cab_balance(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Arrivals against departures per zone, weekday (Monday is 1) and hour.

    Each trip gives one departure and one arrival; both are counted before the zone
    names are joined, so trips are read and shuffled once.
    """
    def event(place: str, at: str, arrives: int) -> Column:
        return F.struct(F.col(place).alias("location_id"), (F.weekday(at) + 1).alias("weekday"),
                        F.hour(at).alias("hour"), F.lit(arrives).alias("arrives"))

    events = trips.select(F.inline(F.array(event("PULocationID", "pickup_datetime", 0),
                                           event("DOLocationID", "dropoff_datetime", 1))))
    counts = events.groupBy("location_id", "weekday", "hour").agg(
        F.count_if(F.col("arrives") == 0).alias("departures"), F.count_if(F.col("arrives") == 1).alias("arrivals"))
    return counts.join(zones.select("location_id", "zone"), "location_id", "left").select(
        "location_id", "weekday", "hour", "zone", "departures", "arrivals",
        (F.col("arrivals") - F.col("departures")).alias("balance"))


def route_travel_times(trips: DataFrame) -> DataFrame:
    """Median and 90th percentile minutes per route and hour, and the delay against the route's median.

    Percentiles are values of the group. The route's own median is joined to the hourly
    rows, of which there are at most 24 a route.
    """
    def at_least(share: float) -> Column:
        return F.expr(f"percentile_disc({share}) WITHIN GROUP (ORDER BY trip_minutes)")

    route = ["PULocationID", "DOLocationID"]
    hourly = trips.groupBy(*route, F.hour("pickup_datetime").alias("hour")).agg(
        F.count(F.lit(1)).alias("trips"), at_least(0.5).alias("median_minutes"), at_least(0.9).alias("p90_minutes"))
    usual = trips.groupBy(*(F.col(c).alias(f"usual_{c}") for c in route)).agg(at_least(0.5).alias("route_median_minutes"))
    same = [F.col(c).eqNullSafe(F.col(f"usual_{c}")) for c in route]
    return hourly.join(usual, same).select(
        *route, "hour", "trips", "median_minutes", "p90_minutes", "route_median_minutes",
        F.try_divide("median_minutes", "route_median_minutes").alias("delay_ratio"))


CUBE = {"service": "string", "month": "date", "pickup_borough_id": "int", "payment_type_id": "int"}


def dashboard_cube(trips: DataFrame, best_match: DataFrame) -> DataFrame:
    """Totals for every choice of service, month, pickup borough and payment type, down to the grand total.

    ``level`` names the dimensions that a row is about; the others are NULL in it. Trips are
    first added up by route, so that the 16 levels are made from a table whose size the
    calendar and the map bound, and distinct routes can still be counted.
    """
    per_route = trips.groupBy("service", month_start("pickup_datetime").alias("month"), "payment_type_id", "PULocationID",
                              "DOLocationID").agg(trips_count(), money_sum("total_amount").alias("revenue"),
                                                  F.sum("trip_minutes").alias("minutes"), F.count("trip_minutes").alias("timed"))
    route = F.when(F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull(), F.struct("PULocationID", "DOLocationID"))
    named = _with_borough(per_route, best_match, "PULocationID", "pickup_borough_id").withColumn("route", route)
    bits = len(CUBE) - 1
    level = F.concat_ws(",", *(F.when(F.col("inside").bitwiseAND(1 << (bits - i)) == 0, F.lit(c)) for i, c in enumerate(CUBE)))
    return (named.cube(*CUBE).agg(
        F.grouping_id().alias("inside"), F.sum("trips").alias("trips"), F.sum("revenue").cast(SUM_TYPE).alias("revenue"),
        (F.sum("minutes") / F.sum("timed")).alias("mean_minutes"), F.count_distinct("route").alias("routes"))
        .where("trips > 0").select(level.alias("level"), *CUBE, "trips", "revenue", "mean_minutes", "routes"))
