"""The tariff behind the fares: base charge, price per mile and price per minute by month.

The three constants are an ordinary least-squares fit over all of a month's trips. Spark
adds up means and covariances, from which the fit follows directly; no trip leaves its
task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hackney.functions.columns import month_start

KEYS = ["service", "month"]
LEAST_TRIPS = 30
MISFIT = "fare - base - per_mile * trip_distance - per_minute * trip_minutes"


def _monthly(trips: DataFrame) -> DataFrame:
    return trips.select("*", month_start("pickup_datetime").alias("month"))


def fit_tariffs(trips: DataFrame) -> DataFrame:
    """Columns: service, month, trips, base, per_mile, per_minute and spread, the typical misfit.

    All but the count are NULL in months with fewer than 30 trips, or whose distances and
    minutes do not settle all three constants.
    """
    x, t, y = F.col("trip_distance"), F.col("trip_minutes"), F.col("fare")
    sums = _monthly(trips).groupBy(*KEYS).agg(
        F.count("*").alias("trips"), *(F.avg(c).alias(f"m{n}") for n, c in (("x", x), ("t", t), ("y", y))),
        *(F.covar_pop(a, b).alias(n) for n, a, b in (("xx", x, x), ("tt", t, t), ("xt", x, t), ("xy", x, y), ("ty", t, y))))
    apart = F.expr("xx * tt - xt * xt")
    settled = (F.col("trips") >= LEAST_TRIPS) & (apart > F.expr("1e-12 * xx * tt")) & F.expr("xx * tt > 0")
    fits = sums.withColumns({"per_mile": F.when(settled, F.expr("xy * tt - ty * xt") / apart),
                             "per_minute": F.when(settled, F.expr("ty * xx - xy * xt") / apart)})
    fits = fits.withColumn("base", F.expr("my - per_mile * mx - per_minute * mt")).select(
        *KEYS, "trips", "base", "per_mile", "per_minute").checkpoint()
    misfits = _monthly(trips).join(F.broadcast(fits.where("base is not null")), KEYS)
    spreads = misfits.groupBy(*KEYS).agg(F.sqrt(F.sum(F.pow(F.expr(MISFIT), 2)) / (F.first("trips") - 3)).alias("spread"))
    return fits.join(spreads, KEYS, "left").checkpoint()


def unusual_fares(trips: DataFrame, fits: DataFrame, times: float = 3) -> DataFrame:
    """Trips whose fare misses their month's tariff by more than ``times`` the spread, with the misfit."""
    return (_monthly(trips).join(F.broadcast(fits.drop("trips")), KEYS).withColumn("misfit", F.expr(MISFIT))
            .where(F.abs("misfit") > times * F.col("spread")).select(*KEYS, "trip_id", "fare", "misfit"))


def with_unusual_counts(fits: DataFrame, unusual: DataFrame) -> DataFrame:
    """The tariffs with the number of unusual trips in each month that has one."""
    counts = unusual.groupBy(*KEYS).agg(F.count("*").alias("n"))
    return fits.join(counts, KEYS, "left").select(
        *KEYS, "trips", "base", "per_mile", "per_minute", "spread",
        F.when(F.col("base").isNotNull(), F.coalesce("n", F.lit(0))).alias("unusual"))
