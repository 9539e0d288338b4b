"""Quality rules, defaults and derived trip measures.

Each rule is a named Column predicate. The same definitions drive the fact
filter (rows failing any rule are dropped) and the rejection funnel (each row
is labelled with the first rule it fails), so the two can never drift apart.

Rules come in two stages. The first judges the staged values as they arrive;
then defaults are filled, green money is rounded to cents and the duration,
speed and price measures are derived; the second stage judges those.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hackney.functions.columns import moment, money, ts, whole_seconds_between

EARLIEST_PICKUP = "2021-01-01 00:00:00"

# Parts of the total, in the order they are added.
YELLOW_TOTAL_PARTS = ["fare_amount", "tip_amount", "tolls_amount", "extra", "mta_tax",
                      "improvement_surcharge", "congestion_surcharge", "cbd_congestion_fee",
                      "Airport_fee"]
GREEN_TOTAL_PARTS = YELLOW_TOTAL_PARTS[:-1]

# Green money columns stored at two decimals.
GREEN_MONEY = ["trip_distance", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
               "improvement_surcharge", "total_amount", "congestion_surcharge", "cbd_congestion_fee"]

# Columns whose values identify a trip, in hashing order.
KEY_COLUMNS = ["VendorID", "payment_type_id", "pickup_datetime", "dropoff_datetime",
               "passenger_count", "tip_amount", "PULocationID", "DOLocationID", "fare_per_mile"]

FACT_BODY = ["VendorID", "RatecodeID", "PULocationID", "DOLocationID", "passenger_count",
             "trip_distance", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
             "improvement_surcharge", "total_amount", "congestion_surcharge", "cbd_congestion_fee",
             "payment_type_id", "store_and_fwd_flag", "pickup_datetime", "dropoff_datetime"]
FEATURES = ["trip_minutes", "trip_hours", "mph", "fare_per_mile"]

OUTCOMES = ["required_missing", "before_2021", "negative", "passengers", "time_order", "future",
            "distance", "duration", "speed", "fare_per_mile", "total_mismatch", "repeated_key", "kept"]


@dataclass(frozen=True)
class Thresholds:
    earliest_pickup: str = EARLIEST_PICKUP
    min_passengers: int = 1
    max_passengers: int = 8
    max_distance: float = 100
    min_minutes: int = 1
    max_minutes: int = 480
    min_mph: float = 1
    max_mph: float = 80
    min_fare_per_mile: float = 0.5
    max_fare_per_mile: float = 20
    total_tolerance: float = 0.01


@dataclass(frozen=True)
class Service:
    """What differs between the yellow and green pipelines."""
    name: str
    id_col: str
    required: tuple[str, ...]
    total_parts: tuple[str, ...]
    decimal_money: bool
    zero_fill: tuple[str, ...]
    extra_columns: tuple[str, ...]
    thresholds: Thresholds = field(default_factory=Thresholds)

    @property
    def fact_columns(self) -> list[str]:
        return [self.id_col, "DateID", *FACT_BODY, *self.extra_columns, *FEATURES]


_REQUIRED = ("pickup_datetime", "dropoff_datetime", "PULocationID", "DOLocationID")

YELLOW = Service("yellow", "yellow_id", _REQUIRED, tuple(YELLOW_TOTAL_PARTS), False, (),
                 ("Airport_fee",))
GREEN = Service("green", "green_id", _REQUIRED + ("trip_type_id",), tuple(GREEN_TOTAL_PARTS),
                True, ("tip_amount", "tolls_amount"), ("trip_type_id",))

SERVICES = {"yellow": YELLOW, "green": GREEN}


def staged_rules(svc: Service, as_of: str | None = None) -> list[tuple[str, Column]]:
    """Rules judged on staged values, in order. A NULL result rejects."""
    t = svc.thresholds
    pickup, dropoff = F.col("pickup_datetime"), F.col("dropoff_datetime")
    required = None
    for c in svc.required:
        cond = F.col(c).isNotNull()
        required = cond if required is None else required & cond
    return [
        ("required_missing", required),
        ("before_2021", pickup >= ts(t.earliest_pickup)),
        ("negative", (F.col("trip_distance") >= 0) & (F.col("fare_amount") >= 0)
         & (F.col("total_amount") >= 0)),
        ("passengers", F.col("passenger_count").between(t.min_passengers, t.max_passengers)),
        ("time_order", pickup < dropoff),
        ("future", (pickup < moment(as_of)) & (dropoff < moment(as_of))),
    ]


def derive(df: DataFrame, svc: Service) -> DataFrame:
    """Fill defaults, round green money and add the duration, speed and price measures."""
    cols: dict[str, Column] = {
        "RatecodeID": F.coalesce(F.col("RatecodeID"), F.lit(99)),
        "payment_type_id": F.coalesce(F.col("payment_type_id"), F.lit(5)),
        "store_and_fwd_flag": F.coalesce(F.col("store_and_fwd_flag"), F.lit("N")),
    }
    for c in svc.zero_fill:
        cols[c] = F.coalesce(F.col(c), F.lit(0.0))
    if svc.decimal_money:
        for c in GREEN_MONEY:
            cols[c] = money(cols.get(c, F.col(c)))
        cols["trip_type_id"] = F.col("trip_type_id").try_cast("int")
    return with_measures(df.withColumns(cols))


def with_measures(df: DataFrame) -> DataFrame:
    """Add the duration, speed and price measures of trips whose defaults are filled."""
    secs = whole_seconds_between("pickup_datetime", "dropoff_datetime")
    dist, fare = F.col("trip_distance"), F.col("fare_amount")
    # Every later rule reads the seconds. Coming from a one-row generator they are computed once,
    # instead of once more in each predicate that is pushed below this projection.
    df = df.withColumn("_secs", F.explode(F.array(secs)))
    s = F.col("_secs")
    return df.withColumns({
        "trip_minutes": s / F.lit(60.0),
        "trip_hours": s / F.lit(3600.0),
        "mph": F.when((dist > 0) & (s > 0), dist.cast("double") / (s / F.lit(3600.0))),
        "fare_per_mile": F.when(dist > 0, fare.cast("double") / dist.cast("double")),
    })


def _sum_parts(parts: tuple[str, ...], zero) -> Column:
    total = None
    for p in parts:
        term = F.coalesce(F.col(p), zero)
        total = term if total is None else total + term
    return total


def _exact(x: float) -> Column:
    return F.lit(Decimal(str(x)))


def derived_rules(svc: Service) -> list[tuple[str, Column]]:
    """Rules judged on derived values, in order. A NULL result rejects."""
    t = svc.thresholds
    dist, fare, s = F.col("trip_distance"), F.col("fare_amount"), F.col("_secs")
    mph, fpm = F.col("mph"), F.col("fare_per_mile")
    duration = s.between(t.min_minutes * 60, t.max_minutes * 60)
    if svc.decimal_money:
        # Two-decimal values are judged exactly, by cross-multiplying.
        speed = mph.isNull() | ((dist * F.lit(3600) >= s * _exact(t.min_mph))
                                & (dist * F.lit(3600) <= s * _exact(t.max_mph)))
        lo, hi = _exact(t.min_fare_per_mile), _exact(t.max_fare_per_mile)
        price = fpm.isNull() | ((fare >= dist * lo) & (fare <= dist * hi))
        total = F.col("total_amount") == _sum_parts(svc.total_parts, F.lit(0).cast("decimal(10,2)"))
    else:
        speed = mph.isNull() | mph.between(t.min_mph, t.max_mph)
        price = fpm.isNull() | fpm.between(t.min_fare_per_mile, t.max_fare_per_mile)
        total = F.abs(F.col("total_amount") - _sum_parts(svc.total_parts, F.lit(0.0))) < F.lit(
            t.total_tolerance)
    return [
        ("distance", dist <= F.lit(t.max_distance)),
        ("duration", duration),
        ("speed", speed),
        ("fare_per_mile", price),
        ("total_mismatch", total),
    ]


def apply_rules(staged: DataFrame, svc: Service, as_of: str | None = None) -> DataFrame:
    """Rows passing every rule, with defaults and measures added.

    Each rule is its own filter so that Catalyst can push the simple ones
    (timestamp bounds, NOT NULL) into the Parquet scan.
    """
    df = staged
    for _, pred in staged_rules(svc, as_of):
        df = df.where(pred)
    df = derive(df, svc)
    for _, pred in derived_rules(svc):
        df = df.where(pred)
    return df


def label_outcomes(staged: DataFrame, svc: Service, as_of: str | None = None) -> DataFrame:
    """Every staged row with ``_rule``: the first rule it fails, NULL if it passes all."""
    first = staged_rules(svc, as_of)
    df = staged.withColumns({f"_ok_{name}": F.coalesce(pred, F.lit(False)) for name, pred in first})
    df = derive(df, svc)
    second = derived_rules(svc)
    df = df.withColumns({f"_ok_{name}": F.coalesce(pred, F.lit(False)) for name, pred in second})
    outcome = None
    for name, _ in first + second:
        ok = F.col(f"_ok_{name}")
        outcome = F.when(~ok, F.lit(name)) if outcome is None else outcome.when(~ok, F.lit(name))
    df = df.withColumn("_rule", outcome)
    return df.drop(*[f"_ok_{name}" for name, _ in first + second])
