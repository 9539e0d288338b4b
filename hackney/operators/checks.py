"""Declarative data-quality checks.

A check names a model (a table), a column and a rule; its violations are the
rows that break the rule, and an empty result is a pass. The building blocks
below each return violating rows. For a whole suite, every row-level check on
a table is evaluated in one aggregation pass (one ``count_if`` per check),
with lookups against small parent tables joined in as flags first.
"""

from __future__ import annotations

import datetime
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hackney.functions.columns import moment, ts
from hackney.functions.literals import inline_table
from hackney.sources import codes
from hackney.sources.files import names_in

# Building blocks ---------------------------------------------------------------------


def not_null(df: DataFrame, column_name: str) -> DataFrame:
    return df.where(F.col(column_name).isNull())


def unique(df: DataFrame, column_name: str) -> DataFrame:
    """Non-NULL values seen more than once, with their counts."""
    return (df.where(F.col(column_name).isNotNull()).groupBy(column_name)
            .agg(F.count(F.lit(1)).alias("n_records")).where(F.col("n_records") > 1))


def primary_key(df: DataFrame, column_name: str) -> DataFrame:
    """One row: how many rows there are, NULL keys, distinct repeated keys, and whether the key holds.

    Counting per key combines copies before the shuffle, so a key repeated a billion
    times does not gather in one task.
    """
    per_key = df.groupBy(F.col(column_name).alias("key")).agg(F.count(F.lit(1)).alias("n"))
    counts = per_key.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
                         F.coalesce(F.sum(F.when(F.col("key").isNull(), F.col("n"))), F.lit(0)).alias("null_keys"),
                         F.count_if(F.col("key").isNotNull() & (F.col("n") > 1)).alias("repeated_keys"))
    return counts.withColumn("passed", (F.col("null_keys") == 0) & (F.col("repeated_keys") == 0))


def relationships(df: DataFrame, column_name: str, parent: DataFrame, field: str) -> DataFrame:
    """Rows whose non-NULL foreign key has no parent row."""
    keys = parent.select(F.col(field).alias(column_name)).distinct()
    return df.where(F.col(column_name).isNotNull()).join(keys, column_name, "left_anti")


def accepted_values(df: DataFrame, column_name: str, values: Sequence) -> DataFrame:
    """Values outside the accepted list, with counts; NULL is accepted."""
    c = F.col(column_name)
    return (df.where(c.isNotNull() & ~c.isin(list(values))).groupBy(column_name)
            .agg(F.count(F.lit(1)).alias("n_records")))


def expression_is_true(df: DataFrame, expression: Column | str) -> DataFrame:
    """Rows where the expression is false; NULL passes."""
    e = F.expr(expression) if isinstance(expression, str) else expression
    return df.where(~e)


def between(df: DataFrame, column_name: str, min_value=None, max_value=None,
            row_condition: Column | str | None = None, strictly: bool = False) -> DataFrame:
    """Rows outside the bounds; either bound optional; NULL passes."""
    if row_condition is not None:
        df = df.where(F.expr(row_condition) if isinstance(row_condition, str) else row_condition)
    return df.where(~in_bounds(F.col(column_name), min_value, max_value, strictly))


def in_bounds(c: Column, min_value=None, max_value=None, strictly: bool = False) -> Column:
    cond = F.lit(True)
    if min_value is not None:
        cond = cond & ((c > F.lit(min_value)) if strictly else (c >= F.lit(min_value)))
    if max_value is not None:
        cond = cond & ((c < F.lit(max_value)) if strictly else (c <= F.lit(max_value)))
    return cond


def key_bounds(lookup: DataFrame, field: str):
    """Smallest and largest value of a lookup column (NULLs when it is empty)."""
    row = lookup.agg(F.min(field).alias("lo"), F.max(field).alias("hi")).first()
    return row["lo"], row["hi"]


def unique_id_in_range(df: DataFrame, column_name: str, lookup: DataFrame, field: str) -> DataFrame:
    """Non-NULL ids outside the lookup's smallest-to-largest range; an empty lookup passes.

    The bounds are one row, fetched once and applied as literals.
    """
    lo, hi = key_bounds(lookup, field)
    if lo is None:
        return df.limit(0)
    c = F.col(column_name)
    return df.where(c.isNotNull() & ((c < F.lit(lo)) | (c > F.lit(hi))))


# The declared suite --------------------------------------------------------------------

FACT_MODELS = ("yellow", "green")
SOURCE_MODELS = ("yellow_source", "green_source")

NOT_NULL_COLUMNS = {
    "yellow": ["yellow_id", "PULocationID", "DOLocationID", "VendorID", "RatecodeID",
               "payment_type_id", "pickup_datetime", "dropoff_datetime", "passenger_count",
               "total_amount", "trip_minutes", "trip_hours"],
    "green": ["green_id", "PULocationID", "DOLocationID", "VendorID", "RatecodeID",
              "payment_type_id", "trip_type_id", "pickup_datetime", "dropoff_datetime",
              "passenger_count", "total_amount", "trip_minutes", "trip_hours"],
    "yellow_source": ["pickup_datetime", "dropoff_datetime"],
    "green_source": ["pickup_datetime", "dropoff_datetime"],
}

# Foreign keys: column -> parent ("zone" is the zone seed, others are code tables).
RELATIONSHIP_COLUMNS = {
    "yellow": {"PULocationID": "zone", "DOLocationID": "zone", "VendorID": "vendor",
               "RatecodeID": "rate_code", "payment_type_id": "payment_type"},
    "green": {"PULocationID": "zone", "DOLocationID": "zone", "VendorID": "vendor",
              "RatecodeID": "rate_code", "payment_type_id": "payment_type",
              "trip_type_id": "trip_type"},
}

# Accepted code values per column.
ACCEPTED_VALUES = {
    "yellow": {"VendorID": [1, 2], "RatecodeID": [1, 2, 3, 4, 5, 6, 99],
               "payment_type_id": [1, 2, 3, 4, 5, 6], "store_and_fwd_flag": ["Y", "N"]},
    "green": {"VendorID": [1, 2], "RatecodeID": [1, 2, 3, 4, 5, 6, 99],
              "payment_type_id": [1, 2, 3, 4, 5, 6], "store_and_fwd_flag": ["Y", "N"],
              "trip_type_id": [1, 2]},
}

# Inclusive value ranges (None: unbounded).
VALUE_RANGES = {
    "common": [("passenger_count", 1, 8), ("trip_distance", 0, 100), ("fare_amount", 0, 5000),
               ("tip_amount", 0, None), ("tolls_amount", 0, None), ("trip_minutes", 1, 480),
               ("trip_hours", 0.016, 8), ("mph", 1, 80), ("fare_per_mile", 0.5, 20)],
    "yellow": [("Airport_fee", 0, 5)],
    "green": [],
}

TOTAL_PARTS = {
    "yellow": ["fare_amount", "tip_amount", "tolls_amount", "extra", "mta_tax",
               "improvement_surcharge", "congestion_surcharge", "cbd_congestion_fee"],
    "green": ["fare_amount", "tip_amount", "tolls_amount", "extra", "mta_tax",
              "improvement_surcharge", "congestion_surcharge", "cbd_congestion_fee"],
}


def expressions(model: str, as_of: str | None = None) -> list[tuple[str, Column]]:
    """Row expressions that must hold: no future timestamps, total matches its parts.

    Only the airport fee is defaulted in the total check, so any other NULL
    part makes the expression NULL, which passes.
    """
    parts = [F.col(p) for p in TOTAL_PARTS[model]]
    if model == "yellow":
        parts.append(F.coalesce(F.col("Airport_fee"), F.lit(0.0)))
    total = parts[0]
    for p in parts[1:]:
        total = total + p
    return [
        ("pickup_datetime", F.col("pickup_datetime") <= moment(as_of)),
        ("dropoff_datetime", F.col("dropoff_datetime") <= moment(as_of)),
        ("total_amount", F.abs(F.col("total_amount") - total) < F.lit(0.01)),
    ]


@dataclass(frozen=True)
class Check:
    model: str
    column_name: str
    check_type: str
    violation: Callable[[], Column]


def _value_ranges(model: str) -> list[tuple[str, float | None, float | None]]:
    return VALUE_RANGES["common"] + VALUE_RANGES.get(model, [])


def row_checks(model: str, as_of: str | None = None) -> list[Check]:
    """Every row-level check of a model, as (name, Column that is true on a violating row)."""
    out: list[Check] = []
    for c in NOT_NULL_COLUMNS.get(model, []):
        out.append(Check(model, c, "not_null", lambda c=c: F.col(c).isNull()))
    for c, parent in RELATIONSHIP_COLUMNS.get(model, {}).items():
        if parent == "zone":
            flag = f"_known_{c}"
            out.append(Check(model, c, "relationships",
                             lambda c=c, flag=flag: F.col(c).isNotNull() & F.col(flag).isNull()))
        else:
            keys = list(codes.label_map(parent))
            out.append(Check(model, c, "relationships",
                             lambda c=c, keys=keys: F.col(c).isNotNull() & ~F.col(c).isin(keys)))
    for c, values in ACCEPTED_VALUES.get(model, {}).items():
        out.append(Check(model, c, "accepted_values",
                         lambda c=c, values=values: F.col(c).isNotNull() & ~F.col(c).isin(values)))
    if model in FACT_MODELS:
        for c, e in expressions(model, as_of):
            out.append(Check(model, c, "expression_is_true", lambda e=e: ~F.coalesce(e, F.lit(True))))
        for c, lo, hi in _value_ranges(model):
            out.append(Check(model, c, "between",
                             lambda c=c, lo=lo, hi=hi: ~F.coalesce(in_bounds(F.col(c), lo, hi),
                                                                   F.lit(True))))
    return out


def with_zone_flags(df: DataFrame, zones: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``_known_<col>`` (non-NULL when the id is in the zone seed) for each column.

    The seed is small and stored, so the planner broadcasts it by its file size.
    """
    ids = zones.select("location_id").distinct()
    for c in columns:
        df = df.join(ids.select(F.col("location_id").alias(c), F.lit(1).alias(f"_known_{c}")),
                     c, "left")
    return df


def check_counts(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Failure count of each check in one aggregation pass: (model, column_name, check_type, failures)."""
    aggs = [F.count_if(ch.violation()).alias(f"_c{i}") for i, ch in enumerate(checks)]
    wide = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(ch.model).alias("model"), F.lit(ch.column_name).alias("column_name"),
                              F.lit(ch.check_type).alias("check_type"),
                              F.col(f"_c{i}").cast("long").alias("failures"))
                     for i, ch in enumerate(checks)])
    return wide.select(F.inline(rows))


def unique_failures(df: DataFrame, model: str, column_name: str) -> DataFrame:
    """Number of distinct non-NULL values seen more than once, as one check row."""
    return unique(df, column_name).agg(F.count(F.lit(1)).cast("long").alias("failures")).select(
        F.lit(model).alias("model"), F.lit(column_name).alias("column_name"),
        F.lit("unique").alias("check_type"), "failures")


def relationship_detail(df: DataFrame, model: str, zones: DataFrame) -> DataFrame:
    """Foreign-key values with no parent: (model, column_name, value, rows)."""
    fks = RELATIONSHIP_COLUMNS[model]
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("int").alias("value"))
                      for c in fks])
    counts = (df.select(F.inline(pairs)).where(F.col("value").isNotNull())
              .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows")))
    spark = df.sparkSession
    parents = None
    for c, parent in fks.items():
        if parent == "zone":
            p = zones.select(F.lit(c).alias("column_name"), F.col("location_id").cast("int").alias("value"))
        else:
            p = inline_table(spark, [(c, k) for k in codes.label_map(parent)],
                                      "column_name string, value int")
        parents = p if parents is None else parents.unionByName(p)
    return (counts.join(parents.distinct(), ["column_name", "value"], "left_anti")
            .select(F.lit(model).alias("model"), "column_name", "value", "rows"))


def unaccepted_detail(df: DataFrame, model: str) -> DataFrame:
    """Code values outside each column's accepted list: (model, column_name, value, rows)."""
    out = None
    for c, values in ACCEPTED_VALUES[model].items():
        v = F.col(c)
        part = (df.where(v.isNotNull() & ~v.isin(values))
                .groupBy(v.cast("string").alias("value")).agg(F.count(F.lit(1)).alias("rows"))
                .select(F.lit(model).alias("model"), F.lit(c).alias("column_name"), "value", "rows"))
        out = part if out is None else out.unionByName(part)
    return out


def freshness(latest: DataFrame, as_of: str | None = None, max_lag_days: int = 45) -> DataFrame:
    """Flag feeds whose latest pickup is older than ``max_lag_days`` before ``as_of``.

    ``latest`` has (service, latest_pickup).
    """
    lag = F.floor(F.timestamp_diff("SECOND", F.col("latest_pickup"), moment(as_of)) / F.lit(86400)).cast("int")
    return latest.select("service", "latest_pickup", lag.alias("lag_days"),
                         (F.col("latest_pickup").isNull() | (lag > max_lag_days)).alias("stale"))


def record_run(results: DataFrame, path: str) -> int:
    """Append a suite's results to the history at ``path``, each beside the same check's failures in the run before.

    Returns the number of the run, counted from 1. Earlier runs are only read.
    """
    spark, key = results.sparkSession, ["model", "column_name", "check_type"]
    runs = [int(n.removeprefix("run=")) for n in names_in(spark, path) if n.startswith("run=")]
    number = max(runs, default=0) + 1
    before = results.select(*key, F.lit(None).cast("bigint").alias("previous_failures")).limit(0)
    if runs:
        before = spark.read.parquet(f"{path}/run={max(runs)}").select(*key, F.col("failures").alias("previous_failures"))
    run_at = F.lit(datetime.datetime.now(datetime.UTC))
    (results.join(F.broadcast(before), key, "left").withColumn("run_at", run_at)
     .withColumn("change", F.col("failures") - F.col("previous_failures"))
     .coalesce(1).write.mode("error").parquet(f"{path}/run={number}"))
    return number
