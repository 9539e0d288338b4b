"""Code dimensions: fixed lists of codes and their labels.

They are literal relations, so the planner knows their exact size and
broadcasts them into joins without a shuffle.
"""

from __future__ import annotations

import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hackney.functions.literals import inline_table

# Vendor (technology provider) codes and names.
VENDORS = [
    (1, "Creative Mobile Technologies, LLC"),
    (2, "Curb Mobility, LLC"),
    (6, "Myle Technologies Inc"),
    (7, "Helix"),
]

# Payment type codes and descriptions.
PAYMENT_TYPES = [
    (0, "Flex Fare trip"),
    (1, "Credit card"),
    (2, "Cash"),
    (3, "No charge"),
    (4, "Dispute"),
    (5, "Unknown"),
    (6, "Voided trip"),
]

# Tariffs that a trip can end on.
RATE_CODES = [
    (1, "Standard rate"),
    (2, "JFK"),
    (3, "Newark"),
    (4, "Nassau or Westchester"),
    (5, "Negotiated fare"),
    (6, "Group ride"),
    (99, "Null/unknown"),
]

# Green trip types: how the trip was hailed.
TRIP_TYPES = [
    (1, "Street-hail"),
    (2, "Dispatch"),
]

CODE_TABLES = {
    "vendor": (VENDORS, "vendor_id", "vendor_name"),
    "payment_type": (PAYMENT_TYPES, "payment_type_id", "payment_type_desc"),
    "rate_code": (RATE_CODES, "rate_code_id", "rate_code_desc"),
    "trip_type": (TRIP_TYPES, "trip_type_id", "trip_type_desc"),
}


def code_table(spark: SparkSession, rows: list[tuple[int, str]], key: str, label: str) -> DataFrame:
    """One literal relation of (code, label) rows."""
    return inline_table(spark, rows, f"{key} int, {label} string")


def code_dimension(df: DataFrame, key: str, label: str) -> DataFrame:
    """Keep key and label where the key is present."""
    return df.select(key, label).where(F.col(key).isNotNull())


def dimension(spark: SparkSession, name: str) -> DataFrame:
    rows, key, label = CODE_TABLES[name]
    return code_dimension(code_table(spark, rows, key, label), key, label)


# The staged trip field that holds each dimension's codes.
USED_BY = {"vendor": "VendorID", "payment_type": "payment_type_id", "rate_code": "RatecodeID", "trip_type": "trip_type_id"}


def all_codes(spark: SparkSession) -> DataFrame:
    """The code dimensions as one table: dimension, code, label."""
    rows = [(name, code, label) for name, (listed, _, _) in CODE_TABLES.items() for code, label in listed]
    return inline_table(spark, rows, "dimension string, code int, label string")


def code_uses(trips: DataFrame, *by: Column) -> DataFrame:
    """How often each code occurs in each dimension's field, counted in one pass; NULL codes are left out."""
    used = F.array(*(F.struct(F.lit(name).alias("dimension"), F.col(c).cast("int").alias("code"))
                     for name, c in USED_BY.items() if c in trips.columns))
    return (trips.select(*by, F.inline(used)).where("code is not null")
            .groupBy(*(F.col(c) for c in trips.select(*by).columns), "dimension", "code").agg(F.count("*").alias("records")))


def with_use_counts(spark: SparkSession, staged: list[DataFrame]) -> DataFrame:
    """All listed codes with the number of staged trips that use them, 0 if none does."""
    uses = reduce(DataFrame.unionByName, map(code_uses, staged)).groupBy("dimension", "code").agg(F.sum("records").alias("records"))
    return (all_codes(spark).join(uses, ["dimension", "code"], "left")
            .select("dimension", "code", "label", F.coalesce("records", F.lit(0)).alias("records")))


def apply_code_list(history: DataFrame | None, listed: DataFrame, valid_from: datetime.date) -> DataFrame:
    """The label history after a new full list: dimension, code, valid_from, valid_to, label.

    A period ends the day before the list takes effect if the code is gone or its label
    has changed in any character; new and changed labels begin a period. ``valid_to`` is
    NULL while a label is current. Applying a list again changes nothing.
    """
    listed = listed.select("dimension", "code", F.col("label").alias("new_label"))
    if history is None:
        return listed.select("dimension", "code", F.lit(valid_from).alias("valid_from"),
                             F.lit(None).cast("date").alias("valid_to"), F.col("new_label").alias("label"))
    current = history.where("valid_to is null").join(listed, ["dimension", "code"], "full")
    same = F.col("label").eqNullSafe(F.col("new_label"))
    ended = F.when(~same, F.lit(valid_from - datetime.timedelta(days=1)))
    old = current.where("valid_from is not null").withColumn("valid_to", ended)
    new = current.where(~same & F.col("new_label").isNotNull()).withColumns(
        {"valid_from": F.lit(valid_from), "valid_to": F.lit(None).cast("date"), "label": F.col("new_label")})
    columns = ["dimension", "code", "valid_from", "valid_to", "label"]
    return (history.where("valid_to is not null").select(columns).unionByName(old.select(columns))
            .unionByName(new.select(columns)))


def uses_by_period(history: DataFrame, trips: list[DataFrame]) -> DataFrame:
    """The label history with the trips of facts that used each code while the label was valid.

    Trips are counted by day first, so only a small table meets the periods.
    """
    daily = reduce(DataFrame.unionByName, (code_uses(t, F.col("DateID")) for t in trips)).alias("d")
    h = history.alias("h")
    within = ((F.col("h.dimension") == F.col("d.dimension")) & (F.col("h.code") == F.col("d.code"))
              & (F.col("d.DateID") >= F.col("h.valid_from"))
              & (F.col("h.valid_to").isNull() | (F.col("d.DateID") <= F.col("h.valid_to"))))
    return (h.join(daily, within, "left").groupBy("h.dimension", "h.code", "h.valid_from", "h.valid_to", "h.label")
            .agg(F.coalesce(F.sum("records"), F.lit(0)).alias("trips")))


def dim_vendor(spark: SparkSession) -> DataFrame:
    return dimension(spark, "vendor")


def dim_payment_type(spark: SparkSession) -> DataFrame:
    return dimension(spark, "payment_type")


def dim_rate_code(spark: SparkSession) -> DataFrame:
    return dimension(spark, "rate_code")


def dim_trip_type(spark: SparkSession) -> DataFrame:
    return dimension(spark, "trip_type")


def new_dimension_keys(source: DataFrame, target: DataFrame | None, key: str) -> DataFrame:
    """Rows of ``source`` whose key is above the target's largest; all when empty."""
    if target is None:
        return source
    top = target.agg(F.max(key)).first()[0]
    return source if top is None else source.where(F.col(key) > F.lit(top))


def label_map(name: str) -> dict[int, str]:
    rows, _, _ = CODE_TABLES[name]
    return dict(rows)
