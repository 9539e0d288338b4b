"""Typing raw trip records into the staged trip fields.

Yellow records arrive as typed Parquet columns; green records arrive as JSON
text. Both become the same typed projection so that one cleansing pipeline
serves both services.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, LongType, NumericType

from hackney.functions.columns import micros_to_timestamp, parse_whole_json, round_to_int

# Integer codes, rounded half away from zero when written as fractions.
INT_FIELDS = ["VendorID", "RatecodeID", "PULocationID", "DOLocationID", "passenger_count"]

# Distance and amounts, kept as doubles.
AMOUNT_FIELDS = ["trip_distance", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
                 "improvement_surcharge", "total_amount", "congestion_surcharge", "cbd_congestion_fee"]

YELLOW_STAGED = (INT_FIELDS + AMOUNT_FIELDS
                 + ["Airport_fee", "payment_type_id", "store_and_fwd_flag",
                    "pickup_datetime", "dropoff_datetime", "source_file"])

GREEN_STAGED = (INT_FIELDS + AMOUNT_FIELDS
                + ["payment_type_id", "store_and_fwd_flag", "pickup_datetime",
                   "dropoff_datetime", "source_file", "trip_type_id"])

JSON_OBJECT = r"^[\s]*\{"


def _field(df: DataFrame, name: str) -> Column | None:
    """A column by its exact name, or None when the feed lacks it (schema drift)."""
    return F.col(f"`{name}`") if name in df.columns else None


def _type_of(df: DataFrame, name: str) -> DataType:
    return df.schema[name].dataType


def _as_int(df: DataFrame, name: str) -> Column:
    c = _field(df, name)
    if c is None:
        return F.lit(None).cast("int")
    if isinstance(_type_of(df, name), IntegralType):
        return c.try_cast("int")
    if isinstance(_type_of(df, name), NumericType):
        return round_to_int(c)
    return round_to_int(c.try_cast("double"))


def _as_double(df: DataFrame, name: str) -> Column:
    c = _field(df, name)
    return F.lit(None).cast("double") if c is None else c.try_cast("double")


def _as_timestamp(df: DataFrame, name: str) -> Column:
    c = _field(df, name)
    if c is None:
        return F.lit(None).cast("timestamp_ntz")
    if isinstance(_type_of(df, name), (LongType, NumericType)):
        return micros_to_timestamp(c)
    return c.cast("timestamp_ntz")


def stage_yellow(raw: DataFrame) -> DataFrame:
    """Typed projection of raw yellow records: one row per input row, nothing filtered."""
    cols = {name: _as_int(raw, name) for name in INT_FIELDS}
    cols.update({name: _as_double(raw, name) for name in AMOUNT_FIELDS + ["Airport_fee"]})
    cols["payment_type_id"] = _as_int(raw, "payment_type")
    flag = _field(raw, "store_and_fwd_flag")
    cols["store_and_fwd_flag"] = flag.cast("string") if flag is not None else F.lit(None).cast("string")
    cols["pickup_datetime"] = _as_timestamp(raw, "tpep_pickup_datetime")
    cols["dropoff_datetime"] = _as_timestamp(raw, "tpep_dropoff_datetime")
    src = _field(raw, "source_file")
    cols["source_file"] = src if src is not None else F.lit(None).cast("string")
    return raw.select(*[cols[name].alias(name) for name in YELLOW_STAGED])


def parse_records(raw: DataFrame, text_col: str = "record") -> DataFrame:
    """Add ``_v`` (the record as a variant) and ``_valid`` (record is a JSON object)."""
    text = F.col(text_col)
    return raw.withColumn("_v", F.explode(F.array(parse_whole_json(text)))).withColumn(
        "_valid", F.col("_v").isNotNull() & F.coalesce(text.rlike(JSON_OBJECT), F.lit(False)))


def with_record_fields(parsed: DataFrame) -> DataFrame:
    """Add ``_f``: the fields of each parsed green record, taken in one pass. Keys match exactly, case kept."""
    kinds = {**dict.fromkeys([*INT_FIELDS, *AMOUNT_FIELDS, "payment_type", "trip_type"], "double"),
             "store_and_fwd_flag": "string", "lpep_pickup_datetime": "bigint", "lpep_dropoff_datetime": "bigint"}
    fields = ", ".join(f"{name}: {kind}" for name, kind in kinds.items())
    return parsed.withColumn("_f", F.explode(F.array(F.try_variant_get("_v", "$", f"struct<{fields}>"))))


def green_fields() -> dict[str, Column]:
    """Typed staged fields of a parsed green record."""
    cols = {name: round_to_int(f"_f.{name}") for name in INT_FIELDS}
    cols.update({name: F.col(f"_f.{name}") for name in AMOUNT_FIELDS})
    cols["payment_type_id"] = round_to_int("_f.payment_type")
    cols["store_and_fwd_flag"] = F.col("_f.store_and_fwd_flag")
    cols["pickup_datetime"] = micros_to_timestamp("_f.lpep_pickup_datetime")
    cols["dropoff_datetime"] = micros_to_timestamp("_f.lpep_dropoff_datetime")
    cols["source_file"] = F.col("source_file")
    cols["trip_type_id"] = F.col("_f.trip_type")
    return cols


def evaluate_once(df: DataFrame, columns: list[Column]) -> DataFrame:
    """Project ``columns`` so that each is computed exactly once per row.

    Catalyst pushes filters below projections by substituting the projected
    expressions into the predicates, so every rule that reads a parsed field
    would parse the JSON record again. Producing the fields from a one-row
    generator keeps later predicates above it: the record is parsed once.
    """
    return df.select(F.inline(F.array(F.struct(*columns))))


def stage_green(raw: DataFrame) -> DataFrame:
    """Typed projection of green JSON records that are valid JSON objects."""
    cols = green_fields()
    return with_record_fields(parse_records(raw).where("_valid")).select(*[cols[name].alias(name) for name in GREEN_STAGED])


def green_quarantine(raw: DataFrame) -> DataFrame:
    """Green records that are not valid JSON objects, with their file."""
    return parse_records(raw).where(~F.col("_valid")).select("source_file", "record")


def stage_green_with_validity(raw: DataFrame) -> DataFrame:
    """All green rows, staged fields NULL for invalid ones, plus ``_valid`` and ``record``."""
    cols = green_fields()
    return evaluate_once(with_record_fields(parse_records(raw)), [*[cols[name].alias(name) for name in GREEN_STAGED],
                                               F.col("_valid"), F.col("record")])


def stage(raw: DataFrame, service: str) -> DataFrame:
    return stage_yellow(raw) if service == "yellow" else stage_green(raw)
