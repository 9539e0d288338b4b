"""The landing area: monthly feed files, their listing, and the raw table.

Monthly files are named ``FEED_YYYY-MM.parquet`` inside a folder named after
the feed. The listing jobs audit what has landed (inventory, undersized
files, missing months, files still to fetch); the raw table keeps every
landed record whole as semi-structured data, partitioned by service and file
month, so schema drift between monthly files never breaks the load.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hackney.functions.columns import file_month, parse_whole_json
from hackney.functions.literals import inline_table

MONTHLY_FILE = r"^(?:.*/)?([^/]+)/([^/]+)_(\d{4})-(\d{2})\.parquet$"

# Feeds expected in the landing area by default.
DEFAULT_FEEDS = ["yellow_tripdata", "green_tripdata", "fhv_tripdata", "fhvhv_tripdata"]


def base_name(path: Column) -> Column:
    return F.regexp_extract(path, r"([^/]+)$", 1)


def monthly_files(listing: DataFrame, path_col: str = "path") -> DataFrame:
    """Listing rows that are monthly feed files, with ``feed``, ``file_name`` and ``month``.

    The file's prefix must equal its folder name and the month must be 01-12;
    anything else (markers, text files, impossible months) is ignored.
    """
    p = F.col(path_col)
    folder = F.regexp_extract(p, MONTHLY_FILE, 1)
    prefix = F.regexp_extract(p, MONTHLY_FILE, 2)
    year = F.regexp_extract(p, MONTHLY_FILE, 3)
    month = F.regexp_extract(p, MONTHLY_FILE, 4)
    m = month.try_cast("int")
    return (listing.where(p.rlike(MONTHLY_FILE) & (folder == prefix) & m.between(1, 12))
            .withColumn("feed", folder)
            .withColumn("file_name", base_name(p))
            .withColumn("month", F.make_date(year.cast("int"), m, F.lit(1))))


def landing_inventory(listing: DataFrame) -> DataFrame:
    """Per feed: number of monthly files, their total size, first and last month."""
    return monthly_files(listing).groupBy("feed").agg(
        F.count(F.lit(1)).alias("files"), F.sum("size_bytes").cast("long").alias("total_bytes"),
        F.min("month").alias("first_month"), F.max("month").alias("last_month"))


def undersized_files(listing: DataFrame, min_bytes: int = 1000) -> DataFrame:
    """Parquet files smaller than ``min_bytes``: likely failed or corrupt downloads."""
    return (listing.where(F.col("path").endswith(".parquet") & (F.col("size_bytes") < min_bytes))
            .select("path", "size_bytes"))


def expected_month_range(as_of: datetime.date, years_back: int = 5) -> tuple[datetime.date, datetime.date]:
    start = as_of - datetime.timedelta(days=365 * years_back)
    return start.replace(day=1), as_of.replace(day=1)


def missing_months(listing: DataFrame, as_of: datetime.date, years_back: int = 5,
                   feeds: list[str] | None = None) -> DataFrame:
    """Feed months expected over the last ``years_back`` years that have no monthly file."""
    first, last = expected_month_range(as_of, years_back)
    spark = listing.sparkSession
    expected = (inline_table(spark, [(f,) for f in (feeds or DEFAULT_FEEDS)], "feed string")
                .select("feed", F.explode(F.sequence(F.lit(first), F.lit(last),
                                                     F.expr("interval 1 month"))).alias("month")))
    present = monthly_files(listing).select("feed", "month")
    return expected.join(present, ["feed", "month"], "left_anti")


def files_to_load(listing: DataFrame, loaded: DataFrame) -> DataFrame:
    """Monthly files still to fetch and load, with the reason.

    A file is skipped only when it is already held under the same base name
    with the same, non-zero size.
    """
    files = monthly_files(listing)
    held = loaded.select("file_name", F.col("size_bytes").alias("held_bytes"))
    joined = files.join(held, "file_name", "left")
    skip = (F.col("held_bytes") == F.col("size_bytes")) & (F.col("held_bytes") > 0)
    reason = (F.when(F.col("held_bytes").isNull(), F.lit("new"))
              .when(F.col("held_bytes") == 0, F.lit("empty_local"))
              .otherwise(F.lit("size_changed")))
    return (joined.where(~F.coalesce(skip, F.lit(False)))
            .select("path", "file_name", "size_bytes", reason.alias("reason")))


# The raw table -----------------------------------------------------------------------

RAW_COLUMNS = ["service", "file_month", "source_file", "record", "record_text", "is_object"]


def land_typed(raw: DataFrame, service: str) -> DataFrame:
    """Typed feed rows as raw-table rows: every column but the file name packed into a variant."""
    fields = [F.col(f"`{c}`") for c in raw.columns if c != "source_file"]
    return raw.select(F.lit(service).alias("service"), file_month("source_file").alias("file_month"),
                      "source_file", F.to_variant_object(F.struct(*fields)).alias("record"),
                      F.lit(None).cast("string").alias("record_text"), F.lit(True).alias("is_object"))


def land_json(raw: DataFrame, service: str, text_col: str = "record") -> DataFrame:
    """JSON-text feed rows as raw-table rows; text that does not parse is kept as text.

    ``is_object`` records whether the record is a JSON object, so audits need
    not read the records back.
    """
    text = F.col(text_col)
    parsed = raw.select("source_file", text.alias("_text"), parse_whole_json(text).alias("_v"))
    v = F.col("_v")
    return parsed.select(F.lit(service).alias("service"), file_month("source_file").alias("file_month"),
                         "source_file", v.alias("record"),
                         F.when(v.isNull(), F.col("_text")).alias("record_text"),
                         F.coalesce(is_object(v), F.lit(False)).alias("is_object"))


def record_keys(record: Column) -> Column:
    """The top-level (key, value) entries of a variant object; empty for anything else."""
    return F.try_variant_get(record, "$", "map<string,variant>")


def is_object(record: Column) -> Column:
    return record_keys(record).isNotNull()


def landing_report(landed: DataFrame, typed_keys: dict[str, int] | None = None) -> DataFrame:
    """Per (service, source_file): records, records that are objects, distinct key names.

    ``typed_keys`` gives the key count of services landed from typed columns:
    every one of their records is an object with all of the feed's columns,
    so their keys need not be read back record by record, and the service
    partitions of the landed table keep those records out of the key scan.
    """
    typed_keys = typed_keys or {}
    typed = F.col("service").isin(list(typed_keys))
    per_file = landed.groupBy("service", "source_file", "file_month").agg(
        F.count(F.lit(1)).alias("records"), F.count_if("is_object").alias("parsed"))
    keys = (landed.where(~typed & F.col("is_object"))
            .select("service", "source_file", F.explode(F.map_keys(record_keys(F.col("record"))))
                    .alias("key"))
            .groupBy("service", "source_file").agg(F.count_distinct("key").cast("int").alias("distinct_keys")))
    fixed = F.lit(None).cast("int")
    for service, n in typed_keys.items():
        fixed = F.when(F.col("service") == service, F.lit(n)).otherwise(fixed)
    return (per_file.join(keys, ["service", "source_file"], "left")
            .select("service", "source_file", "file_month", "records", "parsed",
                    F.coalesce("distinct_keys", fixed, F.lit(0)).alias("distinct_keys")))


def record_key_profile(raw: DataFrame, text_col: str = "record") -> DataFrame:
    """Per (file, top-level key) of JSON records: presence, JSON nulls and string values."""
    v = parse_whole_json(F.col(text_col))
    parsed = raw.select("source_file", record_keys(v).alias("_m"))
    invalid = parsed.groupBy("source_file").agg(F.count_if(F.col("_m").isNull()).alias("invalid_records"))
    entries = parsed.select("source_file", F.explode("_m").alias("key", "value"))
    profile = entries.groupBy("source_file", "key").agg(
        F.count(F.lit(1)).alias("present"),
        F.count_if(F.is_variant_null("value")).alias("null_values"),
        F.count_if(F.schema_of_variant("value") == "STRING").alias("string_values"))
    return profile.join(invalid, "source_file").select(
        "source_file", "key", "present", "null_values", "string_values", "invalid_records")
