"""Ingest jobs: the raw landing table and audits of the landing area.

Every function takes ``(spark, data_dir)`` and returns its result.
"""

from __future__ import annotations

import datetime
import uuid

from pyspark.sql import DataFrame, SparkSession

from hackney.operators.loading import write_partitioned
from hackney.plans.warehouse import warehouse
from hackney.sources import landing as L

# Run date of the landing audit and how far back months are expected.
AUDIT_AS_OF = datetime.date(2025, 6, 30)
AUDIT_YEARS_BACK = 5


def raw_trip_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land both feeds into one raw table partitioned by service and file month.

    Each feed is read with its own schema; yellow rows are packed into a
    variant object, green JSON text is parsed into one, and records that do
    not parse are kept as text. Returns rows landed per file.
    """
    wh = warehouse(spark, data_dir)
    yellow = wh.raw("yellow")
    landed = L.land_typed(yellow, "yellow").unionByName(L.land_json(wh.raw("green"), "green"))
    path = wh.path(f"raw_trips-{uuid.uuid4().hex}")
    write_partitioned(landed, path, ["service", "file_month"])
    yellow_keys = len([c for c in yellow.columns if c != "source_file"])
    return L.landing_report(spark.read.parquet(path), {"yellow": yellow_keys})


def record_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-level keys of green JSON records per file, exposing schema drift."""
    return L.record_key_profile(warehouse(spark, data_dir).raw("green"))


def landing_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed: monthly file count, total size, first and last month."""
    return L.landing_inventory(warehouse(spark, data_dir).table("landing_files"))


def undersized_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed Parquet files under 1,000 bytes."""
    return L.undersized_files(warehouse(spark, data_dir).table("landing_files"))


def missing_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed months of the last five years without a landed monthly file."""
    return L.missing_months(warehouse(spark, data_dir).table("landing_files"), AUDIT_AS_OF,
                            AUDIT_YEARS_BACK)


def files_to_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly files that still need fetching and loading, with the reason."""
    wh = warehouse(spark, data_dir)
    return L.files_to_load(wh.table("landing_files"), wh.table("loaded_files"))


# Reference SQL (DuckDB dialect, tables registered as views under their names).

_MONTHLY = r"'^(?:.*/)?([^/]+)/([^/]+)_(\d{4})-(\d{2})\.parquet$'"

MONTHLY_FILES_SQL = f"""
SELECT * FROM (
  SELECT *, regexp_extract(path, {_MONTHLY}, 1) AS feed,
         regexp_extract(path, '([^/]+)$', 1) AS file_name,
         regexp_extract(path, {_MONTHLY}, 2) AS prefix,
         TRY_CAST(regexp_extract(path, {_MONTHLY}, 3) AS INTEGER) AS y,
         TRY_CAST(regexp_extract(path, {_MONTHLY}, 4) AS INTEGER) AS m
  FROM landing_files)
WHERE regexp_matches(path, {_MONTHLY}) AND feed = prefix AND m BETWEEN 1 AND 12
"""

LANDING_INVENTORY_SQL = f"""
SELECT feed, count(*) AS files, CAST(sum(size_bytes) AS BIGINT) AS total_bytes,
       min(make_date(y, m, 1)) AS first_month, max(make_date(y, m, 1)) AS last_month
FROM ({MONTHLY_FILES_SQL}) GROUP BY feed
"""

UNDERSIZED_FILES_SQL = """
SELECT path, size_bytes FROM landing_files WHERE ends_with(path, '.parquet') AND size_bytes < 1000
"""

MISSING_MONTHS_SQL = f"""
WITH feeds AS (SELECT unnest(['yellow_tripdata', 'green_tripdata', 'fhv_tripdata', 'fhvhv_tripdata']) AS feed),
months AS (SELECT CAST(unnest(generate_series(
             date_trunc('month', DATE '2025-06-30' - INTERVAL {365 * AUDIT_YEARS_BACK} DAY),
             DATE '2025-06-01', INTERVAL 1 MONTH)) AS DATE) AS month)
SELECT feed, month FROM feeds, months
EXCEPT
SELECT feed, make_date(y, m, 1) FROM ({MONTHLY_FILES_SQL})
"""

FILES_TO_LOAD_SQL = f"""
SELECT f.path, f.file_name, f.size_bytes,
       CASE WHEN l.size_bytes IS NULL THEN 'new' WHEN l.size_bytes = 0 THEN 'empty_local'
            ELSE 'size_changed' END AS reason
FROM ({MONTHLY_FILES_SQL}) f LEFT JOIN loaded_files l ON l.file_name = f.file_name
WHERE NOT coalesce(l.size_bytes = f.size_bytes AND l.size_bytes > 0, false)
"""

RECORD_KEY_PROFILE_SQL = """
WITH r AS (SELECT source_file, record,
                  CASE WHEN json_valid(record) THEN json_type(record) = 'OBJECT' ELSE false END AS ok
           FROM green_trip_records),
inv AS (SELECT source_file, count(*) FILTER (WHERE NOT ok) AS invalid_records FROM r GROUP BY source_file),
k AS (SELECT source_file, record, unnest(json_keys(record)) AS key FROM r WHERE ok),
p AS (SELECT source_file, key, count(*) AS present,
             count(*) FILTER (WHERE json_type(record, '$."' || key || '"') = 'NULL') AS null_values,
             count(*) FILTER (WHERE json_type(record, '$."' || key || '"') = 'VARCHAR') AS string_values
      FROM k GROUP BY ALL)
SELECT source_file, key, present, null_values, string_values, invalid_records
FROM p JOIN inv USING (source_file)
"""

RAW_TRIP_LANDING_SQL = r"""
WITH g AS (SELECT source_file, record,
                  CASE WHEN json_valid(record) THEN json_type(record) = 'OBJECT' ELSE false END AS ok
           FROM green_trip_records),
gk AS (SELECT source_file, count(DISTINCT key) AS distinct_keys
       FROM (SELECT source_file, unnest(json_keys(record)) AS key FROM g WHERE ok) GROUP BY ALL),
gf AS (SELECT source_file, count(*) AS records, count(*) FILTER (WHERE ok) AS parsed
       FROM g GROUP BY ALL)
SELECT 'yellow' AS service, source_file,
       CAST(regexp_extract(source_file, '(\d{4}-\d{2})\.parquet$', 1) || '-01' AS DATE) AS file_month,
       count(*) AS records, count(*) AS parsed, 20 AS distinct_keys
FROM yellow_trip_records GROUP BY source_file
UNION ALL
SELECT 'green', gf.source_file,
       CAST(regexp_extract(gf.source_file, '(\d{4}-\d{2})\.parquet$', 1) || '-01' AS DATE),
       records, parsed, CAST(coalesce(distinct_keys, 0) AS INTEGER)
FROM gf LEFT JOIN gk USING (source_file)
"""
