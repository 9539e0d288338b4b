"""Streaming jobs over the raw trip tables.

Every function takes ``(spark, data_dir)``, runs its stream over the files
available now with a fresh checkpoint, and returns the resulting table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from hackney.operators import staging
from hackney.plans.facts import STAGE_GREEN_SQL, STAGE_YELLOW_SQL
from hackney.plans.warehouse import warehouse
from hackney.sources.tables import TRIP_TABLES, stream_glob
from hackney.streaming import feed_gaps, hourly
from hackney.streaming.loads import run_fact_stream


def _stream_load(spark: SparkSession, data_dir: str, service: str) -> DataFrame:
    wh = warehouse(spark, data_dir)
    run = uuid.uuid4().hex
    table = wh.fact_table(service, f"stream-{run}")
    run_fact_stream(table, stream_glob(data_dir, TRIP_TABLES[service]), wh.raw(service).schema, service,
                    wh.path(f"streams/{service}_checkpoint-{run}"), as_of=wh.as_of,
                    quarantine_path=wh.path(f"streams/{service}_quarantine-{run}") if service == "green" else None)
    return wh.rows_of(service, table.version())


def yellow_stream_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yellow fact after streaming every landed file in, each file once."""
    return _stream_load(spark, data_dir, "yellow")


def green_stream_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Green fact after streaming every landed file in; invalid records quarantined."""
    return _stream_load(spark, data_dir, "green")


def stream_hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly records and charges per service, maintained by a streaming aggregate."""
    wh = warehouse(spark, data_dir)
    run = uuid.uuid4().hex
    out = wh.path(f"streams/hourly-{run}")
    q = hourly.start_hourly_stream(
        spark, stream_glob(data_dir, TRIP_TABLES["yellow"]), wh.raw("yellow").schema,
        stream_glob(data_dir, TRIP_TABLES["green"]), wh.raw("green").schema, out,
        wh.path(f"streams/hourly_checkpoint-{run}"), wh.path("staging"), end=wh.as_of)
    q.awaitTermination()
    if q.exception():
        raise q.exception()
    return hourly.read_hourly(spark, out)


def vendor_feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spells of more than six hours without a record of a vendor, per service, after streaming both feeds in."""
    wh = warehouse(spark, data_dir)
    out = wh.path(f"streams/gaps-{uuid.uuid4().hex}")
    records = None
    for service, table in TRIP_TABLES.items():
        arriving = spark.readStream.schema(wh.raw(service).schema).parquet(stream_glob(data_dir, table))
        own = feed_gaps.vendor_records(staging.stage(arriving, service), service, wh.as_of)
        records = own if records is None else records.unionByName(own)
    feed_gaps.start_gap_stream(records, out, f"{out}-checkpoint").awaitTermination()
    return feed_gaps.read_gaps(spark, out)


# Reference SQL (DuckDB dialect, tables registered as views under their names).

STREAM_HOURLY_VOLUME_SQL = f"""
WITH r AS (SELECT 'yellow' AS service, pickup_datetime, total_amount FROM ({STAGE_YELLOW_SQL})
           UNION ALL
           SELECT 'green', pickup_datetime, total_amount FROM ({STAGE_GREEN_SQL}))
SELECT service, date_trunc('hour', pickup_datetime) AS hour_start, count(*) AS records,
       CAST(sum(coalesce(total_amount, 0)) AS DOUBLE) AS total_amount_sum
FROM r
WHERE pickup_datetime >= TIMESTAMP '2021-01-01 00:00:00'
  AND pickup_datetime < TIMESTAMP '2026-07-01 00:00:00'
GROUP BY ALL
"""

VENDOR_FEED_GAPS_SQL = f"""
WITH r AS (SELECT 'yellow' AS service, VendorID, pickup_datetime FROM ({STAGE_YELLOW_SQL})
           UNION ALL
           SELECT 'green', VendorID, pickup_datetime FROM ({STAGE_GREEN_SQL})),
t AS (SELECT service, VendorID, lag(pickup_datetime) OVER (PARTITION BY service, VendorID ORDER BY pickup_datetime) AS gap_start,
             pickup_datetime AS gap_end
      FROM r
      WHERE pickup_datetime >= TIMESTAMP '2021-01-01 00:00:00' AND pickup_datetime < TIMESTAMP '2026-07-01 00:00:00'
        AND VendorID IS NOT NULL)
SELECT *, (epoch_us(gap_end) - epoch_us(gap_start)) / 3.6e9 AS hours
FROM t WHERE gap_end > gap_start + INTERVAL 6 HOUR
"""
