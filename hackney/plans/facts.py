"""Fact jobs: staging, full builds, incremental loads and rejection accounting.

Every function takes ``(spark, data_dir)``, where ``data_dir`` holds the
landed tables, and returns its result as a DataFrame. Jobs that write a table
write it under the application's checkpoint folder and return it read back.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hackney.functions.columns import file_month
from hackney.functions.literals import inline_table
from hackney.operators import staging
from hackney.operators.facts import ambiguous_trip_keys as ambiguous_keys_of
from hackney.operators.facts import build_fact, repeated_keys, trip_key
from hackney.operators.loading import (
    after_high_water,
    exclude_loaded,
    high_water_mark,
    write_partitioned,
)
from hackney.operators.month_tables import MONTH, MonthTable, Version
from hackney.operators.rules import OUTCOMES, SERVICES, label_outcomes
from hackney.plans.warehouse import TripWarehouse, warehouse

# Files of months before this one form the existing fact in incremental runs.
INCREMENTAL_SPLIT = "2024-01-01"


def stage_yellow_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw yellow records typed into the staged trip fields; nothing filtered."""
    return warehouse(spark, data_dir).staged("yellow")


def stage_green_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Green JSON records typed into staged fields; invalid records are quarantined."""
    wh = warehouse(spark, data_dir)
    raw = wh.raw("green")
    staging.green_quarantine(raw).write.mode("overwrite").parquet(wh.path("green_json_quarantine"))
    return staging.stage_green(raw)


def _fact_build(spark: SparkSession, data_dir: str, service: str) -> DataFrame:
    wh = warehouse(spark, data_dir)
    return wh.rows_of(service, wh.fact_version(service, rebuild=True))


def yellow_fact_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the yellow fact from everything landed and store it, by pickup month, for later sessions too."""
    return _fact_build(spark, data_dir, "yellow")


def green_fact_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the green fact from everything landed and store it, by pickup month, for later sessions too."""
    return _fact_build(spark, data_dir, "green")


def fact_high_water_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest loaded pickup and row count per fact; 1900-01-01 for an empty fact."""
    wh = warehouse(spark, data_dir)
    out = None
    for service in ("yellow", "green"):
        row = (wh.fact(service)
               .agg(F.coalesce(F.max("pickup_datetime"),
                               F.lit("1900-01-01 00:00:00").cast("timestamp_ntz")).alias("high_water"),
                    F.count(F.lit(1)).alias("rows"))
               .select(F.lit(service).alias("service"), "high_water", "rows"))
        out = row if out is None else out.unionByName(row)
    return out


def _from_split(staged: DataFrame) -> DataFrame:
    return staged.where(file_month("source_file") >= F.lit(INCREMENTAL_SPLIT).cast("date"))


def load_increment(table: MonthTable, stored: Version, staged: DataFrame, service: str, as_of: str | None = None,
                   late: str = "skip") -> Version:
    """The version of a fact after one incremental run on top of ``stored``.

    ``late="skip"`` keeps only pickups after the stored fact's high-water mark (the strict
    incremental rule: late rows are lost). ``late="merge"`` processes the whole batch and
    relies on the key merge, so late rows load too. Green drops batch keys that are
    already stored. Only months in which the batch has trips are read or written.
    """
    svc, batch_rows, recent = SERVICES[service], staged, None
    if late == "skip":
        newest = max(stored.folders, default=None)
        high_water = high_water_mark(table.read(stored, [newest]) if newest else None)
        batch_rows = after_high_water(staged, high_water)
        recent = [m for m in stored.folders if m >= high_water.strftime("%Y-%m-01")]
    batch = build_fact(batch_rows, svc, as_of, keep=[MONTH])
    if service == "green":
        batch = exclude_loaded(batch, table.read(stored, recent), svc.id_col)
    return table.merge(stored, table.build(batch, arranged=service == "yellow"), svc.id_col)[0]


def incremental_version(wh: TripWarehouse, service: str, late: str = "skip") -> Version:
    """The fact of the files before the split month after one incremental run over the rest."""
    staged = wh.staged(service)
    stored = wh.version_before(service, INCREMENTAL_SPLIT)
    return load_increment(wh.fact_table(service), stored, staged if late == "skip" else _from_split(staged), service,
                          wh.as_of, late)


def _incremental(spark: SparkSession, data_dir: str, service: str, late: str) -> DataFrame:
    wh = warehouse(spark, data_dir)
    name = "incremental" if late == "skip" else "backfilled"
    return wh.rows_of(service, wh.fact_table(service, name).publish(incremental_version(wh, service, late)))


def yellow_fact_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yellow fact after an incremental run past the high-water mark of the pre-2024 fact."""
    return _incremental(spark, data_dir, "yellow", "skip")


def green_fact_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Green fact after an incremental run that also excludes keys already loaded."""
    return _incremental(spark, data_dir, "green", "skip")


def late_trip_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yellow fact after merging every file from 2024 on, late pickups included."""
    return _incremental(spark, data_dir, "yellow", "merge")


def late_rows_skipped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid yellow rows of newer files that the strict high-water load would skip."""
    wh = warehouse(spark, data_dir)
    staged = wh.staged("yellow")
    high_water = high_water_mark(wh.rows_of("yellow", wh.version_before("yellow", INCREMENTAL_SPLIT)))
    batch = build_fact(_from_split(staged), "yellow", wh.as_of, keep=["source_file"])
    return (batch.where(F.col("pickup_datetime") <= F.lit(high_water).cast("timestamp_ntz"))
            .groupBy("source_file")
            .agg(F.count(F.lit(1)).alias("skipped"), F.min("pickup_datetime").alias("earliest_pickup")))


def _labelled(wh, service: str) -> DataFrame:
    """Staged rows with ``_rule`` (first failed rule) and the trip key of passing rows."""
    svc = SERVICES[service]
    if service == "green":
        staged = staging.stage_green_with_validity(wh.raw("green"))
    else:
        staged = wh.staged("yellow").withColumn("_valid", F.lit(True)).withColumn(
            "record", F.lit(None).cast("string"))
    keep = {"_staged_trip_distance": F.col("trip_distance").cast("double"),
            "_staged_total_amount": F.col("total_amount").cast("double")}
    labelled = label_outcomes(staged.withColumns(keep), svc, wh.as_of)
    labelled = labelled.withColumn("_rule", F.when(~F.col("_valid"), F.lit("unparsed"))
                                   .otherwise(F.col("_rule")))
    return labelled.withColumn("_key", F.when(F.col("_rule").isNull(), trip_key()))


def rejection_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per service by the first rule they fail, down to the kept rows.

    Counting needs no join: failed rows are counted by rule, and passing rows
    are counted per key (a map-side partial aggregate), which splits them into
    repeated keys (every copy) and kept rows.
    """
    wh = warehouse(spark, data_dir)
    out = None
    for service in ("yellow", "green"):
        labelled = _labelled(wh, service)
        per_key = (labelled.where(F.col("_rule").isNull()).groupBy("_key")
                   .agg(F.count(F.lit(1)).alias("n"))
                   .select(F.when(F.col("n") > 1, F.lit("repeated_key")).otherwise(F.lit("kept"))
                           .alias("outcome"), "n"))
        failed = (labelled.where(F.col("_rule").isNotNull())
                  .select(F.col("_rule").alias("outcome"), F.lit(1).cast("long").alias("n")))
        counts = per_key.unionByName(failed).groupBy("outcome").agg(F.sum("n").alias("rows"))
        names = OUTCOMES + (["unparsed"] if service == "green" else [])
        listed = inline_table(spark, [(o,) for o in names], "outcome string")
        result = (listed.join(counts, "outcome", "left")
                  .select(F.lit(service).alias("service"), "outcome",
                          F.coalesce("rows", F.lit(0)).cast("long").alias("rows")))
        out = result if out is None else out.unionByName(result)
    return out


QUARANTINE_COLUMNS = ["service", "source_file", "reason", "pickup_datetime", "dropoff_datetime",
                      "PULocationID", "DOLocationID", "trip_distance", "total_amount", "record"]


def rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rejected raw trip, each copy separately, with the first rule it failed."""
    wh = warehouse(spark, data_dir)
    out = None
    for service in ("yellow", "green"):
        labelled = _labelled(wh, service)
        dupes = (repeated_keys(labelled.where(F.col("_rule").isNull()), "_key")
                 .select(F.col("_key").alias("_probe"), F.lit("repeated_key").alias("_repeat")))
        # Rows that failed a rule have no trip key; each gets a probe value of its
        # own, so the join spreads them instead of gathering them in one task.
        probe = F.coalesce(F.col("_key"),
                           F.concat(F.lit("~"), F.monotonically_increasing_id().cast("string")))
        rows = (labelled.withColumn("_probe", probe).join(dupes, "_probe", "left")
                .withColumn("_rule", F.coalesce("_rule", "_repeat"))
                .where(F.col("_rule").isNotNull()))
        unparsed = F.col("_rule") == "unparsed"
        null_if_unparsed = lambda c: F.when(~unparsed, F.col(c))
        result = rows.select(
            F.lit(service).alias("service"), "source_file", F.col("_rule").alias("reason"),
            null_if_unparsed("pickup_datetime").alias("pickup_datetime"),
            null_if_unparsed("dropoff_datetime").alias("dropoff_datetime"),
            null_if_unparsed("PULocationID").alias("PULocationID"),
            null_if_unparsed("DOLocationID").alias("DOLocationID"),
            null_if_unparsed("_staged_trip_distance").alias("trip_distance"),
            null_if_unparsed("_staged_total_amount").alias("total_amount"),
            F.col("record"))
        out = result if out is None else out.unionByName(result)
    return out


def rejected_trip_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rejected trips as a quarantine table partitioned by service and reason."""
    wh = warehouse(spark, data_dir)
    path = wh.path(f"quarantine-{uuid.uuid4().hex}")
    write_partitioned(rejected_rows(spark, data_dir), path, ["service", "reason"])
    return spark.read.parquet(path).select(*QUARANTINE_COLUMNS)


def ambiguous_trip_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys that passed every rule but occur more than once, per service."""
    wh = warehouse(spark, data_dir)
    return ambiguous_keys_of(wh.staged("yellow"), "yellow", wh.as_of).unionByName(
        ambiguous_keys_of(wh.staged("green"), "green", wh.as_of))


# Reference SQL (DuckDB dialect, tables registered as views under their names).
# It states the staging and fact rules independently of the DataFrame code;
# the tests compare both.

STAGE_YELLOW_SQL = """
SELECT CAST(round(VendorID) AS INTEGER) AS VendorID,
       CAST(round(RatecodeID) AS INTEGER) AS RatecodeID,
       CAST(round(PULocationID) AS INTEGER) AS PULocationID,
       CAST(round(DOLocationID) AS INTEGER) AS DOLocationID,
       CAST(round(passenger_count) AS INTEGER) AS passenger_count,
       trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
       improvement_surcharge, total_amount, congestion_surcharge, cbd_congestion_fee, Airport_fee,
       CAST(round(payment_type) AS INTEGER) AS payment_type_id,
       store_and_fwd_flag,
       tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
       source_file
FROM yellow_trip_records
"""

_GREEN_JSON = """
SELECT source_file, record
FROM green_trip_records
WHERE CASE WHEN json_valid(record) THEN json_type(record) = 'OBJECT' ELSE false END
"""


def _json_int(key: str) -> str:
    return f"CAST(round(TRY_CAST(record->>'$.{key}' AS DOUBLE)) AS INTEGER)"


def _json_double(key: str) -> str:
    return f"TRY_CAST(record->>'$.{key}' AS DOUBLE)"


def _json_time(key: str) -> str:
    return f"make_timestamp(TRY_CAST(record->>'$.{key}' AS BIGINT))"


def stage_green_sql(extra: str = "") -> str:
    """Typed green fields of valid JSON-object records; ``extra`` adds raw columns."""
    return f"""
WITH j AS ({_GREEN_JSON})
SELECT {_json_int('VendorID')} AS VendorID, {_json_int('RatecodeID')} AS RatecodeID,
       {_json_int('PULocationID')} AS PULocationID, {_json_int('DOLocationID')} AS DOLocationID,
       {_json_int('passenger_count')} AS passenger_count,
       {_json_double('trip_distance')} AS trip_distance, {_json_double('fare_amount')} AS fare_amount,
       {_json_double('extra')} AS extra, {_json_double('mta_tax')} AS mta_tax,
       {_json_double('tip_amount')} AS tip_amount, {_json_double('tolls_amount')} AS tolls_amount,
       {_json_double('improvement_surcharge')} AS improvement_surcharge,
       {_json_double('total_amount')} AS total_amount,
       {_json_double('congestion_surcharge')} AS congestion_surcharge,
       {_json_double('cbd_congestion_fee')} AS cbd_congestion_fee,
       {_json_int('payment_type')} AS payment_type_id,
       record->>'$.store_and_fwd_flag' AS store_and_fwd_flag,
       {_json_time('lpep_pickup_datetime')} AS pickup_datetime,
       {_json_time('lpep_dropoff_datetime')} AS dropoff_datetime,
       source_file,
       {_json_double('trip_type')} AS trip_type_id {extra}
FROM j
"""


STAGE_GREEN_SQL = stage_green_sql()

_STAGED_RULES = """
pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL
AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL {extra_required}
AND pickup_datetime >= TIMESTAMP '2021-01-01 00:00:00'
AND trip_distance >= 0 AND fare_amount >= 0 AND total_amount >= 0
AND passenger_count BETWEEN 1 AND 8
AND pickup_datetime < dropoff_datetime
AND pickup_datetime < TIMESTAMP '2026-07-01 00:00:00'
AND dropoff_datetime < TIMESTAMP '2026-07-01 00:00:00'
"""

_KEY_SQL = """md5(concat_ws('-',
    coalesce(CAST(VendorID AS VARCHAR), '_null_'),
    coalesce(CAST(payment_type_id AS VARCHAR), '_null_'),
    coalesce(CAST(epoch_us(pickup_datetime) AS VARCHAR), '_null_'),
    coalesce(CAST(epoch_us(dropoff_datetime) AS VARCHAR), '_null_'),
    coalesce(CAST(passenger_count AS VARCHAR), '_null_'),
    coalesce(CAST(CAST(round(CAST(tip_amount AS DOUBLE) * 1e8) AS BIGINT) AS VARCHAR), '_null_'),
    coalesce(CAST(PULocationID AS VARCHAR), '_null_'),
    coalesce(CAST(DOLocationID AS VARCHAR), '_null_'),
    coalesce(CAST(CAST(round(fare_per_mile * 1e8) AS BIGINT) AS VARCHAR), '_null_')))"""

def yellow_passing_sql(staged_sql: str) -> str:
    """Yellow rows of ``staged_sql`` that pass every rule, keyed, with measures."""
    return f"""
WITH s AS ({staged_sql}),
f1 AS (SELECT * FROM s WHERE {_STAGED_RULES.format(extra_required='')}),
d AS (
  SELECT * REPLACE (coalesce(RatecodeID, 99) AS RatecodeID,
                    coalesce(payment_type_id, 5) AS payment_type_id,
                    coalesce(store_and_fwd_flag, 'N') AS store_and_fwd_flag),
         date_diff('second', date_trunc('second', pickup_datetime),
                   date_trunc('second', dropoff_datetime)) AS secs
  FROM f1),
f AS (
  SELECT *, secs / 60.0::DOUBLE AS trip_minutes, secs / 3600.0::DOUBLE AS trip_hours,
         CASE WHEN trip_distance > 0 AND secs > 0 THEN trip_distance / (secs / 3600.0::DOUBLE) END AS mph,
         CASE WHEN trip_distance > 0 THEN fare_amount / trip_distance END AS fare_per_mile
  FROM d)
SELECT {_KEY_SQL} AS yellow_id, CAST(pickup_datetime AS DATE) AS DateID, *
FROM f
WHERE trip_distance <= 100 AND secs BETWEEN 60 AND 28800
  AND (mph IS NULL OR mph BETWEEN 1 AND 80)
  AND (fare_per_mile IS NULL OR fare_per_mile BETWEEN 0.5 AND 20)
  AND abs(total_amount - (coalesce(fare_amount, 0) + coalesce(tip_amount, 0)
      + coalesce(tolls_amount, 0) + coalesce(extra, 0) + coalesce(mta_tax, 0)
      + coalesce(improvement_surcharge, 0) + coalesce(congestion_surcharge, 0)
      + coalesce(cbd_congestion_fee, 0) + coalesce(Airport_fee, 0))) < 0.01
"""


YELLOW_FACT_COLUMNS = """yellow_id, DateID, VendorID, RatecodeID, PULocationID, DOLocationID,
       passenger_count, trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
       improvement_surcharge, total_amount, congestion_surcharge, cbd_congestion_fee,
       payment_type_id, store_and_fwd_flag, pickup_datetime, dropoff_datetime, Airport_fee,
       trip_minutes, trip_hours, mph, fare_per_mile"""


def unambiguous_sql(passing_sql: str, key: str, columns: str, scope: str = "") -> str:
    """Rows of ``passing_sql`` whose key occurs once (within ``scope``, if given)."""
    partition = f"{scope}, {key}" if scope else key
    return f"""
SELECT {columns}
FROM ({passing_sql})
QUALIFY count(*) OVER (PARTITION BY {partition}) = 1
"""


YELLOW_PASSING_SQL = yellow_passing_sql(STAGE_YELLOW_SQL)
YELLOW_FACT_SQL = unambiguous_sql(YELLOW_PASSING_SQL, "yellow_id", YELLOW_FACT_COLUMNS)


def _dec(c: str) -> str:
    return f"CAST(round({c}, 2) AS DECIMAL(10,2)) AS {c}"


def green_passing_sql(staged_sql: str) -> str:
    """Green rows of ``staged_sql`` that pass every rule, keyed, with measures."""
    return f"""
WITH s AS ({staged_sql}),
f1 AS (SELECT * FROM s WHERE {_STAGED_RULES.format(extra_required='AND trip_type_id IS NOT NULL')}),
d AS (
  SELECT VendorID, coalesce(RatecodeID, 99) AS RatecodeID, PULocationID, DOLocationID,
         passenger_count, {_dec('trip_distance')}, {_dec('fare_amount')}, {_dec('extra')},
         {_dec('mta_tax')}, CAST(round(coalesce(tip_amount, 0), 2) AS DECIMAL(10,2)) AS tip_amount,
         CAST(round(coalesce(tolls_amount, 0), 2) AS DECIMAL(10,2)) AS tolls_amount,
         {_dec('improvement_surcharge')}, {_dec('total_amount')}, {_dec('congestion_surcharge')},
         {_dec('cbd_congestion_fee')}, coalesce(payment_type_id, 5) AS payment_type_id,
         coalesce(store_and_fwd_flag, 'N') AS store_and_fwd_flag, pickup_datetime,
         dropoff_datetime, TRY_CAST(trip_type_id AS INTEGER) AS trip_type_id, source_file,
         date_diff('second', date_trunc('second', pickup_datetime),
                   date_trunc('second', dropoff_datetime)) AS secs
  FROM f1),
f AS (
  SELECT *, secs / 60.0::DOUBLE AS trip_minutes, secs / 3600.0::DOUBLE AS trip_hours,
         CASE WHEN trip_distance > 0 AND secs > 0
              THEN CAST(trip_distance AS DOUBLE) / (secs / 3600.0::DOUBLE) END AS mph,
         CASE WHEN trip_distance > 0
              THEN CAST(fare_amount AS DOUBLE) / CAST(trip_distance AS DOUBLE) END AS fare_per_mile
  FROM d)
SELECT {_KEY_SQL} AS green_id, CAST(pickup_datetime AS DATE) AS DateID, *
FROM f
WHERE trip_distance <= 100 AND secs BETWEEN 60 AND 28800
  AND (mph IS NULL OR (trip_distance * 3600 >= secs AND trip_distance * 3600 <= secs * 80))
  AND (fare_per_mile IS NULL
       OR (fare_amount >= trip_distance * 0.5 AND fare_amount <= trip_distance * 20))
  AND total_amount = coalesce(fare_amount, 0) + coalesce(tip_amount, 0)
      + coalesce(tolls_amount, 0) + coalesce(extra, 0) + coalesce(mta_tax, 0)
      + coalesce(improvement_surcharge, 0) + coalesce(congestion_surcharge, 0)
      + coalesce(cbd_congestion_fee, 0)
"""


GREEN_FACT_COLUMNS = """green_id, DateID, VendorID, RatecodeID, PULocationID, DOLocationID,
       passenger_count, trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
       improvement_surcharge, total_amount, congestion_surcharge, cbd_congestion_fee,
       payment_type_id, store_and_fwd_flag, pickup_datetime, dropoff_datetime, trip_type_id,
       trip_minutes, trip_hours, mph, fare_per_mile"""

GREEN_PASSING_SQL = green_passing_sql(STAGE_GREEN_SQL)
GREEN_FACT_SQL = unambiguous_sql(GREEN_PASSING_SQL, "green_id", GREEN_FACT_COLUMNS)


FACT_HIGH_WATER_MARKS_SQL = f"""
SELECT 'yellow' AS service,
       coalesce(max(pickup_datetime), TIMESTAMP '1900-01-01 00:00:00') AS high_water,
       count(*) AS rows
FROM ({YELLOW_FACT_SQL})
UNION ALL
SELECT 'green', coalesce(max(pickup_datetime), TIMESTAMP '1900-01-01 00:00:00'), count(*)
FROM ({GREEN_FACT_SQL})
"""

_FILE_MONTH_SQL = r"CAST(regexp_extract(source_file, '(\d{4}-\d{2})\.parquet$', 1) || '-01' AS DATE)"
_SPLIT_SQL = "DATE '2024-01-01'"


def _staged_where(staged_sql: str, condition: str) -> str:
    return f"SELECT * FROM ({staged_sql}) WHERE {condition}"


_YELLOW_TARGET_SQL = unambiguous_sql(
    yellow_passing_sql(_staged_where(STAGE_YELLOW_SQL, f"{_FILE_MONTH_SQL} < {_SPLIT_SQL}")),
    "yellow_id", YELLOW_FACT_COLUMNS)
_GREEN_TARGET_SQL = unambiguous_sql(
    green_passing_sql(_staged_where(STAGE_GREEN_SQL, f"{_FILE_MONTH_SQL} < {_SPLIT_SQL}")),
    "green_id", GREEN_FACT_COLUMNS)


def _after_high_water(staged_sql: str, target_sql: str) -> str:
    return (f"SELECT * FROM ({staged_sql}) WHERE pickup_datetime > (SELECT coalesce(max(pickup_datetime), "
            f"TIMESTAMP '1900-01-01 00:00:00') FROM ({target_sql}))")


def _merged(target_sql: str, batch_sql: str, key: str) -> str:
    return f"""
WITH target AS ({target_sql}), batch AS ({batch_sql})
SELECT * FROM target WHERE {key} NOT IN (SELECT {key} FROM batch)
UNION ALL
SELECT * FROM batch
"""


YELLOW_FACT_INCREMENTAL_SQL = _merged(
    _YELLOW_TARGET_SQL,
    unambiguous_sql(yellow_passing_sql(_after_high_water(STAGE_YELLOW_SQL, _YELLOW_TARGET_SQL)),
                    "yellow_id", YELLOW_FACT_COLUMNS),
    "yellow_id")

GREEN_FACT_INCREMENTAL_SQL = _merged(
    _GREEN_TARGET_SQL,
    f"""SELECT * FROM ({unambiguous_sql(
        green_passing_sql(_after_high_water(STAGE_GREEN_SQL, _GREEN_TARGET_SQL)),
        "green_id", GREEN_FACT_COLUMNS)})
        WHERE green_id NOT IN (SELECT green_id FROM ({_GREEN_TARGET_SQL}))""",
    "green_id")

LATE_TRIP_BACKFILL_SQL = _merged(
    _YELLOW_TARGET_SQL,
    unambiguous_sql(yellow_passing_sql(_staged_where(STAGE_YELLOW_SQL, f"{_FILE_MONTH_SQL} >= {_SPLIT_SQL}")),
                    "yellow_id", YELLOW_FACT_COLUMNS),
    "yellow_id")

LATE_ROWS_SKIPPED_SQL = f"""
WITH b AS ({unambiguous_sql(
    yellow_passing_sql(_staged_where(STAGE_YELLOW_SQL, f"{_FILE_MONTH_SQL} >= {_SPLIT_SQL}")),
    "yellow_id", "source_file, pickup_datetime")})
SELECT source_file, count(*) AS skipped, min(pickup_datetime) AS earliest_pickup
FROM b
WHERE pickup_datetime <= (SELECT coalesce(max(pickup_datetime), TIMESTAMP '1900-01-01 00:00:00')
                          FROM ({_YELLOW_TARGET_SQL}))
GROUP BY source_file
"""


def _stream_load_sql(passing_sql: str, key: str, columns: str) -> str:
    per_file = unambiguous_sql(passing_sql, key, f"{columns}, source_file", scope="source_file")
    return f"""
SELECT {columns}
FROM ({per_file})
QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY source_file DESC) = 1
"""


YELLOW_STREAM_LOAD_SQL = _stream_load_sql(YELLOW_PASSING_SQL, "yellow_id", YELLOW_FACT_COLUMNS)
GREEN_STREAM_LOAD_SQL = _stream_load_sql(GREEN_PASSING_SQL, "green_id", GREEN_FACT_COLUMNS)


def _ambiguous_keys_sql(service: str, passing_sql: str) -> str:
    return f"""
SELECT '{service}' AS service, VendorID, payment_type_id, pickup_datetime, dropoff_datetime,
       passenger_count, CAST(tip_amount AS DOUBLE) AS tip_amount, PULocationID, DOLocationID,
       fare_per_mile, count(*) AS copies, count(DISTINCT total_amount) AS distinct_totals
FROM ({passing_sql})
GROUP BY VendorID, payment_type_id, pickup_datetime, dropoff_datetime, passenger_count,
         tip_amount, PULocationID, DOLocationID, fare_per_mile
HAVING count(*) > 1
"""


def _union_all(*parts: str) -> str:
    return " UNION ALL ".join(f"SELECT * FROM ({p})" for p in parts)


AMBIGUOUS_TRIP_KEYS_SQL = _union_all(_ambiguous_keys_sql("yellow", YELLOW_PASSING_SQL),
                                     _ambiguous_keys_sql("green", GREEN_PASSING_SQL))

_OUTCOME_NAMES = ", ".join(f"('{o}')" for o in OUTCOMES)

_YELLOW_OUTCOME_SQL = f"""
WITH s AS ({STAGE_YELLOW_SQL}),
d AS (
  SELECT * REPLACE (coalesce(RatecodeID, 99) AS RatecodeID,
                    coalesce(payment_type_id, 5) AS payment_type_id),
         date_diff('second', date_trunc('second', pickup_datetime),
                   date_trunc('second', dropoff_datetime)) AS secs
  FROM s),
f AS (
  SELECT *, CASE WHEN trip_distance > 0 AND secs > 0 THEN trip_distance / (secs / 3600.0::DOUBLE) END AS mph,
         CASE WHEN trip_distance > 0 THEN fare_amount / trip_distance END AS fare_per_mile
  FROM d),
o AS (
  SELECT *, CASE
    WHEN NOT coalesce(pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL
                      AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL, false) THEN 'required_missing'
    WHEN NOT coalesce(pickup_datetime >= TIMESTAMP '2021-01-01 00:00:00', false) THEN 'before_2021'
    WHEN NOT coalesce(trip_distance >= 0 AND fare_amount >= 0 AND total_amount >= 0, false) THEN 'negative'
    WHEN NOT coalesce(passenger_count BETWEEN 1 AND 8, false) THEN 'passengers'
    WHEN NOT coalesce(pickup_datetime < dropoff_datetime, false) THEN 'time_order'
    WHEN NOT coalesce(pickup_datetime < TIMESTAMP '2026-07-01 00:00:00'
                      AND dropoff_datetime < TIMESTAMP '2026-07-01 00:00:00', false) THEN 'future'
    WHEN NOT coalesce(trip_distance <= 100, false) THEN 'distance'
    WHEN NOT coalesce(secs BETWEEN 60 AND 28800, false) THEN 'duration'
    WHEN NOT coalesce(mph IS NULL OR mph BETWEEN 1 AND 80, false) THEN 'speed'
    WHEN NOT coalesce(fare_per_mile IS NULL OR fare_per_mile BETWEEN 0.5 AND 20, false) THEN 'fare_per_mile'
    WHEN NOT coalesce(abs(total_amount - (coalesce(fare_amount, 0) + coalesce(tip_amount, 0)
      + coalesce(tolls_amount, 0) + coalesce(extra, 0) + coalesce(mta_tax, 0)
      + coalesce(improvement_surcharge, 0) + coalesce(congestion_surcharge, 0)
      + coalesce(cbd_congestion_fee, 0) + coalesce(Airport_fee, 0))) < 0.01, false) THEN 'total_mismatch'
    END AS rule
  FROM f)
SELECT *, CASE WHEN rule IS NULL THEN {_KEY_SQL} END AS k FROM o
"""

_GREEN_OUTCOME_SQL = f"""
WITH s AS (SELECT *, true AS valid FROM ({STAGE_GREEN_SQL})),
d AS (
  SELECT *, coalesce(payment_type_id, 5) AS pay,
         TRY_CAST(round(trip_distance, 2) AS DECIMAL(10,2)) AS r_dist,
         TRY_CAST(round(fare_amount, 2) AS DECIMAL(10,2)) AS r_fare,
         TRY_CAST(round(coalesce(tip_amount, 0), 2) AS DECIMAL(10,2)) AS r_tip,
         TRY_CAST(round(coalesce(tolls_amount, 0), 2) AS DECIMAL(10,2)) AS r_tolls,
         TRY_CAST(round(extra, 2) AS DECIMAL(10,2)) AS r_extra,
         TRY_CAST(round(mta_tax, 2) AS DECIMAL(10,2)) AS r_mta,
         TRY_CAST(round(improvement_surcharge, 2) AS DECIMAL(10,2)) AS r_imp,
         TRY_CAST(round(congestion_surcharge, 2) AS DECIMAL(10,2)) AS r_cong,
         TRY_CAST(round(cbd_congestion_fee, 2) AS DECIMAL(10,2)) AS r_cbd,
         TRY_CAST(round(total_amount, 2) AS DECIMAL(10,2)) AS r_total,
         date_diff('second', date_trunc('second', pickup_datetime),
                   date_trunc('second', dropoff_datetime)) AS secs
  FROM s),
f AS (
  SELECT *, CASE WHEN r_dist > 0 AND secs > 0 THEN CAST(r_dist AS DOUBLE) / (secs / 3600.0::DOUBLE) END AS mph,
         CASE WHEN r_dist > 0 THEN CAST(r_fare AS DOUBLE) / CAST(r_dist AS DOUBLE) END AS fpm
  FROM d),
o AS (
  SELECT *, CASE
    WHEN NOT coalesce(pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL
                      AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
                      AND trip_type_id IS NOT NULL, false) THEN 'required_missing'
    WHEN NOT coalesce(pickup_datetime >= TIMESTAMP '2021-01-01 00:00:00', false) THEN 'before_2021'
    WHEN NOT coalesce(trip_distance >= 0 AND fare_amount >= 0 AND total_amount >= 0, false) THEN 'negative'
    WHEN NOT coalesce(passenger_count BETWEEN 1 AND 8, false) THEN 'passengers'
    WHEN NOT coalesce(pickup_datetime < dropoff_datetime, false) THEN 'time_order'
    WHEN NOT coalesce(pickup_datetime < TIMESTAMP '2026-07-01 00:00:00'
                      AND dropoff_datetime < TIMESTAMP '2026-07-01 00:00:00', false) THEN 'future'
    WHEN NOT coalesce(r_dist <= 100, false) THEN 'distance'
    WHEN NOT coalesce(secs BETWEEN 60 AND 28800, false) THEN 'duration'
    WHEN NOT coalesce(mph IS NULL OR (r_dist * 3600 >= secs AND r_dist * 3600 <= secs * 80), false) THEN 'speed'
    WHEN NOT coalesce(fpm IS NULL OR (r_fare >= r_dist * 0.5 AND r_fare <= r_dist * 20), false) THEN 'fare_per_mile'
    WHEN NOT coalesce(r_total = coalesce(r_fare, 0) + r_tip + r_tolls + coalesce(r_extra, 0)
      + coalesce(r_mta, 0) + coalesce(r_imp, 0) + coalesce(r_cong, 0) + coalesce(r_cbd, 0), false)
      THEN 'total_mismatch'
    END AS rule
  FROM f)
SELECT * REPLACE (pay AS payment_type_id, r_tip AS tip_amount),
       CASE WHEN rule IS NULL THEN md5(concat_ws('-',
    coalesce(CAST(VendorID AS VARCHAR), '_null_'), coalesce(CAST(pay AS VARCHAR), '_null_'),
    coalesce(CAST(epoch_us(pickup_datetime) AS VARCHAR), '_null_'),
    coalesce(CAST(epoch_us(dropoff_datetime) AS VARCHAR), '_null_'),
    coalesce(CAST(passenger_count AS VARCHAR), '_null_'),
    coalesce(CAST(CAST(round(CAST(r_tip AS DOUBLE) * 1e8) AS BIGINT) AS VARCHAR), '_null_'),
    coalesce(CAST(PULocationID AS VARCHAR), '_null_'), coalesce(CAST(DOLocationID AS VARCHAR), '_null_'),
    coalesce(CAST(CAST(round(fpm * 1e8) AS BIGINT) AS VARCHAR), '_null_'))) END AS k
FROM o
"""


def _funnel_sql(service: str, outcome_sql: str, unparsed_sql: str | None) -> str:
    names = _OUTCOME_NAMES + (", ('unparsed')" if unparsed_sql else "")
    unparsed = f"UNION ALL SELECT 'unparsed', count(*) FROM ({unparsed_sql})" if unparsed_sql else ""
    return f"""
WITH o AS ({outcome_sql}),
c AS (SELECT CASE WHEN rule IS NOT NULL THEN rule
                  WHEN count(*) OVER (PARTITION BY k) > 1 THEN 'repeated_key' ELSE 'kept' END AS outcome
      FROM o),
n AS (SELECT outcome, count(*) AS rows FROM c GROUP BY outcome {unparsed})
SELECT '{service}' AS service, l.outcome, coalesce(n.rows, 0) AS rows
FROM (VALUES {names}) AS l(outcome) LEFT JOIN n USING (outcome)
"""


_GREEN_UNPARSED_SQL = """SELECT * FROM green_trip_records
WHERE NOT CASE WHEN json_valid(record) THEN json_type(record) = 'OBJECT' ELSE false END"""

REJECTION_FUNNEL_SQL = _union_all(_funnel_sql("yellow", _YELLOW_OUTCOME_SQL, None),
                                  _funnel_sql("green", _GREEN_OUTCOME_SQL, _GREEN_UNPARSED_SQL))


def _quarantine_sql(service: str, outcome_sql: str, record: str) -> str:
    return f"""
WITH o AS ({outcome_sql}),
c AS (SELECT *, CASE WHEN rule IS NOT NULL THEN rule
                     WHEN count(*) OVER (PARTITION BY k) > 1 THEN 'repeated_key' END AS reason
      FROM o)
SELECT '{service}' AS service, source_file, reason, pickup_datetime, dropoff_datetime,
       PULocationID, DOLocationID, CAST(trip_distance AS DOUBLE) AS trip_distance,
       CAST(total_amount AS DOUBLE) AS total_amount, {record} AS record
FROM c WHERE reason IS NOT NULL
"""


_GREEN_OUTCOME_WITH_TEXT_SQL = _GREEN_OUTCOME_SQL.replace(
    f"WITH s AS (SELECT *, true AS valid FROM ({STAGE_GREEN_SQL})),",
    f"WITH s AS (SELECT *, true AS valid FROM ({stage_green_sql(', record AS record_text')})),")

REJECTED_TRIP_QUARANTINE_SQL = _union_all(
    _quarantine_sql("yellow", _YELLOW_OUTCOME_SQL, "CAST(NULL AS VARCHAR)"),
    _quarantine_sql("green", _GREEN_OUTCOME_WITH_TEXT_SQL, "record_text"),
    f"""SELECT 'green' AS service, source_file, 'unparsed' AS reason,
               CAST(NULL AS TIMESTAMP) AS pickup_datetime, CAST(NULL AS TIMESTAMP) AS dropoff_datetime,
               CAST(NULL AS INTEGER) AS PULocationID, CAST(NULL AS INTEGER) AS DOLocationID,
               CAST(NULL AS DOUBLE) AS trip_distance, CAST(NULL AS DOUBLE) AS total_amount, record
        FROM ({_GREEN_UNPARSED_SQL})""")
