"""Quality jobs over the facts and the staged sources.

Every function takes ``(spark, data_dir)`` and returns its result. Facts are
the stored full builds; sources are the staged raw records.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hackney.functions.columns import file_month, month_start
from hackney.operators import checks as C
from hackney.operators.dimensions import borough_dimension, zone_dimension
from hackney.operators.month_tables import MONTH
from hackney.operators.rules import SERVICES
from hackney.plans.facts import GREEN_FACT_SQL, STAGE_GREEN_SQL, STAGE_YELLOW_SQL, YELLOW_FACT_SQL
from hackney.plans.warehouse import TripWarehouse, warehouse
from hackney.sources import codes

MODEL_SERVICE = {"yellow": "yellow", "green": "green", "yellow_source": "yellow",
                 "green_source": "green"}


def _model(wh: TripWarehouse, model: str) -> DataFrame:
    service = MODEL_SERVICE[model]
    return wh.fact(service) if model in C.FACT_MODELS else wh.staged(service)


def _counts(wh: TripWarehouse, model: str, check_types: set[str] | None = None,
            rows: DataFrame | None = None) -> DataFrame:
    """One pass over a model computing the failure count of each selected row-level check."""
    checks = [ch for ch in C.row_checks(model, wh.as_of)
              if check_types is None or ch.check_type in check_types]
    df = _model(wh, model) if rows is None else rows
    zone_cols = [ch.column_name for ch in checks
                 if ch.check_type == "relationships"
                 and C.RELATIONSHIP_COLUMNS[model].get(ch.column_name) == "zone"]
    if zone_cols:
        df = C.with_zone_flags(df, wh.table("taxi_zones"), zone_cols)
    return C.check_counts(df, checks)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def null_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts of every required column on both facts and both staged sources."""
    wh = warehouse(spark, data_dir)
    parts = [_counts(wh, m, {"not_null"}) for m in (*C.FACT_MODELS, *C.SOURCE_MODELS)]
    return _union(parts).select("model", "column_name", F.col("failures").alias("nulls"))


def relationship_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Foreign-key values without a parent in the zone seed or the code tables."""
    wh = warehouse(spark, data_dir)
    zones = wh.table("taxi_zones")
    return _union([C.relationship_detail(wh.fact(m), m, zones) for m in C.FACT_MODELS])


def unaccepted_code_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code values outside each column's accepted list, with row counts."""
    wh = warehouse(spark, data_dir)
    return _union([C.unaccepted_detail(wh.fact(m), m) for m in C.FACT_MODELS])


def expression_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows where a declared row expression is false, per fact and expression."""
    wh = warehouse(spark, data_dir)
    parts = [_counts(wh, m, {"expression_is_true"}) for m in C.FACT_MODELS]
    return _union(parts).select("model", "column_name", F.col("failures").alias("violations"))


def value_range_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows outside each declared inclusive value range, per fact and column."""
    wh = warehouse(spark, data_dir)
    parts = [_counts(wh, m, {"between"}) for m in C.FACT_MODELS]
    return _union(parts).select("model", "column_name", F.col("failures").alias("violations"))


def check_suite(wh: TripWarehouse, models: dict[str, DataFrame] | None = None) -> DataFrame:
    """All declared checks: one pass per table for the row-level ones, plus key uniqueness.

    ``models`` gives other facts and sources to check than the full builds and all that landed.
    """
    models = models or {m: _model(wh, m) for m in (*C.FACT_MODELS, *C.SOURCE_MODELS)}
    parts = [_counts(wh, m, rows=rows) for m, rows in models.items()]
    # Trip keys are hexadecimal text; as bytes, half as much is grouped and shuffled.
    keys = {m: models[m].select(F.unhex(SERVICES[m].id_col).alias(SERVICES[m].id_col)) for m in C.FACT_MODELS}
    parts += [C.unique_failures(keys[m], m, SERVICES[m].id_col) for m in C.FACT_MODELS]
    return _union(parts).withColumn("passed", F.col("failures") == 0)


def quality_check_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the suite, store its result table, and return it."""
    wh = warehouse(spark, data_dir)
    path = wh.path(f"check_results/run-{uuid.uuid4().hex}")
    check_suite(wh).coalesce(1).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select("model", "column_name", "check_type", "failures", "passed")


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL and repeated keys of every stored fact and dimension."""
    wh = warehouse(spark, data_dir)
    models = {"yellow": wh.fact("yellow"), "green": wh.fact("green"),
              "zone": zone_dimension(wh.table("taxi_zones"), wh.table("boroughs")),
              "borough": borough_dimension(wh.table("boroughs"), wh.zone_best_match()), "vendor": codes.dim_vendor(spark),
              "payment_type": codes.dim_payment_type(spark), "rate_code": codes.dim_rate_code(spark),
              "trip_type": codes.dim_trip_type(spark)}
    keys = {"zone": "location_id"}
    return _union([C.primary_key(df, keys.get(m, f"{m}_id")).select(
        F.lit(m).alias("model"), F.lit(keys.get(m, f"{m}_id")).alias("column_name"), "rows", "null_keys",
        "repeated_keys", "passed") for m, df in models.items()])


def fact_partition_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files, bytes, rows and pickup range stored under each month of each fact."""
    wh = warehouse(spark, data_dir)
    parts = []
    for service in ("yellow", "green"):
        stored = wh.fact_table(service).read(wh.fact_version(service))
        per_file = stored.groupBy(F.col(MONTH).alias("month"), "_metadata.file_path", "_metadata.file_size").agg(
            F.count(F.lit(1)).alias("n"), F.min("pickup_datetime").alias("first"), F.max("pickup_datetime").alias("last"))
        parts.append(per_file.groupBy("month").agg(
            F.count(F.lit(1)).alias("files"), F.sum("file_size").alias("bytes"), F.sum("n").alias("rows"),
            F.min("first").alias("min_pickup"), F.max("last").alias("max_pickup")).select(F.lit(service).alias("service"), "*"))
    return _union(parts)


def zone_id_in_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged location ids outside the zone seed's id range, per service, column and value."""
    wh = warehouse(spark, data_dir)
    zones = wh.table("taxi_zones")
    lo, hi = C.key_bounds(zones, "location_id")
    out = None
    for service in ("yellow", "green"):
        staged = wh.staged(service)
        for c in ("PULocationID", "DOLocationID"):
            if lo is None:
                part = staged.limit(0)
            else:
                v = F.col(c)
                part = staged.where(v.isNotNull() & ((v < F.lit(lo)) | (v > F.lit(hi))))
            part = (part.groupBy(F.col(c).alias("value")).agg(F.count(F.lit(1)).alias("rows"))
                    .select(F.lit(service).alias("service"), F.lit(c).alias("column_name"),
                            "value", "rows"))
            out = part if out is None else out.unionByName(part)
    return out


def feed_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag trip feeds whose latest loaded pickup is too old for the run time."""
    wh = warehouse(spark, data_dir)
    latest = _union([wh.fact(s).agg(F.max("pickup_datetime").alias("latest_pickup"))
                     .select(F.lit(s).alias("service"), "latest_pickup") for s in ("yellow", "green")])
    return C.freshness(latest, wh.as_of)


def file_month_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of each landed file inside, before and after the month its name gives."""
    wh = warehouse(spark, data_dir)
    out = None
    for service in ("yellow", "green"):
        staged = wh.staged(service)
        m = file_month("source_file")
        pm = month_start("pickup_datetime")
        part = staged.groupBy("source_file").agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(pm == m).alias("in_month"),
            F.count_if(pm < m).alias("earlier"),
            F.count_if(pm > m).alias("later"),
            F.min("pickup_datetime").alias("min_pickup"),
            F.max("pickup_datetime").alias("max_pickup"))
        part = part.select(F.lit(service).alias("service"), "source_file", "rows", "in_month",
                           "earlier", "later", "min_pickup", "max_pickup")
        out = part if out is None else out.unionByName(part)
    return out


# Reference SQL (DuckDB dialect, tables registered as views under their names).

_MODEL_SQL = {"yellow": YELLOW_FACT_SQL, "green": GREEN_FACT_SQL,
              "yellow_source": STAGE_YELLOW_SQL, "green_source": STAGE_GREEN_SQL}


def _union_all(parts: list[str]) -> str:
    return " UNION ALL ".join(f"SELECT * FROM ({p})" for p in parts)


NULL_VIOLATIONS_SQL = _union_all([
    f"SELECT '{m}' AS model, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS nulls "
    f"FROM ({_MODEL_SQL[m]})"
    for m in (*C.FACT_MODELS, *C.SOURCE_MODELS) for c in C.NOT_NULL_COLUMNS[m]])

_CODE_KEYS = {name: ", ".join(str(k) for k in codes.label_map(name))
              for name in ("vendor", "rate_code", "payment_type", "trip_type")}


def _parent_sql(parent: str) -> str:
    if parent == "zone":
        return "SELECT location_id FROM taxi_zones"
    return f"SELECT unnest([{_CODE_KEYS[parent]}])"


RELATIONSHIP_VIOLATIONS_SQL = _union_all([
    f"SELECT '{m}' AS model, '{c}' AS column_name, CAST({c} AS INTEGER) AS value, count(*) AS rows "
    f"FROM ({_MODEL_SQL[m]}) WHERE {c} IS NOT NULL AND {c} NOT IN ({_parent_sql(p)}) GROUP BY {c}"
    for m in C.FACT_MODELS for c, p in C.RELATIONSHIP_COLUMNS[m].items()])


def _sql_list(values) -> str:
    return ", ".join(f"'{v}'" if isinstance(v, str) else str(v) for v in values)


UNACCEPTED_CODE_VALUES_SQL = _union_all([
    f"SELECT '{m}' AS model, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, count(*) AS rows "
    f"FROM ({_MODEL_SQL[m]}) WHERE {c} IS NOT NULL AND {c} NOT IN ({_sql_list(v)}) GROUP BY {c}"
    for m in C.FACT_MODELS for c, v in C.ACCEPTED_VALUES[m].items()])


def _total_expression(model: str) -> str:
    parts = " + ".join(C.TOTAL_PARTS[model]) + (" + coalesce(Airport_fee, 0)" if model == "yellow" else "")
    return f"abs(total_amount - ({parts})) < 0.01"


_EXPRESSIONS = {m: [("pickup_datetime", "pickup_datetime <= TIMESTAMP '2026-07-01 00:00:00'"),
                    ("dropoff_datetime", "dropoff_datetime <= TIMESTAMP '2026-07-01 00:00:00'"),
                    ("total_amount", _total_expression(m))] for m in C.FACT_MODELS}

EXPRESSION_VIOLATIONS_SQL = _union_all([
    f"SELECT '{m}' AS model, '{c}' AS column_name, count(*) FILTER (WHERE NOT ({e})) AS violations "
    f"FROM ({_MODEL_SQL[m]})"
    for m in C.FACT_MODELS for c, e in _EXPRESSIONS[m]])


def _range_sql(c: str, lo, hi) -> str:
    if hi is None:
        return f"{c} >= {lo}"
    return f"{c} BETWEEN {lo} AND {hi}"


VALUE_RANGE_VIOLATIONS_SQL = _union_all([
    f"SELECT '{m}' AS model, '{c}' AS column_name, "
    f"count(*) FILTER (WHERE NOT ({_range_sql(c, lo, hi)})) AS violations FROM ({_MODEL_SQL[m]})"
    for m in C.FACT_MODELS for c, lo, hi in C._value_ranges(m)])

_RELATIONSHIP_CHECKS = _union_all([f"SELECT '{m}' AS model, '{c}' AS column_name"
                                   for m in C.FACT_MODELS for c in C.RELATIONSHIP_COLUMNS[m]])
_ACCEPTED_CHECKS = _union_all([f"SELECT '{m}' AS model, '{c}' AS column_name"
                               for m in C.FACT_MODELS for c in C.ACCEPTED_VALUES[m]])

QUALITY_CHECK_SUITE_SQL = f"""
WITH r AS ({RELATIONSHIP_VIOLATIONS_SQL}), a AS ({UNACCEPTED_CODE_VALUES_SQL}),
checks AS (
  SELECT model, column_name, 'not_null' AS check_type, nulls AS failures FROM ({NULL_VIOLATIONS_SQL})
  UNION ALL
  SELECT l.model, l.column_name, 'relationships', coalesce(sum(r.rows), 0)
  FROM ({_RELATIONSHIP_CHECKS}) l LEFT JOIN r USING (model, column_name) GROUP BY ALL
  UNION ALL
  SELECT l.model, l.column_name, 'accepted_values', coalesce(sum(a.rows), 0)
  FROM ({_ACCEPTED_CHECKS}) l LEFT JOIN a USING (model, column_name) GROUP BY ALL
  UNION ALL
  SELECT model, column_name, 'expression_is_true', violations FROM ({EXPRESSION_VIOLATIONS_SQL})
  UNION ALL
  SELECT model, column_name, 'between', violations FROM ({VALUE_RANGE_VIOLATIONS_SQL})
  UNION ALL
  SELECT 'yellow', 'yellow_id', 'unique', count(*) FROM (
    SELECT yellow_id FROM ({YELLOW_FACT_SQL}) WHERE yellow_id IS NOT NULL
    GROUP BY yellow_id HAVING count(*) > 1)
  UNION ALL
  SELECT 'green', 'green_id', 'unique', count(*) FROM (
    SELECT green_id FROM ({GREEN_FACT_SQL}) WHERE green_id IS NOT NULL
    GROUP BY green_id HAVING count(*) > 1))
SELECT model, column_name, check_type, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed
FROM checks
"""

ZONE_ID_IN_RANGE_SQL = _union_all([
    f"SELECT '{s}' AS service, '{c}' AS column_name, {c} AS value, count(*) AS rows "
    f"FROM ({sql}) WHERE {c} IS NOT NULL AND ({c} < (SELECT min(location_id) FROM taxi_zones) "
    f"OR {c} > (SELECT max(location_id) FROM taxi_zones)) GROUP BY {c}"
    for s, sql in (("yellow", STAGE_YELLOW_SQL), ("green", STAGE_GREEN_SQL))
    for c in ("PULocationID", "DOLocationID")])

FEED_FRESHNESS_SQL = _union_all([
    f"""SELECT '{s}' AS service, latest_pickup,
       CAST(floor(date_diff('second', latest_pickup, TIMESTAMP '2026-07-01 00:00:00') / 86400) AS INTEGER)
           AS lag_days,
       latest_pickup IS NULL OR floor(date_diff('second', latest_pickup,
           TIMESTAMP '2026-07-01 00:00:00') / 86400) > 45 AS stale
FROM (SELECT max(pickup_datetime) AS latest_pickup FROM ({sql}))"""
    for s, sql in (("yellow", YELLOW_FACT_SQL), ("green", GREEN_FACT_SQL))])

_FILE_MONTH = r"CAST(regexp_extract(source_file, '(\d{4}-\d{2})\.parquet$', 1) || '-01' AS DATE)"

FILE_MONTH_RECONCILIATION_SQL = _union_all([
    f"""SELECT '{s}' AS service, source_file, count(*) AS rows,
       count(*) FILTER (WHERE CAST(date_trunc('month', pickup_datetime) AS DATE) = {_FILE_MONTH}) AS in_month,
       count(*) FILTER (WHERE CAST(date_trunc('month', pickup_datetime) AS DATE) < {_FILE_MONTH}) AS earlier,
       count(*) FILTER (WHERE CAST(date_trunc('month', pickup_datetime) AS DATE) > {_FILE_MONTH}) AS later,
       min(pickup_datetime) AS min_pickup, max(pickup_datetime) AS max_pickup
FROM ({sql}) GROUP BY source_file"""
    for s, sql in (("yellow", STAGE_YELLOW_SQL), ("green", STAGE_GREEN_SQL))])
