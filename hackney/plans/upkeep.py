"""Jobs that keep stored facts, totals and check results current as files arrive.

Every function takes ``(spark, data_dir)``, starts from the state that its description
names, brings it up to date and returns the result. The steps themselves are in
``hackney.operators`` and also serve a warehouse that is extended day by day.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hackney.functions.columns import file_month
from hackney.functions.literals import inline_table
from hackney.operators.checks import record_run
from hackney.operators.file_loads import load_files, pending_files, withdraw_file
from hackney.operators.month_tables import MONTH, MonthTable, Version
from hackney.operators.rules import SERVICES
from hackney.operators.zone_totals import read_totals, refresh_totals
from hackney.plans.facts import INCREMENTAL_SPLIT, incremental_version
from hackney.plans.quality import check_suite
from hackney.plans.warehouse import TripWarehouse, warehouse

FAULTY_FILE = "yellow_tripdata_2024-03.parquet"


def warehouse_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every file that the warehouse does not hold yet, and report what each one changed.

    The facts first hold all files but the pending ones. Each service's pending files are
    then loaded in one pass and recorded with the facts.
    """
    wh = warehouse(spark, data_dir)
    log = []
    for service in SERVICES:
        pending = pending_files(wh.table("landing_files"), wh.table("loaded_files"), f"{service}_tripdata")
        stored = wh.version_by_file(service, list(pending))
        table = wh.fact_table(service, "refreshed")
        done = table.publish(refresh_fact(wh, service, stored))
        log += [(service, name, *(done.sources[name][c] for c in ("reason", "records", "kept", "replaced", "fact_rows")))
                for name in pending]
    return inline_table(spark, log, "service string, file_name string, reason string, records bigint, kept bigint, "
                                    "replaced bigint, fact_rows bigint")


def refresh_fact(wh: TripWarehouse, service: str, stored: Version) -> Version:
    """A service's fact with the files that are listed but not yet held; ``stored`` itself if there are none."""
    files = pending_files(wh.table("landing_files"), wh.table("loaded_files"), f"{service}_tripdata", stored)
    return load_files(wh.fact_table(service), stored, wh.raw(service), wh.staged(service), service, files, wh.as_of)


def file_withdrawal(spark: SparkSession, data_dir: str) -> DataFrame:
    """The yellow fact after one faulty monthly file has been taken back out."""
    wh = warehouse(spark, data_dir)
    table, stored = wh.fact_table("yellow", "withdrawn"), wh.version_by_file("yellow", [])
    version = withdraw_file(table, stored, wh.staged("yellow"), "yellow", FAULTY_FILE, wh.as_of)
    return wh.rows_of("yellow", table.publish(version))


def zone_day_totals_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily totals per pickup zone, stored for the older facts and refreshed after two loads.

    The yellow load brings late trips and replaces others; the green one only adds trips.
    """
    wh = warehouse(spark, data_dir)
    totals = MonthTable(spark, f"{wh.durable}/zone_day_totals", f"refresh-{uuid.uuid4().hex}", "day")
    tables = {service: wh.fact_table(service) for service in SERVICES}
    before = {s: (table, wh.version_before(s, INCREMENTAL_SPLIT)) for s, table in tables.items()}
    stored = totals.publish(refresh_totals(totals, None, before))
    after = {"yellow": incremental_version(wh, "yellow", late="merge"), "green": incremental_version(wh, "green")}
    current = refresh_totals(totals, stored, {s: (table, after[s]) for s, table in tables.items()})
    return read_totals(totals, totals.publish(current))


def fact_month_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months in which the incrementally loaded facts differ from full builds, and their rows after the repair."""
    wh = warehouse(spark, data_dir)
    out = []
    for service, svc in SERVICES.items():
        table, stored, full = wh.fact_table(service, "repaired"), incremental_version(wh, service), wh.fact_version(service)
        months = month_differences(table, stored, full, svc.id_col).collect()
        repaired = table.publish(table.take_months(stored, full, [m.month for m in months if m.missing or m.surplus]))
        out += [(service, m.month, m.stored, m.missing, m.surplus, bool(m.missing or m.surplus), repaired.rows.get(m.month, 0))
                for m in months]
    return inline_table(spark, out, "service string, month date, stored bigint, missing bigint, surplus bigint, "
                                    "repaired boolean, rows_after bigint")


def month_differences(table: MonthTable, stored: Version, full: Version, key: str) -> DataFrame:
    """By month: rows of ``stored``, those of ``full`` that it lacks, and those that it has beyond ``full``.

    Trip keys are hexadecimal text; as bytes, half as much is shuffled.
    """
    sides = [table.read(version).select(MONTH, F.unhex(key).alias(key), F.lit(here).alias("stored"), F.lit(not here).alias("full"))
             for version, here in ((stored, True), (full, False))]
    keys = sides[0].unionByName(sides[1]).groupBy(MONTH, key).agg(F.max("stored").alias("stored"), F.max("full").alias("full"))
    return keys.groupBy(F.col(MONTH).cast("string").alias("month")).agg(
        F.count_if("stored").alias("stored"), F.count_if(~F.col("stored")).alias("missing"),
        F.count_if(~F.col("full")).alias("surplus"))


def check_results_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality suite's results before and after the incremental loads, each run beside the one before.

    Both loads and both runs read the green records. Parsing these takes longer than all else that is done
    with them, so they are parsed once and kept on disk; Spark reads them from there whenever they are staged again.
    """
    wh = warehouse(spark, data_dir)
    parsed = wh.staged("green").persist(StorageLevel.DISK_ONLY)
    path = wh.path(f"check_history-{uuid.uuid4().hex}")
    early = file_month("source_file") < F.lit(INCREMENTAL_SPLIT).cast("date")
    first = {s: wh.rows_of(s, wh.version_before(s, INCREMENTAL_SPLIT)) for s in SERVICES}
    first |= {f"{s}_source": wh.staged(s).where(early) for s in SERVICES}
    record_run(check_suite(wh, first), path)
    second = {s: wh.rows_of(s, incremental_version(wh, s)) for s in SERVICES} | {f"{s}_source": wh.staged(s) for s in SERVICES}
    record_run(check_suite(wh, second), path)
    parsed.unpersist()
    return spark.read.parquet(path).select("run", "run_at", "model", "column_name", "check_type", "failures", "passed",
                                           "previous_failures", "change")
