"""The trip warehouse: stored facts and dimensions that reports read.

Facts are built from the raw feeds, stored by pickup month and read back, so every report
scans compact typed Parquet with partition pruning instead of cleansing the feeds again.
They outlive the session: the next one reads them as they are, and builds anew only if the
landed files, the moment of judgement or the rules have changed. Dimensions are small
stored tables; the planner's own size statistics turn joins against them into broadcasts
without any unchecked hint.

Facts lie in the folder that ``hackney.session.warehouse_root`` names, one subfolder per
source dataset; other tables under the application's checkpoint folder.
"""

from __future__ import annotations

import os
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hackney.functions.columns import file_month, money
from hackney.operators import dimensions, staging
from hackney.operators.facts import build_fact
from hackney.operators.file_loads import rows_by_file
from hackney.operators.month_tables import MONTH, MonthTable, Version
from hackney.operators.rules import SERVICES
from hackney.session import configure, dataset_tag, fit_shuffles, warehouse_root, work_dir
from hackney.sources.files import data_files
from hackney.sources.tables import TRIP_TABLES, raw_trips, read_table, table_path

# The jobs over landed tables judge "future" times as of this moment, so that their results
# can be repeated. Set hackney.asOf in the session to load later trips through them; the
# operators themselves use the current time unless told otherwise.
LANDED_AS_OF = "2026-07-01 00:00:00"

# Part of what a stored fact depends on: raise it whenever a rule or a column changes.
FACT_RULES = 1

MONEY = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge",
         "total_amount", "congestion_surcharge", "cbd_congestion_fee", "Airport_fee"]

TRIP_COLUMNS = ["service", "trip_id", "DateID", "pickup_datetime", "dropoff_datetime", "VendorID",
                "payment_type_id", "RatecodeID", "trip_type_id", "store_and_fwd_flag",
                "PULocationID", "DOLocationID", "passenger_count", "trip_distance", *MONEY,
                "trip_minutes", "trip_hours", "mph", "fare_per_mile", "fare"]


class TripWarehouse:
    """Facts and dimensions derived from one folder of landed tables."""

    def __init__(self, spark: SparkSession, data_dir: str, as_of: str | None = None,
                 root: str | None = None):
        self.spark = configure(spark)
        self.data_dir = data_dir
        self.as_of = as_of
        self.root = root or work_dir(spark, "warehouse", dataset_tag(data_dir))
        self.durable = f"{root or warehouse_root(spark)}/{dataset_tag(data_dir)}"
        self._frames: dict[str, DataFrame] = {}
        self._lock = threading.RLock()

    def _frame(self, key: str, make) -> DataFrame:
        """One DataFrame per table for the session, so file listings and schemas are read once."""
        with self._lock:
            if key not in self._frames:
                self._frames[key] = make()
            return self._frames[key]

    # Sources -----------------------------------------------------------
    def landed(self, name: str) -> dict[str, list[int]]:
        """The files that a landed table has now."""
        return data_files(self.spark, table_path(self.data_dir, name))

    def table(self, name: str) -> DataFrame:
        return self._frame(f"source:{name}", lambda: read_table(self.spark, self.data_dir, name))

    def raw(self, service: str) -> DataFrame:
        files = self.landed(TRIP_TABLES[service])
        fit_shuffles(self.spark, sum(size for size, _ in files.values()))
        return self._frame(f"raw:{service}:{sorted(files.items())}", lambda: raw_trips(self.spark, self.data_dir, service))

    def staged(self, service: str) -> DataFrame:
        return staging.stage(self.raw(service), service)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    # Stored tables -----------------------------------------------------
    def _stored(self, name: str, build) -> DataFrame:
        """A table written by ``build`` on first use, then read back once."""
        def make() -> DataFrame:
            build(self.path(name))
            return self.spark.read.parquet(self.path(name))
        return self._frame(f"stored:{name}", make)

    def fact_table(self, service: str, name: str = "current") -> MonthTable:
        """Where a service's facts are stored; facts of every name share their files."""
        return MonthTable(self.spark, f"{self.durable}/{service}_fact", name)

    def kept(self, service: str, name: str, rows, rebuild: bool = False, sources: dict | None = None, **choice) -> Version:
        """The stored version called ``name`` if it fits what has landed, else one built from ``rows()``.

        ``choice`` holds further settings that the rows depend on.
        """
        with self._lock:
            table = self.fact_table(service, name)
            settings = {"as_of": self.as_of, "rules": FACT_RULES, "landed": self.landed(TRIP_TABLES[service]), **choice}
            version = None if rebuild else table.version()
            if version is None or version.settings != settings:
                version = table.publish(table.build(rows(), sources, settings, arranged=True))
            return version

    def rows_of(self, service: str, version: Version, months: list[str] | None = None) -> DataFrame:
        """A stored version's rows with the fact's own columns."""
        svc, table = SERVICES[service], self.fact_table(service)
        key = f"{service}:{sorted(version.folders.items())}:{months}"
        return self._frame(key, lambda: table.read(version, months)).select(*svc.fact_columns)

    def fact_version(self, service: str, rebuild: bool = False) -> Version:
        """The full build of a service's fact over everything landed."""
        return self.kept(service, "current", lambda: build_fact(self.staged(service), service, self.as_of, keep=[MONTH]), rebuild)

    def fact(self, service: str) -> DataFrame:
        return self.rows_of(service, self.fact_version(service))

    def version_before(self, service: str, month: str) -> Version:
        """The fact built only from files of months before ``month`` (YYYY-MM-DD)."""
        def rows() -> DataFrame:
            staged = self.staged(service).where(file_month("source_file") < F.lit(month).cast("date"))
            return build_fact(staged, service, self.as_of, keep=[MONTH])

        return self.kept(service, f"before-{month}", rows)

    def version_by_file(self, service: str, without: list[str]) -> Version:
        """The fact after loading all files but some one by one, each trip with the files that brought it."""
        staged, left_out = self.staged(service), F.col("source_file").isin(without)
        files = self.raw(service).where(~left_out).select("source_file").distinct().collect()
        return self.kept(service, "by-file", lambda: rows_by_file(staged.where(~left_out), service, self.as_of),
                         sources={r.source_file: {} for r in files}, without=without)

    def zone_best_match(self) -> DataFrame:
        def build(path: str) -> None:
            dims = dimensions.zone_best_match(self.table("taxi_zones"), self.table("boroughs"))
            dims.coalesce(1).write.mode("overwrite").parquet(path)

        return self._stored("zone_best_match", build)

    def trips(self, services: tuple[str, ...] = ("yellow", "green")) -> DataFrame:
        """Both facts as one relation tagged by ``service``, money as two-decimal values."""
        out = None
        for service in services:
            df = trip_rows(self.fact(service), service)
            out = df if out is None else out.unionByName(df)
        return out


def trip_rows(fact: DataFrame, service: str) -> DataFrame:
    """One fact in the shared trip layout; yellow money is rounded half-up to cents.

    ``fare`` keeps the fare as charged, for means and quantiles.
    """
    svc = SERVICES[service]
    cols = {
        "service": F.lit(service),
        "trip_id": F.col(svc.id_col),
        "trip_distance": F.col("trip_distance").cast("double"),
        "fare": F.col("fare_amount").cast("double"),
        "trip_type_id": F.col("trip_type_id") if "trip_type_id" in fact.columns
        else F.lit(None).cast("int"),
    }
    for c in MONEY:
        cols[c] = money(c) if c in fact.columns else F.lit(None).cast("decimal(10,2)")
    passthrough = [c for c in TRIP_COLUMNS if c not in cols]
    return fact.select(*[cols[c].alias(c) if c in cols else F.col(c) for c in TRIP_COLUMNS
                         if c in cols or c in passthrough])


_REGISTRY: dict[tuple[str, str, str], TripWarehouse] = {}
_REGISTRY_LOCK = threading.Lock()


def warehouse(spark: SparkSession, data_dir: str, as_of: str | None = None) -> TripWarehouse:
    """The session's warehouse for ``data_dir`` (one per application and folder)."""
    as_of = as_of or spark.conf.get("hackney.asOf", LANDED_AS_OF)
    norm = os.path.abspath(data_dir) if "://" not in data_dir else data_dir
    key = (spark.sparkContext.applicationId, norm, as_of)
    with _REGISTRY_LOCK:
        if key not in _REGISTRY:
            _REGISTRY[key] = TripWarehouse(spark, data_dir, as_of)
        return _REGISTRY[key]
