"""Daily totals per pickup zone, kept current from what changed in the facts.

All sums are exact, so trips that a load replaced can be subtracted again. A month's
totals are the old ones, minus the files that the fact no longer has, plus its new files.
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hackney.functions.columns import money
from hackney.operators.month_tables import MONTH, MonthTable, Version

KEYS = ["service", "day", "PULocationID"]
MONEY_TOTALS = {"revenue": "total_amount", "fare_total": "fare_amount", "tip_total": "tip_amount"}
SUMS = {"trips": "bigint", **dict.fromkeys(MONEY_TOTALS, "decimal(18,2)"), "distance": "decimal(28,8)", "seconds": "bigint"}


def zone_day_totals(fact: DataFrame, service: str, sign: int = 1) -> DataFrame:
    """Totals of a fact's trips by day and pickup zone; NULL amounts count as 0."""
    parts = {"trips": F.lit(1), **{name: F.coalesce(money(c), F.lit(0)) for name, c in MONEY_TOTALS.items()},
             "distance": F.coalesce(F.col("trip_distance").cast("decimal(18,8)"), F.lit(0)),
             "seconds": F.round(F.col("trip_minutes") * 60).cast("bigint")}
    return (fact.groupBy(F.lit(service).alias("service"), F.col("DateID").alias("day"), "PULocationID")
            .agg(*((F.sum(parts[name]) * sign).cast(kind).alias(name) for name, kind in SUMS.items())))


def refresh_totals(totals: MonthTable, stored: Version | None, facts: dict[str, tuple[MonthTable, Version]]) -> Version:
    """The totals brought up to date with the given version of each service's fact.

    ``sources`` of the result names the fact files counted in, by service. Months whose
    files are all counted already are neither read nor written.
    """
    changes = []
    counted = stored.sources if stored else {}
    for service, (table, fact) in facts.items():
        old = counted.get(service, {})
        for folders, sign in ((table.difference(old, fact.folders), 1), (table.difference(fact.folders, old), -1)):
            if folders:
                changes.append(zone_day_totals(table.read(replace(fact, folders=folders)), service, sign))
    sources = {**counted, **{service: fact.folders for service, (_, fact) in facts.items()}}
    if not changes:
        return replace(stored, sources=sources) if stored else totals.build(_no_totals(totals), sources)
    changed = reduce(DataFrame.unionByName, changes)
    if stored is None:
        return totals.build(_summed(changed), sources)
    months = sorted({m for service, (table, fact) in facts.items() for a, b in (
        (counted.get(service, {}), fact.folders), (fact.folders, counted.get(service, {}))) for m in table.difference(a, b)})
    rows = _summed(totals.read(stored, months).drop(MONTH).unionByName(changed))
    return replace(totals.replace_months(stored, rows, months), sources=sources)


def _summed(parts: DataFrame) -> DataFrame:
    return (parts.groupBy(*KEYS).agg(*(F.sum(name).cast(kind).alias(name) for name, kind in SUMS.items()))
            .where(F.col("trips") > 0))


def _no_totals(totals: MonthTable) -> DataFrame:
    columns = ["service string", "day date", "PULocationID int", *(f"{name} {kind}" for name, kind in SUMS.items())]
    return totals.spark.createDataFrame([], ", ".join(columns))


def read_totals(totals: MonthTable, stored: Version) -> DataFrame:
    """The stored totals, distance and time as plain numbers."""
    return totals.read(stored).select(*KEYS, "trips", *MONEY_TOTALS, F.col("distance").cast("double").alias("distance_total"),
                                      (F.col("seconds") / 60).alias("minutes_total"))
