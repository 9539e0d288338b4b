"""Cleansed, keyed, de-duplicated trip facts.

A trip's key is a hash of the columns that identify it. A key seen more than
once in a batch is ambiguous, and every copy is dropped, not just the extras.

Rows are shuffled once, by pickup date. A key contains its pickup time, so all its copies
meet there, are counted, and can be written by month from where they are. Nothing is
sorted or gathered before that shuffle, so the size of the landed files does not matter.
Keys and measures follow from the other columns and are long, so they are added after it.
Rows are then sorted once, by month first: the order serves the count of copies, later
steps over the files of a trip, and the write by month.
The copies of one key share a task, which sorts them on disk if they exceed its memory.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hackney.functions.columns import month_start, scaled_int, surrogate_key, timestamp_to_micros
from hackney.operators.month_tables import MONTH
from hackney.operators.rules import (
    FACT_BODY,
    KEY_COLUMNS,
    SERVICES,
    Service,
    apply_rules,
    with_measures,
)


def key_parts() -> list[Column]:
    """The key columns rendered so that equal values give equal text in any engine.

    Times become epoch microseconds and the two decimal-valued columns become
    integers at eight decimals; NULL renders as a sentinel, so NULL equals NULL.
    """
    out = []
    for c in KEY_COLUMNS:
        if c in ("pickup_datetime", "dropoff_datetime"):
            out.append(timestamp_to_micros(c))
        elif c in ("tip_amount", "fare_per_mile"):
            out.append(scaled_int(c))
        else:
            out.append(F.col(c))
    return out


def trip_key() -> Column:
    return surrogate_key(key_parts())


def with_keys(df: DataFrame, svc: Service) -> DataFrame:
    """Add the trip key and the pickup date (``DateID``)."""
    return df.withColumns({svc.id_col: trip_key(), "DateID": F.to_date("pickup_datetime")})


def repeated_keys(df: DataFrame, key: str, scope: Sequence[str] = ()) -> DataFrame:
    """Keys (within each scope) that occur more than once, with their counts."""
    return (df.groupBy(*scope, key).agg(F.count(F.lit(1)).alias("_copies"))
            .where(F.col("_copies") > 1))


def drop_ambiguous(df: DataFrame, grouping: Sequence[str]) -> DataFrame:
    """Keep only rows whose values of the ``grouping`` columns occur once; all copies of a repeat go.

    For a group of one row, ``first`` returns that row exactly.
    """
    others = [c for c in df.columns if c not in grouping]
    groups = df.groupBy(*grouping).agg(F.count(F.lit(1)).alias("_copies"),
                                       F.first(F.struct(*others)).alias("_row"))
    return (groups.where(F.col("_copies") == 1)
            .select(*grouping, *[F.col(f"_row.`{c}`").alias(c) for c in others]))


def passing_rows(staged: DataFrame, svc: Service, as_of: str | None = None) -> DataFrame:
    """Staged rows that pass every rule, keyed, before the repeated-key step."""
    return with_keys(apply_rules(staged, svc, as_of), svc)


def build_fact(staged: DataFrame, service: str | Service, as_of: str | None = None,
               scope: Sequence[str] = (), keep: Sequence[str] = ()) -> DataFrame:
    """The cleansed fact of a staged batch.

    ``scope`` limits the repeated-key judgement to groups (for example one
    source file); ``keep`` carries extra columns through to the output, among
    them ``pickup_month`` on request, by which the rows of each task are then sorted.
    """
    svc = SERVICES[service] if isinstance(service, str) else service
    carried = [c for c in dict.fromkeys([*FACT_BODY, *svc.extra_columns, *keep, *scope]) if c != MONTH]
    passing = apply_rules(staged, svc, as_of).select(F.to_date("pickup_datetime").alias("DateID"), *carried)
    measured = with_measures(passing.repartition("DateID")).drop("_secs")
    # Coming from a one-row generator, keys are computed once per row and not in each comparison of the sort.
    keys = F.struct(trip_key().alias(svc.id_col), month_start("DateID").alias(MONTH))
    keyed = measured.select("*", F.inline(F.array(keys)))
    single = drop_ambiguous(keyed, [MONTH, "DateID", svc.id_col, *scope])
    return single.select(*svc.fact_columns, *keep)


def by_trip(rows: DataFrame, key: str) -> WindowSpec:
    """The rows of each trip in the order of their files, as ``build_fact`` leaves them."""
    return Window.partitionBy(*(c for c in (MONTH, "DateID", key) if c in rows.columns)).orderBy("source_file")


def ambiguous_trip_keys(staged: DataFrame, service: str | Service,
                        as_of: str | None = None) -> DataFrame:
    """Keys that passed every rule but occur more than once, with copies and distinct totals."""
    svc = SERVICES[service] if isinstance(service, str) else service
    keyed = passing_rows(staged, svc, as_of)
    return (keyed.groupBy(*KEY_COLUMNS)
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.countDistinct("total_amount").alias("distinct_totals"))
            .where(F.col("copies") > 1)
            .select(F.lit(svc.name).alias("service"), *[
                F.col(c).cast("double").alias(c) if c == "tip_amount" else F.col(c)
                for c in KEY_COLUMNS], "copies", "distinct_totals"))
