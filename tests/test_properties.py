"""Properties that hold on any input: every row is accounted for, keys are unique,
and the number of shuffle partitions does not change results."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from hackney.operators import staging
from hackney.operators.facts import build_fact
from hackney.plans import facts
from hackney.sources.tables import read_table
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_funnel_accounts_for_every_record_and_kept_equals_the_fact(spark, folder):
    d = data_dir(folder)
    funnel = {(r.service, r.outcome): r.rows for r in facts.rejection_funnel(spark, d).collect()}
    for service in ("yellow", "green"):
        total = pq.ParquetFile(f"{d}/{service}_trip_records.parquet").metadata.num_rows
        assert sum(v for (s, _), v in funnel.items() if s == service) == total
        fact = facts.yellow_fact_build(spark, d) if service == "yellow" else facts.green_fact_build(spark, d)
        assert funnel[(service, "kept")] == fact.count()
    quarantined = facts.rejected_trip_quarantine(spark, d).groupBy("service").count().collect()
    for row in quarantined:
        assert row["count"] == sum(v for (s, o), v in funnel.items() if s == row.service and o != "kept")


@pytest.mark.parametrize("service", ["yellow", "green"])
def test_fact_keys_are_unique(spark, service):
    d = data_dir("sf0.01")
    fact = facts.yellow_fact_build(spark, d) if service == "yellow" else facts.green_fact_build(spark, d)
    ids = [r[0] for r in fact.select(f"{service}_id").collect()]
    assert len(ids) == len(set(ids))


def test_shuffle_partitioning_does_not_change_the_fact(spark):
    raw = read_table(spark, data_dir("sf0.01"), "yellow_trip_records")
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
            results.append(sorted(tuple(r) for r in build_fact(staging.stage_yellow(raw.repartition(int(n))),
                                                               "yellow").collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert results[0] == results[1]
