"""Library operators that no registered job covers on its own.

The rows and files below are made up for the tests.
"""

from __future__ import annotations

import os
import uuid

from hackney.operators import checks
from hackney.sources import codes
from hackney.sources.tables import load_zone_seed


def test_zone_seed_keeps_na_as_a_value(spark, scratch):
    path = os.path.join(scratch, f"zones-{uuid.uuid4().hex}.csv")
    with open(path, "w") as f:
        f.write('"LocationID","Borough","Zone","service_zone"\n')
        f.write('1,"EWR","Newark Airport","EWR"\n')
        f.write('264,"Unknown","N/A","N/A"\n')
        f.write('265,"N/A","Outside the city","N/A"\n')
        f.write('7,"Queens","Astoria, North","Boro Zone"\n')
    rows = {r.location_id: r for r in load_zone_seed(spark, path).collect()}
    assert rows[264].zone == "N/A" and rows[265].borough == "N/A"
    assert rows[7].zone == "Astoria, North"


def test_new_dimension_keys_treats_an_empty_target_as_load_all(spark):
    src = codes.dim_vendor(spark)
    empty = src.limit(0)
    assert codes.new_dimension_keys(src, empty, "vendor_id").count() == 4
    assert [r.vendor_id for r in codes.new_dimension_keys(src, src.where("vendor_id <= 2"), "vendor_id")
            .orderBy("vendor_id").collect()] == [6, 7]


def test_id_range_check_uses_lookup_bounds_and_passes_on_empty_lookup(spark):
    df = spark.createDataFrame([(0,), (1,), (5,), (9,), (None,)], "zone_id int")
    lookup = spark.createDataFrame([(1,), (3,), (8,)], "location_id int")
    out = sorted(r.zone_id for r in checks.unique_id_in_range(df, "zone_id", lookup, "location_id").collect())
    assert out == [0, 9]
    assert checks.unique_id_in_range(df, "zone_id", lookup.limit(0), "location_id").count() == 0


def test_generic_checks_return_violating_rows(spark):
    df = spark.createDataFrame([(1, "Y", 5.0), (1, "n", -1.0), (2, None, None), (None, "N", 120.0)],
                               "k int, flag string, x double")
    assert checks.not_null(df, "k").count() == 1
    assert [tuple(r) for r in checks.unique(df, "k").collect()] == [(1, 2)]
    assert [tuple(r) for r in checks.accepted_values(df, "flag", ["Y", "N"]).collect()] == [("n", 1)]
    assert checks.expression_is_true(df, "x >= 0").count() == 1
    assert checks.between(df, "x", 0, 100).count() == 2
    assert checks.between(df, "x", 0, 100, row_condition="k = 1").count() == 1
    assert checks.between(df, "x", 5, None, strictly=True).count() == 2
    parent = spark.createDataFrame([(1,)], "k int")
    assert checks.relationships(df, "k", parent, "k").count() == 1
