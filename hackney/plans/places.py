"""Place-graph jobs: borough classes, place coordinates and entity lookups.

Every function takes ``(spark, data_dir)`` and returns its result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hackney.operators import graph as G
from hackney.plans.warehouse import warehouse

# The class of city boroughs in the place graph.
BOROUGH_ROOT = "ent:C100"
# Entities looked up by the coordinates job.
LOOKUP_IDS = ["ent:B300", "ent:B302", "ent:P10000", "ent:P10001", "ent:X999"]


def _triples(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse(spark, data_dir).table("place_triples")


def borough_class_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes reaching the borough root by subclass edges, with depth and direct instances."""
    triples = _triples(spark, data_dir).distinct()
    return G.class_instances(triples, G.class_closure(triples, BOROUGH_ROOT))


def place_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every place located in a city borough with coordinates and English labels."""
    return G.place_coordinates(_triples(spark, data_dir), BOROUGH_ROOT)


def entity_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coordinates and English labels of a fixed list of entities."""
    return G.entity_coordinates(_triples(spark, data_dir), LOOKUP_IDS)
