"""Place-graph queries over a (subject, predicate, object, lang) triple table.

Boroughs are entities that are an instance of a class reaching the borough
root class through subclass edges; places are located in boroughs and carry
``Point(LON LAT)`` coordinates. Triples are treated as a set.

The subclass closure is a breadth-first frontier loop of joins: each round
joins the frontier to the subclass edges and anti-joins what was already
visited, so cycles end the loop and every class keeps its shortest depth. The
visited set is checkpointed to the cluster's checkpoint folder each round,
which keeps the plan short and makes a lost executor recompute one round only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hackney.functions.columns import point_latitude, point_longitude
from hackney.functions.literals import inline_table

INSTANCE_OF = "instance_of"
SUBCLASS_OF = "subclass_of"
LOCATED_IN = "located_in"
COORDINATES = "coordinates"
LABEL = "label"


def edges(triples: DataFrame, predicate: str) -> DataFrame:
    return (triples.where(F.col("predicate") == predicate)
            .select("subject", "object").distinct())


def class_closure(triples: DataFrame, root: str) -> DataFrame:
    """Classes from which ``root`` is reachable by subclass edges, with the shortest depth."""
    spark = triples.sparkSession
    sub = edges(triples, SUBCLASS_OF).select(F.col("subject").alias("class"),
                                             F.col("object").alias("parent"))
    frontier = inline_table(spark, [(root, 0)], "class string, depth int")
    visited = frontier
    while True:
        step = (sub.join(frontier.withColumnRenamed("class", "parent"), "parent")
                .groupBy("class").agg(F.min(F.col("depth") + 1).alias("depth")))
        new = step.join(visited.select("class"), "class", "left_anti").checkpoint(eager=True)
        if new.isEmpty():
            break
        visited = visited.unionByName(new).checkpoint(eager=True)
        frontier = new
    return visited


def class_instances(triples: DataFrame, closure: DataFrame) -> DataFrame:
    """Closure classes with the number of distinct subjects that are directly their instances."""
    inst = (edges(triples, INSTANCE_OF).groupBy(F.col("object").alias("class"))
            .agg(F.count_distinct("subject").alias("instances")))
    return (closure.join(inst, "class", "left")
            .select("class", F.col("depth").cast("int"),
                    F.coalesce("instances", F.lit(0)).cast("long").alias("instances")))


def english_labels(triples: DataFrame, lang: str = "en") -> DataFrame:
    """The smallest label per entity in ``lang``: (entity, label)."""
    return (triples.where((F.col("predicate") == LABEL) & (F.col("lang") == lang))
            .groupBy(F.col("subject").alias("entity")).agg(F.min("object").alias("label")))


def with_label(df: DataFrame, entity_col: str, labels: DataFrame, out: str) -> DataFrame:
    """Add the entity's label, falling back to the entity id."""
    lab = labels.select(F.col("entity").alias(entity_col), F.col("label").alias("_label"))
    return (df.join(lab, entity_col, "left")
            .withColumn(out, F.coalesce("_label", F.col(entity_col))).drop("_label"))


def coordinates(triples: DataFrame) -> DataFrame:
    """(entity, coord, lat, long) for each distinct coordinates triple."""
    c = edges(triples, COORDINATES)
    return c.select(F.col("subject").alias("entity"), F.col("object").alias("coord"),
                    point_latitude("object").alias("lat"), point_longitude("object").alias("long"))


def boroughs_of(triples: DataFrame, closure: DataFrame) -> DataFrame:
    """Entities that are an instance of any class in the closure."""
    inst = edges(triples, INSTANCE_OF)
    return (inst.join(closure.select(F.col("class").alias("object")), "object", "left_semi")
            .select(F.col("subject").alias("borough")).distinct())


def place_coordinates(triples: DataFrame, root: str, lang: str = "en") -> DataFrame:
    """Places located in a borough, one row per distinct coordinates, sorted by labels."""
    triples = triples.distinct()
    closure = class_closure(triples, root)
    boroughs = boroughs_of(triples, closure)
    located = (edges(triples, LOCATED_IN)
               .select(F.col("subject").alias("zone"), F.col("object").alias("borough"))
               .join(boroughs, "borough", "left_semi"))
    coords = coordinates(triples).withColumnRenamed("entity", "zone")
    places = located.join(coords, "zone")
    labels = english_labels(triples, lang)
    places = with_label(places, "borough", labels, "borough_label")
    places = with_label(places, "zone", labels, "zone_label")
    return (places.select("borough_label", "zone_label", "lat", "long", "borough", "zone")
            .orderBy("borough_label", "zone_label", "borough", "zone", "lat", "long"))


def entity_coordinates(triples: DataFrame, ids: list[str], lang: str = "en") -> DataFrame:
    """Coordinates and labels of listed entities; one NULL-coordinate row when they have none."""
    spark = triples.sparkSession
    triples = triples.distinct()
    wanted = inline_table(spark, [(i,) for i in dict.fromkeys(ids)], "entity string")
    coords = coordinates(triples).join(wanted, "entity", "left_semi")
    rows = wanted.join(coords, "entity", "left")
    return with_label(rows, "entity", english_labels(triples, lang), "label").select(
        "entity", "label", "lat", "long")
