"""Zone and borough dimensions, and the labelled trip star.

The zone seed names its borough in free text that does not match the borough
list exactly, so zones are matched to boroughs by four fuzzy rules. The rules
are an OR of equality, fixed-token and substring tests; instead of testing
every (zone, borough) pair, each rule becomes an equi-join:

* equality joins the normalised names;
* "contains" joins one side's name against an index of every substring of
  the other side's name;
* shared tokens join on the token each name contains.

Matching runs over the distinct borough spellings, not over zones, and the
result is joined back to the zones by spelling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hackney.sources import codes

# Seed spellings that match any borough name containing them.
ALIAS_NAMES = ["MANHATTAN", "BROOKLYN", "QUEENS"]
# Tokens that match when both names contain the same one.
SHARED_TOKENS = ["BRONX", "STATEN", "NEWARK"]
# Shortest untrimmed name length (exclusive) for the general containment rule.
MIN_CONTAINMENT_LENGTH = 3


def normalise(c: str | Column) -> Column:
    """Upper case with leading and trailing spaces removed."""
    c = F.col(c) if isinstance(c, str) else c
    return F.upper(F.trim(c))


def _substrings(u: Column) -> Column:
    """Every substring of ``u``, the empty one included, without repeats."""
    return F.array_distinct(F.flatten(F.transform(
        F.sequence(F.lit(0), F.length(u)),
        lambda i: F.transform(F.sequence(i, F.length(u)),
                              lambda j: F.substring(u, i + 1, j - i)))))


def _tokens(u: Column) -> Column:
    return F.filter(F.array(*[F.lit(t) for t in SHARED_TOKENS]), lambda t: u.contains(t))


def borough_matches(zones: DataFrame, boroughs: DataFrame) -> DataFrame:
    """Matching pairs of (seed borough spelling, borough_id).

    Returns ``zone_borough`` (the seed text as given), ``borough_id`` and
    ``exact`` (true when the normalised names are equal).
    """
    z = (zones.select(F.col("borough").alias("zone_borough")).distinct()
         .withColumn("zu", normalise("zone_borough"))
         .withColumn("zlong", F.length("zone_borough") > MIN_CONTAINMENT_LENGTH))
    b = (boroughs.select("borough_id", F.col("borough").alias("b_name"))
         .withColumn("bu", normalise("b_name"))
         .withColumn("blong", F.length("b_name") > MIN_CONTAINMENT_LENGTH))

    exact = z.join(b, z.zu == b.bu).select("zone_borough", "borough_id")

    b_subs = b.select("borough_id", "blong", F.explode(_substrings(F.col("bu"))).alias("sub"))
    z_subs = z.select("zone_borough", "zlong", F.explode(_substrings(F.col("zu"))).alias("sub"))

    # The seed spelling is one of the aliases and the borough name contains it.
    alias = (z.where(F.col("zu").isin(ALIAS_NAMES))
             .join(b_subs, F.col("zu") == F.col("sub")).select("zone_borough", "borough_id"))
    # Both names contain the same token.
    shared = (z.select("zone_borough", F.explode(_tokens(F.col("zu"))).alias("tok"))
              .join(b.select("borough_id", F.explode(_tokens(F.col("bu"))).alias("tok")), "tok")
              .select("zone_borough", "borough_id"))
    # Both names are long enough and one contains the other.
    z_in_b = (z.where("zlong").join(b_subs.where("blong"), F.col("zu") == F.col("sub"))
              .select("zone_borough", "borough_id"))
    b_in_z = (b.where("blong").join(z_subs.where("zlong"), F.col("bu") == F.col("sub"))
              .select("zone_borough", "borough_id"))

    pairs = exact.withColumn("exact", F.lit(True))
    for other in (alias, shared, z_in_b, b_in_z):
        pairs = pairs.unionByName(other.withColumn("exact", F.lit(False)))
    return pairs.groupBy("zone_borough", "borough_id").agg(F.max("exact").alias("exact"))


def zone_dimension(zones: DataFrame, boroughs: DataFrame) -> DataFrame:
    """One row per (zone, matching borough); unmatched zones keep a NULL borough."""
    m = borough_matches(zones, boroughs)
    return (zones.join(m, zones.borough.eqNullSafe(m.zone_borough), "left")
            .select("location_id", "zone", "service_zone", "borough_id"))


def zone_best_match(zones: DataFrame, boroughs: DataFrame) -> DataFrame:
    """Exactly one borough per zone: the smallest exact match, else the smallest other match."""
    m = borough_matches(zones, boroughs)
    per_name = m.groupBy("zone_borough").agg(
        F.min(F.when(F.col("exact"), F.col("borough_id"))).alias("exact_id"),
        F.min("borough_id").alias("any_id"),
        F.count(F.lit(1)).cast("int").alias("candidates"))
    joined = zones.join(per_name, zones.borough.eqNullSafe(per_name.zone_borough), "left")
    kind = (F.when(F.col("exact_id").isNotNull(), F.lit("exact"))
            .when(F.col("any_id").isNotNull(), F.lit("fuzzy")).otherwise(F.lit("none")))
    return joined.select(
        "location_id", "zone", "service_zone",
        F.coalesce("exact_id", "any_id").alias("borough_id"),
        kind.alias("match_kind"),
        F.coalesce("candidates", F.lit(0)).alias("candidates"))


def ambiguous_zone_matches(zones: DataFrame, boroughs: DataFrame) -> DataFrame:
    """Seed zones matching no borough or more than one, with the matched names."""
    m = borough_matches(zones, boroughs).join(
        boroughs.select("borough_id", F.col("borough").alias("b_name")), "borough_id")
    per_name = m.groupBy("zone_borough").agg(
        F.count(F.lit(1)).cast("int").alias("matches"),
        F.array_sort(F.collect_list("b_name")).alias("matched_names"))
    joined = zones.join(per_name, zones.borough.eqNullSafe(per_name.zone_borough), "left")
    matches = F.coalesce("matches", F.lit(0))
    return (joined.where(matches != 1)
            .select("location_id", "borough", matches.alias("matches"),
                    F.coalesce("matched_names", F.array().cast("array<string>")).alias("matched_names")))


def borough_dimension(boroughs: DataFrame, best_match: DataFrame) -> DataFrame:
    """Boroughs with coordinates and the number of zones whose best match they are."""
    counts = best_match.where(F.col("borough_id").isNotNull()).groupBy("borough_id").agg(
        F.count(F.lit(1)).cast("int").alias("zones"))
    return (boroughs.join(counts, "borough_id", "left")
            .select("borough_id", "borough", "lat", "lon",
                    F.coalesce("zones", F.lit(0)).alias("zones")))


def borough_coordinates(boroughs: DataFrame, coords: DataFrame) -> DataFrame:
    """Attach latitude and longitude to boroughs from a (borough_id, lat, lon) table."""
    return boroughs.join(coords, "borough_id", "left")


def _names(c: str) -> Column:
    """The names in a text, parted by slashes, in lower case and without needless blanks."""
    tidy = F.transform(F.split(c, "/"), lambda n: F.lower(F.trim(F.regexp_replace(n, r"(?U)\s+", " "))))
    return F.array_distinct(F.filter(tidy, lambda n: n != ""))


def _letter_pairs(name: Column) -> Column:
    """The pairs of neighbouring letters of a name, and the name itself."""
    pairs = F.transform(F.sequence(F.lit(1), F.greatest(F.length(name) - 1, F.lit(1))), lambda i: F.substring(name, i, 2))
    return F.array_distinct(F.concat(pairs, F.array(name)))


def nearest_places(zones: DataFrame, places: DataFrame) -> DataFrame:
    """One row per zone with the place whose name takes the fewest edits, or NULLs if none is near.

    Places count only within the zone's borough, and only if the edits are at most a fifth
    of the longer name. Two names that near always share a pair of neighbouring letters, or
    are equal, so the join on letter pairs misses none. Of equally near places the smallest
    id is taken, then the smallest latitude and longitude.
    """
    labels = places.select(F.col("borough_label").alias("borough_id"), F.col("borough_label").alias("borough")).distinct()
    spelled = borough_matches(zones, labels).select(F.col("zone_borough").alias("borough"), F.col("borough_id").alias("borough_label"))
    z = (zones.select("location_id", "borough", F.explode(_names("zone")).alias("name")).join(spelled, "borough")
         .select("location_id", "borough_label", "name", F.explode(_letter_pairs(F.col("name"))).alias("pair")))
    plain = F.lower(F.trim(F.regexp_replace("zone_label", r"(?U)\s+", " ")))
    p = (places.withColumn("place_name", plain).where("place_name <> ''")
         .select("borough_label", "place_name", F.explode(_letter_pairs(F.col("place_name"))).alias("pair")))
    near = (z.join(p, ["borough_label", "pair"]).select("location_id", "borough_label", "name", "place_name").distinct()
            .withColumn("distance", F.levenshtein("name", "place_name"))
            .where(F.col("distance") * 5 <= F.greatest(F.length("name"), F.length("place_name"))))
    found = near.join(places.withColumn("place_name", plain), ["borough_label", "place_name"])
    best = found.groupBy("location_id").agg(F.min(F.struct(
        "distance", F.col("zone").alias("place"), "lat", "long", F.col("zone_label").alias("place_label"))).alias("b"))
    return zones.join(best, "location_id", "left").select(
        "location_id", "zone", "b.place", "b.place_label", "b.lat", "b.long", "b.distance")


def star_join(trips: DataFrame, best_match: DataFrame) -> DataFrame:
    """Trips with code labels, zone names and borough ids; one output row per trip.

    Every dimension is joined on its unique key with a left join, so no trip
    is lost or repeated. The code tables are literal and the zone table is a
    small stored file, so the planner broadcasts all of them and the trips are
    never shuffled.
    """
    spark = trips.sparkSession
    out = trips
    for name, on in (("vendor", "VendorID"), ("payment_type", "payment_type_id"),
                     ("rate_code", "RatecodeID"), ("trip_type", "trip_type_id")):
        rows, key, label = codes.CODE_TABLES[name]
        out = out.join(codes.code_table(spark, rows, key, label).withColumnRenamed(key, on), on, "left")
    for role, on in (("pickup", "PULocationID"), ("dropoff", "DOLocationID")):
        z = best_match.select(F.col("location_id").alias(on), F.col("zone").alias(f"{role}_zone"),
                              F.col("borough_id").alias(f"{role}_borough_id"))
        out = out.join(z, on, "left")
    return out
