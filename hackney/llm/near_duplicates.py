"""Near-duplicate documents by one-permutation MinHash.

Each distinct set of five-word shingles gets one signature: the smallest hash in every
bin of a single permutation, with empty bins filled from others (optimal densification).
Bands of the signature name buckets. A bucket's sets are linked to one centre, not to
each other, so candidates stay linear in the corpus. Candidates are confirmed on full
sets and joined to groups. A centre that has met its whole bucket leaves it, and buckets
that still span several groups get new centres while that links many sets. What is left
then goes through an exact join on each set's rarest shingles, which misses no link.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hackney.llm.expressions import small, stored
from hackney.session import checkpoint_root, work_dir

SHINGLE = 5
ROWS, BANDS = 4, 32
BINS = 256  # a power of two; the first ROWS * BANDS of them make the buckets
SALTS = 16
WORTH = 20  # another turn of centres follows if the last one linked one in so many sets
SLOTS = 1 << 20  # counters for how common shingles are; shingles may share one
_U = np.uint64


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


_BYTES = _mix(np.arange(1, 257, dtype=_U))
_BYTES[ord("A"):ord("Z") + 1] = _BYTES[ord("a"):ord("z") + 1]
_IS_WORD = np.ones(256, bool)
_IS_WORD[[32, *range(9, 14)]] = False


def word_hashes(text: bytes) -> np.ndarray:
    """A hash for every word (run between blanks), with A-Z in lower case."""
    code = np.frombuffer(text, np.uint8)
    inside = _IS_WORD[code]
    edge = np.diff(inside.astype(np.int8), prepend=0, append=0)
    starts, ends = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    if not len(starts):
        return np.zeros(0, _U)
    sizes = ends - starts
    letters = _BYTES[code[inside]]
    first = np.cumsum(sizes) - sizes
    place = np.arange(len(letters)) - np.repeat(first, sizes)
    powers = np.multiply.accumulate(np.full(int(sizes.max()), 0x9E3779B97F4A7C15, _U))
    return _mix(np.add.reduceat(letters * powers[place], first) + sizes.astype(_U))


def shingles(text: str | None) -> np.ndarray:
    """The text's distinct five-word shingles as sorted hashes; fewer words form one."""
    words = word_hashes((text or "").encode())
    if not len(words):
        return words
    width = min(SHINGLE, len(words))
    n = len(words) - width + 1
    joined = np.full(n, width, _U)
    for k in range(width):
        joined = joined * _U(0x9E3779B97F4A7C15) + words[k:k + n]
    return np.unique(_mix(joined))


@lru_cache(maxsize=1)
def _detours() -> np.ndarray:
    """For every bin, the other bins it looks at in turn while it is empty."""
    tries = np.arange(BINS * BINS * 4, dtype=_U).reshape(BINS, BINS * 4)
    return (_mix(tries + _U(0x1234567)) % _U(BINS)).astype(np.int32)


def signature(hashes: np.ndarray) -> np.ndarray:
    """One hash per bin: its smallest, or that of the first filled bin on its detour."""
    bins = (hashes >> _U(64 - BINS.bit_length() + 1)).astype(np.int32)
    first = np.flatnonzero(np.diff(bins, prepend=-1))
    filled, out = np.zeros(BINS, bool), np.zeros(BINS, _U)
    filled[bins[first]], out[bins[first]] = True, hashes[first]
    empty, detours, step = np.flatnonzero(~filled), _detours(), 8
    at = 0
    while len(empty) and at < detours.shape[1]:
        ahead = detours[empty, at:at + step]
        usable = filled[ahead]
        hit = usable.any(axis=1)
        out[empty[hit]] = out[ahead[hit, usable[hit].argmax(axis=1)]]
        empty, at, step = empty[~hit], at + step, step * 2
    out[empty] = hashes[0]  # too few filled bins for the detours: the smallest hash of all
    return out


def buckets(signed: np.ndarray) -> np.ndarray:
    """A hash per band of the signature, different for every band."""
    rows = signed[:ROWS * BANDS].reshape(BANDS, ROWS)
    key = np.arange(BANDS, dtype=_U)
    for k in range(ROWS):
        key = _mix(key * _U(0x9E3779B97F4A7C15) + rows[:, k])
    return key


def _set_key(hashes: np.ndarray) -> int:
    """A fingerprint of a whole set."""
    return int(_mix(_mix(hashes).sum(keepdims=True, dtype=_U)).view(np.int64)[0])


def _signed(docs: DataFrame) -> DataFrame:
    """Every row's shingle count, set fingerprint and buckets."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                sets = [shingles(t) for t in part.column(1).to_pylist()]
                signs = [signature(s) if len(s) else None for s in sets]
                yield pa.RecordBatch.from_arrays([
                    part.column(0), pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([_set_key(s) if len(s) else None for s in sets], pa.int64()),
                    pa.array([None if s is None else buckets(s).view(np.int64) for s in signs], pa.list_(pa.int64())),
                ], ["doc_id", "n_shingles", "node", "buckets"])

    return docs.mapInArrow(sign, f"doc_id {kind}, n_shingles bigint, node bigint, buckets array<bigint>")


def _confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Those pairs (centre, node) whose full sets are similar enough.

    Every text travels to its centre once. A centre's pairs are split over several
    groups, each of which gets a copy of the centre's text first.
    """
    salted = pairs.withColumn("salt", F.pmod(F.xxhash64("node"), F.lit(SALTS)))
    wanted = salted.select("centre", "salt", "node", F.lit(1).alias("later")).unionByName(
        salted.select("centre", "salt", F.col("centre").alias("node"), F.lit(0).alias("later")).distinct())

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centre, own = None, np.zeros(0, _U)
        for batch in batches:
            links = []
            for c, node, later, text in zip(*(x.to_pylist() for x in batch.columns), strict=True):
                if not later:
                    centre, own = c, shingles(text)
                    continue
                other = shingles(text)
                both = len(np.intersect1d(own, other, assume_unique=True)) if c == centre else 0
                if 100 * both >= 75 * (len(own) + len(other) - both):
                    links.append((c, node))
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)],
                                              ["centre", "node"])

    return (small(wanted.checkpoint()).join(texts, "node").repartition("centre", "salt").sortWithinPartitions("centre", "salt", "later")
            .select("centre", "node", "later", "text").mapInArrow(confirm, "centre bigint, node bigint"))


def _both_ways(pairs: DataFrame) -> DataFrame:
    """Every pair and its reverse, without a union, so that the rows stay where they are."""
    ends = F.array(F.struct("u", "v"), F.struct(F.col("v").alias("u"), F.col("u").alias("v")))
    return pairs.select(F.explode(ends).alias("p")).select("p.*")


def connected(links: DataFrame) -> DataFrame:
    """Every linked node with the smallest node it can reach (columns node, root).

    Alternates two steps until nothing changes: each node hands its larger neighbours,
    then its smaller ones, to the smallest of them. Each step is an aggregation and a
    join, and the number of rounds grows with the logarithm of the longest chain.
    """
    pairs = links.select(F.greatest("centre", "node").alias("u"), F.least("centre", "node").alias("v"))
    pairs = stored(pairs.where("u != v").distinct())
    state = None
    while True:
        both = _both_ways(pairs)
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        joined = large.join(least, "u").select(F.explode(F.array(
            F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("p"))
        pairs = stored(joined.select("p.*").where("u != v").distinct())
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return pairs.groupBy("u").agg(F.min("v").alias("root")).withColumnRenamed("u", "node")


def group_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The near-duplicate group of every row; other columns are ignored.

    Columns: doc_id, n_shingles, component_id (the smallest id in the group) and kept,
    true for the row with that id. Two texts are linked if they share at least 75% of
    their shingles; groups are whatever links connect. A text without words stands alone.
    Rows with a NULL id are compared only for equal sets; without any other id in their
    group they stay, with a NULL component_id.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    docs = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    path = work_dir(spark, "near-duplicates", uuid.uuid4().hex)
    _signed(docs).write.parquet(f"{path}/signed")
    signed = spark.read.parquet(f"{path}/signed")

    # Exact copies share a node, so only distinct sets meet in buckets.
    members = signed.where("doc_id is not null").select("node", F.col("n_shingles").alias("size"), F.explode("buckets").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.min("node").alias("a"), F.max("node").alias("b")).where("a != b")
    members.join(small(shared.select("bucket").checkpoint()), "bucket").distinct().write.parquet(f"{path}/members")
    members = spark.read.parquet(f"{path}/members")

    wanted = small(members.select("node").distinct().checkpoint())
    signed.join(wanted, "node").groupBy("node").agg(F.min("doc_id").alias("doc_id")).write.parquet(f"{path}/sets")
    sets = spark.read.parquet(f"{path}/sets")
    (_of_their_set(docs.join(small(sets), "doc_id").select("node", "text"))
     .write.option("compression", "zstd").parquet(f"{path}/texts"))
    texts = spark.read.parquet(f"{path}/texts")

    members = members.withColumn("root", F.col("node"))
    roots, turn, worth = None, 0, True
    while worth:
        met = stored(_with_centres(members, turn))
        found = stored(_confirmed(stored(_stars(met)), texts))
        roots = _joined(roots, found)
        members = stored(_without_centres(met, roots))
        left = _unsettled(members)
        worth = 0 < left.count() <= WORTH * found.count()
        turn += 1
    if not left.isEmpty():
        roots = _joined(roots, stored(_confirmed(stored(_sharing_rare(left, texts)), texts)))
    grouped = signed.select("doc_id", "n_shingles", "node").join(roots, "node", "left")
    grouped = grouped.withColumn("root", F.coalesce("root", "node"))
    smallest = grouped.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("smallest"))
    own = F.when(F.col("root").isNull(), F.col("doc_id")).otherwise(F.col("smallest"))
    return (grouped.join(smallest, "root", "left").withColumn("component_id", own)
            .select("doc_id", "n_shingles", "component_id",
                    F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull()).alias("kept")))


def _of_their_set(texts: DataFrame) -> DataFrame:
    """One text for each set, leaving out texts that only share an id with it."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([_set_key(shingles(t)) == n for n, t in zip(
                *(c.to_pylist() for c in batch.columns), strict=True)], pa.bool_()))

    return texts.mapInArrow(check, "node bigint, text string").dropDuplicates(["node"])


def _joined(roots: DataFrame | None, found: DataFrame) -> DataFrame:
    """The groups after further links."""
    known = roots.select(F.col("root").alias("centre"), "node") if roots is not None else found.limit(0)
    return stored(connected(known.unionByName(found)))


def _with_centres(members: DataFrame, turn: int) -> DataFrame:
    """The members of buckets that span several groups, each with the centre it may be linked to.

    The first turn takes the smallest node, later turns draw one. Buckets use the same
    order of nodes, so those of one group agree on centres and repeat few pairs.
    Two sets can only share 75% if the smaller has 75% of the larger one's size.
    """
    rank = F.xxhash64("node", F.lit(turn)) if turn else F.col("node")
    centre = F.min(F.struct(rank.alias("rank"), "node", "root", "size"))
    spanning = (members.groupBy("bucket").agg(F.min("root").alias("a"), F.max("root").alias("b"), centre.alias("centre"))
                .where("a != b").select("bucket", "centre"))
    may_link = (F.col("centre.root") != F.col("root")) & _sizes_allow(F.col("centre.size"), F.col("size"))
    return members.join(spanning, "bucket").select(
        "node", "bucket", "size", (F.col("centre.node") == F.col("node")).alias("is_centre"),
        F.when(may_link, F.col("centre.node")).alias("near"))


def _sizes_allow(a: Column, b: Column) -> Column:
    return 4 * F.least(a, b) >= 3 * F.greatest(a, b)


def _stars(met: DataFrame) -> DataFrame:
    """Every set with each centre it may be linked to, once however many buckets they share."""
    return met.where(F.col("near").isNotNull()).select(F.col("near").alias("centre"), "node").distinct()


def _without_centres(met: DataFrame, roots: DataFrame) -> DataFrame:
    """What is left of the buckets once their centres have met every member, with present groups."""
    left = met.where(~F.col("is_centre")).drop("is_centre", "near")
    return left.join(small(roots), "node", "left").withColumn("root", F.coalesce("root", "node"))


def _unsettled(members: DataFrame) -> DataFrame:
    """The sets, with their groups, of buckets that still span several groups."""
    spanning = members.groupBy("bucket").agg(F.min("root").alias("a"), F.max("root").alias("b")).where("a != b")
    return stored(members.join(spanning.select("bucket"), "bucket").select("node", "root").distinct())


def _sharing_rare(sets: DataFrame, texts: DataFrame) -> DataFrame:
    """All pairs (centre, node) of these sets in different groups that can share 75% of their shingles.

    Every set's shingles are put in one common order, rare ones first. Sets that share 75%
    have a shingle in common among the first quarter of each, and from the first such
    shingle on both must have room for all that they share. Texts made from one template
    have it at the end of the order, so they only meet over what else they share. Each set
    also has 256 parity bits: a shingle that only one of two sets has changes one bit, so
    they differ in at least as many shingles as bits.
    """
    parity = [f"parity{k}" for k in range(4)]
    own = stored(texts.join(small(sets), "node").select("node", "root", "text"), 1_000)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(SLOTS, np.int64)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                np.add.at(seen, shingles(text) & _U(SLOTS - 1), 1)
        slots = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(seen[slots])], ["slot", "n"])

    counts = own.select("text").mapInArrow(count, "slot bigint, n bigint").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    common = np.zeros(SLOTS, np.int64)
    common[counts["slot"].to_numpy()] = counts["n"].to_numpy()

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for node, root, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                hashes = shingles(text)
                often = common[hashes & _U(SLOTS - 1)]
                first = np.lexsort((hashes, often))[:len(hashes) // 4 + 1]
                place = np.flatnonzero(often[first] > 1)  # the others are in no second set
                same = np.ones(len(place), np.int64)
                odd = np.packbits(np.bincount(hashes >> _U(56), minlength=256) % 2 == 1).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (
                    hashes[first[place]].view(np.int64), same * node, same * root, same * len(hashes), place, *(same * x for x in odd))],
                    ["shingle", "node", "root", "size", "place", *parity])

    rare = stored(own.mapInArrow(rarest, ", ".join(
        f"{c} bigint" for c in ("shingle", "node", "root", "size", "place", *parity))))
    a, b = rare.alias("a"), small(rare).alias("b")
    room = F.least(F.col("a.size") - F.col("a.place"), F.col("b.size") - F.col("b.place"))
    differing = sum((F.bit_count(F.col(f"a.{c}").bitwiseXOR(F.col(f"b.{c}"))) for c in parity), F.lit(0))
    return a.join(b, (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.node") < F.col("b.node"))
                  & (F.col("a.root") != F.col("b.root")) & _sizes_allow(F.col("a.size"), F.col("b.size"))
                  & (7 * room >= 3 * (F.col("a.size") + F.col("b.size")))
                  & (7 * differing <= F.col("a.size") + F.col("b.size"))
                  ).select(F.col("a.node").alias("centre"), F.col("b.node").alias("node")).distinct()
