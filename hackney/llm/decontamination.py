"""Finding benchmark passages in training documents by spaced-seed hashing.

A seed is a fixed mask over a window of words that ignores some positions, so a passage
with changed words still shares seeds with its source. Benchmark items and documents are
hashed at every position and joined on the hash. Each hit proposes an alignment of a
document with an item. Their words are then compared along it, and an alignment with
enough agreeing words is an overlap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hackney.llm.expressions import let, small

# 1: the word counts; 0: it is ignored. Together the masks cover every position.
MASKS = ("110110011", "101011101")
SPAN = len(MASKS[0])
WEIGHT = MASKS[0].count("1")
BROADCAST_SEEDS = 1_000_000


def _positions(mask: str) -> list[int]:
    return [i for i, bit in enumerate(mask) if bit == "1"]


def word_hashes(text: Column) -> Column:
    """A hash for every word, without case and punctuation."""
    tokens = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    return F.transform(tokens, lambda w: F.xxhash64(w))


def seeds(words: Column) -> Column:
    """Hashes of every mask at every word; empty for fewer words than a mask spans."""
    def hashed(t: Column) -> Column:
        each = F.transform(F.sequence(F.lit(0), F.size(t) - SPAN), lambda i: F.array(*(
            F.xxhash64(F.lit(k), *(F.get(t, i + p) for p in _positions(mask))) for k, mask in enumerate(MASKS))))
        return F.when(F.size(t) >= SPAN, F.flatten(each)).otherwise(F.array().cast("array<bigint>"))

    return let(words, hashed)


def phrases(words: Column, lengths: list[int]) -> Column:
    """Every run of words of the given lengths as a struct of its first word's position and a hash."""
    def runs(t: Column, n: int) -> Column:
        each = F.transform(F.sequence(F.lit(0), F.greatest(F.size(t) - n, F.lit(0))), lambda i: F.struct(
            i.alias("word"), F.xxhash64(F.lit(n), F.slice(t, i + 1, n)).alias("seed")))
        return F.filter(each, lambda _: F.size(t) >= n)

    return let(words, lambda t: F.concat(*(runs(t, n) for n in lengths)))


def agreeing(a: Column, b: Column) -> Column:
    """How many words agree, place by place, where most of their neighbours do too.

    A word counts if some window as long as a mask holds it and as many agreeing words as
    a mask compares, so common words that agree by chance elsewhere do not add up.
    """
    def counted(same: Column) -> Column:
        dense = F.transform(F.sequence(F.lit(0), F.greatest(F.size(same) - SPAN, F.lit(0))), lambda i: F.size(
            F.filter(F.slice(same, i + 1, SPAN), lambda x: x)) >= WEIGHT)
        return let(dense, lambda d: F.size(F.filter(F.transform(same, lambda x, i: x & F.exists(F.slice(
            d, F.greatest(i - SPAN + 1, F.lit(0)) + 1, F.least(i + 1, F.lit(SPAN))), lambda y: y)), lambda x: x)))

    return let(F.zip_with(a, b, lambda x, y: F.coalesce(x == y, F.lit(False))), counted)


def find_contamination(docs: DataFrame, benchmark: DataFrame, min_words: int = 12, shortest_item: int = 4,
                       id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id", item_text: str = "text") -> DataFrame:
    """One row for each document and benchmark item that share a passage.

    Columns: doc_id, text_key (a hash that tells apart rows with the same id), item_id,
    matched_words and doc_word, the word of the document where the alignment starts.
    Words are compared without case and punctuation. ``min_words`` agreeing words are
    needed, or all words of a shorter item. Items of fewer than ``shortest_item`` words
    occur anywhere by chance and are not looked for. NULL texts share nothing, repeated
    rows give one result, and other columns are ignored.

    The benchmark's seeds are broadcast if there are fewer than a million (their number is
    counted first); a larger set is joined by shuffling.
    """
    masks = len(MASKS)
    items = benchmark.select(F.col(item_column).alias("item_id"), word_hashes(F.col(item_text)).alias("item_words"))
    items = items.withColumn("item_key", F.xxhash64("item_words")).distinct().checkpoint()
    known = (items.select("item_key", F.size("item_words").alias("item_size"), F.posexplode(seeds(F.col("item_words"))))
             .select("item_key", "item_size", F.col("col").alias("seed"), F.floor(F.col("pos") / masks).cast("int").alias("item_word"))
             .distinct())
    size = F.size("item_words")
    brief = items.where((size >= shortest_item) & (size < SPAN))
    known = known.unionByName(brief.select("item_key", size.alias("item_size"), F.xxhash64(size, "item_words").alias("seed"),
                                           F.lit(0).alias("item_word")).distinct()).checkpoint()
    lengths = sorted(r[0] for r in brief.select(size).distinct().collect())  # a few numbers below a mask's span
    if known.count() <= BROADCAST_SEEDS:
        known = F.broadcast(known)
    texts = docs.select(F.col(id_column).alias("doc_id"), F.xxhash64(text_column).alias("text_key"), F.col(text_column).alias("text"))
    probes = (texts.select("text_key", F.posexplode(seeds(word_hashes(F.col("text")))).alias("probe", "seed"))
              .select("text_key", F.floor(F.col("probe") / masks).cast("int").alias("word"), "seed"))
    if lengths:
        probes = probes.unionByName(texts.select("text_key", F.inline(phrases(word_hashes(F.col("text")), lengths))))
    doc_word = F.col("word") - F.col("item_word")
    hits = probes.join(known, "seed").select("text_key", "item_key", "item_size", doc_word.alias("doc_word")).distinct()
    hits = hits.groupBy("text_key").agg(F.collect_list(F.struct("item_key", "item_size", "doc_word")).alias("hits")).checkpoint()

    def passage(words: Column) -> Column:
        return F.transform("hits", lambda h: F.struct(h["item_key"].alias("item_key"), h["doc_word"].alias("doc_word"), F.slice(
            words, F.greatest(h["doc_word"], F.lit(0)) + 1, h["item_size"] + F.least(h["doc_word"], F.lit(0))).alias("words")))

    aligned = (texts.join(small(hits), "text_key")
               .select("doc_id", "text_key", F.explode(let(word_hashes(F.col("text")), passage)).alias("p"))
               .select("doc_id", "text_key", "p.*").join(small(items), "item_key"))
    same_place = F.slice("item_words", F.greatest(-F.col("doc_word"), F.lit(0)) + 1, F.size("words"))
    matched = F.when(F.size("item_words") >= SPAN, agreeing(F.col("words"), same_place)).when(
        F.col("words") == F.col("item_words"), F.size("item_words"))
    aligned = (aligned.withColumn("matched_words", matched)
               .where(F.col("matched_words") >= F.least(F.lit(min_words), F.size("item_words"))))
    return (aligned.groupBy("doc_id", "text_key", "item_id")
            .agg(F.max(F.struct("matched_words", -F.col("doc_word"))).alias("best"))
            .select("doc_id", "text_key", "item_id", "best.matched_words", (-F.col("best")["col2"]).alias("doc_word")))
