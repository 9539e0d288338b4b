"""Text quality rules judged per document and per host.

Single documents fail on length and repetition. Beyond that, a host whose documents
mostly break a rule is rejected as a whole. Small hosts have noisy failure rates, so
each rate is shrunk towards all hosts' rates by a beta prior fitted to them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hackney.llm.expressions import BLANK, let, words
from hackney.session import work_dir

WINDOW = 8
MIN_WORDS = 20
SYMBOLS = r"[#*$%&|<>]"


def repeated_words(hashes: Column) -> Column:
    """Words that lie in a window of eight that occurs twice or more in the text."""
    def covered(windows: Column) -> Column:
        keyed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def positions(s: Column) -> Column:
            twin = F.transform(s, lambda x, j: F.when(
                (x["h"] == F.get(s, j - 1)["h"]) | (x["h"] == F.get(s, j + 1)["h"]), x["i"]))
            return F.sort_array(F.filter(twin, lambda p: p.isNotNull()))

        start = F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last"))
        return F.aggregate(let(keyed, positions), start, lambda a, p: F.struct(
            (a["n"] + F.least(F.lit(WINDOW), p - a["last"])).alias("n"), p.alias("last")), lambda a: a["n"])

    starts = F.sequence(F.lit(0), F.size(hashes) - WINDOW)
    windows = F.transform(starts, lambda i: F.xxhash64(*(F.get(hashes, i + k) for k in range(WINDOW))))
    found = let(windows, lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), covered(w)).otherwise(0))
    return F.when(F.size(hashes) >= WINDOW, found).otherwise(0)


def _measures(text: Column) -> Column:
    """All measures of a text in one struct, from one split into words."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(BLANK.replace("[", "[^")))
    return let(words(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.aggregate(w, F.lit(0).cast("long"), lambda n, x: n + F.length(x)).alias("word_chars"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        let(F.transform(w, lambda x: F.xxhash64(x)), repeated_words).cast("long").alias("n_repeat_words")))


def judge_documents(docs: DataFrame, host: Column | str = "source", id_column: str = "doc_id",
                    text_column: str = "text", host_limit: float = 0.6) -> DataFrame:
    """Measures and verdicts for every row of ``docs``; other columns are ignored.

    Columns: doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, host_rate (the largest shrunk failure rate among the host's rules) and
    kept. A document is dropped if it has under 20 words, if over 30% of its words lie in
    repeated windows, or if its host's rate exceeds ``host_limit``. A NULL text has no
    words. Documents without a host are judged alone. The measures are stored once, as a
    narrow table, and serve both the host statistics and the final join.
    """
    spark = docs.sparkSession
    host = F.col(host) if isinstance(host, str) else host
    path = work_dir(spark, "host-rules", uuid.uuid4().hex)
    measured = docs.select(F.col(id_column).alias("doc_id"), host.cast("string").alias("host"),
                           _measures(F.col(text_column)).alias("m")).select("doc_id", "host", "m.*")
    measured.withColumn("base_failed", (F.col("n_words") < MIN_WORDS)
                        | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))).write.parquet(path)
    measured = spark.read.parquet(path)
    rules = {
        "base": F.col("base_failed"),
        "symbols": F.col("n_symbols") * 5 > F.col("n_words"),
        "lines": F.col("n_dup_lines") * 20 > F.col("n_words"),
        "letters": F.col("word_chars") > 15 * F.col("n_words"),
    }
    hosts = (measured.where("host is not null").groupBy("host")
             .agg(F.count("*").alias("n"), *(F.sum(broken.cast("long")).alias(r) for r, broken in rules.items())))
    prior = hosts.agg(*(expr for r in rules for expr in _prior(r))).first()
    shrunk = [(F.col(r) + F.lit(prior[f"{r}_mean"] or 0.0) * _strength(prior, r)) / (F.col("n") + _strength(prior, r))
              for r in rules]
    judged = hosts.select("host", F.greatest(*shrunk).alias("host_rate"))
    return (measured.join(judged, "host", "left")
            .withColumn("kept", ~F.col("base_failed") & (F.coalesce("host_rate", F.lit(0.0)) <= host_limit))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    "host_rate", "kept"))


def _prior(rule: str) -> list[Column]:
    """Mean and spread of a rule's failure rate over hosts, and the spread that chance explains."""
    rate = F.col(rule) / F.col("n")
    return [F.avg(rate).alias(f"{rule}_mean"), F.var_pop(rate).alias(f"{rule}_var"),
            F.avg(1 / F.col("n")).alias(f"{rule}_noise")]


def _strength(prior, rule: str, least: float = 2.0, most: float = 1000.0) -> float:
    """How many documents the prior counts for: more when hosts differ less than by chance."""
    mean, var, noise = (prior[f"{rule}_{k}"] or 0.0 for k in ("mean", "var", "noise"))
    spread = mean * (1 - mean)
    real = var - spread * noise
    return min(most, max(least, spread / real - 1)) if real > 0 else (most if spread else least)
