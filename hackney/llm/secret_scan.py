"""Finding credentials in text, by form and by randomness.

Passwords and tokens assigned to a name, access key ids and long hexadecimal strings
are found by their form. Other long strings are put through a battery of randomness
tests chosen by the encoding they seem to be in: uniformity of the alphabet
(chi-squared), runs above and below its middle, and correlation of neighbours. A string
must pass all three as random. Each statistic also gets a p-value: how likely an ordinary
name or path comes as close to randomness. Their combination is the evidence on which the
false-discovery rate is controlled, separately for each range of lengths, as short strings
show less, and for strings of letters alone, among which ordinary words are far more common.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hackney.llm.expressions import let

ASSIGN = (r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)")
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
# Runs of 20 characters or more, tried only where a run begins.
CANDIDATE = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+"
KINDS = ("assign", "access", "hex", "random")
SPAN = "array<struct<start:int,kind:int,end:int,band:int,level:int>>"

# Ordinary names and paths of 20 characters or more: how often two of their characters are the
# same; mean and deviation of how often neighbours lie on different sides of the alphabet's
# middle, and of the size of neighbours' correlation.
TEXT_REPEATS = 0.066
TEXT_CHANGES = (0.09, 0.13)
TEXT_CORRELATION = (0.19, 0.14)
DEVIATIONS = 3.5
LEVELS_PER_DECADE = 4
MOST_LEVEL = 160
BANDS = (20, 28, 40, 64)  # ranges of lengths; strings without a digit have as many of their own


def _matches(text: Column, pattern: str, kind: str, passes=None, grade=None) -> Column:
    """Spans of a pattern's leftmost matches, in code points, kept if they pass.

    Matches and the gaps between them alternate, so positions are running sums of lengths.
    """
    none = F.array().cast(SPAN)

    def located(found: Column, gaps: Column) -> Column:
        def step(state: Column, i: Column) -> Column:
            match = F.get(found, i)
            start = state["at"] + F.length(F.get(gaps, i))
            end = start + F.length(match)
            rank = grade(match) if grade else F.struct(F.lit(0).alias("band"), F.lit(0).alias("level"))
            span = let(rank, lambda r: F.array(F.struct(
                start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"),
                r["band"].cast("int").alias("band"), r["level"].cast("int").alias("level"))))
            kept = F.concat(state["spans"], span.cast(SPAN))
            return F.struct(end.alias("at"), (F.when(passes(match), kept).otherwise(state["spans"])
                                              if passes else kept).alias("spans"))

        return F.aggregate(F.sequence(F.lit(0), F.size(found) - 1), F.struct(F.lit(0).alias("at"), none.alias("spans")),
                           step, lambda s: s["spans"])

    spans = let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                lambda found: let(F.split(text, pattern), lambda gaps: located(found, gaps)))
    return F.when(text.rlike(pattern), spans).otherwise(none)


def _randomness(string: Column) -> Column:
    """A struct of the string's range of lengths and how strongly it looks random (0: not)."""
    is_hex = string.rlike("^([0-9a-f]+|[0-9A-F]+)$")
    is_base32 = string.rlike("^[A-Z2-7]+$")
    alphabet = F.when(is_hex, 16.0).when(is_base32, 32.0).otherwise(64.0)
    middle = F.when(is_hex, ord("8")).when(is_base32, ord("K")).otherwise(ord("V"))

    def battery(codes: Column) -> Column:
        n = F.size(codes).cast("double")
        squares = F.aggregate(F.array_distinct(codes), F.lit(0.0), lambda a, c: a + F.pow(
            F.size(F.filter(codes, lambda x: x == c)).cast("double"), F.lit(2)))
        uneven = (squares * alphabet / n - n - (alphabet - 1)) / F.sqrt(2 * (alphabet - 1))
        pairs = F.zip_with(F.slice(codes, 1, F.size(codes) - 1), F.slice(codes, 2, F.size(codes) - 1),
                           lambda a, b: F.struct(a.alias("a"), b.alias("b")))
        changes = F.size(F.filter(pairs, lambda p: (p["a"] >= middle) != (p["b"] >= middle)))
        runs = F.abs(changes - (n - 1) / 2) / F.sqrt((n - 1) / 4)
        mean = F.aggregate(codes, F.lit(0.0), lambda a, c: a + c) / n

        def correlation(m: Column) -> Column:
            spread = F.aggregate(codes, F.lit(1e-9), lambda a, c: a + (c - m) * (c - m))
            return F.abs(F.aggregate(pairs, F.lit(0.0), lambda a, p: a + (p["a"] - m) * (p["b"] - m))) / spread

        def graded(related: Column) -> Column:
            # Chi-squared grows with the number of equal pairs of characters, so both have the same p-value.
            expected = n * (n - 1) / 2 * TEXT_REPEATS
            deviations = ((expected - (squares - n) / 2) / F.sqrt(1.5 * expected)
                          + (changes / (n - 1) - TEXT_CHANGES[0]) / TEXT_CHANGES[1]
                          + (TEXT_CORRELATION[0] - related) / TEXT_CORRELATION[1])
            z = F.greatest(deviations / math.sqrt(3), F.lit(0.0))
            tests = (z * z / 2 + F.log(1 + 2.5 * z)) / math.log(10)
            # Few texts of that length would keep to hexadecimal digits, whatever their order.
            decades = tests + F.when(is_hex, n * -math.log10(0.35)).otherwise(0.0)
            passed = (uneven < DEVIATIONS) & (runs < DEVIATIONS) & (related * F.sqrt(n) < DEVIATIONS)
            return F.when(passed, F.least(F.floor(decades * LEVELS_PER_DECADE), F.lit(MOST_LEVEL))).otherwise(0)

        band = sum(((n >= low).cast("int") for low in BANDS[1:]), F.when(string.rlike("[0-9]"), 0).otherwise(len(BANDS)))
        return F.struct(band.alias("band"), let(let(mean, correlation), graded).cast("int").alias("level"))

    return let(F.transform(F.split(string, ""), lambda c: F.ascii(c)), battery)


def random_candidates(text: Column) -> Column:
    """Spans of long strings with the strength of their evidence for randomness."""
    return _matches(text, CANDIDATE, "random", grade=_randomness)


def discovery_levels(docs: DataFrame, text_column: str = "text", false_rate: float = 0.01) -> list[int]:
    """The evidence that each range of lengths needs, with and without digits, to keep false discoveries rare.

    Benjamini and Hochberg's rule over all candidate strings of the corpus, applied to
    counts by level of evidence: at most a few hundred rows whatever the corpus size.
    """
    spans = docs.select(F.explode(random_candidates(F.coalesce(F.col(text_column), F.lit("")))).alias("s"))
    counts = {(r.band, r.level): r["count"] for r in spans.groupBy("s.band", "s.level").count().collect()}
    needed = []
    for band in range(2 * len(BANDS)):
        own = [counts.get((band, level), 0) for level in range(MOST_LEVEL + 1)]
        needed.append(next((level for level in range(1, MOST_LEVEL + 1) if sum(own[level:]) and
                            sum(own) * 10 ** (-level / LEVELS_PER_DECADE) <= false_rate * sum(own[level:])),
                           MOST_LEVEL + 1))
    return needed


def secret_spans(text: Column, levels: list[int]) -> Column:
    """All secrets of a text as (start, kind, end, ...), ordered by start and kind."""
    text = F.coalesce(text, F.lit(""))
    base = F.concat(
        _matches(text, ASSIGN, "assign", lambda m: F.length(F.regexp_extract(m, ASSIGN, 2)) >= 8),
        F.when(text.contains("AKIA"), _matches(text, ACCESS, "access")).otherwise(F.array().cast(SPAN)),
        _matches(text, HEX, "hex"))
    needed = F.array(*map(F.lit, levels))

    def add(known: Column) -> Column:
        new = F.filter(random_candidates(text), lambda s: (s["level"] >= F.get(needed, s["band"])) & ~F.exists(
            known, lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"])))
        return F.sort_array(F.concat(known, new))

    return let(base, add)


def _listed(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def scan_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 false_rate: float = 0.01) -> DataFrame:
    """Secrets of every row of ``docs``; other columns are ignored.

    Columns: doc_id, n_assign, n_access, n_hex, base_sha256 (of the spans found by form)
    and spans, all of them as ``kind:start:end`` in code points. Random strings are
    reported only where nothing was found by form. A NULL text has no secrets.
    """
    levels = discovery_levels(docs, text_column, false_rate)
    found = docs.select(F.col(id_column).alias("doc_id"), secret_spans(F.col(text_column), levels).alias("found"))
    kinds = F.transform("found", lambda s: s["kind"])
    count = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{name}")
             for k, name in enumerate(KINDS[:3])]
    base = F.filter("found", lambda s: s["kind"] < KINDS.index("random"))
    return found.select("doc_id", *count, F.sha2(_listed(base), 256).alias("base_sha256"),
                        _listed(F.col("found")).alias("spans"))


def redact_secrets(text: Column, levels: list[int], mark: str = "[secret]") -> Column:
    """The text with every secret replaced by a mark; NULL stays NULL."""
    def cut(state: Column, s: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, F.greatest(s["start"] - state["at"], F.lit(0)))
        return F.struct(F.when(s["start"] >= state["at"], F.concat(state["out"], gap, F.lit(mark)))
                        .otherwise(state["out"]).alias("out"), F.greatest(state["at"], s["end"]).alias("at"))

    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))
    return let(secret_spans(text, levels), lambda spans: F.when(F.size(spans) == 0, text).otherwise(F.aggregate(
        spans, start, cut, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))))
