"""Resampling towards a target, compared with a plain version in Python's own strings."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from frames import documents, odd_texts, prose

from hackney.llm.resampling import resample, word_runs
from hackney.llm.span_checksums import span_checksums

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


@pytest.mark.parametrize("longest", [1, 64, 65, 4000])
def test_checksums_of_spans_of_every_length(longest):
    rng = random.Random(longest)
    spans = [rng.randbytes(rng.randint(1, longest)) for _ in range(200)] + [bytes(longest), b"\xff" * longest]
    found = span_checksums(np.frombuffer(b"".join(spans), np.uint8), np.array(list(map(len, spans))))
    assert found.tolist() == [zlib.crc32(s) for s in spans]


def plain_runs(text: str | None, longest: int) -> list[str]:
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = WORD.findall(lowered)
    return [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


@pytest.mark.parametrize("longest", [1, 3])
def test_runs_of_words_stay_within_their_text(longest):
    texts = [None, "", "end", "start of", " a-B\tC1 ", "--", "É中文。x" * 40, "x", "a" * 500 + " b"]
    for array in (pa.array(texts), pa.array(["cut", *texts]).slice(1)):
        sums, owner, words = word_runs(array, longest)
        assert words.tolist() == [len(plain_runs(t, 1)) for t in texts]
        for i, text in enumerate(texts):
            assert sorted(sums[owner == i]) == sorted(zlib.crc32(r.encode()) for r in plain_runs(text, longest))


def plain_draw(docs: list, target: list, percent: int, longest: int) -> list:
    def buckets(text):
        return [zlib.crc32(r.encode()) % 10_000 for r in plain_runs(text, longest)]

    s, t = Counter(b for _, text in docs for b in buckets(text)), Counter(b for text in target for b in buckets(text))
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000)))) for b in s}
    rows = []
    for i, text in docs:
        own = [gain[b] for b in buckets(text)]
        weight = sum(own) // len(own) if own else 0
        h = int(hashlib.sha256(f"2024:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append((i, len(own), weight, score, len(plain_runs(text, 1)) >= 20))
    able = sorted((-r[3], r[0] is None, r[0] or 0) for r in rows if r[4])
    drawn = able[:len(able) * percent // 100]
    ranks = {(None if missing else i): n for n, (_, missing, i) in enumerate(drawn, 1)}
    return sorted((r[:4] + (ranks.get(r[0]) if r[4] else None,) for r in rows), key=str)


@pytest.mark.parametrize(("percent", "longest"), [(10, 1), (35, 2), (100, 1), (0, 1)])
def test_draw_equals_a_plain_version(spark, percent, longest):
    texts = [(i, prose(i, 10 + i % 40)) for i in range(150)] + [(500, None), (501, ""), (502, "Été " * 30), (None, prose(9, 50))]
    target = [prose(1000, 50), "été", None]
    found = resample(documents(spark, texts).repartition(5), documents(spark, list(enumerate(target))), percent, longest)
    assert sorted((tuple(r) for r in found.collect()), key=str) == plain_draw(texts, target, percent, longest)


def test_repeated_rows_and_empty_tables(spark):
    docs = documents(spark, odd_texts() + [(7, prose(5, 30))] * 300)
    rows = resample(docs, docs.limit(0), percent=50).collect()
    assert len(rows) == 311 and sorted(r.rank for r in rows if r.rank) == list(range(1, 153))
    assert resample(docs.limit(0), docs).count() == 0
