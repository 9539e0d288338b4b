"""Small document tables with the odd rows that every corpus operator must survive."""

from __future__ import annotations

import random

SCHEMA = ("doc_id long, text string, lang string, source string, node long, shard string, start string, "
          "kept string, host string, row string, open string, found string")
WORDS = "river stone cloud garden winter morning letter silver bridge window forest candle market harbor".split()


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "s", "ed", "ing", "er"]) for _ in range(words))


def documents(spark, texts: dict | list):
    """Documents with further columns whose names operators use inside."""
    rows = texts.items() if isinstance(texts, dict) else texts
    return spark.createDataFrame([(i, t, "en", "a.example", 1, "x", "x", "x", "x", "x", "x", "x") for i, t in rows], SCHEMA)


def odd_texts() -> list[tuple[int | None, str | None]]:
    long = prose(1, 30_000)
    return [(1, prose(2, 60)), (1, prose(2, 60)), (2, None), (3, ""), (4, " \n\t "), (None, prose(3, 40)), (5, long),
            (6, long), (7, "one two"), (8, "中文 été \U0001f642 1234 !!"), (None, None)]
