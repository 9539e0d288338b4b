"""Near-duplicate groups against all pairs compared by brute force."""

from __future__ import annotations

import random
import re

from frames import documents, odd_texts, prose

from hackney.llm.near_duplicates import group_near_duplicates, shingles


def word_sets(text: str | None) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in words]
    if not words:
        return frozenset()
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4)))


def brute_force(texts: dict) -> dict:
    sets, root = {i: word_sets(t) for i, t in texts.items()}, {i: i for i in texts}
    for a in texts:
        for b in texts:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 75 * (len(sets[a]) + len(sets[b]) - both):
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    return root


def test_groups_equal_all_pairs(spark):
    rng, texts = random.Random(5), {}
    for family in range(12):
        words = prose(family, rng.choice([6, 9, 25, 80, 300])).split()
        for _ in range(rng.choice([1, 2, 9, 25])):
            own = list(words)
            for _ in range(rng.randrange(0, 1 + len(own) // 25)):
                own[rng.randrange(len(own))] = f"changed{rng.random()}"
            texts[len(texts)] = " ".join(own) if rng.random() < 0.8 else " ".join(own).upper()
    rows = group_near_duplicates(documents(spark, texts)).collect()
    assert {r.doc_id: r.component_id for r in rows} == brute_force(texts)
    assert all(r.kept == (r.doc_id == r.component_id) and r.n_shingles == len(word_sets(texts[r.doc_id])) for r in rows)


def test_chains_join_one_group(spark):
    """Each text links only to the next, so the group is as long as the chain."""
    words = [f"w{i}" for i in range(400)]
    texts = {i: " ".join(words[10 * i:10 * i + 100]) for i in range(30)}
    assert {r.component_id for r in group_near_duplicates(documents(spark, texts)).collect()} == {0}


def test_rare_links_among_texts_of_one_template(spark):
    """Nearly all texts share 65% with each other; a few pairs share 90%."""
    rng, template, texts = random.Random(6), prose(7, 100).split(), {}
    for i in range(400):
        own = list(template)
        for at in rng.sample(range(5, 95), 2):
            own[at] = f"own{i}at{at}"
        texts[i] = " ".join(own)
    for i in range(0, 400, 40):
        own = texts[i].split()
        own[2] = "other"
        texts[400 + i] = " ".join(own)
    found = {r.doc_id: r.component_id for r in group_near_duplicates(documents(spark, texts)).collect()}
    assert found == brute_force(texts)


def test_short_texts_with_one_more_word(spark):
    """Three of four shingles are shared: exactly what a link needs."""
    texts = {}
    for i in range(1500):
        words = [f"w{i}x{k}" for k in range(8)]
        texts[2 * i], texts[2 * i + 1] = " ".join(words), " ".join(words[:7])
    assert all(r.component_id == r.doc_id // 2 * 2 for r in group_near_duplicates(documents(spark, texts)).collect())


def test_odd_rows(spark):
    rows = group_near_duplicates(documents(spark, odd_texts())).collect()
    assert len(rows) == len(odd_texts())
    by_id = {r.doc_id: r for r in rows if r.doc_id is not None}
    assert by_id[6].component_id == 5 and not by_id[6].kept and by_id[7].n_shingles == 1
    assert all(by_id[i].kept and by_id[i].n_shingles == 0 for i in (2, 3, 4))
    assert all(r.kept and r.component_id is None for r in rows if r.doc_id is None)
    assert group_near_duplicates(documents(spark, {1: "x"}).limit(0)).count() == 0


def test_case_and_blanks_do_not_count():
    assert (shingles("One  two\tTHREE four\nfive six") == shingles("one two three four five six")).all()
    assert len(shingles("a b c d e f")) == 2 and len(shingles(" \n")) == 0
