"""The near-duplicate join against comparison of all pairs."""

import random

import numpy as np

from gridcast.llm.near_duplicates import connected, links_of_list, near_duplicates, one_of_each, shingle_set

SCHEMA = "doc_id long, text string, rep string, component string"


def expected(rows):
    sets = {}
    for doc_id, text, *_ in rows:
        words = (text or "").encode().lower().split()
        sets[doc_id] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    part = {k: k for k in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 75 * len(sets[a] | sets[b]) and part[a] != part[b]:
                    part[a] = part[b] = min(part[a], part[b])
                    changed = True
    return {k: (len(sets[k]), part[k]) for k in sets}


def rows_with_copies():
    # Made-up words; copies of a few texts with one to six words changed, exact copies, and odd rows.
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefg") for _ in range(4))
    texts = []
    for _ in range(6):
        base = [word() for _ in range(rng.choice([8, 60, 150]))]
        for _ in range(12):
            copy = list(base)
            for _ in range(rng.randrange(7)):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    texts += [texts[0].upper(), None, "", " \n\t", "one two", "One\ttwo", "one two three", "é", "É"]
    return [(k * 3 + 1, text, "r", None) for k, text in enumerate(texts)]


def test_same_components_as_all_pairs(spark):
    rows = rows_with_copies()
    docs = spark.createDataFrame(rows, SCHEMA)
    for block_sets in (4096, 5):
        found = {r[0]: (r[1], r[2]) for r in near_duplicates(docs, block_sets=block_sets).collect()}
        assert found == expected(rows)


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_one_of_each_group_stays(spark):
    # Made-up texts: a repeated row, a copy, an empty and a null text, a null id and an id with two texts.
    rows = [(1, "one two"), (1, "one two"), (2, "ONE two"), (3, ""), (4, None), (None, "three"), (5, "four"), (5, "five")]
    docs = spark.createDataFrame([(text, k, "x", 0) for k, text in rows], "text string, doc_id long, id string, count int")
    kept = one_of_each(docs)
    assert kept.columns == docs.columns
    found = sorted([(r["doc_id"], r["text"]) for r in kept.collect()], key=repr)
    assert found == sorted({*rows} - {(2, "ONE two")}, key=repr)


def test_links_of_a_list_connect_what_belongs_together():
    rng = np.random.default_rng(1)
    base = np.arange(100, dtype=np.uint64)
    sets = [np.unique(np.concatenate([rng.choice(base, 100 - k, replace=False), np.arange(1000 * k, 1000 * k + k, dtype=np.uint64)])) for k in range(1, 30)]
    ids = np.arange(10, 39)
    part = {int(i): int(i) for i in ids}
    for a, b in [(a, b) for a in range(29) for b in range(a) for _ in range(1)] * 30:
        both = len(np.intersect1d(sets[a], sets[b]))
        if 100 * both >= 75 * (len(sets[a]) + len(sets[b]) - both):
            part[ids[a]] = part[ids[b]] = min(part[ids[a]], part[ids[b]])
    found = dict(links_of_list(ids, sets, 10, 75))
    assert {i: found.get(i, i) for i in part} == part


def test_long_chain_is_one_component(spark):
    chain = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(100, 101)], "a long, b long")
    found = {r["id"]: r["component"] for r in connected(chain).collect()}
    assert found == {**{k: 0 for k in range(1, 41)}, 101: 100}


def test_shingles_ignore_ascii_case_and_kind_of_space():
    assert (shingle_set("A b c d e f") == shingle_set("a\tB  c\nd e\x0bF ")).all()
    assert len(shingle_set("a b c d e a b c d e")) == 5
