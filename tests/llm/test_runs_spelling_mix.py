"""Periodic runs, spelling variants and the source mix against plain versions.

All texts are made up for the tests.
"""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from gridcast.llm.periodic_runs import Run, find_runs, periodic_runs, runs_of, without_repetitions
from gridcast.llm.source_mix import mix_sources, source_targets
from gridcast.llm.spelling import follow, near_words, spelling_variants

SCHEMA = "doc_id long, text string, source string, n long, word string, size int, rate double"


def documents(spark, rows):
    """Documents whose other columns have the names of columns that the operators add."""
    return spark.createDataFrame([(k, text, source, 1, "x", 2, 0.5) for k, text, source in rows], SCHEMA)


def plain_runs(words, least, exponent):
    found = {}
    for p in range(1, len(words) // exponent + 1):
        i = 0
        while i + p < len(words):
            j = i
            while j + p < len(words) and words[j] == words[j + p]:
                j += 1
            if j > i and j + p - i >= max(least, exponent * p):
                found.setdefault((i, j + p - i), p)
            i = max(j, i + 1)
    return sorted(Run(start, length, p) for (start, length), p in found.items())


@pytest.mark.parametrize("letters", [1, 2, 3, 40])
def test_runs_of_random_texts(letters):
    r = random.Random(letters)
    for _ in range(300):
        words = [b"%d" % r.randrange(letters) for _ in range(r.randint(0, 80))]
        if words and r.random() < 0.6:
            a = r.randrange(len(words))
            p = r.randint(1, max(1, (len(words) - a) // 3))
            words = [words[i] if i < a else words[a + (i - a) % p] for i in range(len(words))] + words[: r.randint(0, 20)]
        assert find_runs(words) == plain_runs(words, 24, 3)
        assert sorted(runs_of([int(w) for w in words], 2, 2)) == plain_runs(words, 2, 2)


def test_runs_of_documents(spark):
    prose = " ".join(f"w{k}" for k in range(40))
    long = [f"v{k}" for k in range(30_000)]
    texts = [prose, None, "", " \n\t", "a b c " * 8, f"{prose} {'no yes ' * 20}{prose}", "é " * 24, "x y " * 24, " ".join(long + long[:9_000] * 3)]
    rows = [(k, text, None) for k, text in enumerate(texts)]
    found = {r["doc_id"]: r for r in periodic_runs(documents(spark, [*rows, rows[4]])).collect()}
    best = {k: tuple(r)[1:6] for k, r in found.items()}
    none = (0, None, None, None, None)
    assert [best[k] for k in range(4)] == [none] * 4
    assert best[4] == (1, 0, 24, 3, 8000)
    assert best[5] == (1, 40, 40, 2, 20000)
    assert best[6] == best[7] == (1, 0, 24, 1, 24000)
    assert best[8] == (1, 30_000, 27_000, 9_000, 3000)
    assert found[0]["runs_sha256"] == found[1]["collapsed_sha256"] == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
    assert without_repetitions(texts[4].split(), [Run(0, 24, 3)]) == ["a", "b", "c"]
    assert periodic_runs(documents(spark, [])).count() == 0


def edits_apart_by_one(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_near_words_are_all_found(spark):
    r = random.Random(3)
    words = {"".join(r.choice("abé") for _ in range(r.randint(5, 9))) for _ in range(400)} | {"a" * 5, "a" * 6, "a" * 300, "a" * 301}
    table = spark.createDataFrame([(w, len(w)) for w in words], "word string, n long")
    found = [(x["word"], x["other"]) for x in near_words(table).collect()]
    assert sorted(found) == sorted((a, b) for a in words for b in words if a != b and edits_apart_by_one(a, b))


def test_variants_lead_to_the_common_form(spark):
    counts = {"colour": 40, "Color": 9, "colou": 4, "coloux": 3, "COLOÛR": 3, "trees": 6, "treed": 6, "treex": 3, "rare": 9, "twice": 2}
    text = " ".join(f"{w}1" * n for w, n in counts.items())
    rows = [(k, part, None) for k, part in enumerate([text, None, "", "5 $"])]
    found = {r["word"]: tuple(r)[1:] for r in spelling_variants(documents(spark, rows)).collect()}
    assert found == {
        "colour": (None, "colour", 40, 4, None),
        "color": ("colour", "colour", 9, 3, 40),
        "colou": ("colour", "colour", 4, 3, 40),
        "coloux": ("colour", "colour", 3, 2, 40),
        "coloÛr": ("colour", "colour", 3, 2, 40),
        "trees": (None, "trees", 6, 2, None),
        "treed": (None, "treed", 6, 2, None),
        "treex": ("treed", "treed", 3, 2, 6),
    }
    assert spelling_variants(documents(spark, [])).count() == 0


def test_forms_are_followed_to_the_end(spark):
    steps = spark.createDataFrame([(str(k), str(k + 1)) for k in range(13)], "word string, form string")
    assert {tuple(r) for r in follow(steps).collect()} == {(str(k), "13") for k in range(13)}


def test_targets_stop_at_twice_the_size():
    assert source_targets({"a": 100, "b": 100, "c": 100}) == {"a": 200, "b": pytest.approx(500 / 3), "c": pytest.approx(250 / 3)}
    assert source_targets({None: 10, "a": 0, "B": 10}) == {"B": 20, "a": 0, None: 10}
    assert source_targets({}) == {}


def test_mix_meets_the_targets(spark):
    r = random.Random(5)
    rows = [(k, " ".join(["w"] * int(r.paretovariate(1.5) * 9)), r.choice(["a", "a", "b", "c", "d", "é", None])) for k in range(4000)]
    rows += [(9000 + k, "the same four words", "a") for k in range(6000)] + [(5000, None, "b"), (5001, " \n", "empty"), (5002, "w " * 2_000, "b")]
    found = mix_sources(documents(spark, rows)).collect()
    sizes = {k: len((text or "").split()) for k, text, _ in rows}
    source = {k: s for k, _, s in rows}
    taken, target = Counter(), {}
    for row in found:
        assert row["size"] == sizes[row["doc_id"]] and row["taken"] in {0, row["size"], 2 * row["size"]}
        taken[source[row["doc_id"]]] += row["taken"]
        target[source[row["doc_id"]]] = row["target"]
    assert len(found) == len(rows)
    assert target == pytest.approx(source_targets({s: sum(sizes[k] for k in sizes if source[k] == s) for s in set(source.values())}))
    assert all(taken[s] == pytest.approx(target[s], rel=0.005) for s in target)
    again = mix_sources(documents(spark, rows).repartition(3)).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, found))
    assert mix_sources(documents(spark, []).withColumn("source", F.lit(None).cast("string"))).count() == 0
