"""Spelling variants of a corpus: words one edit apart, led by the common one.

Two words one edit apart share one of any two disjoint letter pairs of either.
So each word is looked up by two disjoint pairs only, its pivots: the two rarest
together, chosen among its three rarest pairs. They are looked up among the three
rarest pairs of all other words. An edit lies before or after a pair that it
spares: the letters on the other side of the pair, and so its distance from that
end of the word, stay as they are. Of two words, the one whose three pairs are
rarer looks up the other: its pivots then are among the other's three, if they
survived the edit.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.text import stored, text_of

LETTERS = r"[A-Za-zÀ-ÿ]+"


def word_counts(docs: DataFrame, most_held: int = 1_000_000) -> DataFrame:
    """(word, n): how often every run of letters occurs, with A-Z in lower case.

    Each task counts before the shuffle; it passes its counts on when it holds
    more than ``most_held`` words.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[str] = Counter()

        def batch_of_counts() -> pa.RecordBatch:
            words = pa.array([word.encode().lower().decode() for word in held], pa.string())
            return pa.RecordBatch.from_arrays([words, pa.array(held.values(), pa.int64())], names=["word", "n"])

        find = re.compile(LETTERS).findall
        for batch in batches:
            for text in batch.column(0):
                held.update(find(text.as_py()))
                if len(held) > most_held:
                    yield batch_of_counts()
                    held.clear()
        yield batch_of_counts()

    return text_of(docs).select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def rarest_pairs(word: str, order: dict[str, int]) -> list[tuple[int, int]]:
    """(order, place) of the word's three rarest letter pairs, and of all that are as rare as the third."""
    pairs = sorted([(order[word[k : k + 2]], k) for k in range(len(word) - 1)])
    return [pair for pair in pairs if pair[0] <= pairs[2][0]]


def pivots(pairs: list[tuple[int, int]], counts: list[int]) -> list[tuple[int, int]]:
    """The two disjoint pairs that the fewest words have together.

    Over the pairs by place: the best partner of each is the rarest one that ends before it.
    """
    by_place = sorted(pairs, key=lambda pair: pair[1])
    best = partner = None
    ended = 0
    for pair in by_place:
        while by_place[ended][1] + 2 <= pair[1]:
            if partner is None or counts[by_place[ended][0]] < counts[partner[0]]:
                partner = by_place[ended]
            ended += 1
        if partner and (best is None or counts[partner[0]] + counts[pair[0]] < counts[best[0][0]] + counts[best[1][0]]):
            best = (partner, pair)
    return list(best)


def letters_of(word: str) -> int:
    """The letters of a word as bits. One edit changes two of them at most."""
    bits = 0
    for letter in set(word):
        bits |= 1 << ord(letter) % 63
    return bits


def unchanged(word: str, place: int) -> tuple[str, str]:
    """What one edit that spares the letter pair at ``place`` leaves of the word:
    all up to the pair, or all from the pair on."""
    return "^" + word[: place + 2], word[place:] + "$"


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, other, other_n), in both directions, for all ``words`` (word, n)
    of four letters or more that are one inserted, deleted or replaced letter apart."""
    pair = F.explode(F.transform(F.sequence(F.lit(1), F.length("word") - 1), lambda k: F.substring(F.col("word"), k, 2)))
    # At most 90 * 90 letter pairs reach the driver.
    usual = words.select(pair.alias("pair")).groupBy("pair").count().orderBy("count", "pair").collect()
    order, counts = {row["pair"]: k for k, row in enumerate(usual)}, [row["count"] for row in usual]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for word, n in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                rarest = rarest_pairs(word, order)
                last = rarest[-1][0]
                head = (word, n, last, letters_of(word))
                rows += [(*head, False, part, len(word)) for _, at in rarest for part in unchanged(word, at)]
                rows += [(*head, True, part, len(word) + more) for _, at in pivots(rarest, counts) for part in unchanged(word, at) for more in (-1, 0, 1)]
            columns = list(zip(*rows)) or [()] * 7
            types = [pa.string(), pa.int64(), pa.int32(), pa.int64(), pa.bool_(), pa.string(), pa.int32()]
            names = ["word", "n", "last", "letters", "asks", "part", "size"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    schema = "word string, n long, last int, letters long, asks boolean, part string, size int"
    placed = stored(words.select("word", "n").mapInArrow(place, schema), "letter-pairs")
    asked = placed.where(~F.col("asks")).drop("asks").withColumnsRenamed({"word": "other", "n": "other_n", "last": "other_last", "letters": "other_letters"})
    alike = F.bit_count(F.col("letters").bitwiseXOR(F.col("other_letters"))) <= 2
    found = placed.where("asks").drop("asks").join(asked, ["part", "size"]).where(alike)
    rarer = F.struct("last", "word") < F.struct("other_last", "other")
    links = found.where(rarer & (F.levenshtein("word", "other", 1) == 1)).select("word", "n", "other", "other_n").distinct()
    links = stored(links, "near-words")
    return links.unionByName(links.select(F.col("other").alias("word"), F.col("other_n").alias("n"), F.col("word").alias("other"), F.col("n").alias("other_n")))


def follow(forms: DataFrame) -> DataFrame:
    """(word, root) from (word, form): the last word that forms lead to.

    Each pass doubles the steps taken. A form is at least twice as common as its
    word, so a chain has no circle and a few passes reach its end.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        roots = moved.drop("moved")
        if moved.where("moved").isEmpty():
            return roots


def spelling_variants(docs: DataFrame, least_letters: int = 5, least_count: int = 3, ratio: int = 2) -> DataFrame:
    """Words of ``least_letters`` or more letters that occur ``least_count`` times
    or more, each with the form it is a variant of.

    ``n_near`` counts the words one edit away. The most common of them, of equally
    common ones the first in code-point order, is the word's ``form`` if it is
    ``ratio`` times as common or more; ``root`` is where the forms lead. Null and
    empty texts have no words, repeated rows count each time, and no rows give no
    words. Only ``text`` is read.
    """
    words = stored(word_counts(docs).where((F.length("word") >= least_letters) & (F.col("n") >= least_count)), "words")
    first = F.min(F.struct((-F.col("other_n")).alias("less"), "other"))
    near = near_words(words).groupBy("word", "n").agg(F.count("other").alias("n_near"), first.alias("first"))
    common = -F.col("first.less") >= ratio * F.col("n")
    near = near.select("word", "n_near", F.when(common, F.col("first.other")).alias("form"), F.when(common, -F.col("first.less")).alias("form_n"))
    near = stored(near, "forms")
    roots = follow(near.where("form IS NOT NULL"))
    return (
        words.join(near, "word", "left")
        .join(roots, "word", "left")
        .select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n")
    )
