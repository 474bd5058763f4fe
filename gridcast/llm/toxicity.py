"""Toxicity scores learned from confirmed toxic examples and unlabelled text.

Only some toxic documents are confirmed; the rest of the corpus is a mixture
of both classes. The classifier minimises the non-negative
positive-unlabelled risk: with the share ``prior`` of toxic text known, the
loss of the clean class is the loss on unlabelled text minus the part that its
toxic share explains, and is never let below zero.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.decontamination import words_of
from gridcast.llm.text import stored, table, text_of

BINS = 1 << 20


def word_features(text: str | None, stem_sizes: tuple[int, ...] = (4, 5, 6, 7, 8), stem_share: float = 0.01) -> list[int]:
    """Hashed features of a text: its distinct words, and the word beginnings
    that at least two words and ``stem_share`` of all words have. Beginnings
    catch inflected and compound forms that are each too rare to learn."""
    words = words_of(text)
    counts = Counter(words)
    starts: dict[bytes, int] = {}
    for word, n in counts.items():
        for size in stem_sizes:
            if len(word) <= size:
                break
            start = word[:size]
            starts[start] = starts.get(start, 0) + n
    least = max(2, stem_share * len(words))
    found = {zlib.crc32(word) % BINS for word in counts}
    found.update([zlib.crc32(start, 1) % BINS for start, n in starts.items() if n >= least])
    return list(found)


def count_features(texts: DataFrame, among: np.ndarray | None = None, least: int = 1) -> np.ndarray:
    """How many rows of ``texts`` hold each feature, for those in ``among`` and at
    least ``least`` rows; else 0. Every task passes on one count per feature."""
    shared = None if among is None else texts.sparkSession.sparkContext.broadcast(among)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BINS, np.int64)
        for batch in batches:
            for value in batch.column(0):
                total[word_features(value.as_py())] += 1
        found = np.flatnonzero(total) if shared is None else shared.value[total[shared.value] > 0]
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.int32()), pa.array(total[found])], names=["feature", "n"])

    sums = texts.select("text").mapInArrow(count, "feature int, n long").groupBy("feature").agg(F.sum("n").alias("n"))
    rows = sums.where(F.col("n") >= least).toArrow()
    counts = np.zeros(BINS, np.int64)
    counts[rows["feature"].to_numpy()] = rows["n"].to_numpy()
    return counts


class PositiveUnlabelledClassifier:
    """Linear classifier over chosen features."""

    def __init__(self, prior: float, rounds: int = 400, rate: float = 0.05, shrink: float = 1e-4):
        self.prior, self.rounds, self.rate, self.shrink = prior, rounds, rate, shrink
        self.weights: dict[int, float] = {}
        self.bias = -4.0

    def fit(self, chosen: np.ndarray, positive: list[np.ndarray], unlabelled: list[np.ndarray]) -> PositiveUnlabelledClassifier:
        """Learn from rows that list the places of their features in ``chosen``."""
        if not positive or not unlabelled or not len(chosen):
            return self
        rows = [*positive, *unlabelled]
        row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
        col = np.concatenate(rows)
        toxic = np.arange(len(rows)) < len(positive)
        n_positive, n_unlabelled = len(positive), len(unlabelled)
        theta, first, second = np.zeros(len(chosen) + 1), np.zeros(len(chosen) + 1), np.zeros(len(chosen) + 1)
        theta[-1] = np.log(self.prior / (1 - self.prior))
        for step in range(1, self.rounds + 1):
            score = np.bincount(row, theta[col], len(rows)) + theta[-1]
            chance = 1 / (1 + np.exp(-np.clip(score, -30, 30)))
            as_clean = -np.log1p(-np.minimum(chance, 1 - 1e-12))
            clean_risk = as_clean[~toxic].mean() - self.prior * as_clean[toxic].mean()
            # Slopes of the logistic loss: chance - 1 as toxic, chance as clean.
            as_clean_slope = np.where(toxic, -self.prior * chance / n_positive, chance / n_unlabelled)
            if clean_risk >= 0:
                slope = as_clean_slope + np.where(toxic, self.prior * (chance - 1) / n_positive, 0)
            else:
                slope = -as_clean_slope  # step back until the clean risk is no longer below zero
            gradient = np.append(np.bincount(col, slope[row], len(chosen)), slope.sum())
            gradient[:-1] += self.shrink * theta[:-1]
            first = 0.9 * first + 0.1 * gradient
            second = 0.999 * second + 0.001 * gradient**2
            theta -= self.rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
        self.weights = dict(zip(chosen.tolist(), theta[:-1].tolist()))
        self.bias = float(theta[-1])
        return self

    def score(self, text: str | None) -> float:
        get = self.weights.get
        total = self.bias + sum([get(k, 0.0) for k in word_features(text)])
        return float(1 / (1 + np.exp(-min(30.0, max(-30.0, total)))))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, most_positive: int = 10_000, most_unlabelled: int = 20_000, least_gap: float = 4.0
) -> PositiveUnlabelledClassifier:
    """Fit on about ``most_positive`` confirmed and ``most_unlabelled`` unlabelled
    documents at most, chosen by a hash of their ids.

    ``labels`` has ``doc_id`` and ``toxic``; its share of toxic rows is the
    class prior. Without any toxic row every text gets the same low score.
    Features are those that confirmed examples hold clearly more often than all
    documents do: by ``least_gap`` standard errors, counted over the whole corpus.
    Null texts count as empty, repeated rows count each time.
    """
    known = labels.where(F.col("toxic").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    total, toxic = known.agg(F.count("toxic"), F.sum("toxic")).first()
    prior = min(0.9, max(1e-4, (toxic or 0) / max(1, total)))
    if not toxic:
        return PositiveUnlabelledClassifier(prior)
    texts, documents = text_of(docs), docs.count()

    def share(part: DataFrame, rows: int, most: int) -> DataFrame:
        return part.where(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000)) < int(1_000_000 * min(1.0, most / max(1, rows))))

    # About most_positive ids at most.
    positive = texts.join(F.broadcast(share(known.where("toxic = 1"), toxic, most_positive).select("doc_id")), "doc_id")
    positive = stored(positive, "confirmed-examples")
    held = count_features(positive, least=3)
    usual = count_features(texts, np.flatnonzero(held)) + 1
    expected = usual * (positive.count() / max(1, documents))
    chosen = np.flatnonzero((held > 0) & (held - expected >= least_gap * np.sqrt(expected)))
    places = docs.sparkSession.sparkContext.broadcast({int(k): place for place, k in enumerate(chosen)})

    def present(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = places.value
        for batch in batches:
            rows = [[place[k] for k in word_features(value.as_py()) if k in place] for value in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(pa.int32()))], names=["toxic", "features"])

    sample = positive.select(F.lit(True).alias("toxic"), "text").union(share(texts, documents, most_unlabelled).select(F.lit(False), "text"))
    found = sample.mapInArrow(present, "toxic boolean, features array<int>").toArrow()
    groups: dict[bool, list[np.ndarray]] = {True: [], False: []}
    for is_toxic, features in zip(found["toxic"].to_pylist(), found["features"]):
        groups[is_toxic].append(np.asarray(features.values, dtype=np.int64))
    return PositiveUnlabelledClassifier(prior).fit(chosen, groups[True], groups[False])


def score_toxicity(docs: DataFrame, model: PositiveUnlabelledClassifier) -> DataFrame:
    """``doc_id`` and ``score`` of every document; null and empty texts get the score of no words."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [shared.value.score(value.as_py()) for value in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], names=["doc_id", "score"])

    return text_of(docs).mapInArrow(score, "doc_id long, score double")


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document; a third of the ids never gives labels and serves for evaluation."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = table(spark, base, "documents")
    model = fit_toxicity(docs, table(spark, base, "labels").where(~held_out))
    scores = score_toxicity(docs, model)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
