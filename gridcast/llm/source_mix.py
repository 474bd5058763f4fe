"""Mixing a corpus to target shares of its sources by entropy balancing.

Every document gets a rate: how often the mix takes it. Of all rates between 0
and ``most`` that give each source its target of words, entropy balancing picks
those closest to taking every document once. They are exponentially tilted:
``rate / (most - rate)`` is ``exp(tilt * size) / (most - 1)`` with one tilt a source.
The tilts solve a convex dual problem, here by Newton steps whose sums are
taken over the corpus. Rates are then rounded into whole copies.

Sizes are compared by their leading bits, so a source has at most some 2,000
classes of sizes, whatever the number of its documents. One row per source
passes through the driver; sources are the named parts of a mix, not web hosts.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gridcast.llm.quality_rules import words_in
from gridcast.llm.text import stored, table

WEIGHTS = (5, 2, 1)


def source_targets(sizes: dict[str | None, int], weights: tuple[int, ...] = WEIGHTS, share: float = 1.5, most: float = 2.0) -> dict[str | None, float]:
    """Words to take from each source: ``share`` of all words, by ``weights`` in
    code-point order of the sources (null last, weights repeat). No source gives
    more than ``most`` times its size; what it can't give is shared out again."""
    order = sorted(sizes, key=lambda name: (name is None, name or ""))
    weight = {name: weights[k % len(weights)] for k, name in enumerate(order)}
    targets: dict[str | None, float] = {}
    left, open_ = share * sum(sizes.values()), list(order)
    while open_:
        unit = left / sum(weight[name] for name in open_)
        full = [name for name in open_ if weight[name] * unit > most * sizes[name]]
        for name in full or open_:
            targets[name] = float(most * sizes[name]) if full else weight[name] * unit
        if not full:
            break
        left -= sum(targets[name] for name in full)
        open_ = [name for name in open_ if name not in full]
    return targets


def solve_tilts(classes: DataFrame, targets: dict[str | None, float], most: float = 2.0, steps: int = 60, error: float = 1e-6) -> dict[str | None, float]:
    """The tilt of every source at which its rates give its target.

    ``classes`` has ``source``, ``typical`` (words a document) and ``words``. Each
    step sums words and slope at the current tilts over all sources in one job.
    Words only grow with the tilt, so each sum also narrows the bounds of a
    tilt; a Newton step that leaves them is replaced by their middle.
    """
    spark = classes.sparkSession
    total = {row["source"]: (row["words"], row["mean"]) for row in classes.groupBy("source").agg(F.sum("words").alias("words"), F.try_divide(F.sum(F.col("words") * F.col("typical")), F.sum("words")).alias("mean")).collect()}
    tilts, bounds = {}, {}
    for name, (words, mean) in total.items():
        if not words or targets[name] <= 0:
            tilts[name] = 0.0
        elif targets[name] >= most * words * (1 - error):
            tilts[name] = math.inf
        else:
            tilts[name], bounds[name] = 0.0, [-math.inf, math.inf, 1 / mean]
    for _ in range(steps):
        if not bounds:
            break
        now = spark.createDataFrame([(name, tilts[name]) for name in bounds], "name string, tilt double")
        rate = tilted_rate(F.col("tilt"), F.col("typical"), most)
        slope = F.col("typical") * rate * (1 - rate / most)
        sums = classes.join(F.broadcast(now), F.col("source").eqNullSafe(F.col("name"))).groupBy("source").agg(
            F.sum(F.col("words") * rate).alias("taken"), F.sum(F.col("words") * slope).alias("slope")
        )
        for row in sums.collect():
            name, tilt, missing = row["source"], tilts[row["source"]], targets[row["source"]] - row["taken"]
            if abs(missing) <= error * targets[name]:
                del bounds[name]
                continue
            low, high, width = bounds[name]
            low, high = (tilt, high) if missing > 0 else (low, tilt)
            bounds[name] = [low, high, 2 * width]
            step = tilt + missing / row["slope"] if row["slope"] > 0 else math.nan
            if not max(low, tilt - width) < step < min(high, tilt + width):
                step = (low + high) / 2 if math.isfinite(low + high) else tilt + math.copysign(width, missing)
            tilts[name] = step
    # Sums taken in another order differ in their last digits; without them, every run gives the same tilts.
    return {name: float(f"{tilt:.9g}") for name, tilt in tilts.items()}


def tilted_rate(tilt, size, most: float):
    """How often to take a document of ``size`` words."""
    return most / (1 + (most - 1) * F.exp(-tilt * size))


def round_copies(classes: pd.DataFrame) -> pd.DataFrame:
    """Documents of each class of one source that get a copy more than the whole
    part of their rate. What a class misses by rounding is made up by the next
    one, from long documents to short ones."""
    classes = classes.sort_values("class", ascending=False)
    missing, extra = 0.0, []
    for documents, typical, rate in zip(classes["documents"], classes["typical"], classes["rate"]):
        wanted = documents * (rate - math.floor(rate)) + (missing / typical if typical else 0)
        extra.append(min(documents, max(0, round(wanted))))
        missing = (wanted - extra[-1]) * typical
    return classes.assign(extra=extra)[["source", "class", "documents", "rate", "extra"]]


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.5, most: float = 2.0, group: int = 1000) -> DataFrame:
    """How many words the mix takes of every document.

    Returns ``doc_id``, ``size`` (words), ``source_size``, ``target`` (the
    source's), ``rate``, ``copies`` and ``taken`` (words, with repeats). A null or
    empty text has no words; null is a source of its own; no rows give no rows.
    Repeated rows are taken one by one. Other columns are not read.

    Which documents of a class get the extra copy follows a hash of their ids, in
    groups of about ``group`` documents, so no task orders a whole class.
    """
    size = F.size(words_in(F.coalesce("text", F.lit("")))).cast("long")
    sized = stored(docs.select("doc_id", "source", size.alias("size")), "document-sizes")
    # The six leading bits of the size, and the number of bits after them.
    shift = F.greatest(F.length(F.bin("size")) - 6, F.lit(0))
    classed = sized.withColumn("class", (shift * 64 + F.call_function("shiftright", F.col("size"), shift)).cast("int"))
    classes = classed.groupBy("source", "class").agg(F.count("size").alias("documents"), F.sum("size").alias("words"))
    classes = stored(classes.withColumn("typical", F.col("words") / F.col("documents")), "size-classes")
    sizes = {row["source"]: row["words"] for row in classes.groupBy("source").agg(F.sum("words").alias("words")).collect()}
    targets = source_targets(sizes, weights, share, most)
    tilts = solve_tilts(classes, targets, most)
    sources = docs.sparkSession.createDataFrame(
        [(name, sizes[name], targets[name], tilts[name]) for name in sizes], "name string, source_size long, target double, tilt double"
    )
    same = F.col("source").eqNullSafe(F.col("name"))
    rate = F.when(F.col("tilt") == math.inf, F.lit(float(most))).otherwise(tilted_rate(F.col("tilt"), F.col("typical"), most))
    rated = classes.join(F.broadcast(sources), same).withColumn("rate", rate).select("source", "class", "documents", "typical", "rate")
    rounded = rated.groupBy("source").applyInPandas(round_copies, "source string, class int, documents long, rate double, extra long")
    plan = rounded.join(F.broadcast(sources), same).drop("source", "tilt").withColumnRenamed("class", "kind")
    # A few thousand classes a source at most.
    marked = classed.join(F.broadcast(plan), same & (F.col("class") == F.col("kind")))
    groups = F.ceil(F.col("documents") / group)
    marked = marked.withColumn("hash", F.xxhash64("doc_id", F.lit("mix"))).withColumn("group", F.pmod("hash", groups))
    rank = F.row_number().over(Window.partitionBy("source", "class", "group").orderBy("hash", "doc_id", "size"))
    part = F.col("extra") / F.col("documents")
    # Evenly spread over the ranks of a group; groups start at different places.
    start = F.when(groups == 1, 0.5).otherwise(F.pmod(F.xxhash64("source", "class", "group"), F.lit(1 << 20)) / (1 << 20))
    one_more = F.floor(rank * part + start + 1e-9) - F.floor((rank - 1) * part + start + 1e-9)
    taken = marked.withColumn("copies", (F.floor("rate") + one_more).cast("int"))
    return taken.select("doc_id", "size", "source_size", "target", "rate", "copies", (F.col("copies") * F.col("size")).alias("taken"))


def mixed_sources(spark: SparkSession, base: str) -> DataFrame:
    """Documents mixed by source to one and a half times the corpus."""
    return mix_sources(table(spark, base, "documents"))
