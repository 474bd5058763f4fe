"""Line de-duplication against levelled, sorted runs of line hashes.

The runs remember which lines were seen, in how many documents, and the
largest document id that holds each. Documents arrive in batches, largest ids
first. A batch adds one sorted run of the lines that are not settled yet, found
by an anti-join with the runs so far; when a level is full, its runs are merged
into one run of the next level. So old hashes are rewritten a few times only,
however many batches follow. Everything here is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.text import WHITESPACE, Scratch, ascii_lower, bit_of, id_bits, stored, table, with_text

HASH = ["hash1", "hash2"]
#: Largest filter of document ids: 2^27 bits, in 2 million rows.
MOST_BITS = 1 << 27


def version_of(text: str) -> Column:
    """Tells texts of one id apart."""
    return F.xxhash64(F.coalesce(text, F.lit(""))).alias("version")


def line_key(line: Column) -> Column:
    """What makes two lines equal: white space at the ends and A-Z or a-z don't count."""
    return ascii_lower(F.btrim(line, F.lit(WHITESPACE)))


def keyed_lines(docs: DataFrame, min_length: int) -> DataFrame:
    """(doc_id, version, line, hash1, hash2) of every line whose key has ``min_length`` or more characters.

    Two 64-bit hashes with different seeds stand for the key; ``version`` tells
    texts of one id apart.
    """
    lines = docs.select("doc_id", version_of("text"), F.posexplode(F.split(F.coalesce("text", F.lit("")), "\n")).alias("line", "words"))
    keys = lines.select("doc_id", "version", "line", line_key(F.col("words")).alias("key")).where(F.length("key") >= min_length)
    return keys.select("doc_id", "version", "line", F.xxhash64("key").alias("hash1"), F.xxhash64(F.lit(1), "key").alias("hash2"))


class LineRuns:
    """Runs of (hash1, hash2, documents, keeper), in levels of at most ``fan_in`` runs.

    Every run is a new table in ``scratch``, sorted by hash, and never changes.
    """

    def __init__(self, scratch: Scratch, min_documents: int, fan_in: int = 4):
        self.scratch = scratch
        self.min_documents = min_documents
        self.fan_in = fan_in
        self.levels: list[list[DataFrame]] = [[]]

    def _merged(self, runs: list[DataFrame]) -> DataFrame:
        union = runs[0]
        for run in runs[1:]:
            union = union.unionByName(run)
        return union.groupBy(*HASH).agg(F.sum("documents").alias("documents"), F.max("keeper").alias("keeper"))

    def settled(self) -> DataFrame | None:
        """Lines that enough documents hold: hashes, number of documents and keeper."""
        runs = [run for level in self.levels for run in level]
        return self._merged(runs).where(F.col("documents") >= self.min_documents) if runs else None

    def add(self, lines: DataFrame) -> None:
        """Add a batch of keyed lines whose documents are in no earlier batch."""
        # Distinct documents first: a line of very many documents is counted in many tasks.
        holders = lines.select(*HASH, "doc_id").distinct()
        new = holders.groupBy(*HASH).agg(F.count("doc_id").alias("documents"), F.max("doc_id").alias("keeper"))
        settled = self.settled()
        if settled is not None:
            new = new.join(settled, HASH, "left_anti")
        self._place(new, 0)

    def _place(self, run: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(self.scratch.stored(run.sortWithinPartitions(*HASH), f"line-run-{level}"))
        if len(self.levels[level]) == self.fan_in:
            full, self.levels[level] = self.levels[level], []
            self._place(self._merged(full), level + 1)


def repeated_lines(docs: DataFrame, min_length: int = 20, min_documents: int = 3, batches: int = 4, fan_in: int = 3) -> DataFrame:
    """(doc_id, version, dropped): numbers of the lines, from 0, that each document loses."""
    shares = F.array(*[F.lit(k / batches) for k in range(1, batches)])
    bounds = docs.agg(F.percentile_approx("doc_id", shares)).first()[0] or []
    above = [F.when(F.col("doc_id") > bound, F.lit(1)).otherwise(F.lit(0)) for bound in set(bounds)]
    with Scratch(docs.sparkSession) as scratch:
        lines = scratch.stored(keyed_lines(docs, min_length).withColumn("batch", sum(above, F.lit(0))), "lines")
        runs = LineRuns(scratch, min_documents, fan_in)
        for number in range(len(above), -1, -1):
            runs.add(lines.where(F.col("batch") == number))
        lost = lines.join(runs.settled(), HASH).where("doc_id <> keeper")
        return stored(lost.groupBy("doc_id", "version").agg(F.collect_set("line").alias("dropped")), "lost-lines")


def dedup_lines(docs: DataFrame, **options: int) -> DataFrame:
    """``doc_id``, ``n_lines``, ``n_dropped``, ``kept_text`` and ``others`` (the
    other columns of ``docs``) of every document.

    A line whose key has at least ``min_length`` characters and occurs in at
    least ``min_documents`` documents stays only in the document with the
    largest id that holds it, there as often as it occurs. All other lines
    stay, in order. A null or empty text is one empty line. Rows that repeat a
    ``doc_id`` count as one document, but each loses lines of its own text
    only. Rows without an id lose none. No rows give no rows.
    """
    others = F.struct(*[F.col(f"`{name}`") for name in docs.columns if name != "text"])
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), version_of("text"), others.alias("others"))
    lost = repeated_lines(docs, **options)
    # Only texts that may lose a line are shuffled; a bit for each of their ids tells them apart.
    size = min(MOST_BITS, 1 << (16 * lost.count() + 64).bit_length())
    word, bit = bit_of("doc_id", size)
    marked = texts.withColumns({"word": word, "bit": bit}).join(F.broadcast(id_bits(lost, "doc_id", size)), "word", "left")
    loses = F.coalesce(F.col("bits").bitwiseAND(F.col("bit")) != 0, F.lit(False))
    columns = ["doc_id", "text", "others", "dropped"]
    changed = marked.where(loses).join(lost, ["doc_id", "version"], "left").select(columns)
    same = marked.where(~loses).withColumn("dropped", F.lit(None).cast("array<int>")).select(columns)
    lines = F.split("text", "\n")
    cut = changed.unionByName(same).select("*", lines.alias("lines"))
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("dropped"))
    text = F.when(F.col("dropped").isNull(), F.col("text")).otherwise(F.array_join(F.transform(kept, lambda k: F.get("lines", k)), "\n"))
    return cut.select(
        "doc_id",
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
        text.alias("kept_text"),
        "others",
    )


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """Every document without its repeated lines, in the columns of ``docs``."""
    return with_text(dedup_lines(docs), "kept_text", docs.columns)


def repeated_line_removal(spark: SparkSession, base: str) -> DataFrame:
    """What remains of every document without lines that many documents share."""
    result = dedup_lines(table(spark, base, "documents"))
    return result.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))
