"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.session import scratch_path

#: Characters that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
WHITESPACE = " \t\n\u000b\f\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only. Pure ASCII text takes the fast built-in path; other
    text keeps its accented capitals."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, UPPER.lower())
    )


def text_of(docs: DataFrame) -> DataFrame:
    """Only the id and the text of ``docs``; a null text reads as empty."""
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))


def with_text(docs: DataFrame, text: str, columns: list[str]) -> DataFrame:
    """Rows in the given columns, from a new text and ``others``, which holds
    the rest; ``n_chars`` follows the text."""
    new = {"text": F.col(text), "n_chars": F.length(text).cast("long")}
    return docs.select(*[new.get(name, F.col("others").getField(name)).alias(name) for name in columns])


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back: the plan starts anew
    from files that outlive any executor."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used.

    A column that only a lambda function reads may be computed anew for each
    element, because the optimizer moves it there; an argument is not.
    """
    return F.get(F.transform(F.array(value), use), F.lit(0))


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """What ``combine`` makes of each value and all before it, such as running sums.

    ``combine`` must be associative. The values are taken in blocks of about the
    root of their number, because each step copies the array that it adds to.
    """

    def scan(block: Column) -> Column:
        first = F.slice(block, 1, 1)
        return F.aggregate(F.slice(block, 2, F.greatest(F.size(block), F.lit(1))), first, lambda done, v: F.array_append(done, combine(F.element_at(done, -1), v)))

    def joined(all_values: Column) -> Column:
        width = F.ceil(F.sqrt(F.size(all_values))).cast("int")
        starts = F.sequence(F.lit(1), F.size(all_values), width)
        blocks = F.transform(starts, lambda start: scan(F.slice(all_values, start, width)))

        def shifted(scanned: Column) -> Column:
            def shift(ends: Column) -> Column:
                return F.flatten(F.transform(scanned, lambda block, k: F.when(k == 0, block).otherwise(F.transform(block, lambda v: combine(F.get(ends, k - 1), v)))))

            return let(scan(F.transform(scanned, lambda block: F.element_at(block, -1))), shift)

        return let(blocks, shifted)

    return let(values, lambda v: F.when(F.size(v) > 0, joined(v)).otherwise(v))


class Scratch:
    """Stored tables of one step, in a folder of their own that goes when the step is over.

    Only tables that no later step reads belong here.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folder = scratch_path(spark, "step")

    def __enter__(self) -> Scratch:
        return self

    def stored(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.folder}/{name}-{uuid.uuid4().hex[:12]}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def __exit__(self, *failure: object) -> None:
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(self.folder)
        folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(folder, True)


def bit_of(key: str, size: int = 1 << 24) -> tuple[Column, Column]:
    """Where the bit of an id stands among ``size`` bits: its word and its place there."""
    slot = F.pmod(F.xxhash64(key), F.lit(size))
    return F.shiftright(slot, 6).alias("word"), F.expr(f"shiftleft(1L, cast(pmod(xxhash64({key}), 64) as int))").alias("bit")


def id_bits(ids: DataFrame, key: str, size: int = 1 << 24) -> DataFrame:
    """(word, bits): a bit set for the hash of every id, at most ``size`` / 64 rows however many ids there are."""
    return ids.select(*bit_of(key, size)).groupBy("word").agg(F.bit_or("bit").alias("bits"))


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")
