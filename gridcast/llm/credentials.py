"""Secret scanning: labelled secrets, keys, and credentials in several parts.

Patterns find what is a secret by its form alone. Other strings, such as an
unlabelled random string, a user name or an address, are weak candidates: they
are reported only when a complementary part stands close by, as in a
connection setting that names a host, a user and a key.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.llm.text import table, text_of

#: Kinds that count by themselves, in the order of equal starts.
BASE_KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
#: Weak candidates: a long string of mixed characters, a named user, an address.
RANDOM = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")
USER = re.compile(r"""(?ai:\b(?:user(?:name)?|login|account|client_?id)["']?\x20{0,4}[:=]\x20{0,4}["']?)([A-Za-z0-9@._-]{3,})""")
ENDPOINT = re.compile(r"""(?:https?|ftp|jdbc|postgres|mysql|redis|mongodb|amqp)://[^\s"'<>]+""")

SPAN = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])


def spans_of(text: str) -> list[tuple[str, int, int]]:
    """Every base span and weak candidate of a text, as (kind, start, end) in characters."""
    found = []
    if "=" in text or ":" in text:
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 6]
        found += [("user", *m.span(1)) for m in USER.finditer(text)]
        if "://" in text:
            found += [("endpoint", *m.span()) for m in ENDPOINT.finditer(text)]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    # Both lists are in order of start, so one walk finds what overlaps.
    others = sorted((start, end) for _, start, end in found)
    at = reach = 0
    for m in RANDOM.finditer(text):
        while at < len(others) and others[at][0] < m.end():
            reach = max(reach, others[at][1])
            at += 1
        word = m[0]
        if reach <= m.start() and any(map(str.isdigit, word)) and any(map(str.islower, word)) and any(map(str.isupper, word)):
            found.append(("key", *m.span()))
    return found


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [[{"kind": k, "start": s, "end": e} for k, s, e in spans_of(v.as_py())] for v in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(SPAN))], names=["doc_id", "found"])


def link_credentials(docs: DataFrame, reach: int = 300) -> DataFrame:
    """``doc_id`` and ``spans``, an array of (start, rank, kind, end) in order of start.

    Base spans always count. A weak key counts when a user, an access
    identifier or an endpoint begins within ``reach`` characters of it; a user
    counts when a secret does, and so does an endpoint, unless the secret is a bare
    hexadecimal string, which near a web address is mostly a commit or checksum. The scope is the document: an
    ordered range window joins each part with the interval around it, so no
    pairs are made. Null and empty texts have no spans; rows that repeat a
    ``doc_id`` are reported once, with the distinct spans of all.
    """
    parts = text_of(docs).mapInArrow(_scan, "doc_id long, found array<struct<kind:string,start:int,end:int>>")
    parts = parts.select("doc_id", F.explode_outer("found").alias("p")).select("doc_id", "p.*").distinct()
    near = Window.partitionBy("doc_id").orderBy("start").rangeBetween(-reach, reach)
    is_secret = F.col("kind").isin("assign", "hex", "key")
    is_named = F.col("kind").isin("assign", "key")
    is_owner = F.col("kind").isin("access", "user", "endpoint")
    linked = parts.withColumns({"secrets": F.count_if(is_secret).over(near), "named": F.count_if(is_named).over(near), "owners": F.count_if(is_owner).over(near)})
    counts = (
        F.col("kind").isin(*BASE_KINDS)
        | ((F.col("kind") == "key") & (F.col("owners") > 0))
        | ((F.col("kind") == "user") & (F.col("secrets") > 0))
        | ((F.col("kind") == "endpoint") & (F.col("named") > 0))
    )
    rank = F.array_position(F.array(*map(F.lit, [*BASE_KINDS, "key", "user", "endpoint"])), F.col("kind"))
    span = F.struct("start", rank.alias("rank"), "kind", "end")
    return linked.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.when(counts, span))).alias("spans"))


def joined_spans(spans: Column) -> Column:
    """kind:start:end of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def secret_spans(spark: SparkSession, base: str) -> DataFrame:
    """Secrets in every document: counts of the base kinds and where all spans lie."""
    found = link_credentials(table(spark, base, "documents"))
    base_spans = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    counts = [F.size(F.filter("spans.kind", F.lit(kind).__eq__)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(joined_spans(base_spans), 256).alias("base_sha256"), joined_spans(F.col("spans")).alias("spans"))
