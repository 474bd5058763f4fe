"""Near-duplicate documents: a set-similarity join over word shingles.

Two documents are linked when the Jaccard similarity of their sets of distinct
five-word shingles is at least ``threshold``; linked documents form components.

How pairs are found without comparing everything:

1. Documents with the same set are one class, represented by its smallest id.
2. Each class keeps a sketch, its ``SKETCH`` smallest shingle hashes. Among the
   smallest hashes of the union of two similar sets nearly all are shared, so
   similar classes share at least ``SHARED`` sketch hashes. (At similarity 0.75
   fewer are shared once in about 10^12 pairs; sets of up to ``SKETCH``
   shingles are kept whole, for them nothing is left to chance.) Ordered from
   the rarest hash, only the first ``SKETCH - SHARED + 1`` then need index
   lists, which leaves license lines and other boilerplate out of the index.
3. Index lists that start with the same class, the leader, hold nearly the same
   classes. They are joined into one list, so each set is sent once per leader.
4. A joined list is ordered by distance from its leader. Classes linked to the
   leader need no further comparison with each other. For every other class the
   triangle inequality gives the position where possible partners begin; all
   before is skipped. Its overlaps are derived from those of the leader by
   visiting only the shingles in which the two differ.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.text import bit_of, id_bits, stored, table, text_of

SKETCH = 40
SHARED = 9

_random = np.random.default_rng(20240229)
_BYTE_HASH = _random.integers(0, 1 << 64, 256, np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_UNBASE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_PLACE = _random.integers(0, 1 << 63, 8, np.uint64) * np.uint64(2) + np.uint64(1)
_IS_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


@lru_cache(maxsize=3)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(size, _BASE), np.full(size, _UNBASE)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


def shingle_set(text: str, words: int = 5) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the ``words``-word shingles of ``text``.

    A-Z are lower-cased first. A text with fewer words is one shingle, one
    without words has none.
    """
    raw = np.frombuffer(text.encode("utf-8", "surrogatepass").lower(), np.uint8)
    inside = np.zeros(len(raw) + 2, np.int8)
    inside[1:-1] = ~_IS_SPACE[raw]
    edges = np.flatnonzero(np.diff(inside))
    begins, ends = edges[::2], edges[1::2]
    n = len(begins)
    if not n:
        return np.empty(0, np.uint64)
    up, down = _powers(1 << max(16, int(len(raw)).bit_length()))
    total = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_BYTE_HASH[raw] * up[: len(raw)], out=total[1:])
    hashed = _mix((total[ends] - total[begins]) * down[begins])
    width = min(n, words)
    mixed = np.full(n - width + 1, width, np.uint64)
    for k in range(width):
        mixed += hashed[k : n - width + 1 + k] * _PLACE[k]
    return np.unique(_mix(mixed))


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, digests, smallest = [], [], []
        for value in batch.column(1):
            hashes = shingle_set(value.as_py())
            sizes.append(len(hashes))
            digests.append(blake2b(hashes.tobytes(), digest_size=16).digest())
            smallest.append(hashes[:SKETCH].view(np.int64))
        ends = np.cumsum([0, *map(len, smallest)], dtype=np.int32)
        values = np.concatenate(smallest) if smallest else np.empty(0, np.int64)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0),
                pa.array(sizes, pa.int64()),
                pa.array(digests, pa.binary()),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(values)),
            ],
            names=["doc_id", "n_shingles", "digest", "sketch"],
        )


def _list_members(sketches: DataFrame) -> DataFrame:
    """(leader, rep): the classes of each joined index list."""
    hashes = sketches.select("rep", F.size("sketch").alias("kept"), F.explode("sketch").alias("hash")).repartition("hash")
    frequency = hashes.groupBy("hash").agg(F.count(F.lit(1)).alias("frequency")).where("frequency > 1")
    # Hashes of one class alone come first in its order and link nothing; the rest of the prefix is indexed.
    needed = F.least(F.lit(SHARED), F.ceil(F.col("kept") * 0.75).cast("int"))
    length = F.greatest(F.lit(0), F.size("common") + 1 - needed)
    indexed = (
        hashes.join(frequency, "hash")
        .groupBy("rep", "kept")
        .agg(F.sort_array(F.collect_list(F.struct("frequency", "hash"))).alias("common"))
        .select("rep", F.explode(F.slice("common.hash", F.lit(1), length)).alias("hash"))
        .repartition("hash")
    )
    leaders = indexed.groupBy("hash").agg(F.min("rep").alias("leader"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return indexed.join(leaders, "hash").select("leader", "rep").distinct()


def _ranges(lows: np.ndarray, highs: np.ndarray) -> np.ndarray:
    """All integers of the ranges [low, high), one after the other."""
    sizes = highs - lows
    before = np.cumsum(sizes) - sizes
    return np.arange(sizes.sum()) + np.repeat(lows - before, sizes)


def links_of_list(ids: np.ndarray, sets: list[np.ndarray], leader: int, percent: int) -> list[tuple[int, int]]:
    """Links among the sets of one joined index list, as (member, smallest
    linked member), enough to connect all that belong together."""
    sizes = np.array([len(s) for s in sets])
    shingles, local = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(ids)), sizes)
    first = int(np.flatnonzero(ids == leader)[0])
    in_leader = np.zeros(len(shingles), bool)
    in_leader[local[owner == first]] = True
    overlap = np.bincount(owner, in_leader[local], len(ids)).astype(np.int64)
    distance = 1 - overlap / (sizes + sizes[first] - overlap)
    order = np.lexsort((ids, distance))
    place = np.empty(len(ids), np.int64)
    place[order] = np.arange(len(ids))
    ids, sizes, overlap, distance = ids[order], sizes[order], overlap[order], distance[order]
    index = np.sort(local.astype(np.int64) * len(ids) + place[owner])  # by shingle, then by position
    by_member = np.argsort(place[owner], kind="stable")
    own = np.split(local[by_member], np.cumsum(sizes)[:-1])

    root = np.arange(len(ids))

    def top(k: int) -> int:
        while root[k] != k:
            root[k] = root[root[k]]
            k = root[k]
        return k

    linked = 100 * overlap >= percent * (sizes + sizes[0] - overlap)
    root[linked] = 0
    radius = 1 - percent / 100 + 1e-9
    for k in np.flatnonzero(~linked).tolist():
        start = int(np.searchsorted(distance, distance[k] - radius))
        if start >= k:
            continue
        mine = own[k]
        differ = np.setxor1d(mine, own[0], assume_unique=True)
        if len(differ) < len(mine):
            shared, visit = overlap[start:k].copy(), differ
            weight = np.where(in_leader[differ], -1, 1)
        else:
            shared, visit, weight = np.zeros(k - start, np.int64), mine, np.ones(len(mine), np.int64)
        low = np.searchsorted(index, visit * len(ids) + start)
        high = np.searchsorted(index, visit * len(ids) + k)
        seen = index[_ranges(low, high)] % len(ids) - start
        shared += np.bincount(seen, np.repeat(weight, high - low), k - start).astype(np.int64)
        for other in (np.flatnonzero(100 * shared >= percent * (sizes[start:k] + sizes[k] - shared)) + start).tolist():
            a, b = top(k), top(other)
            root[max(a, b)] = min(a, b)
    parts: dict[int, int] = {}
    tops = [top(k) for k in range(len(ids))]
    for k, t in enumerate(tops):
        parts[t] = min(parts.get(t, int(ids[k])), int(ids[k]))
    return [(int(ids[k]), parts[t]) for k, t in enumerate(tops) if int(ids[k]) != parts[t]]


def _probably_in(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` without most rows whose id is not in ``ids``, so that few texts are
    shuffled; a join by id has to follow."""
    found = docs.select("*", *bit_of("doc_id")).join(F.broadcast(id_bits(ids, "rep")), "word")
    return found.where(F.col("bits").bitwiseAND(F.col("bit")) != 0).select(*docs.columns)


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` without the rows whose id is in ``ids``. Only rows whose bit is set
    are joined by id; all others, most of them, stay where they are."""
    word, bit = bit_of("doc_id")
    row = F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("row")
    marked = docs.select(row, "doc_id", word, bit).join(F.broadcast(id_bits(ids, "doc_id")), "word", "left")
    maybe = F.coalesce(F.col("bits").bitwiseAND(F.col("bit")) != 0, F.lit(False))
    unsure = marked.where(maybe).join(ids, "doc_id", "left_anti")
    return marked.where(~maybe).select("row.*").unionByName(unsure.select("row.*"))


def similar_classes(docs: DataFrame, members: DataFrame, percent: int, block_sets: int) -> DataFrame:
    """(a, b) links between classes, from the whole sets of each joined list.

    Lists of more than ``block_sets`` classes are cut into blocks, and every
    pair of blocks is compared in a task of its own.
    """
    blocks = members.groupBy("leader").agg(F.ceil(F.count(F.lit(1)) / block_sets).alias("blocks"))
    lists = members.join(blocks, "leader").groupBy("rep").agg(F.collect_list(F.struct("leader", "blocks")).alias("lists"))
    texts = _probably_in(text_of(docs), lists.select("rep")).join(lists, F.col("doc_id") == F.col("rep")).select("rep", "text", "lists")

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rep, text, lists in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
                data = shingle_set(text.as_py()).tobytes()
                keys = []
                for entry in lists.as_py():
                    leader, n = entry["leader"], entry["blocks"]
                    own = rep // 7 % n
                    keys += [(leader, a * n + b) for a in range(n) for b in range(a, n) if own in (a, b) or rep == leader]
                if keys:
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([k[0] for k in keys], pa.int64()),
                            pa.array([k[1] for k in keys], pa.int64()),
                            pa.array([rep] * len(keys), pa.int64()),
                            pa.array([data] * len(keys), pa.binary()),
                        ],
                        names=["leader", "block", "rep", "shingles"],
                    )

    def link(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        found = {r: s for r, s in zip(rows["rep"].to_pylist(), rows["shingles"].to_pylist())}
        ids = np.array(sorted(found), np.int64)
        sets = [np.frombuffer(found[k], np.uint64) for k in ids.tolist()]
        links = links_of_list(ids, sets, key[0].as_py(), percent)
        return pa.table({"a": pa.array([x[0] for x in links], pa.int64()), "b": pa.array([x[1] for x in links], pa.int64())})

    dealt = texts.mapInArrow(deal, "leader long, block long, rep long, shingles binary")
    return dealt.groupBy("leader", "block").applyInArrow(link, "a long, b long")


def connected(links: DataFrame) -> DataFrame:
    """(id, component): the smallest id reachable from each linked id.

    Alternates two steps until nothing changes: every id's larger neighbours
    are tied to its smallest neighbour, then its smaller ones. Each halves long
    chains, so the number of rounds grows with the logarithm of their length.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "links")
    state = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        edges = stored(small.select("e.a", "e.b").where("a <> b").distinct(), "links")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.groupBy("a").agg(F.min("b").alias("component")).withColumnRenamed("a", "id")
        state = now


def near_duplicates(docs: DataFrame, threshold: float = 0.75, block_sets: int = 4096) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    The component is the smallest ``doc_id`` reachable over links, the document
    itself included. Null texts and texts without words have no shingles and
    are linked with nothing; texts of fewer than five words are linked with the
    same words only. An empty table gives an empty one. Repeated rows with one
    text stay separate rows of one component.
    """
    percent = round(100 * threshold)
    if percent < 75:
        raise ValueError("sketches are sized for a similarity of 0.75 or more")
    sketches = stored(text_of(docs).mapInArrow(_sketch, "doc_id long, n_shingles long, digest binary, sketch array<long>"), "sketches")
    classes = sketches.where("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("rep"), F.any_value("sketch").alias("sketch"))
    members = stored(_list_members(classes), "lists")
    components = connected(similar_classes(docs, members, percent, block_sets))
    names = sketches.where("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("rep"))
    labels = names.join(components, F.col("rep") == F.col("id"), "left").select("digest", F.coalesce("component", "rep").alias("component"))
    return sketches.join(labels, "digest", "left").select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def one_of_each(docs: DataFrame) -> DataFrame:
    """The documents of ``docs`` without near duplicates, in the same columns.

    Of each component the smallest id stays. Rows that repeat both an id and
    its text are one document and stay once. Rows without an id belong to no
    component and stay.
    """
    stays = F.col("doc_id") == F.col("component_id")
    ids = near_duplicates(docs).groupBy("doc_id").agg(F.count_if(stays).alias("rows"))
    ids = stored(ids.where("doc_id IS NOT NULL AND rows <> 1"), "repeated")
    kept = _without(docs, ids.where("rows = 0").select("doc_id"))
    if not ids.where("rows > 1").isEmpty():
        kept = kept.where("doc_id IS NOT NULL").dropDuplicates(["doc_id", "text"]).unionByName(docs.where("doc_id IS NULL"))
    return kept


def document_components(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate component of every document."""
    return near_duplicates(table(spark, base, "documents"))
