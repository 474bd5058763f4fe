"""Sequence packing: place documents into training sequences of equal length.

Documents are placed by the sum-of-squares rule: each goes where the sum,
over all residual gaps, of the squared number of open sequences with that gap
becomes smallest. That keeps gaps varied, so later documents find a fitting
one and very few tokens of padding are left.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.text import stored, table, text_of
from gridcast.llm.tokens import WordEncoder, tokenizer_json

PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"
NONE = np.int64(1) << 40


@lru_cache(maxsize=1)
def encoder(content: str) -> WordEncoder:
    return WordEncoder(content)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """One row per piece of at most ``capacity`` tokens: a document's ids and
    ``end_id``, cut only when they are longer."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    ending = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(shared.value)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = words.encode(text.as_py()) + ending
                for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[start : start + 4 * capacity]
                    rows.append((doc_id, piece, start // 4, len(part) // 4, zlib.crc32(part)))
            columns = list(zip(*rows)) or [()] * 5
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds)], names=["doc_id", "piece", "start", "length", "ids_crc32"]
            )

    return text_of(docs).mapInArrow(cut, PIECES_SCHEMA)


def place(lengths: list[int], capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each length.

    The longest are placed first, by the sum-of-squares rule. That rule counts
    on lengths yet to come, so at the end what lies in sequences with a gap is
    placed again by best fit, if that takes fewer of them.
    """
    sizes = np.array(lengths, np.int64)
    order = np.argsort(-sizes, kind="stable")
    number, offset = _fill(sizes[order].tolist(), capacity, squares=True)
    made = int(number.max(initial=-1)) + 1
    gap = capacity - np.bincount(number, sizes[order], made)
    loose = gap[number] > 0
    again, places = _fill(sizes[order][loose].tolist(), capacity, squares=False)
    if again.max(initial=-1) + 1 < np.count_nonzero(gap):
        number[loose], offset[loose] = made + again, places
    result = np.empty((2, len(sizes)), np.int64)
    result[:, order] = number, offset
    return result[0], result[1]


def _fill(lengths: list[int], capacity: int, squares: bool) -> tuple[np.ndarray, np.ndarray]:
    """Place lengths in the given order by the sum-of-squares rule, or else by best fit.

    With N(g) open sequences of gap g, putting length s into a gap g changes
    the sum of squares by 2 (N(g-s) - N(g) + 1), closing a sequence by
    1 - 2 N(s), and opening one by 2 N(capacity-s) + 1. Ties go to the
    smallest gap.
    """
    count = np.zeros(capacity + 1, np.int64)
    closed = np.full(capacity + 1, NONE)  # added where no sequence has the gap
    open_by_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
    number, offset, made = np.empty(len(lengths), np.int64), np.zeros(len(lengths), np.int64), 0
    for k, size in enumerate(lengths):
        gap = capacity
        if size < capacity:
            cost = closed[size:capacity]
            if squares:
                cost = cost + 2 * (count[: capacity - size] - count[size:capacity] + 1)
                cost[0] = 1 - 2 * count[size] + closed[size]
            best = int(cost.argmin())
            if cost[best] < (2 * count[capacity - size] + 1 if squares else NONE):
                gap = size + best
        if gap == capacity:
            sequence, made = made, made + 1
        else:
            sequence = open_by_gap[gap].pop()
            count[gap] -= 1
            if not count[gap]:
                closed[gap] = NONE
        rest = gap - size
        if rest:
            open_by_gap[rest].append(sequence)
            count[rest] += 1
            closed[rest] = 0
        number[k], offset[k] = sequence, capacity - gap
    return number, offset


def pack(
    docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1, group_pieces: int = 100_000
) -> DataFrame:
    """Pack documents into sequences of at most ``capacity`` tokens.

    One row per piece: its document, number, ``start`` in the document,
    ``length``, checksum of its ids, ``sequence_id`` and ``offset`` there.
    Offsets leave no gaps. A null or empty text is the end token alone;
    repeated rows are packed as often as they occur; no documents give no rows.

    Pieces are dealt at random into groups of about ``group_pieces``, packed
    independently. A group of that size wastes about one sequence in a
    thousand, so groups, not one global order, decide how far the job scales.
    """
    pieces = stored(token_pieces(docs, tokenizer, capacity, end_id), "pieces")
    groups = max(1, round(pieces.count() / group_pieces))
    names = pieces.columns

    def fill(key: tuple[int], rows: pd.DataFrame) -> pd.DataFrame:
        # An order that looks random but is the same whenever the task runs again.
        rows = rows.sort_values(["ids_crc32", "doc_id", "piece"], kind="stable", ignore_index=True)
        number, offset = place(rows["length"].tolist(), capacity)
        return rows[names].assign(sequence_id=number * groups + key[0], offset=offset)

    group = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups))
    return pieces.groupBy(group.alias("group")).applyInPandas(fill, f"{PIECES_SCHEMA}, sequence_id long, offset long")


def packed_sequences(spark: SparkSession, base: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's place in training sequences of 4096 tokens."""
    return pack(table(spark, base, "documents"), tokenizer_json("word_bpe_49k.json", tokenizer_dir))
