"""Word sequences that repeat with a period, as of templates and stuck generators.

A run is a stretch of words in which words one period apart are equal and which
no neighbour extends. The Lyndon roots of a text point to all of its runs: the
longest Lyndon word at each place, for the order of words and for the reversed
order, gives a period, which is then extended to both sides. How far two places
agree comes from suffix trees of the text and of its reversal, as the depth of
the lowest common ancestor of two leaves.

Most texts hold no run. Only stretches that repeat eight-word sequences go into
a tree; no run of ``LEAST`` words and three periods can lie outside them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gridcast.llm.text import text_of

LEAST, LEAST_EXPONENT, GRAM = 24, 3, 8


class Run(NamedTuple):
    start: int
    length: int
    period: int


def _suffix_tree(text: list[int], letters: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ukkonen's tree of ``text``, whose last letter, 0, occurs nowhere else.

    Returns the edges as sorted ``parent * letters + first letter`` with their
    nodes, and each node's edge length. The node of a leaf is negative: ``~k``
    for the suffix that starts at ``k``.
    """
    n = len(text)
    start, end, link = [0], [0], [0]
    child: dict[int, int] = {}
    starts_of_leaves: list[int] = []
    node = length = waiting = edge = 0
    for i, letter in enumerate(text):
        unlinked = 0
        waiting += 1
        while waiting:
            if not length:
                edge = i
            key = node * letters + text[edge]
            below = child.get(key)
            if below is None:
                child[key] = ~len(starts_of_leaves)
                starts_of_leaves.append(i)
                if unlinked:
                    link[unlinked] = node
                    unlinked = 0
            else:
                first = start[below] if below >= 0 else starts_of_leaves[~below]
                whole = (end[below] if below >= 0 else i + 1) - first
                if length >= whole:
                    edge += whole
                    length -= whole
                    node = below
                    continue
                if text[first + length] == letter:
                    length += 1
                    if unlinked:
                        link[unlinked] = node
                    break
                split = len(start)
                start.append(first)
                end.append(first + length)
                link.append(0)
                child[key] = split
                if below >= 0:
                    start[below] = first + length
                else:
                    starts_of_leaves[~below] = first + length
                child[split * letters + text[first + length]] = below
                child[split * letters + letter] = ~len(starts_of_leaves)
                starts_of_leaves.append(i)
                if unlinked:
                    link[unlinked] = split
                unlinked = split
            waiting -= 1
            if node:
                node = link[node]
            elif length:
                length -= 1
                edge = i - waiting + 1
    edges = np.fromiter(child.keys(), np.int64, len(child))
    nodes = np.fromiter(child.values(), np.int64, len(child))
    return edges, nodes, np.array(end) - np.array(start)


def _tour(edges: np.ndarray, nodes: np.ndarray, lengths: np.ndarray, letters: int, backwards: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Euler tour of a tree: its leaves in order, and for each the depth of the
    lowest common ancestor with the leaf before. ``backwards`` reverses the order
    of letters but for the end of the text, which always comes first."""
    parents, first = np.divmod(edges, letters)
    if backwards:
        first = -first % letters
    order = np.lexsort((-first, parents))  # a stack returns the last child first
    below = nodes[order].tolist()
    bounds = np.searchsorted(parents[order], np.arange(len(lengths) + 1)).tolist()
    size = lengths.tolist()
    leaves, shared = [], []
    stack, depths, low = [0], [0], 0
    while stack:
        node, depth = stack.pop(), depths.pop()
        if depth < 0:  # not the first child: its parent is where the tour turned
            low = depth = ~depth
        if node < 0:
            leaves.append(~node)
            shared.append(low)
            continue
        depth += size[node]
        children = below[bounds[node] : bounds[node + 1]]
        stack += children
        depths += [~depth] * (len(children) - 1)
        depths.append(depth)
    return np.array(leaves), np.array(shared)


class CommonPrefixes:
    """Longest common prefix of any two suffixes in constant time: a range
    minimum over the tour between their leaves."""

    def __init__(self, leaves: np.ndarray, shared: np.ndarray):
        self.rank = np.empty(len(leaves), np.int64)
        self.rank[leaves] = np.arange(len(leaves))
        self.minima = [shared.astype(np.int32)]
        while 2 << len(self.minima) - 1 <= len(shared):
            last, half = self.minima[-1], 1 << len(self.minima) - 1
            self.minima.append(np.minimum(last[:-half], last[half:]))

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """For different suffixes ``a`` and ``b``, element by element."""
        low, high = np.minimum(self.rank[a], self.rank[b]) + 1, np.maximum(self.rank[a], self.rank[b])
        level = np.frexp((high - low + 1).astype(float))[1] - 1
        found = np.empty(len(low), np.int64)
        for k in np.unique(level):
            at = np.flatnonzero(level == k)
            found[at] = np.minimum(self.minima[k][low[at]], self.minima[k][high[at] + 1 - (1 << int(k))])
        return found


def _next_smaller(rank: np.ndarray) -> np.ndarray:
    """For every suffix the next one that sorts before it: where its longest Lyndon word ends."""
    ranks, ends, stack = rank.tolist(), [0] * len(rank), []
    for i, r in enumerate(ranks):
        while stack and ranks[stack[-1]] > r:
            ends[stack.pop()] = i
        stack.append(i)
    return np.array(ends)


def runs_of(words: list[int], least: int = LEAST, exponent: int = LEAST_EXPONENT) -> set[Run]:
    """All runs of at least ``least`` words and ``exponent`` (2 or more) periods."""
    n = len(words)
    known: dict[int, int] = {}
    text = [known.setdefault(word, len(known) + 1) for word in words] + [0]
    letters = len(known) + 1
    tree = _suffix_tree(text, letters)
    ahead = CommonPrefixes(*_tour(*tree, letters))
    reverse_rank = np.empty(n + 1, np.int64)
    reverse_rank[_tour(*tree, letters, backwards=True)[0]] = np.arange(n + 1)
    del tree
    behind = CommonPrefixes(*_tour(*_suffix_tree(text[-2::-1] + [0], letters), letters))
    found: set[Run] = set()
    for rank in (ahead.rank, reverse_rank):
        ends = _next_smaller(rank)[:n]
        place = np.arange(n)
        period = ends - place
        start = place - behind(n - place, n - ends)
        length = ends + ahead(place, ends) - start
        good = (length >= exponent * period) & (length >= least)
        found.update(map(Run, start[good].tolist(), length[good].tolist(), period[good].tolist()))
    return found


def _repeating_stretches(hashes: np.ndarray) -> Iterator[tuple[int, int]]:
    """Bounds of stretches that hold all runs, with at least a word to spare on each side.

    After its first period, a run repeats an earlier sequence of ``GRAM`` words
    at every place up to its last ``GRAM`` words, so at ``enough`` places or more;
    its period is at most half of that many words, plus ``GRAM``.
    """
    n, enough = len(hashes), LEAST * (LEAST_EXPONENT - 1) // LEAST_EXPONENT - GRAM + 1
    if n < LEAST:
        return
    grams = hashes.astype(np.uint64)
    for step in (1, 2, 4):
        grams = (grams[:-step] ^ (grams[:-step] >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + grams[step:]
    order = np.argsort(grams, kind="stable")
    seen = np.zeros(len(grams) + 2, np.int8)
    seen[order[1:] + 1] = grams[order[1:]] == grams[order[:-1]]
    turns = np.flatnonzero(np.diff(seen))
    low = high = -1
    for first, last in zip(turns[::2].tolist(), turns[1::2].tolist()):
        if last - first < enough:
            continue
        before, after = max(0, first - (last - first) // 2 - GRAM - 1), min(n, last + GRAM + 1)
        if before > high:
            if high >= 0:
                yield low, high
            low = before
        low, high = min(low, before), after
    if high >= 0:
        yield low, high


def find_runs(words: list[bytes]) -> list[Run]:
    """Runs of at least 24 words and three periods in a whole text, by start and period."""
    hashes = np.fromiter(map(hash, words), np.int64, len(words))
    found: set[Run] = set()
    for low, high in _repeating_stretches(hashes):
        known: dict[bytes, int] = {}
        part = [known.setdefault(word, len(known)) for word in words[low:high]]
        found.update(Run(run.start + low, run.length, run.period) for run in runs_of(part))
    return sorted(found, key=lambda run: (run.start, run.period))


def without_repetitions(words: list[bytes], runs: list[Run]) -> list[bytes]:
    """The words that no run contains after its first period."""
    if not runs:
        return words
    keep = np.ones(len(words), bool)
    for start, length, period in runs:
        keep[start + period : start + length] = False
    return [words[k] for k in np.flatnonzero(keep)]


RUNS = "doc_id long, n_runs long, start long, length long, period long, exponent_milli long, runs_sha256 string, collapsed_sha256 string"


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Number of runs, the run with the most periods, and digests of all runs and
    of the text without repetitions, for every document.

    A null or empty text has no words and no run. Repeated rows each give a row,
    no rows give none; only ``doc_id`` and ``text`` are read. Of runs with equally
    many periods, the first one counts, then the one with the smallest period.
    """

    def digest(data: bytes) -> str:
        return hashlib.sha256(data).hexdigest()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1):
                words = text.as_py().encode().split()
                runs = find_runs(words)
                best = min(runs, key=lambda run: (-Fraction(run.length, run.period), run.start, run.period), default=None)
                figures = (*best, 1000 * best.length // best.period) if best else (None,) * 4
                lines = "".join([f"{start},{length},{period}\n" for start, length, period in runs])
                rows.append((len(runs), *figures, digest(lines.encode()), digest(b" ".join(without_repetitions(words, runs)))))
            columns = list(zip(*rows)) or [()] * 7
            types = [pa.int64()] * 5 + [pa.string()] * 2
            arrays = [pa.array(column, kind) for column, kind in zip(columns, types)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *arrays], names=[part.split()[0] for part in RUNS.split(", ")])

    return text_of(docs).mapInArrow(search, RUNS)
