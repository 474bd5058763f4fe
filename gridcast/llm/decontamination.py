"""Benchmark decontamination: find test items that leaked into training text.

Test items are normalised to words and put into one generalised suffix
automaton: a graph that accepts every run of words that occurs in any item.
Training documents stream through it word by word; the automaton carries the
longest run of item words that ends at the current word, so one pass over a
text finds every leaked passage, whatever item it comes from.
"""

from __future__ import annotations

import pickle
import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.text import table, text_of
from gridcast.session import scratch_path

#: Bytes that belong to words: digits, lower-case letters and everything beyond ASCII.
WORD_BYTES = bytes(c if 0x30 <= c <= 0x39 or 0x61 <= c <= 0x7A or c >= 0x80 else 0x20 for c in range(256))

SCAN_SCHEMA = "doc_id long, n_words long, n_hit long, spans array<struct<start:int,end:int>>, items array<string>"

#: Bytes of text that are read by one automaton before the next one is loaded.
GATHERED = 64_000_000


def words_of(text: str | None) -> list[bytes]:
    """Words of a text after lower-casing A-Z; a null text has none."""
    return (text or "").encode("utf-8", "surrogatepass").lower().translate(WORD_BYTES).split()


@dataclass
class ItemAutomaton:
    """Generalised suffix automaton over the words of test items.

    A window is ``window`` consecutive words of an item, or the whole item when
    it has fewer. ``full`` maps a state to the items that share its window;
    ``short`` maps a state to the (length, item) of whole short items.
    """

    window: int
    vocab: dict[bytes, int] = field(default_factory=dict)
    step: list[dict[int, int]] = field(default_factory=lambda: [{}])
    link: list[int] = field(default_factory=lambda: [-1])
    length: list[int] = field(default_factory=lambda: [0])
    full: dict[int, set[str]] = field(default_factory=dict)
    short: dict[int, set[tuple[int, str]]] = field(default_factory=dict)
    least: int = 0

    @classmethod
    def build(cls, items: list[tuple[str, str | None]], window: int) -> ItemAutomaton:
        made = cls(window)
        coded = []
        for item, text in items:
            words = [made.vocab.setdefault(w, len(made.vocab)) for w in words_of(text)]
            if words:
                coded.append((item, words))
                last = 0
                for word in words:
                    last = made._extend(last, word)
        for item, words in coded:
            made._mark(item, words)
        made.least = min((min(len(w), window) for _, w in coded), default=0)
        return made

    def _new(self, length: int, link: int, step: dict[int, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.step.append(step)
        return len(self.length) - 1

    def _split(self, parent: int, word: int) -> int:
        """The state that holds ``parent``'s longest run plus ``word`` as its own longest run."""
        state = self.step[parent][word]
        if self.length[state] == self.length[parent] + 1:
            return state
        copy = self._new(self.length[parent] + 1, self.link[state], dict(self.step[state]))
        self.link[state] = copy
        while parent >= 0 and self.step[parent].get(word) == state:
            self.step[parent][word] = copy
            parent = self.link[parent]
        return copy

    def _extend(self, last: int, word: int) -> int:
        if word in self.step[last]:
            return self._split(last, word)
        new = self._new(self.length[last] + 1, 0, {})
        while last >= 0 and word not in self.step[last]:
            self.step[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def advance(self, state: int, run: int, word: int) -> tuple[int, int]:
        """Follow one word: the state and length of the longest item run that now ends here."""
        while word not in self.step[state]:
            state = self.link[state]
            if state < 0:
                return 0, 0
            run = self.length[state]
        return self.step[state][word], run + 1

    def holder(self, state: int, run: int) -> int:
        """The state that holds the last ``run`` words of ``state``'s runs."""
        while self.length[self.link[state]] >= run:
            state = self.link[state]
        return state

    def _mark(self, item: str, words: list[int]) -> None:
        state = run = 0
        for word in words:
            state, run = self.advance(state, run, word)
            if run >= self.window:
                self.full.setdefault(self.holder(state, self.window), set()).add(item)
        if len(words) < self.window:
            self.short.setdefault(self.holder(state, len(words)), set()).add((len(words), item))

    def scan(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Word ranges covered by windows (merged, end exclusive) and the items they belong to."""
        if not self.least or len(words) < self.least:
            return [], set()
        ids = np.array(list(map(self.vocab.get, words, repeat(-1))), dtype=np.int64)
        edges = np.flatnonzero(np.diff(np.concatenate(([False], ids >= 0, [False])).astype(np.int8)))
        begins, ends = edges[::2], edges[1::2]
        long_enough = ends - begins >= self.least
        spans: list[tuple[int, int]] = []
        items: set[str] = set()
        for begin, end in zip(begins[long_enough].tolist(), ends[long_enough].tolist()):
            state = run = 0
            for at, word in enumerate(ids[begin:end].tolist(), begin + 1):
                state, run = self.advance(state, run, word)
                reach = 0
                if run >= self.window:
                    reach = self.window
                    items |= self.full[self.holder(state, reach)]
                if self.short:
                    up = state
                    while up > 0:
                        for size, item in self.short.get(up, ()):
                            if size <= run:
                                reach = max(reach, size)
                                items.add(item)
                        up = self.link[up]
                if reach:
                    start = at - reach
                    while spans and spans[-1][1] >= start:
                        start = min(start, spans.pop()[0])
                    spans.append((start, at))
        return spans, items


def automata(items: DataFrame, window: int, most_words: int) -> list[str]:
    """Files of automata over all items with ``item_id`` and ``text``, each over about ``most_words`` words.

    Items are dealt out by hash. Each automaton is built by a task of its own
    and written to the shared folder; only the paths are collected.
    """
    rows = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), F.coalesce("text", F.lit("")).alias("text"))
    words = F.regexp_count("text", F.lit(r"[0-9A-Za-z\x{80}-\x{10FFFF}]++"))
    groups = -(-(rows.agg(F.sum(words)).first()[0] or 0) // most_words)
    if not groups:
        return []
    folder = scratch_path(items.sparkSession, "automata")

    def build(group: pa.Table) -> pa.Table:
        automaton = ItemAutomaton.build(sorted(zip(group["item"].to_pylist(), group["text"].to_pylist())), window)
        store, place = FileSystem.from_uri(folder)
        store.create_dir(place)
        name = uuid.uuid4().hex  # a repeated task never writes to the file of an earlier try
        with store.open_output_stream(f"{place}/{name}") as out:
            pickle.dump(automaton, out, pickle.HIGHEST_PROTOCOL)
        return pa.table({"path": [f"{folder}/{name}"]})

    dealt = rows.withColumn("part", F.pmod(F.xxhash64("item", "text"), F.lit(groups))).repartition(groups, "part")
    return [row.path for row in dealt.groupBy("part").applyInArrow(build, "path string").collect()]


#: The automaton that this process read last, by its path.
_held: dict[str, ItemAutomaton] = {}


def read_automata(paths: list[str]) -> Iterator[ItemAutomaton]:
    """The automata one at a time, beginning with the one in memory."""
    for path in sorted(paths, key=lambda path: path not in _held):
        if path not in _held:
            _held.clear()
            store, place = FileSystem.from_uri(path)
            with store.open_input_stream(place) as file:
                _held[path] = pickle.loads(file.read())
        yield _held[path]


def gathered(batches: Iterator[pa.RecordBatch], least_bytes: int) -> Iterator[pa.RecordBatch]:
    """The rows in batches of ``least_bytes`` or more, so that automata are read less often."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.nbytes for b in held) >= least_bytes:
            yield from pa.Table.from_batches(held).combine_chunks().to_batches()
            held = []
    if held:
        yield from pa.Table.from_batches(held).combine_chunks().to_batches()


def scan_benchmark(docs: DataFrame, items: DataFrame, window: int = 10, most_words: int = 1_000_000) -> DataFrame:
    """Where test items occur in documents.

    One row per document: ``n_words``, ``n_hit`` (words inside any occurrence
    of a window), ``spans`` (word ranges, end exclusive) and ``items`` (ids of
    the items found, sorted as strings). A null or empty text has no words;
    items without words match nothing; with no items nothing is hit. Items that
    repeat are reported under each of their ids; a null id reads as empty.

    A benchmark of more than about ``most_words`` words is split over several
    automata. A task holds one of them at a time and joins their findings row by
    row, so repeated rows stay apart.
    """
    paths = automata(items, window, most_words)
    least_bytes = GATHERED if len(paths) > 1 else 0

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in gathered(batches, least_bytes):
            texts = batch.column(1)
            sizes = [len(words_of(text.as_py())) for text in texts] if not paths else [0] * len(texts)
            spans: list[list[tuple[int, int]]] = [[] for _ in texts]
            found: list[set[str]] = [set() for _ in texts]
            for automaton in read_automata(paths):
                for k, text in enumerate(texts):
                    words = words_of(text.as_py())
                    sizes[k] = len(words)
                    places, names = automaton.scan(words)
                    spans[k] += places
                    found[k] |= names
            spans = [joined(places) for places in spans]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).cast(pa.int64()),
                    pa.array(sizes, pa.int64()),
                    pa.array([sum(e - s for s, e in places) for places in spans], pa.int64()),
                    pa.array([[{"start": s, "end": e} for s, e in places] for places in spans], pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                    pa.array([sorted(names) for names in found], pa.list_(pa.string())),
                ],
                names=["doc_id", "n_words", "n_hit", "spans", "items"],
            )

    return docs.select("doc_id", "text").mapInArrow(scan, SCAN_SCHEMA)


def joined(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Word ranges in order, with those that overlap or touch made one."""
    made: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if made and start <= made[-1][1]:
            made[-1] = (made[-1][0], max(end, made[-1][1]))
        else:
            made.append((start, end))
    return made


def without_words(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` without the given word ranges."""
    raw = text.encode("utf-8", "surrogatepass")
    flags = np.frombuffer(raw.lower().translate(WORD_BYTES), np.uint8) != 0x20
    edges = np.flatnonzero(np.diff(np.concatenate(([False], flags, [False])).astype(np.int8)))
    begins, ends = edges[::2], edges[1::2]
    kept, at = [], 0
    for start, end in spans:
        kept.append(raw[at : begins[start]])
        at = ends[end - 1]
    return b"".join([*kept, raw[at:]]).decode("utf-8", "surrogatepass")


def without_passages(texts: list[str | None], automata: Callable[[], Iterable[ItemAutomaton]], most_share: float) -> list[str | None]:
    """The texts without the passages that any automaton finds, or None for those
    with more than ``most_share`` of their words in passages.

    All automata read the same text before anything is cut, so it doesn't matter
    how the items are dealt over them. Cutting a passage joins what stood around
    it, so texts that were cut are read again until nothing is found.
    """
    texts = list(texts)
    left = [k for k, text in enumerate(texts) if text]
    total: dict[int, int] = {}
    cut: dict[int, int] = {}
    while left:
        found: dict[int, list[tuple[int, int]]] = {}
        for automaton in automata():
            for k in left:
                words = words_of(texts[k])
                total.setdefault(k, len(words))
                spans, _ = automaton.scan(words)
                if spans:
                    found.setdefault(k, []).extend(spans)
        left = []
        for k, spans in found.items():
            spans = joined(spans)
            cut[k] = cut.get(k, 0) + sum(e - s for s, e in spans)
            if cut[k] > most_share * total[k]:
                texts[k] = None
            else:
                texts[k] = without_words(texts[k], spans)
                left.append(k)
    return texts


def decontaminate(docs: DataFrame, items: DataFrame, window: int = 10, most_share: float = 0.5, most_words: int = 1_000_000) -> DataFrame:
    """Documents without the passages that they share with test items.

    Returns the rows of ``docs`` with the same columns. Passages of ``window``
    or more item words, and whole shorter items, are cut from ``text``;
    ``n_chars``, where present, follows. A document with more than
    ``most_share`` of its words in such passages is left out. Null and empty
    texts pass unchanged.
    """
    names = docs.columns
    where = names.index("text")
    paths = automata(items, window, most_words)
    least_bytes = GATHERED if len(paths) > 1 else 0

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in gathered(batches, least_bytes):
            column = batch.column(where)
            old = column.to_pylist()
            new = without_passages(old, lambda: read_automata(paths), most_share)
            arrays = [pa.array(new, column.type) if k == where else batch.column(k) for k in range(len(names))]
            if "n_chars" in names:
                k = names.index("n_chars")
                sizes = [n if was == now or now is None else len(now) for n, was, now in zip(batch.column(k).to_pylist(), old, new)]
                arrays[k] = pa.array(sizes, batch.column(k).type)
            keep = [now is not None or was is None for was, now in zip(old, new)]
            yield pa.RecordBatch.from_arrays(arrays, schema=batch.schema).filter(pa.array(keep, pa.bool_()))

    return docs.mapInArrow(clean, docs.schema)


def benchmark_overlap(spark: SparkSession, base: str) -> DataFrame:
    """Which documents contain passages of benchmark items, and how much of them."""
    found = scan_benchmark(text_of(table(spark, base, "documents")), table(spark, base, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "spans",
    )
