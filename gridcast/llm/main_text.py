"""Main text of web pages.

A page becomes a flat list of text blocks. A decision tree, trained on a small
set of labelled pages, decides from each block's word count and link density,
those of its neighbours and the elements around it whether it is article text.

Elements such as menus and footers, known by their tag or class name, count by
how much of the page they leave out: a name on an element that holds the whole
page says nothing about the blocks inside it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from gridcast.llm.page_examples import PAGES
from gridcast.llm.text import table

#: Elements whose content is never text of the page. One that isn't closed lasts to the end.
UNSEEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|object|textarea|select|head|title)\b[^>]*>.*?(?:</\1\s*>|\Z)",
    re.S | re.I,
)
TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<[a-zA-Z/!?][^>]*+(?:>|\Z)""")
ATTRIBUTE = re.compile(r"""\b(class|id|role|hidden|style|data-main)\b(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.I)

INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr br".split())
NEVER_CLOSED = frozenset("area base col embed hr input link meta param source track br img wbr".split())
#: Elements that end when the next of their kind begins.
SELF_ENDING = frozenset("p li dt dd tr td th option".split())
AROUND = frozenset("nav footer aside form menu dialog button fieldset".split())
HINTS = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|nav\w*|menu|breadcrumbs?|footer|sidebar|related\w*|recommend\w*|share|sharing|social"
    r"|cookies?|consent|notices?|popup|modal|overlay|newsletter|subscribe|signup|login|comments?|replies|disqus|widget|toolbar|pagination)(?:$|[\s_-])",
    re.I,
)
FEATURES = ("left_out", "article", "words", "link_density", "words_before", "link_density_before", "words_after", "link_density_after")


@dataclass
class Block:
    """A run of text. ``frame`` is the number of the nearest element around it
    that is named like a part of the page's frame, 0 without one."""

    text: str
    words: int
    linked: int
    frame: int
    inside_article: bool
    main: bool = False


def blocks_of(html: str | None) -> tuple[list[Block], list[int]]:
    """The text blocks of a page, in order, with character references decoded and
    white space joined; and for each frame element the one around it."""
    html = UNSEEN.sub(" ", html or "")
    blocks: list[Block] = []
    frames = [0]
    open_tags: list[tuple[str, int, bool, bool]] = [("", 0, False, False)]  # name, frame, article, labelled
    parts: list[str] = []
    linked = 0
    in_link = False

    def close_block() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split())
        if text:
            _, frame, article, main = open_tags[-1]
            words = text.count(" ") + 1
            blocks.append(Block(text, words, min(linked, words), frame, article, main))
        parts.clear()
        linked = 0

    at = 0
    for tag in TAG.finditer(html):
        piece = html[at : tag.start()]
        at = tag.end()
        if piece:
            parts.append(piece)
            linked += in_link * len(piece.split())
        name = (tag[2] or "").lower()
        if name == "a":
            in_link = not tag[1]
        if name in INLINE or not name:
            if name == "br":
                parts.append(" ")
            continue
        close_block()
        if tag[1]:
            for depth in range(len(open_tags) - 1, 0, -1):
                if open_tags[depth][0] == name:
                    del open_tags[depth:]
                    break
            continue
        if name in NEVER_CLOSED:
            continue
        if name in SELF_ENDING and open_tags[-1][0] == name or open_tags[-1][0] == "p":
            open_tags.pop()
        _, frame, article, main = open_tags[-1]
        around = name in AROUND or (name == "header" and not article)
        if tag[3]:
            for key, *values in ATTRIBUTE.findall(tag[3]):
                value = "".join(values)
                key = key.lower()
                main = main or key == "data-main"
                around = around or key == "hidden" or (key == "style" and "display:none" in value.replace(" ", "").lower())
                around = around or (key in ("class", "id", "role") and bool(HINTS.search(value)))
        if around:
            frames.append(frame)
            frame = len(frames) - 1
        open_tags.append((name, frame, article or name in ("article", "main"), main))
    parts.append(html[at:])
    close_block()
    return blocks, frames


def features_of(blocks: list[Block], frames: list[int]) -> np.ndarray:
    """One row of FEATURES per block; beyond the ends of a page there are no words.

    ``left_out`` is the share of the page's words outside the block's frame
    element. ``article`` is the share of words in article elements, where words
    count less the more their frame leaves out; it is negative for blocks outside
    such elements. Neighbours' words count less in the same way.
    """
    words = np.array([0, *(b.words for b in blocks), 0], float)
    density = np.array([0, *(b.linked for b in blocks), 0], float) / np.maximum(words, 1)
    frame = np.array([b.frame for b in blocks], int)
    article = np.array([b.inside_article for b in blocks], bool)
    held = np.bincount(frame, words[1:-1], len(frames))
    for inner in range(len(frames) - 1, 0, -1):
        held[frames[inner]] += held[inner]
    total = max(1.0, words.sum())
    left_out = 1 - held[frame] / total
    weight = words[1:-1] * (1 - left_out)
    share = weight[article].sum() / max(1e-9, weight.sum())
    near = np.concatenate(([0], weight, [0]))
    return np.column_stack([left_out, np.where(article, share, -share), words[1:-1], density[1:-1], near[:-2], density[:-2], near[2:], density[2:]])


def grow_tree(rows: np.ndarray, labels: np.ndarray, depth: int = 6) -> tuple | bool:
    """A decision tree as (feature, limit, tree up to the limit, tree above it), or a verdict.

    Splits minimise the Gini impurity; equal ones take the first feature.
    """
    if depth == 0 or labels.all() or not labels.any():
        return bool(labels.mean() >= 0.5)
    best = (np.inf, 0, 0.0)
    for feature in range(rows.shape[1]):
        values = np.unique(rows[:, feature])
        for limit in (values[1:] + values[:-1]) / 2:
            low = rows[:, feature] <= limit
            impurity = sum(part.sum() * (1 - part.mean()) for part in (labels[low], labels[~low]))
            if impurity < best[0] - 1e-12:
                best = (impurity, feature, float(limit))
    if best[0] == np.inf:
        return bool(labels.mean() >= 0.5)
    low = rows[:, best[1]] <= best[2]
    return best[1], best[2], grow_tree(rows[low], labels[low], depth - 1), grow_tree(rows[~low], labels[~low], depth - 1)


def verdicts(tree: tuple | bool, rows: np.ndarray) -> list[bool]:
    found = []
    for row in rows.tolist():
        node = tree
        while isinstance(node, tuple):
            node = node[2] if row[node[0]] <= node[1] else node[3]
        found.append(node)
    return found


def train_tree(pages: list[str]) -> tuple | bool:
    """Learn from pages whose main elements carry ``data-main``."""
    read = [blocks_of(page) for page in pages]
    return grow_tree(np.concatenate([features_of(*page) for page in read]), np.array([b.main for blocks, _ in read for b in blocks]))


def extract_main_text(pages: DataFrame, examples: list[str] = PAGES) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every page.

    Main blocks stand in page order with an empty line between them. A null or
    empty page, and one without main text, gives an empty text. Cut-off pages
    are read as far as they go. Repeated rows stay; no rows give no rows.
    """
    tree = train_tree(examples)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for value in batch.column(2):
                blocks, frames = blocks_of(value.as_py())
                chosen = verdicts(tree, features_of(blocks, frames)) if blocks else []
                texts.append("\n\n".join([b.text for b, main in zip(blocks, chosen) if main]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                names=["page_id", "url", "text", "n_chars"],
            )

    return pages.select("page_id", "url", "html").mapInArrow(extract, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """The article text of every page."""
    return extract_main_text(table(spark, base, "pages"))
