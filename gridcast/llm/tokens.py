"""Token ids of long texts from a public tokenizer file, with a word cache.

The supported tokenizers drop white space and never join characters across
it, so a text's ids are the ids of its words in order. Words repeat far more
often than texts, which makes a cache of words several times faster than
encoding every text whole.
"""

from __future__ import annotations

import os
import string

import numpy as np
from tokenizers import Tokenizer, pre_tokenizers


def tokenizer_json(name: str, folder: str | None = None) -> str:
    """The content of a tokenizer file in ``folder`` (TOKENIZER_DIR by default)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


class WordEncoder:
    """Encodes texts as little-endian unsigned 32-bit ids, without special tokens."""

    def __init__(self, content: str, most_words: int = 2_000_000):
        self.tokenizer = Tokenizer.from_str(content)
        self.as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters: dict[int, str] = {}
        self.words: dict[str, bytes] = {}
        self.most_words = most_words

    def encode(self, text: str) -> bytes:
        if len(self.words) > self.most_words:  # bounds a worker's memory; forgotten words are encoded again
            self.words.clear()
        known = self.words
        parts = text.replace("\n", " ").split(" ")
        for word in set(parts).difference(known):
            known[word] = self._word(word)
        return b"".join([known[word] for word in parts])

    def _word(self, word: str) -> bytes:
        if not word:
            return b""
        lower = word.lower()
        core = lower.rstrip(string.punctuation)
        if core.isalpha() and max(core) < "̀":
            # Letters followed by punctuation: two runs that the tokenizer treats apart.
            ids = self._run(core)
            if len(core) < len(lower):
                ids += self._run(lower[len(core) :])
            return ids
        return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()

    def _run(self, run: str) -> bytes:
        known = self.words.get(run)
        if known is None:
            for letter in set(run):
                if ord(letter) not in self.letters:
                    self.letters[ord(letter)] = self.as_bytes.pre_tokenize_str(letter)[0][0]
            tokens = self.tokenizer.model.tokenize(run.translate(self.letters))
            known = self.words[run] = np.array([t.id for t in tokens], "<u4").tobytes()
        return known
