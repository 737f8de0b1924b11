"""Token ids of whole texts, with every word tokenized only once.

Tokenizers that drop white space treat each word by itself, so the ids of a text are those of its words in
order.  A worker remembers the words it has seen, which makes the rest of a corpus a matter of looking up.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np

#: Words that a worker remembers before it starts anew.
MAX_WORDS = 1_000_000
#: Words of one piece that need no normalising: Latin letters in lower case.
_PLAIN = re.compile("[a-zß-öø-ÿ]+").fullmatch
#: How byte-level vocabularies write the bytes of those letters that aren't printable characters.
_BYTES = {b: 256 + i for i, b in enumerate([*range(33), *range(127, 161), 173])}
_STOP = re.compile(rb"(?<=[a-z])([.,])(?=[ \n])")


def tokenizer_file(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """A tokenizer's definition, read from ``folder`` or else from the folder that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


class WordIds(dict):
    """Numbers words in the order in which they first come up, and keeps each word's ids."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.new: list[bytes] = []
        self.ids, self.starts = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def __missing__(self, word: bytes) -> int:
        self.new.append(word)
        self[word] = n = len(self)
        return n

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, as unsigned 32-bit integers; none for an empty one."""
        if len(self) > MAX_WORDS:
            self.forget()
        words = [self._words(text.encode()) for text in texts]
        places = [np.fromiter(map(self.__getitem__, w), np.int64, len(w)) for w in words]
        if self.new:
            self._add([self._tokenized(w) for w in self.new])
        return [self._joined(at) for at in places]

    @staticmethod
    def _words(text: bytes) -> list[bytes]:
        """What stands between ASCII white space; the tokenizer itself handles the rest.

        Fewer words differ once they are in lower case and without the stop that ends a clause.  The tokenizer
        does both anyway, but for its control strings.
        """
        return (text if b"<|" in text else _STOP.sub(rb" \1", text.lower())).split()

    def _tokenized(self, word: bytes) -> list[int]:
        text = word.decode()
        if _PLAIN(text):
            return [t.id for t in self.model.tokenize(word.decode("latin-1").translate(_BYTES))]
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _add(self, ids: list[list[int]]) -> None:
        self.ids = np.concatenate([self.ids, np.fromiter((i for x in ids for i in x), np.uint32)])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum([len(x) for x in ids])])
        self.new = []

    def _joined(self, at: np.ndarray) -> np.ndarray:
        starts, lengths = self.starts[at], self.starts[at + 1] - self.starts[at]
        ends = np.cumsum(lengths)
        return self.ids[np.repeat(starts - (ends - lengths), lengths) + np.arange(lengths.sum())]


@lru_cache(maxsize=2)
def word_ids(definition: str) -> WordIds:
    """The worker's own table of words for a tokenizer."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordIds(definition)
