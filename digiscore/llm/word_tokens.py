"""Token ids of whole texts, with each word of a batch looked up once.

Texts are cut where the tokenizer cuts them too. The different words of a batch
are found first, and the tokenizer sees only those it has not met lately; the
ids of a text are then those of its words in a row. A text that cannot be cut
this way is handed to the tokenizer as a whole.
"""

from __future__ import annotations

import re
import struct

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

#: Longer words are not remembered.
LONG_WORD = 50

# Bytes that a byte-level alphabet shows as themselves; the others follow from U+0100 on.
_PLAIN_BYTES = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_ALPHABET = {b: chr(256 + n) for n, b in enumerate(sorted(set(range(256)) - _PLAIN_BYTES))}
# Letters are a piece of their own for the tokenizer where one of these signs or nothing follows.
_WORD = re.compile(r"\x20?[A-Za-zÀ-ÖØ-öø-ɏ]+(?=[!-&(-@{-~\n]|\Z)")


def gather(values: np.ndarray, sizes: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``values`` is cut into stretches of the given sizes; the stretches ``places`` in a row, and where each ends."""
    first, taken = np.cumsum(sizes) - sizes, sizes[places]
    ends = np.cumsum(taken)
    return values[np.repeat(first[places] - (ends - taken), taken) + np.arange(taken.sum())], ends


class WordTokens(dict):
    """Ids of each word, as bytes of unsigned 32-bit integers, made when first asked for.

    Subclasses say how texts are cut and which ones stay whole. At most
    ``remembered`` words are kept, about 150 bytes each.
    """

    def __init__(self, tokenizer_json: str, remembered: int):
        super().__init__()
        self.tokenizer, self.remembered = Tokenizer.from_str(tokenizer_json), remembered
        self.model = self.tokenizer.model

    def whole(self, texts: pa.Array) -> pa.Array:
        """Which texts cannot be cut into words."""
        raise NotImplementedError

    def cut(self, texts: pa.Array) -> pa.Array:
        """The words of each text."""
        raise NotImplementedError

    def letters(self, word: str) -> bytes:
        """Ids of letters that the steps before the tokenizer's model would leave in one piece."""
        if not word.isascii() or word[0] == " ":
            word = word.encode().decode("latin-1").translate(_ALPHABET)
        ids = [t.id for t in self.model.tokenize(word)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def encoded(self, word: str) -> bytes:
        found = _WORD.match(word)
        if found and found.end() < len(word):
            return self[found.group()] + self[word[found.end() :]]
        if found:
            return self.letters(word)
        ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def __missing__(self, word: str) -> bytes:
        ids = self.encoded(word)
        if len(word) < LONG_WORD:
            if len(self) >= self.remembered:
                self.clear()
            self[word] = ids
        return ids

    def of(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, as ``encode`` of the whole text gives them."""
        given = pa.array(texts, pa.large_string())
        uncut = self.whole(given).to_pylist()
        if any(uncut):
            given = pa.array(["" if whole else t for t, whole in zip(texts, uncut)], pa.large_string())
        cut = self.cut(given)
        words = cut.flatten().dictionary_encode()
        found = list(map(self.__getitem__, words.dictionary.to_pylist()))
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        ids, ends = gather(np.frombuffer(b"".join(found), "<u4"), sizes, words.indices.to_numpy(zero_copy_only=False))
        bounds = np.concatenate([[0], ends])[cut.offsets.to_numpy()]
        out = [ids[a:b] for a, b in zip(bounds, bounds[1:])]
        for at in np.flatnonzero(uncut):
            out[at] = np.array(self.tokenizer.encode(texts[at], add_special_tokens=False).ids, "<u4")
        return out
