"""Token counts of a byte-level byte-pair vocabulary, without making the tokens.

A piece of text starts as one symbol per byte.  A heap holds all adjacent pairs that the vocabulary merges;
the pair of lowest rank is popped and merged, and links between neighbours are mended, until none is left.
Each merge takes one symbol away, so the count is the number of bytes less the number of merges.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Sequence
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import regex
from pyspark.sql import DataFrame

from geotide.llm.texts import SPACE, WordMemory, with_text_values

#: How byte-level vocabularies of this family split a text before merging.
PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: White space outside ASCII, as UTF-8; next to ASCII white space it changes where a text splits.
_WIDE_SPACE = regex.compile(rb"\xC2[\x85\xA0]|\xE1\x9A\x80|\xE2\x80[\x80-\x8A\xA8\xA9\xAF]|\xE2\x81\x9F|\xE3\x80\x80")
_BITS = 20
_LOW = (1 << _BITS) - 1


def byte_symbols() -> list[str]:
    """The character that stands for each byte in such vocabularies: itself if printable, else one from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class PairCounter:
    """Counts the tokens of pieces of text under the merges of a ``tokenizers`` file."""

    def __init__(self, tokenizer: str):
        with open(tokenizer, encoding="utf-8") as file:
            settings = json.load(file)
        vocabulary = settings["model"]["vocab"]
        self.special = [t["content"].encode() for t in settings["added_tokens"]]
        self._symbols = [vocabulary[c] for c in byte_symbols()]
        self._merges = {}
        for rank, pair in enumerate(settings["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self._merges[vocabulary[left] << _BITS | vocabulary[right]] = rank << _BITS | vocabulary[left + right]
        self._pieces: dict[str, int] = {}

    def of_piece(self, piece: bytes) -> int:
        symbols, merges = [self._symbols[b] for b in piece], self._merges
        n = len(symbols)
        after, before = [*range(1, n), -1], [*range(-1, n - 1)]
        heap = [(merged >> _BITS) << 40 | i for i, pair in enumerate(zip(symbols, symbols[1:]))
                if (merged := merges.get(pair[0] << _BITS | pair[1])) is not None]
        heapify(heap)
        while heap:
            entry = heappop(heap)
            i = entry & 0xFFFFFFFFFF
            j = after[i]
            if j < 0 or symbols[i] < 0:
                continue
            merged = merges.get(symbols[i] << _BITS | symbols[j])
            if merged is None or merged >> _BITS != entry >> 40:
                continue  # the pair changed since it was pushed
            n -= 1
            symbols[i], symbols[j] = merged & _LOW, -1
            after[i] = k = after[j]
            if k >= 0:
                before[k] = i
                if (found := merges.get(symbols[i] << _BITS | symbols[k])) is not None:
                    heappush(heap, (found >> _BITS) << 40 | i)
            h = before[i]
            if h >= 0 and (found := merges.get(symbols[h] << _BITS | symbols[i])) is not None:
                heappush(heap, (found >> _BITS) << 40 | h)
        return n

    def of_text(self, text: bytes) -> int:
        """Tokens of a whole text without special strings."""
        known, total = self._pieces, 0
        for piece in PIECE.findall(text.decode()):
            count = known.get(piece)
            if count is None:
                if len(known) > 500_000:
                    known.clear()
                count = known[piece] = self.of_piece(piece.encode())
            total += count
        return total


def _stretches(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Spans that always split alike, wherever they stand: words with the one space before them, and other space.

    A run of white space before a word goes without its last character, which is the word's if it is a
    space, else on its own; at the end of the text it stays whole."""
    space = np.concatenate([[False], SPACE[data], [True]])
    word = np.flatnonzero(space[:-1] & ~space[1:] | (np.arange(len(space) - 1) == 0) & ~space[1:])
    last = word[word > 0] - 1
    gap = np.flatnonzero(~space[:-2] & space[1:-1])  # where a run of white space begins
    if len(data) and space[1]:
        gap = np.union1d(gap, [0])
    bounds = np.unique(np.concatenate([[0], word[word > 0][data[last] != 32], last, gap]))
    return bounds, np.append(bounds[1:], len(data))


@lru_cache(maxsize=2)
def _counter(tokenizer: str) -> tuple[PairCounter, WordMemory]:
    counter = PairCounter(tokenizer)
    return counter, WordMemory(lambda words: [counter.of_text(w) for w in words])


def _splits_by_word(text: bytes, special: list[bytes]) -> bool:
    return bool(text) and not any(s in text for s in (*special, b"\x1c", b"\x1d", b"\x1e", b"\x1f")) \
        and not _WIDE_SPACE.search(text)


def _count(tokenizer: str) -> Callable[[list[bytes]], Sequence[Sequence]]:
    def count(texts: list[bytes]) -> tuple[list[int], list[int]]:
        """Texts whose white space is all ASCII are looked up by word, the others split as a whole."""
        counter, memory = _counter(tokenizer)
        totals = [0] * len(texts)
        rows, spans, at = [], [], 0
        for row, text in enumerate(texts):
            if _splits_by_word(text, counter.special):
                starts, ends = _stretches(np.frombuffer(text, np.uint8))
                spans.append((starts + at, ends + at))
                rows.append(row)
                at += len(text)
            else:
                parts = [text]
                for special in counter.special:
                    parts = [p for part in parts for p in part.split(special)]
                totals[row] = sum(map(counter.of_text, parts)) + len(parts) - 1
        if rows:
            starts, ends = (np.concatenate(s) for s in zip(*spans))
            values, which = memory.values(b"".join(texts[r] for r in rows), starts, ends)
            sums = np.concatenate([[0], np.cumsum(np.array(values, np.int64)[which])])
            bounds = np.cumsum([0, *(len(s) for s, _ in spans)])
            for row, total in zip(rows, np.diff(sums[bounds]).tolist()):
                totals[row] = total
        return [len(t) for t in texts], totals
    return count


def count_tokens(docs: DataFrame, tokenizer: str | None = None, keep_text: bool = False) -> DataFrame:
    """``docs(text, ...)`` with ``n_bytes`` and ``n_tokens`` of each whole text, as the ``tokenizers`` library gives them.

    Strings of special tokens inside a text count as one token, as by default there.  A null or empty text
    has no bytes and no tokens.  ``tokenizer`` is a byte-level file that every executor can open."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return with_text_values(docs, "n_bytes long, n_tokens long", _count(tokenizer), keep_text)
