"""Quality rules on how a public vocabulary splits a text: fertility, byte fallback and token entropy.

Text that a vocabulary was made for comes out in few, varied tokens.  Symbol noise, broken encodings and
endless repetition do not: they need more tokens per character, fall back to single bytes, or use the same
few tokens again and again.  What is usual depends on the language, so each measure has a band per language,
and per script for texts whose language is unknown.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geotide.llm.texts import WordMemory, span_hashes, window_hashes, with_text_values, word_spans

FEWEST_WORDS = 20
REPEAT_WINDOW = 8
MOST_REPEATED_PERCENT = 30

#: Longer texts don't get more varied in proportion, so entropy is set against that of so many tokens at most.
VARIED_TOKENS = 256

#: Least and most characters per token, most byte-fallback share, least token entropy relative to the
#: most that as many tokens could have.  By language, else by script; "other" holds for the rest.
BANDS = {
    "en": (1.7, 9.0, 0.05, 0.70),
    "de": (1.6, 9.0, 0.05, 0.70),
    "es": (1.6, 9.0, 0.05, 0.70),
    "fr": (1.5, 9.0, 0.05, 0.70),
    "latin": (1.4, 9.0, 0.10, 0.65),
    "cyrillic": (1.2, 8.0, 0.10, 0.60),
    "other": (0.25, 8.0, 0.90, 0.60),
}

_SYMBOL = np.zeros(256, np.int64)
_SYMBOL[list(b"#*$%&|<>")] = 1
_FIELDS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_tokens long, "
           "chars_per_token double, byte_share double, token_entropy double, script string")


@lru_cache(maxsize=2)
def _pieces(vocabulary: str) -> tuple[WordMemory, np.ndarray]:
    """(token ids by word, whether an id stands for a single byte)."""
    model = sentencepiece.SentencePieceProcessor(model_file=vocabulary)
    is_byte = np.array([model.IsByte(i) for i in range(model.vocab_size())])

    def make(words: list[bytes]) -> list[bytes]:
        return [np.array(ids, "<u2").tobytes()
                for ids in model.encode([w.decode() for w in words], num_threads=1)]
    return WordMemory(make), is_byte


def repeated_words(windows: np.ndarray, width: int) -> int:
    """How many words lie in a window of ``width`` words that the text holds twice or more."""
    order = np.argsort(windows)
    same = np.diff(windows[order]) == 0
    repeated = np.concatenate([order[1:][same], order[:-1][same]])
    if not len(repeated):
        return 0
    depth = np.zeros(len(windows) + width, np.int64)
    repeated = np.unique(repeated)
    depth[repeated] += 1
    depth[repeated + width] -= 1
    return int((np.cumsum(depth) > 0).sum())


def _script(data: np.ndarray) -> str:
    """The script of most letters, told by the lead bytes of their UTF-8 form."""
    latin = int(((data | 32) - 97 < 26).sum()) + int(((data >= 0xC3) & (data <= 0xC9)).sum())
    cyrillic = int(((data >= 0xD0) & (data <= 0xD3)).sum())
    other = int((data >= 0xCA).sum()) - cyrillic
    return "latin" if latin >= max(cyrillic, other) else "cyrillic" if cyrillic >= other else "other"


def _describe(vocabulary: str) -> Callable[[list[bytes]], list[tuple]]:
    def describe(texts: list[bytes]) -> list[tuple]:
        memory, is_byte = _pieces(vocabulary)
        joined = b"\n".join(texts)
        data = np.frombuffer(joined, np.uint8)
        starts, ends = word_spans(data)
        windows = window_hashes(span_hashes(joined, starts, ends), REPEAT_WINDOW)
        ids, each = memory.joined(joined, starts, ends, "<u2")
        token_ends = np.concatenate([[0], np.cumsum(each)])
        rows, at = [], 0
        for text in texts:
            lo, hi = np.searchsorted(starts, [at, at + len(text)]).tolist()
            own = data[at:at + len(text)]
            tokens = ids[token_ends[lo]:token_ends[hi]]
            chars = int(((own & 0xC0) != 0x80).sum()) - len(own) + int((ends[lo:hi] - starts[lo:hi]).sum())
            lines = [line for line in text.split(b"\n") if line.strip()]
            counts = np.unique(tokens, return_counts=True)[1] / max(1, len(tokens))
            most = np.log2(min(max(len(tokens), 2), VARIED_TOKENS))
            rows.append((hi - lo, chars, int(_SYMBOL[own].sum()), len(lines) - len(set(lines)),
                         repeated_words(windows[lo:max(lo, hi - REPEAT_WINDOW + 1)], REPEAT_WINDOW), len(tokens), chars / max(1, len(tokens)),
                         float(is_byte[tokens].mean()) if len(tokens) else 0.0,
                         float(-(counts * np.log2(counts)).sum() / most), _script(own)))
            at += len(text) + 1
        return list(zip(*rows))
    return describe


def _within_bands() -> Column:
    """Whether the measures lie in the band of the row's language, or of its script if that has none."""
    def inside(band: tuple[float, float, float, float]) -> Column:
        least, most, bytes_, entropy = band
        return (F.col("chars_per_token").between(least, most) & (F.col("byte_share") <= bytes_)
                & (F.col("token_entropy") >= entropy))
    verdict = inside(BANDS["other"])
    for name in ("cyrillic", "latin"):
        verdict = F.when(F.col("script") == name, inside(BANDS[name])).otherwise(verdict)
    for name in ("fr", "es", "de", "en"):
        verdict = F.when((F.col("lang") == name) & (F.col("script") == "latin"), inside(BANDS[name])).otherwise(verdict)
    return verdict


def judge_quality(docs: DataFrame, vocabulary: str | None = None, keep_text: bool = False) -> DataFrame:
    """``docs(text, lang, ...)`` with its measures, ``base_failed`` and ``kept``.

    ``base_failed`` marks texts of fewer than 20 words and those where over 30 % of the words lie in
    repeated 8-word windows; ``kept`` also asks that the vocabulary's measures lie in their bands.
    ``vocabulary`` is a sentencepiece model file that every executor can open.  A null or empty text has no
    words and fails; a null language is judged by script.  Every row gives one row."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    measured = with_text_values(docs, _FIELDS, _describe(vocabulary), keep_text)
    failed = (F.col("n_words") < FEWEST_WORDS) | (
        100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    return measured.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & _within_bands())
