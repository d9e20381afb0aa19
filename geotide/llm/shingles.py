"""Word shingles as 64-bit hashes, and the segment keys by which similar sets find each other."""

from __future__ import annotations

from bisect import bisect_right
from functools import lru_cache
from itertools import combinations
from math import comb

import numpy as np

from geotide.llm.texts import LOWER, mix, span_hashes, window_hashes, word_spans

#: Spare segments per needed one, as a divisor.  More of them tell chance agreements apart earlier.
SPARE_SHARE = 4

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
#: Bits of a shingle's hash that do not come from its least word.
_REST = np.uint64(44)


def shingle_hashes(text: bytes, width: int) -> np.ndarray:
    """Sorted distinct hashes of the ``width``-word shingles of ``text``, A-Z lower-cased.

    A text with fewer words is one shingle; a text without words has none.  The first bits come from the least
    word hash of a shingle: shingles around one changed word sort together, so few of the first elements of
    a sorted difference tell of few changes."""
    data = LOWER[np.frombuffer(text, np.uint8)]
    words = span_hashes(data.tobytes(), *word_spans(data))
    width = min(width, len(words))
    if not width:
        return np.empty(0, np.uint64)
    shingles = mix(window_hashes(words, width) + np.uint64(width))
    least = np.minimum.reduce([words[i:i + len(shingles)] for i in range(width)])
    return np.unique(least >> _REST << _REST | shingles >> np.uint64(64) - _REST)


def largest_difference(smaller: int, larger: int, percent: int) -> int:
    """How many elements two sets of these sizes can differ in and still reach the similarity."""
    return (100 - percent) * (smaller + larger) // (100 + percent)


@lru_cache(maxsize=64)
def size_bands(percent: int, longest: int) -> tuple[int, ...]:
    """First size of each band.  Linked sets lie in the same band or in neighbouring ones."""
    starts = [1]
    while starts[-1] <= longest:
        first = starts[-1]
        starts.append(max(first + 1, first * 100 * 100 // (percent * percent) + 1))
    return tuple(starts)


@lru_cache(maxsize=4096)
def allocation(first: int, last: int, percent: int) -> tuple[int, int, int]:
    """How sets of ``first .. last`` elements are indexed: (segments, segments per key, spare).

    Sets that differ in at most ``h`` elements agree on all but ``h`` segments.  A key over several
    segments is more selective but there are more keys, so the cheapest choice is taken whose keys
    hold at least five elements.  Where none is cheap, every segment is a key of its own and
    ``spare`` further segments are added: linked sets then agree on more than ``spare`` segments.
    Zero segments stand for one-deletion neighbourhoods of the whole set.
    """
    h = largest_difference(last, last, percent)
    if h <= 1:
        return (1, 1, 0) if h == 0 else (0, 1, 0)
    choices = [(comb(m, m - h), m) for m in range(h + 1, h + 9) if first * (m - h) >= 5 * m]
    if choices and min(choices)[0] <= 64:
        m = min(choices)[1]
        return m, m - h, 0
    spare = (largest_difference(first, first, percent) + 1) // SPARE_SHARE + 1
    return h + 1 + spare, 1, spare


def _segment_keys(hashes: np.ndarray, band: int, bounds: tuple[int, int], most: int, percent: int) -> tuple[int, np.ndarray]:
    """(keys that a linked set shares at least, keys) of one set under the scheme of ``band``.

    No linked set differs from this one in more than ``most`` elements, so its first ``most + 1`` segments and
    the spare ones are enough."""
    segments, together, spare = allocation(*bounds, percent)
    with np.errstate(over="ignore"):
        scrambled = mix(hashes + _GOLDEN * np.uint64(band + 1))
        if segments == 0:
            whole = scrambled.sum()
            return 1, mix(np.unique(np.append(whole - scrambled, whole)) + np.uint64(band))
        sums = np.zeros(segments, np.uint64)
        where = (hashes >> np.uint64(11)) % np.uint64(segments)
        np.add.at(sums, where.astype(np.int64), scrambled)
        labels = mix(sums + _GOLDEN * (np.arange(segments, dtype=np.uint64) + np.uint64(segments * 31 + band)))
        if together > 1:
            chosen = np.array(list(combinations(range(segments), together)))
            return 1, np.unique(mix(labels[chosen].sum(axis=1)))
    labels, filled = labels[:most + 1 + spare], sums[:most + 1 + spare] != 0
    # Agreeing on an empty segment says little.  Only a set with more of them than spare ones needs them as keys.
    empty = len(filled) - int(filled.sum())
    return (1, labels) if empty > spare else (spare + 1 - empty, labels[filled])


def similarity_keys(hashes: np.ndarray, percent: int) -> list[tuple[int, int, np.ndarray]]:
    """(band, least number of shared keys, keys) of a set, for its own band and, where a larger
    partner can lie there, the next one.  Two sets at or above the similarity share at least that many
    keys in the band of the larger one."""
    size = len(hashes)
    starts, largest = size_bands(percent, 1 << 40), size * 100 // percent
    band = bisect_right(starts, size) - 1
    out = []
    for b in (band, band + 1):
        if b == band or largest >= starts[b]:
            bounds = starts[b], starts[b + 1] - 1
            most = largest_difference(size, min(largest, bounds[1]), percent)
            out.append((b, *_segment_keys(hashes, b, bounds, most, percent)))
    return out
