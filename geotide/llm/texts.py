"""Whole texts as bytes inside tasks: words, their hashes, and values looked up once per distinct word.

A word is a run of characters other than the ASCII white-space characters (tab to carriage return, and
space).  Texts travel as UTF-8 and are split with array operations, so no Python code runs per character.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: Text that is worked on at a time within a task; a single longer text is still taken whole.
SLICE_BYTES = 2 << 20
#: Distinct words a worker remembers before it starts afresh; about 50 MB for each use.
REMEMBERED_WORDS = 300_000

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_MIX_A = np.uint64(0xBF58476D1CE4E5B9)
_MIX_B = np.uint64(0x94D049BB133111EB)
_LONG = 256
_MASKS = np.array([(1 << 8 * k) - 1 for k in range(9)], np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Bijective scrambling of 64-bit values (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * _MIX_A
    x = (x ^ (x >> np.uint64(27))) * _MIX_B
    return x ^ (x >> np.uint64(31))


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and past-the-end positions of the words in ``data`` (unsigned bytes)."""
    solid = np.zeros(len(data) + 2, np.int8)
    solid[1:-1] = ~SPACE[data]
    edges = np.flatnonzero(np.diff(solid))
    return edges[::2], edges[1::2]


def span_hashes(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each ``data[start:end]``, eight bytes of all spans at a time."""
    lengths = ends - starts
    blocks = np.ndarray(len(data) + 1, "<u8", buffer=data + bytes(8), strides=(1,))
    hashes = lengths.astype(np.uint64) * _GOLDEN
    rows = np.flatnonzero(lengths <= _LONG)
    for step in range(0, _LONG, 8):
        rows = rows[lengths[rows] > step]
        if not len(rows):
            break
        block = blocks[starts[rows] + step] & _MASKS[np.minimum(lengths[rows] - step, 8)]
        hashes[rows] = mix(hashes[rows] ^ block)
    for i in np.flatnonzero(lengths > _LONG):
        hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i]:ends[i]])
    return hashes


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` consecutive hashes; none where there are fewer."""
    n = max(0, len(hashes) - width + 1)
    total = np.zeros(n, np.uint64)
    for i in range(width if n else 0):
        total *= _GOLDEN
        total += hashes[i:i + n]
    return total


class WordMemory:
    """Values of words, made once per distinct word by ``make(new words)`` and kept between tasks."""

    def __init__(self, make: Callable[[list[bytes]], Sequence]):
        self._make = make
        self._known: dict[bytes, object] = {}

    def values(self, data: bytes, starts: np.ndarray, ends: np.ndarray) -> tuple[list, np.ndarray]:
        """(values of the distinct spans, for each span the position of its value)."""
        _, first, which = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        words = [data[s:e] for s, e in zip(starts[first].tolist(), ends[first].tolist())]
        if len(self._known) > REMEMBERED_WORDS:
            self._known.clear()
        known = self._known
        if new := [w for w in words if w not in known]:
            known.update(zip(new, self._make(new)))
        return [known[w] for w in words], which

    def joined(self, data: bytes, starts: np.ndarray, ends: np.ndarray, dtype) -> tuple[np.ndarray, np.ndarray]:
        """Where values are arrays as bytes: (all spans' arrays in a row, the length of each)."""
        values, which = self.values(data, starts, ends)
        if not values:
            return np.empty(0, dtype), np.empty(0, np.int64)
        flat = np.frombuffer(b"".join(values), dtype)
        lengths = np.fromiter(map(len, values), np.int64, len(values)) // flat.itemsize
        begins = np.cumsum(lengths) - lengths
        each = lengths[which]
        at = np.arange(each.sum()) + np.repeat(begins[which] - (np.cumsum(each) - each), each)
        return flat[at], each


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """The batches in pieces of about ``SLICE_BYTES`` of text, one row at least."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        past = np.cumsum(sizes, dtype=np.int64) // SLICE_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(past)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield batch.slice(start, end - start)


def bytes_of(column: pa.Array) -> list[bytes]:
    """The column's texts as UTF-8; a null text counts as empty."""
    return pc.fill_null(column.cast(pa.binary()), b"").to_pylist()


def with_text_values(docs: DataFrame, fields: str, describe: Callable[[list[bytes]], Sequence[Sequence]],
                     keep_text: bool = False) -> DataFrame:
    """``docs`` with ``fields`` (a DDL list) computed from its whole texts; ``text`` itself goes unless kept.

    ``describe`` takes the texts of some rows and returns one sequence of values per field.  Columns of
    ``docs`` named like one of the fields are replaced."""
    added = StructType.fromDDL(fields)
    names = [c for c in docs.columns if c not in added.names and (keep_text or c != "text")]
    schema = StructType([docs.schema[c] for c in names] + added.fields)
    arrow = to_arrow_schema(added)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            made = describe(bytes_of(batch.column("text")))
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in names] + [pa.array(v, f.type) for v, f in zip(made, arrow)], schema.names)
    return docs.select(*dict.fromkeys([*names, "text"])).mapInArrow(run, schema)
