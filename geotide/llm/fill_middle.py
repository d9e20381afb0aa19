"""Documents rearranged so that a model learns to fill in their middle.

Where a text is cut is drawn in characters, while tasks hold texts as UTF-8.  To find the places, a rolling hash
cuts each text into chunks by content.  The same passage gives the same chunks wherever it stands, so how many
characters begin in a chunk is counted once and remembered by the chunk's content.  Sums of these counts tell
the length of a text and the chunk that holds a cut; only that chunk is read character by character.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from geotide.llm.chunks import gear_hashes
from geotide.llm.texts import bytes_of, text_slices

#: Marks before prefix, suffix and middle.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: A boundary is where this many top bits of the rolling hash are zero: chunks of 256 bytes on average.
CHUNK_BITS = 8
#: Longer chunks are counted anew each time; with the number of remembered ones this bounds the memory.
LONGEST_REMEMBERED, MOST_REMEMBERED = 2048, 200_000


def _beginnings(data: bytes) -> np.ndarray:
    """Positions of the bytes that begin a character."""
    return np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)


class ChunkCounts:
    """How many characters begin in a chunk, remembered by the chunk's whole content."""

    def __init__(self):
        self._known: dict[bytes, int] = {}

    def of(self, chunk: bytes) -> int:
        n = self._known.get(chunk)
        if n is None:
            n = len(_beginnings(chunk))
            if len(chunk) <= LONGEST_REMEMBERED:
                if len(self._known) >= MOST_REMEMBERED:
                    self._known.clear()
                self._known[chunk] = n
        return n


class CharacterPlaces:
    """Byte positions of characters in one text."""

    def __init__(self, text: bytes, counts: ChunkCounts):
        inner = np.flatnonzero(gear_hashes(np.frombuffer(text, np.uint8)) < np.uint32(1 << 32 - CHUNK_BITS)) + 1
        self._text, self._edges = text, [0, *inner.tolist(), len(text)]
        self._before = [0, *accumulate(counts.of(text[a:b]) for a, b in zip(self._edges, self._edges[1:]))]
        self.n = self._before[-1]

    def byte_of(self, character: int) -> int:
        """Where the character of this number begins; the end of the text for number ``n``."""
        if character >= self.n:
            return len(self._text)
        chunk = bisect_right(self._before, character) - 1
        start, stop = self._edges[chunk:chunk + 2]
        return start + int(_beginnings(self._text[start:stop])[character - self._before[chunk]])


def _draws(doc_id: int | None, seed: int) -> list[int]:
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[i:i + 4]) for i in (0, 4, 8, 12)]


def rearrange(text: bytes, draws: list[int], counts: ChunkCounts, percent: int, suffix_first: int) -> tuple[bytes, int, str, int | None, int | None]:
    """(output, characters, form, characters of the prefix, of the middle) for four random numbers."""
    places = CharacterPlaces(text, counts)
    marks = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]
    if not text or any(m in text for m in marks) or draws[2] % 100 >= percent:
        return text, places.n, "plain", None, None
    first, last = sorted(d % (places.n + 1) for d in draws[:2])
    a, b = places.byte_of(first), places.byte_of(last)
    prefix, suffix, middle = marks[0] + text[:a], marks[1] + text[b:], marks[2] + text[a:b]
    if draws[3] % 100 < suffix_first:
        return suffix + prefix + middle, places.n, "spm", first, last - first
    return prefix + suffix + middle, places.n, "psm", first, last - first


def fill_in_middle(docs: DataFrame, percent: int = 90, suffix_first: int = 20, seed: int = 1) -> DataFrame:
    """``docs(doc_id, text, ...)`` with rearranged texts and ``n``, ``form``, ``prefix_chars``, ``middle_chars``.

    ``percent`` of the texts are cut at two random places, and of these ``suffix_first`` percent have the suffix
    before the prefix (form ``spm``, else ``psm``).  All others stay as they are (``plain``, without counts of
    parts): also empty texts and those that already hold one of the marks, so every text can be rebuilt.
    ``n`` is the length in characters.  Random numbers depend on seed and ``doc_id`` only, so repeated rows come out
    alike, and rows without an id that have equal texts too.  A null text counts as empty.  Columns named like a
    new one are replaced.
    """
    added = [StructField("text", StringType()), StructField("n", LongType()), StructField("form", StringType()),
             StructField("prefix_chars", LongType()), StructField("middle_chars", LongType())]
    kept = [c for c in docs.columns if c not in {f.name for f in added}]
    schema = StructType([docs.schema[c] for c in kept] + added)
    types = (pa.binary(), pa.int64(), pa.string(), pa.int64(), pa.int64())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = ChunkCounts()
        for batch in text_slices(batches):
            made = [rearrange(text, _draws(doc, seed), counts, percent, suffix_first)
                    for doc, text in zip(batch.column("doc_id").to_pylist(), bytes_of(batch.column("text")))]
            text, *others = (pa.array(c, t) for c, t in zip(zip(*made), types))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), text.cast(pa.string()), *others], schema.names)
    return docs.select(*kept, "text").mapInArrow(run, schema)


def restored_text(text: str, form: str) -> Column:
    """The original of a rearranged ``text``."""
    part = F.split(text, "|".join((PREFIX, SUFFIX, MIDDLE)), -1)
    return (F.when(F.col(form) == "psm", F.concat(F.get(part, 1), F.get(part, 3), F.get(part, 2)))
            .when(F.col(form) == "spm", F.concat(F.get(part, 2), F.get(part, 3), F.get(part, 1)))
            .otherwise(F.col(text)))
