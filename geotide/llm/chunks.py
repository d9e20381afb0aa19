"""Document fingerprints from content-defined chunks, robust against insertions, removals and shifts.

A rolling gear hash of the last 32 bytes decides where a chunk ends, so the same passage is cut alike
wherever it stands.  Cutting is normalised: up to the usual size a boundary must meet a stricter test, after
it a laxer one, which keeps chunk sizes close together.  A fingerprint is the set of chunk digests with their
lengths; the share of a document's length that lies in chunks of another measures containment.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from geotide.llm.texts import bytes_of, mix, text_slices

SMALLEST, USUAL, LARGEST = 8, 32, 128
#: Top bits of the hash that must be zero for a boundary, before and after the usual size.
STRICT_BITS, LAX_BITS = 6, 4
#: One chunk in a fingerprint: 48 bits of digest and the length.
_CHUNK = np.dtype([("digest", "V6"), ("length", "<u2")])
_GEAR = (mix(np.arange(1, 257, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32)


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """The rolling hash after every byte: each step shifts by one bit and adds the byte's random number."""
    total = _GEAR[data]
    for reach in (1, 2, 4, 8, 16):
        later = total.copy()
        later[reach:] += total[:-reach] << np.uint32(reach)
        total = later
    return total


def chunk_ends(data: np.ndarray) -> list[int]:
    """Past-the-end positions of the chunks of ``data``; none for no data."""
    hashes, n = gear_hashes(data), len(data)
    lax = np.flatnonzero(hashes < np.uint32(1 << 32 - LAX_BITS)) + 1
    strict = (hashes[lax - 1] < np.uint32(1 << 32 - STRICT_BITS)).tolist()
    lax, ends, start, i = [*lax.tolist(), n + LARGEST], [], 0, 0
    while start < n:
        while lax[i] < start + SMALLEST:
            i += 1
        j = i
        while lax[j] < start + USUAL and not strict[j]:
            j += 1
        start = min(lax[j], start + LARGEST, n)
        ends.append(start)
    return ends


def fingerprint(text: bytes) -> str:
    """The sorted distinct chunks of ``text`` as base64; equal texts have equal fingerprints."""
    starts, chunks = 0, set()
    for end in chunk_ends(np.frombuffer(text, np.uint8)):
        chunks.add(xxhash.xxh3_64_digest(text[starts:end])[:6] + (end - starts).to_bytes(2, "little"))
        starts = end
    return base64.b64encode(b"".join(sorted(chunks))).decode()


def containment(a: str, b: str) -> float:
    """Share of the length of ``a``'s chunks that ``b`` has too; two empty fingerprints are alike."""
    if a == b:
        return 1.0
    mine, other = (np.frombuffer(base64.b64decode(x), _CHUNK) for x in (a, b))
    shared = np.isin(mine.view("<u8"), other.view("<u8"), assume_unique=True)
    return float(mine["length"][shared].sum() / mine["length"].sum()) if len(mine) else 0.0


def fingerprints(docs: DataFrame, columns: dict[str, str]) -> DataFrame:
    """``docs`` with fingerprints in place of whole texts: ``columns`` maps text columns to their new names.

    A null text counts as empty, whose fingerprint is empty.  Other columns already named like a new one are
    replaced."""
    kept = [c for c in docs.columns if c not in columns and c not in columns.values()]
    schema = StructType([docs.schema[c] for c in kept] + [StructField(c, StringType()) for c in columns.values()])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, next(iter(columns))):
            made = [pa.array(map(fingerprint, bytes_of(batch.column(c))), pa.string()) for c in columns]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *made], schema.names)
    return docs.select(*kept, *columns).mapInArrow(run, schema)


@F.pandas_udf(DoubleType())
def _contained(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([containment(x, y) for x, y in zip(a, b)], dtype=float)


def contained_in(a: str, b: str) -> Column:
    """Containment of the fingerprints in column ``a`` in those in column ``b``; null counts as empty."""
    return _contained(F.coalesce(a, F.lit("")), F.coalesce(b, F.lit("")))
