"""Benchmark passages in documents: a prefix-filtered join of word windows.

Every benchmark item is read as windows of consecutive words.  A document can only hold a window if it holds
all shingles of it, so the join needs one shingle per window, the rarest:

* one pass over the texts keeps the runs of words whose shingles occur in the benchmark; runs shorter than any
  window are dropped at once (length bound), and with clean texts next to nothing is left;
* shingles are counted over all these runs, and each window is looked up by its rarest one.  A window with a
  shingle that no document has is out;
* the place of the shingle in the window says where the window must lie, and within which run it must fit
  (positional bound);
* what is left is compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotide.llm.bit_filter import BitFilter
from geotide.llm.storage import discard, stored
from geotide.llm.texts import LOWER, bytes_of, mix, span_hashes, text_slices, window_hashes

#: Words of a shingle; a shorter window is one shingle.
SHINGLE = 3
_IN_WORD = np.zeros(256, bool)
_IN_WORD[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True


def _words(text: bytes) -> tuple[bytes, np.ndarray, np.ndarray]:
    """(``text`` with A-Z lower-cased, starts, ends) of its words: runs of ASCII letters, digits and other scripts."""
    data = LOWER[np.frombuffer(text, np.uint8)]
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = _IN_WORD[data]
    edges = np.flatnonzero(np.diff(inside))
    return data.tobytes(), edges[::2], edges[1::2]


def _shingles(word_hashes: np.ndarray, width: int) -> np.ndarray:
    return mix(window_hashes(word_hashes, width) + np.uint64(width))


def _windows(length: int):
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            rows = []
            for item, text in zip(batch.column("item_id").to_pylist(), bytes_of(batch.column("text"))):
                data, starts, ends = _words(text)
                hashes, size = span_hashes(data, starts, ends), min(length, len(starts))
                words = [data[s:e].decode() for s, e in zip(starts.tolist(), ends.tolist())]
                width = min(SHINGLE, size)
                shingles = _shingles(hashes, width).view(np.int64) if size else None
                rows += [(item, " ".join(words[i:i + size]), size, width, shingles[i:i + size - width + 1])
                         for i in range(len(words) - size + 1 if size else 0)]
            columns = list(zip(*rows)) or [[]] * 5
            types = (batch.schema.field("item_id").type, pa.string(), pa.int32(), pa.int32(), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["item_id", "words", "size", "width", "shingles"])
    return windows


def _runs(known: BitFilter, least: dict[int, int]):
    """Runs of words whose shingles the benchmark has; ``least`` shingles in a row at least, by their width."""
    fields = pa.list_(pa.struct([("start", pa.int32()), ("words", pa.list_(pa.string())), ("shingles", pa.list_(pa.int64()))]))

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            counts, found = [], []
            for text in bytes_of(batch.column("text")):
                data, starts, ends = _words(text)
                hashes = span_hashes(data, starts, ends)
                counts.append(len(starts))
                found.append([])
                for width, shortest in least.items():
                    shingles = _shingles(hashes, width)
                    held = np.zeros(len(shingles) + 2, np.int8)
                    held[1:-1] = known.may_hold(shingles)
                    edges = np.flatnonzero(np.diff(held))
                    for first, stop in zip(edges[::2].tolist(), edges[1::2].tolist()):
                        if stop - first >= shortest:
                            spans = zip(starts[first:stop + width - 1].tolist(), ends[first:stop + width - 1].tolist())
                            found[-1].append({"start": first, "words": [data[s:e].decode() for s, e in spans],
                                              "shingles": shingles[first:stop].view(np.int64)})
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("row_hash"), pa.array(counts, pa.int64()), pa.array(found, fields)],
                                             ["doc_id", "row_hash", "n_words", "runs"])
    return runs


def _occurrences(runs: DataFrame, windows: DataFrame) -> DataFrame:
    """(row_hash, words, start, stop): every place of a window in ``runs(row_hash, start, text, shingles)``."""
    places = runs.select("row_hash", F.col("start").alias("run"), F.posexplode("shingles").alias("at", "shingle"))
    counts = places.groupBy("shingle").agg(F.count(F.lit(1)).alias("n"))
    needed = windows.select("words", "size", "shingles").dropDuplicates(["words"]).select(
        "words", "size", F.posexplode("shingles").alias("offset", "shingle"))
    rarest = needed.join(counts, "shingle", "left").groupBy("words", "size").agg(
        F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "offset", "shingle")).alias("r")).filter("r.n > 0")
    prefixes = rarest.select("words", "size", "r.offset", "r.shingle")
    candidates = places.join(prefixes, "shingle").filter("at >= offset").select(
        "row_hash", "run", "words", "size", (F.col("at") - F.col("offset")).alias("at"))
    whole = runs.select("row_hash", F.col("start").alias("run"), F.col("words").alias("text")).dropDuplicates(["row_hash", "run"])
    exact = F.array_join(F.slice("text", F.col("at") + 1, F.col("size")), " ") == F.col("words")
    start = F.col("run") + F.col("at")
    return candidates.join(whole, ["row_hash", "run"]).filter((F.col("at") + F.col("size") <= F.size("text")) & exact).select(
        "row_hash", "words", start.alias("start"), (start + F.col("size")).alias("stop"))


def _covered(ranges: str):
    """Number of positions in the union of sorted (start, stop) ranges."""
    zero = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n"))
    return F.aggregate(F.array_sort(ranges), zero, lambda a, r: F.struct(
        F.greatest(a["end"], r["stop"]).alias("end"),
        (a["n"] + F.greatest(r["stop"] - F.greatest(a["end"], r["start"]), F.lit(0))).alias("n")), lambda a: a["n"])


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, length: int = 10) -> DataFrame:
    """(doc_id, n_words, n_hit, items) for every row of ``docs(doc_id, text)``.

    ``n_hit`` counts the words inside occurrences of windows of ``length`` words of ``benchmark(item_id, text)``;
    an item of fewer words is one window.  ``items`` has the ids of the items found, in order.  Null texts and texts
    without words have no windows and no hits.  Repeated rows of ``docs`` stay repeated; items that share an id
    are one item; an item without an id is found but not listed.
    """
    docs = docs.select("doc_id", "text").withColumn("row_hash", F.xxhash64("doc_id", "text"))
    item_type = benchmark.schema["item_id"].dataType.simpleString()
    windows = stored(benchmark.select("item_id", "text").mapInArrow(
        _windows(length), f"item_id {item_type}, words string, size int, width int, shingles array<long>"), "windows")
    least = {r.width: r.n for r in windows.groupBy("width").agg(F.min(F.size("shingles")).alias("n")).collect()}  # one row a width
    known = BitFilter(windows.select(F.explode("shingles").alias("shingle")), "shingle")
    read = stored(docs.mapInArrow(_runs(known, least), "doc_id long, row_hash long, n_words long, "
                                  "runs array<struct<start:int,words:array<string>,shingles:array<long>>>"), "runs")
    runs = read.select("row_hash", F.inline("runs"))
    found = stored(_occurrences(runs, windows), "found")
    hits = found.groupBy("row_hash").agg(_covered(F.collect_set(F.struct("start", "stop"))).alias("n_hit"))
    named = found.select("row_hash", "words").distinct().join(windows.select("words", "item_id"), "words")
    items = named.groupBy("row_hash").agg(F.array_sort(F.collect_set("item_id")).alias("items"))
    result = stored(read.select("doc_id", "row_hash", "n_words").join(hits, "row_hash", "left").join(items, "row_hash", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast(f"array<{item_type}>")).alias("items")), "passages")
    discard(windows, read, found)
    return result
