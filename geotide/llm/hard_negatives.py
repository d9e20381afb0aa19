"""Hard negatives: for an anchor and one of its nearest neighbours of equal label, the closest rows of other labels.

Vectors are scaled to whole numbers, so scores are exact and ties are real.  Anchors are compared with every row,
block by block, first by short codes:

* vectors are rotated (random signs, then a Hadamard transform), and a row's code is one sign bit per component.
  Stored with it is its alignment: the length of the vector's part along its code, and of the rest;
* an anchor is rounded to four bits per component, so its product with a code is a few population counts;
* by the Cauchy-Schwarz inequality the rest adds no more than the product of both rests, which gives an interval
  that surely holds the score.  Only rows with an interval that reaches the scores still wanted are multiplied out,
  with all anchors at hand in one matrix product.  Sure intervals are wide, so this saves work where the best scores
  are high, as with tight groups of vectors, and little where even close vectors differ much;
* anchors and rows come in order of their labels, so anchors at hand share a few labels and rows of others are passed
  over at once where labels must be equal.

A task keeps the best rows of each anchor while it reads its share of the table, so it emits a few rows per anchor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geotide.llm.storage import discard, stored
from geotide.llm.texts import mix

#: Anchors that one task compares with its rows, and the most rows it reads for them.
ANCHORS, ROWS = 2048, 1 << 17
#: A small table is dealt over this many tasks.
LEAST_SHARES = 16
_PLANES, _ZERO = 4, 8
#: Products of whole vectors are exact in floating point while the product of their lengths is below this.
_EXACT = 1 << 52
#: Anchors that are compared with some rows at once.
_TOGETHER = 128
_ANY = (-(1 << 63) + 1, (1 << 63) - 1)


def _rotated(vectors: np.ndarray) -> np.ndarray:
    """Rows of ``vectors`` padded to a power of two, at least 64 components, and rotated."""
    n, size = vectors.shape
    width = max(64, 1 << (size - 1).bit_length())
    out = np.zeros((n, width))
    out[:, :size] = vectors
    out *= np.where(mix(np.arange(1, width + 1, dtype=np.uint64)) & np.uint64(1), 1.0, -1.0)
    step = 1
    while step < width:
        pairs = out.reshape(n, -1, 2, step)
        out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(n, width)
        step *= 2
    return out / np.sqrt(width)


def _bits(flags: np.ndarray) -> np.ndarray:
    return np.packbits(flags, axis=-1).view(np.uint64)


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return np.asarray(column.flatten()).reshape(-1, size)


def _code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = np.asarray(batch.column("size"))
        for size in np.unique(sizes).tolist():
            rows = batch.filter(pa.array(sizes == size))
            turned = _rotated(_matrix(rows.column("vector"), size).astype(float))
            along = np.abs(turned).sum(1) / np.sqrt(turned.shape[1])
            rest = np.sqrt(np.maximum((turned ** 2).sum(1) - along ** 2, 0))
            yield pa.RecordBatch.from_arrays(
                [*rows.columns, pa.array(list(_bits(turned >= 0).view(np.int64)), pa.list_(pa.int64())), pa.array(along), pa.array(rest)],
                [*rows.schema.names, "code", "along", "rest"])


def _best(scores: np.ndarray, ids: np.ndarray, low: np.ndarray, high: np.ndarray, count: int) -> list[np.ndarray]:
    """For each range of scores the positions of its first ``count`` rows, higher scores and then smaller ids first."""
    order = np.lexsort((ids, -scores))
    down = -scores[order]
    starts, stops = np.searchsorted(down, -high, "left"), np.searchsorted(down, -low, "right")
    return [order[a:min(b, a + count)] for a, b in zip(starts.tolist(), stops.tolist())]


class _Search:
    """The best rows of some anchors among all rows shown to it."""

    def __init__(self, key: list[int], anchors: pa.RecordBatch, same_label: bool, count: int):
        self.key, self._same, self._count = key, same_label, count
        self._ids, self._labels = np.asarray(anchors.column("vec_id")), np.asarray(anchors.column("label"))
        self._ranges = [np.array([(r["tag"], r["low"], r["high"]) for r in ranges], np.int64).T for ranges in anchors.column("ranges").to_pylist()]
        self._vectors = _matrix(anchors.column("vector"), key[-1])
        turned = _rotated(self._vectors.astype(float))
        self._step = np.maximum(np.abs(turned).max(1), 1e-300) / (_ZERO - 1)
        levels = np.rint(turned / self._step[:, None])
        self._total = levels.sum(1)
        self._planes = [_bits((levels + _ZERO).astype(np.int64) >> b & 1 == 1) for b in range(_PLANES)]
        self._lost = np.sqrt(((turned - levels * self._step[:, None]) ** 2).sum(1))
        self._length = np.sqrt((turned ** 2).sum(1))
        self._width = turned.shape[1]
        self._found = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(self._ids)
        self._low = np.array([low.min() for _, low, _ in self._ranges], float)
        self._high = np.array([high.max() for _, _, high in self._ranges], float)

    def _candidates(self, part: slice, codes: np.ndarray, ones: np.ndarray, along: np.ndarray, rest: np.ndarray) -> np.ndarray:
        """Whether the interval of each pair (anchor of ``part``, row) reaches the scores still wanted."""
        chosen = sum(np.bitwise_count(plane[part][:, None] & codes[None]).sum(2, dtype=np.int64) << b for b, plane in enumerate(self._planes))
        product = (2 * (chosen - _ZERO * ones) - self._total[part, None]) * (self._step[part, None] / np.sqrt(self._width))
        lost, length = self._lost[part, None], self._length[part, None]
        least = np.maximum(np.abs(product) - lost, 0)
        off = along * lost + rest * np.sqrt(np.maximum(length ** 2 - least ** 2, 0)) + 1e-9 * length * (along + rest)
        return (along * product + off >= self._low[part, None]) & (along * product - off <= self._high[part, None])

    def see(self, rows: pa.RecordBatch) -> None:
        ids, labels, vectors = np.asarray(rows.column("vec_id")), np.asarray(rows.column("label")), _matrix(rows.column("vector"), self.key[-1])
        codes = np.asarray(rows.column("code").flatten()).view(np.uint64).reshape(len(ids), -1)
        ones, along, rest = np.bitwise_count(codes).sum(1, dtype=np.int64), np.asarray(rows.column("along")), np.asarray(rows.column("rest"))
        number = float if self._length.max() * np.hypot(along, rest).max() < _EXACT else np.int64
        vectors = vectors.astype(number)
        for first in range(0, len(self._ids), _TOGETHER):
            part = slice(first, first + _TOGETHER)
            wanted = ((self._labels[part, None] == labels) == self._same) & (self._ids[part, None] != ids)
            met = np.flatnonzero(wanted.any(0))
            wanted = wanted[:, met] & self._candidates(part, codes[met], ones[met], along[met], rest[met])
            reached = wanted.any(0)
            wanted, met = wanted[:, reached], met[reached]
            scores = self._vectors[part].astype(number) @ vectors[met].T
            a, r = np.nonzero(wanted & (scores >= self._low[part, None]) & (scores <= self._high[part, None]))
            scores, others = scores[a, r].astype(np.int64), ids[met[r]]
            edges = np.searchsorted(a, np.arange(len(wanted) + 1)).tolist()
            for i, (start, stop) in enumerate(zip(edges, edges[1:]), first):
                if stop > start:
                    self._keep(i, scores[start:stop], others[start:stop])

    def _keep(self, i: int, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.append(self._found[i][0], scores), np.append(self._found[i][1], ids)
        _, low, high = self._ranges[i]
        best = _best(scores, ids, low, high, self._count)
        kept = np.unique(np.concatenate(best))
        self._found[i] = scores[kept], ids[kept]
        self._low[i] = min(scores[b[-1]] if len(b) == self._count else least for b, least in zip(best, low))

    def rows(self) -> Iterator[pa.RecordBatch]:
        for first in range(0, len(self._ids), _TOGETHER):
            out = []
            for anchor, (tags, low, high), (scores, ids) in zip(*(x[first:first + _TOGETHER] for x in (self._ids, self._ranges, self._found))):
                best = _best(scores, ids, low, high, self._count)
                k = np.concatenate(best)
                out.append((np.full(len(k), anchor), np.repeat(tags, [len(b) for b in best]), ids[k], scores[k]))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], ["anchor_id", "tag", "other_id", "score"])


def _nearest(coded: DataFrame, anchors: DataFrame, n_rows: int, n_anchors: int, same_label: bool, count: int) -> DataFrame:
    """(anchor_id, tag, other_id, score, rank): for each range of each anchor its first ``count`` rows.

    ``anchors(vec_id, ranges)`` are rows of ``coded``; only rows of the same label count, or only those of others."""
    blocks, shares = -(-n_anchors // ANCHORS) or 1, max(LEAST_SHARES, -(-n_rows // ROWS))
    numbers = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    block, share = F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks)), F.pmod(F.xxhash64("vec_id"), F.lit(shares))
    no_ranges = F.lit(None).cast("array<struct<tag:long,low:long,high:long>>")
    shown = coded.select(numbers(blocks).alias("block"), share.alias("share"), F.lit(1).alias("kind"), "*", no_ranges.alias("ranges"))
    asked = coded.join(anchors, "vec_id").select(block.alias("block"), numbers(shares).alias("share"), F.lit(0).alias("kind"), *coded.columns, "ranges")
    dealt = asked.unionByName(shown).repartition(min(blocks * shares, 1 << 15), "block", "share").sortWithinPartitions("block", "share", "size", "kind", "label")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, asking, current = [], None, None
        for batch in batches:
            keys = np.stack([np.asarray(batch.column(c)).astype(np.int64) for c in ("block", "share", "size", "kind")], 1)
            cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1).tolist(), len(keys)]
            for start, stop in zip(cuts, cuts[1:]):
                if stop == start:
                    continue
                *key, kind = keys[start].tolist()
                if kind == 0:  # the anchors of a share come before its rows
                    asked = [*(asked if key == asking else []), batch.slice(start, stop - start)]
                    asking = key
                    continue
                if asked and key == asking:
                    if current:
                        yield from current.rows()
                    whole = pa.Table.from_batches(asked).combine_chunks().to_batches()[0]
                    current, asked = _Search(key, whole, same_label, count), []
                if current and current.key == key:
                    for i in range(start, stop, 4096):
                        current.see(batch.slice(i, min(4096, stop - i)))
        if current:
            yield from current.rows()
    found = dealt.mapInArrow(search, "anchor_id long, tag long, other_id long, score long")
    order = Window.partitionBy("anchor_id", "tag").orderBy(F.desc("score"), "other_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)


def mine_hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10,
                        low: int = 30, high: int = 90, scale: int = 256) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for ``anchors(vec_id)``.

    Every component of ``vectors(vec_id, embedding, label)`` is scaled and rounded down; a score is the inner product of
    two such vectors.  Higher scores come first, then smaller ids.  For an anchor and each of its first ``positives``
    other rows of the same label, the first ``negatives`` rows of other labels follow whose score is ``low`` to ``high``
    percent of the positive's.  A pair without such rows has none in the result.

    Rows with a null id or label, a null or empty vector, or a null or non-finite component take no part.  Of rows
    with equal ids only the least by label and vector does.  Vectors of different length don't meet.  Scores must fit
    64 bits.  Anchors that aren't among the rows are ignored.
    """
    usable = lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf"))
    rows = vectors.select("vec_id", "embedding", "label").filter(
        "vec_id is not null and label is not null and size(embedding) > 0").filter(F.forall("embedding", usable))
    single = rows.groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("r"))
    whole = F.transform("r.embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    numbers = single.select("vec_id", F.xxhash64("r.label").alias("label"), F.size("r.embedding").alias("size"), whole.alias("vector"))
    coded = stored(numbers.mapInArrow(_code, "vec_id long, label long, size int, vector array<long>, code array<long>, along double, rest double"), "codes")
    asked = stored(anchors.select("vec_id").distinct().join(coded.select("vec_id"), "vec_id"), "anchors")
    n_rows, n_anchors = coded.count(), asked.count()
    anywhere = F.array(F.struct(F.lit(0).cast("long").alias("tag"), *(F.lit(v).cast("long").alias(n) for n, v in zip(("low", "high"), _ANY))))
    near = stored(_nearest(coded, asked.withColumn("ranges", anywhere), n_rows, n_anchors, True, positives)
                  .select("anchor_id", F.col("other_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    span = F.struct(F.col("positive_id").alias("tag"), F.expr(f"({low} * positive_score + 99) div 100").alias("low"),
                    F.expr(f"({high} * positive_score) div 100").alias("high"))
    ranges = near.filter("positive_score >= 0").groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(span).alias("ranges"))
    far = _nearest(coded, ranges, n_rows, n_anchors, False, negatives).withColumnsRenamed(
        {"tag": "positive_id", "other_id": "negative_id", "score": "negative_score"})
    result = stored(far.join(near, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"), "negatives")
    discard(coded, asked, near)
    return result
