"""Packing tokenized documents into training sequences of one length with hardly any padding.

Documents longer than a sequence are cut at its length.  The pieces are counted by length, in at most 256
equal steps.  All ways to fill a sequence with up to three pieces are listed, and non-negative
least squares finds how often to use each so that the counts are used up.  What rounding leaves over is
packed greedily, longest first.  Only the counts, 256 numbers, reach Spark's driver: pieces find their place
by their rank among pieces of the same length.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from geotide.llm.storage import stored
from geotide.llm.texts import LOWER, WordMemory, with_text_values, word_spans

UNITS = 256
#: Parts that the pieces of one length are ranked in, so that a common length is no single task.
RANK_PARTS = 256
_MARK = b"\x01"


@lru_cache(maxsize=2)
def _word_ids(tokenizer: str) -> WordMemory:
    """Ids of words under a vocabulary that lower-cases and never joins words."""
    model = Tokenizer.from_file(tokenizer)
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks already use all cores

    def ids(text: bytes) -> np.ndarray:
        return np.array(model.encode_batch_fast([text.decode()], add_special_tokens=False)[0].ids, "<u4")
    mark = int(ids(_MARK)[0])

    def make(words: list[bytes]) -> list[bytes]:
        """All words in one call, told apart by a mark that none of them holds."""
        odd = {w: ids(w).tobytes() for w in words if _MARK in w}
        plain = [w for w in words if w not in odd]
        found = ids(b" \x01 ".join([*plain, b""]))
        ends = np.flatnonzero(found == mark).tolist()
        made = dict(zip(plain, (found[s:e].tobytes() for s, e in zip([0, *(e + 1 for e in ends)], ends))))
        return [odd[w] if w in odd else made[w] for w in words]
    return WordMemory(make)


_CLOSING, _LETTER = np.zeros(256, bool), np.zeros(256, bool)
_CLOSING[list(b".,")] = True
_LETTER[97:123] = True


def _lowered_spans(texts: list[bytes]) -> tuple[bytes, np.ndarray, np.ndarray]:
    """The texts in one, with the spans of words; a comma or full stop after a letter is a word of its own."""
    joined = b"\n".join(texts)
    if b"<|" not in joined:  # else it may name a special token, which is told by its case
        joined = LOWER[np.frombuffer(joined, np.uint8)].tobytes()
    data = np.frombuffer(joined, np.uint8)
    starts, ends = word_spans(data)
    closed = np.flatnonzero(_CLOSING[data[ends - 1]] & _LETTER[data[ends - 2]] & (ends - starts > 1))
    marks = ends[closed] - 1
    return joined, np.insert(starts, closed + 1, marks), np.insert(ends, closed, marks)


def _cut(tokenizer: str, last_id: int, window: int) -> Callable[[list[bytes]], Sequence[Sequence]]:
    def cut(texts: list[bytes]) -> tuple[list, list]:
        joined, starts, ends = _lowered_spans(texts)
        ids, each = _word_ids(tokenizer).joined(joined, starts, ends, "<u4")
        token_ends = np.concatenate([[0], np.cumsum(each)])
        bounds = np.cumsum([0, *(len(t) + 1 for t in texts)])
        at = token_ends[np.searchsorted(starts, bounds)].tolist()
        pieces, totals = [], []
        for lo, hi in zip(at, at[1:]):
            own = ids[lo:hi].tobytes() + last_id.to_bytes(4, "little")
            totals.append(len(own) // 4)
            pieces.append([(s // 4, len(own[s:s + 4 * window]) // 4, own[s:s + 4 * window])
                           for s in range(0, len(own), 4 * window)])
        return totals, pieces
    return cut


def token_pieces(docs: DataFrame, tokenizer: str | None = None, last_id: int = 2, window: int = 4096) -> DataFrame:
    """(doc_id, doc_tokens, start, length, ids) of ``docs(doc_id, text)``, cut into pieces of at most ``window``.

    ``ids`` holds little-endian unsigned 32-bit token ids; every document ends with ``last_id``, and a null or
    empty text has that id alone.  ``tokenizer`` is a file that every executor can open; its vocabulary must
    lower-case and never join words, as the default one does."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    cut = with_text_values(docs.select("doc_id", "text"),
                           "doc_tokens long, pieces array<struct<start:long,length:long,ids:binary>>",
                           _cut(tokenizer, last_id, window))
    return cut.select("doc_id", "doc_tokens", F.inline("pieces"))


def fillings(units: int) -> list[tuple[int, ...]]:
    """All ways to write ``units`` as a sum of one to three positive numbers, largest first."""
    pairs = [(a, units - a) for a in range(units - 1, (units - 1) // 2, -1)]
    triples = [(a, b, units - a - b) for a in range(units - 2, 0, -1)
               for b in range(min(a, units - a - 1), 0, -1) if units - a - b <= b]
    return [(units,), *pairs, *triples]


def non_negative_least_squares(a: np.ndarray, b: np.ndarray, steps: int) -> np.ndarray:
    """x >= 0 that brings ``a @ x`` closest to ``b``, by the active-set method, in at most ``steps`` steps."""
    x, used = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    for _ in range(steps):
        slope = a.T @ (b - a @ x)
        slope[used] = 0
        if slope.max(initial=0) <= 1e-7 * (1 + b.max(initial=0)):
            break
        used[slope.argmax()] = True
        while True:
            some = np.flatnonzero(used)
            part = a[:, some]
            best = np.linalg.solve(part.T @ part + 1e-9 * np.eye(len(some)), part.T @ b)
            if best.min() > 0:
                x[:] = 0
                x[some] = best
                break
            falling = best <= 0
            share = (x[some][falling] / (x[some][falling] - best[falling] + 1e-12)).min()
            x[some] += share * (best - x[some])
            used[some[x[some] <= 1e-9]] = False
            x[~used] = 0
            if not used.any():
                return x
    return x


def plan_sequences(counts: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """(lengths in one sequence, how many such sequences), using up ``counts[length]`` pieces of every length."""
    units, left = len(counts) - 1, counts.copy()
    ways = fillings(units)
    uses = np.zeros((units + 1, len(ways)))
    for column, way in enumerate(ways):
        for length in way:
            uses[length, column] += 1
    repeats = non_negative_least_squares(uses, counts.astype(float), 3 * units)
    plan = []

    def take(way: tuple[int, ...], times: int) -> None:
        lengths, each = np.unique(way, return_counts=True)
        times = min(times, int((left[lengths] // each).min()))
        if times > 0:
            left[lengths] -= times * each
            plan.append((way, times))
    for column in np.argsort(-repeats):
        if repeats[column] < 0.5:
            break
        take(ways[column], round(float(repeats[column])))
    while left.any():
        way, room, rest = [], units, left.copy()
        while (fits := np.flatnonzero(rest[:room + 1])).size:
            way.append(int(fits[-1]))
            rest[way[-1]] -= 1
            room -= way[-1]
        take(tuple(way), int(left.sum()))
    return plan


def _placed(counts: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Turns (length step, rank among such pieces) into (sequence, slot in it)."""
    firsts, sequences, slots, at, base = [], [], [], np.cumsum(counts) - counts, 0
    for way, times in plan_sequences(counts):
        for slot, length in enumerate(way):
            firsts.append(int(at[length]))
            sequences.append(base)
            slots.append(slot)
            at[length] += times
        base += times
    order = np.argsort(firsts)
    firsts, sequences, slots = (np.array(v, np.int64)[order] for v in (firsts, sequences, slots))
    starts = np.cumsum(counts) - counts

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            position = starts[np.asarray(batch.column("_step"))] + np.asarray(batch.column("_rank"))
            run = np.searchsorted(firsts, position, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-2], pa.array(sequences[run] + position - firsts[run]), pa.array(slots[run])],
                [*batch.schema.names[:-2], "sequence_id", "_slot"])
    return place


def pack(pieces: DataFrame, order: list[str], window: int = 4096) -> DataFrame:
    """``pieces(length, ...)`` with the ``sequence_id`` and ``offset`` where each goes; no length may be over ``window``.

    ``order`` names columns that tell pieces apart; pieces equal in all of them may swap places.  Columns
    named like the two added ones are replaced.  No pieces give no sequences."""
    step = -(-window // UNITS)
    units = window // step  # a piece that needs more steps than these has a sequence to itself
    pieces = stored(pieces.drop("sequence_id", "offset").withColumn("_step", F.least(F.ceil(F.col("length") / step), F.lit(units)))
                    .withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(RANK_PARTS))), "pieces")
    parts = pieces.groupBy("_step", "_part").agg(F.count(F.lit(1)).alias("_n"))
    counts = np.zeros(units + 1, np.int64)
    for length, n in parts.groupBy("_step").agg(F.sum("_n")).collect():  # at most 256 rows
        counts[length] = n
    before = parts.select("_step", "_part", (F.sum("_n").over(
        Window.partitionBy("_step").orderBy("_part")) - F.col("_n")).alias("_before"))
    rank = F.row_number().over(Window.partitionBy("_step", "_part").orderBy(*order, "length"))
    ranked = (pieces.withColumn("_in_part", rank - 1).join(before, ["_step", "_part"])
              .select(*(c for c in pieces.columns if c not in ("_step", "_part")), F.col("_step").cast("int"),
                      (F.col("_before") + F.col("_in_part")).alias("_rank")))
    fields = ranked.drop("_step", "_rank").withColumns({"sequence_id": F.lit(0).cast("long"), "_slot": F.lit(0).cast("long")})
    placed = ranked.mapInArrow(_placed(counts), fields.schema)
    before_in_sequence = Window.partitionBy("sequence_id").orderBy("_slot")
    return placed.withColumn("offset", F.sum("length").over(before_in_sequence) - F.col("length")).drop("_slot")
