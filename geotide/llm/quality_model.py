"""A learned quality score: random Fourier features of document statistics, ridge regression, calibration.

A document becomes a few statistics of its characters, words and lines.  Cosines of random projections of
them approximate a Gaussian kernel, so a linear fit on the cosines is a smooth non-linear one on the
statistics.  Partitions sum up their share of the normal equations, whose size does not depend on the rows.
Isotonic regression on rows kept out of that fit turns scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotide.llm.storage import stored
from geotide.llm.texts import SPACE, span_hashes, with_text_values, word_spans

#: The fit reads about this many labelled rows at most, chosen by a hash of their id.
MOST_TRAINING_ROWS = 200_000
FEATURES = 384
RIDGE = 1e-3
#: One in so many training rows is for calibration only.
CALIBRATION_SHARE = 5
_PARTS = 16
_SEED = 20

STATISTICS = ("log_words", "word_length", "upper_share", "digit_share", "symbol_share", "bar_share", "exclaim_share",
              "stop_share", "repeat_share", "distinct_share", "line_length", "dup_line_share", "byte_entropy",
              "wide_share")


def _table(characters: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters)] = True
    return table


_CLASSES = [_table(bytes(range(65, 91))), _table(b"0123456789"), _table(b"#*$%&<>@^~=_+{}[]\\"), _table(b"|"), _table(b"!?"),
            _table(b".,;:")]


def document_statistics(text: bytes) -> tuple[float, ...]:
    """``STATISTICS`` of one text; an empty one has zeros only."""
    data = np.frombuffer(text, np.uint8)
    starts, ends = word_spans(data)
    n = len(starts)
    if not n:
        return (0.0,) * len(STATISTICS)
    words, counts = span_hashes(text, starts, ends), np.bincount(data, minlength=256)
    solid = int(counts[~SPACE].sum())
    upper, digit, symbol, bar, exclaim, stop = (int(counts[c].sum()) for c in _CLASSES)
    lines = [line for line in text.split(b"\n") if line.strip()]
    share = counts[counts > 0] / len(data)
    return (float(np.log1p(n)), solid / n, upper / solid, digit / solid, symbol / solid, bar / n, exclaim / n, stop / n,
            float((words[1:] == words[:-1]).mean()) if n > 1 else 0.0, float(np.log(len(np.unique(words))) - np.log(n)),
            float(np.log(n / len(lines))), 1 - len(set(lines)) / len(lines), float(-(share * np.log2(share)).sum()),
            int(counts[128:].sum()) / solid)


def text_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with the array ``statistics`` in place of its text; null counts as empty."""
    def describe(texts: list[bytes]) -> Sequence[Sequence]:
        return [list(map(document_statistics, texts))]
    return with_text_values(docs, "statistics array<double>", describe)


class KernelScore:
    """Maps statistics to a score; made by ``fit_scores``."""

    def __init__(self, mean: np.ndarray, deviation: np.ndarray):
        random = np.random.default_rng(_SEED)
        self._mean, self._deviation = mean, deviation
        self._directions = random.normal(size=(len(mean), FEATURES)) * np.sqrt(1 / len(mean))
        self._phases = random.uniform(0, 2 * np.pi, FEATURES)
        self.weights, self.raw, self.calibrated = np.zeros(FEATURES + 1), np.array([0.0, 1.0]), np.array([0.0, 1.0])

    def features(self, statistics: np.ndarray) -> np.ndarray:
        """Cosines whose products approximate the kernel, and a constant."""
        scaled = np.clip((statistics - self._mean) / self._deviation, -8, 8)
        waves = np.cos(scaled @ self._directions + self._phases) * np.sqrt(2 / FEATURES)
        return np.column_stack([waves, np.ones(len(waves))])

    def probability(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(self.features(statistics) @ self.weights, self.raw, self.calibrated)


def isotonic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Centres and means of the pools of the closest rising fit to ``y`` over ascending ``x``."""
    pools: list[list[float]] = []
    for px, py, pw in zip(x, y, weight):
        pools.append([px * pw, py * pw, pw])
        while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    sums = np.array(pools)
    return sums[:, 0] / sums[:, 2], sums[:, 1] / sums[:, 2]


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, len(STATISTICS))


def fit_scores(labelled: DataFrame) -> KernelScore:
    """Fits on ``labelled(statistics, label, part)`` with label 0 or 1; rows of part 0 calibrate.

    Without any rows every score is 0.5; rows of one label only give that label."""
    means = labelled.agg(*(f(F.col("statistics")[i]) for f in (F.avg, F.stddev_pop) for i in range(len(STATISTICS)))).first()
    if means[0] is None:
        model = KernelScore(np.zeros(len(STATISTICS)), np.ones(len(STATISTICS)))
        model.calibrated = np.array([0.5, 0.5])
        return model
    mean, deviation = np.array(means, float).reshape(2, -1)
    model = KernelScore(mean, np.maximum(deviation, 1e-6))

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            z = model.features(_matrix(batch.column("statistics")))
            total += z.T @ np.column_stack([z, batch.column("label").to_numpy()])
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["total"])
    partial = labelled.filter("part != 0").select("statistics", F.col("label").cast("double")).repartition(_PARTS)
    total = sum(np.frombuffer(row.total).reshape(FEATURES + 1, -1)
                for row in partial.mapInArrow(sums, "total binary").collect())  # one matrix for each of few partitions
    model.weights = np.linalg.solve(total[:, :-1] + RIDGE * max(1.0, total[-1, -2]) / FEATURES * np.eye(FEATURES + 1), total[:, -1])

    def raw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = model.features(_matrix(batch.column("statistics"))) @ model.weights
            yield pa.RecordBatch.from_arrays([pa.array(np.round(np.clip(score, -1, 2), 3)), batch.column("label")], ["x", "y"])
    points = (labelled.filter("part = 0").select("statistics", F.col("label").cast("double")).mapInArrow(raw, "x double, y double")
              .groupBy("x").agg(F.avg("y").alias("y"), F.count(F.lit(1)).alias("n")).orderBy("x").collect())  # at most 3,001 rows
    if points:
        model.raw, model.calibrated = isotonic(*np.array(points, float).T)
    return model


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs(doc_id, text, ...)`` without text, with ``score``: how likely a document is of good quality.

    ``labels(doc_id, label)`` names the documents to learn from; about ``MOST_TRAINING_ROWS`` of them are used.
    Rows with a null id or label are not learned from but every row is scored, empty texts too."""
    described = stored(text_statistics(docs), "statistics")
    labels = labels.select("doc_id", F.col("label").cast("double")).filter("doc_id is not null and label is not null")
    n = labels.count()
    order = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003))
    chosen = labels.filter(order <= 1_000_003 * min(1.0, MOST_TRAINING_ROWS / max(1, n)))
    labelled = stored(described.select("doc_id", "statistics").join(chosen, "doc_id")
                      .select("statistics", "label", (order % CALIBRATION_SHARE).alias("part")), "labelled")
    model = fit_scores(labelled)
    fields = described.drop("statistics", "score").withColumn("score", F.lit(0.0))
    names = fields.columns

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = model.probability(_matrix(batch.column("statistics")))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(values)], names)
    return described.select(*names[:-1], "statistics").mapInArrow(score, fields.schema)
