"""Topic mixtures of many short documents at once, and an online topic model fitted by passes over all of them.

A document is an array of term buckets, with an array of their counts where these are not all one.  Tasks work out the
mixtures of whole Arrow batches; what a pass adds to the topics is summed by bucket in a shuffle, so the driver only sees
the model, which is bounded by the number of buckets.  Sums are kept in whole steps of ``STEP``, so they are the same in
any order.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The inference runs in Python workers; ship this module's code with the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

STEP = 2.0 ** -24
#: A document is settled when its topic weights change by less than this on average.
SETTLED = 1e-3
MOST_ROUNDS = 100
#: Terms of documents that are worked on together, so that they stay in the processor's cache.
TERMS_AT_ONCE = 65_536
#: Documents that a task of a fit takes at once: every round has a fixed cost, so few large groups are faster than many small ones.
DOCUMENTS_AT_ONCE = 100_000


def exp_digamma(x: np.ndarray) -> np.ndarray:
    """exp of the derivative of ln(gamma(x)), x > 0: in proportion to exp(E[ln p]) of the shares p under Dirichlet weights x.

    Four steps up, their reciprocals taken as one fraction, then the series for large numbers."""
    a, y = x * (x + 3), x + 4
    up = (2 * x + 3) * (2 * a + 2)
    up /= a * (a + 2)
    q = 1 / y
    r = q * q
    log = r * (-1 / 132)
    for term in (1 / 240, -1 / 252, 1 / 120, -1 / 12):
        log += term
        log *= r
    log -= q / 2
    log -= up
    np.exp(log, out=log)
    log *= y
    return log


def expected_terms(weights: np.ndarray) -> np.ndarray:
    """exp(E[ln p]) of the share p of each bucket in each topic of ``weights`` (buckets x topics)."""
    return exp_digamma(weights) / exp_digamma(weights.sum(0))


def _settle(terms: np.ndarray, counts: np.ndarray, prior: np.ndarray) -> np.ndarray:
    """Topic weights (topics x documents) of documents with equally many terms: ``terms`` is topics x terms x documents.

    Each round takes two steps and then goes on in their direction as far as the steps shrink, as single steps
    creep where topics are alike."""
    prior = prior[:, None]

    def step(weights: np.ndarray) -> np.ndarray:
        shares = exp_digamma(weights)
        norm = np.einsum("ktd,kd->td", terms, shares) + 1e-100
        return prior + shares * np.einsum("td,ktd->kd", counts / norm, terms)

    found = np.empty((len(prior), terms.shape[2]))
    at, weights = np.arange(terms.shape[2]), np.ones(found.shape)
    for _ in range(MOST_ROUNDS):
        once = step(weights)
        twice = step(once)
        found[:, at] = twice
        first, second = once - weights, twice - once
        moving = np.flatnonzero(np.abs(second).mean(0) > SETTLED)
        if not len(moving):
            break
        if len(moving) < len(at):
            first, second, weights, counts = (np.take(a, moving, axis=1) for a in (first, second, weights, counts))
            at, terms = at[moving], np.take(terms, moving, axis=2)
        bend = second - first
        far = np.sqrt((first * first).sum(0) / ((bend * bend).sum(0) + 1e-100)).clip(1, 30)
        weights = np.maximum(weights + 2 * far * first + far * far * bend, prior)
    return found


def _widths(sizes: np.ndarray) -> np.ndarray:
    """Sizes rounded up by less than a third, to few different ones."""
    unit = 2 ** np.maximum(np.frexp(sizes)[1] - 3, 0)
    return -(-sizes // unit) * unit


def document_weights(buckets: np.ndarray, counts: np.ndarray, starts: np.ndarray, sizes: np.ndarray, topics: np.ndarray,
                     prior: np.ndarray, added: np.ndarray | None = None) -> np.ndarray:
    """Topic weights of each document; with ``added`` (buckets x topics) its terms' shares of each topic are added there.

    Documents of similar size are filled up with terms that count zero times and worked on side by side."""
    found = np.full((len(prior), len(sizes)), prior.mean())
    widths = _widths(sizes)
    for width in np.unique(widths[sizes > 0]):
        same = np.flatnonzero(widths == width)
        for docs in np.array_split(same, min(len(same), -(-len(same) * int(width) // TERMS_AT_ONCE))):
            place = np.arange(width)[:, None]
            own = place < sizes[docs]
            places = starts[docs] + np.where(own, place, 0)
            at, n = buckets[places], counts[places] * own
            terms = np.stack([topic[at] for topic in topics.T])
            found[:, docs] = _settle(terms, n, prior)
            if added is not None:
                terms *= exp_digamma(found[:, docs])[:, None, :]
                terms *= n / (terms.sum(0) + 1e-100)
                for total, parts in zip(added.T, terms):
                    np.add.at(total, at.ravel(), np.round(parts / STEP).ravel())
    return found.T


def _documents(buckets: pa.ListArray) -> tuple[np.ndarray, ...]:
    """All buckets, and the start and size of each document."""
    offsets = buckets.offsets.to_numpy()
    first = offsets[0] if len(offsets) else 0
    return buckets.flatten().to_numpy(), offsets[:-1] - first, np.diff(offsets)


def topic_mixture(buckets: Column, counts: Column, weights: np.ndarray, prior: np.ndarray) -> Column:
    """The topic mixture (array<double>) of each document under a model of ``weights`` (buckets x topics)."""
    topics = np.asfortranarray(expected_terms(weights))

    @F.arrow_udf("array<double>")
    def mixture(buckets: pa.Array, counts: pa.Array) -> pa.Array:
        terms, starts, sizes = _documents(buckets)
        found = document_weights(terms, counts.flatten().to_numpy(), starts, sizes, topics, prior)
        shares = found / found.sum(1, keepdims=True)
        return pa.ListArray.from_arrays(np.arange(0, shares.size + 1, len(prior), dtype=np.int32), shares.ravel())

    return mixture(buckets, counts)


def _joined(batches: Iterable[pa.RecordBatch], rows: int) -> Iterator[pa.Array]:
    """The first column of the batches, in arrays of at least ``rows`` rows but for the last."""
    held: list[pa.Array] = []
    for batch in batches:
        held.append(batch.column(0))
        if sum(map(len, held)) >= rows:
            yield pa.concat_arrays(held)
            held = []
    if held:
        yield pa.concat_arrays(held)


def fit_topics(docs: DataFrame, k: int, size: int, seed: int, passes: int, offset: float, decay: float = 0.51) -> np.ndarray:
    """Weights (buckets x topics) of an online topic model after ``passes`` over all ``docs(buckets)``.

    A document names a bucket as often as its terms occur; ``size`` is the number of buckets."""
    weights, prior = np.random.default_rng(seed).gamma(100.0, 0.01, (size, k)), np.full(k, 1.0 / k)
    for done in range(1, passes + 1):
        topics = np.asfortranarray(expected_terms(weights))

        def shares(batches):
            added = np.zeros(topics.shape, order="F")
            for documents in _joined(batches, DOCUMENTS_AT_ONCE):
                buckets, starts, sizes = _documents(documents)
                document_weights(buckets, np.ones(len(buckets)), starts, sizes, topics, prior, added)
            used = np.flatnonzero(added.any(1))
            yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(added[used, i]) for i in range(k))],
                                             names=["bucket", *(f"t{i}" for i in range(k))])

        parts = docs.select("buckets").mapInArrow(shares, "bucket long, " + ", ".join(f"t{i} double" for i in range(k)))
        sums = parts.groupBy("bucket").agg(*(F.sum(f"t{i}").alias(f"t{i}") for i in range(k))).toPandas()
        found = np.zeros((size, k))
        found[sums["bucket"].to_numpy(dtype=int)] = sums.drop(columns="bucket").to_numpy(dtype=float) * STEP
        rate = (offset + done) ** -decay
        weights = (1 - rate) * weights + rate * (1.0 / k + found)
    return weights
