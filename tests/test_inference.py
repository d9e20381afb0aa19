"""Topic weights of many documents at once, against the plain update of one document."""

import numpy as np

from geotide.operators import inference
from geotide.operators.inference import document_weights, exp_digamma


def test_exp_digamma():
    # Known values of the digamma function.
    assert np.allclose(np.log(exp_digamma(np.array([0.5, 1.0, 10.0]))), [-1.9635100260, -0.5772156649, 2.2517525891], atol=1e-8)


def test_weights_are_settled_and_do_not_depend_on_other_documents():
    rnd = np.random.default_rng(1)
    topics, prior = rnd.random((50, 3)), np.full(3, 0.2)
    sizes = np.array([0, 4, 1, 4, 9, 0, 2] * 30)
    starts, buckets = np.cumsum(sizes) - sizes, rnd.integers(0, 50, sizes.sum())
    counts = rnd.integers(1, 4, sizes.sum()).astype(float)
    found = document_weights(buckets, counts, starts, sizes, topics, prior)
    for i, (start, size) in enumerate(zip(starts, sizes)):
        b, n = buckets[start:start + size], counts[start:start + size]
        shares = exp_digamma(found[i])
        assert np.abs(prior + shares * ((n / (topics[b] @ shares)) @ topics[b]) - found[i]).mean() < 2e-3 or not size
        alone = document_weights(b, n, np.array([0]), np.array([size]), topics, prior)
        assert np.allclose(alone[0], found[i], atol=1e-9)
    assert np.allclose(found[sizes == 0], 0.2)


def test_documents_of_many_sizes_are_settled_in_few_groups(monkeypatch):
    groups, settle = [], inference._settle
    monkeypatch.setattr(inference, "_settle", lambda terms, *rest: groups.append(terms.shape) or settle(terms, *rest))
    rnd, sizes = np.random.default_rng(2), np.arange(1, 400)
    buckets = rnd.integers(0, 50, sizes.sum())
    found = document_weights(buckets, np.ones(len(buckets)), np.cumsum(sizes) - sizes, sizes, rnd.random((50, 3)), np.full(3, 0.2))
    assert len(groups) < 40 and np.allclose(found.sum(1), sizes + 0.6)
