"""The best rows of some anchors, searched in one task."""

import random

import numpy as np
import pyarrow as pa
import pytest

from geotide.llm import hard_negatives


def _coded(ids, labels, vectors):
    columns = [pa.array(ids, pa.int64()), pa.array(labels, pa.int64()), pa.array([len(v) for v in vectors], pa.int32()), pa.array(vectors, pa.list_(pa.int64()))]
    coded, = hard_negatives._code([pa.RecordBatch.from_arrays(columns, ["vec_id", "label", "size", "vector"])])
    return coded


@pytest.mark.parametrize("scale", [1, 1 << 26])  # the greater scores don't fit the digits of a float
def test_exact_scores_from_rows_that_can_count_only(monkeypatch, scale):
    draw, compared, intervals = random.Random(scale), [], hard_negatives._Search._candidates
    monkeypatch.setattr(hard_negatives._Search, "_candidates", lambda self, part, codes, *rest: (compared.append(len(codes)), intervals(self, part, codes, *rest))[1])
    vectors = [[draw.randint(-20, 20) * scale + draw.randint(0, 1) for _ in range(3)] for _ in range(380)]
    vectors += [*vectors[:16], *[[0, 0, 0]] * 4]  # ties, and vectors without a direction
    labels = [i % 4 for i in range(400)]
    asked = [*range(1, 60, 4), 381, 397]
    ranges = [[{"tag": 7, "low": hard_negatives._ANY[0], "high": hard_negatives._ANY[1]}, {"tag": 8, "low": -50 * scale * scale, "high": 90 * scale * scale}]] * len(asked)
    anchors = _coded(asked, [labels[i] for i in asked], [vectors[i] for i in asked])
    kinds = pa.list_(pa.struct([("tag", pa.int64()), ("low", pa.int64()), ("high", pa.int64())]))
    anchors = pa.RecordBatch.from_arrays([*anchors.columns, pa.array(ranges, kinds)], [*anchors.schema.names, "ranges"])
    rows = _coded(range(400), labels, vectors)
    search = hard_negatives._Search([0, 0, 3], anchors, True, 5)
    for start in range(0, 400, 150):
        search.see(rows.slice(start, 150))

    want = []
    for a in asked:
        scores = sorted((-sum(x * y for x, y in zip(vectors[a], vectors[i])), i) for i in range(400) if i != a and labels[i] == labels[a])
        want += [(a, 7, i, -s) for s, i in scores[:5]]
        want += [(a, 8, i, -s) for s, i in [(s, i) for s, i in scores if -50 * scale * scale <= -s <= 90 * scale * scale][:5]]
    found = list(search.rows())
    assert [tuple(r.values()) for batch in found for r in batch.to_pylist()] == want
    assert len(found) == 1 and sum(compared) == np.sum(np.array(labels) == 1)
