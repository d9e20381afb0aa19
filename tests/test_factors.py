import numpy as np
import pytest

from geotide.operators.factors import nonnegative_factorization


def test_product_comes_close_to_the_matrix_zeros_included(spark, tmp_path):
    draw = np.random.default_rng(3)
    left, right = (np.maximum(draw.normal(0, 1, size), 0) for size in ((40, 3), (3, 30)))
    want = left @ right
    rows = [(i, f"hour{i % 2}", f"t{j}", float(want[i, j])) for i, j in np.argwhere(want).tolist()]
    assert 0.1 < 1 - len(rows) / want.size  # many entries are absent
    results = []
    for parts in (1, 7):
        df = spark.createDataFrame(rows, "place int, hour string, term string, weight double").repartition(parts)
        w, h = nonnegative_factorization(df, ["place", "hour"], ["term"], "weight", str(tmp_path / str(parts)), rank=3, iterations=12)
        a, b = ({r[0]: list(r)[-3:] for r in t.collect()} for t in (w, h))
        assert min(map(min, [*a.values(), *b.values()])) >= 0
        results.append(np.array([[np.dot(a.get(i, [0] * 3), b.get(f"t{j}", [0] * 3)) for j in range(30)] for i in range(40)]))
    assert np.linalg.norm(results[0] - want) < 0.05 * np.linalg.norm(want)
    assert results[0][want == 0].max() < 0.2
    assert results[0] == pytest.approx(results[1], abs=1e-6)


def test_no_rows(spark, tmp_path):
    none = spark.createDataFrame([], "place int, term string, weight double")
    w, h = nonnegative_factorization(none, ["place"], ["term"], "weight", str(tmp_path), rank=2, iterations=1)
    assert w.count() == h.count() == 0 and w.columns == ["place", "f0", "f1"]
