import math
import random

import pytest

from compare import rows_of_spark
from geotide.operators.evaluate import (confusion_matrix, interpolated_tpr, mean_roc, ranking_quality, roc_auc, roc_points,
                                        stratified_folds)
from geotide.operators.running import sums_below


def _brute_auc(rows):
    pos = [s for s, y in rows if y == 1]
    neg = [s for s, y in rows if y == 0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_roc_auc_matches_pairwise_count(spark):
    rnd = random.Random(3)
    rows = [(f, float(rnd.randint(0, 20)), int(rnd.random() < 0.3)) for f in range(3) for _ in range(200)]
    df = spark.createDataFrame(rows, "fold int, score double, label int")
    points = roc_points(df)
    got = {r.fold: r.auc for r in roc_auc(points).collect()}
    for f in range(3):
        assert abs(got[f] - _brute_auc([(s, y) for g, s, y in rows if g == f])) < 1e-9
    last = {r.fold: (r.tpr, r.fpr) for r in points.collect() if r.threshold is not None and r.threshold == 0.0}
    assert all(v == (1.0, 1.0) for v in last.values())
    curve = mean_roc(points).orderBy("i").collect()
    assert len(curve) == 100 and curve[0].mean_tpr == 0.0 and curve[-1].mean_tpr == 1.0
    assert 0.0 <= curve[0].mean_auc <= 1.0


def test_single_class_fold_has_no_points(spark):
    df = spark.createDataFrame([(0, 1.0, 1), (0, 2.0, 1)], "fold int, score double, label int")
    assert roc_points(df).count() == 0


def test_stratified_folds_balanced_and_stable(spark):
    rows = [(i % 37, i, int(i % 7 == 0)) for i in range(1000)]
    df = spark.createDataFrame(rows, "precinct int, hour int, label int")
    a = stratified_folds(df, "label", ["precinct", "hour"], 6, 111, buckets=16)
    b = stratified_folds(df.repartition(5), "label", ["precinct", "hour"], 6, 111, buckets=16)
    assert sorted(a.collect()) == sorted(b.collect())
    for label in (0, 1):
        sizes = [r["count"] for r in a.filter(a.label == label).groupBy("fold").count().collect()]
        assert len(sizes) == 6 and max(sizes) - min(sizes) <= 1


def test_confusion_matrix_laws(spark):
    rows = [(f, a, p) for f in range(2) for a in (0, 1) for p in (0, 1) for _ in range(f + a + p + 1)]
    df = spark.createDataFrame(rows, "fold int, label int, prediction int")
    cm = confusion_matrix(df).collect()
    assert len(cm) == 12
    for f in (0, 1):
        for a in (0, 1):
            assert abs(sum(r.share for r in cm if r.fold == f and r.actual == a) - 1.0) < 1e-12


def test_ranking_quality_counts_ties_half(spark):
    rows = [("a", 0.9, 1), ("a", 0.5, 1), ("a", 0.5, 0), ("a", 0.5, 0), ("a", 0.1, 0), ("b", 0.3, 0), ("c", 0.3, 1), ("c", 0.2, 1)]
    got = {r.day: (r.positives, r.negatives, r.auc) for r in ranking_quality(spark.createDataFrame(rows, "day string, score double, label int"), "day").collect()}
    assert got == {"a": (2, 3, (3 + 2) / 6), "b": (0, 1, None), "c": (2, 0, None)}


@pytest.mark.parametrize("ranges", [1, 50])
def test_sums_below_equal_a_plain_loop(spark, ranges):
    rnd = random.Random(5)
    numbers = [None, float("nan"), float("-inf"), *{rnd.choice([rnd.random(), rnd.randint(-5, 5) * 1.0]) for _ in range(300)}]
    rows = [(group, n, rnd.randint(0, 9)) for group in ("a", "b", None) for n in numbers if group != "b" or rnd.random() < 0.1]
    got = {(r.g, str(r.n)): (r.v_below, r.v_total)
           for r in sums_below(spark.createDataFrame(rows, "g string, n double, v int"), "g", "n", ["v"], ranges).collect()}
    def rank(n):
        return (0, 0) if n is None else (2, 0) if math.isnan(n) else (1, n)
    assert got == {(g, str(n)): (sum(v for h, m, v in rows if h == g and rank(m) < rank(n)), sum(v for h, _, v in rows if h == g))
                   for g, n, _ in rows}


def test_curves_do_not_depend_on_ranges_and_blocks(spark):
    rnd = random.Random(7)
    rows = [(f, round(rnd.random(), 2 + f), int(rnd.random() < 0.3)) for f in range(2) for _ in range(400)]
    df = spark.createDataFrame(rows, "fold int, score double, label int")
    whole, cut = roc_points(df, ranges=1), roc_points(df, ranges=50)
    assert rows_of_spark(whole) == rows_of_spark(cut)
    assert rows_of_spark(roc_auc(whole)) == rows_of_spark(roc_auc(cut, block=7))
    assert rows_of_spark(ranking_quality(df, "fold", ranges=1)) == rows_of_spark(ranking_quality(df, "fold", ranges=50))
    values = {(r.fold, r.i): r.tpr for r in interpolated_tpr(cut, 11, block=7).collect()}
    assert len(values) == 22
    for fold in (0, 1):
        curve = sorted((r.point, r.fpr, r.tpr) for r in whole.collect() if r.fold == fold)
        for i in range(1, 10):
            (_, f0, t0), (_, f1, t1) = next(pair for pair in zip(curve, curve[1:]) if pair[0][1] <= i / 10 < pair[1][1])
            assert values[fold, i] == pytest.approx(t0 + (i / 10 - f0) * (t1 - t0) / (f1 - f0))
