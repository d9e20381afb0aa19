"""Classifier evaluation as relational operators: ROC points, trapezoid AUC, mean ROC on a fixed
false-positive grid, confusion matrices, and balanced cross-validation folds.

Scores are first aggregated to one row per (fold, distinct score).  Sums along a fold's scores are taken range
by range (:mod:`geotide.operators.running`), so a fold with very many distinct scores is not one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .running import sums_below

GRID_POINTS = 100
#: Consecutive points of a curve that are compared with their neighbours in one group.
BLOCK_POINTS = 100_000


def roc_points(scored: DataFrame, fold: str = "fold", score: str = "score", label: str = "label",
               ranges: int | None = None) -> DataFrame:
    """Per fold with positives and negatives: point 0 (threshold null, tp = fp = 0) and one point
    per distinct score in descending order with cumulative tp/fp of rows scoring at least it."""
    per_score = (scored.groupBy(fold, score)
                 .agg(F.count_if(F.col(label) == 1).alias("pos"),
                      (F.count(F.lit(1)) - F.count_if(F.col(label) == 1)).alias("neg"), F.lit(1).alias("n")))
    sums = sums_below(per_score, fold, score, ["pos", "neg", "n"], ranges).filter("pos_total > 0 AND neg_total > 0")
    threshold = F.col(score).cast("double")
    reached = F.struct((F.col("n_total") - F.col("n_below")).alias("point"), threshold.alias("threshold"),
                       (F.col("pos_total") - F.col("pos_below")).alias("tp"), (F.col("neg_total") - F.col("neg_below")).alias("fp"))
    origin = F.struct(F.lit(0).cast("bigint").alias("point"), F.lit(None).cast("double").alias("threshold"),
                      F.lit(0).cast("bigint").alias("tp"), F.lit(0).cast("bigint").alias("fp"))
    lowest = F.col("n_below") == 0
    points = sums.select(fold, "pos_total", "neg_total", F.inline(F.when(lowest, F.array(origin, reached)).otherwise(F.array(reached))))
    return points.select(F.col(fold).cast("int").alias("fold"), F.col("point").cast("int").alias("point"), "threshold", "tp", "fp",
                         (F.col("tp") / F.col("pos_total")).alias("tpr"), (F.col("fp") / F.col("neg_total")).alias("fpr"))


def segments(points: DataFrame, block: int = BLOCK_POINTS) -> DataFrame:
    """``points`` with ``tpr0, fpr0`` of the point before (null for the first).

    Neighbours are looked up within blocks of ``block`` points; the last point of a block is also dealt to the
    next one, as the neighbour of its first point."""
    own = F.floor(F.col("point") / block)
    ends_block = F.col("point") % block == block - 1
    dealt = points.withColumn("_block", F.explode(F.when(ends_block, F.array(own, own + 1)).otherwise(F.array(own))))
    before = Window.partitionBy("fold", "_block").orderBy("point")
    return (dealt.withColumns({f"{c}0": F.lag(c).over(before) for c in ("tpr", "fpr")})
            .filter(F.col("_block") == own).drop("_block"))


def roc_auc(points: DataFrame, block: int = BLOCK_POINTS) -> DataFrame:
    """Trapezoid area per fold over consecutive points; positives and negatives from the last point."""
    area = (F.col("fpr") - F.col("fpr0")) * (F.col("tpr") + F.col("tpr0")) / 2.0
    return segments(points, block).groupBy("fold").agg(
        F.max("tp").alias("positives"), F.max("fp").alias("negatives"), F.sum(F.coalesce(area, F.lit(0.0))).alias("auc"))


def ranking_quality(scored: DataFrame, by: str, score: str = "score", label: str = "label",
                    ranges: int | None = None) -> DataFrame:
    """``by, positives, negatives, auc``: chance that a positive row scores above a negative one, equal scores counting half.

    Null without rows of both labels."""
    counts = scored.groupBy(by, score).agg(F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) != 1).alias("neg"))
    won = F.col("pos") * (F.col("neg_below") + F.col("neg") / 2)
    sums = sums_below(counts, by, score, ["neg"], ranges).groupBy(by).agg(
        F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"), F.sum(won).alias("won"))
    pairs = F.col("positives").cast("double") * F.col("negatives")
    return sums.select(by, "positives", "negatives", F.when(pairs > 0, F.col("won") / pairs).alias("auc"))


def interpolated_tpr(points: DataFrame, grid_points: int = GRID_POINTS, block: int = BLOCK_POINTS) -> DataFrame:
    """tpr of each fold's curve at x_i = i / (grid_points - 1), by linear interpolation between the
    last point with fpr <= x and the point after it; tpr at x_0 is set to 0.

    Each pair of neighbouring points gives the grid values between them, so nothing is joined or sorted
    beyond the pairs.  Curves end at (1, 1), which is the value at the last x."""
    last = grid_points - 1
    f0, f1, t0, t1 = (F.col(c) for c in ("fpr0", "fpr", "tpr0", "tpr"))
    near = F.sequence(F.floor(f0 * last).cast("int"), F.ceil(f1 * last).cast("int"))
    pairs = segments(points, block).filter(f1 > f0)
    inner = pairs.select("fold", "fpr0", "fpr", "tpr0", "tpr", F.explode(near).alias("i")).withColumn("x", F.col("i") / F.lit(float(last)))
    inner = inner.filter((F.col("x") >= f0) & (F.col("x") < f1)).select(
        "fold", "i", "x", F.when(F.col("i") == 0, 0.0).otherwise(t0 + (F.col("x") - f0) * (t1 - t0) / (f1 - f0)).alias("tpr"))
    ends = points.filter(F.col("point") == 0).select("fold", F.lit(last).alias("i"), F.lit(1.0).alias("x"), F.lit(1.0).alias("tpr"))
    return inner.unionByName(ends)


def mean_roc(points: DataFrame, grid_points: int = GRID_POINTS) -> DataFrame:
    """Mean tpr over folds on the fixed grid (last value forced to 1) and its trapezoid area."""
    per_fold = interpolated_tpr(points, grid_points)
    mean = per_fold.groupBy("i").agg(F.first("x").alias("fpr"), F.avg("tpr").alias("mean_tpr"))
    mean = mean.withColumn("mean_tpr", F.when(F.col("i") == grid_points - 1, 1.0).otherwise(F.col("mean_tpr")))
    w = Window.orderBy("i")
    seg = mean.select("i", "fpr", "mean_tpr", F.lag("fpr").over(w).alias("f0"), F.lag("mean_tpr").over(w).alias("t0"))
    auc = F.sum(F.when(F.col("f0").isNotNull(),
                       (F.col("fpr") - F.col("f0")) * (F.col("mean_tpr") + F.col("t0")) / 2.0).otherwise(0.0)).over(
        Window.partitionBy(F.lit(1)))
    return seg.select(F.col("i").cast("int"), "fpr", "mean_tpr", auc.alias("mean_auc"))


def confusion_matrix(preds: DataFrame, fold: str = "fold", actual: str = "label", predicted: str = "prediction") -> DataFrame:
    """Per fold and (actual, predicted) in {0,1}^2: n and share of the fold's rows with that actual
    label; plus fold-null rows with n summed and share averaged over folds."""
    folds = preds.select(fold).distinct()
    cells = folds.select(fold, F.explode(F.array(*[F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"))
                                                   for a in (0, 1) for p in (0, 1)])).alias("c")).select(fold, "c.*")
    counts = (preds.select(F.col(fold), F.col(actual).cast("int").alias("actual"),
                           F.col(predicted).cast("int").alias("predicted"))
              .groupBy(fold, "actual", "predicted").agg(F.count(F.lit(1)).alias("n")))
    full = cells.join(counts, [fold, "actual", "predicted"], "left").fillna({"n": 0})
    by_actual = F.sum("n").over(Window.partitionBy(fold, "actual"))
    per_fold = full.select(F.col(fold).cast("int").alias("fold"), "actual", "predicted", F.col("n").cast("bigint"),
                           F.when(by_actual > 0, F.col("n") / by_actual).alias("share"))
    mean = per_fold.groupBy("actual", "predicted").agg(F.sum("n").cast("bigint").alias("n"), F.avg("share").alias("share"))
    return per_fold.unionByName(mean.select(F.lit(None).cast("int").alias("fold"), "actual", "predicted", "n", "share"))


def stratified_folds(df: DataFrame, label: str, key_cols: list[str], n_folds: int = 6, seed: int = 111,
                     buckets: int = 1024) -> DataFrame:
    """Add ``fold`` in 0 .. n_folds-1 so that per label the fold sizes differ by at most one.

    Rows are ranked within their label by a seeded hash of their key (independent of row order and
    partitioning) and dealt round-robin.  The rank is computed in two levels so no single task
    sorts a whole label: rows go to ``buckets`` hash buckets, bucket sizes are summed into offsets
    over a tiny table, and only each bucket is sorted.
    """
    h = F.xxhash64(*[F.col(c) for c in key_cols], F.lit(seed))
    keyed = df.withColumn("_h", h).withColumn("_b", F.pmod(F.col("_h"), F.lit(buckets)))
    sizes = keyed.groupBy(label, "_b").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(label, "_b", (F.sum("_size").over(
        Window.partitionBy(label).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"))
    offsets = offsets.fillna({"_off": 0})
    ranked = keyed.join(F.broadcast(offsets), [label, "_b"], "inner")
    within = F.row_number().over(Window.partitionBy(label, "_b").orderBy("_h", *key_cols)) - 1
    return (ranked.withColumn("fold", ((F.col("_off") + within) % n_folds).cast("int"))
            .drop("_h", "_b", "_off"))
