"""Benchmark passages, hard negatives and filling in the middle against plain versions, on small made-up rows."""

import random

import plain
import pytest
from pyspark.sql import functions as F

from geotide.llm import decontamination, fill_middle, hard_negatives

WORDS = [f"w{i}" for i in range(60)]
ITEM = " ".join(WORDS[:14])
ITEMS = [(1, ITEM), (2, " ".join(WORDS[20:35])), (3, "two words"), (4, ""), (5, None), (6, " ".join(WORDS[5:18])), (10, "Née, in 1999!"),
         (7, "a a a a a a a a a a a a"), (2, "second text of item two has more than ten words in it"), (None, " ".join(WORDS[40:52]))]


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(5)
    made = [None, "", " -- ", ITEM, ITEM.upper().replace(" ", ", "), f"before {ITEM} behind {ITEM}", " ".join(WORDS[:9]), " ".join(WORDS[4:15]),
            " ".join(WORDS), "it says two words, née in 1999; two-words", "a " * 30, " ".join(WORDS[40:50]), ITEM,
            " ".join(draw.choice(WORDS[:20]) for _ in range(30000)) + " " + ITEM]
    return made + [" ".join(draw.choice((*WORDS, ITEM, "😀é")) for _ in range(draw.randrange(40))) for _ in range(60)]


def test_benchmark_passages(spark, texts):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(0, None, "x"), (None, ITEM, "x")], "doc_id long, text string, item_id string")
    found = decontamination.find_benchmark_passages(docs, spark.createDataFrame(ITEMS, "item_id long, text string")).collect()
    want = [(i, *plain.benchmark_passages(t, ITEMS)) for i, t in enumerate(texts)] + [(0, 0, 0, []), (None, *plain.benchmark_passages(ITEM, ITEMS))]
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, want))


def test_benchmark_passages_without_rows(spark):
    docs, items = spark.createDataFrame([(1, ITEM)], "doc_id long, text string"), spark.createDataFrame(ITEMS, "item_id long, text string")
    assert decontamination.find_benchmark_passages(docs.limit(0), items).count() == 0
    assert [tuple(r) for r in decontamination.find_benchmark_passages(docs, items.limit(0)).collect()] == [(1, 14, 0, [])]


@pytest.mark.parametrize("size, spread", [(64, 0.3), (3, 0.01), (70, 5.0)])
def test_hard_negatives(spark, monkeypatch, size, spread):
    monkeypatch.setattr(hard_negatives, "ANCHORS", 8)
    draw = random.Random(size)
    centres = [[draw.gauss(0, 1) for _ in range(size)] for _ in range(4)]
    rows = [(i, [c + draw.gauss(0, spread) for c in centres[i % 4]], i % 4 if i % 5 else (i + 1) % 4) for i in range(400)]
    rows += [(400 + i, rows[i][1], rows[i + 1][2]) for i in range(20)]  # ties
    rows += [(500, None, 1), (501, [], 1), (502, [float("nan")] * size, 1), (503, [None] * size, 1), (504, rows[0][1], None),
             (505, [float("inf")] * size, 2), (506, [0.5] * (size + 1), 1), (507, [0.0] * size, 1)]
    anchors = [*range(0, 508, 25), 400, 506, 507, 9999]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    twice = df.union(df.filter("vec_id < 50")).withColumn("size", F.lit("x"))
    found = hard_negatives.mine_hard_negatives(twice, spark.createDataFrame([(a,) for a in anchors], "vec_id long"))
    assert sorted(map(tuple, found.collect())) == sorted(plain.hard_negatives(rows, anchors))
    assert hard_negatives.mine_hard_negatives(df.limit(0), df.select("vec_id")).count() == 0


def test_fill_in_middle(spark, texts):
    texts = [*texts, "holds <M> already", "é", "<", "P><S", "\U0001F600" * 5000]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, n_tokens string")
    made = fill_middle.fill_in_middle(docs).withColumn("back", fill_middle.restored_text("text", "form")).collect()
    got = {r.doc_id: (r.text, r.n, r.form, r.prefix_chars, r.middle_chars) for r in made}
    assert got == {i: plain.fill_in_middle(i, t) for i, t in enumerate(texts)}
    assert {r.form for r in made} == {"plain", "psm", "spm"}
    assert {r.doc_id: r.back for r in made} == {i: t or "" for i, t in enumerate(texts)}
    assert fill_middle.fill_in_middle(docs.limit(0)).count() == 0
