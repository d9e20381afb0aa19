"""Topic models that are stored, loaded and applied to documents they have not seen."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from geotide.functions.text import tokenize
from geotide.operators.topics import TopicModel, term_bucket
from geotide.plans import forecast


@pytest.fixture(scope="module")
def model(spark, tmp_path_factory):
    # Made-up documents about two things.
    words = {i: ("fire", "engine", "smoke") if i % 2 else ("music", "dance", "song") for i in range(40)}
    terms = spark.createDataFrame([(i, w, 5 + i % 3) for i, ws in words.items() for w in ws], "doc int, term string, n long")
    path = str(tmp_path_factory.mktemp("topics"))
    fitted = TopicModel.fit(terms, terms.select("doc").distinct(), "doc", 2, 3, path)
    return path, terms, fitted


def test_stored_model_gives_new_documents_their_mixtures(spark, model):
    path, _, fitted = model
    new = [("a", "fire", 4), ("a", "smoke", 2), ("b", "smoke", 2), ("b", "fire", 4), ("c", "song", 9), ("d", "never seen", 3)]
    df = spark.createDataFrame(new, "doc string, term string, n long")
    got = {r.doc: r.topic_distribution for r in TopicModel.load(spark, path).mixtures(df, "doc").collect()}
    assert got == {r.doc: r.topic_distribution for r in fitted.mixtures(df.repartition(3), "doc").collect()}
    assert got["a"] == pytest.approx(got["b"], abs=1e-6) and all(sum(m) == pytest.approx(1) for m in got.values())
    assert max(got["a"]) > 0.8 and got["a"].index(max(got["a"])) != got["c"].index(max(got["c"])) and got["d"] == [0.5, 0.5]


def test_heaviest_terms_and_ties(spark, model):
    _, terms, fitted = model
    weights = {(r.bucket, r.topic): r.weight for r in fitted.bucket_weights().collect()}
    buckets = {r.term: r.b for r in terms.select("term", term_bucket().alias("b")).distinct().collect()}
    for topic in (0, 1):
        assert sum(w for (_, t), w in weights.items() if t == topic) == pytest.approx(1)
    want = [(t, rank, term, weights[buckets[term], t]) for t in (0, 1)
            for rank, term in enumerate(sorted(buckets, key=lambda w: (-weights[buckets[w], t], w.encode()))[:4], 1)]
    assert sorted(map(tuple, fitted.heaviest_terms(terms.repartition(5), 4).collect())) == want


def test_terms_of_one_bucket_rank_by_their_bytes(spark, model, monkeypatch):
    monkeypatch.setattr("geotide.operators.topics.term_bucket", lambda: F.lit(model[2].index.first()["bucket"]))
    terms = spark.createDataFrame([("é",), ("b",), ("B",), ("b",), ("ba",)], "term string")
    assert [r.term for r in model[2].heaviest_terms(terms, 3).filter("topic = 1").orderBy("rank").collect()] == ["B", "b", "ba"]


def test_cell_days_and_their_messages(spark, sf_tiny):
    day = dt.date(2016, 6, 1)
    rows = forecast.cell_day_topics(spark, sf_tiny, day).collect()
    posts = spark.read.parquet(f"{sf_tiny}/posts.parquet")
    blank = posts.filter(F.size(tokenize(F.col("tweet"))) == 0).count()
    assert sum(r.messages for r in rows) == posts.count() and len({(r.grid_square, r.date) for r in rows}) == len(rows)
    assert all(sum(r.topic_distribution) == pytest.approx(1, abs=1e-6) for r in rows if r.topic_distribution)
    assert sum(r.topic_distribution is None for r in rows) <= blank
