import numpy as np
import pytest
from pyspark.sql import functions as F

from geotide.plans import hourly
from geotide.plans.hourly import message_topics


def test_topics_do_not_depend_on_how_rows_are_dealt(spark):
    # Made-up messages about two things, some without terms.
    rows = [(f"fire engine street number{i % 7}",) if i % 2 else (f"music dance night number{i % 5}",) for i in range(80)]
    rows += [("",), (None,), ("the of and",)]
    results = []
    for parts in (2, 5):
        df = spark.createDataFrame(rows, "tweet string").repartition(parts)
        scored = message_topics(df, df).select("tweet", "topic_distribution").distinct().collect()
        results.append({r.tweet: r.topic_distribution for r in scored})
    assert results[0].keys() == results[1].keys()
    for tweet, shares in results[0].items():
        assert shares == pytest.approx(results[1][tweet], abs=1e-6)
        assert sum(shares) == pytest.approx(1)
    assert results[0][""] == [0.2] * 5 == results[0][None]


def test_fitting_splits_each_message_once(spark, monkeypatch, capsys):
    def plan_only(docs, k, size, *_, **__):
        docs.explain()
        return np.ones((size, k))
    monkeypatch.setattr(hourly, "fit_topics", plan_only)
    messages = spark.range(20).select(F.concat(F.lit("fire engine "), "id").alias("tweet"))
    message_topics(messages, messages)
    assert capsys.readouterr().out.count("regexp_extract_all") == 1
