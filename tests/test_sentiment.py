import pytest

from geotide.operators.sentiment import text_sentiment


@pytest.mark.parametrize("max_inline", [1000, 0])
def test_both_plans_give_the_mean_of_all_word_occurrences(spark, max_inline):
    words = [("good", 1.0), ("bad", -0.5), ("né", 0.25), ("unrated", None)] + [(f"filler{'x' * i}", 0.1) for i in range(300)]
    texts = {"GOOD, good bad!": (3, 0.5), "Né goodness": (1, 0.25), "unrated good": (1, 1.0), "": (0, None), "fillerxx": (1, 0.1), None: (0, None)}
    df = spark.createDataFrame([(t,) for t in [*texts, "Né goodness"]], "text string")
    got = text_sentiment(df, "text", spark.createDataFrame(words, "term string, polarity double"), max_inline).collect()
    assert len(got) == 7
    assert {r.text: (r.matches, r.polarity) for r in got} == texts


def test_an_empty_word_list_matches_nothing(spark):
    got = text_sentiment(spark.createDataFrame([("good",)], "text string"), "text", spark.createDataFrame([], "term string, polarity double"))
    assert got.collect() == [("good", 0, None)]
