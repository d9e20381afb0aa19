from pyspark.sql import functions as F

from geotide.functions.text import normalize_text_value, split_edge_punct, tokenize, tokenize_raw
from geotide.operators.sentiment import text_sentiment


def _tokens(spark, texts, **kw):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    return [r.k for r in df.select(tokenize(F.col("t"), **kw).alias("k")).collect()]


def test_each_class_of_token(spark):
    # Made-up messages, one for each class.
    cases = {
        "Delay on #BlueLine at 9th Ave: http://example.org/a?b=1.": [
            "Delay", "on", "#BlueLine", "at", "9th", "Ave", ":", "http://example.org/a?b=1", "."],
        "see shop.example.com/x, or write to ann.b@example.org": [
            "see", "shop.example.com/x", ",", "or", "write", "to", "ann.b@example.org"],
        "see you later.we left": ["see", "you", "later", ".", "we", "left"],
        "@kim_1 paid $3.50 (or 1,200) by 5:30pm, 20% off": [
            "@kim_1", "paid", "$3.50", "(", "or", "1,200", ")", "by", "5:30", "pm", ",", "20%", "off"],
        "the U.S. won't wait... :-) <3 -> o_O &amp; so on!!": [
            "the", "U.S.", "won't", "wait", "...", ":-)", "<3", "->", "o_O", "&amp;", "so", "on", "!!"],
        "tab\there\u3000wide  space": ["tab", "here", "wide", "space"],
        "caf\u00e9 \U0001f44d\U0001f3fd ok": ["caf\u00e9", "\U0001f44d\U0001f3fd", "ok"],
        "": [],
    }
    assert dict(zip(cases, _tokens(spark, list(cases)))) == cases
    assert _tokens(spark, [None]) == [[]]


def test_long_texts_and_html(spark):
    text = "a-b " * 20_000 + "x" * 50_000 + "." * 50_000
    assert len(_tokens(spark, [text])[0]) == 20_002
    df = spark.createDataFrame([("fish &amp;amp; chips &lt;3",)], "t string")
    assert df.select(tokenize_raw(F.col("t"))).first()[0] == ["fish", "&", "chips", "<3"]


def test_edge_punctuation(spark):
    df = spark.createDataFrame([('"Hello, (big) world!"',)], "t string")
    assert df.select(split_edge_punct(F.col("t"))).first()[0] == '" Hello , ( big ) world !"'


def test_contractions_optional(spark):
    assert _tokens(spark, ["I don't know"], split_contractions=True)[0] == ["I", "do", "n't", "know"]
    assert _tokens(spark, ["I don't know"])[0] == ["I", "don't", "know"]


def test_normalize_text():
    assert normalize_text_value("&amp;lt;3") == "<3"
    assert normalize_text_value("a\t\n b") == "a b"
    assert normalize_text_value("   ") == ""
    assert normalize_text_value("&eacute;&#233;&#x41;&bogus;") == "ééA&bogus;"
    assert normalize_text_value("Caf&eacute;　Ok") == "Café Ok"


def test_sentiment_words_and_means(spark):
    lexicon = spark.createDataFrame([("good", 0.5), ("bad", -1.0), ("amp", 0.1)], "term string, polarity double")
    texts = spark.createDataFrame([("Good good BAD",), ("nothing here",), ("",), ("fish &amp; chips",),
                                   ("don't",)], "tweet string")
    got = {r.tweet: (r.matches, r.polarity) for r in text_sentiment(texts, "tweet", lexicon).collect()}
    assert got["Good good BAD"] == (3, 0.0)
    assert got["nothing here"] == (0, None)
    assert got[""] == (0, None)
    assert got["fish &amp; chips"] == (1, 0.1)


def test_group_term_stats_match_brute_force(spark):
    from collections import Counter

    from geotide.plans.text import group_term_stats, terms, top_terms
    # Made-up messages: a hot group, repeated words, null and empty text, stop words only.
    rows = ([(1, "a", "fire fire on main street"), (1, "a", "street closed"), (1, "a", None), (1, "a", ""),
             (1, "b", "the and of"), (2, "a", "Fire at MAIN street main"), (2, "a", "fire fire on main street")]
            + [(3, "h", f"word{i % 5} hot hot") for i in range(60)])
    docs = spark.createDataFrame(rows, "g int, k string, text string")
    got = {(r.g, r.k, r.term): (r.tf, r.df, r.docs)
           for r in group_term_stats(docs, ["g", "k"], "text").collect()}
    split = [(r.g, r.k, list(r.t or [])) for r in docs.select("g", "k", terms(F.col("text")).alias("t")).collect()]
    want = {}
    n_docs = Counter((g, k) for g, k, _ in split)
    tf, df = Counter(), Counter()
    for g, k, t in split:
        tf.update((g, k, w) for w in t)
        df.update((g, k, w) for w in set(t))
    for key in tf:
        want[key] = (tf[key], df[key], n_docs[key[:2]])
    assert got == want
    assert ("fire" in {w for _, _, w in want}) and not any(w == "the" for _, _, w in want)
    top = top_terms(group_term_stats(docs, ["g", "k"], "text"), ["g", "k"], None, 2).collect()
    for r in top:
        ranked = sorted(((-v[0], key[2]) for key, v in want.items() if key[:2] == (r.g, r.k)))
        assert (-r.tf, r.term) == ranked[r["rank"] - 1]


def test_letter_runs_and_long_numbers_stay_whole(spark):
    number = ",".join(["123"] * 14)
    cases = {"T.Thomas": ["T", ".", "Thomas"], "o.on o.o": ["o", ".", "on", "o.o"], "a@b.comé": ["a", "@b", ".", "comé"], "a@b.com": ["a@b.com"],
             f"{number}, then 1,000.50": [number, ",", "then", "1,000.50"]}
    df = spark.createDataFrame([(t,) for t in cases], "tweet string")
    assert {r.tweet: r.tokens for r in df.select("tweet", tokenize(F.col("tweet")).alias("tokens")).collect()} == cases


def test_terms_are_whole_words_of_two_or_more_characters(spark):
    from geotide.plans.text import terms
    # Made-up messages: other scripts, combining marks, digits of other scripts, joiners, single characters.
    texts = ["Zug-Ausfall a1 x _y_ 7 42nd", "e\u0301t\u00e9 \u0130stanbul na\u00efve", "\u0645\u062a\u0631\u0648 \u0661\u0662 \u5730\u9244 \u99c5",
             "a\u200db c\u200c \u24d0\u24d1 \U0001f687 ok\U0001f687go", "\u0301a b\u0301 owl's"]
    plain = F.regexp_extract_all(F.lower("t"), F.lit(r"(?U)(\b\w\w+\b)"), 1)
    found = spark.createDataFrame([(t,) for t in texts], "t string").select(terms(F.col("t")).alias("found"), plain.alias("plain")).collect()
    assert [r.found for r in found] == [r.plain for r in found]
    assert found[0].found == ["zug", "ausfall", "a1", "_y_", "42nd"]
