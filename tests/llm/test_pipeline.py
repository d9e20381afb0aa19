"""The corpus pipeline as a whole, on small made-up documents with odd rows."""

import random
import time

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

from geotide.llm import line_windows

PASSAGE = "The old mill stood by the river for many years. Its two wheels turned day and night. Nobody in the town knew who had built it."
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


WORDS = """river stone window garden letter summer bread engine winter paper silver mountain bottle doctor music forest captain yellow
dinner village market butter morning pocket ladder circle hammer island feather blanket lantern harbour kitchen orchard violin thunder
copper needle basket tunnel pepper rabbit saddle anchor candle meadow barrel cousin shadow pillow ribbon turkey walnut monkey spider
tailor wagon zebra honey piano tower cabin ocean eagle daisy glove camel maple prize storm train uncle whale youth armour beach clock""".split()


def story(i):
    words = random.Random(i).sample(WORDS, 60)
    return " ".join(f"{' '.join(words[k:k + 10]).capitalize()}." for k in range(0, 60, 10))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    texts = [story(i) for i in range(12)]
    rows = [(i, t, "en", ("a", "b", None)[i % 3], len(t)) for i, t in enumerate(texts)]
    rows += [(20, f"{texts[0]} {PASSAGE}", "en", "a", 1), (21, f"{PASSAGE} {story(50)}", "en", "b", 1), (22, texts[3], "en", "b", 1), (23, None, None, None, None),
             (24, "", "en", "a", 0), (25, "## || $$ " * 60, "en", "a", 1), rows[5], (None, story(70), "en", "a", 1)]
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    return path


def test_stages_keep_clean_documents_once(spark, folder):
    docs, left = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, folder)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        left[name] = {r.doc_id: r.text for r in docs.collect()}
    assert set(left["quality rules"]) == {*range(12), 20, 21, 22, None}
    assert left["repeated passages"][20] == PASSAGE
    assert left["repeated passages"][21] == story(50) and 22 not in left["repeated passages"]
    assert set(range(12)) <= set(left["near duplicates"]) and docs.filter("doc_id = 5").count() == 1


def test_run_packs_all_sources(spark, folder):
    pieces = corpus_pipeline.run(spark, folder).collect()
    assert pieces and all(r.offset + r.length <= 4096 for r in pieces)
    assert len({r.doc_id for r in pieces}) > 8


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_long_texts_take_time_in_proportion(spark):
    def seconds(sentences):
        text = " ".join(f"Sentence number {i} of this long text ends here." for i in range(sentences))
        docs = spark.createDataFrame([(1, text), (2, f"{text} And more.")], "doc_id long, text string")
        start = time.perf_counter()
        assert line_windows.drop_repeated_passages(docs).filter(F.btrim("text") != "").count() == 2
        return time.perf_counter() - start
    seconds(10)
    assert seconds(16000) < 8 * seconds(2000) + 5
