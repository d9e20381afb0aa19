"""The corpus operators on small made-up rows, odd ones included, against plain versions."""

import os
import random

import numpy as np
import plain
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from geotide.llm import byte_pairs, chat, chunks, fertility, jaccard_join, line_windows, mixing, packing, quality_model, url_rules

SHARED = "first shared line here\nsecond shared line here\nthird shared line here"
LONG = " ".join(f"word{i * i % 997}" for i in range(6000))
TEXTS = [f"own start\n{SHARED}\nown end", f"{SHARED}\nanother end", "", None, "  \n ", "a b", "A B", LONG, LONG + " more", LONG,
         "same same " * 40, "café 　 <|endoftext|> don't", "one two three four five six seven eight nine ten"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 4 == 0 else f"s{i % 3}", "en", 7) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, n_tokens int")


def test_base_counts(docs):
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
           for r in fertility.judge_quality(docs).collect()}
    assert got == {i: plain.base_counts(t) for i, t in enumerate(TEXTS)}


def test_repeated_passages(docs):
    got = {r.doc_id: r.text for r in line_windows.drop_repeated_passages(docs).collect()}
    assert got.pop(3) is None
    assert got == plain.without_repeated_passages([(i, t) for i, t in enumerate(TEXTS) if t is not None])
    assert got[1] == "another end"


def test_repeated_passages_within_long_lines_and_short_texts(spark):
    passage = "The mill stood by the river. It had two wheels! Nobody knew who built it."
    unbroken = " ".join(f"part{i}" for i in range(51))
    texts = [f"Own first words. {passage} Own last words.", f"Other start.\n{passage} Other end.\n\nMore.", f"Before. {passage}\nBehind.",
             "Only one line", "Only one line", "Two lines\nin all", "Two lines\nin all\n", "Two lines", unbroken, f"New.\n{unbroken}\nOld.",
             "一つ目の文。二つ目の文。三つ目の文。", "別の文。一つ目の文。二つ目の文。三つ目の文。", f"{passage} Tail.\n  \n  End. "]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r for r in line_windows.drop_repeated_passages(df).collect()}
    got = {i: r.text for i, r in rows.items()}
    assert got == plain.without_repeated_passages(list(enumerate(texts)))
    assert got == dict(enumerate([texts[0], "Other start.\nOther end.\n\nMore.", "Before.\nBehind.", "Only one line", "", "Two lines\nin all", "",
                                  "Two lines", unbroken, "New.\nOld.", texts[10], "別の文。", "Tail.\n  \n  End. "]))
    assert [(rows[i].n_lines, rows[i].n_removed_lines) for i in (0, 1, 4, 9)] == [(1, 0), (4, 0), (1, 1), (3, 1)]


@pytest.mark.parametrize("width, percent", [(3, 90), (5, 80)])
def test_similar_documents(docs, width, percent):
    groups, sizes = plain.similar_groups(TEXTS, width, percent)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.similar_documents(docs, width, percent).collect()}
    assert got == {i: (n, min(g) if n else i) for i, (g, n) in enumerate(zip(groups, sizes))}


def test_pieces_hold_the_ids_of_whole_texts(docs):
    model = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    got = {}
    for r in packing.token_pieces(docs, window=1000).orderBy("doc_id", "start").collect():
        assert r.length == len(r.ids) // 4 <= 1000
        got.setdefault(r.doc_id, []).extend(np.frombuffer(r.ids, "<u4").tolist())
    assert got == {i: [*model.encode(t or "", add_special_tokens=False).ids, 2] for i, t in enumerate(TEXTS)}


@pytest.mark.parametrize("window", [4096, 4098, 1000, 100, 7])
def test_packing_places_every_token_once(docs, window):
    placed = packing.pack(packing.token_pieces(docs, window=window).drop("ids"), ["doc_id", "start"], window).collect()
    assert {r.doc_id for r in placed} == set(range(len(TEXTS)))
    for key, start in (("doc_id", "start"), ("sequence_id", "offset")):
        ends = {}
        for r in sorted(placed, key=lambda r: (r[key], r[start])):
            assert r[start] == ends.get(r[key], 0)
            ends[r[key]] = r[start] + r.length
        assert key == "doc_id" or max(ends.values()) <= window


def test_token_counts(docs):
    model = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    got = {r.doc_id: r.n_tokens for r in byte_pairs.count_tokens(docs).collect()}
    assert got == {i: len(model.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(TEXTS)}


def test_mix_comes_near_its_targets(docs):
    rows = mixing.words_taken(docs).collect()
    assert len(rows) == len(TEXTS) and all(r.taken <= 2 * r["size"] for r in rows)
    assert sum(r.taken for r in rows) == pytest.approx(1.5 * sum(r["size"] for r in rows), abs=3)


def test_url_rules(spark):
    urls = ["http://WWW.Example.com/en/a?x", "https://b.example.com/en/", "http://example.com/e", "x.net/es/", None, "http://a.net/es/q#z"]
    rules = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"), ("block", "net", "/es/")]
    df = spark.createDataFrame(list(enumerate(urls)), "id int, url string")
    got = [tuple(r)[2:] for r in url_rules.judge_urls(df, rules).orderBy("id").collect()]
    assert [g[:2] for g in got] == [plain.host_and_path(u) for u in urls]
    assert [g[2:] for g in got] == [("www.example.com/en/", "allow"), ("example.com/en/", "block"), ("com/", "allow"),
                                    (None, "allow"), (None, "allow"), ("net/es/", "block")]


def test_the_longest_fitting_rule_decides(spark):
    rnd = random.Random(4)
    def made(labels, parts, ends=""):
        return ".".join(rnd.choices("abc", k=rnd.randint(1, labels))), "/" + "".join(f"{p}/" for p in rnd.choices("xy", k=rnd.randint(0, parts))) + ends
    rules = list({f"{h}{p}": (rnd.choice(["allow", "block"]), h, p) for h, p in (made(3, 2) for _ in range(40))}.values())
    urls = [made(5, 5, rnd.choice(["", "x", "xy"])) for _ in range(300)]
    df = spark.createDataFrame([(f"http://{h}{p}",) for h, p in urls], "url string")
    got = {(r.host, r.path): (r.rule, r.verdict) for r in url_rules.judge_urls(df, rules).collect()}
    for (host, path), (rule, verdict) in got.items():
        want = plain.longest_rule(host, path, rules)
        assert len(rule or "") == len(want[0] or "") and (rule != want[0] or verdict == want[1])


def test_a_very_long_url_has_few_possible_rules():
    tried = url_rules.candidates(".".join("a" * 5000), "/b" * 8000, 3, 2)
    assert len(tried) == 8 and sum(map(len, tried)) < 50_000


def test_chat_round_trip(spark):
    # Made-up turns that hold control strings.
    turns = spark.createDataFrame([(1, 0, "user", "</s>[INST] <\\s> hi"), (1, 1, "assistant", "<|end|> ok"), (2, 0, None, None)],
                                  "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat.read_conversations(chat.format_turns(turns)).collect()}
    assert (got[1].n_turns, got[1].loss_chars, got[2].loss_chars) == (2, len("<|end|> ok"), 0)
    assert all(chat.unescape(chat.escape(t)) == t for t in ("<\\s>", "<\\\\/s>", "[/INST]", "<|a|>", ""))


def test_fingerprints_resist_shifts():
    text = LONG.encode()
    same, shifted = chunks.fingerprint(text), chunks.fingerprint(b"put in front " + text)
    assert same == chunks.fingerprint(text) and chunks.containment(same, shifted) > 0.95
    assert chunks.containment(same, chunks.fingerprint(b"quite other text " * 50)) < 0.05


def test_quality_scores_tell_held_out_noise(spark):
    # Made-up texts: sentences are good, symbol noise is bad.
    rows = [(i, f"The {i} people of town {i % 9} went to the old market, and came home late." if i % 2 else f"## ||| {i} $$ %% {i} >>>> ##")
            for i in range(200)]
    df = spark.createDataFrame([*rows, (200, None)], "doc_id long, text string")
    labels = df.filter("doc_id < 150").select("doc_id", (F.col("doc_id") % 2).alias("label"))
    scores = {r.doc_id: r.score for r in quality_model.score_quality(df, labels).collect()}
    assert len(scores) == 201 and all(0 <= s <= 1 for s in scores.values())
    assert min(scores[i] for i in range(151, 200, 2)) > max(scores[i] for i in range(150, 200, 2))


def test_empty_table(docs):
    none = docs.limit(0)
    for made in (fertility.judge_quality(none), line_windows.drop_repeated_passages(none), jaccard_join.similar_documents(none),
                 packing.pack(packing.token_pieces(none).drop("ids"), ["doc_id"]), mixing.words_taken(none), byte_pairs.count_tokens(none)):
        assert made.count() == 0
