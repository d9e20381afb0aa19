"""Lexicon sentiment: polarity of a text = mean polarity of its words found in a word list.

Words are maximal runs of Unicode letters, lower-cased; every occurrence counts.  A text with no
lexicon word has null polarity.

Two plans give the same numbers.  A word list of bounded size (checked by counting) becomes a hash table in
the query plan, and polarity is a per-row expression: no join and no shuffle however large the message table
is, at about the same cost for short and long lists.  A longer list is joined instead: distinct texts are
split into words, joined to the list and averaged per text.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Largest word list embedded in the plan.
MAX_INLINE_TERMS = 200_000


def words(text: Column) -> Column:
    """Lower-cased maximal runs of Unicode letters."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"(\p{L}+)"), 1)


def _slot(word: Column, slots: int) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(slots)).cast("int")


def lexicon_slots(lexicon: DataFrame, terms: int) -> tuple[Column, int]:
    """A constant ``array<map<term, polarity>>`` and its length: each term is in the map at its hash.

    Maps are searched from end to end, so there are as many of them as terms."""
    slots = max(terms, 1)
    maps: list[dict[str, float]] = [{} for _ in range(slots)]
    for row in lexicon.select(_slot(F.col("term"), slots).alias("slot"), "term", "polarity").collect():
        maps[row.slot][row.term] = float(row.polarity)
    return F.from_json(F.lit(json.dumps(maps)), "array<map<string,double>>"), slots


def text_sentiment(texts: DataFrame, text_col: str, lexicon: DataFrame, max_inline: int = MAX_INLINE_TERMS) -> DataFrame:
    """Add ``matches`` and ``polarity`` to each row of ``texts``.  Terms without a polarity match nothing."""
    lexicon = lexicon.select("term", "polarity").dropna()
    terms = lexicon.count()
    if terms > max_inline:
        scores = distinct_text_sentiment(texts.select(text_col).distinct(), text_col, lexicon).withColumnRenamed(text_col, "_text")
        return texts.join(scores, F.col(text_col).eqNullSafe(F.col("_text")), "left").drop("_text")
    table, slots = lexicon_slots(lexicon, terms)
    hits = F.filter(F.transform(words(F.col(text_col)), lambda w: F.get(table, _slot(w, slots))[w]), lambda p: p.isNotNull())
    sums = F.aggregate(hits, F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(0.0).alias("total")),
                       lambda acc, p: F.struct((acc["n"] + 1).alias("n"), (acc["total"] + p).alias("total")))
    return (texts.withColumn("_sums", sums).withColumn("matches", F.coalesce("_sums.n", F.lit(0)).cast("bigint"))
            .withColumn("polarity", F.when(F.col("_sums.n") > 0, F.col("_sums.total") / F.col("_sums.n"))).drop("_sums"))


def distinct_text_sentiment(distinct_texts: DataFrame, text_col: str, lexicon: DataFrame) -> DataFrame:
    """Join plan: ``text_col, matches, polarity`` for a table of distinct texts."""
    exploded = distinct_texts.select(text_col, F.explode_outer(words(F.col(text_col))).alias("_w"))
    joined = exploded.join(lexicon.select(F.col("term").alias("_w"), "polarity"), "_w", "left")
    return joined.groupBy(text_col).agg(F.count("polarity").alias("matches"), F.avg("polarity").alias("polarity"))
