"""Removal of passages that stand elsewhere too, with DataFrame functions only.

Texts are read as units: sentences, each within its line, and at most sixteen words of one.  Every three
consecutive units form a window, and windows overlap, so a longer passage is found whole, also within a
single long line, and a short common line alone is left in peace.  A text of one or two units is a window
by itself, which only equal texts share.  The first occurrence of a window stays; the units covered by
later ones go.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geotide.llm.storage import discard, stored

WINDOW = 3
LONGEST_UNIT = 16
_BLANKS = " \t\n\x0b\f\r"
#: Between two units of a text: before blanks that hold a line break or follow the end of a sentence.
_UNIT_END = r"""(?=\s)(?:(?<=\S)(?=[^\S\n]*+\n\s*+\S)|(?<=[.!?…。！？]|[.!?…]["'”’»)\]])(?=\s++\S))"""
#: Full-width marks end a unit without blanks as well.  Only texts that hold one pay for this search.
_WIDE_MARKS = "。！？"
_WIDE_UNIT_END = rf"{_UNIT_END}|(?<=[{_WIDE_MARKS}])(?=[^\s{_WIDE_MARKS}])"
_PART = rf"\s*+\S++(?:\s++\S++){{0,{LONGEST_UNIT - 1}}}+(?:\s++\z)?"


def _units(text: str) -> Column:
    """The units of ``text``, each with the blanks before it, the last one also with those behind it."""
    wide = reduce(or_, (F.contains(text, F.lit(mark)) for mark in _WIDE_MARKS))
    sentences = F.when(wide, F.split(text, _WIDE_UNIT_END, -1)).otherwise(F.split(text, _UNIT_END, -1))
    parts = F.transform(sentences, lambda s: F.when(F.length(s) > 2 * LONGEST_UNIT, F.regexp_extract_all(s, F.lit(_PART), F.lit(0)))
                        .otherwise(F.array(s)))
    return F.when(F.btrim(text, F.lit(_BLANKS)) == "", F.array().cast("array<string>")).otherwise(F.flatten(parts))


def repeated_units(docs: DataFrame) -> DataFrame:
    """(doc_id, text_hash, start, stop): units of later occurrences of windows in ``docs(doc_id, text, text_hash)``."""
    units = stored(docs.select("doc_id", "text_hash", F.transform(_units("text"), lambda u: F.xxhash64(F.btrim(u, F.lit(_BLANKS)))).alias("a")),
                   "units")
    following = [F.slice("a", i + 1, F.greatest(F.size("a"), F.lit(0))).alias(name) for i, name in ((1, "b"), (2, "c"))]
    triples = units.select("doc_id", "text_hash", "a", *following).select(
        "doc_id", "text_hash", F.posexplode(F.arrays_zip("a", "b", "c")).alias("start", "of"))
    end = F.lit(0).cast("long")
    middle = F.coalesce("of.b", end)
    windows = triples.filter("of.c is not null or start = 0").select(
        "doc_id", "text_hash", "start", F.xxhash64("of.a", middle, F.coalesce("of.c", end)).alias("window"), middle.alias("middle"))
    place = F.struct("doc_id", "text_hash", "start")
    firsts = stored(windows.groupBy("window", "middle").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("places"))
                    .filter("places > 1").drop("places"), "windows")
    later = windows.join(firsts, ["window", "middle"]).filter(~place.eqNullSafe(F.col("first")))
    own = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_hash") == F.col("first.text_hash"))
    start = F.when(own, F.greatest("start", F.col("first.start") + WINDOW)).otherwise(F.col("start"))
    ranges = later.select("doc_id", "text_hash", start.alias("start"), (F.col("start") + WINDOW - 1).alias("stop")).filter("start <= stop")
    removed = stored(ranges.groupBy("doc_id", "text_hash").agg(F.collect_set(F.struct("start", "stop")).alias("ranges")), "repeated")
    discard(units, firsts)
    return removed


def _without_covered() -> Column:
    """``text`` from its ``_units`` at the places ``_left``; what stood on different lines stays on different lines."""
    def piece(at: Column, i: Column) -> Column:
        unit, before = F.get("_units", at), F.when(i > 0, F.get("_left", i - 1)).otherwise(-1)
        gone = F.slice("_units", before + 2, at - before - 1)
        broken = F.exists(gone, lambda u: F.contains(u, F.lit("\n"))) & ~F.regexp_like(unit, F.lit(r"\A\s*\n"))
        return (F.when(at == before + 1, unit)
                .when(i == 0, F.regexp_replace(unit, r"\A(?:[^\S\n]*\n|\s+)", ""))
                .when(broken, F.regexp_replace(unit, r"\A\s*", "\n"))
                .otherwise(unit))
    return F.array_join(F.transform("_left", piece), "")


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs(doc_id, text, ...)`` with shortened texts, ``n_lines`` before and ``n_removed_lines``.

    Units are compared without surrounding blanks.  Documents are taken in order of ``doc_id``, a null one
    first, then by a hash of their text.  Rows equal in both are one document delivered again: they all come
    out alike.  A null text stays null and has no lines; a text may end up empty.  A line that keeps some of
    its sentences is not counted as removed.  Only columns named like the two counts are replaced."""
    kept = [c for c in docs.columns if c not in ("n_lines", "n_removed_lines")]
    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"), F.struct(*(c for c in kept if c != "text")).alias("row"))
    covered = F.array_distinct(F.flatten(F.transform("ranges", lambda r: F.sequence(r["start"], r["stop"]))))
    removed = repeated_units(rows).select(F.col("doc_id").alias("_doc_id"), F.col("text_hash").alias("_text_hash"), covered.alias("_covered"))
    joined = rows.join(removed, F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.col("text_hash") == F.col("_text_hash")), "left")
    split = joined.withColumn("_units", F.when(F.col("_covered").isNotNull(), _units("text")))
    left = split.withColumn("_left", F.array_except(F.sequence(F.lit(0), F.size("_units") - 1), F.col("_covered")))
    lines = lambda text: F.coalesce(F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit(""))) + 1, F.lit(0)).cast("long")
    short = F.when(F.col("_covered").isNull(), F.col("text")).otherwise(_without_covered())
    # The results leave a one-row generator.  A filter on the text then stays above it; pushed below, it would take
    # the splitting along into the loop over units and repeat it for each of them.
    made = left.select("row", F.inline(F.array(F.struct(short.alias("text"), lines("text").alias("n_lines"), F.col("_covered").isNotNull().alias("_cut")))))
    n_left = F.when(F.col("text") == "", 0).otherwise(lines("text"))
    return made.select(*("text" if c == "text" else F.col("row")[c].alias(c) for c in kept), "n_lines",
                       F.when(F.col("_cut"), F.col("n_lines") - n_left).otherwise(0).alias("n_removed_lines"))
