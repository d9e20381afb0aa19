"""Mixing sources to target weights by a low-discrepancy schedule, with DataFrame functions only.

The mix is a row of slots of about the same number of words.  Slot ``n`` takes the point ``n`` times the
golden ratio, without its whole part, and belongs to the source in whose share of [0, 1) the point falls:
any stretch of the schedule then holds the sources close to their weights.  Each source's documents are
shuffled and laid end to end, twice over, and its k-th slot takes its k-th block of words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geotide.llm.storage import stored

SLOT_WORDS = 4096
#: Weights of the sources in order of their names, over and over.
WEIGHTS = (3, 1, 2)
#: Words in the mix for every 100 words there are, and the most that a source may be repeated.
MIX_PERCENT, MOST_REPEATS = 150, 2

#: 2^31 times the golden ratio less one, made odd; multiples modulo 2^31 stay within 62 bits.
_GOLDEN, _RING = 1327217885, 1 << 31
#: Parts that long running sums and ranks are made in, so that one source is never one task.
_PARTS, _STRETCH, _CELLS = 1024, 1 << 16, 4096


def word_count(text: str) -> Column:
    """Runs of characters other than ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """(source, source_size, target) for ``sizes(source, source_size)``, one row per source.

    Targets follow the weights up to ``MOST_REPEATS`` times a source's size; what is over goes to the others
    by weight.  So sources fill up in order of their room per weight, and all after the last full one share
    the rest evenly."""
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_room = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before, everything = by_room.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    weighted = sizes.select(
        "source", "source_size", (F.col("source_size") * MOST_REPEATS).cast("double").alias("most"),
        F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights) + 1)
        .cast("double").alias("weight"))
    full, filled = (F.coalesce(F.sum(c).over(before), F.lit(0.0)) for c in ("most", "weight"))
    levels = weighted.withColumns({
        "at": F.row_number().over(by_room),
        "level": (F.sum("source_size").over(everything) * MIX_PERCENT / 100 - full) / (F.sum("weight").over(everything) - filled)})
    last_full = F.min(F.when(F.col("level") * F.col("weight") <= F.col("most"), F.struct("at", "level"))).over(everything)
    return levels.withColumn("level", last_full["level"]).select(
        "source", "source_size", F.least(F.col("most"), F.col("level") * F.col("weight")).alias("target"))


def shuffled_documents(docs: DataFrame) -> DataFrame:
    """(doc_id, source, text_hash, size, begin): each document's first word in its source's shuffled row of words."""
    order = F.xxhash64("doc_id", "text")
    sized = stored(docs.select("doc_id", "source", order.alias("text_hash"), word_count("text").alias("size"))
                   .withColumn("part", F.shiftrightunsigned("text_hash", 54)), "sized")
    within = Window.partitionBy("source", "part").orderBy("text_hash", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    parts = stored(sized.groupBy("source", "part").agg(F.sum("size").alias("words")), "parts")
    upto = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, 0)
    parts = parts.select(F.col("source").alias("_source"), F.col("part").alias("_part"),
                         (F.sum("words").over(upto) - F.col("words")).alias("_before"))
    return stored(sized.withColumn("own", F.sum("size").over(within) - F.col("size"))
                  .join(parts, F.col("source").eqNullSafe(F.col("_source")) & (F.col("part") == F.col("_part")))
                  .select("doc_id", "source", "text_hash", "size", (F.col("_before") + F.col("own")).alias("begin")), "shuffled")


def slot_schedule(targets: DataFrame) -> DataFrame:
    """(slot, source, block): the source of every slot and how many slots it had before.

    A source too small to be met by any point gets one slot after the others."""
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    total, = targets.agg(F.coalesce(F.sum("target"), F.lit(0.0))).first()
    n = int(-(-total // SLOT_WORDS))
    some = targets.filter("target >= 1").withColumn("low", (F.sum("target").over(by_name) - F.col("target")) / F.lit(max(total, 1.0)))
    shares = some.select("source", "low", F.lead("low", 1, 1.0).over(by_name).alias("high"))
    cells = shares.select("source", "low", "high", F.explode(F.sequence(
        F.floor(F.col("low") * _CELLS), F.floor(F.col("high") * _CELLS))).alias("cell"))
    point = (F.col("id") % _RING * _GOLDEN % _RING) / F.lit(float(_RING))
    points = targets.sparkSession.range(n).select(F.col("id").alias("slot"), point.alias("point")).withColumn(
        "cell", F.floor(F.col("point") * _CELLS))
    met = stored(points.join(cells, "cell").filter("low <= point and point < high").select(
        "slot", "source", F.floor(F.col("slot") / _STRETCH).alias("stretch")), "slots")
    stretches = met.groupBy("source", "stretch").agg(F.count(F.lit(1)).alias("n"))
    upto = Window.partitionBy("source").orderBy("stretch").rowsBetween(Window.unboundedPreceding, 0)
    stretches = stretches.select(F.col("source").alias("_source"), F.col("stretch").alias("_stretch"),
                                 (F.sum("n").over(upto) - F.col("n")).alias("_before"))
    rank = F.row_number().over(Window.partitionBy("source", "stretch").orderBy("slot")) - 1
    ranked = met.withColumn("rank", rank).join(
        stretches, F.col("source").eqNullSafe(F.col("_source")) & (F.col("stretch") == F.col("_stretch"))).select(
        "slot", "source", (F.col("_before") + F.col("rank")).alias("block"))
    missed = some.join(met.select(F.col("source").alias("_source")).distinct(),
                       F.col("source").eqNullSafe(F.col("_source")), "left_anti")
    return stored(ranked.union(missed.select(F.row_number().over(by_name) - 1 + n, "source", F.lit(0))), "schedule")


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> tuple[DataFrame, DataFrame]:
    """The mix of ``docs(doc_id, text, source)``, and its documents with their sources' targets.

    The mix has (slot, source, block, begin, first_word, words): in each slot, the stretches of documents in
    order, ``begin`` telling the document within its source.  The second table has (doc_id, source, text_hash,
    size, begin, source_size, target) for every row of ``docs``.  A null source is one more source, the last;
    documents without words take no part.  The same rows give the same mix in every run."""
    shuffled = shuffled_documents(docs)
    targets = stored(source_targets(shuffled.groupBy("source").agg(F.sum("size").alias("source_size")), weights), "targets")
    schedule = slot_schedule(targets)
    blocks = targets.join(schedule.groupBy(F.col("source").alias("_source")).agg(F.count(F.lit(1)).alias("blocks")),
                          F.col("source").eqNullSafe(F.col("_source")), "left")
    blocks = stored(blocks.select(F.col("source").alias("_source"), "source_size", "target", F.round("target").cast("long").alias("length"),
                                  F.coalesce("blocks", F.lit(0)).alias("blocks")), "blocks")
    placed = shuffled.join(blocks, F.col("source").eqNullSafe(F.col("_source")))
    passes = placed.filter("size > 0 and blocks > 0").select(
        "source", "begin", "size", "length", "blocks", (F.col("length") / F.col("blocks")).alias("each"),
        F.explode(F.array(F.col("begin"), F.col("begin") + F.col("source_size"))).alias("from")).filter("from < length")
    # Block k begins at word floor(k * each); its neighbours are tried as well, for rounding.
    near = passes.withColumn("block", F.explode(F.sequence(
        F.greatest(F.floor(F.col("from") / F.col("each")) - 1, F.lit(0)),
        F.least(F.floor((F.col("from") + F.col("size")) / F.col("each")) + 1, F.col("blocks") - 1))))
    low = F.greatest("from", F.floor(F.col("block") * F.col("each")))
    high = F.least(F.col("from") + F.col("size"), F.when(F.col("block") + 1 == F.col("blocks"), F.col("length"))
                   .otherwise(F.floor((F.col("block") + 1) * F.col("each"))))
    pieces = near.select(F.col("source").alias("_source"), F.col("block").alias("_block"), "begin",
                         (low - F.col("from")).alias("first_word"), (high - low).alias("words")).filter("words > 0")
    mix = schedule.join(pieces, F.col("source").eqNullSafe(F.col("_source")) & (F.col("block") == F.col("_block")))
    return (mix.select("slot", "source", "block", "begin", "first_word", "words"),
            placed.select("doc_id", "source", "text_hash", "size", "begin", "source_size", "target"))


def words_taken(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """(doc_id, text_hash, size, source_size, target, taken, copies) for every row of ``docs(doc_id, text, source)``.

    ``taken`` counts the words that the mix takes from a document, repeats included; ``copies`` how often it
    takes its first word."""
    mix, placed = mix_sources(docs, weights)
    taken = mix.groupBy(F.col("source").alias("_source"), F.col("begin").alias("_begin")).agg(
        F.sum("words").alias("taken"), F.count_if(F.col("first_word") == 0).alias("copies"))
    own = F.col("source").eqNullSafe(F.col("_source")) & (F.col("begin") == F.col("_begin")) & (F.col("size") > 0)
    return placed.join(taken, own, "left").select(
        "doc_id", "text_hash", "size", "source_size", "target",
        *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("taken", "copies")))
