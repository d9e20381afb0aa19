"""Similarity join of documents on the Jaccard similarity of their word shingles, without all pairs.

The shingles of a set are dealt by hash into segments; how many depends on its size band.  Two sets
at or above the similarity agree on some segments, so their keys meet (``shingles.allocation``).

* Sets whose segments are mostly found nowhere else can have no partner and leave at once.
* Each key names a hub, the member that shares most with the others, and members are compared with the
  hub only: a group of ``n`` near copies costs ``n`` comparisons.
* Members that are not similar to their hub may still be similar to one another.  Relative to the hub
  every set is a short list of differences, and two such sets can only be linked if the first
  elements of these lists meet.  Those pairs are compared as well, so that no link is lost.

Every comparison is exact, on whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotide.llm.components import connected_components
from geotide.llm.shingles import largest_difference, shingle_hashes, similarity_keys
from geotide.llm.storage import discard, slices, stored
from geotide.llm.texts import bytes_of, text_slices

#: Bits of the filter that tells which documents' shingles are needed again: at most 2 MB, whatever the input.
FILTER_BITS = 1 << 24
_BUCKET_BITS = 32768  # of one value of bitmap_construct_agg


def _set_id(hashes: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(hashes.tobytes()) - (1 << 63)


def _signed(values: np.ndarray) -> np.ndarray:
    return values.astype(np.uint64).view(np.int64)


def _describe(width: int, percent: int):
    bands = pa.list_(pa.struct([("band", pa.int32()), ("need", pa.int32()), ("keys", pa.list_(pa.int64()))]))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            sizes, nodes, keys = [], [], []
            for text in bytes_of(batch.column("text")):
                hashes = shingle_hashes(text, width)
                sizes.append(len(hashes))
                nodes.append(_set_id(hashes) if len(hashes) else None)
                keys.append([{"band": b, "need": n, "keys": _signed(k)} for b, n, k in similarity_keys(hashes, percent)]
                            if len(hashes) else [])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("row_hash"), pa.array(sizes, pa.int64()),
                 pa.array(nodes, pa.int64()), pa.array(keys, bands)],
                ["doc_id", "row_hash", "n_shingles", "node", "bands"])
    return describe


def _shared_keys(described: DataFrame) -> DataFrame:
    """(key, node) of keys that different sets share, for sets that share enough of them."""
    rows = described.select("node", F.explode("bands").alias("s")).select(
        "node", "s.band", "s.need", F.explode("s.keys").alias("key"))
    common = rows.groupBy("key").agg(F.min("node").alias("lo"), F.max("node").alias("hi")).filter("lo < hi").select("key")
    met = stored(rows.join(common, "key").distinct(), "met")
    enough = met.groupBy("node", "band", "need").count().filter("count >= need").select("node", "band")
    keys = stored(met.join(enough, ["node", "band"]).select("key", "node").distinct(), "keys")
    discard(met)
    return keys


def _stars(keys: DataFrame) -> DataFrame:
    """(a: member, b: hub of a key, more: whether the key has further members), each pair once."""
    sizes = keys.groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    sized = keys.join(sizes, "key")
    weights = sized.groupBy("node").agg(F.sum("n").alias("weight"))
    hubs = keys.join(weights, "node").groupBy("key").agg(
        F.max(F.struct("weight", "node"))["node"].alias("hub"))
    return (sized.join(hubs, "key").filter("node != hub").groupBy("node", "hub").agg(F.max(F.expr("n > 2")).alias("more"))
            .select(F.col("node").alias("a"), F.col("hub").alias("b"), "more"))


def _sets_of(docs: DataFrame, described: DataFrame, nodes: DataFrame, width: int) -> DataFrame:
    """(node, shingles) of ``nodes``, made again from one text of each."""
    chosen = stored(described.join(nodes, "node").groupBy("node").agg(F.min("row_hash").alias("row_hash")), "nodes")
    bit = F.pmod("row_hash", F.lit(FILTER_BITS))
    maps = chosen.groupBy(F.bitmap_bucket_number(bit).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")).collect()  # at most 513 rows of 4 kB
    bits = np.zeros(FILTER_BITS + 2 * _BUCKET_BITS, bool)
    for bucket, packed in maps:
        start = (bucket - 1) * _BUCKET_BITS + 1 if bucket else 0
        bits[start:start + _BUCKET_BITS] |= np.unpackbits(np.frombuffer(packed, np.uint8), bitorder="little").astype(bool)
    packed_bits = docs.sparkSession.sparkContext.broadcast(np.packbits(bits))

    def again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = np.unpackbits(packed_bits.value).astype(bool)
        for batch in text_slices(batches):
            at = np.asarray(batch.column("row_hash")) % FILTER_BITS
            batch = batch.filter(pa.array(wanted[at]))
            sets = [shingle_hashes(t, width) for t in bytes_of(batch.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("row_hash"), pa.array([_signed(s) for s in sets], pa.list_(pa.int64()))], ["row_hash", "shingles"])
    found = docs.select("row_hash", "text").mapInArrow(again, "row_hash long, shingles array<long>")
    return stored(found.join(chosen, "row_hash").dropDuplicates(["node"]).select("node", "shingles"), "sets")


def _differences(node: np.ndarray, hub: np.ndarray, linked: bool, percent: int) -> tuple[int, int, int, int, np.ndarray]:
    """(number of elements added to the hub, of those missing, how many to be found by, to search with, all of them).

    Let D be the differences of a set from the hub and h the most that two linked sets can differ in.
    Linked sets share at least (|D1| + |D2| - h) / 2 differences, hence also one of the first
    |D| + 1 minus that many in any common order."""
    added, missing = (np.setdiff1d(*pair, assume_unique=True) for pair in ((node, hub), (hub, node)))
    different = np.concatenate([added, missing])
    n, size = len(different), len(node)
    most = largest_difference(size, size * 100 // percent, percent)
    unlinked_partner = largest_difference(-(-size * percent // 100), len(hub), percent) + 1
    found_by = n - max(1, -(-(n + max(n, unlinked_partner if linked else 0) - most) // 2)) + 1
    other = max(n - most, unlinked_partner if linked else 0, 0)
    search = n - max(1, -(-(n + other - most) // 2)) + 1
    return len(added), len(missing), max(found_by, 0), max(search, 0), different


def _compare(pairs: DataFrame, sets: DataFrame, percent: int, differences: bool) -> DataFrame:
    """Pairs with ``linked``; with ``differences`` also those from ``b``, for pairs with ``more``."""
    fields = "a long, b long, linked boolean" + ", more boolean, size int, added int, missing int, found_by int, search int, different array<long>" * differences

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 64):
            linked, counts, different = [], [], []
            more = batch.column("more").to_pylist()
            for x, y, m in zip(batch.column("x"), batch.column("y"), more):
                x, y = np.asarray(x.values).view(np.uint64), np.asarray(y.values).view(np.uint64)
                both = len(np.intersect1d(x, y, assume_unique=True))
                linked.append(100 * both >= percent * (len(x) + len(y) - both))
                if differences:
                    *numbers, d = _differences(x, y, linked[-1], percent) if m else (0, 0, 0, 0, x[:0])
                    counts.append((len(x), *numbers))
                    different.append(_signed(d))
            columns = [batch.column("a"), batch.column("b"), pa.array(linked, pa.bool_())]
            if differences:
                columns += [batch.column("more"), *(pa.array(c, pa.int32()) for c in zip(*counts)),
                            pa.array(different, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, [f.split()[0] for f in fields.split(", ")])
    with_sets = (pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("x")), "a")
                 .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("y")), "b"))
    return stored(with_sets.select("a", "b", "more", "x", "y").mapInArrow(compare, fields), "compared")


def _beside_hub(stars: DataFrame, percent: int) -> DataFrame:
    """Pairs of members of one hub, not both linked to it, whose first differences from it meet.

    Two members differ at least by as much as their numbers of added and of missing elements do; pairs for
    which that is too much already are left out.  Differences that a quarter of a hub's members have, mostly
    the hub's own peculiarities, come last in the order, so that members don't meet for them alone.  There are
    at most four times as many of these as a member has differences on average."""
    open_hubs = stars.filter("more").groupBy("b").agg(F.min("linked").alias("all"), F.count(F.lit(1)).alias("n")).filter("not all and n > 1")
    members = stars.filter("more").join(open_hubs.select("b", "n"), "b")
    usual = (members.select("b", "n", F.explode("different").alias("e")).groupBy("b", "n", "e").agg(F.count(F.lit(1)).alias("times"))
             .filter("times > 1 and 4 * times >= n").groupBy("b").agg(F.collect_list("e").alias("usual")))
    ordered = F.concat(F.array_except("different", "usual"), F.array_sort(F.array_intersect("different", "usual")))
    members = members.join(usual, "b", "left").withColumn(
        "different", F.when(F.col("usual").isNull(), F.col("different")).otherwise(ordered))
    members = stored(members.withColumns({by: F.slice("different", F.lit(1), F.col(by)) for by in ("found_by", "search")})
                     .drop("different", "usual"), "members")
    found, search = (members.select("b", F.explode(by).alias("e"),
                                    *(F.col(c).alias(f"{c}{i}") for c in ("a", "size", "added", "missing", "linked")))
                     for i, by in ((1, "found_by"), (2, "search")))
    near = F.expr(f"(abs(added1 - added2) + abs(missing1 - missing2)) * {100 + percent} <= (size1 + size2) * {100 - percent}")
    return (found.join(search, ["b", "e"])
            .filter("added1 + missing1 <= added2 + missing2 and a1 != a2 and not (linked1 and linked2)").filter(near)
            .select(F.least("a1", "a2").alias("a"), F.greatest("a1", "a2").alias("b")).distinct()
            .withColumn("more", F.lit(False)))


def _grouped(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """(doc_id, row_hash, n_shingles, root) of every row of ``docs(doc_id, text, row_hash)``; alone without a root."""
    described = stored(docs.mapInArrow(_describe(width, percent), "doc_id long, row_hash long, n_shingles long, node long, "
                                       "bands array<struct<band:int,need:int,keys:array<long>>>"), "described")
    keys = _shared_keys(described)
    stars = stored(_stars(keys), "stars")
    with_keys, described = described, stored(described.drop("bands"), "nodes")
    discard(with_keys, keys)
    nodes = stars.select(F.col("a").alias("node")).union(stars.select("b")).distinct()
    sets = _sets_of(docs, described, nodes, width)
    compared = _compare(stars, sets, percent, differences=True)
    beside = _compare(_beside_hub(compared, percent), sets, percent, differences=False)
    links = compared.filter("linked").select("a", "b").union(beside.filter("linked").select("a", "b"))
    grouped = stored(described.join(connected_components(links), "node", "left")
                     .select("doc_id", "row_hash", "n_shingles", F.coalesce("root", "node").alias("root")), "grouped")
    discard(described, stars, sets, compared, beside)
    return grouped


def _with_row_hash(docs: DataFrame) -> DataFrame:
    return docs.withColumn("row_hash", F.xxhash64("doc_id", "text"))


def similar_documents(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs(doc_id, text)``.

    Documents are linked when ``100 * |intersection| >= percent * |union|`` of their distinct
    ``width``-word shingles; ``component_id`` is the smallest doc_id reachable by links.  Copies of one set
    are one node.  A text without words (or null) has no shingles and is alone.  Rows without a doc_id
    take part like any other; their component may be named by none.  Repeated rows stay repeated.
    """
    grouped = _grouped(_with_row_hash(docs.select("doc_id", "text")), width, percent)
    names = grouped.filter("root is not null").groupBy("root").agg(F.min("doc_id").alias("name"))
    return grouped.join(names, "root", "left").select(
        "doc_id", "n_shingles", F.when(F.col("root").isNull(), F.col("doc_id")).otherwise(F.col("name")).alias("component_id"))


def drop_similar_documents(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs(doc_id, text, ...)`` with one row of each group of ``similar_documents``, the one of lowest doc_id.

    Texts without words stay, but of rows equal in id and text one is enough."""
    docs = _with_row_hash(docs)
    grouped = _grouped(docs.select("doc_id", "text", "row_hash"), width, percent)
    kept = grouped.groupBy(F.coalesce("root", "row_hash"), F.col("root").isNull()).agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_hash"))["row_hash"].alias("row_hash"))
    return docs.join(kept.select("row_hash").distinct(), "row_hash", "left_semi").dropDuplicates(["row_hash"]).drop("row_hash")
