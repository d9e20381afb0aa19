"""A table of one row per key, split into buckets by a hash of the key, so that a merge writes only what it touches.

A small bucket is rewritten with the rows of a batch.  A large one gets them as a layer of their own, and readers pick
one row of each key among its layers; it is rewritten once it has ``MOST_LAYERS``.

``data/<merge>/bucket=<b>`` folders hold the rows, and ``current/<n>`` lists the folders of each bucket after the n-th
merge together with the names of all merged batches.  A merge counts once its list stands: a run stopped before
that leaves the table as it was, and readers of an older list keep their files.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import hadoop_path


#: Size of a bucket's files, in bytes, up to which every merge rewrites it.
SMALL_BUCKET_BYTES = 1 << 20
MOST_LAYERS = 8


class KeyedTable:
    """``pick`` keeps one row of each key among rows of the columns of ``schema``; it must not depend on their order.

    ``buckets`` holds for the table's lifetime and is stored with it: each is written by as many
    tasks as its size calls for, so take more buckets where batches touch few keys of a large table."""

    def __init__(self, spark: SparkSession, root: str, key: str, schema, pick: Callable[[DataFrame], DataFrame], buckets: int = 64):
        self._spark, self._root, self._key, self._schema, self._pick = spark, root, key, schema, pick
        self._made: set[str] = set()
        self._number, state = self._newest()
        self._buckets = state.get("buckets", buckets)
        # Lists of tables without layers name one folder a bucket.
        self._folders: dict[str, list[str]] = {b: [f] if isinstance(f, str) else f for b, f in state.get("folders", {}).items()}
        self._batches: list[str] = state.get("batches", [])

    def _newest(self) -> tuple[int, dict]:
        folder, fs = hadoop_path(self._spark, f"{self._root}/current")
        numbers = [int(name) for s in (fs.listStatus(folder) if fs.exists(folder) else []) if (name := s.getPath().getName()).isdigit()]
        if not numbers:
            return 0, {}
        lines = self._spark.read.text(f"{self._root}/current/{max(numbers)}").collect()
        return max(numbers), json.loads(lines[0].value)

    def _list(self) -> None:
        """Writes the next list beside its place, then moves it there, so that it is never seen half written."""
        state = json.dumps({"buckets": self._buckets, "folders": self._folders, "batches": self._batches})
        draft, fs = hadoop_path(self._spark, f"{self._root}/current/draft-{uuid.uuid4().hex}")
        place, _ = hadoop_path(self._spark, f"{self._root}/current/{self._number + 1}")
        out = fs.create(draft)
        out.write(bytearray(state.encode()))
        out.close()
        if fs.exists(place) or not fs.rename(draft, place):
            raise RuntimeError(f"another run has merged into {self._root}")
        self._number += 1

    @property
    def merges(self) -> int:
        """How many merges the table has seen."""
        return self._number

    def folders(self) -> dict[int, str]:
        """The folder that holds each bucket's newest rows."""
        return {int(bucket): layers[-1] for bucket, layers in self._folders.items()}

    def rows(self, buckets: list[int] | None = None) -> DataFrame:
        """The current rows, of all buckets or some."""
        chosen = [layers for bucket, layers in self._folders.items() if buckets is None or int(bucket) in buckets]
        single, layered = ([layers for layers in chosen if (len(layers) > 1) == many] for many in (False, True))
        if not layered:
            return self._read(single)
        picked = self._pick(self._read(layered))
        return self._read(single).unionByName(picked) if single else picked

    def _read(self, buckets: list[list[str]]) -> DataFrame:
        paths = [f"{self._root}/{folder}" for layers in buckets for folder in layers]
        return self._spark.read.schema(self._schema).parquet(*paths) if paths else self._spark.createDataFrame([], self._schema)

    def _rewritten(self, bucket: int) -> bool:
        """Whether the next merge rewrites the bucket instead of adding a layer."""
        layers = self._folders.get(str(bucket), [])
        places = [hadoop_path(self._spark, f"{self._root}/{folder}") for folder in layers]
        return len(layers) >= MOST_LAYERS or sum(fs.getContentSummary(path).getLength() for path, fs in places) <= SMALL_BUCKET_BYTES

    def merge(self, batch: DataFrame, name: str) -> bool:
        """Merges a batch, unless one of this ``name`` was merged before.  Rows without a key are left out.

        ``pick`` reduces copies of a key before they are shuffled, so a key delivered very often does not load one task."""
        if name in self._batches:
            return False
        bucket = F.pmod(F.xxhash64(self._key), F.lit(self._buckets)).cast("int")
        batch = batch.filter(F.col(self._key).isNotNull()).select(*self._schema.names)
        touched = [r.bucket for r in batch.select(bucket.alias("bucket")).distinct().collect()]
        if touched:
            rewritten = {str(b) for b in touched if self._rewritten(b)}
            stored = self._read([self._folders[b] for b in rewritten & self._folders.keys()])
            folder = f"data/{uuid.uuid4().hex}"
            merged = self._pick(stored.unionByName(batch)).withColumn("bucket", bucket)
            merged.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(f"{self._root}/{folder}")
            replaced = {old for b in rewritten for old in self._folders.get(b, [])} & self._made
            for b in map(str, touched):
                kept = [] if b in rewritten else self._folders[b]
                self._folders[b] = [*kept, f"{folder}/bucket={b}"]
                self._made.add(self._folders[b][-1])
        self._batches.append(name)
        self._list()
        if touched:
            for old in replaced:  # written by this object, and in no list that a later run starts from
                path, fs = hadoop_path(self._spark, f"{self._root}/{old}")
                fs.delete(path, True)
                self._made.discard(old)
        return True
