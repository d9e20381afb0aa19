"""Allow and block rules for URLs, looked up in a sorted array of digests that tasks map into memory.

A rule is a host and a path that ends in a slash; it fits the host and its subdomains where the URL's path
starts with the rule's.  The list is written once as a file: sorted 64-bit digests, then the full rules.
Every worker maps the same copy on its machine and finds the digests of a URL's possible rules by binary
search over whole batches.  A hit counts only if the stored rule is the same string.  The file also tells how
many host labels and path parts its longest rules have, so that a URL of any length has few possible rules.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotide.session import shared_dir

DEFAULT_VERDICT = "allow"


def url_host(url: str) -> F.Column:
    """What follows the first ``://`` up to a slash, question mark, hash or the end, A-Z lower-cased."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1),
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: str) -> F.Column:
    """What follows the host up to a question mark, hash or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def index_bytes(rules: Iterable[tuple[str, str, str]]) -> bytes:
    """(verdict, host, path) rules as one file: count, most labels, most path parts, digests in order, ends, rules.

    Of rules that are equal but for the verdict, block holds."""
    kept: dict[bytes, bytes] = {}
    labels = parts = 0
    for verdict, host, path in rules:
        if verdict not in ("allow", "block") or not path.endswith("/"):
            raise ValueError(f"not a rule: {verdict} {host}{path}")
        key = f"{host}{path}".encode()
        labels, parts = max(labels, host.count(".") + 1), max(parts, path.count("/"))
        kept[key] = b"b" if b"b" in (kept.get(key), verdict[:1].encode()) else b"a"
    ordered = sorted((xxhash.xxh64_intdigest(key), verdict + key) for key, verdict in kept.items())
    digests = np.array([d for d, _ in ordered], "<u8")
    ends = np.cumsum([0, *(len(rule) for _, rule in ordered)], dtype="<u8")
    head = np.array([len(ordered), labels, parts], "<u8")
    return head.tobytes() + digests.tobytes() + ends.tobytes() + b"".join(r for _, r in ordered)


class RuleIndex:
    """The mapped file; only the pages that searches touch are read."""

    def __init__(self, path: str):
        data = np.memmap(path, np.uint8, "r")
        n, self.labels, self.parts = data[:24].view("<u8").tolist()
        self._digests, self._ends = data[24:24 + 8 * n].view("<u8"), data[24 + 8 * n:32 + 16 * n].view("<u8")
        self._rules = data[32 + 16 * n:]

    def find(self, keys: list[bytes]) -> list[str | None]:
        """The verdict of the rule that is exactly each key, if there is one."""
        digests = np.array([xxhash.xxh64_intdigest(k) for k in keys], "<u8")
        at, past = (np.searchsorted(self._digests, digests, side).tolist() for side in ("left", "right"))
        return [next((found for i in range(lo, hi) if (found := self._confirmed(i, key))), None) if lo < hi else None
                for lo, hi, key in zip(at, past, keys)]

    def _confirmed(self, i: int, key: bytes) -> str | None:
        rule = self._rules[int(self._ends[i]):int(self._ends[i + 1])].tobytes()
        return {b"a": "allow", b"b": "block"}[rule[:1]] if rule[1:] == key else None


@lru_cache(maxsize=4)
def _index(name: str) -> RuleIndex:
    return RuleIndex(SparkFiles.get(name))


def _share(spark: SparkSession, data: bytes) -> str:
    """Writes ``data`` to the shared folder and has Spark copy it to every machine; returns the file's name."""
    name = f"url-rules-{uuid.uuid4().hex}"
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{shared_dir(spark)}/{name}")
    out = path.getFileSystem(spark._jsc.hadoopConfiguration()).create(path)
    out.write(data)
    out.close()
    spark.sparkContext.addFile(path.toString())
    return name


def candidates(host: str, path: str, most_labels: int, most_parts: int) -> list[str]:
    """Every rule of so many labels and path parts that could fit, longest first; of equally long ones, that of the longer host."""
    labels, parts = host.rsplit(".", most_labels), path.split("/", most_parts)
    hosts = [".".join(labels[i:]) for i in range(len(labels))] if host else []
    paths = ["/".join(parts[:i]) + "/" for i in range(1, len(parts))]
    return sorted((h + p for h in hosts for p in paths), key=lambda rule: (-len(rule), -rule.index("/")))


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str, str]]) -> DataFrame:
    """``pages(url, ...)`` with ``host``, ``path``, ``rule`` and ``verdict``; columns of these names are replaced.

    The longest fitting rule decides, and ``rule`` names it; without one ``rule`` is null and the URL allowed.
    A null URL, or one without ``://``, has empty host and path.  ``rules`` are (verdict, host, path)."""
    name = _share(pages.sparkSession, index_bytes(rules))
    split = pages.drop("host", "path", "rule", "verdict").withColumns({"host": url_host("url"), "path": url_path("url")})
    schema = split.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(None).cast("string")}).schema

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = _index(name)
        for batch in batches:
            tried = [candidates(h, p, index.labels, index.parts)
                     for h, p in zip(batch.column("host").to_pylist(), batch.column("path").to_pylist())]
            distinct = list({rule for rules in tried for rule in rules})
            known = {r: v for r, v in zip(distinct, index.find([r.encode() for r in distinct])) if v}
            found = [next((r for r in rules if r in known), None) for rules in tried]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(found, pa.string()), pa.array([known.get(r, DEFAULT_VERDICT) for r in found])],
                schema.names)
    return split.mapInArrow(judge, schema)
