"""Allow and block rules for URLs in a memory-mapped, sorted digest array.

A rule is a host and the start of a path, such as ``example.org/news/``.  It
fits the host and its subdomains; of the rules that fit, the longest decides.
The 64-bit xxhash digests of all rules are stored sorted, in one file that every
executor maps once for all its tasks.  A URL asks for each of its parent hosts
with each path length that rules have, by one vectorised binary search for a
batch.  A hit counts only if the stored rule is the same string.

Defined cases: a null URL and one without ``://`` have an empty host and path
and fit no rule.  What fits no rule is allowed.  The rules are an argument held
in the driver's memory, so their number is bounded by what a user lists.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keytally.session import new_work_dir

ALLOW, BLOCK = "allow", "block"
_HOST = r"(?s)^.*?://([^/?#]*)"
_PATH = r"(?s)^.*?://[^/?#]*([^?#]*)"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def pack_rules(rules: Iterable[tuple[str, str, str]]) -> bytes:
    """Rules as ``(verdict, host, path)`` in one block of bytes.

    The layout is a count, then sorted digests, string ends and verdicts, then
    the rules' UTF-8 strings.
    """
    known = {host.translate(str.maketrans(UPPER, LOWER)) + path: verdict for verdict, host, path in rules}
    order = sorted((xxhash.xxh64_intdigest(k.encode()), k) for k in known)
    text = [k.encode() for _, k in order]
    return b"".join([
        np.array([len(order)], np.int64).tobytes(),
        np.array([d for d, _ in order], np.uint64).tobytes(),
        np.cumsum([len(t) for t in text], dtype=np.int64).tobytes(),
        np.array([known[k] == BLOCK for _, k in order], np.uint8).tobytes(),
        *text,
    ])


class RuleFile:
    """A packed rule file, mapped into memory."""

    def __init__(self, path: str) -> None:
        data = np.memmap(path, np.uint8, "r")
        n = int(data[:8].view(np.int64)[0])
        self.digests = data[8 : 8 + 8 * n].view(np.uint64)
        self.ends = data[8 + 8 * n : 8 + 16 * n].view(np.int64)
        self.blocks = data[8 + 16 * n : 8 + 17 * n]
        self.text = data[8 + 17 * n :]
        whole = self.text.tobytes()
        bounds = [0, *self.ends.tolist()]
        self.path_lengths = sorted({len(r) - r.index("/") for r in (whole[a:b].decode() for a, b in zip(bounds, bounds[1:], strict=False))}, reverse=True)

    def rule(self, k: int) -> str:
        return self.text[self.ends[k - 1] if k else 0 : self.ends[k]].tobytes().decode()

    def keys(self, host: str, path: str) -> list[str]:
        """All rules that could fit, longest first."""
        hosts, at = [host] if host else [], host.find(".")
        while at >= 0:
            hosts.append(host[at + 1 :])
            at = host.find(".", at + 1)
        return sorted((h + path[:n] for h in hosts for n in self.path_lengths if n <= len(path)), key=len, reverse=True)

    def judge(self, hosts: list[str], paths: list[str]) -> tuple[list[str | None], list[str]]:
        """The deciding rule, if any, and the verdict for each URL."""
        keys = [self.keys(h, p) for h, p in zip(hosts, paths, strict=True)]
        rules: list[str | None] = [None] * len(hosts)
        verdicts = [ALLOW] * len(hosts)
        owner = [i for i, own in enumerate(keys) for _ in own]
        flat = [k for own in keys for k in own]
        if not flat or not len(self.digests):
            return rules, verdicts
        asked = np.array([xxhash.xxh64_intdigest(k.encode()) for k in flat], np.uint64)
        at = np.searchsorted(self.digests, asked)
        hits = np.flatnonzero(self.digests[np.minimum(at, len(self.digests) - 1)] == asked)
        for k in hits:
            if rules[owner[k]] is not None:
                continue
            place = int(at[k])
            while place < len(self.digests) and self.digests[place] == asked[k]:
                if self.rule(place) == flat[k]:
                    rules[owner[k]] = flat[k]
                    verdicts[owner[k]] = BLOCK if self.blocks[place] else ALLOW
                    break
                place += 1
        return rules, verdicts


def _share_file(spark: SparkSession, data: bytes) -> str:
    """Write ``data`` to the shared folder and have every executor fetch it."""
    name = f"url-rules-{uuid.uuid4().hex}"
    path = spark._jvm.org.apache.hadoop.fs.Path(os.path.join(new_work_dir(spark, "url_rules"), name))
    out = path.getFileSystem(spark._jsc.hadoopConfiguration()).create(path, False)
    out.write(data)
    out.close()
    spark.sparkContext.addFile(path.toString())
    return name


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str, str]]) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` of each ``url``.

    Columns that already have these names are replaced.
    """
    name = _share_file(pages.sparkSession, pack_rules(rules))
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    pages = pages.drop("rule", "verdict").withColumn("host", F.translate(F.regexp_extract(url, _HOST, 1), UPPER, LOWER)).withColumn("path", F.regexp_extract(url, _PATH, 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stored = RuleFile(SparkFiles.get(name))
        for batch in batches:
            found, verdicts = stored.judge(batch.column("host").to_pylist(), batch.column("path").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(found, pa.string()), pa.array(verdicts, pa.string())], names=[*batch.schema.names, "rule", "verdict"]
            )

    return pages.mapInArrow(run, StructType([*pages.schema]).add("rule", "string").add("verdict", "string"))
