"""Allow or block URLs by host and path rules held in a sorted digest array.

The index is one file: the sorted 64-bit xxhash of every rule, then where each rule's text
lies, then the texts. Executors fetch the file once and memory-map it, so all workers of a
machine share its pages. A URL is tried with every suffix of its host and every path length
that occurs in the rules, by one vectorised binary search each; a hit counts only if the
stored text agrees.
"""

from __future__ import annotations

import mmap
import re
import struct
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from nestload.session import new_run_dir, read_table

RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"),
         ("allow", "com/fr/"), ("block", "com/de/"))
MAX_INDEX_BYTES = 1 << 30
_LOWER = {i: i + 32 for i in range(65, 91)}
_URL = re.compile(r"://([^/?#]*)([^?#]*)", re.S)


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z in lower case) and path; both empty for null or text without `://`."""
    found = _URL.search(url or "")
    return (found[1].translate(_LOWER), found[2]) if found else ("", "")


class DigestArray:
    """Rules of one index file. A rule is `host/path...`; it fits subdomains and longer paths."""

    def __init__(self, path: str):
        with open(path, "rb") as f:
            self.map = mmap.mmap(f.fileno(), 0, access=mmap.ACCESS_READ)
        n, n_lengths = struct.unpack_from("<QQ", self.map)
        self.digests = np.frombuffer(self.map, "<u8", n, 16)
        self.bounds = np.frombuffer(self.map, "<u8", n + 1, 16 + 8 * n)
        self.path_lengths = np.frombuffer(self.map, "<u4", n_lengths, 24 + 16 * n).tolist()
        self.texts = 24 + 16 * n + 4 * n_lengths

    @staticmethod
    def encode(rules: Iterable[tuple[str, str]]) -> bytes:
        """The index of (verdict, rule) pairs; of a rule given twice, the last verdict holds."""
        verdicts = {rule: verdict for verdict, rule in rules}
        keyed = sorted((xxhash.xxh64_intdigest(r.encode()), r, v) for r, v in verdicts.items())
        texts = [(v[0] + r).encode() for _, r, v in keyed]
        lengths = sorted({len(r) - r.index("/") for _, r, _ in keyed}, reverse=True)
        return b"".join([struct.pack("<QQ", len(keyed), len(lengths)),
                         np.array([k[0] for k in keyed], "<u8").tobytes(),
                         np.cumsum([0, *map(len, texts)]).astype("<u8").tobytes(),
                         np.array(lengths, "<u4").tobytes(), *texts])

    def find(self, keys: list[str]) -> list[str | None]:
        """The verdict stored for each key, or None."""
        wanted = np.array([xxhash.xxh64_intdigest(k.encode("utf-8", "replace")) for k in keys], np.uint64)
        at = np.searchsorted(self.digests, wanted)
        found: list[str | None] = [None] * len(keys)
        inside = np.flatnonzero(at < len(self.digests))
        for i in inside[self.digests[at[inside]] == wanted[inside]].tolist():
            place = int(at[i])
            while place < len(self.digests) and self.digests[place] == wanted[i]:   # equal digests of other rules
                lo, hi = int(self.bounds[place]), int(self.bounds[place + 1])
                text = self.map[self.texts + lo:self.texts + hi].decode()
                if text[1:] == keys[i]:
                    found[i] = "allow" if text[0] == "a" else "block"
                place += 1
        return found

    def judge(self, urls: list[tuple[str, str]], otherwise: str) -> list[tuple[str | None, str]]:
        """(rule, verdict) of each (host, path): of the rules that fit, the longest text wins."""
        keys, owner = [], []
        for i, (host, path) in enumerate(urls):
            suffixes = [host]
            while "." in suffixes[-1]:
                suffixes.append(suffixes[-1].partition(".")[2])
            for length in self.path_lengths:
                if length <= len(path):
                    keys += [s + path[:length] for s in suffixes]
                    owner += [i] * len(suffixes)
        best: list[tuple[str | None, str]] = [(None, otherwise)] * len(urls)
        for i, key, verdict in zip(owner, keys, self.find(keys)):
            if verdict and len(key) > len(best[i][0] or ""):
                best[i] = (key, verdict)
        return best


def publish(spark: SparkSession, rules: Iterable[tuple[str, str]]) -> str:
    """Write the index to the shared folder, let executors fetch it, and return its name."""
    data = DigestArray.encode(rules)
    if len(data) > MAX_INDEX_BYTES:
        raise ValueError(f"the rules take {len(data)} bytes; an executor maps {MAX_INDEX_BYTES} at most")
    folder = new_run_dir(spark, "url-rules")
    name = f"{Path(folder).name}.idx"
    target = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}")
    out = target.getFileSystem(spark._jsc.hadoopConfiguration()).create(target)
    for lo in range(0, len(data), 1 << 20):
        out.write(bytearray(data[lo:lo + (1 << 20)]))
    out.close()
    spark.sparkContext.addFile(target.toString())
    return name


_mapped: dict[str, DigestArray] = {}


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str]], otherwise: str = "allow") -> DataFrame:
    """page_id, host, path, rule and verdict of every url.

    A URL that no rule fits gets `otherwise` and a null rule; so do null urls and texts
    without `://`, whose host and path are empty. Repeated rows are judged each; other columns
    are ignored; an empty rule list or table is fine.
    """
    name = publish(pages.sparkSession, rules)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if name not in _mapped:
            _mapped[name] = DigestArray(SparkFiles.get(name))
        for batch in batches:
            urls = [split_url(u) for u in batch.column(1).to_pylist()]
            judged = _mapped[name].judge(urls, otherwise)
            columns = [[u[0] for u in urls], [u[1] for u in urls], [j[0] for j in judged], [j[1] for j in judged]]
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, pa.string()) for c in columns)],
                                             names=["page_id", "host", "path", "rule", "verdict"])

    return pages.select("page_id", "url").mapInArrow(
        run, "page_id bigint, host string, path string, rule string, verdict string")


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict of the host and path rules on every page's URL."""
    return judge_urls(read_table(spark, data_dir, "pages"), RULES)
