"""URL rules looked up in a sorted array of 64-bit digests.

A rule is a host and the start of a path, and says whether to allow or block.
The xxhash digests of all rules are sorted into one array, with the rules' own
text beside it. Every worker memory-maps these files, so the processes of one
machine share a single copy. For each URL the host suffixes and path prefixes
that could be a rule are hashed and found by one binary search over the whole
batch; the stored text then confirms each hit, so collisions do no harm.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_FILES = ("digests", "starts", "texts", "blocks")
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What stands after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What stands after the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


class RuleTable:
    """Rules in the form the lookup needs: sorted digests, and the texts and verdicts in that order."""

    def __init__(self, folder_file):
        """``folder_file`` gives the path of each of the table's files by name."""
        self.digests, self.starts, self.texts, self.blocks = (
            np.load(folder_file(name), mmap_mode="r") for name in _FILES)

    @staticmethod
    def write(rules: Sequence[tuple[str, str, str]], file_of) -> list[tuple[int, int]]:
        """Write the table of (verdict, host, path) rules; returns the shapes (labels in host, length of path) they have."""
        texts = {(host + path).encode(): verdict == "block" for verdict, host, path in rules}
        order = sorted(texts, key=lambda t: (xxhash.xxh64_intdigest(t), t))
        np.save(file_of("digests"), np.array([xxhash.xxh64_intdigest(t) for t in order], "uint64"))
        np.save(file_of("starts"), np.cumsum([0] + [len(t) for t in order]))
        np.save(file_of("texts"), np.frombuffer(b"".join(order), "uint8"))
        np.save(file_of("blocks"), np.array([texts[t] for t in order], bool))
        return sorted({(host.count(".") + 1, len(path)) for _, host, path in rules})

    def find(self, candidates: list[bytes]) -> list[int]:
        """The place of each candidate among the rules, or -1."""
        digests = np.array([xxhash.xxh64_intdigest(c) for c in candidates], "uint64")
        places = np.searchsorted(self.digests, digests)
        found = []
        for text, digest, i in zip(candidates, digests, places.tolist()):
            while i < len(self.digests) and self.digests[i] == digest and self.text(i) != text:
                i += 1
            found.append(i if i < len(self.digests) and self.digests[i] == digest else -1)
        return found

    def text(self, i: int) -> bytes:
        return self.texts[self.starts[i]:self.starts[i + 1]].tobytes()


def judge_urls(spark: SparkSession, pages: DataFrame, rules: Sequence[tuple[str, str, str]],
               url: str = "url", key: str = "page_id", default: str = "allow") -> DataFrame:
    """The column ``key`` of ``pages``, with host, path, rule and verdict of each row's URL.

    ``rules`` are (verdict, host, path) with verdict ``allow`` or ``block``; a
    path is empty or starts with ``/``. A rule fits its host and all subdomains
    if the URL's path starts with the rule's path. The longest fitting rule
    decides (of equally long ones that with the longer host); without one the
    verdict is ``default``: a list of blocked places lets the rest pass. Of
    rules given twice the last counts. A NULL URL or one without ``://`` has an
    empty host and path, and no rule.

    The rules are the caller's own list, held by the driver; the table of them is
    sent to each executor as files, and never grows with the pages.
    """
    name, folder = uuid.uuid4().hex, tempfile.mkdtemp()
    shapes = RuleTable.write(rules, lambda part: os.path.join(folder, f"{name}-{part}.npy"))
    for part in _FILES:
        spark.sparkContext.addFile(os.path.join(folder, f"{name}-{part}.npy"))

    def fitting(host: str, path: str) -> Iterator[tuple[int, int, str]]:
        labels = host.split(".", host.count("."))
        for count, length in shapes:
            if count <= len(labels) and length <= len(path) and host:
                suffix = ".".join(labels[len(labels) - count:])
                yield len(suffix) + length, len(suffix), suffix + path[:length]

    def judge(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = RuleTable(lambda part: SparkFiles.get(f"{name}-{part}.npy"))
        for rows in batches:
            tries = [sorted(fitting(h, p), reverse=True) for h, p in zip(rows["host"], rows["path"])]
            places = iter(table.find([text.encode() for row in tries for *_, text in row]))
            best = [next((i for i in [next(places) for _ in row] if i >= 0), -1) for row in tries]
            rows["rule"] = [table.text(i).decode() if i >= 0 else None for i in best]
            rows["verdict"] = [default if i < 0 else "block" if table.blocks[i] else "allow" for i in best]
            yield rows

    parts = pages.select(key, url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    kind = dict(parts.dtypes)[key]
    return parts.mapInPandas(judge, f"`{key}` {kind}, host string, path string, rule string, verdict string")
