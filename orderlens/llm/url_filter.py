"""URL rules and block lists as one sorted array of 64-bit digests that tasks map into memory.

An entry is a host and the start of a path, such as ``example.org/ads``. It fits its host and all
subdomains. A URL is looked up by the digests of all entries that could fit it, with one binary
search for a whole batch. The full text of an entry is compared before it counts, so digests that
collide do no harm.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.sources.storage import shared_root, write_bytes


class Entry(NamedTuple):
    """``text`` is a host in lower case, followed by the start of a path if it has one."""

    text: str
    verdict: str
    is_rule: bool = True


def digest_file(entries: Iterable[Entry]) -> bytes:
    """The entries as a file: their number, sorted digests, offsets, flags and texts."""
    entries = sorted({(xxhash.xxh64_intdigest(e.text), e.text, e.verdict == "block", e.is_rule) for e in entries})
    texts = [t.encode() for _, t, _, _ in entries]
    flags = [block + 2 * rule for _, _, block, rule in entries]
    return b"".join(
        [
            np.array([len(entries)], dtype=np.int64).tobytes(),
            np.array([e[0] for e in entries], dtype=np.uint64).tobytes(),
            np.cumsum([0, *map(len, texts)], dtype=np.int64).tobytes(),
            np.array(flags, dtype=np.int64).tobytes(),
            *texts,
        ]
    )


class DigestIndex:
    """The file of ``digest_file``, mapped into memory."""

    def __init__(self, path: str):
        words = np.memmap(path, dtype=np.uint8, mode="r")
        n = int(words[:8].view(np.int64)[0])
        self.keys = words[8 : 8 + 8 * n].view(np.uint64)
        self.offsets = words[8 + 8 * n : 16 + 16 * n].view(np.int64)
        self.flags = words[16 + 16 * n : 16 + 24 * n].view(np.int64)
        self.texts = words[16 + 24 * n :]

    def find(self, texts: list[str]) -> dict[int, int]:
        """Flags of those texts that are entries, by their place in ``texts``."""
        digests = np.array([xxhash.xxh64_intdigest(t) for t in texts], dtype=np.uint64)
        first, last = (np.searchsorted(self.keys, digests, side) for side in ("left", "right"))
        found: dict[int, int] = {}
        for i in np.flatnonzero(first < last):
            for k in range(first[i], last[i]):
                if self.texts[self.offsets[k] : self.offsets[k + 1]].tobytes() == texts[i].encode():
                    found[int(i)] = found.get(int(i), 0) | 1 << int(self.flags[k])
        return found


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both are empty for null or without ``://``."""
    part = lambda i: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit(""))
    return F.translate(part(1), ascii_uppercase, ascii_lowercase), part(2)


def filter_urls(pages: DataFrame, entries: Iterable[Entry], id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Judge every page by the entries that fit its URL.

    Returns a row for each input row: ``page_id``, ``host``, ``path``, ``rule`` (the longest rule that
    fits, else null), ``verdict`` (``allow`` or ``block``) and ``listed`` (the longest fitting entry
    that isn't a rule). The rule decides, else the listed entry; a URL that fits neither is allowed.
    If a text is entered with both verdicts, it blocks. Among entries of equal length, the one with
    the longer host counts.
    """
    entries = list(entries)
    spark = pages.sparkSession
    name = f"url-digests-{uuid.uuid4().hex}"
    write_bytes(spark, f"{shared_root(spark)}/{name}", digest_file(entries))
    spark.sparkContext.addFile(f"{shared_root(spark)}/{name}")  # each executor gets its own copy
    lengths = sorted({len(e.text) - len(e.text.partition("/")[0]) for e in entries})

    @F.arrow_udf("rule string, rule_blocks boolean, listed string, listed_blocks boolean")
    def look_up(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        texts, page = [], []
        for i, (host, path) in enumerate(zip(hosts.to_pylist(), paths.to_pylist(), strict=True)):
            labels = host.split(".") if host else []
            tries = [".".join(labels[k:]) + path[:n] for k in range(len(labels)) for n in lengths if n <= len(path)]
            texts += tries
            page += [i] * len(tries)
        best: list[list] = [[None] * len(hosts) for _ in range(4)]
        for k, flags in DigestIndex(SparkFiles.get(name)).find(texts).items():
            for column, allow, block in ((0, 4, 8), (2, 1, 2)):
                known = best[column][page[k]]
                if flags & (allow | block) and (known is None or len(texts[k]) > len(known)):
                    best[column][page[k]], best[column + 1][page[k]] = texts[k], bool(flags & block)
        kinds = [pa.string(), pa.bool_()] * 2
        return pa.StructArray.from_arrays(
            [pa.array(x, t) for x, t in zip(best, kinds, strict=True)], ["rule", "rule_blocks", "listed", "listed_blocks"]
        )

    host, path = host_and_path(F.col(url_col))
    return (
        pages.select(F.col(id_col).alias("page_id"), host.alias("host"), path.alias("path"))
        .withColumn("found", look_up("host", "path"))
        .select(
            "page_id",
            "host",
            "path",
            "found.rule",
            F.when(F.coalesce("found.rule_blocks", "found.listed_blocks", F.lit(False)), "block").otherwise("allow").alias("verdict"),
            "found.listed",
        )
    )
