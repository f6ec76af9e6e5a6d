"""Byte-level BPE encoding and decoding, with long texts encoded in parts.

Parts of a long text are encoded by different tasks and then joined as a tree. At each join, a
window around it is encoded again. The window grows until its tokens agree with both sides, so the
result is that of encoding the whole text at once, also where words or runs of characters cross a
join and where the text has no place to split at.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from orderlens.llm.wordhash import blocks

#: Characters in each part of a long text; shorter texts are encoded at once.
PART_CHARS = 20_000
#: Tokens that have to agree on either side of a join, and tokens from each side in the first window.
AGREE, WINDOW = 8, 32


#: How byte-level BPE splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_of_character() -> dict[str, int]:
    """The character that stands for each byte in a vocabulary file.

    Printable bytes stand for themselves, and the others, in order, for characters from 256 on.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = (b for b in range(256) if b not in printable)
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Bpe:
    """A byte-level BPE tokenizer, from the text of its JSON file.

    The vocabulary has to list its merges in order, as such files do: a token's id is its rank.
    """

    def __init__(self, json_text: str):
        self.json_text = json_text

    def __reduce__(self):
        return Bpe, (self.json_text,)

    @cached_property
    def encoding(self) -> tiktoken.Encoding:
        spec = json.loads(self.json_text)
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        byte_of = _byte_of_character()
        ranks = {bytes(map(byte_of.get, t)): i for t, i in spec["model"]["vocab"].items() if t not in special}
        return tiktoken.Encoding("bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)

    @cached_property
    def lengths(self) -> np.ndarray:
        """UTF-8 bytes of each token."""
        return np.array([len(self.encoding.decode_single_token_bytes(i)) for i in range(self.encoding.n_vocab)])

    def encode(self, text: str) -> np.ndarray:
        return self.encoding.encode_to_numpy(text, allowed_special="all").astype("<u4")

    def decode(self, ids: np.ndarray) -> str:
        return self.encoding.decode(ids.tolist())

    def join(self, data: bytes, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The tokens of the UTF-8 text ``data`` from those of its two parts."""
        starts = np.concatenate([[0], np.cumsum(self.lengths[left])])
        ends = np.concatenate([[0], np.cumsum(self.lengths[right])]) + starts[-1]
        size = WINDOW
        while True:
            i, j = max(0, len(left) - size), min(len(right), size)
            while i > 0 and data[starts[i]] & 0xC0 == 0x80:  # never begin or end inside a character
                i -= 1
            while j < len(right) and data[ends[j]] & 0xC0 == 0x80:
                j += 1
            middle = self.encode(data[starts[i] : ends[j]].decode())
            fits = i == 0 or np.array_equal(middle[:AGREE], left[i : i + AGREE])
            fits &= j == len(right) or np.array_equal(middle[-AGREE:], right[max(0, j - AGREE) : j])
            if fits or (i == 0 and j == len(right)):
                return np.concatenate([left[:i], middle, right[j:]])
            size *= 2

    def join_all(self, texts: list[str], ids: list[np.ndarray]) -> np.ndarray:
        """The tokens of the concatenated texts, joined pair by pair up a tree."""
        data = [t.encode() for t in texts]
        while len(ids) > 1:
            pairs = range(0, len(ids) - 1, 2)
            rest = len(ids) % 2
            ids = [self.join(data[k] + data[k + 1], ids[k], ids[k + 1]) for k in pairs] + ids[len(ids) - rest :]
            data = [data[k] + data[k + 1] for k in pairs] + data[len(data) - rest :]
        return ids[0]


def load_bpe(path: str) -> Bpe:
    """The tokenizer in a JSON file; executors get its text, not the path."""
    return Bpe(Path(path).read_text(encoding="utf-8"))


def _with_ids(rows: DataFrame, bpe: Bpe, drop_text: bool) -> DataFrame:
    """Add the token ids of the column ``text``, a few megabytes of text at a time."""
    names = [c for c in rows.columns if c != "text" or not drop_text]

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch["text"]):
                ids = [bpe.encode(t or "").tobytes() for t in batch["text"][part].to_pylist()]
                yield pa.RecordBatch.from_arrays([*(batch[c][part] for c in names), pa.array(ids, pa.binary())], [*names, "ids"])

    return rows.mapInArrow(encode, StructType([*(rows.schema[c] for c in names), StructField("ids", BinaryType())]))


def bpe_encode(docs: DataFrame, bpe: Bpe, id_col: str = "doc_id", text_col: str = "text", part_chars: int = PART_CHARS) -> DataFrame:
    """Encode every text: ``doc_id`` and ``ids``, the token ids as little-endian 32-bit integers.

    One row for each input row; null counts as an empty text, which has no tokens. The text of a
    special token is encoded as that token.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    is_long = F.coalesce(F.length("text") > part_chars, F.lit(False))
    short = _with_ids(docs.filter(~is_long), bpe, drop_text=True)

    part = F.transform(
        F.sequence(F.lit(0), F.floor((F.length("text") - 1) / part_chars)),
        lambda i: F.struct(i.alias("part"), F.substring("text", i.cast("int") * part_chars + 1, F.lit(part_chars)).alias("text")),
    )
    parts = (
        docs.filter(is_long)
        .withColumn("row", F.monotonically_increasing_id())
        .select("row", "doc_id", F.explode(part).alias("one"))
        .select("row", "doc_id", "one.part", "one.text")
        .repartition("row", "part")
    )

    def join(table: pa.Table) -> pa.Table:
        table = table.sort_by("part")
        ids = bpe.join_all(table["text"].to_pylist(), [np.frombuffer(x, dtype="<u4") for x in table["ids"].to_pylist()])
        return pa.table({"doc_id": table["doc_id"][:1], "ids": pa.array([ids.tobytes()], pa.binary())})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return short.union(_with_ids(parts, bpe, drop_text=False).groupBy("row").applyInArrow(join, f"doc_id {kind}, ids binary"))


def bpe_decode(bpe: Bpe, ids: Column) -> Column:
    """The text of a column of token ids as ``bpe_encode`` returns them; null stays null."""

    @F.arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        read = lambda x: None if x is None else bpe.decode(np.frombuffer(x, dtype="<u4"))
        parts = [pa.array(map(read, rows[at : at + 500].to_pylist()), pa.string()) for at in range(0, len(rows), 500)]
        return pa.concat_arrays([pa.array([], pa.string()), *parts])

    return decode(ids)
