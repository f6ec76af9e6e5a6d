"""Secrets in texts, also inside URL, Unicode, base64 and compressed encodings.

Each text is scanned as it stands, and then every layer that can be decoded from it, until no new
layer turns up. A layer knows which part of the original text it came from, so every finding can be
pointed at, or cut out of, the original. Compressed data is unpacked and scanned a piece at a time, since a
few kilobytes can hold hundreds of megabytes.
"""

from __future__ import annotations

import base64
import codecs
import re
import zlib
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from hashlib import blake2b
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds of secret, in the order in which findings at the same place are listed: the pattern, the
#: group that is measured, and the fewest characters that it must have.
KINDS = {
    "assign": (
        re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A),
        2,
        6,
    ),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 0, 24),
}
ORDER = list(KINDS)

_URL = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
_UNICODE = re.compile(r"(?:\\u[0-9A-Fa-f]{4})+")
#: Twelve bytes, the shortest assignment with a value that counts, take 16 characters.
_FEWEST = 16
#: Encoders wrap lines, so whole lines of such characters go on with the run.
_BASE64 = re.compile(
    r"""[A-Za-z0-9+/_-]{16,}(?:\r?\n[ \t]*[A-Za-z0-9+/_-]+(?=={0,2}(?:["'<]|[ \t]*(?:\r?\n|\Z))))*={0,2}"""
)
_BREAK = re.compile(r"[/_-]|\s+")

#: Bytes of unpacked data that are scanned at a time, and characters that a piece repeats from the one before.
PIECE, OVERLAP = 2**22, 2**16

SPAN = "array<struct<kind: string, start: int, end: int>>"
_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


class Layer(NamedTuple):
    """A decoded text and where the original has it: all of it in one span, or each character in its own.

    With neither, it is the original. ``goes_on`` marks text that begins in the middle of a longer one.
    """

    text: str
    span: tuple[int, int] | None = None
    starts: np.ndarray | None = None
    ends: np.ndarray | None = None
    goes_on: bool = False

    def origin(self, start: int, end: int) -> tuple[int, int]:
        if self.span:
            return self.span
        if self.starts is None:
            return start, end
        return int(self.starts[start:end].min()), int(self.ends[start:end].max())


def matches(text: str) -> Iterator[tuple[int, int, int]]:
    """Start, number of its kind and end of every secret that stands in ``text`` as it is."""
    for k, (pattern, group, fewest) in enumerate(KINDS.values()):
        for m in pattern.finditer(text):
            if m.end(group) - m.start(group) >= fewest:
                yield m.start(), k, m.end()


def _from_url(run: str) -> str | None:
    try:
        return bytes.fromhex(run.replace("%", "")).decode()
    except UnicodeDecodeError:
        return None


def _from_unicode(run: str) -> str | None:
    try:
        return bytes.fromhex(run.replace("\\u", "")).decode("utf-16-be")
    except UnicodeDecodeError:
        return None


def _is_packed(data: bytes | memoryview) -> bool:
    return data[:2] == b"\x1f\x8b" or data[:1] == b"\x78"


def _in_chunks(raw: memoryview) -> Iterator[bytes]:
    """``raw`` in chunks that grow, so that little is lost on data that turns out to be something else."""
    at, size = 0, 256
    while at < len(raw):
        yield bytes(raw[at : at + size])
        at, size = at + size, min(2 * size, 2**16)


class _Inflated:
    """What the gzip or zlib streams at the start of some data hold, a piece at a time.

    Streams that are cut off or damaged are read as far as they go. ``taken`` counts the bytes that were read, and
    ``whole`` tells whether the last stream had its end.
    """

    def __init__(self, chunks: Iterable[bytes]):
        self.chunks, self.given, self.taken, self.whole = iter(chunks), 0, 0, False

    def _next(self) -> bytes:
        data = next(self.chunks, b"")
        self.given += len(data)
        return data

    def __iter__(self) -> Iterator[bytes]:
        data = self._next()
        while _is_packed(data):
            stream = zlib.decompressobj(47)  # 47: gzip or zlib, as its header says
            while data and not stream.eof:
                before, rest = stream.copy(), data
                try:
                    while part := stream.decompress(rest, PIECE):
                        yield part
                        rest = stream.unconsumed_tail
                except zlib.error:
                    self.whole = False
                    yield from self._up_to_error(before, data)
                    return
                data = stream.unused_data or self._next()
                self.taken = self.given - len(data)
            self.whole = stream.eof

    def _up_to_error(self, stream, data: bytes) -> Iterator[bytes]:
        parts, size = [], 0
        for i in range(len(data)):
            self.taken = self.given - len(data) + i
            try:
                parts.append(stream.decompress(data[i : i + 1]))
            except zlib.error:
                break
            size += len(parts[-1])
            if size > PIECE:
                yield b"".join(parts)
                parts, size = [], 0
        yield b"".join(parts)


def _unpacked(chunks: Iterable[bytes], seen: frozenset[bytes] = frozenset()) -> Iterator[bytes]:
    """The data, decompressed as often as it can be. Some streams decompress to themselves."""
    chunks = iter(chunks)
    first = next(chunks, b"")
    if _is_packed(first) and first not in seen:
        inner = _unpacked(_Inflated(chain([first], chunks)), seen | {first})
        if some := next(inner, b""):
            yield some
            yield from inner
            return
    yield first
    yield from chunks


def _pieces(chunks: Iterable[bytes]) -> Iterator[tuple[str, bool]]:
    """The data as texts, and whether each goes on from the one before, whose end it repeats."""
    decoder = codecs.getincrementaldecoder("utf-8")("replace")
    parts, size, goes_on = [], 0, False
    for chunk in chunks:
        parts.append(decoder.decode(chunk))
        size += len(parts[-1])
        if size >= PIECE:
            text = "".join(parts)
            yield text, goes_on
            parts, size, goes_on = [text[-OVERLAP:]], OVERLAP, True
    yield "".join(parts), goes_on


def _plain(raw: memoryview) -> tuple[str, int]:
    """The text at the start of ``raw`` as it is, and how many bytes it takes."""
    parts, at = [], 0
    for chunk in _in_chunks(raw):
        try:
            text, taken = codecs.utf_8_decode(raw[at : at + len(chunk)], "strict", at + len(chunk) >= len(raw))
        except UnicodeDecodeError as e:
            return "".join([*parts, bytes(raw[at : at + e.start]).decode()]), at + e.start
        parts.append(text)
        at += taken
    if at < len(raw):
        text, taken = _plain(raw[at:])
        return "".join([*parts, text]), at + taken
    return "".join(parts), at


def _bytes(run: str) -> bytes:
    run = run[: len(run) - (len(run) % 4 == 1)]  # a single character more holds no byte
    return base64.b64decode(run + "=" * (-len(run) % 4))


def _from_base64(run: str, goes_on: bool) -> Iterator[tuple[Iterable[tuple[str, bool]], int, int]]:
    """What a run of base64 characters holds, in pieces, and where each content begins and ends.

    A content can begin at the start of the run, of a line, or after a character that also stands in paths
    and names, and ends where the bytes are no longer text. A run that goes on from an earlier piece can begin
    anywhere in a group of four characters.
    """
    body = run.rstrip("=")
    places = None
    starts = [0, *(m.end() for m in _BREAK.finditer(body))]
    if "\n" in body:
        places = [i for i, c in enumerate(body) if not c.isspace()]
        starts = [bisect_left(places, i) for i in starts]
        body = "".join(body.split())
    body = body.replace("-", "+").replace("_", "/")
    decoded: dict[int, memoryview] = {}  # the whole run, by the offset of the four characters that make three bytes
    known: dict[int, int] = {}  # up to where its content was found
    for start in [*starts, *((1, 2, 3) if goes_on else ())]:
        offset = start % 4
        if len(body) - start < _FEWEST or start < known.get(offset, 0):
            continue
        if offset not in decoded:
            decoded[offset] = memoryview(_bytes(body[offset:]))
        raw = decoded[offset][start // 4 * 3 :]
        found = []
        if _is_packed(raw):
            stream = _Inflated(_in_chunks(raw))
            if any([part != b"" for part in stream]):
                found.append((_pieces(_unpacked(_Inflated(_in_chunks(raw)))), stream.taken, stream.whole))
        if _plain(raw[: _FEWEST * 3 // 4 + 3])[1] >= _FEWEST * 3 // 4:
            text, taken = _plain(raw)
            found.append(([(text, False)], taken, True))
        for pieces, taken, whole in found:
            end = start + -(-taken * 4 // 3)
            if whole:
                known[offset] = max(end, known.get(offset, 0))
            last = len(run) if end >= len(body) - 1 else places[end - 1] + 1 if places else end
            yield pieces, places[start] if places else start, last


def _replaced(layer: Layer, pattern: re.Pattern, decode) -> Layer | None:
    """The layer with every run of escapes decoded in place, or None if there is none."""
    runs = [(m.span(), text) for m in pattern.finditer(layer.text) if (text := decode(m[0])) is not None]
    if not runs:
        return None
    texts, at = [], 0
    for (start, end), text in runs:
        texts += layer.text[at:start], text
        at = end
    whole = "".join([*texts, layer.text[at:]])
    if layer.span:
        return layer._replace(text=whole)
    positions = np.arange(len(layer.text) + 1)
    from_start = positions[:-1] if layer.starts is None else layer.starts
    from_end = positions[1:] if layer.ends is None else layer.ends
    starts, ends, at = [], [], 0
    for span, text in runs:
        start, end = layer.origin(*span)
        starts += from_start[at : span[0]], np.full(len(text), start)
        ends += from_end[at : span[0]], np.full(len(text), end)
        at = span[1]
    return Layer(whole, None, np.concatenate([*starts, from_start[at:]]), np.concatenate([*ends, from_end[at:]]))


def _decoded(layer: Layer) -> Iterator[Layer]:
    if "%" in layer.text and (x := _replaced(layer, _URL, _from_url)):
        yield x
    if "\\u" in layer.text and (x := _replaced(layer, _UNICODE, _from_unicode)):
        yield x
    for m in _BASE64.finditer(layer.text):
        for pieces, start, end in _from_base64(m[0], layer.goes_on and m.start() == 0):
            span = layer.origin(m.start() + start, m.start() + end)
            yield from (Layer(text, span, goes_on=goes_on) for text, goes_on in pieces)


def scan(text: str) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]:
    """Secrets that stand in ``text`` as it is, and those together with the ones in its layers."""
    plain = sorted(matches(text))
    found, seen = set(plain), set()
    todo = [_decoded(Layer(text))]  # only the layers that led to the current one are held
    while todo:
        if (layer := next(todo[-1], None)) is None:
            todo.pop()
        elif layer.text:
            place = (blake2b(layer.text.encode(errors="surrogatepass")).digest(), layer.origin(0, len(layer.text)))
            if place in seen:  # a layer that decodes to itself
                continue
            seen.add(place)
            todo.append(_decoded(layer))
            for start, kind, end in matches(layer.text):
                start, end = layer.origin(start, end)
                found.add((start, kind, end))
    return plain, sorted(found)


def _redacted(text: str, spans: list[tuple[int, int, int]], mark: str) -> str:
    parts, at = [], 0
    for start, _, end in spans:
        if start >= at:
            parts += text[at:start], mark
        at = max(at, end)
    return "".join([*parts, text[at:]])


def secret_spans(text: Column) -> Column:
    """A struct of ``plain`` and ``spans``: the secrets of a text column, as ``scan`` finds them.

    Offsets count code points, and ends are exclusive. Null counts as an empty text.
    """

    @F.arrow_udf(f"plain {SPAN}, spans {SPAN}")
    def find(texts: pa.Array) -> pa.Array:
        found = [scan(t or "") for t in texts.to_pylist()]
        columns = [[[{"kind": ORDER[k], "start": a, "end": b} for a, k, b in row[i]] for row in found] for i in (0, 1)]
        return pa.StructArray.from_arrays([pa.array(c, _SPANS) for c in columns], ["plain", "spans"])

    return find(text)


def redact_secrets(docs: DataFrame, text_col: str = "text", mark: str = "[secret]") -> DataFrame:
    """The documents with ``mark`` in place of every secret, encoded ones included.

    All rows and the other columns stay as they are, and so do null texts.
    """

    @F.arrow_udf("string")
    def redact(texts: pa.Array) -> pa.Array:
        return pa.array([t if t is None else _redacted(t, scan(t)[1], mark) for t in texts.to_pylist()], pa.string())

    return docs.withColumn(text_col, redact(F.col(text_col)))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Secrets of every document: ``doc_id``, ``plain`` and ``spans`` (see ``secret_spans``).

    One row for each input row, also for null and empty texts, which have no secrets.
    """
    found = docs.select(F.col(id_col).alias("doc_id"), secret_spans(F.col(text_col)).alias("found"))
    return found.select("doc_id", "found.plain", "found.spans")
