"""Near-duplicate documents: SuperMinHash signatures, banding, exact verification, union-find.

SuperMinHash walks one random permutation of the signature's slots per shingle instead of drawing
a hash per slot. The ranks are correlated, so that estimates vary less, and the walk stops once no
later rank can lower a slot.

Documents with equal shingle sets form a class, which its smallest id stands for. Classes that
share a band meet in a bucket, first as a star around the bucket's smallest id. Only where a bucket
still spans several components are its remaining pairs tried, each with a member from outside the
bucket's largest component. So a large group of near copies costs about one trial per member and
bucket, and still no link between two components is missed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.components import connected_components
from orderlens.llm.wordhash import Words, blocks, mix, sequences, words
from orderlens.sources.storage import shared_root

#: With 28 bands of 4 slots, a pair of similarity 0.8 shares no band once in 2.6 million.
BANDS, ROWS = 28, 4

#: Documents that are compared with one another at a time.
CELL = 256


def shingle_sets(found: Words, size: int) -> list[np.ndarray]:
    """Each text's distinct runs of ``size`` words as sorted hashes.

    A text with fewer words has all of them as its one shingle; one without words has none.
    """
    runs, at = sequences(found, size)
    first = np.searchsorted(at, found.first)
    sets = []
    for i, n in enumerate(np.diff(found.first)):
        if 0 < n < size:
            short = found._replace(first=np.array([0, n]), hashes=found.hashes[found.first[i] :][:n])
            sets.append(sequences(short, int(n))[0])
        else:
            own = np.sort(runs[first[i] : first[i + 1]])
            sets.append(own[np.diff(own, prepend=~own[:1]) != 0])
    return sets


def signatures(sets: list[np.ndarray], slots: int) -> np.ndarray:
    """SuperMinHash signatures, a row for each set; rows of empty sets mean nothing."""
    items = np.concatenate([np.zeros(0, np.uint64), *sets])
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    ranks = np.full((len(sets), slots), np.iinfo(np.uint32).max, dtype=np.uint32)
    order = np.tile(np.arange(slots, dtype=np.uint8), (len(items), 1))
    left = np.arange(len(items))
    for step in range(slots):
        drawn = mix(items[left] + np.uint64((step + 1) * 0x9E3779B97F4A7C15 % 2**64))
        swap = step + (drawn & np.uint64(0xFFFFFFFF)).astype(np.int64) % (slots - step)
        slot = order[left, swap]
        order[left, swap] = order[left, step]
        rank = np.uint32(step << 24) | (drawn >> np.uint64(40)).astype(np.uint32)
        np.minimum.at(ranks.reshape(-1), owner[left] * slots + slot, rank)
        open_sets = ranks.max(axis=1) >= (step + 1) << 24
        left = left[open_sets[owner[left]]]
        if not len(left):
            break
    return ranks


def _band_keys(ranks: np.ndarray, bands: int, rows: int) -> np.ndarray:
    keys = np.tile(np.arange(bands, dtype=np.uint64), (len(ranks), 1))
    for r in range(rows):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + ranks[:, r::rows])
    return keys.view(np.int64)


def _sketch(docs: DataFrame, size: int, bands: int, rows: int) -> DataFrame:
    def sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch["text"], 500_000):
                sets = shingle_sets(words(batch["text"][part], lower=True), size)
                keys = _band_keys(signatures(sets, bands * rows), bands, rows)
                yield pa.RecordBatch.from_pydict(
                    {
                        "id": batch["id"][part],
                        "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                        "same": pa.array([xxhash.xxh3_128_digest(s) if len(s) else None for s in sets], pa.binary()),
                        "keys": pa.array(list(keys), pa.list_(pa.int64())),
                    }
                )

    return docs.mapInArrow(sketch, "id bigint, n_shingles bigint, same binary, keys array<bigint>")


def _similar(a: list[np.ndarray], b: list[np.ndarray], percent: int, wanted: np.ndarray) -> np.ndarray:
    """Which of the wanted pairs of sets from ``a`` (rows) and ``b`` (columns) are similar enough.

    Members are counted exactly: pair by pair for a few pairs, else as a product of matrices.
    """
    sizes = np.add.outer([len(s) for s in a], [len(s) for s in b])
    if wanted.sum() <= 8:
        both = np.zeros(wanted.shape, dtype=np.int64)
        for i, j in np.argwhere(wanted):
            both[i, j] = len(np.intersect1d(a[i], b[j], assume_unique=True))
        return wanted & (100 * both >= percent * (sizes - both))
    shared = np.intersect1d(np.concatenate(a), np.concatenate(b))
    both = np.zeros((len(a), len(b)), dtype=np.float32)
    for at in range(0, len(shared), 8192):
        some = shared[at : at + 8192]
        held = [np.stack([np.isin(some, s, assume_unique=True) for s in sets]).astype(np.float32) for sets in (a, b)]
        both += held[0] @ held[1].T
    return wanted & (100 * both >= percent * (sizes - both))


def _star_links(stars: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs of ``stars`` whose full shingle sets are similar enough."""

    def verify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similar = []
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                low, high = (shingle_sets(words(part[c], lower=True), size) for c in ("low_text", "high_text"))
                for a, b in zip(low, high, strict=True):
                    shared = len(np.intersect1d(a, b, assume_unique=True))
                    similar.append(100 * shared >= percent * (len(a) + len(b) - shared))
            yield batch.select(["low", "high"]).filter(pa.array(similar, pa.bool_()))

    return (
        stars.join(docs.select(F.col("id").alias("high"), F.col("text").alias("high_text")), "high")
        .join(docs.select(F.col("id").alias("low"), F.col("text").alias("low_text")), "low")
        .select("low", "high", "low_text", "high_text")
        .mapInArrow(verify, "low bigint, high bigint")
    )


def _other_links(members: DataFrame, component_of: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Links between different components that meet in a bucket.

    Members are dealt into cells of about ``CELL`` documents. A cell from outside the bucket's
    largest component is compared with every cell of the bucket, and a row goes out only for two
    components that are linked, not for each pair that was tried.
    """
    placed = members.join(component_of.withColumnRenamed("node", "id"), "id", "left").select(
        "key", "id", F.coalesce("component", "id").alias("component")
    )
    sizes = placed.groupBy("key", "component").count()
    mixed = (
        sizes.groupBy("key")
        .agg(F.max_by("component", "count").alias("largest"), F.sum("count").alias("n"), F.count("*").alias("parts"))
        .filter("parts > 1")
    )
    cells = (
        placed.join(mixed, "key")
        .withColumn("outside", F.col("component") != F.col("largest"))
        .withColumn("cell", F.pmod(F.xxhash64("id"), F.ceil(F.col("n") / CELL)))
        .join(docs, "id")
        .groupBy("key", "outside", "cell")
        .agg(F.collect_list(F.struct("id", "component", "text")).alias("docs"))
    )
    tries = (
        cells.filter("outside")
        .select("key", F.col("cell").alias("from_cell"), F.col("docs").alias("from_docs"))
        .join(cells, "key")
        .filter("not outside or cell >= from_cell")
        .select("from_docs", "docs")
    )

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[tuple[int, int], tuple[int, int]] = {}
            for at in range(0, len(batch), 32):  # split the texts of several rows at a time
                sides = []
                for column in ("from_docs", "docs"):
                    part = batch[column].slice(at, 32)
                    ids, parts, texts = part.flatten().flatten()
                    ends = np.cumsum([0, *part.value_lengths().to_pylist()])
                    sides.append((ids.to_numpy(), parts.to_numpy(), shingle_sets(words(texts, lower=True), size), ends))
                for row in range(min(32, len(batch) - at)):
                    (id_a, part_a, sets_a), (id_b, part_b, sets_b) = ([x[e[row] : e[row + 1]] for x in s] for *s, e in sides)
                    apart = np.not_equal.outer(part_a, part_b)
                    for i, j in np.argwhere(_similar(sets_a, sets_b, percent, apart)):
                        found[part_a[i], part_b[j]] = id_a[i], id_b[j]
            yield pa.RecordBatch.from_pydict({k: pa.array([x[i] for x in found.values()], pa.int64()) for i, k in enumerate(("low", "high"))})

    return tries.mapInArrow(compare, "low bigint, high bigint")


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 5,
    min_percent: int = 80,
    bands: int = BANDS,
    rows: int = ROWS,
) -> DataFrame:
    """Group documents whose sets of word shingles have a Jaccard similarity of ``min_percent`` or more.

    Returns a row for each input row: ``doc_id``, ``n_shingles`` (size of its set), ``component_id``
    (the smallest id reachable over such links, itself included) and ``kept`` (whether it stands for
    its component). Words are split at ASCII white space, with A-Z lower-cased; a text with fewer
    words than a shingle has all of them as its one shingle.

    Texts that are null or have no words are linked with nothing. Rows that repeat an id are one
    document. A row without an id joins the component of an equal text, but never stands for one;
    without an equal text that has an id, its ``component_id`` is null and it is kept.
    """
    spark = docs.sparkSession
    shared_root(spark)
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketches = _sketch(docs, shingle_words, bands, rows).checkpoint()

    classes = sketches.filter("same is not null").groupBy("same").agg(F.min("id").alias("first"))
    first = sketches.filter("same is not null and id is not null").join(
        classes.select(F.col("first").alias("id"), "same"), ["id", "same"], "left_semi"
    )
    keyed = first.select("id", F.explode("keys").alias("key"))
    buckets = keyed.groupBy("key").agg(F.min("id").alias("hub"), F.max("id").alias("last")).filter("hub < last")
    members = keyed.join(buckets.select("key", "hub"), "key").checkpoint()

    stars = members.filter("id > hub").select(F.col("hub").alias("low"), F.col("id").alias("high")).distinct().checkpoint()
    links = _star_links(stars, docs, shingle_words, min_percent).checkpoint()
    # Stored, as a task that compared texts and went on to join links would hold two Python processes at once.
    others = _other_links(members, connected_components(links), docs, shingle_words, min_percent).checkpoint()
    component_of = connected_components(links.union(others))

    component = F.coalesce("component", "first", "id")
    return (
        sketches.drop("keys")
        .join(classes, "same", "left")
        .join(component_of.withColumnRenamed("node", "first"), "first", "left")
        .select(
            F.col("id").alias("doc_id"),
            "n_shingles",
            component.alias("component_id"),
            F.coalesce(F.col("id") == component, component.isNull()).alias("kept"),
        )
    )
