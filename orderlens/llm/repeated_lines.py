"""Lines that an earlier document already has, such as menus, notices and licence headers.

Every line is a 128-bit hash with its document and position. The hashes are partitioned by range and
sorted by document and position, so the first occurrence of each passes by first and marks all later
ones. What comes back isn't text but a bitmap for each document of the lines that stay, compressed to runs.

A line that a third of all documents have must not end in one task. So documents are dealt to about as many
pieces as the square root of the number of lines. The first pass finds the first document of each line within
a piece, and the second among those: neither sees more than one row in a piece, or one for each piece.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.sources.storage import shared_root

_SPACES = " \t\n\x0b\x0c\r"


def _line_key(line: Column) -> Column:
    """The line without white space at its ends, with A-Z lower-cased. Other letters keep their case."""
    line = F.btrim(line, F.lit(_SPACES))
    plain = F.octet_length(line) == F.char_length(line)
    return F.when(plain, F.lower(line)).otherwise(F.translate(line, string.ascii_uppercase, string.ascii_lowercase))


def _is_later(*within: str) -> Column:
    """Whether an earlier document has the same line, among the rows that agree in ``within``."""
    order = Window.partitionBy("hash_1", "hash_2", *within).orderBy(F.asc_nulls_last("doc_id"), "row_key", "position")
    first = F.first(F.struct("doc_id", "row_key")).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return ~F.struct("doc_id", "row_key").eqNullSafe(first)


def line_bitmaps(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 10) -> DataFrame:
    """For each document the lines that no document with a smaller id has.

    Lines are compared without white space at their ends and with A-Z lower-cased. Those shorter than
    ``min_chars`` then always stay. A line that a document repeats stays wherever it is the first to have it.

    Returns ``doc_id``, ``text`` as it was, ``n_lines``, ``n_dropped`` and ``kept``: the bitmap as runs, each
    with its ``first`` line (from 0) and number of ``lines``. :func:`kept_text` applies it. Plans that don't use
    ``text`` don't move it.

    A null or empty text is one empty line. Documents without an id count as later than all others. Rows that
    share an id but not their text are different documents, in a fixed order; exactly repeated rows are one
    document, and each gets the same bitmap.
    """
    shared_root(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.xxhash64(id_col, text).alias("row_key"))
    lines = F.split(F.coalesce("text", F.lit("")), "\n")
    found = docs.select("doc_id", "row_key", F.posexplode(lines).alias("position", "line")).withColumn("line", _line_key(F.col("line")))
    hashes = F.xxhash64("line").alias("hash_1"), F.xxhash64(F.lit(1), "line").alias("hash_2")
    found = found.filter(F.char_length("line") >= min_chars).select("doc_id", "row_key", "position", *hashes).checkpoint()

    pieces = math.isqrt(found.count()) + 1
    dealt = found.withColumn("piece", F.pmod("row_key", F.lit(pieces))).repartitionByRange("hash_1", "hash_2", "piece")
    # Lines that are later within their piece stay there; the others meet in piece -1.
    dealt = dealt.withColumn("piece", F.when(_is_later("piece"), F.col("piece")).otherwise(-1))
    later = dealt.withColumn("later", _is_later("piece")).filter("later or piece >= 0")
    dropped = later.groupBy("doc_id", "row_key").agg(F.array_sort(F.collect_set("position")).alias("dropped"))

    dropped = dropped.select(F.col("doc_id").alias("id"), F.col("row_key").alias("key"), "dropped")
    counted = docs.withColumn("n_lines", F.size(lines))
    same = (counted["row_key"] == dropped["key"]) & counted["doc_id"].eqNullSafe(dropped["id"])
    marked = counted.join(dropped, same, "left").withColumn("dropped", F.coalesce("dropped", F.array().cast("array<int>")))
    starts = F.concat(F.array(F.lit(0)), F.transform("dropped", lambda x: x + 1))
    ends = F.concat("dropped", F.array("n_lines"))
    runs = F.zip_with(starts, ends, lambda a, b: F.struct(a.alias("first"), (b - a).alias("lines")))
    return marked.select(
        "doc_id",
        "text",
        F.col("n_lines").cast("long").alias("n_lines"),
        F.size("dropped").cast("long").alias("n_dropped"),
        F.filter(runs, lambda r: r["lines"] > 0).alias("kept"),
    )


def kept_text(text: Column | str, kept: Column | str) -> Column:
    """The lines of ``text`` that a bitmap of :func:`line_bitmaps` keeps. A null text becomes an empty one."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    joined = lambda lines: F.array_join(F.flatten(F.transform(kept, lambda r: F.slice(lines, r["first"] + 1, r["lines"]))), "\n")
    return F.transform(F.array(F.split(text, "\n")), joined)[0]  # an array of one, so that the text is split once
