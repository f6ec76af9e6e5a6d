"""From raw documents to tokens: the corpus is filtered, deduplicated, cleaned and encoded.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame. Its result is written before the
next stage reads it, so a stage that fails starts from files. All stages but the last return documents
with the columns that they got.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.bpe import bpe_decode, bpe_encode, load_bpe
from orderlens.llm.decontamination import find_leaks
from orderlens.llm.near_duplicates import near_duplicates
from orderlens.llm.quality import above_lowest, train_quality
from orderlens.llm.queries import quality_ratings
from orderlens.llm.secret_scan import redact_secrets
from orderlens.sources.storage import shared_root
from orderlens.sources.tables import read_table
from orderlens.streaming.io import remove_own


def _keyed(docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents with a key made of id and text, since ids can be missing or repeated, and the key's name."""
    key = "row_key"
    while key in docs.columns:
        key += "_"
    return docs.withColumn(key, F.xxhash64("doc_id", "text")), key


def _without(docs: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The keyed documents whose key isn't in the first column of ``keys``, without their keys."""
    keys = keys.select(F.col(keys.columns[0]).alias("dropped")).distinct()
    return docs.join(keys, docs[key] == keys["dropped"], "left_anti").drop(key)


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are likelier than not of the lowest grade."""
    model = train_quality(docs, quality_ratings(spark, data_dir))
    return docs.filter(above_lowest(docs["text"], model))


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates, and one of repeated rows."""
    docs, key = _keyed(docs)
    rows = docs.groupBy(F.col(key).alias("row_key")).agg(F.min("doc_id").alias("id"), F.count("*").alias("copies")).checkpoint()
    groups = near_duplicates(docs, key).select(F.col("doc_id").alias("row_key"), "component_id").distinct()
    first = F.min(F.struct(F.col("id").isNull(), "id", "row_key"))["row_key"].alias("row_key")
    kept = rows.join(groups, "row_key").groupBy("component_id").agg(first)
    dropped = rows.join(kept, "row_key", "left_anti").select("row_key").checkpoint()
    repeated = rows.filter("copies > 1").select(F.col("row_key").alias(key))
    if repeated.isEmpty():
        return _without(docs, dropped, key)
    once = docs.join(repeated, key, "left_semi").dropDuplicates(["doc_id", "text"])
    return _without(docs, dropped.union(repeated), key).unionByName(_without(once, dropped, key))


def free_of_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    docs, key = _keyed(docs)
    return _without(docs, find_leaks(docs, read_table(spark, data_dir, "benchmark"), key), key)


def free_of_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets, also encoded ones, by a mark."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode every document; ``n_chars`` is the length of what the tokens decode to.

    The tokens are stored before they are decoded, so that no task holds two Python processes with a vocabulary each.
    """
    shared_root(spark)
    bpe = load_bpe(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoded = bpe_encode(docs, bpe).checkpoint()
    encoded = encoded.withColumn("n_chars", F.length(bpe_decode(bpe, F.col("ids"))).cast("long"))
    return encoded.select("doc_id", F.floor(F.octet_length("ids") / 4).alias("n_tokens"), "n_chars", "ids")


STAGES = [
    ("quality", good_quality),
    ("near_duplicates", one_of_each_group),
    ("benchmarks", free_of_benchmarks),
    ("secrets", free_of_secrets),
    ("tokens", tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the tokens.

    What a stage wrote is removed as soon as the next one is done with it.
    """
    folder = f"{shared_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, data_dir, "documents")
    before = None
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        if before:
            remove_own(spark, before)
        before = f"{folder}/{name}"
    return docs
