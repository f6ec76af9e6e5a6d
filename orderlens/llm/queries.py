"""Corpus jobs over the tables of a data folder, each as ``job(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.bpe import bpe_decode, bpe_encode, load_bpe
from orderlens.llm.chat_format import format_chats
from orderlens.llm.decontamination import find_leaks
from orderlens.llm.lexical_search import rank_documents
from orderlens.llm.near_duplicates import near_duplicates
from orderlens.llm.quality import quality_of, train_quality
from orderlens.llm.repeated_lines import kept_text, line_bitmaps
from orderlens.llm.repeated_spans import without_repeated_spans
from orderlens.llm.secret_scan import find_secrets
from orderlens.llm.toxicity import score_toxicity, train_toxicity
from orderlens.llm.url_filter import Entry, filter_urls
from orderlens.llm.vector_search import top_k_products
from orderlens.llm.whitening import whiten
from orderlens.sources.tables import read_table

#: URL rules of the crawl: a host with the start of a path, and what becomes of such pages.
URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
#: Sites that are blocked unless a rule allows a page of theirs, each under three top-level domains.
BLOCKED_SITES = ("adult-x", "ads-track", "casino-win", "cheap-pills", "free-bets", "spam-farm")


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the passage."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind and their places."""
    found = find_secrets(read_table(spark, data_dir, "documents"))
    count = lambda kind: F.size(F.filter("plain", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    places = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id", *map(count, ("assign", "access", "hex")), _sha256(places("plain")).alias("base_sha256"), places("spans").alias("spans")
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, on shingles of four words."""
    return near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=4)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches, among all vectors, of every hundredth one."""
    vectors = read_table(spark, data_dir, "embeddings")
    return top_k_products(vectors, vectors.filter("vec_id % 100 = 0"))


def chat_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All conversations as training texts."""
    return format_chats(read_table(spark, data_dir, "conversations"))


def quality_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grades from 0 (poor) over 1 (readable, but toxic) to 2 (good): those of ``labels``."""
    grade = F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).when(F.col("toxic") == 0, 2)
    return read_table(spark, data_dir, "labels").select("doc_id", grade.alias("label"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected grade of every document, and whether it is more likely than not above the lowest."""
    docs = read_table(spark, data_dir, "documents")
    model = train_quality(docs, quality_ratings(spark, data_dir))
    rated = docs.select("doc_id", quality_of(F.col("text"), model).alias("rated"))
    readable = F.get("rated.reaches", F.lit(0))
    return rated.select(
        "doc_id",
        F.col("rated.expected").alias("expected_grade"),
        readable.alias("readable"),
        F.coalesce(readable >= 0.5, F.lit(True)).alias("kept"),
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages that an earlier one has."""
    left = without_repeated_spans(read_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", _sha256(F.col("text")).alias("kept_sha256"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document. A fifth of the labels is held out, to measure the model with."""
    docs, labels = (read_table(spark, data_dir, t) for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = train_toxicity(docs, labels.filter(~held_out).select("doc_id", F.col("toxic").alias("label")))
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of every document, with digests of its tokens and of the text they decode to."""
    bpe = load_bpe(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoded = bpe_encode(read_table(spark, data_dir, "documents"), bpe)
    return encoded.select(
        "doc_id",
        F.floor(F.octet_length("ids") / 4).alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        _sha256(bpe_decode(bpe, F.col("ids"))).alias("decoded_sha256"),
    )


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page of the crawl may be used, by its URL."""
    entries = [Entry(text, verdict) for text, verdict in URL_RULES.items()]
    entries += [Entry(f"{site}.example.{top}", "block", is_rule=False) for site in BLOCKED_SITES for top in ("com", "net", "org")]
    return filter_urls(read_table(spark, data_dir, "pages"), entries)


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without lines that an earlier one has."""
    bitmaps = line_bitmaps(read_table(spark, data_dir, "documents"))
    return bitmaps.select("doc_id", "n_lines", "n_dropped", _sha256(kept_text("text", "kept")).alias("kept_sha256"))


def documents_for_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best, by their terms."""
    return rank_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector along the eight directions in which all vary most, a row for each."""
    rows = whiten(read_table(spark, data_dir, "embeddings"), offset=100_000)
    return rows.select("*", F.posexplode("whitened").alias("at", "value")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        "n",
        F.expr("try_cast(deviation as bigint)").alias("deviation"),
        F.col("value").alias("whitened"),
        F.get("explained", "at").alias("explained"),
        "identity_error",
    )


def _sha256(text: str | Column) -> Column:
    return F.sha2(F.encode(text, "UTF-8"), 256)
