"""Stages of the corpus pipeline on rows whose ids are missing or repeated."""

from __future__ import annotations

import os
import re

from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from orderlens.llm import near_duplicates

ITEM = " ".join(f"w{i}" for i in range(30))
OTHER = " ".join(f"v{i}" for i in range(30))


def test_stages_on_missing_and_repeated_ids(spark, tmp_path):
    rows = [(5, ITEM), (2, ITEM), (2, ITEM), (None, ITEM), (2, OTHER), (None, "alone"), (None, "alone"), (7, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("row_key", F.lit("own"))
    left = corpus_pipeline.one_of_each_group(spark, docs, str(tmp_path))
    assert left.columns == docs.columns
    assert {(r.doc_id, r.text) for r in left.filter("row_key = 'own'").collect()} == {(2, ITEM), (2, OTHER), (None, "alone"), (7, None)} and left.count() == 4

    spark.createDataFrame([(1, ITEM)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    clean = corpus_pipeline.free_of_benchmarks(spark, docs, str(tmp_path))
    assert sorted(r.text or "" for r in clean.collect()) == ["", "alone", "alone", OTHER]


def test_quality_stage_keeps_good_documents(spark, data_root):
    folder = str(data_root / "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    left = corpus_pipeline.good_quality(spark, docs, folder)
    assert left.columns == docs.columns and left.exceptAll(docs).isEmpty()
    kept = {r.doc_id for r in left.select("doc_id").collect()}
    good, poor = ({r.doc_id for r in labels.filter(F.col("quality") == q).collect()} for q in (1, 0))
    assert len(good & kept) > 0.95 * len(good) and len(poor & kept) < 0.05 * len(poor)


def test_secrets_and_tokens_stages(spark, tmp_path):
    """The credentials are made up for this test."""
    docs = spark.createDataFrame([(1, "the password=hunter2hunter2 of old", 34), (2, "clean", 5), (3, None, 0)], "doc_id bigint, text string, n_chars bigint")
    clean = corpus_pipeline.free_of_secrets(spark, docs, str(tmp_path))
    assert [tuple(r) for r in clean.orderBy("doc_id").collect()] == [(1, "the [secret] of old", 19), (2, "clean", 5), (3, None, None)]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for r in corpus_pipeline.tokens(spark, clean, str(tmp_path)).collect():
        text = {1: "the [secret] of old", 2: "clean", 3: ""}[r.doc_id]
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        assert bytes(r.ids) == b"".join(i.to_bytes(4, "little") for i in ids) and (r.n_tokens, r.n_chars) == (len(ids), len(text))


def test_no_task_holds_two_python_processes(spark, tmp_path, monkeypatch):
    python = lambda df: re.findall(r"MapInArrow|ArrowEvalPython|FlatMapGroupsInArrow", df._jdf.queryExecution().executedPlan().toString())
    linked = []
    join = near_duplicates.connected_components
    monkeypatch.setattr(near_duplicates, "connected_components", lambda links: linked.append(python(links)) or join(links))
    docs = spark.createDataFrame([(1, ITEM), (2, f"{ITEM} end"), (3, OTHER)], "doc_id bigint, text string")
    corpus_pipeline.one_of_each_group(spark, docs, str(tmp_path))
    assert linked == [[], []]
    assert len(set(python(corpus_pipeline.tokens(spark, docs, str(tmp_path))))) == 1


def test_whole_run_leaves_only_its_result(spark, data_root):
    result = corpus_pipeline.run(spark, str(data_root / "sf0.01"))
    path = result.select("_metadata.file_path").first()[0].split(":", 1)[1].rsplit("/", 2)
    assert result.count() > 0 and os.listdir(path[0]) == ["tokens"]
