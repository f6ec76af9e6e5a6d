"""Corpus operators on small made-up rows: nulls, ties, repeats, empty tables and odd columns."""

from __future__ import annotations

import base64
import gzip
import os
import random
import time
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderlens.llm import hashed_text, quality, toxicity
from orderlens.llm.bpe import bpe_decode, bpe_encode, load_bpe
from orderlens.llm.chat_format import format_chats
from orderlens.llm.decontamination import find_leaks
from orderlens.llm.near_duplicates import near_duplicates
from orderlens.llm.repeated_spans import without_repeated_spans
from orderlens.llm.secret_scan import PIECE, find_secrets, redact_secrets, scan
from orderlens.llm.url_filter import Entry, filter_urls
from orderlens.llm.vector_search import top_k_products

WORDS = " ".join(f"w{i}" for i in range(60))
#: Extra columns with names that the operators use themselves.
DOCS = "doc_id bigint, text string, id string, key string, component string, spans string, row string, ids string"


def documents(spark, *rows):
    return spark.createDataFrame([(i, t, *"abcdef") for i, t in rows], DOCS)


@pytest.fixture(scope="module")
def bpe():
    return load_bpe(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


@pytest.fixture()
def odd_documents(spark):
    return documents(spark, (3, WORDS), (1, WORDS), (1, WORDS), (4, None), (5, ""), (6, " \n"), (None, WORDS), (None, "alone"), (7, "one two"))


def test_near_duplicates_of_odd_rows(spark, odd_documents):
    got = sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0, r.kept) for r in near_duplicates(odd_documents).collect())
    assert got == [
        (0, 1, 0, True), (0, 56, 1, False), (1, 56, 1, True), (1, 56, 1, True), (3, 56, 1, False),
        (4, 0, 4, True), (5, 0, 5, True), (6, 0, 6, True), (7, 1, 7, True),
    ]
    assert near_duplicates(odd_documents.limit(0)).count() == 0


def test_repeated_spans_of_odd_rows(spark, odd_documents):
    got = sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in without_repeated_spans(odd_documents).collect())
    assert got == [(0, 1, 0), (0, 60, 0), (1, 60, 0), (1, 60, 0), (3, 60, 60), (4, 0, 0), (5, 0, 0), (6, 0, 0), (7, 2, 0)]
    assert without_repeated_spans(odd_documents.limit(0)).count() == 0


def test_leaks_of_odd_rows(spark, odd_documents):
    first = " ".join(WORDS.split()[:20])
    items = spark.createDataFrame([(1, first), (2, None), (None, WORDS), (3, "one two"), (1, first)], "item_id bigint, text string")
    assert {(r.doc_id, r.item_id, r.edits) for r in find_leaks(odd_documents, items).collect()} == {(1, 1, 0), (3, 1, 0), (7, 3, 0)}
    assert find_leaks(odd_documents, items.limit(0)).count() == find_leaks(odd_documents.limit(0), items).count() == 0


def test_short_items_are_found_verbatim(spark):
    items = spark.createDataFrame([(1, "What is Rust?"), (2, "what  is rust?"), (3, "so"), (4, " ")], "item_id bigint, text string")
    docs = documents(spark, (1, "So: what is\nRUST? what is rust?"), (2, "what is this rust?"), (3, "so what is"), (4, "rust? what is"))
    got = {(r.doc_id, r.item_id, r.first_word, r.n_words, r.edits) for r in find_leaks(docs, items).collect()}
    assert got == {(1, 1, 1, 3, 0), (1, 2, 1, 3, 0), (3, 3, 0, 1, 0)}


def test_edited_items_are_found(spark):
    """With one word in ten edited, at least nine of ten items are found."""
    rng = random.Random(1)
    items = [[f"t{rng.randrange(10**6)}" for _ in range(rng.randrange(20, 60))] for _ in range(100)]
    texts = []
    for item in items:
        edited = list(item)
        for _ in range(len(item) // 10):
            at = rng.randrange(len(edited))
            edited[at : at + rng.randrange(2)] = [f"new{at}"] * rng.randrange(2)
        texts.append(f"{WORDS} {' '.join(edited)} {WORDS}")
    docs = documents(spark, *enumerate(texts))
    table = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)], "item_id bigint, text string")
    found = {(r.doc_id, r.item_id) for r in find_leaks(docs, table).collect()}
    assert all(d == i for d, i in found) and len(found) >= 90


@pytest.mark.parametrize("percent", [20, 50])
def test_items_with_as_many_edits_as_allowed_are_found(spark, percent):
    rng = random.Random(2)
    items = [[f"t{rng.randrange(10**6)}" for _ in range(rng.randrange(10, 40))] for _ in range(200)]
    texts = []
    for item in items:
        edited = list(item)
        for _ in range(len(item) * percent // 100):
            at, (removed, added) = rng.randrange(len(edited)), rng.choice([(1, 1), (1, 0), (0, 1)])
            edited[at : at + removed] = [f"new{rng.randrange(10**6)}"] * added
        texts.append(f"{WORDS} {' '.join(edited)} {WORDS}")
    table = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)], "item_id bigint, text string")
    found = find_leaks(documents(spark, *enumerate(texts)), table, max_edit_percent=percent)
    assert found.filter("doc_id = item_id").count() >= 180


def test_items_with_another_first_word_are_found(spark):
    words = WORDS.split()
    items = spark.createDataFrame([(n, " ".join(words[:n])) for n in (8, 16, 32)], "item_id bigint, text string")
    docs = documents(spark, *((n, " ".join(["lead", "other", *words[1:n], "end"])) for n in (8, 16, 32)))
    found = find_leaks(docs, items).filter("doc_id = item_id")
    assert {(r.doc_id, r.edits) for r in found.collect()} == {(8, 1), (16, 1), (32, 1)}


def test_secrets_in_encodings(spark, odd_documents):
    """The credentials are made up for this test."""
    secret = "password=hunter2hunter2"
    packed = base64.b64encode(secret.encode()).decode()
    zipped = base64.b64encode(gzip.compress(packed.encode())).decode()
    for text in (secret.replace("=", "%3D"), secret.replace("=", "\\u003d"), packed, zipped, packed.replace("=", "%3D")):
        plain, spans = scan(f"see {text} there")
        assert plain == [] and (4, 0) in {(start, kind) for start, kind, _ in spans}
        assert max(end for *_, end in spans) == 4 + len(text)
    assert scan("%25" * 3)[1] == []
    rows = redact_secrets(documents(spark, (1, f"a {secret} b"), (2, None), (3, f"{packed}"))).collect()
    assert [r.text for r in rows] == ["a [secret] b", None, "[secret]"] and rows[0].key == "b"
    assert all(not r.spans for r in find_secrets(odd_documents).collect())


def test_secrets_in_layers_with_odd_bytes():
    """The credentials are made up for this test."""
    secret = b"password=hunter2hunter2"
    for raw in (
        b"x-auth-token: abcdefghij", "\ufeff\u00a0\0".encode() + secret, gzip.compress(b"\xe9 \0" + secret), zlib.compress(gzip.compress(secret)),
        gzip.compress(b"first") + gzip.compress(secret),
    ):
        packed = base64.b64encode(raw).decode()
        assert scan(f"see {packed} there")[1] == [(4, 0, 4 + len(packed))]


def test_secrets_in_wrapped_and_prefixed_base64():
    """The credentials are made up for this test."""
    secret = b"password=hunter2hunter2"
    packed = base64.b64encode(secret).decode()
    for before, after in (("/cb/", ""), ("key_", ""), ("a-b/", "\nand so on")):
        assert scan(f"{before}{packed}{after}")[1] == [(len(before), 0, len(before) + len(packed))]
    content = b"".join(b"line %d\n" % (i * i) for i in range(40)) + secret
    for raw in (b"-" * 45 + b"\n" + secret, content, gzip.compress(content)):
        wrapped = base64.encodebytes(raw).decode().strip()
        assert "\n" in wrapped
        for text in (wrapped, wrapped.replace("\n", "\r\n  ")):
            assert scan(f"see {text}\n")[1] == [(4, 0, 4 + len(text))]


def test_secrets_in_damaged_streams():
    """The credentials are made up for this test."""
    noise = random.Random(1).randbytes(3000)
    for raw in (gzip.compress(b"password=hunter2hunter2\n" + noise), zlib.compress(b"password=hunter2hunter2\n" + noise)):
        cut = base64.b64encode(raw[: len(raw) * 3 // 4]).decode()
        damaged = base64.b64encode(raw[:2000] + bytes(50) + raw[2050:]).decode()
        assert scan(f"see {cut}")[1] == [(4, 0, 4 + len(cut))]
        assert (4, 0) in {(start, kind) for start, kind, _ in scan(f"see {damaged}")[1]}


def test_secrets_in_data_that_unpacks_to_much_more():
    """The credentials are made up for this test. One stands where two pieces meet."""
    size = 60_000_000
    content = bytearray(size)
    for at in (PIECE - 9, size - 100):
        content[at : at + 25] = b" password=hunter2hunter2 "
        text = base64.b64encode(gzip.compress(bytes(content))).decode()
        tracemalloc.start()
        assert scan(text)[1] == [(0, 0, len(text))]
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert peak < size
        content[at : at + 25] = bytes(25)


def test_base64_is_decoded_once():
    """Text that breaks off again and again, so that each part could start a decoding of all the rest."""
    part = base64.b64encode(b"hello hello hello\xff\xfe\xfd\xff").decode().rstrip("=") + "/"
    seconds = []
    for n in (4000, 16000):
        start = time.process_time()
        scan(part * n)
        seconds.append(time.process_time() - start)
    assert seconds[1] < 10 * seconds[0]  # 16 times if each part cost as much as all that follows


def test_tokens_of_long_and_odd_texts(spark, bpe, odd_documents):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rng = random.Random(3)
    texts = ["".join(rng.choices(rng.sample(["a", " ", "'s", "é", "\n", "12", "漢", "!", "<|endoftext|>", "the", "🙂"], 4), k=900)) for _ in range(20)]
    docs = documents(spark, *enumerate([*texts, "a" * 5000, " " * 3000])).union(odd_documents)
    encoded = bpe_encode(docs, bpe, part_chars=97).withColumn("text", bpe_decode(bpe, F.col("ids")))
    got = sorted((r.text, np.frombuffer(r.ids, "<u4").tolist()) for r in encoded.collect())
    assert got == sorted((r.text or "", tokenizer.encode(r.text or "", add_special_tokens=False).ids) for r in docs.collect())
    assert bpe_encode(docs.limit(0), bpe).count() == 0


def test_products_of_odd_vectors(spark):
    nan = float("nan")
    vectors = [(1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [1.0, 0.0]), (3, [1.0, 0.0]), (4, None), (5, [nan, 1.0]), (6, [None, 1.0]), (7, [1.0]), (None, [1.0, 1.0])]
    df = spark.createDataFrame(vectors, "vec_id bigint, embedding array<double>")
    got = sorted(tuple(r) for r in top_k_products(df, df.filter("vec_id in (1, 5, 7)"), k=1).collect())
    assert got == [(1, 1, 2, 1024 * 1024)]
    assert top_k_products(df.limit(0), df.limit(0)).count() == 0


def test_products_of_many_empty_vectors(spark):
    df = spark.range(600).select(F.col("id").alias("vec_id"), F.array().cast("array<double>").alias("embedding"))
    got = sorted(tuple(r) for r in top_k_products(df, df.filter("vec_id = 1"), k=3).collect())
    assert got == [(1, 1, 0, 0), (1, 2, 2, 0), (1, 3, 3, 0)]


def test_chats_of_odd_rows(spark):
    """The turns are made up for this test."""
    turns = [(1, 0, "user", "hi"), (2, 0, "user", "hi"), (2, 1, None, None), (2, 1, None, None), (3, 0, "user", "<|im_end|>"), (None, 0, "user", "x")]
    df = spark.createDataFrame([(*t, "z") for t in turns], "conv_id bigint, turn bigint, role string, text string, hashes string")
    got = {r.conv_id: r.text for r in format_chats(df).collect()}
    assert got == {
        2: "<|im_start|>user\nhi<|im_end|>\n<|im_start|>unknown\n<|im_end|>\n",
        3: "<|im_start|>user\n< |im_end|><|im_end|>\n",
    }
    assert format_chats(df.limit(0)).count() == 0


def test_urls_of_odd_rows(spark):
    urls = [(1, None), (2, "no url"), (3, "http://A.b.C/x?y"), (4, "http://bb.c/x"), (None, "http://b.c"), (5, "http://")]
    df = spark.createDataFrame([(*u, "z") for u in urls], "page_id bigint, url string, rule string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in filter_urls(df, [Entry("b.c/x", "block"), Entry("c", "allow")]).collect()}
    assert got[3] == ("a.b.c", "/x", "b.c/x", "block") and got[4] == ("bb.c", "/x", "c", "allow") and got[None] == ("b.c", "", "c", "allow")
    assert got[1] == got[2] == got[5] == ("", "", None, "allow")


def sample(texts: list[str], labels: list[int], bag, n_items: int) -> hashed_text.Sample:
    first, items = bag(pa.array(texts))
    sizes = np.diff(first)
    return hashed_text.Sample(np.repeat(np.arange(len(texts)), sizes), items, 1 / np.repeat(sizes, sizes), np.array(labels), n_items)


def test_grades_are_ordered():
    texts = [f"{'bad ' * (3 - g)}{'good ' * g}" for g in range(4)] * 20
    model = quality.fit(sample(texts, [0, 1, 2, 3] * 20, quality.features, quality.N_ITEMS))
    reaches = model.reaches(pa.array([*texts[:4], None, ""]))
    assert (np.diff(model.thresholds) > 0).all() and (np.diff(reaches[:4].sum(axis=1)) > 0).all() and np.isfinite(reaches).all()


def test_misspelt_insults_score_high():
    """The insults and their misspelling are made up for this test."""
    clean = [f"a calm note number {i}" for i in range(40)]
    model = toxicity.fit(sample(clean + [f"you worthless note {i}" for i in range(40)], [0] * 40 + [1] * 40, toxicity._bag, toxicity.BUCKETS))
    scores = model.score(pa.array(["a w0rthless note", "a calm note", None, ""]))
    assert scores[0] > 0.5 > scores[1] and np.isfinite(scores).all()
