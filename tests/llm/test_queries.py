"""Every corpus job against a plain Python version, on whole tables."""

from __future__ import annotations

import hashlib
import math
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from orderlens.llm import queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root) -> str:
    return str(data_root / request.param)


def table(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def rows(df) -> Counter:
    return Counter(tuple(r) for r in df.collect())


def sha256(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def components(sets: dict[int, frozenset]) -> dict[int, int]:
    """Smallest id that each set is linked with, by counting shared members of every pair."""
    holders, shared = defaultdict(list), Counter()
    for i, s in sets.items():
        for x in s:
            holders[x].append(i)
    for ids in holders.values():
        shared.update((a, b) for a in ids for b in ids if a < b)
    top = {i: i for i in sets}

    def root(x):
        while top[x] != x:
            x = top[x]
        return x

    for (a, b), n in shared.items():
        if 100 * n >= 80 * (len(sets[a]) + len(sets[b]) - n):
            a, b = root(a), root(b)
            top[max(a, b)] = min(a, b)
    return {i: root(i) for i in sets}


def test_near_duplicates(spark, folder):
    sets = {}
    for d in table(folder, "documents"):
        w = WORD.findall((d["text"] or "").translate(LOWER))
        sets[d["doc_id"]] = frozenset(tuple(w[i : i + 4]) for i in range(max(1, len(w) - 3))) if w else frozenset()
    want = Counter((i, len(sets[i]), c, i == c) for i, c in components(sets).items())
    assert rows(queries.near_duplicate_documents(spark, folder)) == want


def test_secrets(spark, folder):
    patterns = {
        "assign": r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]{1,})""",
        "access": r"AKIA[A-Z0-9]+",
        "hex": r"[0-9a-f]+",
    }
    want = Counter()
    for d in table(folder, "documents"):
        found = []
        for k, (kind, p) in enumerate(patterns.items()):
            for m in re.finditer(p, d["text"] or ""):
                if len(m[2] if kind == "assign" else m[0]) >= (6, 20, 24)[k]:
                    found.append((m.start(), k, m.end()))
        counts = Counter(k for _, k, _ in found)
        text = ",".join(f"{list(patterns)[k]}:{a}:{b}" for a, k, b in sorted(found))
        want[d["doc_id"], counts[0], counts[1], counts[2], sha256(text), text] += 1
    assert rows(queries.document_secrets(spark, folder)) == want  # these texts hide no secrets in encodings


def test_nearest_vectors(spark, folder):
    vectors = {}
    for v in table(folder, "embeddings"):
        x = v["embedding"]
        if x is not None and all(c is not None and math.isfinite(c) for c in x):
            vectors[v["vec_id"]] = np.floor(np.array(x, dtype=np.float64) * 1024).astype(np.int64)
    want = Counter()
    for q in (i for i in vectors if i % 100 == 0):
        best = sorted((-int(vectors[q] @ v), i) for i, v in vectors.items() if i != q)[:10]
        want.update((q, r, i, -s) for r, (s, i) in enumerate(best, 1))
    assert rows(queries.nearest_vectors(spark, folder)) == want


def test_documents_without_repeats(spark, folder):
    texts = {d["doc_id"]: WORD.findall(d["text"] or "") for d in table(folder, "documents")}
    first = {}
    for i in sorted(texts):
        for at in range(len(texts[i]) - 12):
            first.setdefault(tuple(texts[i][at : at + 13]), i)
    want = Counter()
    for i, w in texts.items():
        gone = {at + k for at in range(len(w) - 12) if first[tuple(w[at : at + 13])] < i for k in range(13)}
        want[i, len(w), len(gone), sha256(" ".join(x for k, x in enumerate(w) if k not in gone))] += 1
    assert rows(queries.documents_without_repeats(spark, folder)) == want


def test_document_tokens(spark, folder):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want = Counter()
    for d in table(folder, "documents"):
        ids = tokenizer.encode(d["text"] or "", add_special_tokens=False).ids
        packed = np.array(ids, dtype="<u4").tobytes()
        want[d["doc_id"], len(ids), sha256(packed), sha256(tokenizer.decode(ids, skip_special_tokens=False))] += 1
    assert rows(queries.document_tokens(spark, folder)) == want


def test_judged_pages(spark, folder):
    want = Counter()
    for p in table(folder, "pages"):
        m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", p["url"] or "")
        host, path = (m[1].translate(LOWER), m[2]) if m else ("", "")
        fits = lambda text: ("." + host).endswith("." + text.partition("/")[0]) and path.startswith(text[len(text.partition("/")[0]) :])
        rule = max((r for r in queries.URL_RULES if fits(r)), key=len, default=None)
        listed = [s for s in queries.BLOCKED_SITES if re.search(rf"(^|\.){s}\.example\.(com|net|org)$", host)]
        verdict = queries.URL_RULES[rule] if rule else "block" if listed else "allow"
        want[p["page_id"], host, path, rule, verdict] += 1
    assert rows(queries.judged_pages(spark, folder).drop("listed")) == want


def test_chat_texts(spark, folder):
    chats = defaultdict(set)
    for t in table(folder, "conversations"):
        chats[t["conv_id"]].add((t["turn"], t["role"], t["text"]))
    key = lambda t: tuple((x is not None, x or 0 if i == 0 else x or "") for i, x in enumerate(t))
    turns = {i: tuple((r, x) for _, r, x in sorted(c, key=key)) for i, c in chats.items()}
    prefixes = {t[:n] for t in turns.values() for n in range(1, len(t))}
    smallest = {}
    for i in sorted(turns):
        smallest.setdefault(turns[i], i)
    want = Counter(
        (i, len(t), "".join(f"<|im_start|>{r or 'unknown'}\n{x or ''}<|im_end|>\n" for r, x in t))
        for t, i in smallest.items()
        if t not in prefixes
    )
    assert rows(queries.chat_texts(spark, folder)) == want


def test_leaked_benchmark_items(spark, folder):
    """Every verbatim item is found, and whatever is found is as close as it says."""
    split = lambda text: (text or "").encode().lower().split()
    docs = {d["doc_id"]: split(d["text"]) for d in table(folder, "documents")}
    items = {i["item_id"]: split(i["text"]) for i in table(folder, "benchmark")}
    found = {(r.doc_id, r.item_id): r for r in queries.leaked_benchmark_items(spark, folder).collect()}
    text = {i: b" %s " % b" ".join(w) for i, w in docs.items()}
    verbatim = {(d, i) for i, w in items.items() if w for d, t in text.items() if b" %s " % b" ".join(w) in t}
    assert verbatim and verbatim <= {k for k, r in found.items() if r.edits == 0}
    for (d, i), r in found.items():
        passage, item = docs[d][r.first_word : r.first_word + r.n_words], items[i]
        cost = list(range(len(passage) + 1))
        for n, x in enumerate(item, 1):
            above, cost = cost, [n]
            for k, y in enumerate(passage):
                cost.append(min(above[k + 1] + 1, cost[k] + 1, above[k] + (x != y)))
        assert cost[-1] == r.edits <= len(item) // 5


def test_documents_without_repeated_lines(spark, folder):
    texts = {d["doc_id"]: (d["text"] or "").split("\n") for d in table(folder, "documents")}
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(LOWER)
    first = {}
    for i in sorted(texts):
        for line in texts[i]:
            first.setdefault(key(line), i)
    want = Counter()
    for i, lines in texts.items():
        kept = [line for line in lines if len(key(line)) < 10 or first[key(line)] == i]
        want[i, len(lines), len(lines) - len(kept), sha256("\n".join(kept))] += 1
    assert rows(queries.documents_without_repeated_lines(spark, folder)) == want


def test_documents_for_benchmark_items(spark, folder):
    terms = lambda text: Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER)))
    docs = {d["doc_id"]: c for d in table(folder, "documents") if (c := terms(d["text"]))}
    total, holders = sum(c.total() for c in docs.values()), Counter(t for c in docs.values() for t in c)
    want = Counter()
    for item in table(folder, "benchmark"):
        scores = Counter()
        for t in terms(item["text"]):
            weight = math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * holders[t] + 1)))
            for i, c in docs.items():
                if t in c:
                    length = 10 + (90 * c.total() * len(docs)) // total
                    scores[i] += weight * ((10**9 * c[t]) // (1000 * c[t] + 8 * length))
        best = sorted((-v, i) for i, v in scores.items() if v > 0)[:10]
        want.update((item["item_id"], r, i, -v) for r, (v, i) in enumerate(best, 1))
    assert rows(queries.documents_for_benchmark_items(spark, folder)) == want


def test_whitened_vectors(spark, folder):
    usable = [(v["vec_id"], v["embedding"]) for v in table(folder, "embeddings") if v["embedding"] and all(c is not None and math.isfinite(c) for c in v["embedding"])]
    x = np.floor(np.array([e for _, e in usable], dtype=np.float64) * 1024).astype(np.int64)
    n = len(x)
    deviations = n * x - x.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    values, directions = values[::-1], directions[:, ::-1][:, :8]
    want = deviations / n @ directions / np.sqrt(values[:8])
    result = queries.whitened_vectors(spark, folder).toPandas()
    assert len(result) == 8 * n and set(result["n"]) == {n} and result["identity_error"].max() < 1e-9
    assert np.allclose(result["explained"], (values / values.sum())[result["component"] - 1], rtol=1e-9)
    exact = Counter((i, int(d)) for (i, _), d in zip(usable, (deviations**2).sum(axis=1), strict=True))
    assert Counter(zip(result["vec_id"], result["deviation"], strict=True)) == Counter({k: 8 * c for k, c in exact.items()})
    order = lambda ids, z: sorted(zip(ids, np.abs(z).round(6).tolist(), strict=True))  # either sign is right
    for k in range(8):
        own = result[result["component"] == k + 1]
        got, expected = order(own["vec_id"], own["whitened"]), order([i for i, _ in usable], want[:, k])
        assert np.allclose([v for _, v in got], [v for _, v in expected], atol=2e-6) and [i for i, _ in got] == [i for i, _ in expected]


def held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def ranked_right(score: dict[int, float], truth: dict[int, int]) -> float:
    """The share of pairs of a positive and a negative that the scores put in the right order."""
    positive, negative = ([score[i] for i, y in truth.items() if y == k] for k in (1, 0))
    return float(np.mean([[(p > n) + 0.5 * (p == n) for n in negative] for p in positive]))


def test_toxicity_on_held_out_labels(spark, data_root):
    folder = str(data_root / "sf0.1")
    result = queries.document_toxicity(spark, folder).collect()
    assert len(result) == len(table(folder, "documents"))
    assert all(r.held_out == held_out(r.doc_id) and 0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in result)
    truth = {x["doc_id"]: x["toxic"] for x in table(folder, "labels") if held_out(x["doc_id"])}
    assert ranked_right({r.doc_id: r.score for r in result}, truth) > 0.9


def test_clean_excerpts_are_not_toxic(spark, data_root):
    from orderlens.llm.toxicity import train_toxicity

    folder = str(data_root / "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    model = train_toxicity(docs, labels.filter("crc32(cast(doc_id as string)) % 5 != 0").select("doc_id", labels.toxic.alias("label")))
    text = {d["doc_id"]: d["text"] for d in table(folder, "documents")}
    clean = [text[x["doc_id"]] or "" for x in table(folder, "labels") if held_out(x["doc_id"]) and x["toxic"] == 0]
    for n, most in ((2, 0.05), (5, 0.05), (10_000, 0.02)):
        assert np.mean(model.score(pa.array([" ".join(t.split()[:n]) for t in clean])) >= 0.5) <= most


def test_quality_on_held_out_labels(spark, data_root):
    from orderlens.llm.quality import quality_of, train_quality

    folder = str(data_root / "sf0.1")
    ratings = queries.quality_ratings(spark, folder)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = train_quality(docs, ratings.filter("crc32(cast(doc_id as string)) % 5 != 0"))
    truth = {x["doc_id"]: x["quality"] for x in table(folder, "labels") if held_out(x["doc_id"])}
    score = {r.doc_id: r.reaches[0] for r in docs.select("doc_id", quality_of(docs.text, model)["reaches"].alias("reaches")).collect()}
    assert len(model.thresholds) == 2 and model.thresholds[0] < model.thresholds[1]
    assert ranked_right(score, truth) > 0.97
