"""Toxicity scores, spelling variants and ranked search on small made-up rows, against brute force or
held-out rows. Rows include nulls, empty texts, repeated rows and extra columns with clashing names."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter
from pathlib import Path

import pytest

from kerbwise.llm import search, spelling, toxicity

WORDS = [a + b + c for a in "bdfgklmnprst" for b in ("a", "eno", "ité") for c in ("ra", "vis", "m")]
DOCS = "doc_id long, text string, score double, word string, term string, n int"


def _docs(spark, texts):
    return spark.createDataFrame([(i, t, 0.5, "x", "y", 1) for i, t in enumerate(texts)], DOCS).repartition(3)


# --- toxicity ----------------------------------------------------------------------------------


def _rude_texts(seed: int, n: int = 600) -> tuple[list[str | None], list[int]]:
    """Random texts, of which every fourth has one of two made-up rude stems with random endings."""
    rng = random.Random(seed)
    texts, labels = [], []
    for i in range(n):
        words = rng.choices(WORDS, k=rng.randint(5, 80))
        if i % 4 == 0:
            for _ in range(rng.randint(1, 3)):
                words.insert(rng.randrange(len(words)), rng.choice(("Grumpf", "zottel")) + rng.choice(("", "en", "er", "ig,")))
        texts.append(" ".join(words))
        labels.append(int(i % 4 == 0))
    return texts, labels


def test_toxic_texts_are_told_apart(spark):
    texts, labels = _rude_texts(1)
    known = spark.createDataFrame([*enumerate(labels), (0, 0), (None, 1), (5, None), (10**9, 1)], "doc_id long, toxic int")
    model = toxicity.train(_docs(spark, texts), known)
    assert 0 < len(model) < 500
    unseen, truth = _rude_texts(2)
    rows = _docs(spark, [*unseen, None, "", " ", unseen[0]]).select("doc_id", toxicity.toxicity("text", model).alias("p")).collect()
    score = {r.doc_id: r.p for r in rows}
    assert all(0 <= p <= 1 for p in score.values())
    n = len(unseen)
    right = sum((score[i] >= toxicity.THRESHOLD) == bool(t) for i, t in enumerate(truth))
    assert right >= 0.97 * n
    assert score[n] == score[n + 1] == score[n + 2] < toxicity.THRESHOLD and score[n + 3] == score[0]


def test_toxicity_without_labels_or_documents(spark):
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert {r.score for r in toxicity.score_documents(_docs(spark, ["a b", None]), none).collect()} == {0.5}
    assert toxicity.score_documents(_docs(spark, ["a"]).limit(0), none).collect() == []


# --- spelling variants -------------------------------------------------------------------------


def _one_edit_apart(a: str, b: str) -> bool:
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def _groups(counts: dict[str, int]) -> set[tuple]:
    near = {w: [v for v in counts if _one_edit_apart(w, v)] for w in counts}
    top = {w: min(near[w], key=lambda v: (-counts[v], v), default=None) for w in counts}
    form = {w: v if v and counts[v] >= 10 * counts[w] else None for w, v in top.items()}
    rows = set()
    for word, n in counts.items():
        root = word
        while form[root]:
            root = form[root]
        rows.add((word, form[word], root, n, len(near[word]), counts.get(form[word])))
    return rows


@pytest.mark.parametrize("rows_per_group", [200_000, 50])
def test_spelling_groups_equal_brute_force(spark, monkeypatch, rows_per_group):
    monkeypatch.setattr(spelling, "GROUP_ROWS", rows_per_group)
    monkeypatch.setattr(spelling, "SCANNED", 64)
    rng = random.Random(3)
    words = {"".join(rng.choices("abé", k=rng.randint(1, 9))) for _ in range(500)} | {"a" * 60, "a" * 61, "ÿ" * 8, "日本語" * 3}
    counts = {w: int(10 ** rng.uniform(0, 4.5)) for w in sorted(words)}
    rows = [*counts.items(), (None, 7)]
    found = spelling.spelling_groups(spark.createDataFrame(rows, "word string, n long")).collect()
    assert len(found) == len(counts) and set(map(tuple, found)) == _groups(counts)


def test_words_of_documents(spark):
    texts = ["Straßen, STRASSEN straßen3straßen", None, "", "kurz kurz", "éclairé éclairé É"]
    counted = spelling.count_words(spelling.document_words(_docs(spark, texts)))
    assert dict(map(tuple, counted.collect())) == {"straßen": 3, "éclairé": 2}
    empty = spelling.spelling_groups(counted.limit(0))
    assert empty.collect() == [] and empty.columns == ["word", "form", "root", "n", "n_near", "form_n"]


# --- ranked search -----------------------------------------------------------------------------


def _best(texts: list[str | None], items: list[tuple], best: int) -> set[tuple]:
    def terms(text):
        low = (text or "").translate({c: c + 32 for c in range(65, 91)})
        return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", low))

    docs = {i: t for i, t in enumerate(map(terms, texts)) if t}
    n_docs, n_terms = len(docs), sum(t.total() for t in docs.values())
    holding = Counter(w for t in docs.values() for w in t)
    rows = set()
    for item, text in items:
        scores = {}
        for doc, t in docs.items():
            m = 10 + 90 * t.total() * n_docs // n_terms
            scores[doc] = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[w] + 1))) * (10**9 * t[w] // (1000 * t[w] + 8 * m))
                for w in terms(text) if t[w]
            )
        ranked = sorted((-s, d) for d, s in scores.items() if s > 0)[:best]
        rows |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(ranked, 1)}
    return rows


@pytest.mark.parametrize(("block", "terms"), [(5000, 1 << 20), (7, 30)])
def test_search_equals_brute_force(spark, monkeypatch, block, terms):
    monkeypatch.setattr(search, "BLOCK_DOCS", block)
    monkeypatch.setattr(search, "QUERY_TERMS", terms)
    rng = random.Random(4)
    share = [1 / (k + 1) for k in range(len(WORDS))]
    texts: list[str | None] = [" ".join(rng.choices(WORDS, share, k=rng.randint(1, 120))) for _ in range(300)]
    texts += [None, "", "...", texts[0], texts[0], texts[1].upper()]
    items = [(i, ", ".join(rng.choices(WORDS, share, k=12))) for i in range(12)] + [(12, None), (13, "unheard-of"), (14, texts[0])]
    found = search.rank_documents(_docs(spark, texts), spark.createDataFrame(items, "item_id long, text string"), 5)
    rows = list(map(tuple, found.collect()))
    assert len(rows) == len(set(rows)) and set(rows) == _best(texts, items, 5)


def test_search_of_nothing(spark):
    items = spark.createDataFrame([(1, "word")], "item_id long, text string")
    assert search.rank_documents(_docs(spark, ["word"]).limit(0), items).collect() == []
    assert search.rank_documents(_docs(spark, ["word"]), items.limit(0)).collect() == []


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_benchmark_neighbours_match_reference_sql(spark, sample):
    import duckdb

    folder = os.path.join(os.environ["TEST_DATA_DIR"], sample)
    con = duckdb.connect()
    for name in ("documents", "benchmark"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    expected = con.sql(Path(search.__file__).with_name("benchmark_neighbours.sql").read_text()).fetchall()
    assert sorted(expected) == sorted(map(tuple, search.benchmark_neighbours(spark, folder).collect()))
