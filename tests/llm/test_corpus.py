"""Corpus operators against brute-force versions and exact round trips, on small made-up rows that
include nulls, empty and repeated texts, and extra columns with clashing names."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter

import pytest

import corpus_pipeline
from kerbwise.llm import leaks, minhash, mixture, quality, repeats, set_join, template, token_table, verified, warc
from kerbwise.llm.chat import escape, read_turns, render, render_conversations, unescape

WORDS = [a + b for a in "bcdfghjklm" for b in ("a", "eno", "iti", "oru")]
DOCS = "doc_id long, text string, lang string, source string, n_chars long, node string, component string, target int"


def _documents(seed: int = 5) -> list[tuple]:
    """Random texts, near copies of some, a text twice, and odd rows."""
    rng = random.Random(seed)
    texts: list[str | None] = [" ".join(rng.choices(WORDS, k=rng.randint(60, 200))) for _ in range(25)]
    for base in list(texts[:12]):
        words = base.split(" ")
        words[rng.randrange(len(words))] = "changed"
        texts.append(" ".join(words).upper() if rng.random() < 0.3 else " ".join(words))
    texts += [texts[3], texts[3], None, "", " \n\t", "one", "one", "two words", "ünïcode  ßpace " * 30]
    rows = [(n, t, "en", ("a", "b", None)[n % 3], len(t or ""), "x", "y", 1) for n, t in enumerate(texts)]
    return [*rows, rows[4], (None, texts[5], None, "a", 0, None, None, None)]


@pytest.fixture(scope="module")
def rows():
    return _documents()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3).cache()


def _shingles(text: str | None, width: int) -> set[tuple[str, ...]]:
    low = (text or "").translate({c: c + 32 for c in range(65, 91)})
    words = re.findall(r"[^\x20\x09-\x0D]+", low)
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)} or ({tuple(words)} if words else set())


def _classes(rows: list[tuple], width: int, percent: int) -> Counter:
    sets = [_shingles(r[1], width) for r in rows]
    label = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a & b and 100 * len(a & b) >= percent * len(a | b):
                label = [label[j] if x == label[i] else x for x in label]
    least = {x: min((r[0] for r, y in zip(rows, label, strict=True) if y == x and r[0] is not None), default=None) for x in label}
    return Counter((r[0], least[x]) for r, x in zip(rows, label, strict=True))


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80)])
def test_similar_documents_equal_brute_force(docs, rows, width, percent):
    found = set_join.similar_documents(docs, width, percent).collect()
    assert Counter((r.doc_id, r.component_id) for r in found) == _classes(rows, width, percent)
    assert Counter((r.doc_id, r.n_shingles) for r in found) == Counter((r[0], len(_shingles(r[1], width))) for r in rows)


def test_task_groups_grow_in_number_and_not_in_size(spark):
    pairs = spark.range(4 * verified.BLOCK**2).selectExpr("id as node", "id - id % 2 as component")
    sizes = [r["count"] for r in verified.task_members(pairs).groupBy("task").count().collect()]
    assert sum(sizes) == 4 * verified.BLOCK**2 and max(sizes) < 2 * verified.BLOCK


def test_fingerprints_estimate_similarity(docs, rows):
    assert Counter(map(tuple, minhash.near_duplicates(docs).collect())) == _classes(rows, 5, 80)
    pairs = docs.alias("a").join(docs.alias("b")).selectExpr("a.text as a", "b.text as b").withColumn("pa", minhash.fingerprint("a"))
    pairs = pairs.withColumn("pb", minhash.fingerprint("b")).withColumn("near", minhash.likeness("pa", "pb")).collect()
    for p in pairs:
        a, b = _shingles(p.a, 5), _shingles(p.b, 5)
        assert abs(p.near - (len(a & b) / len(a | b) if a | b else 1)) < 0.25


@pytest.mark.parametrize("busy", [repeats.BUSY, 1])  # 1: every anchor with several surroundings is counted
def test_removed_bytes_equal_brute_force(docs, rows, busy):
    data = [(r[0], (r[1] or "").encode()) for r in rows]
    n = repeats.LENGTH
    starts = Counter(b[i : i + n] for _, b in data for i in range(len(b) - n + 1))
    want: Counter = Counter()
    for doc_id, b in data:
        gone = bytearray(len(b))
        for i in range(len(b) - n + 1):
            if starts[b[i : i + n]] > 1:
                gone[i : i + n] = b"\1" * n
        spans = len(re.findall(b"\1+", bytes(gone)))
        want[doc_id, len(b), sum(gone), spans, bytes(x for x, g in zip(b, gone, strict=True) if not g)] += 1
    found = repeats.without_repeats(docs, busy).collect()
    assert Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found) == want
    assert sum(k[2] for k in want) > 0
    assert repeats.without_repeats(docs.where("false")).count() == 0


def test_token_table_round_trip(spark, docs, rows, tmp_path):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(file)
    tricky = spark.createDataFrame([(900, "a  b   c \n d<|endoftext|> e "), (901, "   x\t y"),
                                    (902, "it's don't, x1 a_b 12ab; ß'll 'tis\u00a0z"), (903, "x ªº²x x² e\u0301a ǅ日本 ")], "doc_id long, text string")
    token_table.write_token_table(docs.select("doc_id", "text").union(tricky), str(tmp_path / "t"), file)
    table = token_table.read_token_table(spark, str(tmp_path / "t"))
    texts = [(r[0], r[1] or "") for r in rows] + [tuple(r) for r in tricky.collect()]
    want = Counter((i, tuple(tokenizer.encode(t, add_special_tokens=False).ids) + (0,)) for i, t in texts)
    assert Counter((r.doc_id, tuple(r.ids)) for r in table.collect()) == want
    at = 0
    for span in token_table.document_spans(table).orderBy("start").collect():
        assert span.start == at
        at += span.n_tokens
    sums = {zlib.crc32(b"".join(x.to_bytes(4, "little") for x in ids)) for _, ids in want}
    assert {r.ids_crc32 for r in token_table.document_spans(table).collect()} == sums


def test_archive_round_trip(spark, tmp_path):
    nasty = f"a{warc.END}{warc.VERSION}X-Archive-Boundary: 1{warc.BREAK}WARC-Type: response{warc.END}b\r\n"
    pages = [(1, "http://a.example/x?y#z", "same"), (3, "http://a.example/", "same"), (2, None, "same"), (4, "nonsense\r\n", nasty), (5, "", None), (6, "u", "")]
    path = str(tmp_path / "warc")
    warc.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    found = {r.page_id: r for r in warc.with_originals(warc.captures(warc.read_records(spark, path))).collect()}
    assert {k: (r.record_type, r.refers_to, r.payload_bytes) for k, r in found.items()} == {
        1: ("revisit", 3, 4), 2: ("revisit", 3, 4), 3: ("response", None, 4), 4: ("response", None, len(nasty)),
        5: ("revisit", 6, 0), 6: ("response", None, 0)}
    assert bytes(found[4].payload).decode() == nasty and found[1].request.content.startswith("GET /x?y HTTP/1.1")


def test_chat_folds_events_and_escapes(spark):
    log = [(1, 5, "delta", 2, None, "lo<|im_end|>"), (1, 1, "message", 1, "user", "hi \\ <\\|"), (1, 2, "message", 2, "assistant", "draft"),
           (1, 3, "regenerate", 2, None, None), (1, 4, "delta", 2, None, "hel"), (1, 6, "edit", 1, None, "Hi"), (None, 1, "message", 1, "odd\nrole", None)]
    events = spark.createDataFrame(log, "conv_id long, seq long, kind string, message long, role string, text string")
    found = {r.conv_id: r for r in render_conversations(events).collect()}
    assert read_turns(found[1].formatted) == [("user", "Hi"), ("assistant", "hello<|im_end|>")]
    [loss] = found[1].loss
    assert unescape(found[1].formatted[loss.start : loss.start + loss.length]) == "hello<|im_end|>"
    assert read_turns(found[None].formatted) == [("odd\nrole", "")]
    for text in ("<|im_end|>", "<\\|x", "<\\\\|", "a<|<|", ""):
        assert unescape(escape(text)) == text and "<|" not in escape(text)
        assert read_turns(render([("user", text)])[0]) == [("user", text)]


def test_main_text_leaves_template_out(spark):
    def page(n: int, body: str) -> tuple:
        return n, f"http://h.example/{n}", (
            f"<html><head><title>T</title><style>p{{}}</style></head><body><header>Site</header><nav><li>menu {n}</li></nav>"
            f"<div class='ad'>buy {n}</div>{body}<div id=comments><p>reader {n}</p></div><footer>&copy; {n}</footer></body></html>")

    pages = [page(n, f"<div class=content><h1>Head {n}</h1><p>A &amp;  <b>b</b>\n{n}<p>last<script>x='</p>'</script></div>") for n in range(6)]
    pages += [(90, None, None), (91, "http://h.example/odd", "plain <b>text</b>"), (92, "http://o.example/", "<!-- open")]
    found = {r.page_id: (r.text, r.n_chars) for r in template.main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found[2] == ("Head 2\nA & b 2\nlast", 19)
    assert (found[90], found[91], found[92]) == (("", 0), ("plain text", 10), ("", 0))


@pytest.mark.parametrize(("body", "text"), [
    ("<body class='single has-sidebar'><article class='post comments-open'><header class=entry-header><h1>Title</h1></header>"
     "<p>Some text</article><div class=sidebar>much longer than the text of the article</div></body>", "Title\nSome text"),
    ("<body><div class='page has-sidebar'><div class=entry-header>Title</div><p>A long enough text<div class=sidebar>aside</div></div>",
     "Title\nA long enough text"),
    ("<body><form id=all><article class='!wide'>Text</article><div id=comments>a comment longer than it</div></form>", "Text"),
])
def test_names_do_not_hide_the_main_text(body, text):
    assert "\n".join(t for _, t in template.blocks(body) if t) == text


def test_text_around_the_longest_element_is_kept(spark):
    def page(n: int) -> tuple:
        more = f"<p>Part {n}" * (200 if n == 1 else 1)
        return n, f"http://h.example/{n}", (
            f"<body><div class=post><h1>Title {n}</h1><p>Lead {n}</p><div class=entry>{more}</div></div>"
            f"<article>Half {n}</article><section>Other half {n}</section></body>")

    pages = spark.createDataFrame([page(n) for n in range(6)], "page_id long, url string, html string")
    found = {r.page_id: r.text for r in template.main_text(pages).collect()}
    assert found[2] == "Title 2\nLead 2\nPart 2\nHalf 2\nOther half 2"


def test_constant_text_of_a_template_is_dropped(spark):
    pages = [(n, "http://h.example/", f"<body><div class=box>Follow us</div><div><h1>Title {n}</h1><p>Text</div></body>") for n in range(6)]
    copies = [(n, "http://c.example/", f"<body><div>{'The same long text. ' * 20}</div><p>{n}</body>") for n in range(20, 25)]
    made = spark.createDataFrame([*pages, *copies], "page_id long, url string, html string")
    found = {r.page_id: r.text for r in template.main_text(made).collect()}
    assert found[2] == "Title 2\nText"
    assert found[20].startswith("The same long text.")


def test_leaks_are_found_despite_edits(spark, docs):
    assert leaks.edit_distance_within("abcd", "xxabxdyy") == 1
    rng = random.Random(1)
    items = [(n, " ".join(rng.choices(WORDS, k=30)) + f" item{n}") for n in range(20)]
    planted = [(1000 + n, f"Before it {text.replace(text.split()[9], 'x', 1).upper()} and after", n) for n, text in items]
    benchmark = spark.createDataFrame([*items, (77, None), (78, ""), (None, "x")], "item_id long, text string")
    corpus = docs.select("doc_id", "text").union(spark.createDataFrame([p[:2] for p in planted], "doc_id long, text string"))
    found = {(r.doc_id, r.item_id) for r in leaks.find_leaks(corpus, benchmark).collect()}
    assert found <= {(p[0], p[2]) for p in planted} and len(found) >= 19
    assert leaks.without_leaks(corpus, benchmark).where("doc_id >= 1000").count() == 20 - len(found)


def test_leaks_without_an_id_are_dropped(spark):
    passage = " ".join(random.Random(4).choices(WORDS, k=30))
    docs = spark.createDataFrame([(None, f"a {passage} b"), (None, "clean text"), (1, "other"), (2, None)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, passage)], "item_id long, text string")
    assert {r.text for r in leaks.without_leaks(docs, benchmark).collect()} == {"clean text", "other", None}


def test_short_passages_are_found_at_the_edit_limit(spark):
    rng = random.Random(2)

    def edited(text: str) -> str:  # deliberately corrupted text, made up for this test
        chars = list(text)
        for at in rng.sample(range(len(chars)), int(leaks.MAX_EDITS * len(chars))):
            chars[at] = rng.choice(["", "x", chars[at] + "x"])
        return "".join(chars)

    items = [(n, " ".join(rng.choice(WORDS) + rng.choice(WORDS) for _ in range(rng.randint(15, 20)))) for n in range(300)]
    items += [(300, "no " * 20)]
    corpus = [(n, f"some words before {edited(text) if n < 300 else text} and after it") for n, text in items]
    found = leaks.find_leaks(spark.createDataFrame(corpus, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    same = {r.doc_id for r in found.where("doc_id = item_id").collect()}
    assert len(same) >= 0.95 * len(items) and 300 in same


def test_sources_reach_their_targets(spark, docs):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 100), (None, 5), ("d", 0)], "source string, source_size long")
    targets = {r.source: r.target for r in mixture.source_targets(sizes).collect()}
    assert targets == {"a": 30, "b": 770, "c": 300, None: 15, "d": 0}
    mixed = mixture.mix_sources(docs)
    assert sorted(map(str, mixed.collect())) == sorted(map(str, mixture.mix_sources(docs.repartition(5)).collect()))
    taken = {r[0]: (r[1], r[2]) for r in mixed.groupBy("source").agg({"taken": "sum", "target": "max"}).select("source", "sum(taken)", "max(target)").collect()}
    assert all(abs(a - b) <= 200 for a, b in taken.values())
    assert mixed.where("copies > 3").count() == 0


def test_repeated_documents_reach_targets_without_ids(spark):
    rng = random.Random(6)
    rows = [(rng.choice((None, 1, 2)), " ".join(rng.choices(WORDS, k=rng.randint(1, 60))), "ab"[n % 5 == 0], n) for n in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size long")
    taken = mixture.repeat_documents(docs)
    assert taken.columns == docs.columns
    words = Counter()
    for r in taken.collect():
        words[r.source] += len(r.text.split())
    targets = {r.source: r.target for r in mixture.mix_sources(docs).select("source", "target").distinct().collect()}
    # rows without an id and of one size share a place, and so their copies
    assert targets.keys() == {"a", "b"} and all(abs(words[s] - t) <= 0.05 * t for s, t in targets.items())
    assert mixture.repeat_documents(docs.limit(0)).collect() == []


def test_quality_classifier_on_held_out_rows(spark):
    rng = random.Random(3)

    def row(n: int) -> tuple:
        words = rng.choices(WORDS, k=80)
        kind = n % 5
        if kind == 0:
            words[rng.randrange(80)] = "slur"  # stands for a toxic word
        return n, " ".join(w + "###" for w in words) if kind == 1 else " ".join(words), int(kind != 1), int(kind == 0)

    made = [row(n) for n in range(600)]
    docs = spark.createDataFrame([(n, t, "en", f"s{n % 3}") for n, t, *_ in made] + [(None, None, None, None)], "doc_id long, text string, lang string, source string")
    labels = spark.createDataFrame([(n, q, x) for n, _, q, x in made[:300]] + [(None, None, None)], "doc_id long, quality int, toxic int")
    keep = {r.doc_id: r.keep for r in quality.classify(docs, labels).collect()}
    assert sum(keep[n] == (q == 1 and x == 0) for n, _, q, x in made[300:]) >= 0.98 * 300
    assert quality.classify(docs, labels.where("false")).where("keep").count() == 601


def test_distinct_texts_stay_when_ids_clash_or_are_missing(spark):
    a, b, c = (" ".join(random.Random(n).choices(WORDS, k=60)) for n in range(3))
    rows = [(1, a), (2, a + " end"), (2, b), (2, b), (None, c), (None, a), (3, None), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = Counter(map(tuple, corpus_pipeline.keep_distinct(spark, docs, "").collect()))
    assert kept == Counter([(1, a), (2, b), (None, c), (3, None), (4, None)])


def test_pipeline_runs_on_small_tables(spark, docs, tmp_path):
    docs.select("doc_id", "text", "lang", "source", "n_chars").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, 1, 0), (2, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, docs.where("doc_id = 9").first().text)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    result = corpus_pipeline.run(spark, str(tmp_path))
    ids = {r.doc_id for r in result.collect()}
    assert ids and 9 not in ids and result.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]


def test_pieces_encode_as_the_whole_text():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        encoder = token_table.PieceEncoder(file.read())
    parts = [*"aZ\u00e9\u0431\u2014\u2019'std5_\u00b2\u6f22\u0301.,\t\r\x1c\x85\u00a0\u00ad\u00aa\u20ac\0", "ll", "\n", "\n", " ", " ", " ", "<|endoftext|>"]
    chance = random.Random(3)
    for _ in range(20_000):
        text = "".join(chance.choices(parts, k=chance.randint(0, 14)))
        assert encoder.encode(text) == encoder.whole(text), repr(text)


def test_forgotten_pieces_are_encoded_again(monkeypatch):
    monkeypatch.setattr(token_table, "CACHED_PIECES", 3)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        encoder = token_table.PieceEncoder(file.read())
    for text in ["one two three four five six", "six one seven two", "", "one one one"] * 3:
        assert encoder.encode(text) == encoder.whole(text)
        assert len(encoder) <= 3


def test_quality_stage_keeps_columns_named_like_its_own(spark):
    # made-up texts; the second is labelled as bad
    rows = [(i, "vile words" if i % 2 else "fair enough text", "en", "a", 0.5, "x", None) for i in range(40)]
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, evidence double, shift string, site_rate string"
    )
    labels = spark.createDataFrame([(i, 1, i % 2) for i in range(40)], "doc_id long, quality int, toxic int")
    kept = quality.good_documents(docs, labels)
    assert kept.columns == docs.columns
    assert sorted(kept.collect()) == [r for r in docs.orderBy("doc_id").collect() if r.doc_id % 2 == 0]
    assert quality.good_documents(docs.limit(0), labels).count() == 0
