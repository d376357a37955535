"""Groups spelling variants: words one edit apart, the rarer drawn to the far more frequent one.

Two words that differ by one edit share the first or the last half of the shorter word's place in
the vocabulary, so words meet in groups by half. Within a group the vocabulary is a sorted list that
is scanned with an edit-distance table of which only the band around the diagonal is kept. Words next
to each other in the list share a prefix, and with it the table's rows: each row is computed once for
all words behind a shared prefix, and a range of words is skipped as soon as its prefix is more than
one edit away.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbwise.llm.storage import stored

LETTERS = r"[A-Za-zÀ-ÿ]+"
LEAST_LETTERS = 7
LEAST_COUNT = 2
FORM_RATIO = 10  # how many times more frequent a word's standard form is
GROUP_ROWS = 200_000  # rows that one task group compares, about
SCANNED = 20_000  # words that scan a list at the same time
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def document_words(docs: DataFrame) -> DataFrame:
    """(doc_id, word) for every run of letters in every text, with A-Z in lower case. A null text has
    no words."""
    runs = F.regexp_extract_all(F.translate("text", _UPPER, _LOWER), F.lit(LETTERS), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word"))


def count_words(words: DataFrame) -> DataFrame:
    """(word, n) of all words of at least `LEAST_LETTERS` code points and `LEAST_COUNT` occurrences."""
    return (
        words.where(F.length("word") >= LEAST_LETTERS).groupBy("word").agg(F.count("*").alias("n"))
        .where(F.col("n") >= LEAST_COUNT)
    )


def halves(word: Column) -> Column:
    """The halves by which a word meets words one edit away: as (backwards, text, shared), where the
    first `shared` code points of the text, read backwards for last halves, have to be equal. Lengths
    of one less to one more than the word's own give two different halves per direction."""
    size = F.length(word)
    forwards = F.array_distinct(F.array(*[F.floor((size + d) / 2) for d in (-1, 0, 1)]))
    backwards = F.array_distinct(F.array(*[F.ceil((size + d) / 2) for d in (-1, 0, 1)]))

    def half(flag: bool, text: Column):
        return lambda shared: F.struct(F.lit(flag).alias("backwards"), text.alias("text"), shared.cast("int").alias("shared"))

    return F.concat(F.transform(forwards, half(False, word)), F.transform(backwards, half(True, F.reverse(word))))


def _letters(words: list[str], width: int) -> np.ndarray:
    """Code points of words as a matrix, zeros after the end."""
    return np.array(words, f"U{width}").view(np.uint32).reshape(len(words), width)


def scan(queries: np.ndarray, sizes: np.ndarray, listed: np.ndarray, shared: int) -> tuple[np.ndarray, np.ndarray]:
    """(query, word) pairs one edit apart and equal in their first `shared` letters.

    `listed` holds words of one length in sorted order, `queries` words of about that length (`sizes`),
    padded by one column at least, both as code points."""
    width = listed.shape[1]
    different = listed[1:] != listed[:-1]
    common = np.append(-1, different.argmax(axis=1))  # letters in common with the word before
    # Words with an equal prefix form one range. Each query starts at the range of its own half.
    ranges = np.flatnonzero(common < shared)
    _, at = np.unique(np.concatenate([listed[ranges, :shared], queries[:, :shared]]), axis=0, return_inverse=True)
    place = np.full(at.max() + 1, -1)
    place[at[: len(ranges)]] = np.arange(len(ranges))
    node = place[at[len(ranges) :]]
    query = np.flatnonzero(node >= 0)
    node = node[query]
    # Edits to turn the prefix of a range into the query's first depth - 1, depth and depth + 1 letters.
    less, same, more = (np.full(len(query), e, np.int8) for e in (1, 0, 1))
    for depth in range(shared, width):
        inner = np.flatnonzero(common < depth + 1)
        first = np.append(np.searchsorted(inner, ranges), len(inner))
        count = first[node + 1] - first[node]
        parent = np.repeat(np.arange(len(node)), count)
        node = np.arange(len(parent)) - np.repeat(np.cumsum(count) - count, count) + first[node][parent]
        query, ranges = query[parent], inner
        letter = listed[inner[node], depth]
        a, b, c = less[parent], same[parent], more[parent]
        less = np.minimum(a + (queries[query, depth - 1] != letter), b + 1)
        same = np.minimum(np.minimum(b + (queries[query, depth] != letter), c + 1), less + 1)
        more = np.minimum(c + (queries[query, depth + 1] != letter), same + 1)
        alive = np.minimum(np.minimum(less, same), more) <= 1
        query, node, less, same, more = (x[alive] for x in (query, node, less, same, more))
    edits = np.choose(sizes[query] - width + 1, [less, same, more])
    return query[edits == 1], ranges[node[edits == 1]]


def _near(table: pa.Table) -> Iterator[tuple[list[str], np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For each scan of a group: the words that scanned, their counts, the number of near words, and
    count and position of the most frequent one (0 and -1 if none)."""
    backwards = table["backwards"][0].as_py()
    text, n = np.array(table["text"].to_pylist(), object), table["n"].to_numpy()
    shared, size = table["shared"].to_numpy(), np.array([len(t) for t in text])
    own_half = (size + backwards) // 2 == shared
    for width in np.unique(size[own_half]):
        half = (width + backwards) // 2
        members = np.flatnonzero(own_half & (size == width))
        members = members[np.argsort(text[members])]
        listed = _letters(text[members].tolist(), width)
        names = np.array([t[::-1] for t in text[members]] if backwards else text[members], object)
        rank = np.argsort(np.argsort(names))
        asking = np.flatnonzero((shared == half) & (np.abs(size - width) <= 1))
        for start in range(0, len(asking), SCANNED):
            some = asking[start : start + SCANNED]
            queries = _letters(text[some].tolist(), width + 2)
            query, found = scan(queries, size[some], listed, half)
            if backwards:  # pairs that share their first halves too are found there
                ends = np.arange(width - half)
                fronts = np.take_along_axis(queries[query], size[some][query][:, None] - 1 - ends, 1)
                other = (fronts != listed[found][:, width - 1 - ends]).any(axis=1)
                query, found = query[other], found[other]
            order = np.lexsort((rank[found], -n[members][found], query))
            query, found = query[order], found[order]
            top = np.flatnonzero(np.append(True, query[1:] != query[:-1])) if len(query) else np.zeros(0, int)
            yield text[some[query[top]]], np.diff(np.append(top, len(query))), n[members[found[top]]], names[found[top]]


def near_words(counts: DataFrame) -> DataFrame:
    """Per word of (word, n): n_near, the number of words one insertion, deletion or replacement away,
    and `nearest`, the most frequent of them, as (n, word). Ties go to the first in code-point order;
    words without near words are missing. Words have to be different from each other.

    A group holds words with an equal half, in memory; their number is bounded by the other half's
    letters and not by the size of the corpus."""
    groups = counts.count() * 4 // GROUP_ROWS + 1

    def compare(table: pa.Table) -> pa.Table:
        out = [(w, c, n, f) for found in _near(table) for w, c, n, f in zip(*found, strict=True)]
        words = [w[::-1] for w, *_ in out] if table["backwards"][0].as_py() else [w for w, *_ in out]
        columns = [words, *([row[k] for row in out] for k in (1, 2, 3))]
        types = [pa.string(), pa.int64(), pa.int64(), pa.string()]
        return pa.table([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["word", "n_near", "near_n", "near"])

    keyed = counts.select("n", F.explode(halves(F.col("word"))).alias("half")).select("n", "half.*")
    group = F.pmod(F.xxhash64(F.substring("text", F.lit(1), F.col("shared"))), F.lit(groups))
    return (
        keyed.withColumn("group", group).groupBy("backwards", "group")
        .applyInArrow(compare, "word string, n_near long, near_n long, near string")
        .groupBy("word")
        .agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word"))).alias("top"))
        .select("word", "n_near", F.struct((-F.col("top.n")).alias("n"), "top.word").alias("nearest"))
    )


def spelling_groups(counts: DataFrame) -> DataFrame:
    """Words (word, n) with their standard forms: word, form, root, n, n_near and form_n.

    A word's form is its most frequent near word if that occurs `FORM_RATIO` times as often, else
    null. The root is where following forms ends, the word itself if it has none. Repeated words are
    added up, null and empty words left out.
    """
    counts = stored(counts.where("word != ''").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    is_form = F.col("nearest.n") >= FORM_RATIO * F.col("n")
    formed = stored(
        counts.join(near_words(counts), "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(is_form, F.col("nearest.word")).alias("form"), F.when(is_form, F.col("nearest.n")).alias("form_n"),
        ),
        "spelling-forms",
    )
    # Every step to a form multiplies the count, which bounds the steps; each round doubles those taken.
    steps = int(math.log(formed.agg(F.max("n")).first()[0] or 1, FORM_RATIO)) + 1
    links = formed.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(steps.bit_length()):
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = stored(links.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
    return formed.join(links, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
