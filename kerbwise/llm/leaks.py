"""Benchmark passages inside documents, verbatim or slightly edited.

An edited passage still has places where a few words close to each other are unchanged. Keys are
therefore made of three different words and their distances, for every choice of three within
`SPAN` words, at every word of passages and documents. Where a key meets, the exact edit distance
decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbwise.llm.storage import stored
from kerbwise.llm.words import Words, strings, text_blocks, words
from kerbwise.sources.tables import Tables

SPAN = 7  # words within which those of a key lie
MAX_EDITS = 0.1  # edits per character of a passage
FILTER_BITS = 1 << 24  # a power of two: size of the key filter that tasks carry, 2 MB
FILTER_SHIFTS = (0, 24)  # the parts of a key that name its bits
SHAPES = ((7, 3), (3, 2), (1, 1))  # (least words of a passage, words per key)


def word_keys(found: Words, count: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For every choice of distances within `SPAN`: the 64-bit keys of `count` words that start at each
    word, and whether these words are different ones of one text."""
    hashes, rows = found.hashes, found.rows
    n = len(hashes)
    factors = [pow(0xD6E8FEB86659FD93, i, 1 << 64) for i in range(count)]
    terms = [hashes * np.uint64(f) for f in factors]
    differ = {d: (hashes[:-d] != hashes[d:]) & (rows[:-d] == rows[d:]) for d in range(1, SPAN if count > 1 else 1)}
    for chosen in combinations(range(1, SPAN), count - 1):
        distances = (0, *chosen)
        m = n - distances[-1]
        if m <= 0:
            continue
        key = terms[0][:m] + np.uint64(sum(d * SPAN**i for i, d in enumerate((count, *chosen))) * factors[-1] % (1 << 64))
        for term, d in zip(terms[1:], chosen, strict=True):
            key += term[d : d + m]
        fits = np.ones(m, bool)
        for a, b in combinations(distances, 2):
            fits &= differ[b - a][a : a + m]
        yield key.view(np.int64), fits


def _places(rows: np.ndarray) -> np.ndarray:
    """Every word's place in its text."""
    counts = np.bincount(rows) if len(rows) else np.zeros(0, np.int64)
    return np.arange(len(rows)) - (np.cumsum(counts) - counts)[rows]


def passage_keys(benchmark: DataFrame) -> DataFrame:
    """(key, item_id, shape, place) for every key of every passage. Passages that lack enough
    different words get keys of fewer words."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            items = batch["item_id"].to_numpy(zero_copy_only=False)
            for block in text_blocks(pc.utf8_lower(batch["text"])):
                found = words(block)
                sizes = np.bincount(found.rows, minlength=block.last - block.first)
                shape = np.array([next((i for i, s in enumerate(SHAPES) if n >= s[0]), -1) for n in sizes])
                place = _places(found.rows)
                for i, (_, count) in enumerate(SHAPES):
                    keyed = np.zeros(len(shape), bool)
                    for key, fits in word_keys(found, count) if (shape == i).any() else ():
                        at = np.flatnonzero(fits & (shape[found.rows[: len(key)]] == i))
                        keyed[found.rows[at]] = True
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(key[at]), pa.array(items[block.first + found.rows[at]], pa.int64()),
                             pa.array(np.full(len(at), i, np.int32)), pa.array(place[at])],
                            names=["key", "item_id", "shape", "place"],
                        )
                    shape[(shape == i) & ~keyed] += 1

    return benchmark.where("item_id is not null").select(F.col("item_id").cast("long"), "text").mapInArrow(
        keys, "key long, item_id long, shape int, place long"
    )


def key_filter(keys: DataFrame) -> np.ndarray:
    """Bit array of `FILTER_BITS` with two bits set for every key; its size is fixed."""
    bit = F.explode(F.array(*(F.pmod(F.shiftright("key", n), F.lit(FILTER_BITS)) for n in FILTER_SHIFTS)))
    cells = keys.select(bit.alias("bit")).groupBy(F.shiftright("bit", 5).alias("cell")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(bit & 31 as int))")).alias("bits")
    )
    table = np.zeros(FILTER_BITS // 32, np.uint32)
    for row in cells.collect():
        table[row["cell"]] = row["bits"]
    return table


def _marked(table: np.ndarray, keys: np.ndarray, shift: int) -> np.ndarray:
    """Whether one of the two bits of each key is set."""
    bit = (keys >> shift) & (FILTER_BITS - 1)
    return (table[bit >> 5] >> (bit & 31).astype(np.uint32)) & np.uint32(1) != 0


def document_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """(key, doc_id, at) for keys of documents that may be a passage's."""
    shapes = [r["shape"] for r in keys.select("shape").distinct().collect()]
    table = key_filter(keys)

    def hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"].to_numpy(zero_copy_only=False)
            for block in text_blocks(pc.utf8_lower(batch["text"])):
                found = words(block)
                place = _places(found.rows)
                for _, count in (SHAPES[i] for i in shapes):
                    for key, fits in word_keys(found, count):
                        at = np.flatnonzero(fits & _marked(table, key, FILTER_SHIFTS[0]))
                        at = at[_marked(table, key[at], FILTER_SHIFTS[1])]
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(key[at]), pa.array(ids[block.first + found.rows[at]], pa.int64()), pa.array(place[at])],
                            names=["key", "doc_id", "at"],
                        )

    return docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text").mapInArrow(
        hits, "key long, doc_id long, at long"
    )


def edit_distance_within(pattern: str, text: str) -> int:
    """Least edit distance between the pattern and any part of the text (bit-parallel columns)."""
    masks: dict[str, int] = {}
    for i, c in enumerate(pattern):
        masks[c] = masks.get(c, 0) | 1 << i
    full, top = (1 << len(pattern)) - 1, 1 << max(len(pattern) - 1, 0)
    up, down, score = full, 0, len(pattern)
    best = score
    for c in text:
        same = masks.get(c, 0)
        cross = (((same & up) + up) ^ up) | same | down
        rise, fall = down | ~(cross | up) & full, up & cross
        score += bool(rise & top) - bool(fall & top)
        best = min(best, score)
        rise, fall = rise << 1 & full, fall << 1 & full
        # a match may start at any character, so the row above the pattern stays zero
        up, down = fall | ~(same | down | rise) & full, rise & (same | down)
    return best


@lru_cache(4)  # a document's passages follow each other
def _words_of(text: str) -> list[bytes]:
    return text.lower().encode().split()


def best_match(text: str, passage: str, places: list[int], limit: int) -> int | None:
    """Least edit distance of a passage to a document around the word places where it may start, None
    if it is certainly above the limit. Both are lower-cased with single spaces."""
    said, wanted = _words_of(text), _words_of(passage)
    n = len(wanted)
    regions: list[list[int]] = []
    for place in sorted(places):
        if regions and place - n // 4 <= regions[-1][1]:
            regions[-1][1] = place + n + n // 4 + 1
        else:
            regions.append([max(place - n // 4 - 1, 0), place + n + n // 4 + 1])
    target = b" ".join(wanted).decode()
    grams = [target[i : i + 4] for i in range(len(target) - 3)]
    best = None
    for a, b in regions:
        region = b" ".join(said[a:b]).decode()
        # an edit changes at most four of the passage's runs of four characters
        there = {region[i : i + 4] for i in range(len(region) - 3)}
        if sum(map(there.__contains__, grams)) >= len(grams) - 4 * limit:
            edits = edit_distance_within(target, region)
            best = edits if best is None else min(best, edits)
    return best


def find_leaks(docs: DataFrame, benchmark: DataFrame, max_edits: float = MAX_EDITS) -> DataFrame:
    """Passages found in documents: doc_id, item_id, edits and passage_chars, one row per pair with
    at most `max_edits` edits per character of the passage.

    Rows with a null id and texts without words match nothing; rows that share an id count as one
    document or passage, with their best match. Other columns are ignored.
    """
    keys = passage_keys(benchmark).checkpoint()
    starts = (
        document_keys(docs, keys)
        .join(keys, "key")
        .select("doc_id", "item_id", (F.col("at") - F.col("place")).alias("start"))
        .groupBy("doc_id", "item_id")
        .agg(F.collect_set("start").alias("starts"))
    )
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").alias("passage"))
    candidates = stored(starts.join(items, "item_id"), "leak-candidates")

    def distances(texts: pa.Array, passages: pa.Array, places: pa.Array) -> pa.Array:
        rows = zip(strings(texts), strings(passages), places.to_pylist(), strict=True)
        return pa.array([best_match(t, p, at, int(max_edits * len(p))) for t, p, at in rows], pa.int64())

    return (
        docs.select(F.col("doc_id").cast("long"), "text")
        .join(candidates, "doc_id")
        .select(
            "doc_id", "item_id", F.char_length("passage").cast("long").alias("passage_chars"),
            F.arrow_udf(distances, "long")("text", "passage", "starts").alias("edits"),
        )
        .where(F.col("edits") <= max_edits * F.col("passage_chars"))
        .groupBy("doc_id", "item_id")
        .agg(F.min("edits").alias("edits"), F.max("passage_chars").alias("passage_chars"))
    )


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents in which no benchmark passage is found. Texts are searched whatever their ids."""
    texts = docs.select(F.xxhash64("text").alias("doc_id"), "text")
    found = stored(find_leaks(texts, benchmark).select(F.col("doc_id").alias("leaking")).distinct(), "leaking-documents")
    return docs.join(found, F.xxhash64(docs["text"]) == found["leaking"], "left_anti")


def leaked_passages(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages in all documents."""
    tables = Tables(spark, root)
    return find_leaks(tables.table("documents"), tables.table("benchmark"))
