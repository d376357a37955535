"""Removal of byte passages that occur more than once in a corpus.

A string of `LENGTH` bytes is represented by the `ANCHOR`-byte piece inside it with the smallest
hash, so equal strings always have the same anchor at the same place. Only strings around anchors
that occur more than once can repeat. The different surroundings of such an anchor are compared by
Burrows-Wheeler transforms: each shard of them is transformed on its own, and the transforms are
merged by refining their interleaving one symbol at a time. After as many rounds as a string has
symbols, suffixes between which no boundary has appeared have that whole string in common; no
suffix is sorted again. The anchor itself is one symbol, which halves texts and rounds.

A boilerplate line may be the anchor of more surroundings than one task can hold. The strings in
those are counted by hash instead, which finds the same repeats and spreads over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbwise.llm.storage import stored
from kerbwise.llm.words import mix, powers, strings, text_blocks
from kerbwise.sources.tables import Tables

LENGTH = 200
ANCHOR = 100
DEPTH = LENGTH - ANCHOR + 1  # symbols of a string whose anchor counts as one
STRIDE = 1 << 20  # starts handled at once, so that long texts need no more memory
SHARD = 1 << 17  # symbols transformed together
BIN_STRINGS = 2_000  # surroundings compared in one task group, on average
BUSY = 20_000  # different surroundings of one anchor from which on their strings are counted
_PLACE = np.uint64((1 << 22) - 1)


def running_hash(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Totals T and factors f such that (T[b] - T[a]) * f[a] depends only on the bytes from a to b."""
    power, inverse = powers(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[: len(data)], out=total[1:])
    return total, inverse


def anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """For all `LENGTH`-byte strings inside the texts of a block, by run of neighbours with one
    anchor: row, first and last start, anchor place, hash of the anchor, hash of the surroundings."""
    n = len(data)
    none = np.zeros(0, np.int64)
    if n < LENGTH:
        return none, none, none, none, none.view(np.uint64), none.view(np.uint64)
    total, inverse = running_hash(data)
    hashes = mix((total[ANCHOR:] - total[:-ANCHOR]) * inverse[: n - ANCHOR + 1])
    least = (hashes & ~_PLACE) | np.arange(len(hashes), dtype=np.uint64)
    width, span = LENGTH - ANCHOR + 1, 1
    while 2 * span <= width:
        least, span = np.minimum(least[:-span], least[span:]), 2 * span
    if width > span:
        least = np.minimum(least[: span - width], least[width - span :])
    starts = np.arange(len(least))
    rows = np.searchsorted(offsets, starts, "right") - 1
    starts = starts[starts + LENGTH <= offsets[rows + 1]]
    place = (least[starts] & _PLACE).astype(np.int64)
    rows = rows[starts]
    run = np.flatnonzero((np.diff(place, prepend=-1) != 0) | (np.diff(rows, prepend=-1) != 0))
    first, place, rows = starts[run], place[run], rows[run]
    last = starts[np.append(run[1:], len(starts)) - 1] if len(run) else first
    around = mix((total[last + LENGTH] - total[first]) * inverse[first]) ^ mix((place - first).astype(np.uint64))
    return rows, first - offsets[rows], last - offsets[rows], place - offsets[rows], hashes[place], around


def anchor_runs(docs: DataFrame) -> DataFrame:
    """`anchors` of every document (doc_id, copy, text), with its ids."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, copies = (batch[c] for c in ("doc_id", "copy"))
            for block in text_blocks(batch["text"]):
                # a text longer than a stride is alone in its block and handled in overlapping pieces
                for at in range(0, max(len(block.data), 1), STRIDE) if len(block.offsets) == 2 else (0,):
                    data, offsets = block.data, block.offsets
                    if len(offsets) == 2:
                        data = data[at : at + STRIDE + LENGTH - 1]
                        offsets = np.array([0, len(data)])
                    rows, first, last, place, anchor, around = anchors(data, offsets)
                    take = pa.array(rows + block.first)
                    yield pa.RecordBatch.from_arrays(
                        [ids.take(take), copies.take(take), *(pa.array(x + at, pa.int64()) for x in (first, last, place)),
                         pa.array(anchor.view(np.int64)), pa.array(around.view(np.int64))],
                        names=["doc_id", "copy", "first", "last", "place", "anchor", "around"],
                    )

    return docs.select("doc_id", "copy", "text").mapInArrow(
        found, "doc_id long, copy long, first long, last long, place long, anchor long, around long"
    )


def transform(texts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Burrows-Wheeler transform of a shard of strings that are joined in one array, each closed by
    symbol 0, with equal suffixes in the order of their strings; and the suffix behind every symbol."""
    n = len(texts)
    rank = texts.astype(np.int64)
    rank[ends] = np.arange(len(ends)) - len(ends)  # every end differs, so comparison stops there
    order = np.argsort(rank, kind="stable")
    span = 1
    while True:
        step = np.zeros(n, np.int64)
        step[1:] = np.diff(rank[order]) != 0 if span == 1 else np.diff(pair[order]) != 0
        rank[order] = np.cumsum(step)
        if rank[order[-1]] == n - 1:
            break
        following = np.zeros(n, np.int64)
        following[:-span] = rank[span:]
        pair = rank * n + following
        order = np.argsort(pair, kind="stable")
        span *= 2
    return texts[order - 1], order


def merge(shards: list[tuple[np.ndarray, np.ndarray]], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Merge transforms by refining their interleaving `depth` times. Returns the suffixes (numbered
    through all shards) in merged order, and for each whether it differs from the one before within
    its first `depth` symbols."""
    symbols = np.concatenate([s for s, _ in shards])
    sizes = [len(s) for s, _ in shards]
    owner = np.repeat(np.arange(len(shards), dtype=np.uint16), sizes)
    ends = np.flatnonzero(symbols == 0)
    closing = owner[ends]
    new = np.zeros(len(symbols), bool)
    new[:1] = True
    for _ in range(depth):
        # the n-th suffix of a shard in the interleaving stands behind the n-th symbol of its transform
        before = np.empty_like(symbols)
        before[np.argsort(owner, kind="stable")] = symbols
        order = np.argsort(before, kind="stable")
        block = np.cumsum(new)[order]
        owner, before = owner[order], before[order]
        new = np.append(True, (np.diff(block) != 0) | (before[1:] != before[:-1]))
        # ends keep the order of their strings, and none equals another
        owner[: len(ends)], new[: len(ends)] = closing, True
    suffixes = np.empty(len(symbols), np.int64)
    starts = np.cumsum([0, *sizes[:-1]])
    suffixes[np.argsort(owner, kind="stable")] = np.concatenate([s + a for (_, s), a in zip(shards, starts, strict=True)])
    return suffixes, new


def repeated_starts(strings: list[np.ndarray]) -> list[np.ndarray]:
    """For each string of symbols (1 and up), which starts begin `DEPTH` symbols that also begin
    elsewhere in the strings."""
    lengths = np.array([len(s) + 1 for s in strings])
    ends = np.cumsum(lengths) - 1
    texts = np.concatenate([x for s in strings for x in (s, np.zeros(1, np.uint16))])
    cuts = [0, *(np.flatnonzero(np.diff(ends // SHARD)) + 1), len(strings)]
    shards = []
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        low = ends[a] + 1 - lengths[a]
        shards.append(transform(texts[low : ends[b - 1] + 1], ends[a:b] - low))
    suffixes, new = merge(shards, DEPTH)
    repeated = np.zeros(len(texts), bool)
    repeated[suffixes] = ~new | np.append(~new[1:], False)
    return [repeated[e + 1 - n : max(e + 1 - DEPTH, e + 1 - n)] for e, n in zip(ends, lengths, strict=True)]


def compared(surroundings: DataFrame) -> DataFrame:
    """Repeated byte ranges (doc_id, copy, low, high) of surroundings (doc_id, copy, first, place,
    anchor, single, bytes) that share anchors."""
    bins = max(1, surroundings.count() // BIN_STRINGS)

    def ranges(table: pa.Table) -> pa.Table:
        columns = table.to_pydict()
        _, numbers = np.unique(np.array(columns["anchor"]), return_inverse=True)
        strings = []
        for data, place, number in zip(columns["bytes"], np.subtract(columns["place"], columns["first"]), numbers, strict=True):
            text = np.frombuffer(data, np.uint8).astype(np.uint16) + 1
            strings.append(np.concatenate([text[:place], [257 + number], text[place + ANCHOR :]]).astype(np.uint16))
        out = []
        for i, starts in enumerate(repeated_starts(strings)):
            if columns["single"][i]:
                edges = np.flatnonzero(np.diff(np.concatenate([[0], starts.view(np.int8), [0]])))
                low = columns["first"][i]
                out += ((columns["doc_id"][i], columns["copy"][i], low + a, low + b - 1 + LENGTH) for a, b in edges.reshape(-1, 2).tolist())
        return pa.Table.from_pylist([dict(zip(_RANGES.names, r, strict=True)) for r in out], schema=_RANGES)

    return surroundings.groupBy(F.pmod(F.xxhash64("anchor"), F.lit(bins))).applyInArrow(
        ranges, "doc_id long, copy long, low long, high long"
    )


def counted(surroundings: DataFrame) -> DataFrame:
    """What `compared` returns, as one range per string, by counting the hashes of all strings."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data = batch["bytes"].to_pylist()
            offsets = np.cumsum([0, *map(len, data)])
            total, inverse = running_hash(np.frombuffer(b"".join(data), np.uint8))
            starts = np.arange(max(offsets[-1] - LENGTH + 1, 0))
            rows = np.searchsorted(offsets, starts, "right") - 1
            inside = starts + LENGTH <= offsets[rows + 1]
            starts, rows = starts[inside], rows[inside]
            hashes = mix((total[starts + LENGTH] - total[starts]) * inverse[starts])
            low = batch["first"].to_numpy()[rows] + starts - offsets[rows]
            yield pa.RecordBatch.from_arrays(
                [*(batch[c].take(pa.array(rows)) for c in ("doc_id", "copy", "single")), pa.array(low), pa.array(hashes.view(np.int64))],
                names=["doc_id", "copy", "single", "low", "string"],
            )

    found = surroundings.mapInArrow(hashed, "doc_id long, copy long, single boolean, low long, string long")
    repeated = found.groupBy("string").count().where("count > 1")
    return found.where("single").join(repeated, "string").select("doc_id", "copy", "low", (F.col("low") + LENGTH).alias("high"))


_RANGES = pa.schema([("doc_id", pa.int64()), ("copy", pa.int64()), ("low", pa.int64()), ("high", pa.int64())])


def cut(text: str, lows: list[int], highs: list[int]) -> tuple[bytes, int, int]:
    """What is left of a text without the given byte ranges, how many bytes went, in how many runs."""
    data, kept, at, spans = text.encode(), [], 0, 0
    for low, high in sorted(zip(lows, highs, strict=True)):
        if low > at or spans == 0:
            kept.append(data[at:low])
            spans += 1
        at = max(at, high)
    kept.append(data[at:])
    rest = b"".join(kept)
    return rest, len(data) - len(rest), spans


def repeated_runs(docs: DataFrame) -> DataFrame:
    """The `anchor_runs` whose anchor occurs again, with `copies` (runs with the same surroundings),
    `kinds` (different surroundings of the anchor) and `chosen` (true for one run of each kind).
    Frequent anchors are counted before they are shuffled, and split by the joins."""
    runs = stored(anchor_runs(docs), "anchors")
    # stored, since Spark splits a frequent key only in joins whose sides come straight from a shuffle
    again = stored(runs.groupBy("anchor").count().where("count > 1").select("anchor"), "frequent-anchors")
    runs = stored(runs.join(again, "anchor").withColumn("mark", F.xxhash64("doc_id", "copy", "first")), "repeated-anchors")
    kinds = runs.groupBy("anchor", "around").agg(F.count("*").alias("copies"), F.min("mark").alias("least"))
    variety = kinds.groupBy("anchor").agg(F.count("*").alias("kinds"))
    return runs.join(kinds.join(variety, "anchor"), ["anchor", "around"]).withColumn("chosen", F.expr("mark = least"))


def repeated_ranges(docs: DataFrame, busy: int = BUSY) -> DataFrame:
    """Byte ranges (doc_id, copy, low, high) of documents (doc_id, copy, text) covered by a string of
    `LENGTH` bytes that also starts elsewhere, in the same document or another. Anchors with more
    than `busy` different surroundings take the counting way."""
    runs = stored(repeated_runs(docs).select("doc_id", "copy", "first", "last", "place", "anchor", "copies", "kinds", "chosen"), "counted-anchors")
    whole = runs.where("copies > 1").select("doc_id", "copy", F.col("first").alias("low"), (F.col("last") + LENGTH).alias("high"))

    def slices(texts: pa.Array, firsts: pa.Array, lasts: pa.Array) -> pa.Array:
        rows = zip(strings(texts), firsts.to_pylist(), lasts.to_pylist(), strict=True)
        out = []
        for text, first, last in rows:
            data = text.encode()
            out.append([data[a : b + LENGTH] for a, b in zip(first, last, strict=True)])
        return pa.array(out, pa.list_(pa.binary()))

    # of equal surroundings one is compared with the others; only those that occur once need an answer
    one = F.struct("first", "last", "place", "anchor", (F.col("copies") == 1).alias("single"), (F.col("kinds") > busy).alias("busy"))
    wanted = runs.where("chosen and kinds > 1").groupBy("doc_id", "copy").agg(F.sort_array(F.collect_list(one)).alias("runs"))
    surroundings = (
        docs.join(wanted, ["doc_id", "copy"])
        .select("doc_id", "copy", "runs", F.arrow_udf(slices, "array<binary>")("text", "runs.first", "runs.last").alias("bytes"))
        .dropDuplicates(["doc_id", "copy"])
        .select("doc_id", "copy", F.explode(F.arrays_zip("runs", "bytes")).alias("one"))
        .select("doc_id", "copy", "one.runs.*", "one.bytes")
    )
    surroundings = stored(surroundings, "surroundings")
    return whole.union(compared(surroundings.where("not busy"))).union(counted(surroundings.where("busy")))


def without_repeats(docs: DataFrame, busy: int = BUSY) -> DataFrame:
    """Documents without their repeated passages: doc_id, n_bytes, n_removed, n_spans and kept (the
    remaining bytes), one row per input row. Texts count as UTF-8 bytes, null texts as empty. Rows
    that repeat another row repeat its bytes too. Other columns are ignored. `busy` as in `repeated_ranges`."""
    text = F.coalesce("text", F.lit(""))
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 62))).alias("doc_id"), F.xxhash64(text).alias("copy"), text.alias("text"))
    ranges = repeated_ranges(docs, busy).groupBy("doc_id", "copy").agg(F.collect_list(F.struct("low", "high")).alias("ranges"))

    def removed(texts: pa.Array, lows: pa.Array, highs: pa.Array) -> pa.Array:
        rows = zip(strings(texts), lows.to_pylist(), highs.to_pylist(), strict=True)
        names = ("kept", "n_removed", "n_spans")
        return pa.array([dict(zip(names, cut(t, a or [], b or []), strict=True)) for t, a, b in rows],
                        pa.struct([("kept", pa.binary()), ("n_removed", pa.int64()), ("n_spans", pa.int64())]))

    cleaned = F.arrow_udf(removed, "struct<kept: binary, n_removed: long, n_spans: long>")
    return docs.join(ranges, ["doc_id", "copy"], "left").select(
        F.nullif("doc_id", F.lit(-(1 << 62))).alias("doc_id"),
        F.octet_length("text").cast("long").alias("n_bytes"),
        cleaned("text", "ranges.low", "ranges.high").alias("cleaned"),
    ).select("doc_id", "n_bytes", "cleaned.n_removed", "cleaned.n_spans", "cleaned.kept")


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What repeated passages take from every document, with a digest of the rest."""
    return without_repeats(Tables(spark, root).table("documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
