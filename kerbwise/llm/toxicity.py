"""Toxicity classifier: logistic regression over hashed words, learned with FTRL-proximal.

A text's features are its words, their beginnings (a stem shows through its endings), its word
pairs and its skip-grams (words with one other between them), each hashed into one of `BUCKETS`
and counted once per text. Follow-the-regularised-leader keeps a learning rate per coordinate and
an L1 penalty that leaves most weights at zero, so the model that travels to the executors is a few
thousand numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbwise.llm.storage import stored
from kerbwise.llm.words import Block, mix, text_blocks, words
from kerbwise.sources.tables import Tables

LABELLED_ROWS = 50_000  # labelled documents used to fit the model, at most
SHARD_BYTES = 8 << 20  # text that one task learns from
BUCKETS = 1 << 22
BEGINNINGS = (4, 5, 6)  # bytes of a word that count as its stem
EPOCHS = 6
ALPHA, BETA, L1, L2 = 1.0, 1.0, 8.0, 1.0
THRESHOLD = 0.3
# Letters, digits and bytes of characters beyond ASCII form words; every other byte separates them.
_TO_SPACE = np.array([b if b >= 128 or chr(b).isalnum() else 0x20 for b in range(256)], np.uint8)


def features(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """(bucket, row) of every feature occurrence in a block of texts."""
    found = words(block._replace(data=_TO_SPACE[block.data]))
    kinds, owners = [found.hashes], [found.rows]
    for apart in (1, 2):
        n = max(len(found.hashes) - apart, 0)
        same = found.rows[:n] == found.rows[len(found.rows) - n :]
        pairs = mix(found.hashes[:n] * np.uint64(2 * apart + 1)) ^ found.hashes[len(found.hashes) - n :]
        kinds.append(pairs[same])
        owners.append(found.rows[:n][same])
    lower = np.append(block.data | 0x20, np.zeros(max(BEGINNINGS), np.uint8)).astype(np.uint64)
    stem = np.zeros(len(found.starts), np.uint64)
    for k in range(max(BEGINNINGS)):
        stem = stem * np.uint64(257) + lower[found.starts + k] + np.uint64(1)
        if k + 1 in BEGINNINGS:
            long = found.ends - found.starts > k
            kinds.append(stem[long])
            owners.append(found.rows[long])
    return (mix(np.concatenate(kinds)) % np.uint64(BUCKETS)).astype(np.int64), np.concatenate(owners)


def learn(texts: pa.Array, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets with a weight, and their weights, after `EPOCHS` passes over the texts in the given
    order. Features of a single text are left out: they tell nothing about others."""
    keys = []
    for block in text_blocks(texts):
        bucket, row = features(block)
        keys.append(np.unique((row + block.first) * BUCKETS + bucket))
    keys = np.concatenate(keys) if keys else np.zeros(0, np.int64)
    rows, (buckets, at, texts_with) = keys // BUCKETS, np.unique(keys % BUCKETS, return_inverse=True, return_counts=True)
    shared = texts_with[at] > 1
    rows, at = rows[shared], at[shared]
    bounds = np.searchsorted(rows, np.arange(len(texts) + 1))
    bias = len(buckets)  # one more coordinate, which every text has
    z, n = np.zeros(bias + 1), np.zeros(bias + 1)
    penalty = np.full(bias + 1, L1)
    penalty[bias] = 0

    def weights(i: np.ndarray | slice) -> np.ndarray:
        shrunk = np.sign(z[i]) * np.maximum(np.abs(z[i]) - penalty[i], 0)
        return -shrunk / ((BETA + np.sqrt(n[i])) / ALPHA + L2)

    examples = [np.append(at[a:b], bias) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    for _ in range(EPOCHS):
        for i, label in zip(examples, labels, strict=True):
            w = weights(i)
            gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label
            step = (np.sqrt(n[i] + gradient**2) - np.sqrt(n[i])) / ALPHA
            z[i] += gradient - step * w
            n[i] += gradient**2
    learned = weights(slice(None))
    kept = np.flatnonzero(learned)
    return np.append(buckets, -1)[kept], learned[kept]


def train(docs: DataFrame, labels: DataFrame) -> dict[int, float]:
    """Weight of every bucket that has one; bucket -1 holds the bias.

    Labels (doc_id, toxic) with repeated ids count as toxic if any of them does; null labels count
    as clean. At most `LABELLED_ROWS` documents, chosen by a hash of their id, are used. They are
    dealt to tasks by hash; each learns a model of its share, and the models are averaged. Without
    labelled documents the model is empty.
    """
    sample = (
        labels.where("doc_id is not null")
        .groupBy("doc_id")
        .agg(F.coalesce(F.max("toxic"), F.lit(0)).cast("double").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(LABELLED_ROWS)
    )
    # LABELLED_ROWS rows of two numbers are broadcast, so that the corpus is filtered where it lies
    chosen = stored(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id"), "toxicity-sample")
    size = chosen.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = size // SHARD_BYTES + 1

    def learn_shard(table: pa.Table) -> pa.Table:
        order = table.sort_by([("place", "ascending"), ("text", "ascending")])
        bucket, weight = learn(order["text"].combine_chunks(), order["toxic"].to_numpy())
        return pa.table({"bucket": pa.array(bucket, pa.int64()), "weight": pa.array(weight, pa.float64())})

    place = F.xxhash64(F.lit("shard"), "doc_id")
    learned = (
        chosen.select("text", "toxic", place.alias("place"), F.pmod(place, F.lit(shards)).alias("shard"))
        .groupBy("shard")
        .applyInArrow(learn_shard, "bucket long, weight double")
        .groupBy("bucket")
        .agg((F.sum("weight") / shards).alias("weight"))
    )
    return {r["bucket"]: r["weight"] for r in learned.collect()}  # at most BUCKETS + 1 rows


def toxicity(text: Column | str, model: dict[int, float]) -> Column:
    """Probability that a text is toxic; a null text is an empty one, which the bias alone decides."""
    bias = model.get(-1, 0.0)
    known = np.array(sorted(k for k in model if k >= 0), np.int64)
    weights = np.array([model[int(k)] for k in known])

    def scores(texts: pa.Array) -> pa.Array:
        telling = np.zeros(BUCKETS, bool)
        telling[known] = True
        out = np.full(len(texts), bias)
        for block in text_blocks(texts):
            bucket, row = features(block)
            hit = telling[bucket]
            once = np.unique(row[hit] * BUCKETS + bucket[hit])
            weight = weights[np.searchsorted(known, once % BUCKETS)]
            out[block.first : block.last] += np.bincount(once // BUCKETS, weight, block.last - block.first)
        return pa.array(1 / (1 + np.exp(-np.clip(out, -30, 30))), pa.float64())

    return F.arrow_udf(scores, "double")(text)


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: doc_id, score (0 to 1) and predicted (1 from `THRESHOLD` on)."""
    score = toxicity("text", train(docs, labels)).alias("score")
    return docs.select("doc_id", score).withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def is_held_out(doc_id: Column | str) -> Column:
    """Whether a document's label is kept for judging the model: about a quarter of them are."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def scored_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of all documents by a model that never saw the labels of the held-out ones."""
    tables = Tables(spark, root)
    labels = tables.table("labels").where(~is_held_out("doc_id"))
    scored = score_documents(tables.table("documents"), labels)
    return scored.select("doc_id", is_held_out("doc_id").alias("held_out"), "score", "predicted")
