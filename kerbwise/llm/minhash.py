"""MinHash fingerprints of documents and near-duplicate classes built on them.

A fingerprint holds the minima of `PERMUTATIONS` universal hash functions over the document's word
shingles, 16 bits each. The share of equal minima of two fingerprints estimates the Jaccard
similarity of the two shingle sets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbwise.llm.components import connected_components
from kerbwise.llm.verified import candidate_groups, verified_links
from kerbwise.llm.words import mix, shingles, text_blocks, words
from kerbwise.sources.tables import Tables

PERMUTATIONS = 128
BAND_ROWS = 5  # a pair at similarity 0.8 misses all 25 bands once in 20,000 times
SHINGLE_WORDS = 5

_seeds = mix(np.arange(1, 2 * PERMUTATIONS + 1, dtype=np.uint64))
_factors, _offsets = _seeds[:PERMUTATIONS] | np.uint64(1), _seeds[PERMUTATIONS:]


def minima(hashes: np.ndarray, rows: np.ndarray, n_rows: int) -> np.ndarray:
    """(rows, permutations) array of 16-bit minima; rows without shingles hold one fixed value."""
    least = np.full((PERMUTATIONS, n_rows), np.iinfo(np.uint64).max, np.uint64)
    if len(hashes):
        firsts = np.flatnonzero(np.diff(rows, prepend=-1))
        value = np.empty_like(hashes)
        for p in range(PERMUTATIONS):
            np.multiply(hashes, _factors[p], out=value)
            np.add(value, _offsets[p], out=value)
            least[p, rows[firsts]] = np.minimum.reduceat(value, firsts)
    return mix(least.T).astype("<u2")


def _fingerprints(texts: pa.Array) -> pa.Array:
    out = []
    for block in text_blocks(texts):
        hashes, rows = shingles(words(block), SHINGLE_WORDS)
        out += map(np.ndarray.tobytes, minima(hashes, rows, block.last - block.first))
    return pa.array(out, pa.binary())


def _shares(a: pa.Array, b: pa.Array) -> pa.Array:
    pairs = (np.frombuffer(b"".join(x.to_pylist()), "<u2").reshape(-1, PERMUTATIONS) for x in (a, b))
    return pa.array(np.equal(*pairs).mean(axis=1) if len(a) else [], pa.float64())


def fingerprint(text: Column | str) -> Column:
    """Binary fingerprint of a text (lower-cased, five-word shingles; fewer words count as one
    shingle). Equal texts have equal fingerprints; null and empty texts share one."""
    return F.arrow_udf(_fingerprints, "binary")(text)


def likeness(a: Column | str, b: Column | str) -> Column:
    """Estimated Jaccard similarity, 0 to 1, of the texts behind two fingerprints."""
    return F.arrow_udf(_shares, "double")(a, b)


def near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Near-duplicate classes: one row (doc_id, component_id) per input row.

    Documents whose fingerprints agree in a whole band are candidates; a link needs a Jaccard
    similarity of at least `percent` % of the real shingle sets, and component_id is the smallest
    doc_id that links reach. Equal texts are merged first. Texts without words and null texts are
    linked with nothing; rows with a null doc_id keep a null component unless their text has other
    rows. Other columns are ignored.
    """
    keyed = docs.select(F.col("doc_id").cast("long"), "text", F.sha2(F.coalesce("text", F.lit("")), 256).alias("key"))
    distinct = keyed.groupBy("key").agg(F.min("doc_id").alias("node"), F.first("text").alias("text"))
    distinct = distinct.where("node is not null").withColumn("fingerprint", fingerprint("text"))
    bands = [
        F.xxhash64(F.lit(b), F.substring("fingerprint", 2 * BAND_ROWS * b + 1, 2 * BAND_ROWS))
        for b in range(PERMUTATIONS // BAND_ROWS)
    ]
    worded = distinct.where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    groups = candidate_groups(worded.select("node", F.explode(F.array(*bands)).alias("signature"))).checkpoint()
    texts = docs.select(F.col("doc_id").cast("long").alias("node"), "text")
    classes = connected_components(verified_links(groups, texts, SHINGLE_WORDS, percent))
    nodes = (
        keyed.where(F.col("text").rlike(r"[^\x20\x09-\x0D]")).groupBy("key").agg(F.min("doc_id").alias("node"))
        .join(classes, "node", "left")
    )
    return keyed.drop("text").join(nodes, "key", "left").select(
        "doc_id", F.coalesce("component", "node", "doc_id").alias("component_id")
    )


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate classes of all documents at a similarity of 0.8."""
    return near_duplicates(Tables(spark, root).table("documents"))
