"""Set-similarity join of documents on word shingles, with partition-enumeration signatures.

Two sets of similar size can only reach a high Jaccard similarity when they differ in few elements.
The shingle domain is hashed into more groups of parts than half the allowed differences, so some
group holds at most one differing element; leaving out each of its `PARTS` parts in turn, one of
the remaining subsets is equal in both sets. The hash of every such subset is a signature, hence
every pair above the threshold shares at least one, and the full sets are compared only within
signatures. Sizes are cut into bands, each with its own number of groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbwise.llm.components import connected_components
from kerbwise.llm.storage import stored
from kerbwise.llm.verified import candidate_groups, verified_links
from kerbwise.llm.words import by_row, mix, shingles, text_blocks, words
from kerbwise.sources.tables import Tables

PARTS = 3  # parts of a group, of which one at a time is left out
BAND = 1.3  # largest over smallest set size of a band
SPARE = 2  # groups beyond those needed, where sparse signatures are left out
SPARSE = 3  # elements of a signature, below which unrelated sets often share it


def size_bands(size: int, percent: int) -> Iterator[tuple[int, int]]:
    """(band, most differing elements of a linked pair) for the bands in which a set of this size
    can meet a partner: its own, and the next one when a larger partner may lie there."""
    band, low = 0, 1
    while low * percent <= size * 100:
        high = max(low + 1, int(low * BAND))
        if size < high:
            # |A| + |B| - 2 * common with common >= percent / 100 * union and both below `high`
            yield band, 2 * (high - 1) * (100 - percent) // (100 + percent)
        band, low = band + 1, high


def set_signatures(elements: np.ndarray, percent: int) -> np.ndarray:
    """Signatures of a set of 64-bit hashes. Any two different sets at or above the threshold have one
    in common; below 90 % a pair that is just at the threshold misses all with a probability of less
    than 1 in 4,000. Sets so small that a partner must be equal have none."""
    out = [np.zeros(0, np.uint64)]
    for band, most in size_bands(len(elements), percent):
        if most == 0:
            continue
        groups = (most + 2) // 2
        # Far below a similarity of 0.9 groups are small, and in large sets some signatures cover
        # next to nothing. Those are left out, and spare groups give every pair two more meetings.
        thin = percent < 90 and groups >= 8
        groups += SPARE * thin
        place = mix(elements + np.uint64(band + 1))
        table = np.zeros(groups * PARTS, np.uint64)
        np.add.at(table, (place % np.uint64(groups * PARTS)).astype(np.int64), mix(place))
        table = table.reshape(groups, PARTS)
        rest = table.sum(axis=1, dtype=np.uint64)[:, None] - table
        name = (np.arange(groups * PARTS, dtype=np.uint64) + np.uint64(band << 32)).reshape(groups, PARTS)
        signatures = mix(rest ^ mix(name))
        if thin:
            filled = np.bincount((place % np.uint64(groups * PARTS)).astype(np.int64), minlength=groups * PARTS).reshape(groups, PARTS)
            signatures = signatures[filled.sum(axis=1)[:, None] - filled >= SPARSE]
        out.append(signatures.ravel())
    return np.concatenate(out)


def shingle_sets(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Per document: doc_id, n_shingles, a 128-bit key of its shingle set, and its signatures."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch["text"]):
                hashes, owners = shingles(words(block), width)
                sets = [np.unique(s) for s in by_row(hashes, owners, block.last - block.first)]
                keys = [[int(mix(s ^ np.uint64(salt)).sum(dtype=np.uint64).view(np.int64)) for s in sets] for salt in (1, 2)]
                signatures = [set_signatures(s, percent).view(np.int64) for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"].slice(block.first, len(sets)).cast(pa.int64()),
                        pa.array([len(s) for s in sets], pa.int64()),
                        *(pa.array(k, pa.int64()) for k in keys),
                        pa.array(signatures, pa.list_(pa.int64())),
                    ],
                    names=["doc_id", "n_shingles", "key_a", "key_b", "signatures"],
                )

    return docs.select("doc_id", "text").mapInArrow(
        sketch, "doc_id long, n_shingles long, key_a long, key_b long, signatures array<long>"
    )


def similar_documents(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Classes of documents connected by links 100 * intersection >= percent * union of their sets
    of `width`-word shingles: one row (doc_id, n_shingles, component_id) per input row, where
    component_id is the smallest doc_id that links reach, the document's own included.

    Texts are lower-cased (A-Z). Texts without words and null texts have no shingles and are linked
    with nothing; a null doc_id keeps a null component unless its set has other documents. Other
    columns are ignored. Equal sets are merged before signatures are compared, so a group of copies
    costs as much as one document.
    """
    sets = stored(shingle_sets(docs, width, percent), "shingle-sets")
    key = ["key_a", "key_b", "n_shingles"]
    distinct = (
        sets.where("n_shingles > 0 and doc_id is not null")
        .groupBy(*key)
        .agg(F.min(F.struct("doc_id", "signatures")).alias("first"))
        .select(*key, F.col("first.doc_id").alias("node"), F.col("first.signatures").alias("signatures"))
    )
    signatures = distinct.select("node", F.explode("signatures").alias("signature"))
    groups = candidate_groups(signatures).checkpoint()
    texts = docs.select(F.col("doc_id").cast("long").alias("node"), "text")
    classes = connected_components(verified_links(groups, texts, width, percent))
    nodes = distinct.select(*key, "node").join(classes, "node", "left")
    return sets.join(nodes, key, "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component", "node", "doc_id").alias("component_id"),
    )


def linked_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents joined on at least 90 % similarity of their three-word shingles."""
    return similar_documents(Tables(spark, root).table("documents"), width=3, percent=90)
