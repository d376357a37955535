"""Exact set-similarity links inside candidate groups.

A signature scheme says which documents may be similar; this module turns its groups into links
that are checked on the full shingle sets. Groups of any size are worked off in pairs of blocks of
`BLOCK` documents, each pair a task group of its own, and only a spanning forest of the links
leaves a task, never all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbwise.llm.components import connected_components
from kerbwise.llm.storage import stored
from kerbwise.llm.words import by_row, shingles, text_blocks, words

BLOCK = 512


def candidate_groups(signatures: DataFrame) -> DataFrame:
    """(node, component) for nodes that share a signature, directly or through others.

    `signatures` has a row (node, signature) per signature of a node. Within a signature every
    node is tied to the smallest one, so a signature of n nodes makes n ties, not n * n pairs.
    """
    ties = (
        signatures.withColumn("hub", F.min("node").over(Window.partitionBy("signature")))
        .where("node != hub")
        .select("node", "hub")
        .distinct()
    )
    return connected_components(ties, "node", "hub")


def task_members(groups: DataFrame) -> DataFrame:
    """(node, component, task): the task groups in which the nodes of candidate groups are compared.
    Small candidate groups share them, about `BLOCK` nodes to each however many nodes there are."""
    sizes = groups.groupBy("component").agg(F.count("*").alias("size"))
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    spread = F.pmod(F.xxhash64("node"), blocks).cast("int")
    tasks = max(BLOCK, -(-groups.count() // BLOCK))
    return (
        groups.join(sizes, "component")
        .withColumn("blocks", blocks)
        .withColumn("block", spread)
        # block b meets every other block once: the pair is named by its smaller and larger number
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            "node",
            "component",
            F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("component"), F.lit(tasks))).otherwise(
                F.xxhash64("component", F.least("block", "other"), F.greatest("block", "other"))
            ).alias("task"),
        )
    )


def verified_links(groups: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Links (a, b) between nodes of one group whose sets of `width`-word shingles satisfy
    100 * intersection >= percent * union; enough of them to connect whatever is connected.

    `texts` has a row (node, text) per node at least; rows of other nodes are ignored.
    """
    # stored, so that the planner knows its size and few candidates cause no shuffle of all texts
    rows = texts.join(stored(task_members(groups), "candidates"), "node").select("task", "component", "node", "text")

    def link(table: pa.Table) -> pa.Table:
        table = table.sort_by("component").combine_chunks()
        groups = table["component"].to_numpy()
        nodes = table["node"].to_numpy()
        sets: list[np.ndarray] = []
        for chunk in table["text"].chunks:
            for block in text_blocks(chunk):
                hashes, owners = shingles(words(block), width)
                sets += map(np.unique, by_row(hashes, owners, block.last - block.first))
        bounds = [*np.flatnonzero(np.diff(groups, prepend=groups[0] - 1)), len(groups)]
        found = [
            pair
            for lo, hi in zip(bounds[:-1], bounds[1:], strict=True)
            for pair in forest(nodes[lo:hi], sets[lo:hi], percent)
        ]
        return pa.table(
            {"a": pa.array([p[0] for p in found], pa.int64()), "b": pa.array([p[1] for p in found], pa.int64())}
        )

    return rows.groupBy("task").applyInArrow(link, "a long, b long")


def forest(nodes: np.ndarray, sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Links that connect the similar sets among the given ones, one fewer than each class has
    members. Empty sets have no links."""
    n = len(nodes)
    similar = similar_pairs(sets, percent)
    label = np.arange(n)
    for i in range(n):
        for j in np.flatnonzero(similar[i, :i]):
            if label[i] != label[j]:
                label[label == label[i]] = label[j]
                yield int(nodes[i]), int(nodes[j])


def similar_pairs(sets: list[np.ndarray], percent: int, columns: int = 4096) -> np.ndarray:
    """Matrix of which sets satisfy 100 * intersection >= percent * union (exact integers)."""
    n = len(sets)
    sizes = np.array([len(s) for s in sets], np.int64)
    owner = np.repeat(np.arange(n), sizes)
    _, ids, counts = np.unique(np.concatenate([*sets, np.zeros(0, np.uint64)]), return_inverse=True, return_counts=True)
    shared = counts[ids] > 1
    ids, owner = ids[shared], owner[shared]
    order = np.argsort(ids, kind="stable")
    ids, owner = ids[order], owner[order]
    ids = np.cumsum(np.diff(ids, prepend=-1) != 0) - 1
    common = np.zeros((n, n), np.int64)
    for first in range(0, int(ids[-1]) + 1 if len(ids) else 0, columns):
        lo, hi = np.searchsorted(ids, [first, first + columns])
        part = np.zeros((n, columns), np.float32)
        part[owner[lo:hi], ids[lo:hi] - first] = 1
        common += (part @ part.T).astype(np.int64)
    union = sizes[:, None] + sizes[None, :] - common
    return (100 * common >= percent * union) & (union > 0) & (common > 0)
