"""Ranked lexical search: the best documents for each of a set of queries, with exact scores.

Two passes over the corpus. The first reads the texts once and keeps, per document, how often each
query term occurs. The second goes through blocks of documents term at a time, rarest term first.
A document gets an accumulator for a query when one of its terms comes up; once the remaining terms
together cannot lift a new document to the score of the k-th best so far, no accumulator is added
and only the existing ones are updated. What a task has found raises the bar for its next block, and
its best k per query are all that leave it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbwise.llm.storage import stored
from kerbwise.llm.words import Block, Words, text_blocks, words
from kerbwise.sources.tables import Tables

BEST = 10
BLOCK_DOCS = 5000  # documents whose accumulators exist at a time
QUERY_TERMS = 1 << 20  # different terms looked up in one pass over the texts
LENGTH_PERCENT = 90  # how much a document's length counts
# Letters, digits and bytes of characters beyond ASCII form terms; every other byte separates them.
_TO_SPACE = np.array([b if b >= 128 or chr(b).isalnum() else 0x20 for b in range(256)], np.uint8)


def terms(block: Block) -> Words:
    """The terms of a block of texts, A-Z in lower case. Terms are told apart by 64-bit hashes."""
    return words(block._replace(data=_TO_SPACE[block.data]))


def query_terms(queries: list[tuple[object, str | None]]) -> tuple[np.ndarray, list[np.ndarray]]:
    """All different term hashes of the queries, sorted, and each query's own as positions in them."""
    own: list[np.ndarray] = []
    for block in text_blocks(pa.array([text for _, text in queries], pa.string())):
        found = terms(block)
        own += [np.unique(found.hashes[found.rows == i]) for i in range(block.last - block.first)]
    known = np.unique(np.concatenate(own)) if own else np.zeros(0, np.uint64)
    return known, [np.searchsorted(known, t) for t in own]


def term_counts(docs: DataFrame, known: np.ndarray) -> DataFrame:
    """Per document with a term: doc_id, n (its terms with repeats), and the positions in `known` of
    the query terms it holds (`term`) with their occurrences (`tf`). A null text has no term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id")
            for block in text_blocks(batch.column("text")):
                size = block.last - block.first
                found = terms(block)
                at = np.searchsorted(known, found.hashes)
                hit = known[np.minimum(at, len(known) - 1)] == found.hashes if len(known) else np.zeros(len(at), bool)
                pairs, tf = np.unique(found.rows[hit] * (len(known) + 1) + at[hit], return_counts=True)
                row, term = np.divmod(pairs, len(known) + 1)
                bounds = pa.array(np.searchsorted(row, np.arange(size + 1)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [
                        ids.slice(block.first, size),
                        pa.array(np.bincount(found.rows, minlength=size), pa.int64()),
                        pa.ListArray.from_arrays(bounds, pa.array(term, pa.int32())),
                        pa.ListArray.from_arrays(bounds, pa.array(tf, pa.int32())),
                    ],
                    names=["doc_id", "n", "term", "tf"],
                )

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(count, "doc_id long, n long, term array<int>, tf array<int>").where("n > 0")


def term_weights(counts: DataFrame, n_terms: int) -> tuple[int, int, np.ndarray]:
    """Documents with a term, all their terms with repeats, and each query term's weight, which is
    larger the fewer documents hold it."""
    total = counts.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = counts.select(F.explode("term").alias("term")).groupBy("term").agg(F.count("*").alias("df"))
    weight = F.floor(1000 * F.ln((2.0 * total[0] + 2) / (2.0 * F.col("df") + 1))).cast("long").alias("weight")
    weights = np.zeros(n_terms, np.int64)
    for row in holding.select("term", weight).toLocalIterator():  # at most one row per query term
        weights[row["term"]] = row["weight"]
    return total[0], total[1], weights


class BestDocuments:
    """The best documents of each query among those seen so far by one task."""

    def __init__(self, queries: list[np.ndarray], weights: np.ndarray, best: int):
        self.weights, self.best = weights, best
        # rarest first: the highest weight belongs to the term in the fewest documents
        self.queries = [q[np.argsort(-weights[q], kind="stable")] for q in queries]
        self.scores = [np.zeros(0, np.int64) for _ in queries]
        self.ids = [np.zeros(0, np.int64) for _ in queries]

    def add(self, ids: np.ndarray, rows: np.ndarray, term: np.ndarray, impact: np.ndarray) -> None:
        """Take in a block: `impact` is what `term` adds to the score of the document at `rows`."""
        order = np.argsort(term, kind="stable")
        rows, impact = rows[order], impact[order]
        bounds = np.searchsorted(term[order], np.arange(len(self.weights) + 1))
        highest = np.zeros(len(self.weights), np.int64)
        present = np.flatnonzero(np.diff(bounds))
        if len(present):
            highest[present] = np.maximum.reduceat(impact, bounds[present])
        total = np.zeros(len(ids), np.int64)
        for number, query in enumerate(self.queries):
            self._add_query(number, query[highest[query] > 0], ids, rows, impact, bounds, highest, total)

    def _add_query(self, number, query, ids, rows, impact, bounds, highest, total) -> None:
        before = self.scores[number]
        bar = before[-1] if len(before) == self.best else 0
        remaining = highest[query][::-1].cumsum()[::-1]
        open_, touched = True, []
        for term, bound in zip(query, remaining, strict=True):
            at, gain = rows[bounds[term] : bounds[term + 1]], impact[bounds[term] : bounds[term + 1]]
            if open_ and bound < bar:
                open_ = False  # a document that has nothing yet can no longer be among the best
            elif open_ and len(total) >= self.best and total.max() > bound:
                bar = max(bar, np.partition(total, -self.best)[-self.best])
                open_ = bound >= bar
            if open_:
                touched.append(at)
            else:
                known = total[at] > 0
                at, gain = at[known], gain[known]
            total[at] += gain
        if not touched:
            return
        found = np.unique(np.concatenate(touched))
        scores = total[found]
        total[found] = 0
        likely = scores >= bar
        scores, found = np.append(before, scores[likely]), np.append(self.ids[number], ids[found[likely]])
        order = np.lexsort((found, -scores))[: self.best]
        self.scores[number], self.ids[number] = scores[order], found[order]


def best_documents(counts: DataFrame, queries: list[np.ndarray], n_terms: int, best: int = BEST) -> DataFrame:
    """(query, doc_id, score) of the `best` documents of each query by number; equal scores go by
    doc_id. `counts` comes from `term_counts`."""
    n_docs, n_all, weights = term_weights(counts, n_terms)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = BestDocuments(queries, weights, best)
        for batch in (b.slice(at, BLOCK_DOCS) for b in batches for at in range(0, len(b), BLOCK_DOCS)):
            term, tf = batch.column("term"), batch.column("tf").flatten().to_numpy().astype(np.int64)
            rows = np.repeat(np.arange(len(batch)), term.value_lengths().to_numpy())
            length = 100 - LENGTH_PERCENT + LENGTH_PERCENT * batch.column("n").to_numpy() * n_docs // n_all
            term = term.flatten().to_numpy()
            impact = weights[term] * (1_000_000_000 * tf // (1000 * tf + 8 * length[rows]))
            found.add(batch.column("doc_id").to_numpy(), rows[impact > 0], term[impact > 0], impact[impact > 0])
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.repeat(np.arange(len(queries)), [len(s) for s in found.scores]), pa.int64()),
                pa.array(np.concatenate([*found.ids, np.zeros(0, np.int64)]), pa.int64()),
                pa.array(np.concatenate([*found.scores, np.zeros(0, np.int64)]), pa.int64()),
            ],
            names=["query", "doc_id", "score"],
        )

    return counts.where("doc_id is not null").mapInArrow(search, "query long, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """The `best` documents with a score above 0 for each row of `items` (item_id, text): item_id,
    rank (from 1), doc_id and score.

    The items are a stated set of queries: they are read on the driver and searched in blocks of at
    most `QUERY_TERMS` different terms, each against all documents. Equal scores rank by doc_id. Items
    without terms, and null texts on either side, find nothing; documents without an id are counted
    but not returned. Repeated items and repeated documents each keep their own ranks.
    """
    spark = docs.sparkSession
    results = spark.createDataFrame([], "query long, doc_id long, score long, item_id long, place long")
    first = 0
    for block in _query_blocks(items):
        known, queries = query_terms(block)
        counts = stored(term_counts(docs, known), "term-counts")
        named = [(i, item, first + i) for i, (item, _) in enumerate(block)]
        names = spark.createDataFrame(named, "query long, item_id long, place long")
        results = results.unionByName(best_documents(counts, queries, len(known), best).join(F.broadcast(names), "query"))
        first += len(block)
    order = Window.partitionBy("place").orderBy(F.desc("score"), "doc_id")
    return (
        results.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= best)
        .select("item_id", "rank", "doc_id", "score")
    )


def _query_blocks(items: DataFrame) -> Iterator[list[tuple[object, str | None]]]:
    """Items in blocks whose texts hold at most `QUERY_TERMS` terms, or one item."""
    block, size = [], 0
    for item, text in items.select(F.col("item_id").cast("long"), "text").toLocalIterator():
        most = len(text or "") // 2 + 1
        if block and size + most > QUERY_TERMS:
            yield block
            block, size = [], 0
        block.append((item, text))
        size += most
    if block:
        yield block


def benchmark_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that share most with each benchmark item."""
    tables = Tables(spark, root)
    return rank_documents(tables.table("documents"), tables.table("benchmark"))
