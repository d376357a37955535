"""From raw documents to token files: five stages, each written as Parquet and read by the next."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbwise.llm.leaks import without_leaks
from kerbwise.llm.mixture import repeat_documents
from kerbwise.llm.quality import good_documents
from kerbwise.llm.set_join import similar_documents
from kerbwise.llm.storage import bound_batches, stored
from kerbwise.llm.token_table import token_spans
from kerbwise.sources.tables import Tables


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    bound_batches(spark)
    return good_documents(docs, Tables(spark, root).table("labels"))


def keep_distinct(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of every class of near copies (five-word shingles,
    similarity 0.8); of repeated rows one stays. Rows are told apart by id and text, so different
    texts may share an id or have none."""
    bound_batches(spark)
    key = F.xxhash64("doc_id", "text").alias("key")
    classes = similar_documents(docs.select(key.alias("doc_id"), "text")).select(F.col("doc_id").alias("key"), "component_id")
    first = (
        docs.select(key, "doc_id").join(classes.distinct(), "key")
        .groupBy("component_id")
        .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key")).alias("first"))
        .select("first.key")
    )
    rows = docs.select(key, F.struct(*docs.columns).alias("row")).join(first, "key", "left_semi")
    return rows.groupBy("key").agg(F.min("row").alias("row")).select("row.*")


def keep_unleaked(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    bound_batches(spark)
    return without_leaks(docs, Tables(spark, root).table("benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat and sample documents so that sources reach their target shares."""
    return repeat_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Encode the mix into a token table; where each document lies in it."""
    bound_batches(spark)
    return token_spans(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality classifier", keep_good),
    ("n-gram Jaccard join", keep_distinct),
    ("benchmark decontamination", keep_unleaked),
    ("mixing sources to target weights", mix_to_weights),
    ("token-ID / binary output", write_tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under `root`; the last stage's result."""
    docs = Tables(spark, root).table("documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.split()[0])
    return docs
