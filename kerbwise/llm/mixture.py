"""Mixing sources to target weights with a cap on how often a source repeats.

Weights share out the corpus size in words. A source stops at `MAX_EPOCHS` times its own size and
what it leaves is shared among the others by weight, until none is above its cap. That fixed point
is the water level L with sum(min(cap, L * weight)) = total, found by sorting sources by the level
at which they fill up. Only built-in expressions run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbwise.llm.storage import stored
from kerbwise.sources.tables import Tables

WEIGHTS = (5, 2, 1)  # dealt to the sources in code-point order, repeating
MAX_EPOCHS = 3
SLICES = 1024  # slices of a source whose running totals are computed apart
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, epochs: int = MAX_EPOCHS) -> DataFrame:
    """Targets for sources with columns (source, source_size): adds `target` in words. Sources are
    taken in code-point order, null last. Works on one row per source."""
    order = Window.orderBy(F.asc_nulls_last("source"))
    dealt = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(order) - 1) % len(weights) + 1)
    filled = F.col("cap") / F.col("weight")
    by_level = Window.orderBy("full_at", F.asc_nulls_last("source"))
    everything = Window.partitionBy()
    # were all sources that fill up earlier at their caps, the rest would stand at this level
    level = (F.sum("source_size").over(everything) - F.sum("cap").over(by_level) + F.col("cap")) / (
        F.sum("weight").over(everything) - F.sum("weight").over(by_level) + F.col("weight")
    )
    return (
        sizes.withColumn("weight", dealt.cast("double"))
        .withColumn("cap", F.col("source_size") * F.lit(float(epochs)))
        .withColumn("full_at", filled)
        .withColumn("open", F.struct(F.row_number().over(by_level).alias("place"), level.alias("level")))
        # the first source that this level does not fill sets the level for all after it
        .withColumn("first", F.min(F.when(F.col("open.level") < F.col("full_at"), F.col("open"))).over(everything))
        .withColumn("water", F.col("first.level"))
        .withColumn("target", F.least("cap", F.coalesce(F.col("water") * F.col("weight"), F.col("cap"))))
        .select("source", "source_size", "target")
    )


def placed(docs: DataFrame, seed: int = 7) -> DataFrame:
    """Documents with `size` (words), `place` (where chance puts them in their source, the same on every
    run) and the `slice` of the source that starts there."""
    size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long")
    return (
        docs.withColumn("size", size)
        .withColumn("place", F.xxhash64(F.lit(seed), "doc_id", "size"))
        .withColumn("slice", F.pmod("place", F.lit(SLICES)))
    )


def _mixed(docs: DataFrame, weights: tuple[float, ...], epochs: int, seed: int) -> DataFrame:
    """Every document's place, its source's size and target, the copies that all documents of the source
    get (`whole`), and whether this one gets another (`extra`)."""
    sized = placed(docs.select("doc_id", "source", "text"), seed).drop("text")
    slices = sized.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    targets = source_targets(slices.groupBy("source").agg(F.sum("slice_size").alias("source_size")), weights, epochs)
    before = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = slices.withColumn("slice_start", F.coalesce(F.sum("slice_size").over(before), F.lit(0)))
    plan = (
        starts.alias("a")
        .join(targets.alias("b"), F.expr("a.source <=> b.source"))
        .select("a.source", "slice", "slice_start", "source_size", "target")
    )
    inside = Window.partitionBy("source", "slice").orderBy("place", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    filled = F.col("source_size") > 0
    whole = F.when(filled, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    middle = F.col("slice_start") + F.col("inside") + F.col("size") / 2
    return (
        sized.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
        .alias("a")
        .join(plan.alias("b"), F.expr("a.source <=> b.source and a.slice = b.slice"))
        .select("doc_id", "a.source", "size", "a.slice", "place", "source_size", "target", "slice_start", "inside")
        .withColumn("whole", whole)
        .withColumn("extra", filled & (middle < F.col("target") - F.col("whole") * F.col("source_size")))
    )


def mix_sources(
    docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, epochs: int = MAX_EPOCHS, seed: int = 7
) -> DataFrame:
    """Copies of every document in the mix: columns doc_id, source, size (words), source_size,
    target, copies and taken (copies * size), one row per input row.

    A source with target t and size s is taken floor(t / s) times whole; the rest is one more copy
    of a random part. Documents are lined up by a seeded hash of their id and those whose middle
    lies before the missing number of words get the copy, so a source misses its target by at most
    half a document. The order, and so the mix, is the same on every run. Null texts have size 0;
    a null source is a source of its own.
    """
    return (
        _mixed(docs, weights, epochs, seed)
        .withColumn("copies", (F.col("whole") + F.col("extra").cast("int")).cast("long"))
        .select(
            "doc_id", "source", "size", "source_size", F.col("target").cast("double"), "copies",
            (F.col("copies") * F.col("size")).alias("taken"),
        )
    )


def repeat_documents(
    docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, epochs: int = MAX_EPOCHS, seed: int = 7
) -> DataFrame:
    """The documents of the mix of `mix_sources`, each as many times as it is taken, with all their
    columns.

    A source's extra copies go to the documents up to one place in its order. That place, one row per
    source, is all a document needs to know its copies where it lies: texts are not shuffled. Rows that
    share an id, or have none, are placed each by its own size, so sources keep their targets.
    """
    last = F.max(F.when(F.col("extra"), F.struct("slice", "place"))).alias("_last")
    cuts = _mixed(docs, weights, epochs, seed).groupBy(F.col("source").alias("_source")).agg(F.max("whole").alias("_whole"), last)
    cuts = stored(cuts, "source-cuts")  # with its size known, a small table is broadcast
    own = placed(docs.select("doc_id", "text", F.struct(*docs.columns).alias("_row")), seed)
    extra = F.coalesce(F.struct("slice", "place") <= F.col("_last"), F.lit(False)).cast("int")
    return (
        own.join(cuts, F.col("_row.source").eqNullSafe(F.col("_source")))
        .select("_row", F.explode(F.array_repeat(F.lit(0), (F.col("_whole") + extra).cast("int"))))
        .select("_row.*")
    )


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents mixed to the default weights: what each contributes, in words."""
    return mix_sources(Tables(spark, root).table("documents")).drop("copies", "source")
