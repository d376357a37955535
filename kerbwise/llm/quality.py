"""Quality classification with site priors.

A document's own evidence comes from features whose rates of toxic or low-quality documents are
learned from labels: words and word beginnings for toxicity, the shape of the text for quality. It
is then combined with how often its site and its section of the site hold bad documents. Those
rates are posteriors of a hierarchical model: a section with few documents is drawn to its site, a
site with few documents to the whole corpus, as strongly as sites differ less from each other.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbwise.llm.storage import stored
from kerbwise.llm.words import strings
from kerbwise.sources.tables import Tables

LABELLED_ROWS = 50_000  # labelled documents used to fit the classifier, at most
VOCABULARY = 50_000  # telling words kept in the model, at most
PRIOR_WEIGHT = 10.0  # documents that a feature's prior rate counts for
SITE_LEVELS = ("source", "lang")  # site, then section within the site
PURITY = 0.95  # least share of toxic documents among those with a telling word
PREFIX = 5
_EDGES = ".,;:!?\"'()[]*#%&$|"
_PLAIN = bytes(b for b in range(256) if b >= 128 or chr(b).isalnum() or chr(b) in " \t\r\n.,;:'\"-?()")


def word_features(words: set[str]) -> set[str]:
    """The words without punctuation around them, and their first letters."""
    cores = {w.strip(_EDGES) for w in words}
    return cores | {w[:PREFIX] + "~" for w in cores if len(w) > PREFIX}


def shape_features(text: str, words: list[str], distinct: set[str]) -> list[str]:
    """How repetitive, how full of symbols and how much in capitals a text is, in steps."""
    data = text.encode()
    n = max(len(words), 1)
    return [
        f"=distinct {round(10 * len(distinct) / n)}",
        f"=symbols {round(25 * len(data.translate(None, _PLAIN)) / max(len(data), 1))}",
        f"=capitals {round(10 * sum(map(str.isupper, words)) / n)}",
    ]


def _logit(p: float) -> float:
    return math.log(p / (1 - p))


def train(docs: DataFrame, labels: DataFrame) -> dict[str, float]:
    """Log-odds of a bad document per telling feature.

    Labels (doc_id, quality, toxic) with repeated ids count as toxic or bad if any of them does;
    null labels count as good. At most `LABELLED_ROWS` documents, chosen by a hash of their id, are
    used. Without labelled documents the model is empty.
    """
    sample = (
        labels.where("doc_id is not null")
        .groupBy("doc_id")
        .agg(
            F.coalesce(F.max("toxic"), F.lit(0)).cast("int").alias("toxic"),
            (F.coalesce(F.min("quality"), F.lit(1)) == 0).cast("int").alias("low"),
        )
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(LABELLED_ROWS)
    )

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, 256) for b in batches for at in range(0, len(b), 256)):
            seen, bad = Counter(), Counter()
            for row in batch.to_pylist():
                text = row["text"] or ""
                words = text.lower().split()
                distinct = set(words)
                shapes = shape_features(text, text.split(), distinct)
                for features, label in ((word_features(distinct), row["toxic"]), (shapes, row["low"])):
                    seen.update(features)
                    if label:
                        bad.update(features)
                seen.update(["+toxic", "+low"])
                bad.update(["+toxic"] * row["toxic"] + ["+low"] * row["low"])
            yield pa.RecordBatch.from_arrays(
                [pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64()), pa.array([bad[k] for k in seen], pa.int64())],
                names=["feature", "seen", "bad"],
            )

    counts = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sample), "doc_id")  # LABELLED_ROWS rows of three numbers
        .select("text", "toxic", "low")
        .mapInArrow(counted, "feature string, seen long, bad long")
        .groupBy("feature")
        .agg(F.sum("seen").alias("seen"), F.sum("bad").alias("bad"))
    )
    counts = stored(counts, "quality-features")
    totals = {r["feature"]: (r["bad"] + 0.5) / (r["seen"] + 1) for r in counts.where("feature in ('+toxic', '+low')").collect()}
    if not totals:
        return {}
    is_shape = F.col("feature").startswith("=")
    base = F.when(is_shape, totals["+low"]).otherwise(totals["+toxic"])
    rate = (F.col("bad") + PRIOR_WEIGHT * base) / (F.col("seen") + PRIOR_WEIGHT)
    telling = (
        counts.where("feature not in ('+toxic', '+low', '', '~')")
        .withColumn("rate", rate)
        .where(is_shape | ((F.col("rate") >= 0.5) & (F.col("bad") >= PURITY * F.col("seen"))))
        .orderBy((~is_shape).cast("int"), F.desc("bad"), "feature")
        .limit(VOCABULARY)
    )
    return {r["feature"]: _logit(r["rate"]) for r in telling.select("feature", "rate").collect()}


def evidence(text: Column | str, model: dict[str, float]) -> Column:
    """Log-odds that a text is bad by its most telling feature. A text with no known feature
    counts as bad with a probability of 0.1."""
    known = model.keys()

    def scores(texts: pa.Array) -> pa.Array:
        out = []
        for text in strings(texts):
            words = text.lower().split()
            distinct = set(words)
            found = [model[f] for f in shape_features(text, text.split(), distinct) if f in model]
            found += [model[f] for f in word_features(distinct) & known]
            out.append(max(found, default=_logit(0.1)))
        return pa.array(out, pa.float64())

    return F.arrow_udf(scores, "double")(text)


def _rate(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _log_odds(rate: Column) -> Column:
    return F.ln(rate / (1 - rate))


def section_priors(scored: DataFrame) -> DataFrame:
    """Shift in log-odds for every section of every site, from documents with an `evidence` column.

    The weight of the parent's rate is estimated from the data: p * (1 - p) over the variance of
    site rates beyond what chance alone gives."""
    site, section = SITE_LEVELS
    sections = scored.groupBy(site, section).agg(F.count("*").alias("n"), F.sum(_rate(F.col("evidence"))).alias("bad"))
    sites = sections.groupBy(site).agg(F.sum("n").alias("site_n"), F.sum("bad").alias("site_bad"))
    whole = sites.agg(F.sum("site_n"), F.sum("site_bad"), F.count("*"), F.sum(F.col("site_bad") ** 2 / F.col("site_n"))).first()
    n, bad, groups, squares = (float(x or 0) for x in whole)
    mean = min(max(bad / n if n else 0.5, 1e-6), 1 - 1e-6)
    spread = (squares - n * mean**2 - mean * (1 - mean) * (groups - 1)) / n if n else 0
    weight = min(max(mean * (1 - mean) / spread - 1, 1.0), 1e6) if spread > 0 else 1e6
    site_rate = (F.col("site_bad") + weight * mean) / (F.col("site_n") + weight)
    rate = (F.col("bad") + weight * F.col("site_rate")) / (F.col("n") + weight)
    priors = (
        sections.alias("a")
        .join(sites.withColumn("site_rate", site_rate).alias("b"), F.expr(f"a.{site} <=> b.{site}"))
        .select(
            F.col(f"a.{site}").alias("_site"), F.col(section).alias("_section"), "site_rate",
            rate.alias("section_rate"), (_log_odds(rate) - _logit(mean)).alias("shift"),
        )
    )
    return stored(priors, "section-priors")  # with its size known, a small table needs no shuffle of texts


def with_verdict(scored: DataFrame, priors: DataFrame) -> DataFrame:
    """Add site_rate, section_rate, bad_probability and keep (below one half) to scored documents."""
    site, section = SITE_LEVELS
    return (
        scored.join(priors, F.col(site).eqNullSafe(F.col("_site")) & F.col(section).eqNullSafe(F.col("_section")))
        .withColumn("bad_probability", _rate(F.col("evidence") + F.col("shift")))
        .withColumn("keep", F.col("bad_probability") < 0.5)
        .drop("_site", "_section", "shift")
    )


def classify(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: doc_id, source, lang, evidence (log-odds), site_rate, section_rate,
    bad_probability and keep. Null texts count as empty, null sites and sections as sites and
    sections of their own."""
    scored = docs.select("doc_id", *SITE_LEVELS, evidence("text", train(docs, labels)).alias("evidence"))
    scored = stored(scored, "quality-evidence")
    return with_verdict(scored, section_priors(scored))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the classifier keeps, with their own columns, whatever those are called.
    Texts are scored twice, for the priors and for the verdict, which spares a stored copy of them."""
    row = F.struct(*docs.columns).alias("row")
    scored = docs.select(row, *SITE_LEVELS, evidence("text", train(docs, labels)).alias("evidence"))
    return with_verdict(scored, section_priors(scored)).where("keep").select("row.*")


def classified_documents(spark: SparkSession, root: str) -> DataFrame:
    """Verdict on every document, learned from the labelled ones."""
    tables = Tables(spark, root)
    return classify(tables.table("documents"), tables.table("labels"))
