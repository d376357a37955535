"""Web archives: WARC records written and read by Spark, assembled into one row per capture.

Every page becomes a request, a response (or a revisit, when another capture already holds the same
payload) and a metadata record; the first and last point to the middle one by WARC-Concurrent-To.
All records of an archive share one extension field with a random value as their first field. With
the version line it forms a separator that no payload can contain, so Spark's text reader cuts the
files at record borders.
"""

from __future__ import annotations

import uuid
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbwise.session import fresh_dir
from kerbwise.sources.tables import Tables

BREAK = "\r\n"
END = BREAK * 2  # ends a header block, and follows every record
VERSION = "WARC/1.1" + BREAK
BOUNDARY_FIELD = "X-Archive-Boundary"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: Column | str) -> Column:
    """SHA-1 of a string's UTF-8 bytes in upper-case base32 (RFC 4648)."""
    code = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(code, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record(fields: dict[str, Column | str], content: Column) -> Column:
    """One record without its version line and boundary; fields with a null value are left out."""
    lines = [
        F.coalesce(F.concat(F.lit(f"{name}: "), F.lit(v) if isinstance(v, str) else v, F.lit(BREAK)), F.lit(""))
        for name, v in fields.items()
    ]
    length = F.concat(F.lit("Content-Length: "), F.octet_length(content).cast("string"), F.lit(END))
    return F.concat(*lines, length, content)


def write_archive(pages: DataFrame, path: str) -> None:
    """Write pages (page_id, url, html) as gzip-compressed WARC files, one per task.

    A null html is an empty payload. Of equal payloads the capture with the largest page_id is the
    response and the others revisit it; equal rows at the top are all responses. A null url leaves
    out the target URI. Other columns are ignored. Payloads are combined by digest before the
    shuffle, and only responses carry them on.
    """
    keyed = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("payload")).withColumn(
        "digest", payload_digest("payload")
    )
    payloads = keyed.groupBy("digest").agg(F.max("page_id").alias("original"), F.first("payload").alias("payload"))
    url = F.regexp_replace("url", r"[\r\n\s]", "%20")
    captures = (
        keyed.select("page_id", url.alias("url"), "digest")
        .join(payloads, "digest")
        .withColumn("size", F.octet_length("payload"))
        .withColumn("is_response", F.expr("page_id <=> original"))
        .withColumn("body", F.when(F.col("is_response"), F.col("payload")).otherwise(""))
        .withColumn("id", F.concat(F.lit("<urn:uuid:"), F.uuid(), F.lit(">")))
    )
    boundary = f"{VERSION}{BOUNDARY_FIELD}: {uuid.uuid4()}{BREAK}"
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    common = {"WARC-Date": date, "WARC-Target-URI": F.col("url")}
    own_id = F.concat(F.lit("<urn:uuid:"), F.uuid(), F.lit(">"))
    request = _record(
        {"WARC-Type": "request", "WARC-Record-ID": own_id, "WARC-Concurrent-To": F.col("id"), **common,
         "Content-Type": "application/http;msgtype=request"},
        F.concat(
            F.lit("GET "), F.coalesce(F.regexp_extract("url", r"^\w+://[^/]+(/[^#]*)", 1), F.lit("/")),
            F.lit(f" HTTP/1.1{BREAK}Host: "), F.coalesce(F.regexp_extract("url", r"^\w+://([^/]+)", 1), F.lit("")), F.lit(END),
        ),
    )
    answer = _record(
        {"WARC-Type": F.when(F.col("is_response"), "response").otherwise("revisit"), "WARC-Record-ID": F.col("id"), **common,
         "WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.col("digest")),
         "WARC-Profile": F.when(~F.col("is_response"), REVISIT_PROFILE),
         "Content-Type": "application/http;msgtype=response"},
        F.concat(
            F.lit(f"HTTP/1.1 200 OK{BREAK}Content-Type: text/html; charset=utf-8{BREAK}Content-Length: "),
            F.col("size").cast("string"), F.lit(END), F.col("body"),
        ),
    )
    metadata = _record(
        {"WARC-Type": "metadata", "WARC-Record-ID": own_id, "WARC-Concurrent-To": F.col("id"), **common,
         "Content-Type": "application/warc-fields"},
        F.coalesce(F.concat(F.lit("pageId: "), F.col("page_id").cast("string"), F.lit(BREAK)), F.lit("")),
    )
    (
        captures.select(F.explode(F.array(request, answer, metadata)).alias("record"))
        .select(F.concat(F.lit(boundary), F.col("record")).alias("value"))
        .write.text(path, compression="gzip", lineSep=END)
    )


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Records of an archive: type, record_id, concurrent_to, target_uri, digest, and the content
    as bytes. An archive without records gives no rows."""
    first = spark.read.text(path).head(2)
    # It starts with a letter that occurs in it only once, so no start of it is missed where a record
    # ends like it; each file begins with an empty piece.
    separator = VERSION + (first[1][0] if len(first) == 2 else BOUNDARY_FIELD) + BREAK
    head = F.substring_index("value", END, 1)

    def field(name: str) -> Column:
        return F.nullif(F.regexp_extract("head", rf"(?im)^{name}:[ \t]*([^\r\n]*)", 1), F.lit(""))

    return (
        spark.read.text(path, lineSep=separator)
        .where("value != ''")
        .withColumn("head", head)
        .select(
            field("WARC-Type").alias("type"),
            field("WARC-Record-ID").alias("record_id"),
            field("WARC-Concurrent-To").alias("concurrent_to"),
            field("WARC-Target-URI").alias("target_uri"),
            F.regexp_replace(field("WARC-Payload-Digest"), "^sha1:", "").alias("digest"),
            F.substring(
                F.col("value").cast("binary"), F.octet_length("head") + 5, field("Content-Length").cast("int")
            ).alias("content"),
        )
    )


def captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: request, response and metadata, brought together by the record
    that the request and the metadata name in WARC-Concurrent-To.

    Columns: page_id, target_uri, record_type (response or revisit), digest, payload_bytes (of the
    full payload, also for revisits), intact (whether a response's payload still has its digest),
    request (record_id, content), metadata (record_id, content) and payload (null for revisits).
    Payload facts are taken before the shuffle; the payload itself is moved only when selected.
    """
    text = F.col("content").cast("string")
    http = F.substring_index(text, END, 1)
    is_answer = F.col("type").isin("response", "revisit")
    body = F.when(F.col("type") == "response", F.substring("content", F.octet_length(http) + 5, F.lit(2**31 - 1)))
    length = F.regexp_extract(http, r"(?im)^Content-Length:[ \t]*(\d+)", 1)
    parsed = records.select(
        F.coalesce("concurrent_to", "record_id").alias("capture"),
        "type", "record_id", "target_uri", "digest",
        F.when(~is_answer, text).alias("small"),
        body.alias("payload"),
        F.when(is_answer, F.coalesce(F.octet_length(body), length.try_cast("int"))).cast("long").alias("payload_bytes"),
        (payload_digest(body) == F.col("digest")).alias("intact"),
    )

    def part(kind: str) -> Column:
        return F.max(F.when(F.col("type") == kind, F.struct("record_id", F.col("small").alias("content")))).alias(kind)

    answer = F.col("type").isin("response", "revisit")
    return (
        parsed.groupBy("capture")
        .agg(
            F.max(F.when(answer, F.col("type"))).alias("record_type"),
            F.max("target_uri").alias("target_uri"),
            F.max("digest").alias("digest"),
            F.max("payload_bytes").alias("payload_bytes"),
            F.max("intact").alias("intact"),
            F.max("payload").alias("payload"),
            part("request"),
            part("metadata"),
        )
        .where("record_type is not null")
        .withColumn("page_id", F.regexp_extract("metadata.content", r"pageId: (-?\d+)", 1).try_cast("long"))
    )


def with_originals(found: DataFrame) -> DataFrame:
    """Add refers_to: for a revisit, the page_id of the response that holds its payload."""
    originals = found.where("record_type = 'response'").groupBy("digest").agg(F.max("page_id").alias("original"))
    return (
        found.join(originals, "digest", "left")
        .withColumn("refers_to", F.when(F.col("record_type") == "revisit", F.col("original")))
        .drop("original")
    )


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages in the shared folder, read the archive back and list its captures."""
    path = fresh_dir(spark, "warc")
    write_archive(Tables(spark, root).table("pages"), path)
    found = captures(read_records(spark, path)).select(
        "page_id", "payload_bytes", "digest", "record_type", "target_uri", "intact"
    )
    return with_originals(found).select(
        "page_id", "payload_bytes", F.col("digest").alias("payload_digest"), "record_type", "refers_to", "target_uri", "intact"
    )
