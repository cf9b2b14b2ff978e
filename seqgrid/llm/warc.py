"""WARC archives as chunked record tables.

A payload longer than a chunk is written as the format's segments: a first
record and continuations, each a row of its own, so that no reader needs a
whole payload in memory.  Digests of segmented payloads grow segment by
segment.  Records are written and read by Spark's text source, whose line
separator is the end of a record; no chunk contains a separator.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seqgrid.llm.copies import mark_groups
from seqgrid.plans.output import stored

CHUNK_CHARS = 1 << 16
LEAST_SHARED = 1000
VERSION, BREAK, STOP = "WARC/1.1", "\r\n", "\r\n\r\n"
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


def _chunks(payload: Column) -> Column:
    """The payload in pieces of at most a chunk; a record separator inside it is cut in two."""
    whole = F.split(payload, rf"(?<=\r)(?=\n\r\n{VERSION}\r\n)")
    places = lambda p: F.sequence(F.lit(0), F.floor(F.greatest(F.char_length(p) - 1, F.lit(0)) / CHUNK_CHARS).cast("int"))
    cut = lambda p: F.transform(places(p), lambda i: F.substr(p, i * CHUNK_CHARS + 1, F.lit(CHUNK_CHARS)))
    small = (F.char_length(payload) <= CHUNK_CHARS) & ~F.contains(payload, F.lit(STOP + VERSION))
    return F.when(small, F.array(payload)).otherwise(F.flatten(F.transform(whole, cut)))


def _shared(pages: DataFrame, least: int) -> DataFrame:
    """``id`` and ``refers_to`` of pages whose payload a larger id holds too."""
    keys = pages.where(F.octet_length("payload") >= least).select("id", F.unhex(F.sha1("payload")).alias("digest"))
    marked = mark_groups(stored(keys, "payload-digests"), "id", "digest")
    return marked.where("id <> keep_id").select("id", F.col("keep_id").alias("refers_to")).distinct()


def write_archives(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", html: str = "html",
                   least: int = LEAST_SHARED, date: str = "2000-01-01T00:00:00Z") -> None:
    """Write one gzip archive per partition into a new folder: a response, a revisit or segments per page.

    Of equal payloads of at least ``least`` bytes, the largest id is written
    and the others refer to it.  NULL payloads are empty.  ``date`` is the
    capture time given to all records.  Repeated rows give repeated records.
    """
    source = pages.select(F.col(page_id).cast("long").alias("id"), F.coalesce(url, F.lit("")).alias("url"),
                          F.coalesce(html, F.lit("")).alias("payload"))
    joined = source.join(_shared(source, least), "id", "left")
    chunks = F.when(F.col("refers_to").isNull(), _chunks(F.col("payload"))).otherwise(F.array(F.lit("")))
    rows = (joined.select("id", "url", "refers_to", F.sha1("payload").alias("digest"), F.octet_length("payload").alias("total"),
                          chunks.alias("chunks")).withColumns({"n": F.size("chunks"), "written": F.monotonically_increasing_id()})
            .select("*", F.posexplode("chunks").alias("k", "chunk")))
    name = lambda k: F.concat(F.lit("<urn:page:"), F.col("id"), F.when(k > 0, F.concat(F.lit(":"), k)).otherwise(""), F.lit(">"))
    later, revisit = F.col("k") > 0, F.col("refers_to").isNotNull()
    block = F.when(later, F.col("chunk")).otherwise(F.concat(F.lit(HTTP), F.col("chunk")))
    field = lambda label, value: F.concat(F.lit(f"{label}: "), value)
    record = F.concat_ws(
        BREAK, F.lit(VERSION),
        field("WARC-Type", F.when(later, "continuation").when(revisit, "revisit").otherwise("response")),
        field("WARC-Record-ID", name(F.col("k"))), field("WARC-Date", F.lit(date)),
        field("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20]", "%20")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        F.when(revisit, field("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("refers_to"), F.lit(">")))),
        F.when(F.col("n") > 1, field("WARC-Segment-Number", F.col("k") + 1)),
        # Repeated pages have equal ids; this tells their segments apart.
        F.when(F.col("n") > 1, field("X-Written-Record", F.col("written"))),
        F.when(later, field("WARC-Segment-Origin-ID", name(F.lit(0)))),
        F.when(later & (F.col("k") == F.col("n") - 1), field("WARC-Segment-Total-Length", F.col("total") + len(HTTP))),
        F.lit("Content-Type: application/http; msgtype=response"),
        field("Content-Length", F.octet_length(block)), F.lit(""), block)
    rows.select(record.alias("value")).write.option("lineSep", STOP).option("compression", "gzip").text(folder)


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """The chunked record table: ``type``, ``id``, ``chunk`` number, ``segmented``, ``written``, ``refers_to``, ``digest`` and ``payload``."""
    raw = spark.read.option("lineSep", STOP + VERSION + BREAK).text(folder)
    head = F.substring_index("value", STOP, 1)
    field = lambda label: F.nullif(F.regexp_extract("head", rf"(?:^|\n){label}: ([^\r]*)", 1), F.lit(""))
    page = lambda label: F.regexp_extract(field(label), r"<urn:page:(-?\d+)", 1).try_cast("long")
    table = raw.select(head.alias("head"), F.substr("value", F.char_length(head) + len(STOP) + 1).alias("block"))
    # The last record of a file still has its own end.
    excess = F.octet_length("block") - field("Content-Length").cast("long")
    block = F.left("block", F.char_length("block") - excess)
    first = field("WARC-Segment-Number")
    return table.select(
        field("WARC-Type").alias("type"), page("WARC-Record-ID").alias("id"), F.coalesce(first.cast("int"), F.lit(1)).alias("chunk"),
        first.isNotNull().alias("segmented"), field("X-Written-Record").try_cast("long").alias("written"), page("WARC-Refers-To").alias("refers_to"),
        F.regexp_extract(field("WARC-Payload-Digest"), "sha1:(.*)", 1).alias("digest"),
        F.when(F.startswith(block, F.lit(HTTP)) & (field("WARC-Type") != "continuation"), F.substr(block, F.lit(len(HTTP) + 1)))
        .otherwise(block).alias("payload"))


def _joined(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Length and digest of each segmented payload; its chunks arrive in order."""
    now, size, digest, out = None, 0, hashlib.sha1(), []
    for batch in batches:
        for page, chunk, payload in zip(*(batch.column(c).to_pylist() for c in ("id", "chunk", "payload"))):
            if chunk == 1:
                if now is not None:
                    out.append((now, size, digest.hexdigest()))
                now, size, digest = page, 0, hashlib.sha1()
            data = payload.encode()
            size += len(data)
            digest.update(data)
    if now is not None:
        out.append((now, size, digest.hexdigest()))
    columns = list(zip(*out)) or [(), (), ()]
    yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()),
                                      pa.array(columns[2], pa.string())], names=["id", "payload_bytes", "payload_digest"])


def page_index(spark: SparkSession, folder: str) -> DataFrame:
    """One row per page of the archives: ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to``.

    Lengths and digests are computed from the payloads that the archives hold;
    a revisit takes those of the response that it refers to.
    """
    records = read_records(spark, folder)
    whole = records.where("type = 'response' AND NOT segmented").select(
        "id", F.octet_length("payload").cast("long").alias("payload_bytes"), F.sha1("payload").alias("payload_digest"))
    parts = (records.where("segmented").select("id", "chunk", "payload", "written").repartition("id").sortWithinPartitions("id", "written", "chunk")
             .mapInArrow(_joined, "id long, payload_bytes long, payload_digest string"))
    responses = stored(whole.unionByName(parts), "responses")
    revisits = records.where("type = 'revisit'").select("id", "refers_to")
    found = revisits.join(responses.dropDuplicates(["id"]).withColumnRenamed("id", "refers_to"), "refers_to")
    index = (responses.withColumn("record_type", F.lit("response")).withColumn("refers_to", F.lit(None).cast("long"))
             .unionByName(found.withColumn("record_type", F.lit("revisit"))))
    return index.select(F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")
