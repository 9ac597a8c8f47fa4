"""Web archives (WARC 1.1) that store each payload once.

Payload digests are shuffled to find, for every payload that occurs more than once, the record with the smallest
identifier. That record is written as a response; the others become revisit records that name it and carry no
payload. Reading the archives joins the revisits to their responses again.

A null page counts as an empty payload. Payloads under ``LEAST_BYTES`` bytes are always written in full. Rows that
repeat both identifier and payload of a response are responses too. A null identifier or address stays null. An
empty table gives an archive without records.
"""

from __future__ import annotations

import gzip
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.storage import new_path, stored
from shoplens.sources.tables import read_table

#: A revisit record is itself a few hundred bytes long, so very small payloads are cheaper to repeat.
LEAST_BYTES = 100
#: Records in one archive file at most; readers hold one file in memory.
RECORDS_PER_FILE = 2000

_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_FIELDS = "id string, kind string, refers_to string, digest string, payload_bytes long, url string"


def resolve_revisits(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """``pages`` with ``payload``, its ``digest`` and ``refers_to``: the record that holds the payload, if another one."""
    full = pages.withColumn("payload", F.coalesce(F.col(html_col), F.lit(""))).withColumn(
        "digest", F.sha2(F.encode("payload", "UTF-8"), 256))
    heads = full.where(F.octet_length("payload") >= LEAST_BYTES).select(F.col("digest").alias("_digest"), F.col(id_col).alias("_id"))
    originals = heads.groupBy("_digest").agg(F.min("_id").alias("_first"), F.count("*").alias("_copies")).where("_copies > 1")
    joined = full.join(originals, full.digest == originals._digest, "left")
    return joined.withColumn("refers_to", F.when(F.col("_first") != F.col(id_col), F.col("_first"))).drop(
        "_digest", "_first", "_copies")


def _record() -> F.Column:
    """The text of a WARC record, without the two line ends that close it."""
    def field(name: str, value) -> F.Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))

    def urn(col: str) -> F.Column:
        return F.concat(F.lit("<urn:page:"), F.col(col).cast("string"), F.lit(">"))

    revisit = F.col("refers_to").isNotNull()
    block = F.when(revisit, F.lit(_HTTP)).otherwise(F.concat(F.lit(_HTTP), "payload"))
    now = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    return F.concat(
        F.lit("WARC/1.1\r\n"), field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        field("WARC-Record-ID", F.coalesce(urn("id"), F.lit("<urn:page:>"))), field("WARC-Date", now),
        field("WARC-Target-URI", F.regexp_replace("url", "[\r\n]", "")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")), field("WARC-Refers-To", urn("refers_to")),
        field("WARC-Profile", F.when(revisit, F.lit(_PROFILE))), F.lit("Content-Type: application/http; msgtype=response\r\n"),
        field("Content-Length", F.octet_length(block).cast("string")), F.lit("\r\n"), block)


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> None:
    """Write one record per page to gzipped archives below ``path``."""
    chosen = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"), F.col(html_col).alias("html"))
    (resolve_revisits(chosen, "id", "html").select(_record().alias("record")).write
     .option("lineSep", "\r\n\r\n").option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def parse_records(content: bytes) -> Iterator[dict]:
    """Records of one archive, found by their stated lengths; digest and size come from the payload itself."""
    at = 0
    while at < len(content):
        end = content.index(b"\r\n\r\n", at)
        head = dict(line.split(": ", 1) for line in content[at:end].decode().split("\r\n")[1:])
        block = content[end + 4:end + 4 + int(head["Content-Length"])]
        at = end + 8 + len(block)
        number = head["WARC-Record-ID"].removeprefix("<urn:page:").removesuffix(">")
        record = {"id": number or None, "kind": head["WARC-Type"], "refers_to": None, "payload_bytes": None,
                  "digest": head["WARC-Payload-Digest"].removeprefix("sha256:"), "url": head.get("WARC-Target-URI")}
        if record["kind"] == "revisit":
            record["refers_to"] = head["WARC-Refers-To"].removeprefix("<urn:page:").removesuffix(">")
        else:
            payload = block.partition(b"\r\n\r\n")[2]
            record |= {"digest": hashlib.sha256(payload).hexdigest(), "payload_bytes": len(payload)}
        yield record


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Record headers of all archives below ``path``; sizes and digests of responses are computed from the payloads."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(n, pa.int64() if n == "payload_bytes" else pa.string())
                            for n in ("id", "kind", "refers_to", "digest", "payload_bytes", "url")])
        for batch in batches:
            for content in batch.column(0):
                yield pa.RecordBatch.from_pylist(list(parse_records(gzip.decompress(content.as_py()))), schema)

    return spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content").mapInArrow(run, _FIELDS)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, read the archives back and describe each record, revisits with the data of their response."""
    path = new_path(spark, "archives")
    write_archives(read_table(spark, folder, "pages"), path)
    records = stored(read_archives(spark, path), "records")
    responses = records.where("kind = 'response'").select(F.col("id").alias("_id"), F.col("payload_bytes").alias("_bytes")).distinct()
    found = records.join(responses, records.refers_to == responses._id, "left")
    return found.select(F.col("id").cast("long").alias("page_id"), F.coalesce("payload_bytes", "_bytes").alias("payload_bytes"),
                        F.col("digest").alias("payload_digest"), F.col("kind").alias("record_type"),
                        F.col("refers_to").cast("long").alias("refers_to"), "url")
