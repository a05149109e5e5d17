"""WARC derivatives: metadata and plain-text records linked to their responses.

Each response yields a metadata record (its WARC and HTTP headers, its payload's
digest and whether the stated digest holds) and a conversion record (the page's
text). Both refer to the response by WARC-Refers-To and keep its URI and date.
Record ids derive from the response's id, so a task run again makes the same ones.

A null record, one cut short or one that is no response gives a single row of
type ``rejected`` with the reason; repeated rows give repeated records; an empty
table gives none; further columns are ignored.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
import uuid
import zlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.llm.pages import lines

COLUMNS = ["source_id", "type", "record_id", "refers_to", "uri", "date", "digest", "length", "record"]


def header_lists(block: bytes) -> dict[str, list[str]]:
    """The values of all header lines after the first, by lower-case name."""
    found: dict[str, list[str]] = {}
    for line in block.decode("utf-8", "replace").split("\r\n")[1:]:
        name, _, value = line.partition(":")
        found.setdefault(name.strip().lower(), []).append(value.strip())
    return found


def headers(block: bytes) -> dict[str, str]:
    """Header values by lower-case name, the last one of a repeated name."""
    return {name: values[-1] for name, values in header_lists(block).items()}


def described(block: bytes) -> dict[str, str | list[str]]:
    """Header values as metadata shows them: a list where a name is repeated."""
    return {name: values if len(values) > 1 else values[0] for name, values in header_lists(block).items()}


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def body_text(http: dict[str, str], body: bytes) -> str:
    """The response body decoded by its own headers, as lines of text."""
    if "chunked" in http.get("transfer-encoding", ""):
        parts, at = [], 0
        while m := re.compile(rb"([0-9a-fA-F]+)[^\r\n]*\r\n").match(body, at):
            size = int(m[1], 16)
            parts.append(body[m.end():m.end() + size])
            at = m.end() + size + 2
            if not size:
                break
        body = b"".join(parts) if parts else body
    if http.get("content-encoding") in ("gzip", "deflate"):
        try:
            body = zlib.decompressobj(47).decompress(body)
        except zlib.error:
            return ""
    charset = re.search(r"charset=[\"']?([\w-]+)", http.get("content-type", ""))
    try:
        text = body.decode(charset[1] if charset else "utf-8", "replace")
    except LookupError:
        text = body.decode("utf-8", "replace")
    if "html" in http.get("content-type", "html"):
        return "\n".join(lines(text).text)
    return text if http["content-type"].startswith("text/") else ""


def record(kind: str, source: dict[str, str], content_type: str, content: bytes) -> tuple:
    source_id = source["warc-record-id"]
    own = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, kind + ' ' + source_id)}>"
    mark = digest(content)
    head = {"WARC-Type": kind, "WARC-Record-ID": own, "WARC-Refers-To": source_id,
            "WARC-Target-URI": source.get("warc-target-uri", ""), "WARC-Date": source.get("warc-date", ""),
            "WARC-Block-Digest": mark, "Content-Type": content_type, "Content-Length": len(content)}
    text = "WARC/1.0\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items() if v != "") + "\r\n"
    return (source_id, kind, own, source_id, source.get("warc-target-uri"), source.get("warc-date"),
            mark, len(content), text + content.decode())


def derivatives(response: bytes | None) -> list[tuple]:
    def rejected(reason: str, source: str | None = None) -> list[tuple]:
        return [(source, "rejected", None, source, None, None, None, None, reason)]

    head, found, block = (response or b"").partition(b"\r\n\r\n")
    source = headers(head)
    source_id = source.get("warc-record-id")
    if not found or not head.startswith(b"WARC/") or not source_id:
        return rejected("not a WARC record", source_id)
    if source.get("warc-type") != "response":
        return rejected("not a response", source_id)
    size = source.get("content-length", "")
    if not size.isdigit() or len(block) < int(size):
        return rejected("cut short", source_id)
    block = block[:int(size)]
    http_head, _, body = block.partition(b"\r\n\r\n")
    http, stated = headers(http_head), source.get("warc-payload-digest")
    about = {"warc": described(head), "status": http_head.split(b"\r\n")[0].decode("utf-8", "replace"),
             "http": described(http_head), "payload-digest": digest(body), "payload-length": len(body),
             "digest-holds": None if not stated else stated == digest(body)}
    return [record("metadata", source, "application/json",
                   json.dumps(about, ensure_ascii=False, sort_keys=True).encode("utf-8", "replace")),
            record("conversion", source, "text/plain", body_text(http, body).encode("utf-8", "replace"))]


def derive(responses: DataFrame, record_col: str = "record") -> DataFrame:
    """Metadata and conversion records of raw response records (binary)."""
    kinds = [pa.int64() if c == "length" else pa.string() for c in COLUMNS]

    def run(batches):
        for batch in batches:
            rows = [r for data in batch.column(0).to_pylist() for r in derivatives(data)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * len(kinds), kinds)], COLUMNS)

    return responses.select(F.col(record_col).cast("binary").alias("r")).mapInArrow(
        run, ", ".join(f"{c} {'long' if c == 'length' else 'string'}" for c in COLUMNS))


def write_warc(records: DataFrame, folder: str) -> None:
    """Write derived records as compressed WARC files."""
    (records.where("type <> 'rejected'").select("record").write
     .option("lineSep", "\r\n\r\n").option("compression", "gzip").text(folder))


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Raw records (binary) of WARC files of version 1.0 or 1.1, plain or compressed, read in splits."""
    raw = spark.read.option("lineSep", "\r\n\r\nWARC/1.").text(path).select(F.col("value").cast("binary").alias("v"))
    first = F.substring("v", 1, 5) == F.lit(b"WARC/")
    return raw.select(F.when(first, F.col("v")).otherwise(
        F.concat(F.lit(b"WARC/1."), F.col("v"))).alias("record"))
