"""Length-delimited token records: framed binary files and their offset index.

A frame is: payload length (u64), masked crc32 of those 8 bytes (u32), payload,
masked crc32 of the payload (u32), and one newline. The payload is the document
id (i64) followed by the token ids (u16, or u32 for vocabularies over 65,536).
All numbers are little-endian. Files hold documents in ascending id order, in
the order of the part and file numbers in their names. Spark's text writer commits them, so a lost executor
leaves no partial file, and any file system Spark can write to will do.

Null texts count as empty, a null id as -2^63, repeated rows are kept, an empty
table gives no records, and further columns are ignored.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barforge.llm.tokens import shared_encoder

NULL_ID = -2 ** 63


def masked(data: bytes) -> int:
    """A checksum that stays useful when checksummed data holds checksums."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    size = struct.pack("<Q", len(payload))
    return size + struct.pack("<I", masked(size)) + payload + struct.pack("<I", masked(payload))


def payload_at(data, offset: int) -> tuple[bytes, int]:
    """The payload of the frame at ``offset`` and the offset of the next frame."""
    size, crc = struct.unpack_from("<QI", data, offset)
    if crc != masked(bytes(data[offset:offset + 8])):
        raise ValueError(f"damaged length at byte {offset}")
    start = offset + 12
    payload = bytes(data[start:start + size])
    if len(payload) != size or struct.unpack_from("<I", data, start + size)[0] != masked(payload):
        raise ValueError(f"damaged record at byte {offset}")
    return payload, start + size + 5


def write_records(docs: DataFrame, folder: str, spec: str, end_id: int, wide: bool = False,
                  id_col: str = "doc_id", text_col: str = "text",
                  records_per_file: int = 16384) -> None:
    """Encode every text, append ``end_id`` and write the frames under ``folder``."""
    kind = "<u4" if wide else "<u2"

    def encode(batches):
        encoder, end = shared_encoder(spec), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            out = [frame(struct.pack("<q", NULL_ID if i is None else i) + np.frombuffer(
                       encoder.encode(t) + end, "<u4").astype(kind).tobytes())
                   for i, t in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())]
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["record"])

    rows = docs.select(F.col(id_col).cast("long").alias("i"), F.col(text_col).alias("t"))
    (rows.repartitionByRange("i").sortWithinPartitions("i")
     .mapInArrow(encode, "record binary").select(F.col("record").cast("string"))
     .write.option("lineSep", "\n").option("maxRecordsPerFile", records_per_file).text(folder))


def read_records(spark: SparkSession, folder: str, wide: bool = False) -> DataFrame:
    """Every record: its file, byte offset, id, ids' count and crc32, and tokens before it there."""
    kind = "<u4" if wide else "<u2"

    def parse(batches):
        for batch in batches:
            for path, data in zip(batch.column(0).to_pylist(), batch.column(1)):
                view, offset, before, rows = memoryview(data.as_buffer()), 0, 0, []
                while offset < len(view):
                    payload, after = payload_at(view, offset)
                    ids = np.frombuffer(payload, kind, offset=8).astype("<u4")
                    rows.append((path, offset, struct.unpack_from("<q", payload)[0], before, len(ids),
                                 zlib.crc32(ids.tobytes())))
                    before, offset = before + len(ids), after
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c) for c in zip(*rows)],
                        ["file", "offset", "doc_id", "before", "n_tokens", "ids_crc32"])

    files = (spark.read.format("binaryFile").load(folder)
             .select(F.element_at(F.split("path", "/"), -1).alias("file"), "content"))
    return files.mapInArrow(parse, "file string, offset long, doc_id long, before long, "
                                   "n_tokens long, ids_crc32 long")


def write_index(spark: SparkSession, folder: str, index: str, wide: bool = False) -> DataFrame:
    """Read the record files back into an offset index with each document's global start."""
    read_records(spark, folder, wide).write.parquet(index)
    rows = spark.read.parquet(index)
    # One row a file: the running sum is over files, not documents.
    totals = rows.groupBy("file").agg(F.sum("n_tokens").alias("total"))
    numbers = [F.regexp_extract("file", pattern, 1).cast("long") for pattern in (r"^part-(\d+)", r"-c(\d+)\.")]
    starts = totals.select("file", (F.sum("total").over(Window.orderBy(*numbers)) - F.col("total"))
                           .alias("file_start"))
    return rows.join(starts, "file").select(
        "doc_id", (F.col("file_start") + F.col("before")).alias("start"), "n_tokens",
        "ids_crc32", "file", "offset")


def read_selected(spark: SparkSession, folder: str, wanted: DataFrame,
                  wide: bool = False) -> DataFrame:
    """The token ids of the index rows in ``wanted``, found by offset: for shuffled reads."""
    kind = "<u4" if wide else "<u2"

    def seek(batches):
        for batch in batches:
            for data, offsets in zip(batch.column(0), batch.column(1).to_pylist()):
                view = memoryview(data.as_buffer())
                found = [payload_at(view, o)[0] for o in offsets]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([struct.unpack_from("<q", p)[0] for p in found], pa.int64()),
                     pa.array([np.frombuffer(p, kind, offset=8).astype("i8").tolist()
                               for p in found], pa.list_(pa.int64()))], ["doc_id", "ids"])

    files = (spark.read.format("binaryFile").load(folder)
             .select(F.element_at(F.split("path", "/"), -1).alias("file"), "content"))
    by_file = wanted.groupBy("file").agg(F.collect_list("offset").alias("offsets"))
    return (files.join(by_file, "file").select("content", "offsets")
            .mapInArrow(seek, "doc_id long, ids array<long>"))
