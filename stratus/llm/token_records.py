"""Token ids as length-delimited binary records with an offset index.

A record file is a sequence of frames, all numbers little-endian:

    8 bytes   length of the body
    4 bytes   masked CRC-32 of those 8 bytes
    n bytes   body
    4 bytes   masked CRC-32 of the body

A checksum is masked (rotated and shifted) so that a body that itself holds
checksums is still protected.  A body is one byte of flags (1: ids are 16-bit,
2: no document id), the signed 64-bit document id, then the ids.

Documents are written in ascending id order, one file per range of ids, and
each file is named in a Parquet index with one row per record (file, offset,
size, doc_id, n_tokens, position in the file).  Any record can be read by its
index row alone, so training can visit records in random order.  A task that
runs twice writes two files; only the one of the successful attempt is in the
index, so lost executors leave no doubled records.

NULL texts are empty and hold only the end id; documents without an id come
first; repeated rows are written as often as they occur; an empty table gives
an empty index.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratus.llm.word_tokens import ID_TYPE, encoder

INDEX_SCHEMA = "file string, offset bigint, size bigint, doc_id bigint, n_tokens bigint, position bigint"
RECORD_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
_HEAD = struct.Struct("<QI")
_BODY = struct.Struct("<Bq")
_CRC = struct.Struct("<I")
_NARROW, _NO_ID = 1, 2


def masked_crc(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(doc_id: int | None, ids: bytes) -> bytes:
    """One framed record from 32-bit ids."""
    values = np.frombuffer(ids, dtype=ID_TYPE)
    flags = _NO_ID if doc_id is None else 0
    if not values.size or values.max() < 65536:
        flags, ids = flags | _NARROW, values.astype("<u2").tobytes()
    body = _BODY.pack(flags, doc_id or 0) + ids
    length = struct.pack("<Q", len(body))
    return length + _CRC.pack(masked_crc(length)) + body + _CRC.pack(masked_crc(body))


def unframe(stream) -> tuple[int | None, bytes]:
    """Read and verify the next record of a stream: document id and 32-bit ids."""
    length, crc = _HEAD.unpack(stream.read(_HEAD.size))
    if masked_crc(struct.pack("<Q", length)) != crc:
        raise ValueError("damaged record length")
    body = stream.read(length)
    if len(body) != length or masked_crc(body) != _CRC.unpack(stream.read(_CRC.size))[0]:
        raise ValueError("damaged record body")
    flags, doc_id = _BODY.unpack_from(body)
    ids = np.frombuffer(body, dtype="<u2" if flags & _NARROW else ID_TYPE, offset=_BODY.size)
    return None if flags & _NO_ID else doc_id, ids.astype(ID_TYPE).tobytes()


def _file_system(uri: str):
    """The file system of a URI as Spark writes it, and the path within it."""
    from pyarrow import fs

    if uri.startswith("file:") and not uri.startswith("file://"):
        uri = "file://" + uri[5:]
    return fs.FileSystem.from_uri(uri)


def write_records(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> DataFrame:
    """Encode every text of ``docs`` into record files below ``folder``; returns the saved index."""
    end = np.array([end_id], dtype=ID_TYPE).tobytes()

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(tokenizer).encode
        name = f"{folder}/records/part-{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex}.rec"
        system, path = _file_system(name)
        system.create_dir(path.rpartition("/")[0], recursive=True)
        offset = position = 0
        with system.open_output_stream(path) as out:
            for batch in batches:
                rows = []
                missing = batch["doc_id"].isna()
                for doc_id, absent, ids in zip(batch["doc_id"], missing, encode(batch["text"])):
                    record = frame(None if absent else int(doc_id), ids + end)
                    out.write(record)
                    n = len(ids) // ID_TYPE.itemsize + 1
                    rows.append((name, offset, len(record), None if absent else int(doc_id), n, position))
                    offset, position = offset + len(record), position + n
                table = pd.DataFrame(rows, columns=["file", "offset", "size", "doc_id", "n_tokens", "position"])
                yield table.astype({"doc_id": "Int64"})

    ordered = docs.select(F.col("doc_id").cast("bigint"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInPandas(write, INDEX_SCHEMA).write.parquet(f"{folder}/index")
    return read_index(docs.sparkSession, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")


def read_records(spark: SparkSession, folder: str, chunk_bytes: int = 16 << 20) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of every record, read and verified from the files.

    ``start`` counts the ids of all documents before this one over all files.
    Tasks read stretches of about ``chunk_bytes``, however large the files are.
    """
    index = read_index(spark, folder)
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)  # a row per file
    files = index.groupBy("file").agg(F.sum("n_tokens").alias("n")).select(
        "file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    chunks = (
        index.groupBy("file", F.floor(F.col("offset") / chunk_bytes).alias("chunk"))
        .agg(F.min("offset").alias("begin"), F.max(F.col("offset") + F.col("size")).alias("end"), F.min("position").alias("position"))
        .join(files, "file")
        .select("file", "begin", "end", (F.col("base") + F.col("position")).alias("start"))
    )

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file, begin, end, start in batch.itertuples(index=False):
                system, path = _file_system(file)
                with system.open_input_file(path) as stream:
                    stream.seek(begin)
                    rows, size = [], 0
                    while stream.tell() < end:
                        doc_id, ids = unframe(stream)
                        n = len(ids) // ID_TYPE.itemsize
                        rows.append((doc_id, start, n, ids))
                        start, size = start + n, size + len(ids)
                        if size > 8 << 20 or stream.tell() >= end:
                            table = pd.DataFrame(rows, columns=["doc_id", "start", "n_tokens", "ids"])
                            yield table.astype({"doc_id": "Int64"})
                            rows, size = [], 0

    # With a given number of partitions, small as the list of chunks is, each chunk gets a task of its own.
    return chunks.repartition(max(1, chunks.count()), "file", "begin").mapInPandas(read, RECORD_SCHEMA)
