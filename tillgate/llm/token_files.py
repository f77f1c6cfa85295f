"""Writes a tokenized corpus as compressed blocks of ids, and reads it back.

The files are Parquet datasets with one block a row, so that any file system Spark
writes to can hold them and unfinished tasks leave nothing behind.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillgate.llm.idcoder import pack_block, unpack_block
from tillgate.llm.tables import text_slices
from tillgate.llm.tokens import encoder

#: Ids after which a block ends; a block also takes the rest of its last document.
BLOCK_IDS = 1 << 21

_ROWS = 5_000


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 2) -> None:
    """Encodes every whole text and writes the ids in ascending doc_id order to ``path``.

    ``end_id`` follows each document, null texts are empty, and null doc_ids come
    first.  Rows that repeat a doc_id are stored one after the other.
    """
    end = int(end_id).to_bytes(4, "little")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number = TaskContext.get().partitionId(), 0
        encode = encoder(tokenizer_path).encode_all
        names, lengths, ids, size = [], [], [], 0

        def block() -> pa.RecordBatch:
            data = pack_block(names, lengths, np.frombuffer(b"".join(ids), "<u4"))
            columns = [pa.array([part]), pa.array([number]), pa.array([size]), pa.array([data], pa.binary())]
            return pa.RecordBatch.from_arrays(columns, names=["part", "block", "n_ids", "data"])

        for batch in text_slices(batches):
            for doc, got in zip(batch.column(0).to_pylist(), encode(batch.column(1), end)):
                names.append(doc)
                lengths.append(len(got) // 4)
                ids.append(got)
                size += len(got) // 4
                if size >= BLOCK_IDS:
                    yield block()
                    names, lengths, ids, size, number = [], [], [], 0, number + 1
        if names:
            yield block()

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    ordered = rows.repartitionByRange(rows.count() // _ROWS + 1, "doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(pack, "part long, block long, n_ids long, data binary").write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of every document in the files at ``path``.

    ``start`` counts the ids of all documents before, and ``ids`` holds little-endian
    unsigned 32-bit numbers.  A block whose checksum is wrong is an error.
    """

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data, before in zip(*batch.columns):
                names, lengths, ids = unpack_block(data.as_py())
                ends = np.cumsum(lengths)
                raw = ids.astype("<u4").tobytes()
                parts = [raw[4 * (e - n) : 4 * e] for e, n in zip(ends.tolist(), lengths.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names, pa.int64()), pa.array(ends - lengths + before.as_py()), pa.array(lengths), pa.array(parts, pa.binary())],
                    names=["doc_id", "start", "n_tokens", "ids"],
                )

    blocks = spark.read.schema("part long, block long, n_ids long, data binary").parquet(path)
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("n"))
    earlier = F.sum("n").over(Window.orderBy("part")) - F.col("n")
    parts = parts.select("part", earlier.alias("earlier"))
    within = Window.partitionBy("part").orderBy("block")
    starts = blocks.select("part", "block", (F.sum("n_ids").over(within) - F.col("n_ids")).alias("within")).join(parts, "part")
    placed = blocks.join(starts, ["part", "block"]).select("data", (F.col("within") + F.col("earlier")).alias("before"))
    return placed.mapInArrow(unpack, "doc_id long, start long, n_tokens long, ids binary")
