"""Token ids in Parquet files made for selective reads.

Documents are written in ascending doc_id order, one list of ids a row.  Ids
use dictionary pages, positions and counts delta encoding; row groups and pages
are kept small and carry page indexes.  A reader of a doc_id range therefore
opens a few pages, and a reader of counts never touches the ids.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featloom.llm.storage import stored
from featloom.llm.subwords import word_encoder
from featloom.session import configure, output_dir

END_ID = 1
# Text encoded at a time: its distinct words are encoded once.
GROUP_BYTES = 12 << 20
PACKED_ROWS = 1000
WRITE_OPTIONS = {
    "parquet.writer.version": "PARQUET_2_0",  # delta encoding where there is no dictionary
    "parquet.enable.dictionary": "false",
    "parquet.enable.dictionary#ids.list.element": "true",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "2000",
    "compression": "zstd",
}


def grouped(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """The rows of batches in groups that reach about size bytes."""
    held, total = [], 0
    for batch in batches:
        held.append(batch)
        total += batch.nbytes
        if total >= size:
            yield pa.concat_batches(held)
            held, total = [], 0
    if held:
        yield pa.concat_batches(held)


def write_token_files(docs: DataFrame, tokenizer_file: str, path: str, end_id: int = END_ID) -> None:
    """Encode docs (doc_id, text) and write them under path, which must be new.

    Columns: part (number of the file), local_start (ids before the document in
    its file), doc_id, n_tokens, ids with the end id last.  A null text counts
    as empty; rows without a doc_id come first; rows may share a doc_id.
    """

    def encode(batches):
        encoder = word_encoder(tokenizer_file)
        kind = np.uint16 if max(len(encoder.tokens), end_id + 1) <= 1 << 16 else np.int32
        for group in grouped(batches, GROUP_BYTES):
            flat, bounds = encoder.encode(group.column(1))
            flat = np.insert(flat, bounds[1:], end_id).astype(kind)
            bounds = (bounds + np.arange(len(bounds))) * flat.itemsize
            packed = pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), len(group), [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(flat)])
            for start in range(0, len(group), PACKED_ROWS):
                part = slice(start, start + PACKED_ROWS)
                yield pa.RecordBatch.from_arrays(
                    [group.column(0)[part], pa.array(np.diff(bounds)[part] // flat.itemsize), packed[part].cast(pa.binary())],
                    ["doc_id", "n_tokens", "packed"])

    def place(batches):
        part, position = TaskContext.get().partitionId(), 0
        for batch in batches:
            counts = batch.column(1).to_numpy()
            raw = b"".join(batch.column(2).to_pylist())
            flat = np.frombuffer(raw, np.uint16 if len(raw) == 2 * counts.sum() else np.int32).astype(np.int32)
            bounds = np.append(0, np.cumsum(counts))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(batch), part, np.int32)), pa.array(bounds[:-1] + position), batch.column(0),
                 batch.column(1), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(flat))],
                ["part", "local_start", "doc_id", "n_tokens", "ids"])
            position += int(bounds[-1])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    # Encoding and sorting never share a task, nor their memory.  Between them ids are
    # packed in two bytes each if the vocabulary allows it.
    coded = stored(texts.mapInArrow(encode, "doc_id long, n_tokens long, packed binary"), "unsorted-ids")
    coded.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(place, "part int, local_start long, doc_id long, n_tokens long, ids array<int>") \
        .write.options(**WRITE_OPTIONS).parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids); start counts the ids of all documents
    before.  The positions come from one small row per file."""
    rows = spark.read.parquet(path)
    files = rows.groupBy("part").agg(F.max(F.col("local_start") + F.col("n_tokens")).alias("size"))
    # One row a file: a running total over them is small at any scale, and so is a broadcast.
    files = files.selectExpr("part", "sum(size) over (order by part) - size as file_start")
    return rows.join(F.broadcast(files), "part").select(
        "doc_id", (F.col("file_start") + F.col("local_start")).alias("start"), "n_tokens", "ids")


def id_checksums(tokens: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32): the ids as little-endian unsigned
    32-bit integers."""

    def check(batches):
        for batch in batches:
            ids = batch.column(3)
            bounds, flat = ids.offsets.to_numpy(), ids.values.to_numpy().astype("<u4")
            sums = [zlib.crc32(flat[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(sums, pa.int64())],
                                             ["doc_id", "start", "n_tokens", "ids_crc32"])

    return tokens.select("doc_id", "start", "n_tokens", "ids").mapInArrow(
        check, "doc_id long, start long, n_tokens long, ids_crc32 long")


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the ids of `documents` as token files and reads them back."""
    configure(spark)
    path = f"{output_dir(spark, 'token-files')}/tokens"
    write_token_files(spark.read.parquet(f"{data_dir}/documents.parquet"),
                      os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), path)
    return id_checksums(read_token_files(spark, path))
