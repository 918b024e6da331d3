"""Byte-pair encoding of whole texts by reusing content-defined chunks.

A rolling hash over the last 16 bytes cuts every text where its value meets a
mask, so a passage gives the same chunks in whatever document it stands.  Each
chunk is encoded once per Python worker and its ids are reused by all documents
that contain it.  A cut may split a word, and then the ids at both edges are
wrong.  Joins are repaired by encoding the text around the cut again, over as
many chunks as needed, up to the white space where both sides agree with the
encoding of the whole text.

Sharing chunks across workers would need a shuffle of every text, which costs
more than encoding a passage once per worker; so there is no shuffle at all.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from featloom.llm.subwords import WordEncoder, word_encoder
from featloom.llm.words import text_bytes

WINDOW = 16
# One position in 512 ends a chunk.
CUT_SHIFT = np.uint32(23)
SLICE_BYTES = 4_000_000
CHUNK_BYTES_KEPT = 48_000_000
_CODES = np.random.default_rng(17).integers(0, 2**32, 256, dtype=np.uint32)
_SPACES = b" \t\n\x0b\x0c\r"


def chunk_ends(data: np.ndarray) -> np.ndarray:
    """Positions after which the rolling hash of the last 16 bytes cuts."""
    rolled, step, factor = _CODES[data], 1, 0x9E3779B1
    while step < WINDOW:
        moved = np.zeros_like(rolled)
        moved[step:] = rolled[:-step]
        rolled = rolled + moved * np.uint32(factor)
        factor = factor * factor % 2**32
        step *= 2
    return np.flatnonzero(rolled >> CUT_SHIFT == 0) + 1


class ChunkStore:
    """Chunks as (head, words between white space, tail); a chunk without white
    space is all head and has no words."""

    def __init__(self, encoder: WordEncoder):
        self.encoder, self.chunks, self.size = encoder, {}, 0

    def parts(self, chunk: bytes) -> tuple[bytes, list[bytes] | None, bytes]:
        words = chunk.split()
        if len(words) <= 1 and not any(s in chunk for s in _SPACES):
            return chunk, None, b""
        head = words.pop(0) if words and chunk[0] not in _SPACES else b""
        tail = words.pop() if words and chunk[-1] not in _SPACES else b""
        return head, words, tail

    def encode(self, texts: list[list[bytes]]) -> list[bytes]:
        """The ids of texts given as lists of chunks, as 32-bit integers."""
        if self.size > CHUNK_BYTES_KEPT:
            self.chunks, self.size = {}, 0
        fresh = {c: self.parts(c) for c in {c for text in texts for c in text} - self.chunks.keys()}
        glued, needed = [], set()
        for text in texts:
            joins, edge = [], b""
            for chunk in text:
                head, words, tail = fresh.get(chunk) or self.chunks[chunk]
                edge += head
                if words is not None:
                    joins.append(edge)
                    edge = tail
            joins.append(edge)
            glued.append(joins)
            needed.update(joins)
        for _, words, _ in fresh.values():
            needed.update(words or ())
        needed.discard(b"")
        self.encoder.learn(needed)
        known = self.encoder.known
        known[b""] = b""
        for chunk, (head, words, tail) in fresh.items():
            ids = None if words is None else b"".join(map(known.__getitem__, words))
            self.chunks[chunk] = (head, ids, tail)
            self.size += 2 * len(chunk) + 200
        out = []
        for text, joins in zip(texts, glued, strict=True):
            ids, repaired = [], iter(joins)
            for chunk in text:
                body = self.chunks[chunk][1]
                if body is not None:
                    ids += (known[next(repaired)], body)
            ids.append(known[next(repaired)])
            out.append(b"".join(ids))
        return out


def encode_texts(texts: pa.Array, store: ChunkStore) -> Iterator[tuple[int, list[bytes]]]:
    """(number of texts, ids of each) for slices of about 4 MB."""
    data, offsets = text_bytes(texts)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        base = int(offsets[first])
        part = data[base:int(offsets[last])]
        raw, ends, at = part.tobytes(), chunk_ends(part), 0
        bounds = (offsets[first:last + 1] - base).tolist()
        inner = np.searchsorted(ends, bounds, "right").tolist()
        chunked = []
        for k in range(last - first):
            cuts = [bounds[k], *ends[inner[k]:inner[k + 1]].tolist(), bounds[k + 1]]
            chunked.append([raw[a:b] for a, b in zip(cuts, cuts[1:]) if a < b])
        yield last - first, store.encode(chunked)
        first = last


def encode_documents(docs: DataFrame, tokenizer_file: str, decoded: bool = False) -> DataFrame:
    """docs with `ids array<int>` added, and `decoded string` if asked for.

    The ids equal those of the tokenizers library for the whole text without
    special tokens; decoded equals its decode without skipping any.  A null text
    counts as empty and gives no ids.  docs may hold any other columns, which
    are kept, except its own `ids` and `decoded`, which are replaced.
    """
    kept = docs.drop("ids", *["decoded"] * decoded)
    schema = StructType([*kept.schema.fields, StructField("ids", ArrayType(IntegerType())),
                         *[StructField("decoded", StringType())] * decoded])
    column = [c.lower() for c in kept.columns].index("text")

    def encode(batches):
        encoder = word_encoder(tokenizer_file)
        store = ChunkStore(encoder)
        for batch in batches:
            start = 0
            for count, encoded in encode_texts(batch.column(column).cast(pa.string()), store):
                lengths = np.array([0, *map(len, encoded)], np.int64) // 4
                flat = np.frombuffer(b"".join(encoded), np.int32)
                columns = [*batch.slice(start, count).columns,
                           pa.ListArray.from_arrays(pa.array(np.cumsum(lengths), pa.int32()), pa.array(flat))]
                if decoded:
                    columns.append(pa.array([encoder.decode(np.frombuffer(ids, np.int32)) for ids in encoded]))
                yield pa.RecordBatch.from_arrays(columns, schema.names)
                start += count

    return kept.mapInArrow(encode, schema)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of the ids and decoded texts of `documents`."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    coded = encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), decoded=True)
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
