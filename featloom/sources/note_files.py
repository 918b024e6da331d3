"""One small text file for each note, written and read inside tasks.

A corpus has as many files as notes, so each task writes and lists its own files
instead of having them committed and listed one by one in one place.  Files are spread
over numbered folders: ``<path>/<folder>/<doc_id><suffix>``.  The path is a local folder
that all executors share, or a store that Arrow can open.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator
from itertools import groupby

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FOLDERS = 1000
# Text handed back to Spark at a time, in characters.
BATCH_CHARS = 1 << 20


def _store(path: str) -> tuple[fs.FileSystem, str]:
    if re.match(r"file:/", path) or "://" not in path:
        return fs.LocalFileSystem(), os.path.abspath(re.sub(r"^file:/+", "/", path))
    return fs.FileSystem.from_uri(path)


def write_note_files(lines: DataFrame, path: str, suffix: str, order: list[str] = ()) -> int:
    """Write the `line`s of each doc_id to a file of its own, sorted by the order columns;
    returns the number of files.  The path must not exist yet."""
    store, root = _store(path)
    if store.get_file_info(root).type != fs.FileType.NotFound:
        raise FileExistsError(path)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = _store(path)
        made, files = set(), 0
        rows = (row for b in batches for row in zip(b["_key"], b["line"]))
        for key, note in groupby(rows, key=lambda row: row[0]):
            folder = f"{root}/{int(key) % FOLDERS if key else 0}"
            if folder not in made:
                store.create_dir(folder, recursive=True)
                made.add(folder)
            # A file gets its name once it is whole, so a task that is run again does no harm.
            part = f"{folder}/.{uuid.uuid4().hex}"
            with store.open_output_stream(part) as out:
                for _, line in note:
                    out.write(f"{line or ''}\n".encode())
            store.move(part, f"{folder}/{key}{suffix}")
            files += 1
        yield pd.DataFrame({"files": [files]})

    parts = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = lines.withColumn("_key", F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    dealt = keyed.repartition(parts, "_key").sortWithinPartitions("_key", *order).select("_key", "line")
    return dealt.mapInPandas(write, "files long").agg(F.sum("files")).first()[0] or 0


def read_note_files(spark: SparkSession, path: str, suffix: str) -> DataFrame:
    """(doc_id, value): the whole content of each file written by ``write_note_files``."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = _store(path)
        found, size = [], 0
        for folder in (int(i) for b in batches for i in b["id"]):
            for info in store.get_file_info(fs.FileSelector(f"{root}/{folder}", allow_not_found=True)):
                if info.base_name.startswith(".") or not info.base_name.endswith(suffix):
                    continue
                with store.open_input_stream(info.path) as file:
                    found.append((info.base_name[:-len(suffix)], file.read().decode()))
                size += len(found[-1][1])
                if size >= BATCH_CHARS:
                    yield pd.DataFrame(found, columns=["key", "value"])
                    found, size = [], 0
        if found:
            yield pd.DataFrame(found, columns=["key", "value"])

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    files = spark.range(0, FOLDERS, 1, min(parts, FOLDERS)).mapInPandas(read, "key string, value string")
    return files.select(F.expr("try_cast(key AS long)").alias("doc_id"), "value")
