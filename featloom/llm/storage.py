"""Intermediate tables in the shared folder of the cluster."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featloom.session import output_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table as Parquet under ``spark.checkpoint.dir`` and read it back.

    Later steps then read only the columns they need, and a lost executor
    costs no more than the tasks it was running.
    """
    path = f"{output_dir(df.sparkSession, name)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def set_aside(docs: DataFrame, *used: str) -> tuple[DataFrame, Callable[..., DataFrame]]:
    """docs with all but the used columns renamed, so that none clashes with
    working columns, and a function that selects them under their own names."""
    names = [c if c in used else f"_other{k}" for k, c in enumerate(docs.columns)]

    def restore(out: DataFrame, *more: str) -> DataFrame:
        return out.select(*[F.col(n).alias(c) for n, c in zip(names, docs.columns)], *more)

    return docs.toDF(*names), restore
