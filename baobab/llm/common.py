"""Helpers shared by the corpus operators."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from baobab.session import work_dir
from baobab.sources.tables import read_table


def text_or_empty(column: str = "text") -> Column:
    """A text column in which a missing text counts as an empty one."""
    return F.coalesce(F.col(column), F.lit(""))


def whole_rows(documents: DataFrame, **keys: Column) -> DataFrame:
    """Each row as one column ``row``, beside the given keys: no name of a user's column can clash with them.

    ``select("row.*")`` gives the rows back.
    """
    return documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row"), *[k.alias(n) for n, k in keys.items()])


def corpus_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def corpus_folder(spark: SparkSession, data_dir: str, purpose: str) -> str:
    """Folder in the shared working folder for what is stored about one corpus."""
    return f"{work_dir(spark)}/{purpose}/{hashlib.sha1(data_dir.encode()).hexdigest()[:16]}"


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", most_bytes: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with about ``most_bytes`` of text, so that a task's memory doesn't grow with the batch size."""
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero(np.diff(np.cumsum(size, dtype=np.int64) // most_bytes)) + 1
        for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows]):
            yield batch.slice(start, end - start)


class BoundedCache(dict):
    """Results of ``compute`` by key; emptied when it holds ``limit`` entries, so its memory is bounded."""

    def __init__(self, compute: Callable, limit: int):
        super().__init__()
        self.compute, self.limit = compute, limit

    def __missing__(self, key):
        if len(self) >= self.limit:
            self.clear()
        value = self[key] = self.compute(key)
        return value
