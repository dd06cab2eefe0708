"""Remove passages that repeat an earlier document's words.

Hashing every window of every document would shuffle far more than the texts.
Only short runs of words at the positions of a difference cover are hashed first:
whatever the alignment of two equal windows, one such position lies at the same
place in both, so that both share its run (an anchor).  Windows are then hashed
and compared in full only where they extend an anchor that several documents have.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from baobab.llm.common import text_or_empty
from baobab.llm.word_hashes import run_hashes, word_hashes
from baobab.operators.joins import broadcast_if_small
from baobab.session import cut_lineage

WINDOW_WORDS = 50
# Every difference modulo the period is one between two positions of the cover.
PERIOD = 21
COVER = (0, 1, 4, 14, 16)
_IN_COVER = np.isin(np.arange(PERIOD), COVER)
_SECOND_BASE = np.uint64(0xD6E8FEB86659FD93)


def _words(text: pa.Scalar) -> list[bytes]:
    return text.as_py().encode().split()


def _anchor_starts(n_words: int, length: int) -> np.ndarray:
    starts = np.arange(max(0, n_words - length + 1))
    return starts[_IN_COVER[starts % PERIOD]]


def _anchors(window: int):
    """Distinct anchors of each document that is long enough for a window."""
    length = window - PERIOD + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found = [], []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                words = _words(text)
                if len(words) >= window:
                    found.append(np.unique(run_hashes(word_hashes(words), _anchor_starts(len(words), length), length)))
                    ids.append(np.full(len(found[-1]), doc_id, np.int64))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found)), pa.array(np.concatenate(ids))], ["anchor", "doc_id"])

    return run


def _windows(window: int):
    """Windows around the anchors that a document shares with others."""
    length = window - PERIOD + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns: list[list] = [[], [], [], [], []]
            for doc_id, key, text, anchors in zip(*(batch.column(c) for c in ("doc_id", "text_key", "text", "anchors"))):
                words = word_hashes(_words(text))
                if len(words) < window:
                    continue
                at = _anchor_starts(len(words), length)
                at = at[np.isin(run_hashes(words, at, length), anchors.values.to_numpy())]
                # A window extends an anchor when it starts up to a period before it.
                change = np.zeros(len(words) + 2, int)
                np.add.at(change, np.maximum(at - PERIOD + 1, 0), 1)
                np.add.at(change, at + 1, -1)
                starts = np.flatnonzero(np.cumsum(change)[: len(words) - window + 1])
                for column, values in zip(
                    columns,
                    (
                        np.full(len(starts), doc_id.as_py(), np.int64),
                        np.full(len(starts), key.as_py(), np.int64),
                        starts,
                        run_hashes(words, starts, window),
                        run_hashes(words, starts, window, _SECOND_BASE) >> 32,
                    ),
                ):
                    column.append(values)
            if columns[0]:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in columns], ["doc_id", "text_key", "start", "hash", "hash2"])

    return run


def _cut(window: int):
    """Remove the words that the given windows cover."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, n_removed, texts = [], [], []
            for text, starts in zip(batch.column("text"), batch.column("starts")):
                words = _words(text)
                change = np.zeros(len(words) + 1, int)
                at = starts.values.to_numpy()
                np.add.at(change, at, 1)
                np.add.at(change, at + window, -1)
                kept = np.cumsum(change)[:-1] == 0
                n_words.append(len(words))
                n_removed.append(len(words) - int(kept.sum()))
                texts.append(b" ".join(w for w, k in zip(words, kept.tolist()) if k).decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(texts, pa.string())],
                ["doc_id", "n_words", "n_removed", "text"],
            )

    return run


def cut_repeats(documents: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """All documents without the words that repeat a document with a smaller id.

    ``documents`` needs ``doc_id`` and ``text``.  A word goes when a window of
    ``window`` (21 or more) consecutive words covers it whose words also follow each
    other in a document with a smaller ``doc_id``.  All windows are judged on the
    texts as given.  Returns one row per input row: doc_id, n_words, n_removed and
    text, the kept words joined by one space.  A missing text has no words.  Rows
    without an id lose nothing and take nothing; rows that share an id don't take
    from each other.
    """
    if window < PERIOD:
        raise ValueError(f"a window needs {PERIOD} words or more")
    rows = documents.select("doc_id", text_or_empty().alias("text")).withColumn("text_key", F.xxhash64("text"))
    known = rows.where(F.col("doc_id").isNotNull())

    anchors = known.select("doc_id", "text").mapInArrow(_anchors(window), "anchor bigint, doc_id bigint")
    ends = (F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
    shared = anchors.groupBy("anchor").agg(*ends).where("first_id < last_id").select("anchor")
    shared = cut_lineage(anchors.join(shared, "anchor").groupBy("doc_id").agg(F.collect_set("anchor").alias("anchors")))

    # Few documents share anchors: when their ids are few enough to send around, the other texts aren't shuffled.
    near = known.join(broadcast_if_small(shared.select("doc_id")), "doc_id", "left_semi").join(shared, "doc_id")
    windows = near.mapInArrow(_windows(window), "doc_id bigint, text_key bigint, start bigint, hash bigint, hash2 bigint")
    windows = windows.withColumns({c: F.col(c).cast("int") for c in ("start", "hash2")}).persist(StorageLevel.DISK_ONLY)
    first = windows.groupBy("hash", "hash2").agg(*ends).where("first_id < last_id").select("hash", "hash2", "first_id")
    repeated = windows.join(first, ["hash", "hash2"]).where("doc_id > first_id")
    repeated = cut_lineage(repeated.groupBy("doc_id", "text_key").agg(F.collect_set(F.col("start").cast("long")).alias("starts")))
    windows.unpersist()

    keys = broadcast_if_small(repeated.select("doc_id", "text_key"))
    changed = known.join(keys, ["doc_id", "text_key"], "left_semi").join(repeated, ["doc_id", "text_key"])
    changed = changed.mapInArrow(_cut(window), "doc_id bigint, n_words bigint, n_removed bigint, text string")
    plain = F.trim(F.regexp_replace("text", "[\\x20\\x09-\\x0D]+", " "))
    same = rows.join(keys, ["doc_id", "text_key"], "left_anti").select("doc_id", plain.alias("text"))
    spaces = F.length("text") - F.length(F.replace("text", F.lit(" ")))
    n_words = F.when(F.col("text") == "", 0).otherwise(spaces + 1).cast("long")
    return same.select("doc_id", n_words.alias("n_words"), F.lit(0).cast("long").alias("n_removed"), "text").unionByName(changed)
