"""Join documents whose word n-gram sets have a high Jaccard similarity.

MinHash signatures are cut into bands, and documents that agree on a band are
candidates.  Candidates are gathered in groups, to which each document's full
n-gram set is sent once; large groups are cut into blocks, and each pair of blocks
is compared by one task.  Links are counted where they are found, so that many
similar texts never become a list of all their pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from baobab.llm.common import slices, text_or_empty, whole_rows
from baobab.llm.decontamination import words_of
from baobab.llm.word_hashes import run_hashes, word_hashes
from baobab.operators.components import connected_components
from baobab.operators.joins import broadcast_if_small
from baobab.session import cut_lineage

NGRAM_WORDS = 5
SIMILARITY = 0.8
RECALL = 0.999
# More hashes allow longer bands, which fewer dissimilar texts share.
MOST_HASHES = 220
# A block of a group holds about so many texts and n-grams at most.
BLOCK_TEXTS = 1500
BLOCK_NGRAMS = 1_000_000


def choose_bands(similarity: float = SIMILARITY, recall: float = RECALL, most_hashes: int = MOST_HASHES) -> tuple[int, int]:
    """Numbers of bands and of rows a band: the longest bands that still find ``recall`` of the pairs at ``similarity``."""
    best = None
    for rows in range(1, 33):
        agree = similarity**rows
        bands = 1 if agree >= 1 else max(1, math.ceil(math.log(1 - recall) / math.log(1 - agree)))
        if bands * rows <= most_hashes:
            best = bands, rows
    if best is None:
        raise ValueError("that recall needs more hashes")
    return best


def ngrams(text: str, n: int) -> np.ndarray:
    """Sorted distinct hashes of a text's runs of ``n`` words; a shorter text is one run."""
    words = word_hashes([w for w in words_of(text) if w])
    length = min(n, len(words))
    return np.unique(run_hashes(words, np.arange(len(words) - length + 1), length)) if length else np.zeros(0, np.int64)


def _set_id(found: np.ndarray) -> int:
    return int(run_hashes(found.view(np.uint64), np.zeros(1, int), 1)[0] ^ np.bitwise_xor.reduce(found * np.int64(0x2545F4914F6CDD1D))) if len(found) else 0


def _sketches(n: int, bands: int, rows: int, own: Sequence[str]):
    draw = np.random.default_rng(20_011)
    factors = draw.integers(0, 2**63, bands * rows, np.uint64) * np.uint64(2) + np.uint64(1)
    weights = draw.integers(0, 2**63, rows, np.uint64) * np.uint64(2) + np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets, sizes, keys = [], [], []
            for text in batch.column("text"):
                found = ngrams(text.as_py(), n)
                sets.append(_set_id(found))
                sizes.append(len(found))
                values, least = found.view(np.uint64), np.full(len(factors), 2**64 - 1, np.uint64)
                for i in range(0, len(values), 256):
                    least = np.minimum(least, (factors[:, None] * values[None, i : i + 256]).min(axis=1))
                keys.append((least.reshape(bands, rows) * weights).sum(axis=1).view(np.int64) if len(found) else [])
            yield pa.RecordBatch.from_arrays(
                [*map(batch.column, own), pa.array(sets, pa.int64()), pa.array(sizes, pa.int64()), pa.array(keys, pa.list_(pa.int64()))],
                [*own, "set_id", "n_ngrams", "bands"],
            )

    return run


def _sets(n: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [ngrams(text.as_py(), n) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [pa.array([_set_id(f) for f in found], pa.int64()), pa.array([f.tobytes() for f in found], pa.binary())], ["set_id", "ngrams"]
            )

    return run


def _compare(similarity: float):
    """Links and connected parts within a block, or between two blocks, of a group."""

    def run(group: pd.DataFrame) -> pd.DataFrame:
        sets = [np.frombuffer(b, np.int64) for b in group["ngrams"]]
        n, sizes = len(sets), np.array([len(s) for s in sets])
        block = group["block"].to_numpy()
        across = block.min() != block.max() or group["low"].iloc[0] != group["high"].iloc[0]
        grams = np.unique(np.concatenate(sets), return_inverse=True)[1]
        owners = np.repeat(np.arange(n), sizes)[np.argsort(grams, kind="stable")]
        holders = np.bincount(grams)
        first = np.cumsum(holders) - holders
        ends = np.cumsum(sizes)
        linked = np.zeros((n, n), bool)
        for i in range(n):
            own = grams[ends[i] - sizes[i] : ends[i]]
            counts = holders[own]
            at = np.arange(counts.sum()) + np.repeat(first[own] - np.cumsum(counts) + counts, counts)
            common = np.bincount(owners[at], minlength=n)
            linked[i] = common >= similarity * (sizes[i] + sizes - common) - 1e-9
        np.fill_diagonal(linked, False)
        if across:
            linked &= block[:, None] != block[None, :]
        ids = group["set_id"].to_numpy()
        part, todo = np.full(n, -1), np.ones(n, bool)
        for i in np.argsort(ids):
            edge = np.array([i]) if todo[i] else []
            while len(edge):
                part[edge], todo[edge] = i, False
                edge = np.flatnonzero(linked[edge].any(axis=0) & todo)
        return pd.DataFrame({"set_id": ids, "links": linked.sum(axis=1), "part": ids[part]})

    return run


def text_hash() -> F.Column:
    """Hash of a document's whole text; a missing text counts as an empty one."""
    return F.xxhash64(text_or_empty())


def similar_documents(
    documents: DataFrame, n: int = NGRAM_WORDS, similarity: float = SIMILARITY, recall: float = RECALL, with_text_hash: bool = False
) -> DataFrame:
    """Class of each document, and how many different texts it is similar to.

    ``documents`` needs ``doc_id`` and ``text``.  Words are runs of letters and
    digits, A-Z lower-cased.  Returns one row per input row: doc_id; copy_id, the
    smallest id with the same set of ``n``-grams; class_id, the smallest id that a
    chain of links leads to; n_copies, rows with the same set, this one included;
    n_links, other sets with a Jaccard similarity of ``similarity`` or more.  Each
    link is found with a probability of ``recall`` or more.

    Texts without words are copies of each other and have no links.  Rows without
    an id take part; an id is missing in the result only where no row of the class
    has one.  ``with_text_hash`` adds text_hash, which tells rows with the same id apart.
    """
    bands, rows = choose_bands(similarity, recall)
    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), text_or_empty().alias("text"))
    own = ["doc_id", "text_hash"] if with_text_hash else ["doc_id"]
    hashed = texts.withColumn("text_hash", text_hash()) if with_text_hash else texts
    schema = ", ".join(f"{c} bigint" for c in [*own, "set_id", "n_ngrams"])
    sketches = hashed.mapInArrow(_sketches(n, bands, rows, own), f"{schema}, bands array<bigint>")
    sketches = cut_lineage(sketches)
    sets = sketches.groupBy("set_id").agg(F.min("doc_id").alias("copy_id"), F.count(F.lit(1)).alias("n_copies"), F.first("n_ngrams").alias("n_ngrams"))

    banded = sketches.dropDuplicates(["set_id"]).select("set_id", F.posexplode("bands").alias("band", "value"))
    banded = banded.select("set_id", F.xxhash64("band", "value").alias("key"))
    buckets = banded.groupBy("key").agg(F.min("set_id").alias("b"), F.max("set_id").alias("last")).where("b < last")
    candidates = connected_components(banded.join(buckets, "key").select(F.col("set_id").alias("a"), "b"))
    groups = candidates.unionByName(candidates.select(F.col("component").alias("node"), "component").distinct())
    groups = groups.withColumnRenamed("node", "set_id").join(sets, "set_id")
    sizes = groups.groupBy("component").agg(
        F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK_TEXTS, F.sum("n_ngrams") / BLOCK_NGRAMS)).cast("int").alias("n_blocks")
    )
    groups = cut_lineage(groups.join(sizes, "component").select("set_id", "copy_id", "component", "n_blocks"))

    # One document stands for each set.  The others' texts aren't shuffled when its ids are few enough to send around.
    chosen = broadcast_if_small(groups.select(F.col("copy_id").alias("doc_id")).distinct().withColumnRenamed("doc_id", "chosen_id"))
    full = texts.join(chosen, F.col("doc_id").eqNullSafe(F.col("chosen_id")), "left_semi").select("text")
    full = full.mapInArrow(_sets(n), "set_id bigint, ngrams binary").join(groups, "set_id").dropDuplicates(["set_id"])
    block = F.pmod(F.xxhash64("set_id"), F.col("n_blocks")).cast("int")
    full = full.withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
    full = full.select("set_id", "ngrams", "component", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    compared = full.groupBy("component", "low", "high").applyInPandas(_compare(similarity), "set_id bigint, links bigint, part bigint")
    compared = cut_lineage(compared)

    links = compared.groupBy("set_id").agg(F.sum("links").alias("n_links"))
    classes = connected_components(compared.select(F.col("set_id").alias("a"), F.col("part").alias("b")))
    sets = sets.join(classes.withColumnRenamed("node", "set_id"), "set_id", "left").join(links, "set_id", "left")
    sets = sets.withColumn("component", F.coalesce("component", "set_id"))
    names = sets.groupBy("component").agg(F.min("copy_id").alias("class_id"))
    sets = cut_lineage(sets.join(names, "component").select("set_id", "copy_id", "class_id", "n_copies", F.coalesce("n_links", F.lit(0)).alias("n_links")))
    return sketches.select(*own, "set_id").join(sets, "set_id").select("doc_id", "class_id", "copy_id", "n_copies", "n_links", *own[1:])


def drop_similar(documents: DataFrame, **settings) -> DataFrame:
    """One whole row of each class of similar documents: the one with the smallest id.

    Rows without an id stay.  Of rows that repeat the kept id, all stay.  Different
    texts with the same id are decided one by one.
    """
    found = similar_documents(documents, **settings, with_text_hash=True).where("doc_id != class_id")
    dropped = cut_lineage(found.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).distinct())
    rows = whole_rows(documents, _id=F.col("doc_id"), _hash=text_hash())
    return rows.join(broadcast_if_small(dropped), ["_id", "_hash"], "left_anti").select("row.*")
