"""Find and remove benchmark passages in training documents.

A benchmark's texts are cut into windows of consecutive words.  The set of
windows is small and is sent to every task; each task scans its documents' words
once, looks their windows up by hash and verifies every hit word for word.  No
document is shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from baobab.llm.common import slices
from baobab.session import cut_lineage

WINDOW_WORDS = 10
# Characters of benchmark text whose windows are sent to every task at once; a larger benchmark takes several scans.
BLOCK_CHARS = 20_000_000

# Words are runs of ASCII letters and digits and of all bytes beyond ASCII; the rest separates them.
_SEPARATORS = bytes(b if chr(b).isalnum() and b < 128 or b >= 128 else 32 for b in range(256))
_MIX = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: str | None) -> list[bytes]:
    """Words of a text in UTF-8, A-Z lower-cased."""
    return (text or "").encode().lower().translate(_SEPARATORS).split(b" ") if text else []


def _hashes(ids: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` word ids."""
    out = np.zeros(len(ids) - length + 1, np.uint64)
    for k in range(length):
        out = out * _MIX + ids[k : k + len(out)]
    return out


class PassageIndex:
    """Word windows of benchmark texts, with the items that hold them."""

    def __init__(self, items: Sequence[tuple[str | None, str | None]], window: int):
        self.words: dict[bytes, int] = {}
        self.items: dict[int, dict[bytes, set]] = defaultdict(lambda: defaultdict(set))
        for item, text in items:
            ids = np.array([self.words.setdefault(w, len(self.words) + 1) for w in words_of(text) if w], np.uint64)
            length = min(window, len(ids))
            for i in range(len(ids) - length + 1 if length else 0):
                self.items[length][ids[i : i + length].tobytes()].add(item)
        self.hashes = {n: np.unique(np.concatenate([_hashes(np.frombuffer(k, np.uint64), n) for k in found])) for n, found in self.items.items()}
        self.items = {n: dict(found) for n, found in self.items.items()}

    def find(self, ids: np.ndarray) -> Iterator[tuple[int, int, set]]:
        """Start, length and items of each window found in word ids (0: a word that no item has)."""
        known = np.concatenate([[0], np.cumsum(ids != 0)])
        for length, hashes in self.hashes.items():
            if len(ids) < length:
                continue
            starts = np.flatnonzero(known[length:] - known[:-length] == length)
            found = _hashes(ids, length)[starts]
            at = np.minimum(np.searchsorted(hashes, found), len(hashes) - 1)
            for i in starts[hashes[at] == found].tolist():
                if items := self.items[length].get(ids[i : i + length].tobytes()):
                    yield i, length, items


def _merge(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def _scan(shared, schema: pa.Schema):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index: PassageIndex = shared.value
        for batch in slices(batches):
            ids, ends = [], []
            for text in batch.column("text"):
                # One unknown word ends each text, so that no window reaches into the next one.
                ids.extend([index.words.get(w, 0) for w in words_of(text.as_py()) if w])
                ids.append(0)
                ends.append(len(ids))
            starts = [0, *ends[:-1]]
            spans, items = defaultdict(list), defaultdict(set)
            for i, length, found in index.find(np.array(ids, np.uint64)):
                row = int(np.searchsorted(ends, i, "right"))
                spans[row].append((i - starts[row], i - starts[row] + length))
                items[row] |= found
            columns = {name: batch.column(name) for name in batch.schema.names}
            columns["n_words"] = pa.array([e - s - 1 for s, e in zip(starts, ends)], pa.int64())
            before = columns["hit_spans"].to_pylist()
            columns["hit_spans"] = pa.array(
                [[{"start": a, "end": b} for a, b in _merge([(x["start"], x["end"]) for x in old] + spans[row])] for row, old in enumerate(before)],
                schema.field("hit_spans").type,
            )
            columns["hit_items"] = pa.array(
                [sorted({*old, *(x for x in items[row] if x is not None)}) for row, old in enumerate(columns["hit_items"].to_pylist())],
                schema.field("hit_items").type,
            )
            yield pa.RecordBatch.from_arrays([columns[f.name].cast(f.type) for f in schema], schema=schema)

    return run


def find_passages(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Add to every document where benchmark passages occur in it.

    ``documents`` needs ``text``, ``benchmark`` needs ``item_id`` and ``text``.  A
    passage is ``window`` consecutive words of an item, or all its words when it
    has fewer.  New columns (they replace others of these names): ``n_words``;
    ``hit_spans``, disjoint word ranges (end exclusive) that passages cover;
    ``hit_items``, the ids as sorted strings of the items found.  Missing and
    empty texts have no words.  Passages of items without an id count as hits but
    name no item.

    A benchmark of more than ``block_chars`` characters is scanned in blocks, and
    the documents are stored between the scans.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    spark = documents.sparkSession
    texts = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where(F.col("text").isNotNull()).distinct()
    size = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    n_blocks = -(-size // block_chars) or 1
    found = documents.withColumns(
        {
            "n_words": F.lit(0).cast("long"),
            "hit_spans": F.array().cast("array<struct<start:bigint,end:bigint>>"),
            "hit_items": F.array().cast("array<string>"),
        }
    )
    schema = T.StructType([T.StructField(f.name, f.dataType, True) for f in found.schema])
    for block in range(n_blocks):
        part = texts.where(F.pmod(F.xxhash64("text"), F.lit(n_blocks)) == block)
        shared = spark.sparkContext.broadcast(PassageIndex([tuple(r) for r in part.collect()], window))
        found = found.mapInArrow(_scan(shared, to_arrow_schema(schema)), schema)
        if n_blocks > 1:
            found = cut_lineage(found)
    return found


def n_hit_words() -> F.Column:
    """Number of a document's words that passages cover."""
    return F.aggregate("hit_spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])


def _numbered(documents: DataFrame) -> DataFrame:
    """All columns but ``text`` named by their place, so that none has the name of a column to add."""
    return documents.toDF(*(c if c == "text" else f"column_{i}" for i, c in enumerate(documents.columns)))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, **settings) -> DataFrame:
    """The documents that hold no benchmark passage, unchanged."""
    rows = _numbered(documents)
    return find_passages(rows, benchmark, **settings).where(F.size("hit_spans") == 0).select(*rows.columns).toDF(*documents.columns)


def cut_passages(documents: DataFrame, benchmark: DataFrame, **settings) -> DataFrame:
    """All documents, with benchmark passages cut out of their texts.

    A cut reaches from the first to the last character of a covered word range.
    Other text, its punctuation and white space stay as they are.
    """
    rows = _numbered(documents)
    found = find_passages(rows, benchmark, **settings)
    word = "[^\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]"
    # Pieces of a text: each word with what separates it from the next one; the first piece is what precedes all words.
    lead = F.regexp_extract("text", f"(?i)^[\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]*", 0)
    pieces = F.regexp_extract_all("text", F.lit(f"([A-Z]|{word})+[\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]*"), F.lit(0))
    tail = lambda piece: F.regexp_extract(piece, "[\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]*$", 0)
    inside = lambda i: F.exists("hit_spans", lambda s: (s["start"] <= i) & (i < s["end"]))
    last = lambda i: F.exists("hit_spans", lambda s: i == s["end"] - 1)
    kept = F.transform(pieces, lambda p, i: F.when(last(i), tail(p)).when(inside(i), F.lit("")).otherwise(p))
    cut = F.when(F.size("hit_spans") > 0, F.concat(lead, F.array_join(kept, ""))).otherwise(F.col("text"))
    return found.withColumn("text", cut).select(*rows.columns).toDF(*documents.columns)
