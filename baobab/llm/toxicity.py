"""Toxicity scores from a weighted lexicon.

Texts are folded first: look-alike letters of other scripts and digits that stand
for letters become plain letters.  One Aho-Corasick automaton then finds all
lexicon entries and exception phrases in a single pass.  The weights found are
normalised by the text's length and turned into a probability.

The lexicon is learned from labelled documents: words and word stems that occur
far more often in toxic ones.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from baobab.llm.common import text_or_empty
from baobab.operators.joins import broadcast_if_small
from baobab.session import cut_lineage

# Labelled documents that the lexicon is learned from, at most; a fixed pseudo-random choice by id.
TRAINING_DOCUMENTS = 12_000
TOXIC_FROM = 0.3
# Stems are at least this long; longer words also count by their first 4 to 8 characters.
STEM_CHARS = range(4, 9)
# Log likelihood that a stem must add; less is common by chance among very many stems.
LEAST_GAIN = 10.0

# Look-alike letters of other scripts, then digits and signs that stand for letters.
_HOMOGLYPHS = dict(zip("аеорсухіјѕтмнкв" + "αεοριυκντ", "aeopcyxijstmhkb" + "aeopiukvt"))
# "1" is written for both i and l, so these three become one letter.
_SUBSTITUTES = {"0": "o", "1": "i", "l": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}
_FULL_WIDTH = {chr(0xFF41 + i): chr(0x61 + i) for i in range(26)}


class _Fold(dict):
    """Translation table: letters folded, everything but letters a space."""

    def __missing__(self, code: int) -> str:
        c = chr(code)
        c = _FULL_WIDTH.get(c, c)
        c = _HOMOGLYPHS.get(c, c)
        c = _SUBSTITUTES.get(c, c)
        self[code] = c = c if c.isalpha() else " "
        return c


_FOLD = _Fold()


def fold(text: str) -> str:
    """Folded text: letters and single characters of space, with a space before the first word and after the last."""
    return f" {text.lower().translate(_FOLD)} "


@dataclass
class Lexicon:
    """Folded word stems with weights, phrases in which they don't count, and the coefficients of the score."""

    weights: dict[str, float] = field(default_factory=dict)
    exceptions: Sequence[str] = ()
    coefficients: Sequence[float] = (-20.0, 0.0, 0.0)

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for stem, weight in self.weights.items():
            found.add_word(f" {stem}", (len(stem) + 1, weight))
        for phrase in self.exceptions:
            found.add_word(key := f"{fold(phrase).rstrip()} ", (len(key), None))
        found.make_automaton()
        return found


def matches(automaton: ahocorasick.Automaton, folded: str) -> list[tuple[int, float]]:
    """Start and weight of the lexicon entries in a folded text that no exception phrase covers."""
    if not len(automaton):
        return []
    words, covered = [], []
    for end, (length, weight) in automaton.iter(folded):
        (covered if weight is None else words).append((end - length + 1, weight, end))
    if covered:
        words = [w for w in words if not any(a <= w[0] and w[2] <= b for a, _, b in covered)]
    return [w[:2] for w in words]


def features(automaton: ahocorasick.Automaton, text: str) -> tuple[float, float]:
    """Total weight on a log scale, and weight per word."""
    folded = fold(text)
    total = sum(w for _, w in matches(automaton, folded))
    return (math.log1p(total), total / math.sqrt(1 + len(folded) / 6)) if total else (0.0, 0.0)


def _stems(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Documents of each label that hold a word or stem, summed over a batch."""
    for batch in batches:
        counts: dict[int, Counter] = defaultdict(Counter)
        for text, toxic in zip(batch["text"], batch["toxic"]):
            words = set(fold(text).split())
            counts[toxic].update({w[:n] for w in words for n in STEM_CHARS if n < len(w)} | {w for w in words if len(w) >= STEM_CHARS[0]})
        yield pd.DataFrame([(s, t, n) for t, c in counts.items() for s, n in c.items()], columns=["stem", "toxic", "n"])


def _choose(stems: dict[str, tuple[int, int]], n_clean: int, n_toxic: int) -> dict[str, float]:
    """Stems that tell most about toxicity, none the beginning of another, with their log odds ratio."""
    base = n_toxic / (n_clean + n_toxic)

    def gain(toxic: int, clean: int) -> float:
        rate = (toxic + base) / (toxic + clean + 1)
        return toxic * math.log(rate / base) + clean * math.log((1 - rate) / (1 - base))

    chosen: dict[str, float] = {}
    taken: set[str] = set()
    for stem in sorted(stems, key=lambda s: (-gain(*stems[s]), -len(s), s)):
        toxic, clean = stems[stem]
        if gain(toxic, clean) < LEAST_GAIN:
            break
        starts = [stem[:n] for n in range(1, len(stem) + 1)]
        if stem not in taken and not any(s in chosen for s in starts):
            chosen[stem] = math.log((toxic + 0.5) / (n_toxic + 1)) - math.log((clean + 0.5) / (n_clean + 1))
            taken.update(starts)
    return chosen


def _fit(x: np.ndarray, y: np.ndarray, ridge: float = 0.1) -> list[float]:
    """Logistic regression by Newton's method."""
    x = np.column_stack([np.ones(len(x)), x])
    b = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ b, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + ridge * np.eye(len(b)), x.T @ (y - p) - ridge * b)
        b = b + step
        if np.abs(step).max() < 1e-6:
            break
    return b.tolist()


def held_out(doc_id: str = "doc_id") -> F.Column:
    """A fixed quarter of the ids that no lexicon is learned from."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % 4 == 2


def learn_lexicon(documents: DataFrame, labels: DataFrame, exceptions: Sequence[str] = (), limit: int = TRAINING_DOCUMENTS) -> Lexicon:
    """Learn stems, weights and score from labelled documents outside the held-out quarter.

    At most ``limit`` labelled documents are used.  Clean documents that hold a
    chosen stem add exception phrases: the word with its neighbour, when that pair
    occurs in three clean documents or more and in no toxic one.  Without toxic
    documents the lexicon is empty and every score is near 0.
    """
    chosen = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out())
    chosen = chosen.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    texts = documents.select("doc_id", text_or_empty().alias("text")).join(broadcast_if_small(chosen, limit), "doc_id")
    texts = cut_lineage(texts.select("text", "toxic").distinct())
    sizes = {r["toxic"]: r["count"] for r in texts.groupBy("toxic").count().collect()}
    n_clean, n_toxic = sizes.get(0, 0), sizes.get(1, 0)
    if not n_toxic:
        return Lexicon(exceptions=exceptions)
    counts = texts.mapInPandas(_stems, "stem string, toxic int, n bigint").groupBy("stem")
    counts = counts.agg(F.sum(F.when(F.col("toxic") == 1, F.col("n")).otherwise(0)).alias("t"), F.sum(F.when(F.col("toxic") == 0, F.col("n")).otherwise(0)).alias("c"))
    frequent = counts.where((F.col("t") >= 4) & (F.col("c") * n_toxic < F.col("t") * n_clean / 8)).collect()
    weights = _choose({r["stem"]: (r["t"], r["c"]) for r in frequent}, n_clean, n_toxic)

    lexicon = Lexicon(weights, exceptions)

    def phrases(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = lexicon.automaton()
        for batch in batches:
            found = []
            for text, toxic in zip(batch["text"], batch["toxic"]):
                folded = fold(text)
                pairs = {" ".join(p) for i, _ in matches(automaton, folded) for p in (folded[i : i + 80].split()[:2],) if len(p) == 2}
                found += [(p, toxic) for p in pairs]
            yield pd.DataFrame(found, columns=["phrase", "toxic"])

    pairs = texts.mapInPandas(phrases, "phrase string, toxic int").groupBy("phrase").agg(F.count(F.lit(1)).alias("n"), F.max("toxic").alias("toxic"))
    lexicon.exceptions = [*exceptions, *(r["phrase"] for r in pairs.where("n >= 3 and toxic = 0").collect())]

    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = lexicon.automaton()
        for batch in batches:
            values = [features(automaton, t) for t in batch["text"]]
            yield pd.DataFrame({"total": [v[0] for v in values], "density": [v[1] for v in values], "toxic": batch["toxic"]})

    sample = texts.mapInPandas(measured, "total double, density double, toxic int").toPandas()
    lexicon.coefficients = _fit(sample[["total", "density"]].to_numpy(), sample["toxic"].to_numpy(float))
    return lexicon


def score_documents(documents: DataFrame, lexicon: Lexicon, toxic_from: float = TOXIC_FROM) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from ``toxic_from`` on) to every document.

    Only ``text`` is read.  Missing and empty texts hold no entry and get the
    lowest score.  Columns of these names are replaced.
    """

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton = lexicon.automaton()
        base, a, b = lexicon.coefficients
        for texts in batches:
            logits = [base + a * t + b * d for t, d in (features(automaton, text) for text in texts)]
            yield pd.Series(1 / (1 + np.exp(-np.clip(np.array(logits, float), -30, 30))))

    return documents.withColumn("score", score(text_or_empty())).withColumn("predicted", (F.col("score") >= toxic_from).cast("int"))


def drop_toxic(documents: DataFrame, lexicon: Lexicon, toxic_from: float = TOXIC_FROM) -> DataFrame:
    """The documents that score below ``toxic_from``, unchanged."""
    whole = documents.select("text", F.struct(*documents.columns).alias("document"))
    return score_documents(whole, lexicon, toxic_from).where("predicted = 0").select("document.*")
