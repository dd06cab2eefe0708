"""Find personal data in texts: e-mail and IP addresses, card and phone numbers.

Patterns find the standard forms.  A semi-Markov conditional random field adds
forms that they miss, such as numbers with unusual separators: it scores whole
candidate spans and chooses boundaries and kinds together.  It learns from the
spans that the patterns find, from other ways to write them, and from numbers
that resemble them but are none.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from baobab.llm.common import text_or_empty
from baobab.operators.joins import broadcast_if_small

KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<kind:string,start:int,end:int>>"
# The model is fitted on what at most so many documents hold; a fixed pseudo-random choice by id.
TRAINING_DOCUMENTS = 8_000
# A candidate span has so many tokens at most: a card number of 19 digits written in pairs.
SPAN_TOKENS = 10

Span = tuple[str, int, int]

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Tokens with a digit or an at sign, also one written as (at), and the neighbours of such a sign that stands alone.
_TOKEN = re.compile(
    r"(?<!\S)(?:[^\s0-9@]*+[0-9@]\S*+|(?=\S*\(at\))\S++|\S++(?=\s(?:@|\(at\))\s)|(?:(?<=\s@\s)|(?<=\s\(at\)\s))\S++)"
)
_ADDRESS = re.compile(r"[\w.%+-]++\s?(?:@|\(at\))\s?[\w-]++(?:\.[\w-]++)++")
_PAIRS = re.compile(r"[0-9]{1,3}(?: [0-9])?(?: [0-9]{2}){4,}")
_EDGES = " \t\r\n.,;:!?\"'<>[]{}|*#$%&="


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def luhn(digits: str) -> bool:
    total = sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits)))
    return total % 10 == 0


def _small(part: str) -> bool:
    return len(part := part.lstrip("0")) <= 3 and int(part or 0) <= 255


def _emails(text: str) -> Iterator[Span]:
    """Searched from each at sign, since a pattern would try every start of a long word."""
    after = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > after and _LOCAL.match(text[start - 1]):
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            yield "email", start, (after := domain.end())
        at = text.find("@", max(at + 1, after))


def standard_spans(text: str) -> list[Span]:
    """Spans (end exclusive) in standard form, by kind and place."""
    found = list(_emails(text))
    found += [("ip", *m.span()) for m in _IP.finditer(text) if all(map(_small, m[0].split(".")))]
    found += [("card", *m.span()) for m in _CARD.finditer(text) if 13 <= len(d := _digits(m[0])) <= 19 and luhn(d)]
    return found + [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]


def _regions(text: str) -> Iterator[list[tuple[int, int]]]:
    """Runs of neighbouring tokens that may hold personal data."""
    region: list[tuple[int, int]] = []
    for m in _TOKEN.finditer(text):
        if region and m.start() - region[-1][1] > 1:
            yield region
            region = []
        region.append(m.span())
    if region:
        yield region


def _trim(text: str, start: int, end: int) -> tuple[int, int]:
    """A span without punctuation around it."""
    while start < end and text[start] in _EDGES:
        start += 1
    while end > start and text[end - 1] in _EDGES:
        end -= 1
    return start, end


def _features(text: str, start: int, end: int, n_tokens: int) -> list[str]:
    """Properties of a whole candidate span, and the word before it."""
    span = text[slice(*_trim(text, start, end))]
    digits = _digits(span)
    shape = re.sub(r"[0-9]+", "9", re.sub(r"[^\W\d_]+", "a", span))[:24]
    groups = re.findall(r"[0-9]+", span)
    before = text[max(0, start - 24) : start].lower().split()
    return [
        "any",
        f"shape {shape}",
        f"digits {min(len(digits), 20)}",
        f"tokens {n_tokens}",
        f"groups {min(len(groups), 6)}",
        f"address {bool(_ADDRESS.fullmatch(span))}",
        f"pairs {bool(_PAIRS.fullmatch(span))}",
        f"at {'@' in span or '(at)' in span}",
        f"luhn {13 <= len(digits) <= 19 and luhn(digits)}",
        f"quad {len(groups) == 4 and all(map(_small, groups))}",
        f"before {before[-1] if before else ''}",
    ]


class SpanModel:
    """Weights of span features by kind; a token outside all spans scores 0."""

    def __init__(self):
        self.weights: dict[str, dict[str, float]] = {}

    def _candidate(self, text: str, region: Sequence[tuple[int, int]], i: int, j: int) -> tuple[list[str], dict[str, float]]:
        """Features of the run of tokens from ``i`` to ``j``, and its score as each kind."""
        names = _features(text, region[i][0], region[j - 1][1], j - i)
        return names, {k: sum(self.weights.get(n, {}).get(k, 0.0) for n in names) for k in KINDS}

    def decode(self, text: str, region: Sequence[tuple[int, int]]) -> list[Span]:
        """The spans with the highest total score.

        Scores are made as they are needed, so a long region takes no more memory than its tokens.
        """
        best: list[tuple[float, int, str]] = [(0.0, 0, "")]
        for j in range(1, len(region) + 1):
            options = [(best[j - 1][0], j - 1, "")]
            for i in range(max(0, j - SPAN_TOKENS), j):
                options += [(best[i][0] + score, i, kind) for kind, score in self._candidate(text, region, i, j)[1].items()]
            best.append(max(options))
        found, j = [], len(region)
        while j:
            _, i, kind = best[j]
            if kind:
                found.append((kind, *_trim(text, region[i][0], region[j - 1][1])))
            j = i
        return found[::-1]

    def fit(self, examples: Sequence[tuple[str, list[Span]]], rounds: int = 12, rate: float = 0.3, decay: float = 1e-3) -> None:
        """Maximise the likelihood of the examples' segmentations by gradient steps scaled to each weight's history."""
        history: dict[tuple[str, str], float] = defaultdict(lambda: 1e-6)
        for _ in range(rounds):
            for text, spans in examples:
                for region in _regions(text):
                    n = len(region)
                    candidates = {(i, j): self._candidate(text, region, i, j) for i in range(n) for j in range(i + 1, min(i + SPAN_TOKENS, n) + 1)}
                    ahead, behind = [0.0] + [-math.inf] * n, [-math.inf] * n + [0.0]
                    steps = [(i, i + 1, "", 0.0) for i in range(n)] + [(i, j, k, s) for (i, j), (_, scores) in candidates.items() for k, s in scores.items()]
                    for i, j, _, s in sorted(steps, key=lambda x: x[1]):
                        ahead[j] = _log_sum(ahead[j], ahead[i] + s)
                    for i, j, _, s in sorted(steps, key=lambda x: -x[0]):
                        behind[i] = _log_sum(behind[i], behind[j] + s)
                    true = {(_trim(text, a, b), k) for k, a, b in spans}
                    for i, j, kind, s in steps:
                        if not kind:
                            continue
                        expected = math.exp(min(0.0, ahead[i] + s + behind[j] - ahead[n]))
                        change = ((_trim(text, region[i][0], region[j - 1][1]), kind) in true) - expected
                        if abs(change) < 1e-3:
                            continue
                        for name in candidates[i, j][0]:
                            own = self.weights.setdefault(name, {})
                            step = change - decay * own.get(kind, 0.0)
                            history[name, kind] += step * step
                            own[kind] = own.get(kind, 0.0) + rate * step / math.sqrt(history[name, kind])


def _log_sum(a: float, b: float) -> float:
    a, b = max(a, b), min(a, b)
    return a if b == -math.inf else a + math.log1p(math.exp(b - a))


def _rewritten(kind: str, span: str) -> Iterator[tuple[str, str | None]]:
    """Other ways to write a span, and texts like it that are no personal data (None)."""
    digits = _digits(span)
    if kind == "email":
        yield span.replace("@", " @ "), kind
        yield span.replace("@", "(at)"), kind
        yield span.replace("@", " "), None
        name, _, domain = re.sub(r"[0-9]+", "", span).partition("@")
        if _ADDRESS.fullmatch(f"{name}@{domain}"):
            yield f"{name} @ {domain}", kind
            yield f"{name}(at){domain}", kind
            yield f"{name} @ {domain.partition('.')[0]}", None
    elif kind == "ip":
        yield span.replace(".", "[.]"), kind
        yield span.replace(".", ".9", 1).replace(".", ".99", 1), None
        yield span.rpartition(".")[0], None
    elif kind == "card":
        groups = [digits[i : i + 4] for i in range(0, len(digits), 4)]
        yield ".".join(groups), kind
        yield "  ".join(groups).replace("  ", "/"), kind
        yield digits[:-1] + str((int(digits[-1]) + 5) % 10), None
        yield digits[:12], None
    else:
        yield span.removeprefix("+"), kind
        yield "00" + span.removeprefix("+"), kind
        yield re.sub(r"[ ()-]+", ".", span.removeprefix("+")), kind
        odd = 2 + len(digits) % 2
        yield " ".join([digits[:2], *digits[2:odd], *(digits[i : i + 2] for i in range(odd, len(digits), 2))]), kind
        yield " ".join(digits[:10]), None
        yield digits, None
        yield digits[-7:], None


def training_examples(text: str) -> list[tuple[str, list[Span]]]:
    """Each standard span with the words around it, as it is and rewritten; and a few other numbers of the text."""
    known, examples = standard_spans(text), []
    for kind, start, end in known:
        left, right = text[max(0, start - 30) : start].split(" "), text[end : end + 30].split(" ")
        before, after = " ".join(left[-3:]) if left[0] else "", " ".join(right[:3])
        if before and not before[-1].isspace() or _TOKEN.search(before) or _TOKEN.search(after):
            continue
        for new, as_kind in [(text[start:end], kind), *_rewritten(kind, text[start:end])]:
            spans = [(as_kind, len(before), len(before) + len(new))] if as_kind else []
            examples.append((before + new + after, spans))
    others = (r for r in _regions(text) if not any(a < r[-1][1] and r[0][0] < b for _, a, b in known))
    return examples + [(text[max(0, r[0][0] - 30) : r[-1][1]], []) for r, _ in zip(others, range(3))]


def learn_model(documents: DataFrame, limit: int = TRAINING_DOCUMENTS) -> SpanModel:
    """Fit the span model on at most ``limit`` documents; without personal data in them it finds nothing."""
    ids = documents.select("doc_id").where("doc_id is not null").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    texts = documents.where(F.col("text").rlike("[0-9@]")).join(broadcast_if_small(ids, limit), "doc_id").select("text")

    def collect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [e for text in batch["text"] for e in training_examples(text)]
            yield pd.DataFrame({"text": [t for t, _ in found], "spans": [[{"kind": k, "start": a, "end": b} for k, a, b in s] for _, s in found]})

    rows = texts.mapInPandas(collect, f"text string, spans {SPANS}").distinct().orderBy(F.xxhash64("text"), "text").limit(limit).collect()
    model = SpanModel()
    if any(r["spans"] for r in rows):
        model.fit([(r["text"], [tuple(s) for s in r["spans"]]) for r in rows])
    return model


def _overlap_test(spans: Sequence[Span]):
    """A function that tells whether a range overlaps one of the spans."""
    starts, ends = [], []
    for _, start, end in sorted(spans, key=lambda s: s[1]):
        if ends and start <= ends[-1]:
            ends[-1] = max(ends[-1], end)
        else:
            starts.append(start)
            ends.append(end)

    def overlaps(start: int, end: int) -> bool:
        i = bisect_right(ends, start)
        return i < len(starts) and starts[i] < end

    return overlaps


def all_spans(model: SpanModel, text: str, known: Sequence[Span]) -> list[Span]:
    """The known spans and those that the model adds beside them, by kind and place."""
    added, taken = [], _overlap_test(known)
    if model.weights:
        for region in _regions(text):
            free = [t for t in region if not taken(*t)]
            if free:
                added += model.decode(text, free)
    added = [s for s in added if s[1] < s[2] and not taken(s[1], s[2])]
    return sorted([*known, *added], key=lambda s: (KINDS.index(s[0]), s[1]))


def find_personal_data(documents: DataFrame, model: SpanModel) -> DataFrame:
    """Add the personal data in each document's ``text``.

    ``standard_spans`` holds what the patterns find, ``personal_data`` that and what
    the model adds beside it; both by kind and then place, in code points, end
    exclusive.  Missing and empty texts have none.  Columns of these names are
    replaced.
    """

    @F.pandas_udf(f"standard {SPANS}, every {SPANS}")
    def find(texts: pd.Series) -> pd.DataFrame:
        as_rows = lambda spans: [{"kind": k, "start": a, "end": b} for k, a, b in spans]
        known = [standard_spans(t) for t in texts]
        every = [all_spans(model, t, k) for t, k in zip(texts, known)]
        return pd.DataFrame({"standard": map(as_rows, known), "every": map(as_rows, every)})

    found = documents.withColumn("personal_data", find(text_or_empty()))
    return found.withColumn("standard_spans", F.col("personal_data.standard")).withColumn("personal_data", F.col("personal_data.every"))


def redact(documents: DataFrame) -> DataFrame:
    """Replace the personal data found in each text by its kind in brackets."""
    ordered = F.array_sort("personal_data", lambda a, b: a["start"] - b["start"])
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def add(state, s):
        gap = F.substring("text", state["at"] + 1, F.greatest(s["start"] - state["at"], F.lit(0)))
        text = F.when(s["start"] >= state["at"], F.concat(state["text"], gap, F.lit("["), s["kind"], F.lit("]"))).otherwise(state["text"])
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), text.alias("text"))

    rest = F.aggregate(ordered, start, add, lambda s: F.concat(s["text"], F.substring("text", s["at"] + 1, F.length("text"))))
    return documents.withColumn("text", F.when(F.size("personal_data") > 0, rest).otherwise(F.col("text")))
