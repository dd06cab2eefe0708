import random
import re
from collections import Counter

import pytest

from baobab.llm.substring_dedup import COVER, PERIOD, cut_repeats


def compared_everywhere(rows, window):
    words = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in rows]
    first = {}
    for i, w in words:
        for k in range(len(w) - window + 1 if i is not None else 0):
            key = tuple(w[k : k + window])
            first[key] = min(i, first.get(key, i))
    for i, w in words:
        kept = [True] * len(w)
        for k in range(len(w) - window + 1 if i is not None else 0):
            if first[tuple(w[k : k + window])] < i:
                kept[k : k + window] = [False] * window
        yield i, len(w), kept.count(False), " ".join(x for x, k in zip(w, kept) if k)


def test_cover_has_every_difference():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == {*range(PERIOD)}


def test_equals_comparing_every_window(odd_documents):
    expected = Counter(compared_everywhere([(r["doc_id"], r["text"]) for r in odd_documents.collect()], 50))
    assert Counter(map(tuple, cut_repeats(odd_documents).collect())) == expected
    assert sum(n for i, _, n, _ in expected) > 0


@pytest.mark.parametrize("window", [21, 50])
def test_every_alignment_and_length_of_a_copy(make_documents, window):
    random.seed(5)
    fresh = lambda n: [f"w{random.randrange(10**9)}" for _ in range(n)]
    source, rows = fresh(300), []
    for i in range(70):
        start, length = random.randrange(200), random.choice([window - 1, window, window + 1, window + 20])
        rows.append((i + 2, " ".join(fresh(i) + source[start : start + length] + fresh(i % 7))))
    rows += [(1, " ".join(source)), (200, " ".join(["same"] * 120)), (201, "\n".join(["same"] * 60)), (None, " ".join(source)), (202, None), (203, "")]
    assert Counter(map(tuple, cut_repeats(make_documents(rows), window).collect())) == Counter(compared_everywhere(rows, window))


def test_empty_table(make_documents):
    assert cut_repeats(make_documents([])).collect() == []
