import re
from collections import Counter

from pyspark.sql import functions as F

from baobab.llm.decontamination import cut_passages, drop_contaminated, find_passages, n_hit_words

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def compared_everywhere(rows, items):
    windows = {}
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[i : i + 10]), set()).add(str(item))
    for doc_id, text in rows:
        w, hit, found = words(text), set(), set()
        for n in {len(k) for k in windows}:
            for i in range(len(w) - n + 1):
                if tuple(w[i : i + n]) in windows:
                    hit |= {*range(i, i + n)}
                    found |= windows[tuple(w[i : i + n])]
        yield doc_id, len(w), len(hit), tuple(sorted(found))


def test_hits_equal_comparing_every_window(spark, odd, odd_documents):
    benchmark = spark.read.parquet(f"{odd}/benchmark.parquet").where("item_id is not null")
    expected = list(compared_everywhere(odd_documents.select("doc_id", "text").collect(), benchmark.select("item_id", "text").collect()))
    for settings in ({}, {"block_chars": 4000}):
        got = find_passages(odd_documents, benchmark, **settings).select("doc_id", "n_words", n_hit_words(), "hit_items")
        assert Counter((a, b, c, tuple(d)) for a, b, c, d in got.collect()) == Counter(expected)
    assert sum(e[2] > 0 for e in expected) > 10


def test_short_items_and_cutting(spark, make_documents):
    benchmark = spark.createDataFrame([(1, "Two Words"), (2, None), (3, "!?"), (None, "nameless item")], "item_id bigint, text string")
    documents = make_documents([(1, "Ah, TWO -- words. End"), (2, "two; other words"), (3, None), (4, ""), (5, "a nameless item"), (6, "two words")])
    assert [r["doc_id"] for r in drop_contaminated(documents, benchmark).orderBy("doc_id").collect()] == [2, 3, 4]
    cut = {r["doc_id"]: r["text"] for r in cut_passages(documents, benchmark).collect()}
    assert cut == {1: "Ah, . End", 2: "two; other words", 3: None, 4: "", 5: "a ", 6: ""}
    assert find_passages(documents, benchmark).where(F.array_contains("hit_items", "1")).count() == 2


def test_empty_tables(spark, make_documents):
    none = spark.createDataFrame([], "item_id bigint, text string")
    assert find_passages(make_documents([(1, "a b")]), none).select("n_words", "hit_spans").collect() == [(2, [])]
    assert find_passages(make_documents([]), none).collect() == []
