import random
from collections import Counter, defaultdict

from baobab.llm import ngram_join
from baobab.llm.ngram_join import choose_bands, drop_similar, ngrams, similar_documents
from baobab.operators.components import connected_components


def compared_everywhere(rows):
    """Class and links of every row, from the n-gram sets of all pairs."""
    sets = [frozenset(ngrams(t or "", 5).tolist()) for _, t in rows]
    ids = defaultdict(list)
    for (i, _), s in zip(rows, sets):
        ids[s].append(i)
    kinds = list(ids)
    links = {a: {b for b in kinds if a is not b and a and b and len(a & b) >= 0.8 * len(a | b)} for a in kinds}
    smallest = lambda found: min((i for s in found for i in ids[s] if i is not None), default=None)
    for (i, _), s in zip(rows, sets):
        reached, edge = {s}, {s}
        while edge := {b for a in edge for b in links[a]} - reached:
            reached |= edge
        yield i, smallest(reached), smallest({s}), len(ids[s]), len(links[s])


def edited(words, n):
    words = list(words)
    for _ in range(n):
        words[random.randrange(len(words))] = f"x{random.randrange(10**6)}"
    return " ".join(words)


def test_equals_comparing_all_pairs(make_documents, monkeypatch):
    random.seed(3)
    rows = []
    for g in range(12):
        base = [f"w{random.randrange(10**6)}" for _ in range(random.choice([30, 90, 200]))]
        rows += [(len(rows) + k, edited(base, random.randrange(1 + len(base) // 30))) for k in range(25)]
    rows += [(900, "one two"), (901, "One, two!"), (902, "two one"), (903, None), (904, ""), (None, rows[0][1]), (None, "alone here"), (905, rows[5][1])]
    expected = Counter(compared_everywhere(rows))
    assert Counter(map(tuple, similar_documents(make_documents(rows)).collect())) == expected
    # Groups that are cut into blocks give the same result.
    monkeypatch.setattr(ngram_join, "BLOCK_TEXTS", 7)
    assert Counter(map(tuple, similar_documents(make_documents(rows)).collect())) == expected


def test_one_document_of_each_class_stays(odd_documents):
    kept = drop_similar(odd_documents)
    assert kept.columns == odd_documents.columns
    rows = kept.select("doc_id", "text").where("doc_id is not null").distinct().collect()
    assert all(r["n_links"] == 0 for r in similar_documents(kept).collect()) and len(rows) > 700
    assert all(c == 1 for c in Counter(r["doc_id"] for r in rows).values())


def test_a_distinct_text_stays_beside_a_near_copy_with_the_same_id(make_documents):
    words = [f"w{i}" for i in range(100)]
    rows = [(1, " ".join(words)), (5, " ".join(words[:-1])), (5, "another text with nothing in common")]
    assert sorted(map(tuple, drop_similar(make_documents(rows)).select("doc_id", "text").collect())) == [rows[0], rows[2]]


def test_bands_reach_the_recall():
    for similarity in (0.5, 0.8, 0.95):
        bands, rows = choose_bands(similarity, 0.99, 400)
        assert 1 - (1 - similarity**rows) ** bands >= 0.99 and bands * rows <= 400


def test_components_of_paths_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (200, 201), (201, 200)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert found == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 130)} | {201: 200}


def test_empty_table(make_documents):
    assert similar_documents(make_documents([])).collect() == []
