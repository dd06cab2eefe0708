import hashlib
import re
import uuid
from collections import Counter, defaultdict

import pytest

from baobab.llm.exact_dedup import drop_copies, find_copies, open_index


@pytest.fixture
def index(spark, tmp_path):
    return open_index(spark, f"index_{uuid.uuid4().hex}", str(tmp_path / "index"), 4)


def digest(text):
    return hashlib.sha256(re.sub(r"[\x20\x09-\x0D]+", " ", text or "").encode()).hexdigest()


def test_groups_equal_direct_comparison(odd_documents, index):
    rows = [(r["doc_id"], digest(r["text"])) for r in odd_documents.collect()]
    groups = defaultdict(list)
    for doc_id, d in rows:
        groups[d].append(doc_id)
    expected = Counter((i, min((x for x in groups[d] if x is not None), default=None), len(groups[d]), d) for i, d in rows)
    for _ in range(2):  # a repeated run finds its own entries in the index
        got = find_copies(odd_documents, index).collect()
        assert Counter((r["doc_id"], r["keep_id"], r["group_size"], r["text_sha256"]) for r in got) == expected
        assert Counter(r["text_sha256"] for r in got if r["kept"]) == Counter({d: 1 for d in groups})


def test_new_data_is_compared_with_the_index(make_documents, index):
    assert find_copies(make_documents([(5, "a  b"), (6, "c")]), index).where("kept").count() == 2
    later = make_documents([(1, "a b"), (7, "d"), (7, "d"), (None, None), (None, "")])
    assert {(r["doc_id"], r["keep_id"], r["kept"]) for r in find_copies(later, index).collect()} == {
        (1, 5, False), (7, 7, True), (7, 7, False), (None, None, True), (None, None, False),
    }
    assert sorted(r["text"] or "" for r in drop_copies(later, index).collect()) == ["", "d"]


def test_stored_index_is_attached_again(spark, make_documents, index, tmp_path):
    find_copies(make_documents([(5, "a b")]), index)
    other = open_index(spark, f"again_{uuid.uuid4().hex}", str(tmp_path / "index"), 4)
    assert find_copies(make_documents([(9, "a b")]), other).first()["keep_id"] == 5


def test_empty_table(make_documents, index):
    assert find_copies(make_documents([]), index).collect() == []


def test_index_keeps_its_buckets_under_other_settings(spark, make_documents, tmp_path):
    folder, texts = str(tmp_path / "index"), [(i, f"text {i}") for i in range(200)]
    find_copies(make_documents(texts), open_index(spark, f"first_{uuid.uuid4().hex}", folder, 5))
    settings = {"spark.sql.shuffle.partitions": "11", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        again = open_index(spark, f"later_{uuid.uuid4().hex}", folder)
        assert find_copies(make_documents([(i + 1000, t) for i, t in texts]), again).where("kept").count() == 0
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
