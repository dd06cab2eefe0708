import re
import tracemalloc
from collections import Counter

from baobab.llm.personal_data import KINDS, SpanModel, all_spans, find_personal_data, learn_model, luhn, redact, standard_spans, training_examples

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# All addresses and numbers here are made up for the test.
HARD = [
    "a@b.c_x@d.e @f.g h@i j@@k.l a@b.c@d.e", "1.2.3.4.5.6.7.8 256.1.1.1 0001.02.3.4 1.2.3", "4111 1111 1111 1111-5 4111-1111-1111-1111 4111  1111",
    "+1 (663) 555-7297- +12345 +1-------2", "é🙂 x.y%z@mail.example.com, 9.9.9.9.", "", "@", "+", "1" * 400,
]


def accepted(kind, span):
    digits = re.sub("[^0-9]", "", span)
    return {
        "email": True,
        "ip": kind != "ip" or all(int(p) <= 255 for p in span.split(".")),
        "card": 13 <= len(digits) <= 19 and luhn(digits),
        "phone": 9 <= len(digits) <= 15,
    }[kind]


def plain_search(text):
    return [(k, *m.span()) for k in KINDS for m in re.finditer(PATTERNS[k], text) if accepted(k, m[0])]


def test_standard_spans_equal_a_plain_search(spark, odd_documents):
    assert [standard_spans(t) for t in HARD] == [plain_search(t) for t in HARD]
    rows = find_personal_data(odd_documents, SpanModel()).select("doc_id", "text", "standard_spans", "personal_data").collect()
    assert Counter(r["doc_id"] for r in rows) == Counter(r["doc_id"] for r in odd_documents.collect())
    assert all([tuple(s) for s in r["standard_spans"]] == plain_search(r["text"] or "") for r in rows)
    assert all(r["standard_spans"] == r["personal_data"] for r in rows) and any(r["standard_spans"] for r in rows)


def test_luhn():
    assert luhn("4111111111111111") and not luhn("4111111111111112")


def test_model_finds_held_out_rewritten_spans(spark, data_root):
    documents = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    model = learn_model(documents.where("doc_id % 4 != 1"))
    held_out = [e for r in documents.where("doc_id % 4 = 1").collect() for e in training_examples(r["text"])]
    found, wrong, missed = 0, 0, 0
    for text, spans in held_out:
        got, true = set(all_spans(model, text, [])), set(spans)
        found, wrong, missed = found + len(got & true), wrong + len(got - true), missed + len(true - got)
    assert found > 100 and found / (found + wrong) > 0.9 and found / (found + missed) > 0.9
    numbers = "In 2024 about 1,250,000 people, 3.14159 and 17 of 23 (pages 10-12) on 2024-05-17"
    assert all_spans(model, numbers, []) == []
    for kind, span in [("email", "jane.doe(at)mail.example"), ("email", "jane.doe @ mail.example"), ("phone", "33 6 12 34 56 78")]:
        assert all_spans(model, f"write to {span} today", []) == [(kind, 9, 9 + len(span))], span
    for harmless in ("we met @ noon today", "sizes 2 4 6 8 10 12 14 fit"):
        assert all_spans(model, harmless, []) == [], harmless


def test_redaction_and_tables_without_data(spark, make_documents):
    rows = make_documents([(1, "to a.b@c.example, +1 (663) 555-7297!"), (2, None), (3, "none")])
    found = redact(find_personal_data(rows, learn_model(make_documents([]))))
    assert {r["doc_id"]: r["text"] for r in found.collect()} == {1: "to [email], [phone]!", 2: None, 3: "none"}


def test_long_runs_of_numbers_take_little_memory():
    model = SpanModel()
    model.fit(training_examples("call +49 (663) 555-7297 or write to jane99@mail.example now") * 20)
    text = "12 34 a@b.example " * 3_000
    tracemalloc.start()
    try:
        spans = all_spans(model, text, standard_spans(text))
        assert tracemalloc.get_traced_memory()[1] < 12 << 20
    finally:
        tracemalloc.stop()
    assert sum(kind == "email" for kind, *_ in spans) == 3_000
