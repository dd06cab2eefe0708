import struct
import zlib
from collections import Counter, defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from baobab.llm.packing import pack_documents, plan_patterns
from baobab.llm.tokenizers import id_encoder


@settings(deadline=None, max_examples=60)
@given(st.dictionaries(st.integers(1, 64), st.integers(1, 400), max_size=20))
def test_plan_holds_every_piece_in_few_sequences(counts):
    plan = plan_patterns(counts, 64)
    held = Counter()
    for pattern, times in plan:
        assert times > 0 and sum(s * n for s, n in pattern.items()) <= 64
        held.update({s: n * times for s, n in pattern.items()})
    assert held == Counter(counts)


def test_plan_is_optimal_where_that_is_known():
    assert sum(t for _, t in plan_patterns({40: 100, 24: 100}, 64)) == 100
    assert sum(t for _, t in plan_patterns({33: 10, 31: 10, 16: 40}, 64)) == 20
    assert plan_patterns({}, 64) == []


def test_pieces_hold_each_token_once_and_without_gaps(odd_documents, tokenizer_dir):
    path = f"{tokenizer_dir}/word_bpe_49k.json"
    rows = pack_documents(odd_documents, path).collect()
    tokenizer = Tokenizer.from_file(path)
    expected = Counter()
    for r in odd_documents.collect():
        ids = tokenizer.encode(r["text"] or "", add_special_tokens=False).ids + [1]
        cuts = sorted({*range(0, len(ids), 2048), len(ids), *([len(ids) // 2048 * 2048 + 1024] if len(ids) % 2048 > 1024 else [])})
        for start, stop in zip(cuts, cuts[1:]):
            part = ids[start:stop]
            expected[r["doc_id"], start, len(part), zlib.crc32(struct.pack(f"<{len(part)}I", *part)), len(ids)] += 1
    assert Counter(tuple(r)[:5] for r in rows) == expected
    sequences = defaultdict(list)
    for r in rows:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in sequences.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= 2048
    filled = sum(r["length"] for r in rows) / (2048 * len(sequences))
    assert filled > 0.97


def test_empty_table_and_texts(make_documents, tokenizer_dir):
    path = f"{tokenizer_dir}/word_bpe_49k.json"
    assert pack_documents(make_documents([]), path).collect() == []
    assert {(r["length"], r["doc_tokens"]) for r in pack_documents(make_documents([(1, None), (2, ""), (None, " \n")]), path).collect()} == {(1, 1)}


def test_words_encoded_alone_equal_whole_texts(tokenizer_dir):
    path = f"{tokenizer_dir}/word_bpe_49k.json"
    tokenizer = Tokenizer.from_file(path)
    texts = ["It's We'll. 'Tis x's, y'S!", "ÉTÉ e\u0301te\u0301 \u0130I ΟΔΟΣ οδος ß ẞ ǅ ²³ ½ Ⅷ", "a.b,c!! ?! x.,; \x1c\x85\xa0\u3000y", "<|endoftext|> a<|endoftext|>b", "中文字 ไทย हिन्दी 🙂🙂a", "AB12cd 3.14", ""]
    for text in texts:
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        assert id_encoder(path)(text) == struct.pack(f"<{len(ids)}I", *ids), text
