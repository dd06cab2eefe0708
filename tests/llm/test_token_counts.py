import os
from collections import Counter

import pytest
from tokenizers import Tokenizer

from baobab.llm import token_counts
from baobab.llm.token_counts import CACHE_SCHEMA, count_tokens
from baobab.llm.tokenizers import blocks, token_counter

HARD_TEXTS = ["", " ", "a  b", "a \n b", "tab\there ", "it's  'll x", "<|endoftext|>", "a  <|endoftext|> b", "x\x1cy z", "été  中文　字 🙂🙂", "word " * 3000, "\n\n\n", "12 345,6"]


def whole_text_counts(tokenizer_dir, texts):
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/byte_bpe_50k.json")
    return [len(tokenizer.encode(t or "", add_special_tokens=False)) for t in texts]


def test_counts_equal_the_library_on_whole_texts(spark, odd_documents, tokenizer_dir, tmp_path):
    rows = odd_documents.select("doc_id", "text").collect()
    expected = whole_text_counts(tokenizer_dir, [r["text"] for r in rows])
    got = count_tokens(odd_documents, f"{tokenizer_dir}/byte_bpe_50k.json", str(tmp_path)).collect()
    sizes = [len((r["text"] or "").encode()) for r in rows]
    assert Counter(map(tuple, got)) == Counter((r["doc_id"], b, n, n > 1024) for r, b, n in zip(rows, sizes, expected))


def test_white_space_special_strings_and_blocks(tokenizer_dir):
    count = token_counter(f"{tokenizer_dir}/byte_bpe_50k.json")
    assert [count(t) for t in HARD_TEXTS] == whole_text_counts(tokenizer_dir, HARD_TEXTS)
    assert "".join(blocks("a bc  d e", 2)) == "a bc  d e" and len(list(blocks("a bc  d e", 2))) > 1


def test_each_distinct_text_is_encoded_once(spark, make_documents, tokenizer_dir, tmp_path):
    path = f"{tokenizer_dir}/byte_bpe_50k.json"
    count_tokens(make_documents([(1, "one two"), (2, "one two"), (None, "three"), (4, None)]), path, str(tmp_path)).collect()
    again = count_tokens(make_documents([(7, "one two"), (8, "new")]), path, str(tmp_path))
    assert {r["doc_id"]: r["n_tokens"] for r in again.collect()} == {7: 2, 8: 1}
    (version,) = os.listdir(tmp_path)
    stored = spark.read.schema(CACHE_SCHEMA).parquet(f"{tmp_path}/{version}")
    assert stored.count() == stored.distinct().count() == 4


@pytest.mark.parametrize("frequent_texts", [1, 3, 1000])
def test_frequent_and_rare_texts_keep_all_rows(spark, make_documents, tokenizer_dir, tmp_path, monkeypatch, frequent_texts):
    monkeypatch.setattr(token_counts, "FREQUENT_TEXTS", frequent_texts)
    rows = [(i, "a b") for i in range(6)] + [(6, "c"), (6, "c"), (None, None), (8, "d e f")]
    got = count_tokens(make_documents(rows), f"{tokenizer_dir}/byte_bpe_50k.json", str(tmp_path)).collect()
    expected = whole_text_counts(tokenizer_dir, [t for _, t in rows])
    assert Counter((r["doc_id"], r["n_tokens"]) for r in got) == Counter((i, n) for (i, _), n in zip(rows, expected))


def test_empty_table(make_documents, tokenizer_dir, tmp_path):
    assert count_tokens(make_documents([]), f"{tokenizer_dir}/byte_bpe_50k.json", str(tmp_path)).collect() == []
