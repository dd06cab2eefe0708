import pyarrow as pa

from baobab.llm.common import slices


def test_slices_keep_every_row_in_order_and_bound_their_text():
    texts = ["a" * 5, None, "", "b" * 40, "é" * 3, *["c" * 4] * 9]
    batch = pa.RecordBatch.from_pydict({"row": list(range(len(texts))), "text": pa.array(texts, pa.string())})
    cut = list(slices([batch], most_bytes=10))
    assert [r for part in cut for r in part.to_pylist()] == batch.to_pylist()
    assert all(part.num_rows == 1 or sum(len((t or "").encode()) for t in part.column("text").to_pylist()[1:]) < 10 for part in cut)


def test_slices_pass_empty_batches_on():
    empty = pa.RecordBatch.from_pydict({"text": pa.array([], pa.string())})
    assert [part.num_rows for part in slices([empty])] == [0]
