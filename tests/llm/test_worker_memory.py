"""Column functions hold one text at a time, not a whole batch."""

import tracemalloc

import pyarrow as pa

from tickstar.llm.near_copies import _grouped_rows
from tickstar.llm.texts import struct_udf


def _peak(work) -> int:
    tracemalloc.start()
    try:
        work()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_texts_of_a_batch_are_not_all_held_at_once(spark):
    texts = pa.array(["word " * 20_000] * 100)
    length = struct_udf(lambda text: (len(text),), "n long")
    assert _peak(lambda: length.func(texts)) < 1_000_000


def test_texts_of_later_groups_wait_in_their_batch():
    texts = ["word " * 20_000] * 100
    batch = pa.RecordBatch.from_pydict({"cluster": range(100), "part": [0] * 100, "text": texts})
    assert _peak(lambda: next(_grouped_rows(iter([batch])))) < 1_000_000
