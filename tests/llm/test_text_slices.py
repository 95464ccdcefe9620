"""Texts reach Python piece by piece. The texts are made up."""

import tracemalloc

import pyarrow as pa

from ordermend.llm.common import text_slices


def test_one_piece_is_in_memory_at_a_time():
    texts = [None, "", *[f"{i:06d}" * 500 for i in range(3000)], ""]
    batch = pa.RecordBatch.from_pydict({"id": range(len(texts)), "text": texts})
    tracemalloc.start()
    seen = []
    for piece, some in text_slices(iter([batch]), "text", 1 << 16):
        assert piece.num_rows == len(some)
        seen += [(i, len(t), t[:6]) for i, t in zip(piece.column("id").to_pylist(), some)]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert seen == [(i, len(t or ""), (t or "")[:6]) for i, t in enumerate(texts)] and peak < 3_000_000
