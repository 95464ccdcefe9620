"""Helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key that holds at least this share of all rows is hot. At most 1 / HOT_SHARE keys can be.
HOT_SHARE = 1 / 1000

# Tasks work on texts in slices of about this many bytes, whatever the size of a batch.
SLICE_BYTES = 1 << 18

# Bits that tell wanted ids from others: in one piece of Spark's bitmaps, and at most.
PART_BITS, MAX_BITS = 1 << 15, 1 << 28

# White space between words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = " \t\n\x0b\x0c\r"

LOWER_ASCII = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def attach(rows: DataFrame, facts: DataFrame, key: str, size: str, total: int) -> DataFrame:
    """Inner-join ``rows`` with ``facts``, one row per ``key`` whose ``size`` counts its rows.

    The few hot keys, at most ``1 / HOT_SHARE`` of them, are broadcast, so their rows stay
    where they are; all other keys meet in an ordinary join. Both inputs are read twice and
    should be stored tables.
    """
    is_hot = F.col(size) >= F.lit(max(1.0, total * HOT_SHARE))
    hot = F.broadcast(facts.where(is_hot))
    rest = rows.join(F.broadcast(facts.where(is_hot).select(key)), key, "left_anti")
    return rows.join(hot, key).unionByName(rest.join(facts.where(~is_hot), key))


def without_others(rows: DataFrame, ids: DataFrame, id_col: str) -> DataFrame:
    """``rows`` without most of those whose id isn't in the column ``id_col`` of ``ids``, before any shuffle.

    Tasks get a table of bits in which each wanted id marks one, 16 bits for an id and ``MAX_BITS`` at
    most. About one row in 16 of the others slips through, so an exact join has to follow.
    """
    size = min(MAX_BITS, max(PART_BITS, 1 << (16 * ids.count()).bit_length()))
    place = F.pmod(F.xxhash64(id_col), F.lit(size))
    parts = ids.groupBy(F.bitmap_bucket_number(place + 1).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place + 1)).alias("bits"))
    marks = np.zeros((size // PART_BITS, PART_BITS // 8), np.uint8)
    for part, bits in parts.collect():  # MAX_BITS in all
        marks[part - 1] = np.frombuffer(bits, np.uint8)
    shared = rows.sparkSession.sparkContext.broadcast(marks.reshape(-1))

    @F.arrow_udf("boolean")
    def marked(places: pa.Array) -> pa.Array:
        at = places.to_numpy(zero_copy_only=False)
        return pa.array((shared.value[at >> 3] >> (at & 7) & 1).astype(bool))

    return rows.where(marked(place))


def text_slices(batches: Iterator[pa.RecordBatch], text_col: str,
                max_bytes: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Cut Arrow batches into pieces of about ``max_bytes`` of text; NULL texts become empty. Only the
    texts of one piece are Python strings at a time."""
    for batch in batches:
        start = size = 0
        for end, length in enumerate(pc.binary_length(batch.column(text_col)).to_pylist(), 1):
            size += length or 0
            if size >= max_bytes or end == batch.num_rows:
                piece = batch.slice(start, end - start)
                yield piece, [t or "" for t in piece.column(text_col).to_pylist()]
                start, size = end, 0


def id_remainder(id_col: str, modulus: int):
    """``crc32`` of the id written as text, modulo ``modulus``: a fold that never changes."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit("")).cast("binary")) % modulus


def id_and_text(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Only the id and the text, the latter never NULL."""
    return df.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias(text_col))
