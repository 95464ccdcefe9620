"""Finding benchmark passages in training documents with spaced seeds.

A spaced seed is a fixed mask over consecutive words of which some are ignored, so a changed word
at an ignored place doesn't hide a match. The hashes of all benchmark windows meet those of all
document windows in a join. Around each hit the document is laid beside the whole passage, and the
share of words that stand in place decides, whatever the other words are: of all the passage's words,
or of some ``STRETCH_WORDS`` in a row, since a long enough part of a passage gives it away too.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermend.execution import materialize as stored

# 1: the word counts, 0: it is ignored. All masks have one length.
MASKS = ("1101101", "1011011")

# So many words in a row hardly ever agree by chance.
STRETCH_WORDS = 20

# Benchmarks of up to this many window hashes, of 16 bytes each, are sent to every task.
BROADCAST_ROWS = 1_000_000


def words(text: Column) -> Column:
    """Lower-case runs of letters and digits."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def masked_hash(number: int, mask: str) -> Column:
    """The hash of the window that begins at ``place`` in ``_words``, as one mask sees it."""
    return F.xxhash64(F.lit(number), *[F.get("_words", F.col("place") + k) for k, digit in enumerate(mask) if digit == "1"])


def windows(df: DataFrame, masks: tuple[str, ...]) -> DataFrame:
    """``_id``, ``place`` and ``seed`` for every window and mask over the array ``_words``.

    Spark compiles this whole loop, as it would not with functions over arrays such as ``transform``.
    """
    last = F.size("_words") - len(masks[0])
    places = df.select("_id", "_words", F.explode(F.when(last >= 0, F.sequence(F.lit(0), last))).alias("place"))
    return places.select("_id", "place", F.explode(F.array(*[masked_hash(number, mask) for number, mask in enumerate(masks)])).alias("seed"))


def find_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text", least_share: float = 0.8,
                  masks: tuple[str, ...] = MASKS) -> DataFrame:
    """The benchmark items that stand in each document.

    Returns the document's id, the item's id, ``matched_words``, ``item_words`` and
    ``share`` (of the whole item), for pairs in which at least ``least_share`` of the item's words, or
    of any ``STRETCH_WORDS`` of them in a row, stand in order in the document. Items shorter than a mask, and NULL or empty texts, match nothing. Rows repeated
    under one id give one result. Empty tables give no rows; other columns are ignored.
    """
    items = stored(benchmark.select(F.col(item_col).alias("_id"), words(F.col(item_text_col)).alias("_words")).dropDuplicates(["_id"]))
    seeds = stored(windows(items, masks).toDF("item", "item_place", "seed"))
    if seeds.count() <= BROADCAST_ROWS:
        seeds = F.broadcast(seeds)
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    split = words(F.col("_text"))
    hits = stored(windows(texts.select("_id", split.alias("_words")), masks).join(seeds, "seed").select("_id", "item", (F.col("place") - F.col("item_place")).alias("shift")).distinct())
    hit_texts = texts.join(hits.select("_id"), "_id", "left_semi").select("_id", split.alias("_doc"))
    beside = hits.join(hit_texts, "_id").join(items.toDF("item", "_words"), "item")
    in_place = F.filter(F.sequence(F.lit(0), F.size("_words") - 1), lambda i: (i + F.col("shift") >= 0) & (
        F.get("_doc", i + F.col("shift")) == F.get("_words", i)))
    beside = beside.select("_id", "item", F.size("_words").alias("item_words"), in_place.alias("_places"))
    least = math.ceil(least_share * STRETCH_WORDS)
    is_stretch = F.when(F.size("_places") >= least, F.exists(
        F.sequence(F.lit(0), F.size("_places") - least),
        lambda i: F.get("_places", i + least - 1) - F.get("_places", i) < STRETCH_WORDS) & (F.col("item_words") >= STRETCH_WORDS))
    found = beside.select("_id", "item", "item_words", is_stretch.alias("_is_stretch"), F.explode("_places").alias("_word"))
    matched = found.groupBy("_id", "item").agg(
        F.first("item_words").alias("item_words"), F.count_distinct("_word").alias("matched_words"),
        F.coalesce(F.bool_or("_is_stretch"), F.lit(False)).alias("_has_stretch"))
    share = F.col("matched_words") / F.col("item_words")
    return matched.where((share >= least_share) | F.col("_has_stretch")).select(
        F.col("_id").alias(id_col), F.col("item").alias(item_col), "matched_words", "item_words", share.alias("share"))
