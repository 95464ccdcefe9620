"""Near-duplicate documents by bottom-k sketches of their word shingles.

One hash function orders all shingles. A document's sketch is its ``k`` smallest hash values.
Documents that share a retained value meet in that value's inverted list; a sketch of the union
of two documents estimates their similarity, and whole shingle sets confirm it.

Documents with equal sets are one class from the start. Lists of up to ``LIST_ROWS`` classes give all
their pairs. Longer lists come from passages that many documents share, and from large groups
of near copies. Two near copies share most of their sketch, so if their shared values all have
long lists, both documents consist of such values mostly, and they also meet in the lists of the
rarest of them. Only documents like that stay in long lists, and only under their rarest values.

A few pivots link most of a long list cheaply. Whatever isn't in the list's largest group by then is
compared with the whole list, in blocks that are spread over tasks, so no link between groups is
missed. Pairs inside one group need no comparison.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermend.execution import materialize as stored
from ordermend.llm.common import attach, id_and_text, text_slices, without_others
from ordermend.llm.words import hash_words, mixed
from ordermend.operators.components import connected_components

SKETCH_VALUES = 32
LIST_ROWS = 50

# Documents of a long list that all others in it are compared with, besides the central one.
PIVOTS = 2

# Documents on each side of a block of comparisons.
BLOCK_DOCS = 512

# Shingles that a block of comparisons looks at together, which bounds its memory.
BLOCK_SHINGLES = 4096

# Standard deviations that a sketch's estimate may stay below the wanted similarity.
MARGIN = 4.0


def shingle_sets(texts: list[str], width: int) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's ``width``-word shingles. Fewer words make one
    shingle; none make an empty set."""
    words = hash_words(texts)
    h, bounds = words.hashes, words.bounds
    joined = h.copy()
    for j in range(1, width):
        joined[:len(h) - j] = mixed(joined[:len(h) - j] + np.uint64(1)) + h[j:]
    joined = mixed(joined) >> np.uint64(1)
    out = []
    for start, end in zip(bounds, bounds[1:]):
        if end - start >= width:
            out.append(np.unique(joined[start:end - width + 1]))
            continue
        short = np.full(min(end - start, 1), end - start, np.uint64)
        for value in h[start:end]:
            short = mixed(short + np.uint64(1)) + value
        out.append(mixed(short) >> np.uint64(1))
    return out


def sketch(docs: DataFrame, id_col: str, text_col: str, width: int) -> DataFrame:
    """For every row ``_id``, ``n_shingles``, ``set_key`` (equal for equal sets) and ``sketch``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches, "_text"):
            sets = shingle_sets(texts, width)
            # Two independent sums over all values tell sets apart as a 128-bit hash would.
            keys = [np.array([len(s), s.sum(), mixed(s).sum()], np.uint64).tobytes() for s in sets]
            yield pa.RecordBatch.from_arrays([
                batch.column("_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(keys, pa.binary()),
                pa.array([s[:SKETCH_VALUES].view(np.int64) for s in sets], pa.list_(pa.int64()))],
                ["_id", "n_shingles", "set_key", "sketch"])

    rows = id_and_text(docs, id_col, text_col).toDF("_id", "_text")
    return rows.mapInArrow(run, T.StructType([
        rows.schema["_id"], T.StructField("n_shingles", T.LongType()), T.StructField("set_key", T.BinaryType()),
        T.StructField("sketch", T.ArrayType(T.LongType()))]))


def least_shared(values: Column, percent: int) -> Column:
    """How many of ``values`` union-sketch values two documents share at the least, almost surely,
    if ``percent`` of their union is common to both."""
    share = percent / 100
    return values * share - MARGIN * F.sqrt(values * (share * (1 - share)))


def list_pairs(postings: DataFrame) -> DataFrame:
    """All pairs ``a`` < ``b`` within each value's list, with both documents' facts."""
    left = postings.select("value", *[F.col(c).alias(f"{c}_a") for c in ("doc", "n", "common")])
    right = postings.select("value", *[F.col(c).alias(f"{c}_b") for c in ("doc", "n", "common")])
    return left.join(right, "value").where("doc_a < doc_b")


def candidate_pairs(classes: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """Pairs of classes ``a`` < ``b`` whose sketches may belong to similar sets, and the long lists
    (``value``, ``doc``) of which only pairs with pivots are among them."""
    postings = stored(classes.select(F.col("keep").alias("doc"), F.col("n_shingles").alias("n"), F.explode("sketch").alias("value")))
    lists = stored(postings.groupBy("value").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1"))
    total = postings.count()
    met = stored(attach(postings, lists, "value", "rows", total))
    # How many of a document's values are common, that is, have long lists.
    common = met.where(F.col("rows") > LIST_ROWS).groupBy("doc").agg(F.count(F.lit(1)).alias("common"))
    met = stored(met.join(common, "doc", "left").withColumn("common", F.coalesce("common", F.lit(0))))

    def similar_size(a: Column, b: Column) -> Column:
        return F.least(a, b) * 100 >= F.greatest(a, b) * percent

    def needed(a: Column, b: Column) -> Column:
        return least_shared(F.least(a, b, F.lit(SKETCH_VALUES)), percent)

    short = list_pairs(met.where(F.col("rows") <= LIST_ROWS)).where(similar_size(F.col("n_a"), F.col("n_b")))
    short = short.groupBy("doc_a", "doc_b").agg(
        F.count(F.lit(1)).alias("shared"), F.first("n_a").alias("n_a"), F.first("n_b").alias("n_b"),
        F.first(F.least("common_a", "common_b")).alias("common")
    ).where(F.col("shared") + F.col("common") >= needed(F.col("n_a"), F.col("n_b")))

    # Two similar documents share at least ``least`` values. If all of these have long lists, the rarest
    # one is not among the last ``least - 1`` of either document's common values.
    least = F.greatest(F.lit(1), F.ceil(least_shared(F.least(F.ceil(F.col("n") * percent / 100), F.lit(SKETCH_VALUES)), percent)))
    rarest = F.row_number().over(Window.partitionBy("doc").orderBy("rows", "value"))
    dense = stored(met.where(F.col("rows") > LIST_ROWS).withColumn("_rank", rarest).where(
        F.col("_rank") <= F.col("common") - least + 1).drop("rows", "_rank"))
    central = F.max_by("doc", F.struct("common", F.xxhash64("doc")))
    drawn = [F.min_by("doc", F.xxhash64("doc", "value", F.lit(i))) for i in range(PIVOTS)]
    lists = stored(dense.groupBy("value").agg(F.count(F.lit(1)).alias("rows"), F.array(central, *drawn).alias("pivots")))
    dense = stored(attach(dense, lists, "value", "rows", total))
    few = list_pairs(dense.where(F.col("rows") <= LIST_ROWS)).where(similar_size(F.col("n_a"), F.col("n_b")))
    many = dense.where(F.col("rows") > LIST_ROWS).select("doc", F.explode("pivots").alias("pivot")).where("doc <> pivot")
    pairs = (
        short.select("doc_a", "doc_b").union(few.select("doc_a", "doc_b"))
        .union(many.select(F.least("doc", "pivot"), F.greatest("doc", "pivot")))
        .toDF("a", "b").distinct())
    return pairs, dense.where(F.col("rows") > LIST_ROWS).select("value", "doc")


def estimated(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """The pairs whose union sketch allows the wanted similarity."""
    known = classes.select("keep", "sketch")
    both = pairs.join(known.toDF("a", "_sa"), "a").join(known.toDF("b", "_sb"), "b")
    union = F.slice(F.array_sort(F.array_union("_sa", "_sb")), 1, SKETCH_VALUES)
    shared = F.size(F.array_intersect(F.array_intersect(union, F.col("_sa")), F.col("_sb")))
    return both.where(shared >= least_shared(F.size(union), percent)).select("a", "b")


def confirmed(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs whose whole shingle sets are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, left in text_slices(batches, "_ta"):
            a, b = shingle_sets(left, width), shingle_sets(batch.column("_tb").to_pylist(), width)
            both = np.array([len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(a, b)])
            union = np.array([len(x) + len(y) for x, y in zip(a, b)]) - both
            yield batch.select(["a", "b"]).filter(pa.array(100 * both >= percent * union))

    both = pairs.join(texts.toDF("a", "_ta"), "a").join(texts.toDF("b", "_tb"), "b")
    return both.mapInArrow(run, both.select("a", "b").schema)


def texts_of(ids: DataFrame, texts: DataFrame) -> DataFrame:
    """One text for each ``_id`` of ``ids``. Most other texts stay where they lie."""
    ids = stored(ids.distinct())
    return stored(without_others(texts, ids, "_id").join(ids, "_id", "left_semi").dropDuplicates(["_id"]))


def similar(pairs: DataFrame, classes: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs that are similar enough, by their sketches first and then by their whole texts."""
    pairs = stored(estimated(pairs, classes, percent))
    needed = texts_of(pairs.select(F.col("a").alias("_id")).union(pairs.select("b")), texts)
    return stored(confirmed(pairs, needed, width, percent))


def shared_counts(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many values each set of ``left`` has in common with each set of ``right``."""
    values = np.intersect1d(np.concatenate(left), np.concatenate(right))
    out = np.zeros((len(left), len(right)))
    for start in range(0, len(values), BLOCK_SHINGLES):
        some, tables = values[start:start + BLOCK_SHINGLES], []
        for sets in (left, right):
            table = np.zeros((len(sets), len(some)), np.float32)
            for row, own in zip(table, sets):
                at = np.minimum(np.searchsorted(some, own), len(some) - 1)
                row[at[some[at] == own]] = 1
            tables.append(table)
        out += tables[0] @ tables[1].T
    return out


def joining_links(similar: np.ndarray, left: np.ndarray, right: np.ndarray) -> list[tuple[int, int]]:
    """Enough of the ``similar`` pairs (row, column) to join all groups that they link. ``left`` and
    ``right`` number the groups that rows and columns are in already."""
    left, right, links = left.copy(), right.copy(), []
    for row in np.flatnonzero(similar.any(1)):
        columns = np.flatnonzero(similar[row])
        groups, first = np.unique(right[columns], return_index=True)
        new = groups != left[row]
        if new.any():
            links += [(row, column) for column in columns[first[new]]]
            into = left[row]
            left[np.isin(left, groups)] = into
            right[np.isin(right, groups)] = into
    return links


def remaining_links(lists: DataFrame, links: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Links that join the groups which ``links`` leaves apart within the long ``lists``."""
    groups = connected_components(links)
    met = stored(lists.join(groups, F.col("doc") == F.col("node"), "left").select(
        "value", "doc", F.coalesce("component", "doc").alias("component")))
    sizes = met.groupBy("value", "component").agg(F.count(F.lit(1)).alias("_n"))
    sizes = stored(sizes.groupBy("value").agg(
        F.sum("_n").alias("rows"), F.max("_n").alias("_held"), F.max_by("component", F.struct("_n", "component")).alias("largest")
    ).where("_held < rows").select(
        "value", "rows", "largest", F.ceil((F.col("rows") - F.col("_held")) / BLOCK_DOCS).alias("_across"),
        F.ceil(F.col("rows") / BLOCK_DOCS).alias("_down")))
    met = stored(attach(met, sizes, "value", "rows", met.count()))

    def side(rows: DataFrame, is_left: bool) -> DataFrame:
        own, other = ("_across", "_down") if is_left else ("_down", "_across")
        block = F.pmod(F.xxhash64("doc"), F.col(own))
        both = rows.select("value", "doc", "component", block.alias("own"), F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias("other"))
        i, j = ("own", "other") if is_left else ("other", "own")
        return both.select("value", F.col(i).alias("i"), F.col(j).alias("j"), F.lit(is_left).alias("is_left"), F.col("doc").alias("_id"), "component")

    def run(block: pa.Table) -> pa.Table:
        is_left = block.column("is_left").to_numpy()
        at = np.flatnonzero(is_left), np.flatnonzero(~is_left)
        ids, found = block.column("_id").combine_chunks(), []
        if len(at[0]) and len(at[1]):
            sets = [s for _, some in text_slices(block.to_batches(), "_text") for s in shingle_sets(some, width)]
            left, right = ([sets[i] for i in rows] for rows in at)
            both = shared_counts(left, right)
            union = np.add.outer([len(s) for s in left], [len(s) for s in right]) - both
            numbers = block.column("component").combine_chunks().dictionary_encode().indices.to_numpy()
            found = joining_links(100 * both >= percent * union, numbers[at[0]], numbers[at[1]])
        return pa.table({name: ids.take(pa.array([at[k][pair[k]] for pair in found], pa.int64())) for k, name in enumerate("ab")})

    blocks = side(met.where("component <> largest"), True).union(side(met, False))
    blocks = blocks.join(texts_of(met.select(F.col("doc").alias("_id")), texts), "_id")
    found = blocks.groupBy("value", "i", "j").applyInArrow(run, links.select("a", "b").schema)
    return stored(found.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5,
                    percent: int = 80) -> DataFrame:
    """Group documents that share at least ``percent`` of all ``width``-word shingles they have.

    Returns the id, ``n_shingles`` (distinct shingles), ``component_id`` (the smallest id that
    links lead to, the document's own included) and ``kept``, true for one document of each
    group. Words are lower-cased in A-Z and split at white space. NULL and empty texts, and
    texts of only white space, have no shingles and stay alone. Rows repeated under one id
    share one group. An empty table gives no rows; other columns are ignored.
    """
    rows = stored(sketch(docs, id_col, text_col, width))
    filled = rows.where("n_shingles > 0 AND _id IS NOT NULL")
    classes = stored(filled.groupBy("set_key").agg(
        F.min("_id").alias("keep"), F.count(F.lit(1)).alias("rows"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch")))
    texts = id_and_text(docs, id_col, text_col).toDF("_id", "_text")
    pairs, lists = candidate_pairs(classes, percent)
    links = similar(pairs, classes, texts, width, percent)
    lists = stored(lists)
    if not lists.isEmpty():
        links = links.union(remaining_links(lists, links, texts, width, percent)).distinct()
    groups = connected_components(links)
    classes = stored(classes.join(groups, F.col("keep") == F.col("node"), "left").select(
        "set_key", "rows", F.coalesce("component", "keep").alias("component_id")))
    grouped = attach(filled.drop("sketch"), classes, "set_key", "rows", rows.count())
    alone = rows.where("n_shingles = 0 OR _id IS NULL").withColumn("component_id", F.col("_id"))
    return grouped.select("_id", "n_shingles", "component_id").union(alone.select("_id", "n_shingles", "component_id")).select(
        F.col("_id").alias(id_col), "n_shingles", "component_id", F.col("_id").eqNullSafe(F.col("component_id")).alias("kept"))
