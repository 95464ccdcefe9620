"""A trie of conversation prefixes, to store or compute shared beginnings only once.

Every prefix gets a digest. A count-min sketch of all digests, which never counts too low, tells
which prefixes surely belong to a single conversation. As soon as one does, so do all longer ones,
and these tails of the trie are written down where their rows lie. Only prefixes that several
conversations may share are shuffled and grouped exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermend.execution import materialize as stored
from ordermend.llm.common import attach
from ordermend.llm.turns import BLOCK_TURNS, digests_in_order, place_turns, running
from ordermend.llm.words import mixed

SKETCH_SEEDS = (0x243F6A8885A308D3, 0x13198A2E03707344)
# Counters of each row of the sketch. More prefixes than a quarter of them make more prefixes look
# shared, which costs shuffling but changes no result.
MAX_COUNTERS = 1 << 26
SKETCH_BLOCK = 1 << 16


@dataclass(frozen=True)
class Trie:
    """``nodes``: one row per distinct prefix, named by its smallest conversation and its depth.
    ``shared_ends``: the conversations that end on a node which other conversations may share,
    with that node's ``owner`` and ``depth``."""

    nodes: DataFrame
    shared_ends: DataFrame


def sketch_places(digests: np.ndarray, counters: int) -> np.ndarray:
    """Where each digest is counted: one row of places per sketch row."""
    return np.stack([(mixed(digests ^ np.uint64(seed)) & np.uint64(counters - 1)).astype(np.int64) for seed in SKETCH_SEEDS])


def counted_twice(prefixes: DataFrame, digest: str, counters: int) -> np.ndarray:
    """The count-min sketch of a column of 64-bit digests, as far as it is needed: a bit for each
    counter that stands above one. Counters stop at two, and tasks merge them before the driver
    gets the bits, whose number is fixed by ``counters``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(SKETCH_SEEDS), counters), np.uint8)
        for batch in batches:
            for row, places in zip(counts, sketch_places(batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64), counters)):
                at, n = np.unique(places, return_counts=True)
                row[at] = np.minimum(2, row[at] + np.minimum(2, n))
        for block, part in enumerate(counts.reshape(-1, min(counters, SKETCH_BLOCK))):
            if part.any():
                yield pa.RecordBatch.from_pydict({"block": pa.array([block], pa.int32()), "counts": [part.tobytes()]})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, part in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                counts = np.frombuffer(part, np.uint8)
                merged[block] = np.minimum(2, merged[block] + counts) if block in merged else counts
        for block, counts in merged.items():
            yield pa.RecordBatch.from_pydict({"block": pa.array([block], pa.int32()), "counts": [np.packbits(counts == 2).tobytes()]})

    schema = "block int, counts binary"
    bits = np.zeros((len(SKETCH_SEEDS) * counters // min(counters, SKETCH_BLOCK), min(counters, SKETCH_BLOCK) // 8), np.uint8)
    for block, part in prefixes.select(digest).mapInArrow(count, schema).repartition("block").mapInArrow(merge, schema).toLocalIterator():
        bits[block] = np.frombuffer(part, np.uint8)
    return bits.reshape(len(SKETCH_SEEDS), -1)


def mark_shared(prefixes: DataFrame, counters: int | None = None) -> DataFrame:
    """Add ``shared`` and ``up_shared``: whether the prefix, and the one before it, may belong to
    several conversations. False is certain."""
    counters = counters or min(MAX_COUNTERS, max(1 << 10, 1 << (4 * prefixes.count()).bit_length()))
    sketch = prefixes.sparkSession.sparkContext.broadcast(counted_twice(prefixes, "node.a", counters))

    @F.arrow_udf("boolean")
    def maybe_shared(digests: pa.Array) -> pa.Array:
        places = sketch_places(digests.to_numpy(zero_copy_only=False).view(np.uint64), counters)
        return pa.array(np.logical_and.reduce([row[at >> 3] >> (7 - (at & 7)) & 1 for row, at in zip(sketch.value, places)]).astype(bool))

    return prefixes.withColumns({"shared": maybe_shared("node.a"), "up_shared": (F.col("depth") == 1) | maybe_shared("up.a")})


def hash_prefixes(turns: DataFrame, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """One row for each conversation and number of first turns (``depth``).

    ``node`` and ``up`` are 128-bit digests of the prefix and of the one before it: the exclusive
    or of random-looking numbers drawn from each turn and its place, so that parts of a long
    conversation can be combined. ``before`` and ``chars`` count the code points up to this turn
    and with it.
    """
    # Stored without texts: from here on only digests move.
    placed = stored(place_turns(turns, block_turns).select(
        "conv_id", F.col("place").alias("depth"), F.xxhash64("place", "role", "text").alias("_a"),
        F.xxhash64("text", F.length("role"), "role", "place").alias("_b"), F.length("text").cast("bigint").alias("_length"),
        F.expr(f"(place - 1) div {block_turns}").alias("_block")))
    summed = running(placed, "_block", [F.col("depth")], {
        "a": ("bit_xor", F.col("_a")), "b": ("bit_xor", F.col("_b")), "chars": ("sum", F.col("_length"))})
    return summed.select(
        "conv_id", "depth", F.struct("a", "b").alias("node"),
        F.struct(F.col("a").bitwiseXOR(F.col("_a")).alias("a"), F.col("b").bitwiseXOR(F.col("_b")).alias("b")).alias("up"),
        (F.col("chars") - F.col("_length")).alias("before"), "chars", "last")


def build_trie(turns: DataFrame, conversations: DataFrame | None = None, block_turns: int = BLOCK_TURNS,
               counters: int | None = None) -> Trie:
    """The trie of all conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Conversations start alike where their first turns have the same roles and texts; see
    ``place_turns`` for the order and for NULLs. ``conversations`` may list more ``conv_id``, of
    conversations without turns, which belong to the root alone. Nodes have ``conv_id`` (the
    smallest one with this prefix), ``depth``, ``parent_conv_id`` (NULL for the root), ``n_convs``,
    ``n_children``, ``n_leaves`` (of its subtree) and ``saved_tokens``: over the subtree, the code
    points of each node's last text times the conversations that need not store it again.
    Repeated turn rows are turns of their own; without any conversation there is no node.
    """
    marked = stored(mark_shared(stored(hash_prefixes(turns, block_turns)), counters))
    root = F.struct(F.lit(0).cast("bigint").alias("a"), F.lit(0).cast("bigint").alias("b"))
    starts = marked.where("depth = 1").select("conv_id", F.lit(False).alias("last"))
    if conversations is not None:
        ids = conversations.where("conv_id IS NOT NULL").select("conv_id").distinct()
        starts = starts.unionByName(ids.join(starts, "conv_id", "left_anti").withColumn("last", F.lit(True)))
    zero = F.lit(0).cast("bigint")
    shared = stored(marked.where("shared").drop("shared").unionByName(starts.select(
        "conv_id", zero.alias("depth"), root.alias("node"), F.lit(None).cast(marked.schema["up"].dataType).alias("up"),
        zero.alias("before"), zero.alias("chars"), "last", F.lit(False).alias("up_shared"))))
    alone = marked.where("NOT shared")
    fork_tails = alone.where("up_shared")  # the first node of each tail, which hangs on a shared one

    groups = stored(shared.groupBy("node", "depth").agg(
        F.min(F.struct("conv_id", "before")).alias("_first"), F.count("*").alias("n_convs"), F.first("up").alias("up"),
        F.first("up_shared").alias("up_shared"), F.count_if("last").alias("_ended")
    ).select("node", "depth", "_first.*", "n_convs", "up", "up_shared", (F.col("_ended") == F.col("n_convs")).alias("childless")))

    # The smallest conversation of a node owns it, and with it all further nodes on its own way. What
    # a conversation adds to the savings of a node are its texts from there up to the first it owns.
    owned = groups.select("conv_id", "depth", "before", "childless").unionByName(
        fork_tails.select("conv_id", "depth", "before", F.lit(True).alias("childless"))).unionByName(
        shared.where("last").select("conv_id", (F.col("depth") + 1).alias("depth"), F.col("chars").alias("before"), F.lit(False).alias("childless")))
    owners = owned.groupBy("conv_id").agg(F.min(F.struct("depth", "before"))["before"].alias("_until"), F.max("childless").cast("int").alias("_leaf"))
    sums = shared.join(owners, "conv_id").groupBy("node").agg(
        F.sum("_leaf").alias("n_leaves"), F.sum(F.greatest(zero, F.col("_until") - F.col("before"))).alias("saved_tokens"))
    children = groups.select("up").unionByName(fork_tails.select("up")).groupBy("up").agg(F.count("*").alias("n_children"))

    exact = groups.join(sums, "node").join(children.withColumnRenamed("up", "node"), "node", "left").select(
        "conv_id", "depth", "up", "up_shared", "n_convs", F.coalesce("n_children", zero).alias("n_children"), "n_leaves", "saved_tokens")
    tails = alone.select("conv_id", "depth", "up", "up_shared", F.lit(1).cast("bigint").alias("n_convs"), (~F.col("last")).cast("bigint").alias("n_children"),
                         F.lit(1).cast("bigint").alias("n_leaves"), zero.alias("saved_tokens"))
    own_parent = F.when(F.col("depth") > 0, F.col("conv_id"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    hanging = stored(exact.where("up_shared").unionByName(tails.where("up_shared")))
    parents = groups.select(F.col("node").alias("up"), F.col("conv_id").alias("parent_conv_id"), F.col("n_convs").alias("_size"))
    nodes = attach(hanging, parents, "up", "_size", shared.count()).select(columns).unionByName(
        exact.unionByName(tails).where("NOT up_shared").withColumn("parent_conv_id", own_parent).select(columns))
    names = groups.select("node", F.col("conv_id").alias("owner"), F.col("n_convs").alias("_size"))
    return Trie(nodes, attach(stored(shared.where("last").select("conv_id", "node", "depth")), names, "node", "_size", shared.count()).select("conv_id", "owner", "depth"))


def describe_trie(trie: Trie) -> DataFrame:
    """The nodes with ``ends_sha256``: a digest of the ids, in ascending order and joined by commas,
    of the conversations that end there. Ids must be whole numbers."""
    # Neighbouring ids are joined first, so that fewer rows meet in the task of a hot node.
    pieces = trie.shared_ends.groupBy(F.struct(F.col("owner").alias("conv_id"), "depth").alias("at"), F.expr(f"conv_id div {BLOCK_TURNS}").alias("piece")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))
    ends = digests_in_order(pieces, "at", "piece", "ids", ",").select("at.*", "sha256")
    alone = F.when((F.col("n_convs") == 1) & (F.col("n_children") == 0), F.col("conv_id").cast("string")).otherwise("")
    return trie.nodes.join(ends, ["conv_id", "depth"], "left").select(
        *trie.nodes.columns, F.coalesce("sha256", F.sha2(alone.cast("binary"), 256)).alias("ends_sha256"))
