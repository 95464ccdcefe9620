"""Scoring texts with a byte-level context tree and, beside it, a word-frequency baseline.

Context-tree weighting predicts each byte as eight binary decisions. Every decision has a tree
of contexts, the bytes before it, and each node of the tree estimates the next bit from its
own counts after Krichevsky and Trofimov. A node's block probability is the even mix of its
own estimate and the product of its children's, which weights all depths at once.

Every context of the corpus is a node, so the tree grows with the corpus and stays a partitioned
table: one task weighs all contexts that end in the same ``TOP + 1`` bytes, and only the few
shorter ones meet on the driver. The result is one log probability for each byte sequence of
``DEPTH + 1`` bytes that occurs. Tasks that score texts receive those of the frequent sequences,
a bounded number; the rest meet the documents in a join, as rare words do.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermend.execution import materialize as stored
from ordermend.llm.common import LOWER_ASCII, text_slices
from ordermend.llm.words import hash_words

# Bytes before a byte that help to predict it, and the longest contexts that the driver weighs: 2**16 at most.
DEPTH = 5
TOP = 2

# Words and byte sequences with at least this share of all occurrences are sent to every task:
# 2**21 of each at most.
FREQUENT_SHARE = 1 / (1 << 21)

# The token that ends every text. No word has this hash in practice.
END = 0

# Values whose estimates are computed together, which bounds the room for intermediate ones.
BLOCK = 1 << 16

# A task adds its counts up until it holds this many, then hands them on.
HELD_COUNTS = 2_000_000

# Byte sequences that a task weighs together, cut where a new subtree begins.
TREE_ROWS = 1 << 19


def byte_sequences(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """A code for each byte of the lower-cased texts and for the zero byte that ends each, and where
    each text's codes begin. The low 8 bits hold the byte, those above the ``DEPTH`` bytes before it,
    nearest highest, so that contexts with the same ending are neighbours when sorted."""
    parts = [t.encode("utf-8", "surrogatepass").translate(LOWER_ASCII) for t in texts]
    gap = bytes(DEPTH)
    data = np.frombuffer(gap + gap.join(parts) + gap, np.uint8)
    lengths = np.array([len(p) for p in parts])
    bounds = np.concatenate([[0], np.cumsum(lengths + 1)])
    # Texts lie DEPTH bytes apart, of which one is predicted.
    at = np.arange(bounds[-1]) + np.repeat(DEPTH + np.arange(len(parts)) * (DEPTH - 1), lengths + 1)
    wide = data.astype(np.int64)
    codes = wide[at]
    for back in range(1, DEPTH + 1):
        codes |= wide[at - back] << 8 * (DEPTH + 1 - back)
    return codes, bounds


def summed(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys, sorted, with their counts added up."""
    if counts is None:
        return np.unique(keys, return_counts=True)
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, int)
    return keys[first], np.add.reduceat(counts, first) if len(keys) else counts


def count_corpus(texts: DataFrame) -> DataFrame:
    """Count word hashes (``is_word``) and byte sequences over all rows of ``_text``: ``n`` where
    ``_learns`` holds, ``n_all`` everywhere. Words are counted only where it holds."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[bool, bool], list] = {}

        def totals(kind: tuple[bool, bool]) -> pa.RecordBatch:
            keys, counts = summed(*map(np.concatenate, zip(*held[kind])))
            held[kind] = [(keys, counts)]
            return pa.RecordBatch.from_arrays([
                *(pa.array(np.full(len(keys), flag)) for flag in kind), pa.array(keys), pa.array(counts.astype(np.int64))], ["is_word", "learned", "key", "n"])

        for batch, some in text_slices(batches, "_text"):
            learns = batch.column("_learns").to_pylist()
            learned, others = ([t for t, yes in zip(some, learns) if yes == side] for side in (True, False))
            found = {}
            if learned:
                found[True, True] = np.concatenate([hash_words(learned).hashes.view(np.int64), np.full(len(learned), END)])
                found[False, True] = byte_sequences(learned)[0]
            if others:
                found[False, False] = byte_sequences(others)[0]
            for kind, keys in found.items():
                held.setdefault(kind, []).append(summed(keys))
                if sum(len(k) for k, _ in held[kind]) > HELD_COUNTS:
                    counted = totals(kind)
                    if counted.num_rows > HELD_COUNTS // 2:
                        held[kind] = []
                        yield counted
        for kind in held:
            if held[kind]:
                yield totals(kind)

    counts = texts.select("_text", "_learns").mapInArrow(run, "is_word boolean, learned boolean, key bigint, n bigint")
    return counts.groupBy("is_word", "key").agg(F.sum(F.when(F.col("learned"), F.col("n")).otherwise(0)).alias("n"), F.sum("n").alias("n_all"))


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series, after raising small arguments by eight."""
    lift = np.zeros_like(x)
    small = x < 8
    low = x[small]
    lift[small] = np.log(low * (low + 1) * (low + 2) * (low + 3)) + np.log((low + 4) * (low + 5) * (low + 6) * (low + 7))
    y = np.where(small, x + 8, x)
    return (y - 0.5) * np.log(y) - y + 0.5 * math.log(2 * math.pi) + 1 / (12 * y) - 1 / (360 * y ** 3) - lift


def block_log(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that the Krichevsky-Trofimov estimator gives to all bits of a node."""
    out = np.empty(len(zeros))
    for i in range(0, len(out), BLOCK):
        z, o = zeros[i:i + BLOCK], ones[i:i + BLOCK]
        out[i:i + BLOCK] = log_gamma(z + 0.5) + log_gamma(o + 0.5) - log_gamma(z + o + 1) - math.log(math.pi)
    return out


@dataclass(frozen=True)
class Nodes:
    """Contexts of one depth at one of the eight decisions. ``ids`` hold the context and, in the low
    bits, the part of the byte that is decided already. ``split`` is the log probability that the
    longer contexts give to all bits; the longest contexts have none."""

    ids: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    split: np.ndarray | None


@dataclass(frozen=True)
class Mix:
    """What a node's ancestors and itself say of the next bit: the probability of a one so far, the
    weight left to longer contexts, and the estimate of the longest context that knows the decision."""

    one: np.ndarray
    left: np.ndarray
    last: np.ndarray

    def take(self, at: np.ndarray) -> Mix:
        return Mix(self.one[at], self.left[at], self.last[at])


def climb(nodes: Nodes, decided: int, depths: int) -> tuple[Nodes, Callable[[Mix], Mix]]:
    """Weigh ``depths`` depths of contexts from the longest up. Returns the nodes above them, and a
    function that leads the mix of those nodes back down to ``nodes``."""
    steps = []
    for _ in range(depths):
        own = block_log(nodes.zeros, nodes.ones)
        if nodes.split is None:
            whole, stop = own, np.ones(len(own))
        else:
            whole = np.logaddexp(own, nodes.split) - math.log(2)
            stop = 1 / (1 + np.exp(np.clip(nodes.split - own, -500, 500)))
        total = nodes.zeros + nodes.ones
        above, at = np.unique((nodes.ids >> (decided + 8) << decided) | (nodes.ids & ((1 << decided) - 1)), return_inverse=True)
        steps.append((at, total > 0, (nodes.ones + 0.5) / (total + 1), stop))
        nodes = Nodes(above, *(np.bincount(at, x, len(above)) for x in (nodes.zeros, nodes.ones, whole)))

    def descend(mix: Mix) -> Mix:
        for at, seen, estimate, stop in reversed(steps):
            mix = mix.take(at)
            # A decision that a context has never met is left to the shorter contexts.
            share = np.where(seen, stop, 0)
            mix = Mix(mix.one + mix.left * share * estimate, mix.left * (1 - share), np.where(seen, estimate, mix.last))
        return mix

    return nodes, descend


def decisions(keys: np.ndarray, n: np.ndarray, decided: int) -> tuple[Nodes, np.ndarray, np.ndarray]:
    """The longest contexts of sorted byte sequences at one decision, each sequence's place among
    them, and its bit."""
    ids = keys >> (8 - decided)
    new = np.concatenate([[True], ids[1:] != ids[:-1]])
    first = np.flatnonzero(new)
    bit = (keys >> (7 - decided)) & 1
    ones = np.add.reduceat(n * bit, first).astype(float)
    return Nodes(ids[first], np.add.reduceat(n, first) - ones, ones, None), np.cumsum(new) - 1, bit


def by_subtree(sequences: DataFrame, weigh: Callable[[np.ndarray, np.ndarray], pa.RecordBatch], schema: str) -> DataFrame:
    """Call ``weigh`` with sorted sequences and their counts, those of one subtree always together.
    A subtree holds the contexts that end in the same ``TOP + 1`` bytes."""
    below = 8 * (DEPTH - TOP)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append([batch.column(c).to_numpy() for c in ("key", "n")])
            size += batch.num_rows
            if size >= TREE_ROWS:
                keys, n = map(np.concatenate, zip(*held))
                cut = np.searchsorted(keys, keys[-1] >> below << below)
                if cut:
                    yield weigh(keys[:cut], n[:cut])
                held, size = [[keys[cut:], n[cut:]]], len(keys) - cut
        if size:
            yield weigh(*map(np.concatenate, zip(*held)))

    rows = sequences.select("key", "n").repartition(F.shiftright("key", below)).sortWithinPartitions("key")
    return rows.mapInArrow(run, schema)


def sequence_probabilities(sequences: DataFrame) -> DataFrame:
    """``value``, the log10 probability of the last byte after the others, for every ``key`` of a
    stored table, learned from the counts ``n``. Sequences never met in training have ``n`` = 0."""

    def upwards(keys: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        tops = [climb(decisions(keys, n, d)[0], d, DEPTH - TOP)[0] for d in range(8)]
        return pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(8), [len(t.ids) for t in tops])),
             *(pa.array(np.concatenate([getattr(t, c) for t in tops])) for c in ("ids", "zeros", "ones", "split"))],
            ["decided", "id", "zeros", "ones", "split"])

    tops = by_subtree(sequences, upwards, "decided bigint, id bigint, zeros double, ones double, split double").groupBy(
        "decided", "id").agg(*(F.sum(c).alias(c) for c in ("zeros", "ones", "split"))).orderBy("decided", "id").toArrow()
    decided, *columns = (tops[c].to_numpy() for c in ("decided", "id", "zeros", "ones", "split"))
    mixes = []
    for d in range(8):
        nodes = Nodes(*(c[decided == d] for c in columns))
        roots, descend = climb(nodes, d, TOP + 1)
        size = len(roots.ids)
        mixes.append((nodes.ids, descend(Mix(np.zeros(size), np.ones(size), np.full(size, 0.5)))))
    shared = sequences.sparkSession.sparkContext.broadcast(mixes)

    def downwards(keys: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        logs = np.zeros(len(keys))
        for d, (ids, mix) in enumerate(shared.value):
            nodes, at, bit = decisions(keys, n, d)
            above, descend = climb(nodes, d, DEPTH - TOP)
            mixed = descend(mix.take(np.searchsorted(ids, above.ids)))
            one = np.clip(mixed.one + mixed.left * mixed.last, 1e-12, 1 - 1e-12)[at]
            logs += np.log10(np.where(bit == 1, one, 1 - one))
        return pa.RecordBatch.from_arrays([pa.array(keys), pa.array(logs)], ["key", "value"])

    return by_subtree(sequences, downwards, "key bigint, value double")


@dataclass(frozen=True)
class Values:
    """The values of frequent keys, which are sorted."""

    keys: np.ndarray
    values: np.ndarray

    @classmethod
    def collect(cls, rows: DataFrame) -> Values:
        table = rows.select("key", "value").toArrow()
        keys, values = table["key"].to_numpy(), table["value"].to_numpy()
        order = np.argsort(keys)
        return cls(keys[order], values[order])

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether each key is among them, and its value, else 0."""
        if not len(self.keys):
            return np.zeros(len(keys), bool), np.zeros(len(keys))
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        found = self.keys[at] == keys
        return found, np.where(found, self.values[at], 0)


def score_texts(docs: DataFrame, learns: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every whole text with models learned from the rows where ``learns`` holds.

    Returns the id, ``n_tokens`` (words and one end), ``n_known`` (tokens met in training),
    ``train_tokens``, ``base_score`` (log10 probability by smoothed word frequencies) and
    ``score`` (log10 probability by the context tree). NULL texts count as empty, which have one
    token. Repeated rows score alike. If nothing is there to learn from, every byte is equally
    likely and no token is known. An empty table gives no rows; other columns are ignored.
    """
    context = docs.sparkSession.sparkContext
    rows = docs.select(F.col(id_col).alias("_id"), F.coalesce(F.col(text_col), F.lit("")).alias("_text"), F.coalesce(learns, F.lit(False)).alias("_learns"))
    counts = stored(count_corpus(rows))
    words, sequences = counts.where("is_word"), counts.where("not is_word")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    n_bytes = sequences.agg(F.coalesce(F.sum("n_all"), F.lit(0))).first()[0]
    values = stored(sequence_probabilities(sequences).join(sequences.select("key", "n_all"), "key").select(
        F.lit(False).alias("is_word"), "key", "value", (F.col("n_all") >= n_bytes * FREQUENT_SHARE).alias("frequent")).unionByName(
        words.select("is_word", "key", F.log10(F.col("n") + 0.1).alias("value"), (F.col("n") >= total * FREQUENT_SHARE).alias("frequent"))))
    shared = context.broadcast([Values.collect(values.where(F.col("frequent") & (F.col("is_word") == kind))) for kind in (True, False)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent_words, frequent_sequences = shared.value
        for batch, some in text_slices(batches, "_text"):
            hashed, out = hash_words(some), []
            codes, bounds = byte_sequences(some)
            distinct_codes, at = np.unique(codes, return_inverse=True)
            found, logs = (x[at] for x in frequent_sequences.find(distinct_codes))
            scores = np.add.reduceat(logs, bounds[:-1])
            for i, score in enumerate(scores):
                tokens, n = np.unique(np.append(hashed.hashes[hashed.bounds[i]:hashed.bounds[i + 1]].view(np.int64), END), return_counts=True)
                known, token_logs = frequent_words.find(tokens)
                part = slice(bounds[i], bounds[i + 1])
                rare, rare_n = np.unique(codes[part][~found[part]], return_counts=True)
                out.append((n.sum(), n[known].sum(), n @ token_logs, score, np.repeat([True, False], [(~known).sum(), len(rare)]),
                            np.concatenate([tokens[~known], rare]), np.concatenate([n[~known], rare_n])))
            yield pa.RecordBatch.from_arrays([batch.column("_id"), *(pa.array(c, f.type) for c, f in zip(zip(*out), scored_types))], ["_id", *scored_types.names])

    scored_types = pa.schema({"n_tokens": pa.int64(), "known": pa.int64(), "logs": pa.float64(), "score": pa.float64(),
                              "is_word": pa.list_(pa.bool_()), "key": pa.list_(pa.int64()), "n": pa.list_(pa.int64())})
    scored = stored(rows.select("_id", "_text").mapInArrow(run, T.StructType([rows.schema["_id"], *T._parse_datatype_string(
        "n_tokens bigint, known bigint, logs double, score double, is_word array<boolean>, key array<bigint>, n array<bigint>").fields])).withColumn(
        "_row", F.monotonically_increasing_id()))
    rare = scored.select("_row", F.inline(F.arrays_zip("is_word", "key", "n"))).join(values.where("not frequent"), ["is_word", "key"])
    of_words = F.when(F.col("is_word"), F.col("n")).otherwise(0)
    sums = rare.groupBy("_row").agg(
        F.sum(of_words).alias("rare_known"), F.sum(of_words * F.col("value")).alias("rare_logs"),
        F.sum((F.col("n") - of_words) * F.col("value")).alias("rare_score"))
    scored = scored.drop("is_word", "key", "n").join(sums, "_row", "left").na.fill(0, ["rare_known", "rare_logs", "rare_score"])
    n_known = F.col("known") + F.col("rare_known")
    unknown = (F.col("n_tokens") - n_known) * F.lit(math.log10(0.1))
    return scored.select(
        F.col("_id").alias(id_col), "n_tokens", n_known.alias("n_known"), F.lit(total).cast("bigint").alias("train_tokens"),
        (F.col("logs") + F.col("rare_logs") + unknown - F.col("n_tokens") * math.log10(total + 0.1 * (distinct + 1))).alias("base_score"),
        (F.col("score") + F.col("rare_score")).alias("score"))
