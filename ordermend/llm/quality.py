"""Document quality by the votes of similar labelled documents.

Texts become counts of hashed letter-shape trigrams and byte pairs, with the
share of repeated words beside them. A truncated singular value
decomposition of labelled examples gives a small latent space. Every document is projected
into it, its cosine with each labelled vector is computed exactly, block by block, and the
nearest ones vote with their similarity as weight.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermend.llm.common import id_and_text, text_slices

SHAPE_BITS = 12
PAIR_BITS = 12
FEATURES = (1 << SHAPE_BITS) + (1 << PAIR_BITS) + 1
BLOCK_DOCS = 256


def shape_table() -> np.ndarray:
    """Map each byte to its shape: letters to one of two cases, digits to one, the rest kept."""
    table = np.arange(256, dtype=np.uint32)
    table[ord("a"):ord("z") + 1] = 1
    table[128:] = 1
    table[ord("A"):ord("Z") + 1] = 2
    table[ord("0"):ord("9") + 1] = 3
    return table


SHAPES = shape_table()


def features(texts: list[str]) -> np.ndarray:
    """One row of feature values per text: damped counts, scaled to unit length for the shapes and
    for the pairs, and last the share of words that repeat the word before them."""
    out = np.zeros((len(texts), FEATURES), np.float32)
    half = 1 << SHAPE_BITS
    for row, text in zip(out, texts):
        data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
        if len(data) < 3:
            continue
        s = SHAPES[data]
        shapes = ((s[:-2] * 0x9E3779B1 ^ s[1:-1] * 0x85EBCA77 ^ s[2:] * 0xC2B2AE3D) * np.uint32(0x27D4EB2F)) >> np.uint32(32 - SHAPE_BITS)
        b = data.astype(np.uint32)
        pairs = ((b[:-1] << np.uint32(8) | b[1:]) * np.uint32(0x9E3779B1)) >> np.uint32(32 - PAIR_BITS)
        words = text.split()
        row[-1] = sum(map(eq, words, words[1:])) / len(words) if words else 0
        for part, codes, size in ((row[:half], shapes, half), (row[half:-1], pairs, FEATURES - half - 1)):
            counts = np.sqrt(np.bincount(codes, minlength=size))
            part[:] = counts / np.sqrt(len(codes))
    return out


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def leading_directions(centred: np.ndarray, dimensions: int, spare: int = 32, rounds: int = 10) -> np.ndarray:
    """The strongest right singular vectors of ``centred``, as columns, by subspace iteration. Beside
    the input it only needs room for ``dimensions + spare`` vectors."""
    columns = min(dimensions + spare, *centred.shape)
    basis = np.random.default_rng(0).standard_normal((centred.shape[1], columns), np.float32)
    for _ in range(rounds):
        basis = np.linalg.qr(centred.T @ (centred @ basis))[0]
    _, strength, turn = np.linalg.svd(centred @ basis, full_matrices=False)
    strong = np.flatnonzero(strength > 1e-3 * max(strength[0], 1e-6))[:dimensions]
    return basis @ turn[strong].T


@dataclass(frozen=True)
class NeighbourModel:
    """Latent vectors of labelled documents; its size is set by the sample and the dimensions."""

    centre: np.ndarray
    projection: np.ndarray  # features x dimensions
    vectors: np.ndarray  # labelled documents x dimensions, unit length
    labels: np.ndarray
    neighbours: int
    sharpness: float

    def project(self, values: np.ndarray) -> np.ndarray:
        return unit(values @ self.projection - self.centre @ self.projection)

    def score(self, texts: list[str]) -> np.ndarray:
        """The share of label 1 among the weighted votes, for each text."""
        out = []
        for i in range(0, len(texts), BLOCK_DOCS):
            cosines = self.project(features(texts[i:i + BLOCK_DOCS])) @ self.vectors.T
            near = np.argpartition(-cosines, self.neighbours - 1, axis=1)[:, :self.neighbours]
            weights = np.exp(self.sharpness * (np.take_along_axis(cosines, near, 1) - 1)).astype(np.float64)
            out.append((weights * self.labels[near]).sum(1) / weights.sum(1))
        return np.concatenate(out) if out else np.zeros(0)


def fit(texts: list[str], labels: list[int], dimensions: int = 64, neighbours: int = 15,
        sharpness: float = 8.0) -> NeighbourModel:
    values = features(texts)
    centre = values.mean(0)
    values -= centre
    projection = leading_directions(values, dimensions)
    return NeighbourModel(centre, projection, unit(values @ projection), np.asarray(labels, np.float64), min(neighbours, len(texts)), sharpness)


def labelled_sample(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str,
                    sample_rows: int, sample_chars: int) -> tuple[list[str], list[int]]:
    """Up to ``sample_rows`` labelled texts, half of each label where there are enough, picked by
    a hash of the id. Longer texts than ``sample_chars`` aren't picked, which bounds the sample.
    Texts are read only once the ids are known."""
    short = docs.where(F.coalesce(F.length(text_col), F.lit(0)) <= sample_chars).select(id_col)
    marked = short.join(labels.where(F.col(label_col).isin(0, 1)).select(id_col, F.col(label_col).alias("_label")), id_col)
    picked = [r for v in (0, 1) for r in marked.where(F.col("_label") == v).orderBy(F.xxhash64(id_col), id_col).limit(sample_rows // 2).collect()]
    if not picked:
        return [], []
    chosen = docs.sparkSession.createDataFrame([(*r, i) for i, r in enumerate(picked)], T.StructType([*marked.schema.fields, T.StructField("_at", T.LongType())]))
    rows = {r["_at"]: r for r in id_and_text(docs, id_col, text_col).where(F.length(text_col) <= sample_chars).join(F.broadcast(chosen), id_col).collect()}
    return [rows[i][text_col] for i in sorted(rows)], [rows[i]["_label"] for i in sorted(rows)]


def quality_score(labelled: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality", sample_rows: int = 3000, sample_chars: int = 20_000) -> Callable[[Column], Column]:
    """Learn from at most ``sample_rows`` rows of ``labelled`` that have a label 0 or 1 in ``labels``,
    half of each label. Returns a function of a text column: its score, from 0 to 1 and higher for
    likelier good texts. Whole texts are scored; NULL counts as empty. Without any label all
    scores are 0.5. Of equally near labelled texts any may vote."""
    texts, marks = labelled_sample(labelled, labels, id_col, text_col, label_col, sample_rows, sample_chars)
    # Rare labels are half of the sample; weighting votes by the labels' real shares would
    # only move the threshold.
    model = labelled.sparkSession.sparkContext.broadcast(fit(texts, marks) if texts else None)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts], ["_text"])
        return pa.array(np.concatenate([np.zeros(0), *[
            model.value.score(some) if model.value else np.full(len(some), 0.5) for _, some in text_slices([batch], "_text")]]), pa.float64())

    return score


def score_quality(docs: DataFrame, labelled: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                  text_col: str = "text", **settings) -> DataFrame:
    """The id and ``score`` of every row of ``docs``; see ``quality_score``. Repeated rows score alike; an
    empty table gives no rows."""
    score = quality_score(labelled, labels, id_col, text_col, **settings)
    return docs.select(id_col, score(F.col(text_col)).alias("score"))
