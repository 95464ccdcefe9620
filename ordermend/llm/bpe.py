"""Byte-pair encoding of whole texts with a published vocabulary, and decoding.

A word's bytes form a doubly linked list of symbols. A priority queue holds the mergeable
neighbours by merge rank; entries whose symbols have changed since are skipped when they come
up. Decoding concatenates the vocabulary's strings, separated as the tokenizer's file asks.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import chain

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermend.llm.common import id_and_text, text_slices

WORD_END = "</w>"

# Python counts these four controls as white space; Unicode and the tokenizer do not.
CONTROLS = re.compile("[\x1c-\x1f]")
UNICODE_SPACE = re.compile("[^\\S\x1c-\x1f]+")

# Letters and numbers of Unicode 16.0, which the tokenizer knows and Python's own tables do not.
UNICODE_16 = (
    (0x1C89, 0x1C8A), (0xA7CB, 0xA7CD), (0xA7DA, 0xA7DC), (0x105C0, 0x105F3), (0x10D40, 0x10D65), (0x10D6F, 0x10D85), (0x10EC2, 0x10EC4),
    (0x11380, 0x11389), (0x1138B, 0x1138B), (0x1138E, 0x1138E), (0x11390, 0x113B5), (0x113B7, 0x113B7), (0x113D1, 0x113D1), (0x113D3, 0x113D3),
    (0x116D0, 0x116E3), (0x11BC0, 0x11BE0), (0x11BF0, 0x11BF9), (0x11DE0, 0x11DE9), (0x1246F, 0x1246F), (0x12475, 0x1247F), (0x12550, 0x12686),
    (0x13460, 0x143FA), (0x16100, 0x1611D), (0x16130, 0x16139), (0x16D40, 0x16D6C), (0x16D70, 0x16D79), (0x16FF4, 0x16FF6), (0x18CFF, 0x18CFF),
    (0x1CCF0, 0x1CCF9), (0x1E5D0, 0x1E5ED), (0x1E5F0, 0x1E5FA))
# Small letters of capitals that came with Unicode 16.0 and 17.0.
SMALL_LETTERS = {
    0x1C89: 0x1C8A, 0xA7CB: 0x0264, 0xA7CC: 0xA7CD, 0xA7CE: 0xA7CF, 0xA7D2: 0xA7D3, 0xA7D4: 0xA7D5, 0xA7DA: 0xA7DB, 0xA7DC: 0x019B,
    **{c: c + 0x20 for c in range(0x10D50, 0x10D66)}, **{c: c + 0x1B for c in range(0x16EA0, 0x16EB9)}}

# Distinct words that a worker remembers, in each of two generations, and the longest of them.
REMEMBERED_WORDS = 200_000
REMEMBERED_LENGTH = 64


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


def is_later(letter: str) -> bool:
    """Whether a character came after Unicode 16.0; the tokenizer takes it for a sign."""
    return unicodedata.category(letter) == "Cn" and not any(first <= ord(letter) <= last for first, last in UNICODE_16)


class WordBpe:
    """A tokenizer whose words end in ``</w>``, read from the JSON text of its file.

    Texts are brought into Unicode form NFC and lower case; white space only separates words.
    The strings of special tokens in a text stand for these tokens.
    """

    def __init__(self, spec: str):
        data = json.loads(spec)
        model = data["model"]
        if model["type"] != "BPE" or model["end_of_word_suffix"] != WORD_END or data["decoder"] is not None:
            raise ValueError("expected a BPE vocabulary with word ends and no decoder")
        self.ids: dict[str, int] = model["vocab"]
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(model["merges"])}
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        self.strings = {i: s for s, i in chain(self.ids.items(), self.special.items())}
        pattern = next(p["pattern"]["Regex"] for p in data["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.pieces = regex.compile(pattern)
        self.special_texts = re.compile(f"({'|'.join(map(re.escape, self.special))})") if self.special else None
        self.symbols = byte_symbols()
        self.recent: dict[str, tuple[int, ...]] = {}
        self.older: dict[str, tuple[int, ...]] = {}

    def merge(self, piece: str) -> list[int]:
        """The ids of one piece of a word."""
        symbols: list[str | None] = [self.symbols[b] for b in piece.encode("utf-8", "surrogatepass")]
        symbols[-1] += WORD_END
        ranks, n = self.ranks, len(symbols)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        queue = [(rank, i, pair) for i, pair in enumerate(zip(symbols, symbols[1:])) if (rank := ranks.get(pair)) is not None]
        heapify(queue)
        while queue:
            _, i, (left, right) = heappop(queue)
            j = after[i]
            if symbols[i] != left or j == n or symbols[j] != right:
                continue  # stale: one of the two has been merged since
            symbols[i], symbols[j] = left + right, None
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if (pair := (symbols[i], symbols[k])) in ranks:
                    heappush(queue, (ranks[pair], i, pair))
            if (h := before[i]) >= 0 and (pair := (symbols[h], symbols[i])) in ranks:
                heappush(queue, (ranks[pair], h, pair))
        return [self.ids[s] for s in symbols if s is not None]

    def split(self, word: str) -> list[str]:
        """The pieces of a word that are encoded by themselves: letters, single digits or signs."""
        if word.isascii():
            return self.pieces.findall(word)
        word = word.translate(SMALL_LETTERS)
        shape = "".join("\N{REPLACEMENT CHARACTER}" if is_later(c) else c for c in word)
        return [word[slice(*m.span())] for m in self.pieces.finditer(shape)]

    def word(self, word: str) -> tuple[int, ...]:
        """The ids of what stands between two spaces; recent words are remembered."""
        found = self.older.get(word) or tuple(chain.from_iterable(map(self.merge, self.split(word))))
        if len(word) <= REMEMBERED_LENGTH:
            if len(self.recent) >= REMEMBERED_WORDS:
                self.recent, self.older = {}, self.recent
            self.recent[word] = found
        return found

    def encode(self, text: str) -> list[int]:
        out: list[int] = []
        for part in self.special_texts.split(text) if self.special_texts and "<|" in text else (text,):
            if part in self.special:
                out.append(self.special[part])
                continue
            part = unicodedata.normalize("NFC", part)
            words = UNICODE_SPACE.split(part) if CONTROLS.search(part) else part.split()
            # Lower case is taken letter by letter: a final sigma gets no form of its own.
            for word in " ".join(words).replace("Σ", "σ").lower().split(" "):
                out += self.recent.get(word) or self.word(word)
        return out

    def decode(self, ids: list[int]) -> str:
        return " ".join(map(self.strings.__getitem__, ids))


def read_spec(path: str) -> str:
    """The text of a tokenizer's file on the machine that starts the job."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode_decode(docs: DataFrame, spec: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text and decode the ids again.

    ``spec`` is the JSON text of the tokenizer's file (a few MB, the same for any corpus).
    Returns the id, ``token_ids`` and ``decoded``. NULL and empty texts have no tokens and
    decode to an empty text. Repeated rows are encoded each; an empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(spec)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = worker_bpe(shared.value)
        for batch, texts in text_slices(batches, "_text"):
            encoded = [bpe.encode(t) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column("_id"), pa.array(encoded, pa.list_(pa.int32())), pa.array(map(bpe.decode, encoded), pa.string())],
                ["_id", "token_ids", "decoded"])

    rows = id_and_text(docs, id_col, text_col).toDF("_id", "_text")
    schema = T.StructType([rows.schema["_id"], T.StructField("token_ids", T.ArrayType(T.IntegerType())),
                           T.StructField("decoded", T.StringType())])
    return rows.mapInArrow(run, schema).withColumnRenamed("_id", id_col)


_workers: dict[int, WordBpe] = {}


def worker_bpe(spec: str) -> WordBpe:
    """One tokenizer for each Python worker, kept with its remembered words between tasks."""
    key = hash(spec)
    if key not in _workers:
        _workers.clear()
        _workers[key] = WordBpe(spec)
    return _workers[key]


def token_digest(ids: Column) -> Column:
    """SHA-256, in lower-case hex, of decimal ids joined by single spaces."""
    return F.sha2(F.concat_ws(" ", ids.cast("array<string>")).cast("binary"), 256)
