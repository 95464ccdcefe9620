"""Finding credentials in texts: known forms first, then anything that looks random.

Known forms are values assigned to telling names, access keys and long hexadecimal strings. A
battery of randomness tests then looks at every other long run of encoding characters. Each
candidate's alphabet is inferred, and its symbols must pass a chi-squared test of uniformity,
a runs test and a serial-correlation test. Passing is weak evidence for a short string, so a
candidate also needs a small probability that ordinary text of its length looks as even and mixed, and a
false-discovery procedure weighted by length decides among the candidates of a document.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from ordermend.llm.common import id_and_text, text_slices

NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGN = re.compile(
    r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")
KINDS = ("assign", "access", "hex", "random")

DIGITS, LOWER, UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Encodings from the narrowest alphabet to the widest, with the share of the symbols of
# ordinary text that fall into each. Decimal numbers are identifiers, not secrets.
ENCODINGS = (
    ("hex", DIGITS + "abcdef", 0.35),
    ("hex", DIGITS + "ABCDEF", 0.1),
    ("base32", UPPER + "234567", 0.3),
    ("base64", UPPER + LOWER + DIGITS + "+/", 1.0),
    ("base64url", UPPER + LOWER + DIGITS + "-_", 1.0),
)
SYMBOLS = [(name, {c: i for i, c in enumerate(alphabet)}, share) for name, alphabet, share in ENCODINGS]

# Sums of squared and cubed letter frequencies of ordinary text.
SQUARES, CUBES = 0.065, 0.0058

# How often a symbol is of another kind than the one before it in names and numbers put together.
CHANGES = 0.2
KIND_CHANGE = re.compile(r"(?<=[a-z])[^a-z]|(?<=[A-Z])[^A-Za-z]|(?<=[^A-Za-z])[A-Za-z]")


class Span(NamedTuple):
    kind: str
    start: int
    end: int


class Evidence(NamedTuple):
    encoding: str
    random_p: float  # how often random symbols look as uneven as these
    ordinary_p: float  # how often ordinary text of this length looks as even as these


def normal_tail(z: float) -> float:
    return math.erfc(z / math.sqrt(2)) / 2


def test_randomness(token: str) -> Evidence | None:
    """Run the battery on one string; None if no encoding fits or it has only digits or letters
    of one case in a wide alphabet, as words and numbers have."""
    body = token.rstrip("=")
    used = set(body)
    if used <= set(DIGITS):
        return None
    found = next(((name, codes, share) for name, codes, share in SYMBOLS if used <= codes.keys()), None)
    if found is None or not used & set(DIGITS):
        return None
    name, codes, share = found
    x, n, k = [codes[c] for c in body], len(body), len(codes)
    counts: dict[int, int] = {}
    for v in x:
        counts[v] = counts.get(v, 0) + 1
    squares = sum(c * c for c in counts.values())
    # Chi-squared against equal frequencies; the cube root of chi-squared is nearly normal.
    chi = k * squares / n - n
    free = k - 1
    uniform_p = normal_tail(((chi / free) ** (1 / 3) - 1 + 2 / (9 * free)) / math.sqrt(2 / (9 * free)))
    # Runs above and below the middle of the alphabet.
    high = [v >= k // 2 for v in x]
    up = sum(high)
    down = n - up
    runs = 1 + sum(a != b for a, b in zip(high, high[1:]))
    expected = 1 + 2 * up * down / n
    spread = (expected - 1) * (expected - 2) / (n - 1)
    runs_p = 2 * normal_tail(abs(runs - expected) / math.sqrt(spread)) if spread > 0 else 0.0
    # Correlation of each symbol with the next.
    mean = sum(x) / n
    power = sum((v - mean) ** 2 for v in x)
    serial = sum((a - mean) * (b - mean) for a, b in zip(x, x[1:])) / power if power else 1.0
    serial_p = 2 * normal_tail(abs(serial) * math.sqrt(n))
    # Ordinary text repeats its frequent letters, the more visibly the longer it is.
    usual = n + n * (n - 1) * SQUARES
    deviation = math.sqrt(4 * n ** 3 * (CUBES - SQUARES ** 2) + 2 * n * n * SQUARES)
    even_p = share ** n * normal_tail((usual - squares) / deviation)
    # Ordinary text also keeps to one kind of symbol for a while: capitals, small letters or digits. A
    # capital that begins a word counts once.
    changes = sum(1 for _ in KIND_CHANGE.finditer(body))
    mixed_p = normal_tail((changes - (n - 1) * CHANGES) / math.sqrt((n - 1) * CHANGES * (1 - CHANGES)))
    # How often the product of two independent such values is as small.
    both = max(even_p * mixed_p, 1e-300)
    ordinary_p = both * (1 - math.log(both))
    return Evidence(name, min(1.0, 3 * min(uniform_p, runs_p, serial_p)), ordinary_p)


def discoveries(p_values: list[float], lengths: list[int], rate: float) -> list[bool]:
    """Benjamini-Hochberg over p-values weighted by length, with weights of mean one."""
    mean = sum(lengths) / len(lengths) if lengths else 1
    weighted = [p * mean / n for p, n in zip(p_values, lengths)]
    limit = max((p for i, p in enumerate(sorted(weighted), 1) if p <= rate * i / len(weighted)), default=-1.0)
    return [p <= limit for p in weighted]


def find_secrets(text: str, random_level: float = 0.001, discovery_rate: float = 0.01) -> list[Span]:
    """All spans of one text, by start and then kind, in code points with the end exclusive.

    A random string that overlaps a known form isn't reported again.
    """
    spans = []
    low = text.lower()
    if any(name in low for name in NAMES):
        spans += [Span("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        spans += [Span("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    candidates = [m.span() for m in CANDIDATE.finditer(text)]
    for start, end in candidates:
        spans += [Span("hex", *m.span()) for m in HEX.finditer(text, start, end)]
    if candidates:
        known = sorted(spans, key=lambda s: s.start)
        tested = []
        for start, end in uncovered(candidates, known):
            if (evidence := test_randomness(text[start:end])) and evidence.random_p >= random_level:
                tested.append((start, end, evidence.ordinary_p))
        chosen = discoveries([p for *_, p in tested], [e - s for s, e, _ in tested], discovery_rate)
        spans += [Span("random", s, e) for (s, e, _), yes in zip(tested, chosen) if yes]
    return sorted(spans, key=lambda s: (s.start, KINDS.index(s.kind)))


def uncovered(candidates: list[tuple[int, int]], known: list[Span]) -> Iterator[tuple[int, int]]:
    """The candidates that no known span overlaps; both lists are sorted by start."""
    i, reach = 0, 0
    for start, end in candidates:
        while i < len(known) and known[i].start < end:
            reach = max(reach, known[i].end)
            i += 1
        if reach <= start:
            yield start, end


SPANS = T.ArrayType(T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]))


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 random_level: float = 0.001, discovery_rate: float = 0.01) -> DataFrame:
    """The id and ``spans`` (kind, start, end) of every row of ``docs``.

    NULL and empty texts have no spans. Repeated rows are scanned each; an empty table gives
    no rows. Other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch, texts in text_slices(batches, "_text"):
            spans = [[s._asdict() for s in find_secrets(t, random_level, discovery_rate)] for t in texts]
            yield pa.RecordBatch.from_arrays([batch.column("_id"), pa.array(spans, kind)], ["_id", "spans"])

    rows = id_and_text(docs, id_col, text_col).toDF("_id", "_text")
    return rows.mapInArrow(run, T.StructType([rows.schema["_id"], T.StructField("spans", SPANS)])).withColumnRenamed("_id", id_col)
