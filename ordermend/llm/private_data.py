"""Finding personal data: known forms, and identifiers that stand where known ones stand.

E-mail addresses, IP addresses, payment cards and phone numbers in their known forms are the
seeds. The words before a seed are a pattern. Patterns and the strings they precede form a
graph, on which confidence spreads for some rounds: a pattern is as trustworthy as the strings
it precedes, and a string, where a pattern is judged, as the other patterns that precede it. Strings that patterns of high confidence
precede are reported too, in whatever form they come.

All of it runs on built-in functions. The regular expressions only use possessive repeats, so
the longest run of digits neither exhausts the stack nor takes more than linear time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermend.execution import materialize as stored
from ordermend.llm.common import attach

# A match may begin where a run of its characters begins, or where the last match ended.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = (*PATTERNS, "context")
CONTEXT = r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+"

# A part of an address, up to 255, with any number of leading zeros.
OCTET = "0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})?"

# A pattern needs this many different seeds behind it, and this confidence, to find others.
LEAST_SEEDS = 5
CONFIDENCE = 0.8
ROUNDS = 3


def luhn(digits: Column) -> Column:
    """Whether the check digit of a string of digits is right."""
    places = F.sequence(F.lit(1), F.length(digits))

    def value(i: Column) -> Column:
        digit = F.substring(F.reverse(digits), i, F.lit(1)).cast("int")
        doubled = digit * 2
        return F.when(i % 2 == 1, digit).when(doubled > 9, doubled - 9).otherwise(doubled)

    return F.aggregate(F.transform(places, value), F.lit(0), lambda a, b: a + b) % 10 == 0


def is_valid(kind: Column, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    n = F.length(digits)
    return (
        F.when(kind == "ip", value.rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$"))
        .when(kind == "card", F.when(n.between(14, 19), luhn(digits)).otherwise(False))
        .when(kind == "phone", n.between(10, 15))
        .otherwise(True))


def last_words(text: Column) -> Column:
    """The last two words of ``text``, whole, in lower case and with one space between; nothing if there
    are fewer."""
    return F.lower(F.regexp_replace(F.regexp_extract(text, r"(?<!\S)(\S++\s++\S++)\s*+$", 1), r"\s++", " "))


def matches(docs: DataFrame) -> DataFrame:
    """Every match in ``_text``: ``_row``, ``kind``, ``start``, ``end`` (code points), ``value`` and
    ``pattern``, the last two words between this match and the last one of its kind, in lower case."""
    def found(kind: str, pattern: str) -> Column:
        # Splitting gives what lies between matches, so lengths add up to positions.
        return F.struct(F.lit(kind).alias("kind"), F.split("_text", pattern, -1).alias("between"),
                        F.regexp_extract_all("_text", F.lit(pattern), F.lit(0)).alias("values"))

    some = docs.where(F.col("_text").rlike("[0-9@]"))
    each = some.select("_row", F.explode(F.array(*[found(k, p) for k, p in (PATTERNS | {"context": CONTEXT}).items()])).alias("_m")).where(F.size("_m.values") > 0)
    pieces = each.select("_row", "_m.kind", F.posexplode(F.arrays_zip(
        F.transform("_m.between", lambda b: F.struct(F.length(b).alias("gap"), last_words(b).alias("pattern"))).alias("gaps"),
        F.col("_m.values").alias("values"))).alias("_at", "_p")).where("_p.values IS NOT NULL").select(
        "_row", "kind", "_at", F.col("_p.gaps.gap").alias("gap"), F.col("_p.gaps.pattern").alias("pattern"), F.col("_p.values").alias("value"))
    reach = Window.partitionBy("_row", "kind").orderBy("_at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    end = F.sum(F.col("gap") + F.length("value")).over(reach)
    # Rows that repeat an id and its text are searched once.
    pieces = pieces.dropDuplicates(["_row", "kind", "_at"])
    return pieces.withColumn("end", end.cast("int")).select(
        "_row", "kind", (F.col("end") - F.length("value")).alias("start"), "end", "value", "pattern")


def apart(spans: DataFrame) -> DataFrame:
    """The rows of kind ``context`` that overlap no known form."""
    known = F.col("kind") != "context"
    before = Window.partitionBy("_row").orderBy("start", known.desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    after = Window.partitionBy("_row").orderBy(F.desc("start"), known.desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    marked = spans.withColumns({
        "_reach": F.max(F.when(known, F.col("end"))).over(before), "_next": F.min(F.when(known, F.col("start"))).over(after)})
    return marked.where(~known & (F.coalesce("_reach", F.lit(0)) <= F.col("start")) & (
        F.col("_next").isNull() | (F.col("_next") >= F.col("end")))).drop("_reach", "_next")


def trusted_patterns(spans: DataFrame) -> DataFrame | None:
    """Patterns whose strings are personal data with high confidence; None if no pattern has seeds enough."""
    edges = stored(spans.select("pattern", F.xxhash64("value").alias("string"), (F.col("kind") != "context").alias("seed")).where(
        "pattern <> ''").groupBy("pattern", "string").agg(F.max("seed").alias("seed")))
    support = edges.groupBy("pattern").agg(F.count_if("seed").alias("seeds"), F.count(F.lit(1)).alias("strings")).where(F.col("seeds") >= LEAST_SEEDS)
    # Only patterns with enough seeds take part, with all their strings.
    support = stored(support)
    if support.isEmpty():
        return None
    total = edges.count()
    graph = stored(attach(edges, support, "pattern", "strings", total).select("pattern", "string", "seed"))
    scores = graph.select("string", F.col("seed").cast("double").alias("trust"), "pattern")
    for _ in range(ROUNDS):
        patterns = stored(scores.groupBy("pattern").agg(F.avg("trust").alias("confidence"), F.count(F.lit(1)).alias("strings")))
        seen = attach(graph, patterns, "pattern", "strings", total)
        doubt = F.log(F.greatest(1 - F.col("confidence"), F.lit(1e-9)))
        strings = seen.groupBy("string").agg(F.sum(doubt).alias("_doubt"))
        # A pattern's own confidence tells nothing about the strings that it is judged by.
        trust = F.when(F.col("seed"), 1.0).otherwise(F.greatest(F.lit(0.0), 1 - F.exp(F.col("_doubt") - doubt)))
        scores = stored(seen.join(strings, "string").select("string", trust.alias("trust"), "pattern"))
    return patterns.where(F.col("confidence") >= CONFIDENCE).select("pattern", "strings")


def find_private_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and ``spans`` (kind, start, end, in code points, end exclusive, by start and then kind) of
    every row of ``docs``.

    NULL and empty texts have no spans. Repeated rows are searched each. An empty table gives no
    rows; other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.struct(F.col(id_col).alias("id"), F.xxhash64(text).alias("hash")).alias("_row"), text.alias("_text"))
    found = stored(matches(rows))
    known = found.where((F.col("kind") != "context") & is_valid(F.col("kind"), F.col("value")))
    other = found.where(F.col("kind") == "context")
    spans = stored(known.unionByName(apart(known.unionByName(other))))
    other = spans.where(F.col("kind") == "context")
    patterns = trusted_patterns(spans)
    if patterns is None:
        other = other.limit(0)
    else:
        other = attach(other, patterns, "pattern", "strings", other.count())
    places = spans.where(F.col("kind") != "context").select("_row", "kind", "start", "end").union(other.select("_row", "kind", "start", "end"))
    rank = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    grouped = places.groupBy("_row").agg(F.array_sort(F.collect_list(F.struct("start", rank.alias("rank"), "kind", "end"))).alias("_spans"))
    spans_of = F.transform(F.coalesce("_spans", F.array()), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return rows.select("_row").join(grouped, "_row", "left").select(F.col("_row.id").alias(id_col), spans_of.alias("spans"))
