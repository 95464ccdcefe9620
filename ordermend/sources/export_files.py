"""Delivered CSV export files, given as one row per text line (file_name, line_no, line).

Parsing rules: one trailing CR per line and a byte-order mark at the start of a file are
removed; blank lines and header lines are skipped; a line with an odd number of double quotes
is joined (with a line feed) to the next line when the joined text has an even count, which is
how a quoted field holding a line break continues on the next line. A record then splits on
commas outside quotes. A field starting with a quote is quoted: it ends at the first quote not
doubled, which must be followed by a comma or the end; doubled quotes inside stand for one
quote. Unquoted ``\\N`` is NULL; an empty field or ``""`` is an empty string; nothing is
trimmed. A record of exactly twelve well-formed fields becomes a raw export row; any other is
quarantined with its file, first line and reason.

All of it runs as Spark column expressions and windows. Lines are processed in buckets of
``bucket_lines`` consecutive line numbers of a file, so one huge file is spread over many
tasks; the little state a line needs from earlier buckets (how many odd-quoted lines precede
it since the last even one, and the line before it) is carried in a per-bucket summary.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermend.execution import materialize
from ordermend.functions import rules
from ordermend.operators.ordering import bucket_offsets, number_in_order

HEADER = ",".join(rules.EXPORT_COLUMNS)
BOM = "\ufeff"
DEFAULT_BUCKET_LINES = 1 << 16

REASON_BAD_QUOTING = "bad quoting"
REASON_FIELD_COUNT = "wrong number of fields"

# One field: quoted (doubled quotes inside) or unquoted (not starting with a quote, no comma).
# Possessive repeats keep the stack flat however long a field or a record is.
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
_FIELD = rf'(?:{_QUOTED}|(?!")[^,]*+)'
_RECORD_SHAPE = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
# Each field with the comma before it; the record's first field gets one for this.
_FIELD_TOKENS = rf",({_QUOTED}|[^,]*+)"


def line_bucket(line_no: str | Column = "line_no", bucket_lines: int = DEFAULT_BUCKET_LINES) -> Column:
    c = F.col(line_no) if isinstance(line_no, str) else line_no
    return F.call_function("div", c, F.lit(bucket_lines))


def clean_lines(text: DataFrame) -> DataFrame:
    """Each line with ``text`` (trailing CR and a file-starting byte-order mark removed) and
    flags for CR endings, a byte-order mark, header lines and blank lines."""
    no_cr = F.regexp_replace("line", "\r\\z", "")
    starts_bom = (F.col("line_no") == 1) & F.startswith(F.col("line"), F.lit(BOM))
    body = F.when(starts_bom, F.substring(no_cr, F.lit(2), F.length(no_cr))).otherwise(no_cr)
    return text.select(
        "file_name", "line_no", "line",
        body.alias("text"),
        F.endswith(F.col("line"), F.lit("\r")).alias("has_cr"),
        starts_bom.alias("has_bom"),
        (no_cr == F.lit("")).alias("is_blank"),
    ).withColumn("is_header", F.col("text") == F.lit(HEADER))


def assemble_records(lines: DataFrame, bucket_lines: int = DEFAULT_BUCKET_LINES) -> DataFrame:
    """(file_name, line_no, record, _bucket): data lines joined into records; ``line_no`` is the
    record's first line. Input is the output of ``clean_lines``."""
    data = lines.where((F.col("text") != "") & ~F.col("is_header")).select(
        "file_name", "line_no", "text",
        ((F.length("text") - F.length(F.replace(F.col("text"), F.lit('"'), F.lit("")))) % 2 == 1).alias("odd"),
        line_bucket("line_no", bucket_lines).alias("_bucket"),
    ).where(F.col("file_name").isNotNull() & F.col("_bucket").isNotNull())  # said here, so that both readers share one shuffle
    in_bucket = Window.partitionBy("file_name", "_bucket").orderBy("line_no")
    upto = in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    odd_int = F.col("odd").cast("int")
    local = data.withColumn("_odd_upto", F.sum(odd_int).over(upto)).withColumn(
        "_even_mark", F.max(F.when(~F.col("odd"), F.col("_odd_upto"))).over(upto)
    )

    # Per bucket: odd lines, the odd count at its last even line, and its first line.
    summary = local.groupBy("file_name", "_bucket").agg(
        F.sum(odd_int).alias("_odd_total"),
        F.max(F.when(~F.col("odd"), F.col("_odd_upto"))).alias("_even_mark_total"),
        F.min_by("text", "line_no").alias("_first_text"),
        F.min_by("odd", "line_no").alias("_first_odd"),
    )
    in_file = Window.partitionBy("file_name").orderBy("_bucket")
    before = in_file.rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.withColumn("_odd_before", F.coalesce(F.sum("_odd_total").over(before), F.lit(0))).withColumn(
        "_even_abs", F.col("_odd_before") + F.col("_even_mark_total")
    ).withColumn(
        "_even_before", F.coalesce(F.last("_even_abs", ignorenulls=True).over(before), F.lit(0))
    )
    # Whether the first line of each bucket continues the record before it.
    first_cont = F.col("_first_odd") & (((F.col("_odd_before") + 1 - F.col("_even_before")) % 2) == 0)
    summary = summary.withColumn("_first_cont", first_cont).withColumn(
        "_next_first_text", F.lead("_first_text").over(in_file)
    ).withColumn("_next_first_cont", F.lead("_first_cont").over(in_file)).select(
        "file_name", "_bucket", "_odd_before", "_even_before", "_next_first_text",
        "_next_first_cont",
    )

    joined = local.join(summary, ["file_name", "_bucket"])
    odd_abs = F.col("_odd_before") + F.col("_odd_upto")
    even_abs = F.coalesce(F.col("_odd_before") + F.col("_even_mark"), F.col("_even_before"))
    cont = F.col("odd") & (((odd_abs - even_abs) % 2) == 0)
    marked = joined.withColumn("_cont", cont)
    nxt_text = F.coalesce(F.lead("text").over(in_bucket), F.col("_next_first_text"))
    nxt_cont = F.coalesce(F.lead("_cont").over(in_bucket), F.col("_next_first_cont"), F.lit(False))
    starts = marked.withColumn("_nxt_text", nxt_text).withColumn("_nxt_cont", nxt_cont).where(~F.col("_cont"))
    record = F.when(F.col("_nxt_cont"), F.concat(F.col("text"), F.lit("\n"), F.col("_nxt_text"))).otherwise(
        F.col("text"))
    return starts.select("file_name", "line_no", record.alias("record"), "_bucket")


def _unquote(token: Column) -> Column:
    """A field token as text: quotes removed and doubled quotes undone; unquoted \\N is NULL."""
    inner = F.substring(token, F.lit(2), F.length(token) - 2)
    return (F.when(token == F.lit("\\N"), F.lit(None).cast("string"))
            .when(F.startswith(token, F.lit('"')), F.replace(inner, F.lit('""'), F.lit('"')))
            .otherwise(token))


def parse_records(records: DataFrame) -> DataFrame:
    """Split records into fields: adds ``fields`` (array of text or NULL) and ``reason``
    (NULL for a good twelve-field record)."""
    tokens = F.regexp_extract_all(F.concat(F.lit(","), F.col("record")), F.lit(_FIELD_TOKENS), 1)
    well_formed = F.col("record").rlike(_RECORD_SHAPE)
    parsed = records.withColumn("_ok", well_formed).withColumn("_tokens", tokens)
    reason = (F.when(~F.col("_ok"), F.lit(REASON_BAD_QUOTING))
              .when(F.size("_tokens") != len(rules.EXPORT_COLUMNS), F.lit(REASON_FIELD_COUNT)))
    return parsed.withColumn("reason", reason).withColumn(
        "fields", F.when(F.col("reason").isNull(), F.transform("_tokens", _unquote))
    ).drop("_ok", "_tokens")


@dataclass(frozen=True)
class LoadedFiles:
    """The result of reading delivered files: raw rows, quarantined records, cleaned lines, and all records
    with their ``reason`` (the text only of quarantined ones)."""

    raw: DataFrame
    quarantine: DataFrame
    lines: DataFrame
    records: DataFrame


def load_export_files(text: DataFrame, bucket_lines: int = DEFAULT_BUCKET_LINES,
                      first_src_row: int = 1) -> LoadedFiles:
    """Parse delivered files into the all-text raw export and the quarantine.

    Kept rows are numbered ``first_src_row``, ``first_src_row + 1``, ... by file name and then
    first line number.
    """
    lines = clean_lines(text)
    # Parsed once and kept: the numbering, the raw rows and the quarantine all read it. Good records are
    # numbered within their bucket while they still lie together, so that they don't move again.
    bucket, is_good = ["file_name", "_bucket"], F.col("reason").isNull()
    upto = Window.partitionBy(*bucket).orderBy("line_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    records = materialize(parse_records(assemble_records(lines, bucket_lines)).withColumns({
        "_place": F.sum(is_good.cast("int")).over(upto), "record": F.when(~is_good, F.col("record"))}))
    good = records.where(is_good)
    offsets = bucket_offsets(good.groupBy(*bucket).agg(F.count(F.lit(1)).alias("_n")), bucket).select(*bucket, "_offset")
    raw = good.join(offsets, bucket).select(
        (F.col("_offset") + F.col("_place") + F.lit(first_src_row - 1)).cast("bigint").alias("src_row"),
        *[F.col("fields")[i].alias(c) for i, c in enumerate(rules.EXPORT_COLUMNS)],
    )
    quarantine = records.where(F.col("reason").isNotNull()).select(
        "file_name", "line_no", F.col("record").alias("line"), "reason")
    return LoadedFiles(raw, quarantine, lines, records)


def assign_row_ids(text: DataFrame, bucket_lines: int = DEFAULT_BUCKET_LINES) -> DataFrame:
    """(file_name, line_no, row_id): every line numbered 1..n by file name, then line number."""
    return number_in_order(
        text.select("file_name", "line_no"), ["file_name", "line_no"],
        {"_f": F.col("file_name"), "_b": line_bucket("line_no", bucket_lines)}, "row_id",
    ).select("file_name", "line_no", "row_id")


def export_file_profile(loaded: LoadedFiles) -> DataFrame:
    """Per file: lines, header and blank lines, rows loaded, records quarantined, whether
    every line ends with CR and whether the file starts with a byte-order mark."""
    per_line = loaded.lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("is_header")).alias("header_lines"),
        F.count_if(F.col("is_blank")).alias("blank_lines"),
        F.bool_and("has_cr").alias("crlf"),
        F.coalesce(F.bool_or("has_bom"), F.lit(False)).alias("bom"),
    )
    per_record = loaded.records.groupBy("file_name").agg(
        F.count_if(F.col("reason").isNull()).alias("data_rows"),
        F.count_if(F.col("reason").isNotNull()).alias("quarantined"),
    )
    return per_line.join(per_record, "file_name", "left").select(
        "file_name", "lines", "header_lines", "blank_lines",
        F.coalesce(F.col("data_rows"), F.lit(0)).alias("data_rows"),
        F.coalesce(F.col("quarantined"), F.lit(0)).alias("quarantined"),
        "crlf", "bom",
    )
