"""Column-level parsers and normalizers.

Everything here is a built-in Spark expression, so it runs inside whole-stage code generation
and never moves rows into Python. Trimming means removing spaces (U+0020) at both ends only,
which is what Spark's ``trim`` does; tabs and no-break spaces are kept.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordermend.functions import rules


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: str | Column) -> Column:
    """NULL, empty, or only spaces."""
    return F.coalesce(F.trim(col(c)), F.lit("")) == F.lit("")


def blank_to_null(c: str | Column) -> Column:
    """Trimmed text, with an empty result turned into NULL."""
    return F.nullif(F.trim(col(c)), F.lit(""))


def normalize_email(c: str | Column) -> Column:
    """Trimmed, lower-cased e-mail; blank becomes NULL. No syntax check."""
    return F.nullif(F.lower(F.trim(col(c))), F.lit(""))


def normalize_status(c: str | Column, synonyms: Mapping[str, str] = rules.STATUS_SYNONYMS) -> Column:
    """Trimmed, lower-cased status with synonyms replaced; unknown values pass through."""
    s = F.lower(F.trim(col(c)))
    out = s
    for wrong, right in synonyms.items():
        out = F.when(s == F.lit(wrong), F.lit(right)).otherwise(out)
    return out


def map_values(c: Column, mapping: Mapping[str, str]) -> Column:
    """Look a value up in a literal mapping; NULL when absent."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), c)


def map_country(c: str | Column, aliases: Mapping[str, str] = rules.COUNTRY_ALIASES) -> Column:
    """Standard country name for a code or name (trimmed, upper-cased), else NULL."""
    return map_values(F.upper(F.trim(col(c))), aliases)


def parse_quantity(c: str | Column, pattern: str = rules.QUANTITY_PATTERN) -> Column:
    """A positive int when the untrimmed text is a digit 1-9 followed by digits and fits; else NULL."""
    c = col(c)
    return F.when(c.rlike(pattern), c.try_cast("int"))


def price_text(c: str | Column, symbols: Sequence[str] = rules.PRICE_SYMBOLS) -> Column:
    """Price text made readable: trimmed, symbols deleted, every comma turned into a dot."""
    t = F.trim(col(c))
    for s in symbols:
        t = F.replace(t, F.lit(s), F.lit(""))
    return F.replace(t, F.lit(","), F.lit("."))


def parse_price(c: str | Column, symbols: Sequence[str] = rules.PRICE_SYMBOLS,
                pattern: str = rules.PLAIN_PRICE_PATTERN) -> Column:
    """decimal(10,2) price rounded half away from zero; NULL when unreadable or too large."""
    t = price_text(c, symbols)
    return F.when(t.rlike(pattern), t.try_cast("decimal(10,2)"))


def raw_price_exact(c: str | Column, symbols: Sequence[str] = rules.PRICE_SYMBOLS) -> Column:
    """The raw price as an unrounded decimal(38,10), for control totals."""
    t = price_text(c, symbols)
    return F.when(t.rlike(rules.PLAIN_PRICE_PATTERN), t.try_cast("decimal(38,10)"))


def parse_order_time(c: str | Column) -> Column:
    """Wall-clock time from either accepted form, as timestamp_ntz; anything else is NULL.

    ``yyyy-MM-dd HH:mm:ss`` or ``dd.MM.yyyy HH:mm`` (seconds 0), the whole untrimmed value.
    The text is rearranged into ISO form and cast without a time zone, so the value never
    shifts with the session zone or daylight saving; impossible dates and 24:00 give NULL.
    """
    c = col(c)
    iso = F.when(c.rlike(rules.ISO_TIME_PATTERN), c)
    day_first = F.when(
        c.rlike(rules.DAY_FIRST_TIME_PATTERN),
        F.concat(F.substring(c, 7, 4), F.lit("-"), F.substring(c, 4, 2), F.lit("-"),
                 F.substring(c, 1, 2), F.lit(" "), F.substring(c, 12, 5), F.lit(":00")),
    )
    text = F.coalesce(iso, day_first)
    # Year 0000 is not a calendar year.
    return F.when(F.substring(text, 1, 4) != F.lit("0000"), text.try_cast("timestamp_ntz"))


def iso_text(ts: str | Column) -> Column:
    """A timestamp_ntz written as yyyy-MM-dd HH:mm:ss.

    A plain cast never consults the session time zone; ``date_format`` would, and would move
    a wall-clock time that falls into a daylight-saving gap.
    """
    return col(ts).cast("string")


def day_first_text(ts: str | Column) -> Column:
    """A timestamp_ntz written as dd.MM.yyyy HH:mm, without consulting the session time zone."""
    s = iso_text(ts)
    return F.concat(F.substring(s, 9, 2), F.lit("."), F.substring(s, 6, 2), F.lit("."), F.substring(s, 1, 4),
                    F.lit(" "), F.substring(s, 12, 5))


def month_text(d: str | Column) -> Column:
    """A date written as yyyy-MM."""
    return F.substring(col(d).cast("string"), 1, 7)


def month_start(ts: str | Column) -> Column:
    """First day of the calendar month of a timestamp_ntz, as a date (no time zone involved)."""
    return F.trunc(F.to_date(col(ts)), "month")


_AS_OF_SHAPE = re.compile(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\Z")


def as_of_literal(as_of: str | datetime | None = None) -> Column:
    """The run's reference time as a timestamp_ntz literal. One value is fixed per run."""
    if as_of is None:
        as_of = rules.DEFAULT_AS_OF
    if isinstance(as_of, datetime):
        as_of = as_of.strftime("%Y-%m-%d %H:%M:%S")
    if not _AS_OF_SHAPE.match(as_of):
        raise ValueError(f"as_of must look like 'yyyy-MM-dd HH:mm:ss', got {as_of!r}")
    datetime.strptime(as_of, "%Y-%m-%d %H:%M:%S")
    return F.lit(as_of).cast("timestamp_ntz")


def _units(c: Column, scale: int) -> Column:
    """Exact integer count of 10^-scale units in a decimal or integer value."""
    return (c.cast(f"decimal(38,{scale})") * F.lit(10 ** scale)).cast("decimal(38,0)")


def div_round(num: str | Column, den: str | Column, digits: int, factor: int = 1,
              in_scale: int = 2, precision: int = 22) -> Column:
    """round(factor * num / den, digits), half away from zero, computed exactly.

    Both operands are turned into whole numbers of 10^-in_scale units and divided with
    integer division, so no intermediate rounding can move a value across a half-way point.
    A zero or NULL denominator gives NULL.
    """
    n = _units(col(num), in_scale) * F.lit(factor * 10 ** digits).cast("decimal(38,0)")
    d = _units(col(den), in_scale)
    q = F.call_function("div", F.abs(n) * F.lit(2) + F.abs(d), F.abs(d) * F.lit(2))
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    value = signed.cast("decimal(38,0)") / F.lit(10 ** digits).cast("decimal(38,0)")
    return F.when(d != 0, value.cast(f"decimal({precision},{digits})"))


def money_text(c: str | Column) -> Column:
    """A decimal written with exactly its scale of decimals (e.g. 5.50)."""
    return col(c).cast("string")


def unpivot_rows(rows: list[tuple], names: list[str]) -> Column:
    """``inline`` argument turning one wide row into several: each tuple gives one output
    row's values (Columns or literals) for the fields ``names``."""
    structs = []
    for values in rows:
        structs.append(F.struct(*[
            (v if isinstance(v, Column) else F.lit(v)).alias(n) for v, n in zip(values, names, strict=True)
        ]))
    return F.inline(F.array(*structs))
